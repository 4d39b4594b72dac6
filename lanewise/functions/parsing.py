"""Parse raw feed strings into typed columns.

Spark's casts accept padding, exponents and short dates, and would let '25.0 ' or '2024-1-5' into
the warehouse as valid values. Each parser here validates the format first and returns null for
malformed input, whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.text import as_column, empty_to_null, matches

INTEGER = "[+-]?[0-9]+"
NUMBER = rf"{INTEGER}(?:\.[0-9]+)?"
ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Date formats that collectors are known to use.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd/MM/yyyy", "yyyyMMdd")


def parse_iso_date(text: Column | str) -> Column:
    """Parse a valid date in exactly yyyy-MM-dd format; return null otherwise."""
    return F.when(matches(text, ISO_DATE), as_column(text).try_cast("date"))


def extract_date_text(text: Column | str = "date") -> Column:
    """Extract the ten characters :func:`parse_date` reads. They sort in date order and avoid the cost of parsing."""
    return F.substring(F.ltrim(text), 1, 10)


def parse_date(text: Column | str = "date", *, strict: bool = False) -> Column:
    """Parse a yyyy-MM-dd date prefix, ignoring leading spaces and any trailing time part."""
    parsed = parse_iso_date(extract_date_text(text))
    return _fail_if_unparsed(parsed, text, "date") if strict else parsed


def parse_time_of_day(text: Column | str = "time", *, strict: bool = False) -> Column:
    """Parse an HH:mm:ss string as a timestamp on 1970-01-01."""
    timestamp_text = F.concat(F.lit("1970-01-01 "), as_column(text))
    parsed = F.when(
        matches(text, TIME_OF_DAY), timestamp_text.try_cast("timestamp_ntz")
    )
    return _fail_if_unparsed(parsed, text, "time") if strict else parsed


def parse_integer(text: Column | str, data_type: str = "INT") -> Column:
    """Parse an optionally signed integer; return null if it is malformed or overflows ``data_type``."""
    return F.when(matches(text, INTEGER), as_column(text).try_cast(data_type))


def parse_decimal(text: Column | str, data_type: str) -> Column:
    """Parse a plain decimal as ``data_type``, rounding half away from zero; return null if malformed or too large."""
    return F.when(matches(text, NUMBER), as_column(text).try_cast(data_type))


def parse_as(text: Column | str, data_type: str, *, strict: bool = False) -> Column:
    """Parse a string as the given SQL type. With ``strict``, an unparseable date or time fails the job."""
    if data_type == "DATE":
        return parse_date(text, strict=strict)
    if data_type == "TIMESTAMP_NTZ":
        return parse_time_of_day(text, strict=strict)
    if data_type in ("INT", "BIGINT"):
        return parse_integer(text, data_type)
    if data_type.startswith("DECIMAL"):
        return parse_decimal(text, data_type)
    if data_type.startswith(("STRING", "VARCHAR")):
        return empty_to_null(text)
    raise ValueError(f"text cannot be parsed as {data_type}")


def parse_date_lenient(
    text: Column | str, formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Return a (format, date) struct for the first of ``formats`` that yields a valid date, or null.

    Ignores surrounding spaces and any time part that follows a space or a capital T. A format
    is any arrangement of yyyy, MM, dd and punctuation.
    """
    date_text = F.regexp_extract(F.trim(text), "^[^ T]*", 0)
    candidates = []
    for fmt in formats:
        parts = [
            F.substring(date_text, fmt.index(part) + 1, len(part))
            for part in ("yyyy", "MM", "dd")
        ]
        date = parse_iso_date(F.concat_ws("-", *parts))
        is_valid = (
            matches(date_text, re.sub("[yMd]", "[0-9]", re.escape(fmt)))
            & date.isNotNull()
        )
        candidates.append(
            F.when(is_valid, F.struct(F.lit(fmt).alias("format"), date.alias("date")))
        )
    return F.coalesce(*candidates)


def _fail_if_unparsed(parsed: Column, text: Column | str, field_name: str) -> Column:
    text = as_column(text)
    parse_error = F.raise_error(
        F.concat(F.lit(f"unreadable {field_name}: '"), text, F.lit("'"))
    )
    return F.coalesce(parsed, F.when(text != "", parse_error))
