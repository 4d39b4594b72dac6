"""String helpers for codes and flags. Trimming removes only U+0020, and case conversion is ASCII-only."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this does not allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(as_column(text), F.lit(""))


def trim_and_upper(text: Column | str) -> Column:
    """Trim surrounding spaces and convert ASCII letters to uppercase."""
    return F.translate(F.trim(text), ascii_lowercase, ascii_uppercase)
