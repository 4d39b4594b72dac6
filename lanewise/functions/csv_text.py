"""Parse CSV text stored in a column when the number of fields is not known in advance.

A record is one non-empty line. Double-quoted fields may contain commas, and quotes are escaped by doubling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.text import as_column, empty_to_null

# Possessive quantifiers keep matching linear and prevent JVM stack overflows on long input.
_FIELD_PATTERN = '("(?:[^"]++|"")*+"|[^,]*+),'
_FIRST_LINE_PATTERN = r"(?s)\A\x{FEFF}?+(?:\r?\n)*+(.*?)(?:\r?\n|\z)"


def split_line(line: Column | str) -> Column:
    """Split a line into unquoted fields. Empty fields, including trailing ones, are kept as empty strings."""
    line = as_column(line)
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def get_field(fields: Column | str, position: Column | int) -> Column:
    """Return the field at a 1-based position, or null if it is missing or empty, or the position is 0."""
    return empty_to_null(F.get(fields, position - 1))


def find_field_position(header: Column | str, name: Column | str) -> Column:
    """Return the first 1-based position of ``name`` in the header, or 0 if it is not found."""
    return F.array_position(header, name).cast("int")


def parse_header(body: Column | str) -> Column:
    """Return the fields of the first record, skipping any byte-order mark, or null if there are no records."""
    return split_line(empty_to_null(F.regexp_extract(body, _FIRST_LINE_PATTERN, 1)))


def split_body_into_blocks(body: Column | str, lines_per_block: int) -> Column:
    """Split the text after the header into an array of blocks of up to ``lines_per_block`` lines."""
    block_pattern = rf"(?:[^\n]*+\n){{1,{lines_per_block}}}+|[^\n]++"
    return F.regexp_extract_all(
        F.regexp_replace(body, _FIRST_LINE_PATTERN, ""), F.lit(block_pattern), 0
    )


def split_records(text: Column | str, substring: str = "") -> Column:
    """Return an array of fields for each non-empty line containing ``substring``. Accepts LF or CRLF endings."""
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    return F.transform(
        F.filter(lines, lambda line: (line != "") & line.contains(substring)),
        split_line,
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
