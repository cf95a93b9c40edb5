"""Column expressions for parsing CSV text.

Spark's CSV source applies one header to every file in a scan. These expressions work on a
DataFrame with one file per row, so each file can be parsed using its own header.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line has content unless it is blank or starts with '#'.
_CONTENT_PATTERN = r"(?!#)[^\S\r\n]*+\S"
_FIRST_CONTENT_LINE_PATTERN = rf"(?<![^\r\n]){_CONTENT_PATTERN}[^\r\n]*+"

# A quote opens a quoted field only at the start of the field, after optional spaces. Inside it, a
# doubled quote is an escaped quote. An unclosed quote extends to the end of the line.
_QUOTED_FIELD_PATTERN = r' *+"((?:[^"]++|"")*+)"?'
_FIELD_AFTER_COMMA_PATTERN = rf",((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)"

_NUMBER_PATTERN = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def split_lines(text: Column) -> Column:
    """Split text into lines on LF, CRLF or CR, dropping the line endings."""
    line_feed = F.lit("\n")
    normalized = F.replace(
        F.replace(text, F.lit("\r\n"), line_feed), F.lit("\r"), line_feed
    )
    return F.split(normalized, "\n")


def has_content(line: Column) -> Column:
    """Check whether a line is neither blank nor a comment."""
    return line.rlike(f"^{_CONTENT_PATTERN}")


def first_content_line(text: Column) -> Column:
    """Return the header (first non-blank, non-comment line), or an empty string if absent."""
    return F.regexp_extract(text, _FIRST_CONTENT_LINE_PATTERN, 0)


def first_content_line_no(text: Column) -> Column:
    """Return the 1-based line number of the header."""
    preamble = F.regexp_extract(text, f"(?s)^(.*?){_FIRST_CONTENT_LINE_PATTERN}", 1)
    return F.size(split_lines(preamble))


def fields_of(line: Column) -> Column:
    """Split a line into comma-separated fields, preserving padding, quotes and empty fields."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    unescaped = F.replace(
        F.regexp_extract(field, f"^{_QUOTED_FIELD_PATTERN}", 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(field, f"^{_QUOTED_FIELD_PATTERN}", "")
    return F.when(field.contains('"'), F.concat(unescaped, suffix)).otherwise(field)


def normalize_column_name(field: Column) -> Column:
    """Unquote, trim and lowercase a header field, replacing each '-' and space with '_'."""
    trimmed = F.regexp_replace(unquote(field), r"^\s+|\s+\z", "")
    return F.translate(F.lower(trimmed), "- ", "__")


def find_column_index(header: Column, keyword: str) -> Column:
    """Return the 0-based index of the first field containing `keyword` (ignoring case), or -1."""
    matches = F.transform(
        header, lambda field: field.rlike(f"(?i){re.escape(keyword)}")
    )
    return (F.array_position(matches, True) - 1).cast("int")


def number_in(text: Column) -> Column:
    """Parse a number with optional padding, sign, fraction and exponent as a double, else null.

    A plain cast would also accept `NaN`, `inf`, `1d` and hexadecimal numbers.
    """
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
