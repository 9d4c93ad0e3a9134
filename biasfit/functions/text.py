"""String helpers for the ``::``-delimited rating and catalog formats.

All of them are built-in column expressions so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "::"

# Patterns for the textual forms the parsers accept. They end with \z, since $ also
# matches before a final line end.
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
UNSIGNED_INTEGER = r"^[0-9]+\z"
MINUS_INTEGER = r"^-?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(line: Column | str) -> Column:
    """Drops one carriage return at the very end of a line."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def trim_blanks(text: Column | str) -> Column:
    """Removes spaces and tabs on both sides."""
    return F.regexp_replace(_col(text), r"^[ \t]+|[ \t]+\z", "")


def split_fixed(text: Column | str, pieces: int, sep: str = FIELD_SEPARATOR) -> list[Column]:
    """Splits into exactly ``pieces`` parts: the last keeps the remainder, and
    missing parts are the empty string."""
    parts = F.split(_col(text), sep, pieces)
    return [F.coalesce(F.get(parts, i), F.lit("")) for i in range(pieces)]


def to_long_if(text: Column, pattern: str) -> Column:
    """The text as a 64-bit integer when it matches ``pattern`` and fits, else null."""
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def signed_long(text: Column | str) -> Column:
    """Optional sign and decimal digits within 64 bits, after trimming spaces; else null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(SIGNED_INTEGER), t.try_cast("bigint"))


def double_text(value: Column | str) -> Column:
    """Shortest decimal text of a double with at least one digit after the point
    (4 gives '4.0', 3.25 gives '3.25'). Exact for ratings between 0.001 and 10^7."""
    return _col(value).cast("string")
