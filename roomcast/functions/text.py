"""Text helpers shared by the parsers.

Spark's ``trim`` removes ASCII spaces only; booking registers contain tabs,
no-break spaces and ideographic spaces, so trimming uses the Unicode
White_Space set spelled out as an explicit character class (the same class
works in Java regular expressions and in RE2).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
NON_WHITESPACE_CLASS = WHITESPACE_CLASS.replace("[", "[^", 1)
OUTER_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# Thai digits zero to nine and their ASCII counterparts.
THAI_DIGITS = "๐๑๒๓๔๕๖๗๘๙"
ASCII_DIGITS = "0123456789"


def utrim(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(col, OUTER_WHITESPACE, "")


def thai_to_ascii_digits(col: Column) -> Column:
    """Replace Thai digits with ASCII digits so casts and ``\\d`` see them."""
    return F.translate(col, THAI_DIGITS, ASCII_DIGITS)


def is_blank(col: Column) -> Column:
    """True when the text is null or holds only white space."""
    return col.isNull() | ~col.rlike(NON_WHITESPACE_CLASS)


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value`` (single quotes and backslashes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_map(pairs: list[tuple[str, object]]) -> str:
    """A Spark SQL ``map(...)`` literal from (text key, value) pairs."""
    items = []
    for k, v in pairs:
        items += [sql_string(k), sql_string(v) if isinstance(v, str) else repr(v)]
    return "map(" + ", ".join(items) + ")"
