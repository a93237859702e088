"""Blank tests, Java-style number coercion and date validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value is blank when it is NULL, empty or made only of white space
# (Java's notion of white space, which includes tab and the ideographic space).
_NON_BLANK = r"[^\s\p{javaWhitespace}]"

# Patterns end in \z (the very end), not $, which would also accept a value
# followed by a final line break such as the "\r" of a Windows line ending.
# Java integer syntax: optional sign, ASCII digits only, no padding.
_INT_SYNTAX = r"^[+-]?[0-9]+\z"
# Java floating-point syntax after trimming control characters and spaces.
_DOUBLE_SYNTAX = r"^[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)\z"
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"

DATE_SYNTAX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_SYNTAX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def col_of(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def not_blank(c: str | Column) -> Column:
    """True when the string holds a non-white-space character; NULL counts as blank."""
    return F.coalesce(col_of(c).rlike(_NON_BLANK), F.lit(False))


def is_blank(c: str | Column) -> Column:
    """True when the string is NULL, empty or only white space."""
    return ~not_blank(c)


def to_int_or_zero(c: str | Column) -> Column:
    """Parse a string the way Java's ``Integer.parseInt`` does; failures and overflow give 0."""
    s = col_of(c)
    return F.coalesce(F.when(s.rlike(_INT_SYNTAX), s.try_cast("int")), F.lit(0))


def to_double_or_zero(c: str | Column) -> Column:
    """Parse a string the way Java's ``Double.parseDouble`` does (padding allowed); failures give 0.0."""
    s = F.regexp_replace(col_of(c), _EDGE_CONTROL, "")
    return F.coalesce(F.when(s.rlike(_DOUBLE_SYNTAX), s.try_cast("double")), F.lit(0.0))


def decimal_or_zero(c: str | Column) -> Column:
    """Read a coordinate-like string as a double; NULL, empty or unparseable gives 0.0."""
    return F.coalesce(col_of(c).try_cast("double"), F.lit(0.0))


def valid_day(c: str | Column) -> Column:
    """The first 10 characters when they form a real ``yyyy-MM-dd`` date, else NULL."""
    d = F.substring(col_of(c), 1, 10)
    return F.when(d.rlike(DATE_SYNTAX) & F.try_to_date(d, "yyyy-MM-dd").isNotNull(), d)


def valid_hour(c: str | Column) -> Column:
    """``yyyy-MM-dd HH`` when the whole string is a real ``yyyy-MM-dd HH:mm:ss`` time, else NULL."""
    s = col_of(c)
    ok = s.rlike(TIME_SYNTAX) & F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd").isNotNull()
    return F.when(ok, F.substring(s, 1, 13))
