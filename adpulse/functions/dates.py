"""Day ranges over ``yyyy-MM-dd`` partition strings."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\Z")


def parse_day(text: str) -> datetime.date:
    """A ``yyyy-MM-dd`` string as a date; anything else raises ``ValueError``."""
    if not isinstance(text, str) or not _DAY.match(text):
        raise ValueError(f"not a yyyy-MM-dd day: {text!r}")
    return datetime.datetime.strptime(text, "%Y-%m-%d").date()


def check_range(begin: str, end: str) -> tuple[datetime.date, datetime.date]:
    """Both days parsed, raising when either is bad or the range is reversed."""
    b, e = parse_day(begin), parse_day(end)
    if b > e:
        raise ValueError(f"day range is reversed: {begin} > {end}")
    return b, e


def range_days(begin: str, end: str) -> list[str]:
    """Days ``begin <= d < end``, or just ``begin`` when both are equal."""
    b, e = check_range(begin, end)
    if b == e:
        return [begin]
    return [(b + datetime.timedelta(days=i)).isoformat() for i in range((e - b).days)]


def in_range(begin: str, end: str, day_col: str = "bdp_day") -> Column:
    """One range predicate on the day column, prunable at the scan."""
    b, _ = check_range(begin, end)
    c = F.col(day_col)
    if begin == end:
        return c == F.lit(begin)
    return (c >= F.lit(begin)) & (c < F.lit(end))
