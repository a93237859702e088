"""Device identifiers: the fifteen id columns and their type prefixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.text import not_blank

# Raw, MD5 and SHA-1 forms of the five identifier kinds, in priority order,
# each with the prefix that marks its kind.
ID_COLUMNS: list[tuple[str, str]] = [
    ("imei", "IM"), ("mac", "MC"), ("idfa", "ID"), ("openudid", "OD"), ("androidid", "AD"),
    ("imeimd5", "IM"), ("macmd5", "MC"), ("idfamd5", "ID"), ("openudidmd5", "OD"),
    ("androididmd5", "AD"),
    ("imeisha1", "IM"), ("macsha1", "MC"), ("idfasha1", "ID"), ("openudidsha1", "OD"),
    ("androididsha1", "AD"),
]

# User id given to rows that carry no identifier ("other").
ANONYMOUS_USER = "其他"


def _prefixed() -> list[Column]:
    return [F.when(not_blank(c), F.concat(F.lit(p), F.col(c))) for c, p in ID_COLUMNS]


def primary_user_id(anonymous: str | None = ANONYMOUS_USER) -> Column:
    """First non-blank identifier with its prefix; ``anonymous`` when the row has none."""
    parts = _prefixed()
    if anonymous is not None:
        parts.append(F.lit(anonymous))
    return F.coalesce(*parts)


def all_user_ids() -> Column:
    """Every non-blank identifier with its prefix, in priority order; may be empty."""
    return F.array_compact(F.array(*_prefixed()))
