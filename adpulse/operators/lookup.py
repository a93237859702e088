"""Joins against lookup tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Word lists at or below this size are compiled into the plan as a literal set.
LITERAL_SET_LIMIT = 50_000


def lookup_side(df: DataFrame) -> DataFrame:
    """``df`` as the small side of a join: Spark broadcasts it if its bytes are within
    ``spark.sql.autoBroadcastJoinThreshold``, and else splits hot keys of the other side."""
    return spread_evenly(df)


def small_word_list(words: DataFrame, col: str = "word",
                    limit: int = LITERAL_SET_LIMIT) -> list[str] | None:
    """The distinct words as a Python list when there are at most ``limit`` of them, else None."""
    rows = words.select(col).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return [r[0] for r in rows if r[0] is not None]


def spread_evenly(df: DataFrame) -> DataFrame:
    """``df`` dealt out evenly, so that a join on it shuffles both sides anew.  Adaptive
    execution splits a hot key only in such joins, not where one side, such as a grouped
    result, still lies by its key."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
