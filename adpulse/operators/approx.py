"""Approximate aggregates with stated error bounds.

Distinct counts use the HyperLogLog sketches of Apache DataSketches
(``hll_sketch_agg``), which hold exact hash coupons while a group is small and
switch to 2^14 registers (about 0.8% standard error) when it grows, so small
groups are exact and large ones stay within a few percent.  Quantiles use
Spark's mergeable quantile summaries (``percentile_approx``).  Both are
partial aggregates, so a hot group is summarised on every task before the
shuffle.  Frequent items come from Spark's mergeable sketches (``approx_top_k``), whose
estimates exceed the true count by at most 3.5 N over the size of their table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Log2 of the register count of distinct-count sketches.
DISTINCT_LG_K = 14
# Quantile summaries keep ranks within 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def distinct_sketch(c: str | Column, lg_k: int = DISTINCT_LG_K) -> Column:
    """Mergeable distinct-count sketch of string column ``c`` (NULLs ignored); combine with
    ``hll_union_agg``.  Sketches skip empty strings, so every value gets the same prefix."""
    return F.hll_sketch_agg(F.concat(F.lit("="), c), lg_k)


def approx_distinct(c: str | Column, lg_k: int = DISTINCT_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``c``."""
    return F.hll_sketch_estimate(distinct_sketch(c, lg_k))


def approx_quantiles(c: str | Column, qs: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Values of ``c`` whose ranks lie within ``n / accuracy`` of the exact quantiles."""
    return F.percentile_approx(c, qs, accuracy)


def frequent_items(df: DataFrame, col: str, support: float, error: float) -> DataFrame:
    """``(item, occurrences)`` for the frequent values of string column ``col``.

    Every value occurring at least ``support * N`` times is reported, nothing under
    ``(support - error / 2) * N`` is, and each estimate is at most ``error * N / 2`` above
    the true count (N = non-NULL values).  One pass over the data; a task's sketch tracks
    about ``7 / error`` values, of which Spark allows a million.
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    tracked = math.ceil(7.0 / error)
    most = math.ceil(1.0 / (support - error / 2.0))
    values = df.select(F.col(col).cast("string").alias("item")).where(F.col("item").isNotNull())
    top = values.agg(F.expr(f"approx_top_k(item, {most}, {tracked})").alias("top"), F.count("item").alias("n"))
    return top.select("n", F.inline("top")).where(F.col("count") >= F.lit(support) * F.col("n")).select(
        F.col("item").alias(col), F.col("count").alias("occurrences"))
