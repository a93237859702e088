"""Mixing sources to target weights by systematic sampling.

Each source gets a share of the mix by its weight, but at most ``MOST_COPIES``
times its own size; what a small source cannot take is dealt out again by weight.
Within a source every document has the same expected number of copies.  Their
running sum, with one random offset per source, crosses integers; a document is
taken once for each integer that falls on it.  Documents are summed in order of
size, so that sizes are sampled evenly and the words taken stay near the target.

A document's size is its number of words; null and blank texts have size 0 and
are sampled like others.  Null sources form one source, last in order.  Repeated
rows are sampled one by one.  Columns of the input named like a result column are
replaced.  Runs with the same seed over the same rows agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.tables import BLANK_RUN, documents

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
SLICES = 64
MIX_COLUMNS = ["size", "source_size", "target", "copies"]


def word_count(text: Column) -> Column:
    """Words of a text, counted by their first characters."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``sizes`` (source, source_size, ...: a row per source) with ``target``.

    With sources ordered by the size they have per weight, the ones that meet
    their bound come first; ``level`` is what the others get per weight."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    most = F.col("source_size") * float(MOST_COPIES)
    ordered = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    rest = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum(most).over(before), F.lit(0.0))
             ) / F.sum("weight").over(rest)
    met = sizes.withColumn("weight", weight).withColumn("level", level)
    open_ = F.max(F.when(F.col("level") * F.col("weight") <= most, F.col("level"))).over(everything)
    return met.withColumn("target", F.least(most, F.coalesce(open_ * F.col("weight"), most))).drop("weight", "level")


def mix(docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
        seed: int = 17) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the number of
    times that the mix takes the row.

    The running sum is cut into slices by source, size and a hash of the row's id.
    A slice's start comes from a table of counts with a row for each slice; only the
    rows of one slice are sorted together, however many a source has."""
    place = ["__source", "__band", "__part"]
    sized = docs.withColumn("size", F.coalesce(size, F.lit(0)).cast("long")).withColumns({
        "__source": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")),
        "__band": F.floor(8 * F.log2(F.col("size") + 1)).cast("int"),
        "__part": F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int")})
    slices = sized.groupBy(*place).agg(F.count(F.lit(1)).alias("__rows"), F.sum("size").alias("__size"))
    sources = slices.groupBy("__source").agg(F.sum("__size").alias("source_size")).withColumn(
        "source", F.when(F.col("__source") != "", F.col("__source")))
    sources = source_targets(sources, weights, share).drop("source").withColumn(
        "__rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    before = Window.partitionBy("__source").orderBy("__band", "__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("__before", F.coalesce(F.sum("__rows").over(before), F.lit(0))).drop(
        "__rows", "__size").join(sources, "__source")
    in_slice = Window.partitionBy(*place).orderBy("size", "doc_id", F.xxhash64(*[F.col(c) for c in docs.columns]))
    placed = sized.withColumn("__n", F.row_number().over(in_slice)).join(starts, place)
    offset = F.pmod(F.xxhash64(F.lit(seed), "__source"), F.lit(1 << 30)) / float(1 << 30)
    reached = lambda n: F.floor(offset + n * F.col("__rate"))
    last = F.col("__before") + F.col("__n")
    copies = F.least(reached(last) - reached(last - 1), F.ceil("__rate"))
    return placed.withColumn("copies", copies).select(
        *[c for c in docs.columns if c not in MIX_COLUMNS], *MIX_COLUMNS)


def take(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as ``copies`` says."""
    return (mixed.where("copies > 0").withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .drop("__copy"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each document, in words, beside its source's target."""
    docs = documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("n_words"))
    return mix(docs, F.col("n_words")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
