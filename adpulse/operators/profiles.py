"""Weighted audience profiles: per-user tag sums, their text form and roll-ups.

A profile is ``(user_id, day, tags)`` where ``tags`` is an
``array<struct<tag string, weight bigint>>`` sorted by tag.  Aggregations
always reduce on ``(user, day, tag)`` first, so the map-side partial
aggregate absorbs hot users (such as the shared anonymous id) before the
shuffle, and only one short list per user and day is ever built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.dates import in_range
from adpulse.storage import cut_lineage


def entries(profiles: DataFrame, keys: Sequence[str] = ("user_id", "day")) -> DataFrame:
    """One row per tag entry: ``keys`` plus ``tag`` and ``weight``."""
    return profiles.select(*keys, F.inline("tags"))


def sum_tags(tagged: DataFrame, user_col: str = "user_id", day_col: str = "day",
             tags_col: str = "tags") -> DataFrame:
    """Profiles from rows carrying ``array<string>`` tags (each entry weighs 1)."""
    counts = tagged.select(F.col(user_col).alias("user_id"), F.col(day_col).alias("day"),
                           F.explode(tags_col).alias("tag")).groupBy("user_id", "day", "tag").agg(
        F.count(F.lit(1)).alias("weight"))
    return nest(counts)


def sum_weights(weighted: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """One profile per key from rows carrying ``(tag, weight)`` entries."""
    return nest(entries(weighted, keys).groupBy(*keys, "tag").agg(F.sum("weight").alias("weight")), keys)


def nest(entries_df: DataFrame, keys: Sequence[str] = ("user_id", "day")) -> DataFrame:
    """Collect ``(tag, weight)`` rows into one sorted tag list per key."""
    return entries_df.groupBy(*keys).agg(F.array_sort(F.collect_list(
        F.struct(F.col("tag"), F.col("weight").cast("long").alias("weight")))).cast(
        "array<struct<tag:string,weight:bigint>>").alias("tags"))


def _pair_text(e: Column) -> Column:
    return F.concat(F.lit("("), F.coalesce(e["tag"], F.lit("null")), F.lit(","),
                    F.coalesce(e["weight"].cast("string"), F.lit("null")), F.lit(")"))


def format_profiles(profiles: DataFrame, keys: Sequence[str] = ("user_id", "day")) -> DataFrame:
    """``keys`` plus ``tags_text``: ``(tag,weight)`` pairs sorted by tag then weight."""
    text = F.array_join(F.transform(F.array_sort("tags"), _pair_text), ",")
    return profiles.select(*keys, F.coalesce(text, F.lit("")).alias("tags_text"))


def tag_reach(profiles: DataFrame) -> DataFrame:
    """Per day and tag: distinct users holding the tag and the sum of its weights."""
    per_user = entries(profiles).groupBy("day", "tag", "user_id").agg(
        F.sum("weight").alias("w"))
    return per_user.groupBy("day", "tag").agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("total_weight"))


def rollup(profiles: DataFrame, begin: str, end: str) -> DataFrame:
    """Per user and tag over ``[begin, end)`` (or the single day ``begin == end``):
    summed weight and the number of days carrying the tag."""
    window = profiles.where(in_range(begin, end, "day"))
    per_day = entries(window).groupBy("user_id", "tag", "day").agg(F.sum("weight").alias("w"))
    return per_day.groupBy("user_id", "tag").agg(
        F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("weight"),
        F.count(F.lit(1)).alias("days"))


def add_weights(profiles: DataFrame, weights: DataFrame) -> DataFrame:
    """Profiles with further ``(user_id, day, tag, weight)`` added to their tag weights.

    Users and days without further weights keep their profile as it is; those without a
    profile get one.
    """
    touched = weights.select(F.col("user_id").alias("__user"), F.col("day").alias("__day")).distinct()
    same = F.col("user_id").eqNullSafe(F.col("__user")) & F.col("day").eqNullSafe(F.col("__day"))
    sums = entries(profiles.join(touched, same, "left_semi")).unionByName(weights).groupBy(
        "user_id", "day", "tag").agg(F.sum(F.coalesce("weight", F.lit(0))).alias("weight"))
    return profiles.join(touched, same, "left_anti").select("user_id", "day", "tags").unionByName(nest(sums))


def _totals(rows: DataFrame) -> DataFrame:
    """Per user of ``rows`` (``user_id``, ``tags``): number of rows, and the tag weights
    summed and sorted by tag."""
    # Each row adds one entry that counts it, so users without tags stay and one pass is enough.
    row = F.struct(F.lit(True).alias("is_row"), F.lit(None).cast("string").alias("tag"),
                   F.lit(1).cast("long").alias("weight"))
    tags = F.transform("tags", lambda t: F.struct(F.lit(False).alias("is_row"), t["tag"].alias("tag"),
                                                  F.coalesce(t["weight"], F.lit(0)).cast("long").alias("weight")))
    sums = rows.select("user_id", F.inline(F.concat(F.array(row), F.coalesce(tags, F.array())))).groupBy(
        "user_id", "is_row", "tag").agg(F.sum("weight").alias("weight"))
    return sums.groupBy("user_id").agg(
        F.sum(F.when(F.col("is_row"), F.col("weight"))).alias("rows"),
        F.array_sort(F.collect_list(F.when(~F.col("is_row"), F.struct("tag", "weight")))).alias("tags"))


def compare_profiles(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Every user of either side with both tag lists, and whether these are equal.

    Both sides hold ``(user_id, tags)`` with weighted tags and any number of rows per
    user; ``log_rows`` counts the rebuilt side's rows.  A side without the user is NULL.
    """
    left = _totals(rebuilt).withColumnsRenamed({"rows": "log_rows", "tags": "rebuilt_tags"})
    right = _totals(stored).select("user_id", F.col("tags").alias("stored_tags"))
    return left.join(right, "user_id", "full").select(
        "user_id", F.coalesce("log_rows", F.lit(0)).cast("long").alias("log_rows"), "rebuilt_tags", "stored_tags",
        F.coalesce(F.col("rebuilt_tags") == F.col("stored_tags"), F.lit(False)).alias("same"))


def lookalikes(profiles: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(user_id, similarity)`` for every profiled user outside ``seeds`` (``user_id``).

    The model vector sums the seeds' tag vectors, each scaled to length 1; similarity is
    its cosine with the user's own vector, 0 where either is zero or missing.
    """
    weight = F.when(F.col("tag").isNotNull(), F.coalesce("weight", F.lit(0))).otherwise(F.lit(0))
    vectors = profiles.select("user_id", F.inline_outer("tags")).groupBy("user_id", "tag").agg(
        F.sum(weight).cast("double").alias("w"))
    of_seeds = vectors.join(seeds.select("user_id").distinct(), "user_id", "left_semi")
    length = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("user_id")))
    model = cut_lineage(of_seeds.withColumn("length", length).where(F.col("length") > 0).groupBy("tag").agg(
        F.sum(F.col("w") / F.col("length")).alias("m")))
    model_length = model.agg(F.sqrt(F.sum(F.col("m") * F.col("m")))).first()[0] or 1.0
    scored = vectors.join(seeds.select("user_id").distinct(), "user_id", "left_anti").join(
        model, "tag", "left").groupBy("user_id").agg(
        F.sum(F.col("w") * F.coalesce("m", F.lit(0.0))).alias("dot"),
        F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    return scored.select("user_id", F.when(F.col("length") > 0, F.col("dot") / F.col("length") / F.lit(
        model_length)).otherwise(F.lit(0.0)).alias("similarity"))
