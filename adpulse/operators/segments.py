"""Users divided into segments with similar tags (k-means by cosine).

A user is one row with its vector as ``(tag, w)`` entries of length 1.  Centres are one row per
tag with a weight for each segment, so a round is two grouped sums: users and centres only ever
meet tag by tag, and neither the vectors nor the centres pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.operators.lookup import lookup_side
from adpulse.storage import cut_lineage

# A user is misplaced if another centre is closer by more than this cosine.
TOLERANCE = 1e-6
# Rounds end when at most this share of the users is misplaced.
MISPLACED_SHARE = 0.005
DEFAULT_MAX_ROUNDS = 100


def tag_vectors(profiles: DataFrame) -> DataFrame:
    """``(user_id, entries)``: each user's tag weights over all their profiles, scaled to length 1.
    NULL tags are skipped, NULL weights add nothing, and users whose weights are all zero are left out."""
    weights = profiles.select("user_id", F.inline("tags")).where(F.col("tag").isNotNull()).groupBy("user_id", "tag").agg(
        F.sum(F.coalesce("weight", F.lit(0))).cast("double").alias("w")).where("w != 0")
    users = weights.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("tag", "w"))).alias("entries"),
                                           F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    return users.select("user_id", F.transform("entries", lambda e: F.struct(
        e.tag.alias("tag"), (e.w / F.col("length")).alias("w"))).alias("entries"))


def _sums(values: list[Column]) -> Column:
    return F.array(*[F.coalesce(F.sum(v), F.lit(0.0)) for v in values])


def centres(users: DataFrame, k: int) -> DataFrame:
    """``(tag, centre)``: the weight of the tag in each segment's mean vector, scaled to length 1.
    ``users`` carry their ``segment``; rows without one are left out."""
    rows = users.where(F.col("segment").isNotNull()).select("segment", F.inline("entries"))
    sums = cut_lineage(rows.groupBy("tag").agg(_sums([F.when(F.col("segment") == i, F.col("w")) for i in range(k)]).alias("centre")))
    lengths = sums.agg(*[F.sqrt(F.sum(F.col("centre")[i] * F.col("centre")[i])) for i in range(k)]).first()
    return sums.select("tag", F.array(*[F.col("centre")[i] / F.lit(length or 1.0) for i, length in enumerate(lengths)]).alias("centre"))


def similarities(users: DataFrame, middle: DataFrame, k: int) -> DataFrame:
    """``users`` with ``cosines``, the similarity to each segment's centre."""
    keep = [F.first(c).alias(c) for c in users.columns if c not in ("user_id", "entries")]
    return users.select("*", F.explode("entries").alias("e")).drop("entries").withColumn("tag", F.col("e.tag")).join(
        lookup_side(middle), "tag", "left").groupBy("user_id").agg(
        F.sort_array(F.collect_list("e")).alias("entries"), *keep,
        _sums([F.col("e.w") * F.col("centre")[i] for i in range(k)]).alias("cosines"))


def closest(cosines: Column) -> Column:
    """Number of the segment with the highest similarity; the first one on a tie."""
    return (F.array_position(cosines, F.array_max(cosines)) - 1).cast("int")


def _different(users: DataFrame, n: int, *order: Column) -> list[str]:
    """The first ``n`` users in ``order`` whose vectors differ from each other."""
    rows = users.dropDuplicates(["vector"]).orderBy(*order, "vector").limit(n).select("user_id")
    return [r[0] for r in rows.collect()]


def _moved(users: DataFrame, movers: dict[str, int], otherwise: Column) -> Column:
    segment = otherwise
    for user, number in movers.items():
        segment = F.when(F.col("user_id") == user, F.lit(number)).otherwise(segment)
    return segment


def segment_users(vectors: DataFrame, k: int, max_rounds: int = DEFAULT_MAX_ROUNDS) -> tuple[DataFrame, DataFrame]:
    """``(user_id, segment, similarity)`` for every user, and the centres of the segments.

    Starts from ``k`` users with different vectors.  A segment that runs empty takes the user
    who fits their own segment worst."""
    users = cut_lineage(vectors.withColumn("vector", F.xxhash64("entries")))
    seeds = {user: number for number, user in enumerate(_different(users, k))}
    users = users.withColumn("segment", _moved(users, seeds, F.lit(None).cast("int")))
    for _ in range(max_rounds):
        middle = centres(users, k)
        own = F.get("cosines", F.col("segment"))
        placed = cut_lineage(similarities(users, middle, k).withColumn("similarity", own).withColumn(
            "misplaced", F.coalesce(F.array_max("cosines") - own > TOLERANCE, F.lit(True))))
        counts = placed.agg(F.count(F.lit(1)).alias("users"), F.count_if("misplaced").alias("misplaced"),
                            F.collect_set("segment").alias("used"), F.collect_set(closest(F.col("cosines"))).alias("next")).first()
        full = len(counts.used) == len(seeds)
        if full and counts.misplaced <= MISPLACED_SHARE * counts.users:
            return placed.select("user_id", "segment", "similarity"), middle
        empty = sorted(set(range(len(seeds))) - set(counts.next))
        movers = dict(zip(_different(placed, len(empty), F.array_max("cosines")), empty)) if empty else {}
        users = placed.select("user_id", "entries", "vector", _moved(placed, movers, closest(F.col("cosines"))).alias("segment"))
    raise RuntimeError(f"segments did not settle in {max_rounds} rounds")


def place_users(vectors: DataFrame, middle: DataFrame, k: int) -> DataFrame:
    """``(user_id, segment, similarity)`` of further users by saved centres."""
    return similarities(vectors, middle, k).select(
        "user_id", closest(F.col("cosines")).alias("segment"), F.array_max("cosines").alias("similarity"))
