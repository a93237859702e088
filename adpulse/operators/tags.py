"""Row tagging: tag families per bid-log row and their composition."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions import tags as tagf
from adpulse.functions.geo import DEFAULT_BOUNDS, with_log_cell
from adpulse.operators.lookup import lookup_side, small_word_list
from adpulse.storage import cut_lineage


@dataclass(frozen=True)
class TagFamily:
    """Tags of a caller's own: ``tags`` builds each row's list of them, after ``lookup`` (unique
    on ``on``) has been joined to the rows; each counts ``weight``."""
    tags: Callable[[], Column]
    weight: int = 1
    lookup: DataFrame | None = None
    on: str | None = None


def attach_business_areas(log: DataFrame, cache: DataFrame, lon_col: str = "lat",
                          lat_col: str = "long", bounds=DEFAULT_BOUNDS) -> DataFrame:
    """Add ``geohash`` (NULL out of bounds) and ``areas`` (the cell's cached names, else empty).

    The cache is unique on ``geohash``, so the row count is unchanged.
    """
    cells = with_log_cell(log, lon_col, lat_col, bounds)
    known = lookup_side(cache.select("geohash", F.col("areas").alias("__areas")))
    joined = cells.join(known, "geohash", "left")
    return joined.withColumn("areas", F.coalesce(F.col("__areas"), tagf.empty_tags())).drop(
        "__areas", "point_lon", "point_lat")


def with_app_dictionary(log: DataFrame, apps: DataFrame, out: str = "dict_appname") -> DataFrame:
    """Add the dictionary name of each row's app id."""
    d = lookup_side(apps.select("appid", F.col("appname").alias(out)))
    return log.join(d, "appid", "left")


def _always(w: Column) -> Column:
    return F.lit(True)


def remove_stopwords(df: DataFrame, words_col: str, stopwords: DataFrame, out: str,
                     keep: Callable[[Column], Column] | None = None) -> DataFrame:
    """Add ``out``: the words of ``words_col`` (in order, repeats kept) that pass ``keep``
    and are not exact stop words.

    A stop list of bounded size is compiled into the plan as a hash set.  A
    larger one is anti-joined against the exploded words, which are then
    regrouped per row in their original order; the rows are numbered and
    checkpointed once, so both sides of the regrouping join see the same ids
    even when tasks are recomputed.
    """
    keep = keep or _always
    words = small_word_list(stopwords)
    if words is not None:
        def passes(w: Column) -> Column:
            return keep(w) & ~w.isin(words) if words else keep(w)
        return df.withColumn(out, F.filter(F.col(words_col), passes))
    rid = cut_lineage(df.withColumn("__rid", F.monotonically_increasing_id()))
    exploded = rid.select("__rid", F.posexplode(words_col).alias("__pos", "__w")).where(
        F.col("__w").isNotNull() & keep(F.col("__w")))
    kept = exploded.join(stopwords.select(F.col("word").alias("__w")).distinct(), "__w", "left_anti")
    regrouped = kept.groupBy("__rid").agg(
        F.sort_array(F.collect_list(F.struct("__pos", "__w"))).alias("__kw"))
    return rid.join(regrouped, "__rid", "left").withColumn(
        out, F.coalesce(F.transform("__kw", lambda s: s["__w"]), tagf.empty_tags())).drop(
        "__rid", "__kw")


def _keyword_length_ok(w: Column) -> Column:
    return F.length(w).between(tagf.KEYWORD_MIN_LEN, tagf.KEYWORD_MAX_LEN)


def with_kept_keywords(log: DataFrame, stopwords: DataFrame, out: str = "kept_words") -> DataFrame:
    """Add ``out``: keyword words of 3 to 8 code points that are not stop words, in order."""
    return remove_stopwords(log.withColumn("__words", tagf.keyword_words()), "__words", stopwords,
                            out, _keyword_length_ok).drop("__words")


def tag_events(log: DataFrame, apps: DataFrame, stopwords: DataFrame,
               cache: DataFrame | None = None) -> DataFrame:
    """All tag families of a row in one scan: slot, app, business area (when a cache
    is given), device, location and keywords."""
    df = with_app_dictionary(log, apps)
    if cache is not None:
        df = attach_business_areas(df, cache)
    df = with_kept_keywords(df, stopwords)
    families = [
        tagf.slot_tags(),
        tagf.app_tags(dictionary_name="dict_appname"),
        F.col("areas") if cache is not None else tagf.empty_tags(),
        tagf.device_tags(),
        tagf.location_tags(),
        F.transform("kept_words", lambda w: F.concat(F.lit("K"), w)),
    ]
    df = df.withColumn("tags", F.concat(*[F.coalesce(c, tagf.empty_tags()) for c in families]))
    return df.drop("dict_appname", "kept_words")


def weighted_tags(log: DataFrame, apps: DataFrame, stopwords: DataFrame, cache: DataFrame | None = None,
                  families: Sequence[TagFamily] = ()) -> DataFrame:
    """``tag_events`` with ``tags`` as ``(tag, weight)`` entries: the built-in ones weigh 1, those
    of the caller's ``families`` follow in their order."""
    def entries(tags: Column, weight: int) -> Column:
        return F.transform(F.coalesce(tags, tagf.empty_tags()), lambda t: F.struct(
            t.alias("tag"), F.lit(weight).cast("long").alias("weight")))

    rows = tag_events(log, apps, stopwords, cache).withColumn("tags", entries(F.col("tags"), 1))
    for family in families:
        if family.lookup is not None:
            rows = rows.join(lookup_side(family.lookup), family.on, "left")
            added = [c for c in family.lookup.columns if c != family.on]
        else:
            added = []
        rows = rows.withColumn("tags", F.concat("tags", entries(family.tags(), family.weight))).drop(*added)
    return rows


def exploded_tags(log: DataFrame, keys: Sequence[Column], apps: DataFrame, stopwords: DataFrame,
                  cache: DataFrame | None = None) -> DataFrame:
    """``keys`` and ``tag``, one row per tag of ``tag_events``.

    Stop words leave through an anti-join on the exploded rows, so a list of any size
    works, on streams too.
    """
    words = F.filter(tagf.keyword_words(), _keyword_length_ok)
    tagged = tag_events(log.withColumn("__candidates", words).withColumn("keywords", F.lit(None).cast("string")),
                        apps, stopwords.limit(0), cache)
    # A stop word is one line: with a line break in front, other tags never equal one.
    entries = F.concat(
        F.transform("tags", lambda t: F.struct(t.alias("tag"), F.concat(F.lit("\n"), t).alias("word"))),
        F.transform("__candidates", lambda w: F.struct(F.concat(F.lit("K"), w).alias("tag"), w.alias("word"))))
    return tagged.select(*keys, F.inline(entries)).join(
        lookup_side(stopwords.select("word").distinct()), "word", "left_anti").drop("word")
