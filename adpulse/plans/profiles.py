"""Audience-profile jobs: build daily profiles from the bid log, keep them in a
day-partitioned store, and read the store back as text, reach and roll-ups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.funnel import conditions
from adpulse.functions.ids import ID_COLUMNS, primary_user_id
from adpulse.functions.text import valid_day
from adpulse.operators import profiles as ops
from adpulse.operators import segments
from adpulse.operators.tags import TagFamily, tag_events, weighted_tags
from adpulse.plans.reports import load_apps, load_log
from adpulse.plans import sqlparts as q
from adpulse.plans.tagging import load_cache, load_stopwords, tagged_rows_sql
from adpulse.schemas import PROFILE_SCHEMA
from adpulse.sources.lookups import APP_CATEGORY_FIELD, app_dictionary
from adpulse.sources.sinks import read_day_table, write_days, write_parquet
from adpulse.sources.tables import read_lines, read_table, table_path
from adpulse.storage import output_dir

# Columns of the bid log that the tag families and the user id need.
TAG_INPUT_COLUMNS = [
    "requestdate", "callbackdate", "adspacetype", "adspacetypename", "appid", "appname",
    "client", "networkmannername", "ispname", "provincename", "cityname", "keywords",
    "lat", "long",
    "imei", "mac", "idfa", "openudid", "androidid", "imeimd5", "macmd5", "idfamd5",
    "openudidmd5", "androididmd5", "imeisha1", "macsha1", "idfasha1", "openudidsha1",
    "androididsha1",
]


def load_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored profile table."""
    return read_table(spark, data_dir, "profile_store", PROFILE_SCHEMA)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """A day-partitioned profile store, with ``day`` kept as a string."""
    return read_day_table(spark, store_path, PROFILE_SCHEMA).select("user_id", "day", "tags")


def profile_day() -> F.Column:
    """A row's profile day: its event day, else its arrival day (both ``yyyy-MM-dd``)."""
    return F.coalesce(valid_day("requestdate"), valid_day("callbackdate"))


def tag_users(log: DataFrame, apps: DataFrame, stopwords: DataFrame, cache: DataFrame,
              day: F.Column) -> DataFrame:
    """``(user_id, day, tags)`` per row of ``log``, all six tag families in one scan."""
    rows = log.select(*TAG_INPUT_COLUMNS, day.alias("__day"))
    return tag_events(rows, apps, stopwords, cache).select(
        primary_user_id().alias("user_id"), F.col("__day").alias("day"), "tags")


def tagged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(user_id, day, tags)`` per bid-log row of a data folder."""
    return tag_users(load_log(spark, data_dir), load_apps(spark, data_dir, keep_trailing=False),
                     load_stopwords(spark, data_dir), load_cache(spark, data_dir), profile_day())


def write_profiles(profiles: DataFrame, store_path: str, days=None) -> None:
    """Replace the profiles' days in the store (other days keep their files),
    sorted by user within each day's files."""
    write_days(profiles.select("user_id", "tags", "day"), store_path, days, day_col="day",
               sort_by=["user_id"], schema=PROFILE_SCHEMA)


def daily_user_profiles(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Tag every row, sum tag weights per user and day, and store one profile per
    user and day; returns the stored days read back from the store."""
    store_path = store_path or f"{output_dir(spark, 'profiles')}/profile_store"
    profiles = ops.sum_tags(tagged_users(spark, data_dir))
    write_profiles(profiles, store_path)
    return read_store(spark, store_path)


def profile_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored profile as one line of ``(tag,weight)`` pairs sorted by tag."""
    return ops.format_profiles(load_store(spark, data_dir))


PROFILE_TEXT_SQL = """SELECT user_id, day, coalesce(array_to_string(list_transform(list_sort(tags),
  lambda x: '(' || coalesce(x.tag, 'null') || ',' || coalesce(x.weight::VARCHAR, 'null') || ')'),
  ','), '') AS tags_text FROM profile_store"""


def audience_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and total weight per tag and stored day."""
    return ops.tag_reach(load_store(spark, data_dir))


AUDIENCE_REACH_SQL = """SELECT day, t.tag AS tag, count(DISTINCT user_id)::BIGINT AS users,
  coalesce(sum(t.weight), 0)::BIGINT AS total_weight
FROM (SELECT user_id, day, unnest(tags) AS t FROM profile_store) GROUP BY 1, 2"""


def profile_rollup(spark: SparkSession, data_dir: str, begin: str, end: str) -> DataFrame:
    """Each user's tag weights and tag days over ``[begin, end)`` of the store."""
    return ops.rollup(load_store(spark, data_dir), begin, end)


def profile_rollup_sql(begin: str, end: str) -> str:
    """Reference SQL of ``profile_rollup`` for a day range."""
    cond = f"day = '{begin}'" if begin == end else f"day >= '{begin}' AND day < '{end}'"
    return f"""SELECT user_id, t.tag AS tag, coalesce(sum(t.weight), 0)::BIGINT AS weight,
  count(DISTINCT day)::BIGINT AS days
FROM (SELECT user_id, day, unnest(tags) AS t FROM profile_store WHERE {cond}) GROUP BY 1, 2"""


# The day range that the roll-up's SQL states.
SQL_BEGIN, SQL_END = "2026-02-22", "2026-03-08"
PROFILE_ROLLUP_SQL = profile_rollup_sql(SQL_BEGIN, SQL_END)


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profiled user who has not clicked, scored by how closely their tags
    resemble those of users who have."""
    clicked = conditions()[0]["clicks"]
    clickers = load_log(spark, data_dir).where(clicked).select(
        primary_user_id(anonymous=None).alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    return ops.lookalikes(load_store(spark, data_dir), clickers)


_USER_ID = "coalesce(" + ", ".join(
    f"CASE WHEN {q.not_blank(c)} THEN '{p}' || {c} END" for c, p in ID_COLUMNS) + ")"

LOOKALIKE_SQL = f"""WITH clickers AS (
  SELECT DISTINCT {_USER_ID} AS user_id FROM ad_log WHERE requestmode = 3 AND iseffective = 1),
weights AS (
  SELECT user_id, t.tag AS tag, sum(coalesce(t.weight, 0))::DOUBLE AS w
  FROM (SELECT user_id, unnest(tags) AS t FROM profile_store) WHERE t.tag IS NOT NULL GROUP BY 1, 2),
norms AS (SELECT user_id, sqrt(sum(w * w)) AS norm FROM weights GROUP BY 1),
model AS (
  SELECT tag, sum(w / norm) AS m FROM weights JOIN norms USING (user_id) JOIN clickers USING (user_id)
  WHERE norm > 0 GROUP BY 1),
dots AS (SELECT user_id, sum(w * m) AS dot FROM weights JOIN model USING (tag) GROUP BY 1)
SELECT u.user_id, CASE WHEN norm > 0 AND dot IS NOT NULL
    THEN dot / norm / (SELECT sqrt(sum(m * m)) FROM model) ELSE 0.0 END::DOUBLE AS similarity
FROM (SELECT DISTINCT user_id FROM profile_store) u LEFT JOIN norms USING (user_id) LEFT JOIN dots USING (user_id)
WHERE u.user_id NOT IN (SELECT user_id FROM clickers WHERE user_id IS NOT NULL)"""


def app_category_tags(spark: SparkSession, data_dir: str, weight: int) -> TagFamily:
    """``CAT`` tags: the category that the app dictionary gives a row's app."""
    categories = app_dictionary(read_lines(spark, table_path(data_dir, "app_dict_lines")), keep_trailing=False,
                                field=APP_CATEGORY_FIELD, out="category")
    return TagFamily(lambda: F.when(F.col("category") != "", F.array(F.concat(F.lit("CAT"), "category"))),
                     weight, categories, "appid")


def custom_tag_profiles(spark: SparkSession, data_dir: str, families: Sequence[TagFamily]) -> DataFrame:
    """One profile per user over the whole log: the built-in tags and the caller's ``families``."""
    tagged = weighted_tags(load_log(spark, data_dir).select(*TAG_INPUT_COLUMNS),
                           load_apps(spark, data_dir, keep_trailing=False), load_stopwords(spark, data_dir),
                           load_cache(spark, data_dir), families)
    return ops.sum_weights(tagged.select(primary_user_id().alias("user_id"), "tags"))


CATEGORY_WEIGHT = 2

CATEGORY_PROFILES_SQL = f"""WITH lines AS (
  SELECT row_number() OVER () AS pos, string_split_regex(regexp_replace(line, '[ \t\n\x0b\f\r]+$', ''),
    '[ \t\n\x0b\f\r]') AS f FROM app_dict_lines),
categories AS (SELECT f[5] AS appid, max_by(f[4], pos) AS category FROM lines WHERE len(f) >= 5 GROUP BY 1),
entries AS (
  SELECT user_id, unnest(tags) AS tag, 1 AS weight FROM {tagged_rows_sql(True)}
  UNION ALL
  SELECT coalesce({_USER_ID}, '其他'), 'CAT' || category, {CATEGORY_WEIGHT} FROM ad_log JOIN categories USING (appid)
  WHERE category <> '')
SELECT user_id, list_sort(list({{'tag': tag, 'weight': weight}})) AS tags
FROM (SELECT user_id, tag, sum(weight)::BIGINT AS weight FROM entries GROUP BY 1, 2) GROUP BY 1"""


def profile_store_daily_rebuild(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """Rebuild the profiles of one event day from its log rows and set them beside the
    stored ones, to find users whose stored profile is missing, stale or without log rows."""
    log = load_log(spark, data_dir).where(F.col("requestdate").startswith(day))
    tagged = tag_users(log, load_apps(spark, data_dir, keep_trailing=False), load_stopwords(spark, data_dir),
                       load_cache(spark, data_dir), F.lit(day))
    weighed = tagged.withColumn("tags", F.transform("tags", lambda t: F.struct(
        t.alias("tag"), F.lit(1).cast("long").alias("weight"))))
    return ops.compare_profiles(weighed, load_store(spark, data_dir).where(F.col("day") == day))


def profile_rebuild_sql(day: str) -> str:
    """Reference SQL of ``profile_store_daily_rebuild`` for one day."""
    def side(rows: str) -> str:
        return f"""(SELECT u.user_id, u.n, coalesce(t.tags, []) AS tags
  FROM (SELECT user_id, count(*)::BIGINT AS n FROM {rows} GROUP BY 1) u LEFT JOIN (
    SELECT user_id, list_sort(list({{'tag': tag, 'weight': weight}})) AS tags
    FROM (SELECT user_id, e.tag AS tag, sum(coalesce(e.weight, 0))::BIGINT AS weight
          FROM (SELECT user_id, unnest(tags) AS e FROM {rows}) GROUP BY 1, 2) GROUP BY 1) t USING (user_id))"""
    return f"""WITH log_side AS (
  SELECT user_id, list_transform(tags, lambda t: {{'tag': t, 'weight': 1}}) AS tags
  FROM {tagged_rows_sql(True)} WHERE starts_with(requestdate, '{day}')),
store_side AS (SELECT user_id, tags FROM profile_store WHERE day = '{day}')
SELECT user_id, coalesce(r.n, 0) AS log_rows, r.tags AS rebuilt_tags, s.tags AS stored_tags,
  coalesce(r.tags = s.tags, false) AS same
FROM {side('log_side')} r FULL JOIN {side('store_side')} s USING (user_id)"""


def upsert_profile_day(batch: DataFrame, store_path: str, day: str) -> DataFrame:
    """Rewrite day ``day`` of the store from ``batch`` (``user_id``, ``tags``).

    The day afterwards holds exactly one row per batch user with tags sorted by
    tag; earlier rows of that day are gone; other days' files are untouched.
    Writing the same batch twice gives the same store.
    """
    rows = batch.select("user_id", F.array_sort("tags").alias("tags"), F.lit(day).alias("day"))
    write_profiles(rows, store_path, days=[day])
    return read_store(spark=batch.sparkSession, store_path=store_path)


def daily_profiles_sql() -> str:
    """The profiles built from the log: one sorted tag list per user and profile day."""
    day = f"coalesce({q.VALID_DAY}, {q.VALID_DAY.replace('requestdate', 'callbackdate')})"
    return f"""(SELECT user_id, day, list_sort(list({{'tag': tag, 'weight': weight}})) AS tags
FROM (SELECT user_id, day, tag, count(*)::BIGINT AS weight FROM (
        SELECT user_id, {day} AS day, unnest(tags) AS tag FROM {tagged_rows_sql(True)})
      GROUP BY 1, 2, 3)
GROUP BY 1, 2)"""


DAILY_PROFILES_SQL = f"SELECT user_id, day, tags FROM {daily_profiles_sql()}"


def audience_segments(spark: SparkSession, data_dir: str, k: int, centres_out: str | None = None) -> DataFrame:
    """Divide all profiled users into ``k`` segments with similar tags; the centres are saved, so
    that ``segments.place_users`` can place later users."""
    placed, middle = segments.segment_users(segments.tag_vectors(load_store(spark, data_dir)), k)
    write_parquet(middle, centres_out or f"{output_dir(spark, 'audience_segments')}/centres")
    return placed
