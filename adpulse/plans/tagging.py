"""Tagging jobs: one output row per bid-log row with its tags or ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions import tags as tagf
from adpulse.functions.ids import all_user_ids as all_ids_col
from adpulse.functions.ids import primary_user_id
from adpulse.operators import tags as ops
from adpulse.plans import sqlparts as q
from adpulse.plans.reports import PRIMARY_ID_SQL, _ID_PAIRS, load_apps, load_log
from adpulse.sources.lookups import stopwords as parse_stopwords
from adpulse.sources.tables import read_lines, read_table, table_path


def load_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword stop list of a data folder."""
    return parse_stopwords(read_lines(spark, table_path(data_dir, "stopword_lines")))


def load_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business-area cache of a data folder."""
    return read_table(spark, data_dir, "area_cache")


def ad_slot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot-type and slot-name tags per log row."""
    return load_log(spark, data_dir).select("sessionid", tagf.slot_tags().alias("tags"))


SLOT_TAGS_EXPR = f"""list_filter([
  CASE WHEN adspacetype > 9 THEN 'LC' || adspacetype WHEN adspacetype >= 1 THEN 'LC0' || adspacetype END,
  CASE WHEN {q.not_blank('adspacetypename')} THEN 'LN' || adspacetypename END], lambda x: x IS NOT NULL)"""

AD_SLOT_TAGS_SQL = f"SELECT sessionid, {SLOT_TAGS_EXPR} AS tags FROM ad_log"


def app_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """App tag per log row, blank names filled from the dictionary."""
    log = load_log(spark, data_dir).select("sessionid", "appid", "appname")
    joined = ops.with_app_dictionary(log, load_apps(spark, data_dir, keep_trailing=False))
    return joined.select("sessionid", tagf.app_tags(dictionary_name="dict_appname").alias("tags"))


APP_TAG_EXPR = f"""['APP' || coalesce(CASE WHEN {q.not_blank('l.appname')}
  THEN l.appname END, d.appname, '其他')]"""

APP_TAGS_SQL = f"""SELECT l.sessionid, {APP_TAG_EXPR} AS tags
FROM ad_log l LEFT JOIN {q.app_dictionary(False)} d ON l.appid = d.appid"""


def app_raw_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw app-name tag per log row, without checks or lookup."""
    return load_log(spark, data_dir).select("sessionid", tagf.app_raw_tags().alias("tags"))


APP_RAW_TAGS_SQL = "SELECT sessionid, ['APP ' || coalesce(appname, 'null')] AS tags FROM ad_log"


def device_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating-system, network and carrier codes per log row."""
    return load_log(spark, data_dir).select("sessionid", tagf.device_tags().alias("tags"))


DEVICE_TAGS_EXPR = """[
  CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003'
    ELSE 'D00010004' END,
  CASE networkmannername WHEN 'Wifi' THEN 'D00020001' WHEN '4G' THEN 'D00020002'
    WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END,
  CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002'
    WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END]"""

DEVICE_TAGS_SQL = f"SELECT sessionid, {DEVICE_TAGS_EXPR} AS tags FROM ad_log"


def location_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province and city tags per log row."""
    return load_log(spark, data_dir).select("sessionid", tagf.location_tags().alias("tags"))


LOCATION_TAGS_EXPR = f"""list_filter([
  CASE WHEN {q.not_blank('provincename')} THEN 'ZP' || provincename END,
  CASE WHEN {q.not_blank('cityname')} THEN 'ZC' || cityname END], lambda x: x IS NOT NULL)"""

LOCATION_TAGS_SQL = f"SELECT sessionid, {LOCATION_TAGS_EXPR} AS tags FROM ad_log"


def keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept keywords per log row as ``K`` tags, repeats kept."""
    log = load_log(spark, data_dir).select("sessionid", "keywords")
    kept = ops.with_kept_keywords(log, load_stopwords(spark, data_dir))
    return kept.select("sessionid", F.transform("kept_words", lambda w: F.concat(F.lit("K"), w))
                       .alias("tags"))


KEYWORD_TAGS_EXPR = f"list_transform({q.KEPT_WORDS}, lambda w: 'K' || w)"

KEYWORD_TAGS_SQL = f"SELECT sessionid, {KEYWORD_TAGS_EXPR} AS tags FROM ad_log, {q.STOPWORDS} sw"


def business_area_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business areas of each row's geohash cell, from the cache."""
    log = load_log(spark, data_dir).select("sessionid", "lat", "long")
    tagged = ops.attach_business_areas(log, load_cache(spark, data_dir))
    return tagged.select("sessionid", F.col("areas").alias("tags"))


BUSINESS_AREA_TAGS_SQL = f"""SELECT l.sessionid, coalesce(c.areas, []) AS tags
FROM {q.LOG_CELLS} l LEFT JOIN area_cache c ON l.geohash = c.geohash"""


def primary_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One prefixed user id per log row (``其他`` when it has none)."""
    return load_log(spark, data_dir).select("sessionid", primary_user_id().alias("user_id"))


PRIMARY_USER_IDS_SQL = f"SELECT sessionid, coalesce({PRIMARY_ID_SQL}, '其他') AS user_id FROM ad_log"


def all_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prefixed device id of each log row, in priority order."""
    return load_log(spark, data_dir).select("sessionid", all_ids_col().alias("user_ids"))


ALL_IDS_SQL = "[" + ", ".join(f"CASE WHEN {q.not_blank(c)} THEN '{p}' || {c} END"
                              for c, p in _ID_PAIRS) + "]"
ALL_USER_IDS_SQL = f"SELECT sessionid, list_filter({ALL_IDS_SQL}, lambda x: x IS NOT NULL) AS user_ids FROM ad_log"


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each kept keyword and the number of rows keeping it.

    Each row contributes one record per distinct kept word with its repeat
    count, so no row identifier or second pass is needed.
    """
    log = load_log(spark, data_dir).select("keywords")
    kept = ops.with_kept_keywords(log, load_stopwords(spark, data_dir)).select("kept_words")
    per_row = kept.select(F.explode(F.transform(
        F.array_distinct("kept_words"),
        lambda w: F.struct(w.alias("keyword"),
                           F.size(F.filter("kept_words", lambda x: x == w)).alias("n")))).alias("k"))
    return per_row.groupBy(F.col("k.keyword").alias("keyword")).agg(
        F.sum("k.n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("rows"))


KEYWORD_COUNTS_SQL = f"""WITH k AS (SELECT row_number() OVER () AS rid, {q.KEPT_WORDS} AS kw
  FROM ad_log, {q.STOPWORDS} sw),
e AS (SELECT rid, unnest(kw) AS w FROM k)
SELECT w AS keyword, count(*)::BIGINT AS occurrences, count(DISTINCT rid)::BIGINT AS rows
FROM e GROUP BY 1"""


def tagged_rows_sql(with_areas: bool) -> str:
    """Every log row with its ids, primary user id and all tag families in order:
    slot, app, business areas (when ``with_areas``), device, location, keywords."""
    source = q.LOG_CELLS if with_areas else "ad_log"
    areas = " || coalesce(c.areas, [])" if with_areas else ""
    cache_join = " LEFT JOIN area_cache c ON l.geohash = c.geohash" if with_areas else ""
    return f"""(SELECT l.sessionid, l.requestdate, l.callbackdate,
  list_filter({ALL_IDS_SQL}, lambda x: x IS NOT NULL) AS ids,
  coalesce({PRIMARY_ID_SQL}, '其他') AS user_id,
  {SLOT_TAGS_EXPR} || {APP_TAG_EXPR}{areas} || {DEVICE_TAGS_EXPR} || {LOCATION_TAGS_EXPR}
    || {KEYWORD_TAGS_EXPR} AS tags
FROM {source} l LEFT JOIN {q.app_dictionary(False)} d ON l.appid = d.appid{cache_join},
  {q.STOPWORDS} sw)"""
