"""Funnel and volume report jobs over the bid log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.functions.funnel import MEASURES
from adpulse.operators import reports as ops
from adpulse.plans import sqlparts as q
from adpulse.sources import sinks
from adpulse.sources.lookups import app_dictionary
from adpulse.sources.tables import read_ad_log, read_lines, table_path
from adpulse.storage import cut_lineage, output_dir

# Session setting with a JDBC URL; when set, relational exports replace a table there.
JDBC_URL_CONF = "adpulse.jdbc.url"


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed bid log of a data folder."""
    return read_ad_log(spark, table_path(data_dir, "ad_log"))


def load_apps(spark: SparkSession, data_dir: str, keep_trailing: bool = True) -> DataFrame:
    """The app dictionary of a data folder, one name per app id."""
    return app_dictionary(read_lines(spark, table_path(data_dir, "app_dict_lines")), keep_trailing)


def _jdbc_url(spark: SparkSession, url: str | None) -> str | None:
    return url or spark.conf.get(JDBC_URL_CONF, None)


def region_funnel_report(spark: SparkSession, data_dir: str, text_out: str | None = None) -> DataFrame:
    """Nested funnel per province and city, written as one text line per group
    (``(province,city)`` then the nine measures as doubles).

    The plan is one pruned scan (11 columns), a partial aggregate and one
    shuffle; the small aggregate is checkpointed once, then both the text
    export and the returned table read it.
    """
    report = cut_lineage(ops.region_funnel(load_log(spark, data_dir)))
    sinks.write_report_text(report, ops.REGION_KEYS, MEASURES,
                            text_out or f"{output_dir(spark, 'region_funnel')}/text")
    return report


def region_funnel_text(spark: SparkSession, data_dir: str, text_out: str | None = None) -> DataFrame:
    """The region funnel as its text lines, which are also written as text files."""
    report = cut_lineage(ops.exact_region_funnel(load_log(spark, data_dir)))
    sinks.write_report_text(report, ops.REGION_KEYS, MEASURES,
                            text_out or f"{output_dir(spark, 'region_funnel_text')}/text")
    return sinks.report_lines(report, ops.REGION_KEYS, MEASURES).withColumnRenamed("value", "line")


REGION_FUNNEL_SQL = f"""SELECT provincename, cityname, {q.NESTED_MEASURES}
FROM ad_log GROUP BY provincename, cityname"""


def app_funnel_report(spark: SparkSession, data_dir: str, text_out: str | None = None) -> DataFrame:
    """Nested funnel per app name, blank names filled from the dictionary, which is
    parsed once and broadcast to all tasks; written as one text line per app."""
    report = cut_lineage(ops.app_funnel(load_log(spark, data_dir), load_apps(spark, data_dir)))
    sinks.write_report_text(report, ["appname"], MEASURES,
                            text_out or f"{output_dir(spark, 'app_funnel')}/text")
    return report


APP_FUNNEL_SQL = f"""SELECT coalesce(CASE WHEN {q.not_blank('l.appname')} THEN l.appname END,
                d.appname, 'unknow') AS appname, {q.NESTED_MEASURES}
FROM ad_log l LEFT JOIN {q.app_dictionary(True)} d ON l.appid = d.appid
GROUP BY 1"""


def region_distribution_report(spark: SparkSession, data_dir: str, jdbc_url: str | None = None,
                               jdbc_table: str = "region_distribution",
                               jdbc_properties: dict | None = None) -> DataFrame:
    """Independent funnel with win rate and CTR per province and city, ordered;
    replaces a relational table when a JDBC URL is given (or set in the session)."""
    report = ops.order_report(ops.distribution(load_log(spark, data_dir), ops.REGION_KEYS),
                              ops.REGION_KEYS)
    url = _jdbc_url(spark, jdbc_url)
    if url:
        report = cut_lineage(report)
        sinks.write_jdbc(report, url, jdbc_table, jdbc_properties)
    return report


REGION_DISTRIBUTION_SQL = f"""SELECT provincename, cityname, row_count, raw_requests, valid_requests,
  ad_requests, impressions, clicks, bids, wins, spend, cost, {q.RATIOS}
FROM (SELECT provincename, cityname, {q.INDEPENDENT_MEASURES} FROM ad_log GROUP BY 1, 2)
ORDER BY provincename NULLS FIRST, cityname NULLS FIRST"""


def app_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent funnel with win rate and CTR per app id."""
    return ops.distribution(load_log(spark, data_dir), ["appid"])


APP_DISTRIBUTION_SQL = f"""SELECT appid, row_count, raw_requests, valid_requests, ad_requests,
  impressions, clicks, bids, wins, spend, cost, {q.RATIOS}
FROM (SELECT appid, {q.INDEPENDENT_MEASURES} FROM ad_log GROUP BY 1)"""


def region_count_export(spark: SparkSession, data_dir: str, json_out: str | None = None,
                        jdbc_url: str | None = None, jdbc_table: str = "region_counts",
                        jdbc_properties: dict | None = None) -> DataFrame:
    """Rows per province and city, exported as JSON lines in province/city folders
    (failing if the folder exists) and, with a JDBC URL, as a replaced table."""
    counts = cut_lineage(ops.region_counts(load_log(spark, data_dir)))
    sinks.write_json(counts, json_out or f"{output_dir(spark, 'region_counts')}/json",
                     partition_by=ops.REGION_KEYS)
    url = _jdbc_url(spark, jdbc_url)
    if url:
        sinks.write_jdbc(counts, url, jdbc_table, jdbc_properties)
    return counts


REGION_COUNT_SQL = """SELECT provincename, cityname, count(*)::BIGINT AS ct
FROM ad_log GROUP BY 1, 2"""


def daily_region_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested funnel per event day, province and city."""
    return ops.daily_funnel(load_log(spark, data_dir), ops.REGION_KEYS)


DAILY_REGION_FUNNEL_SQL = f"""SELECT {q.VALID_DAY} AS day, provincename, cityname, {q.NESTED_MEASURES}
FROM ad_log GROUP BY 1, 2, 3"""


def daily_app_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested funnel per event day and app id."""
    return ops.daily_funnel(load_log(spark, data_dir), ["appid"])


DAILY_APP_FUNNEL_SQL = f"""SELECT {q.VALID_DAY} AS day, appid, {q.NESTED_MEASURES}
FROM ad_log GROUP BY 1, 2"""


def device_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested funnel per operating-system, network and carrier code."""
    return ops.device_funnel(load_log(spark, data_dir))


DEVICE_FUNNEL_SQL = f"""SELECT
  CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003'
    ELSE 'D00010004' END AS os_tag,
  CASE networkmannername WHEN 'Wifi' THEN 'D00020001' WHEN '4G' THEN 'D00020002'
    WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END AS network_tag,
  CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002'
    WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END AS carrier_tag,
  {q.NESTED_MEASURES}
FROM ad_log GROUP BY 1, 2, 3"""


def ad_slot_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested funnel per ad-slot type."""
    return ops.funnel_by(load_log(spark, data_dir), ["adspacetype"])


AD_SLOT_FUNNEL_SQL = f"""SELECT adspacetype, {q.NESTED_MEASURES} FROM ad_log GROUP BY 1"""


def top_apps_per_province(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` apps with most impressions in each province, ranked without gaps."""
    return ops.top_apps_by_impressions(load_log(spark, data_dir), k)


TOP_APPS_SQL = f"""SELECT provincename, app_rank, appid, impressions FROM (
  SELECT provincename, appid, impressions,
    row_number() OVER (PARTITION BY provincename ORDER BY impressions DESC, appid)::INT AS app_rank
  FROM (SELECT provincename, appid, count_if({q.RM} IN (2, 3) AND {q.EFF} = 1)::BIGINT AS impressions
        FROM ad_log GROUP BY 1, 2) WHERE impressions > 0)
WHERE app_rank <= 5"""


def hourly_request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, raw requests, impressions and clicks per event hour."""
    return ops.hourly_volume(load_log(spark, data_dir))


HOURLY_VOLUME_SQL = f"""SELECT CASE WHEN regexp_matches(requestdate,
    '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
    AND try_strptime(substr(requestdate, 1, 10), '%Y-%m-%d') IS NOT NULL
    THEN substr(requestdate, 1, 13) END AS hour,
  count(*)::BIGINT AS rows,
  count_if({q.RM} = 1 AND {q.PN} IN (1, 2, 3))::BIGINT AS raw_requests,
  count_if({q.RM} IN (2, 3) AND {q.EFF} = 1)::BIGINT AS impressions,
  count_if({q.RM} = 3 AND {q.EFF} = 1)::BIGINT AS clicks
FROM ad_log GROUP BY 1"""


def daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct identified users and all rows per event day."""
    return ops.daily_active_users(load_log(spark, data_dir))


_ID_PAIRS = [("imei", "IM"), ("mac", "MC"), ("idfa", "ID"), ("openudid", "OD"), ("androidid", "AD"),
             ("imeimd5", "IM"), ("macmd5", "MC"), ("idfamd5", "ID"), ("openudidmd5", "OD"),
             ("androididmd5", "AD"), ("imeisha1", "IM"), ("macsha1", "MC"), ("idfasha1", "ID"),
             ("openudidsha1", "OD"), ("androididsha1", "AD")]
PRIMARY_ID_SQL = "coalesce(" + ", ".join(
    f"CASE WHEN {q.not_blank(c)} THEN '{p}' || {c} END" for c, p in _ID_PAIRS) + ")"

DAILY_ACTIVE_SQL = f"""SELECT {q.VALID_DAY} AS day, count(DISTINCT {PRIMARY_ID_SQL})::BIGINT AS users,
  count(*)::BIGINT AS rows FROM ad_log GROUP BY 1"""
