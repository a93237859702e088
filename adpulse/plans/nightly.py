"""One nightly run from delivered log lines to the typed log, its reports and profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.funnel import FUNNEL_COLUMNS
from adpulse.operators import profiles as profile_ops
from adpulse.operators.reports import REGION_KEYS, funnel_by, resolve_app_name, with_event_day
from adpulse.plans import sqlparts as q
from adpulse.plans.ingest import INGEST_AD_LOG_SQL, QUARANTINE, TYPED_LOG, load_log_text
from adpulse.plans.profiles import tag_users, write_profiles
from adpulse.plans.reports import PRIMARY_ID_SQL, load_apps
from adpulse.plans.tagging import load_cache, load_stopwords
from adpulse.schemas import AD_LOG_SCHEMA, PROFILE_SCHEMA
from adpulse.sources import ingest
from adpulse.sources.sinks import read_day_table, write_days, write_parquet
from adpulse.storage import output_dir

REGION_FUNNEL, APP_FUNNEL, PROFILES = "region_funnel", "app_funnel", "profile_store"


def nightly_log_run(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load the delivered lines and write everything that is built from them each night.

    Under ``out``: the rejected lines, and by event day the typed log, the region and app
    funnels and one tag profile per user.  Lines without a valid day form a day of their
    own (NULL).  Returns accepted lines, regions and profiles per day, counted from what
    was written.
    """
    out = out or output_dir(spark, "nightly")
    lines = load_log_text(spark, data_dir)
    write_parquet(ingest.rejected_lines(lines), f"{out}/{QUARANTINE}")
    write_days(with_event_day(ingest.ingest_ad_log(lines)), f"{out}/{TYPED_LOG}", day_col="day")

    by_day = T.StructType([*AD_LOG_SCHEMA.fields, T.StructField("day", T.StringType())])
    log = read_day_table(spark, f"{out}/{TYPED_LOG}", by_day)
    apps = load_apps(spark, data_dir)
    regions = funnel_by(log, ["day", *REGION_KEYS])
    write_days(regions, f"{out}/{REGION_FUNNEL}", day_col="day")
    named = resolve_app_name(log.select("day", "appid", "appname", *FUNNEL_COLUMNS), apps)
    write_days(funnel_by(named, ["day", "appname"]), f"{out}/{APP_FUNNEL}", day_col="day")
    tagged = tag_users(log, load_apps(spark, data_dir, keep_trailing=False), load_stopwords(spark, data_dir),
                       load_cache(spark, data_dir), F.col("day"))
    write_profiles(profile_ops.sum_tags(tagged), f"{out}/{PROFILES}")

    written = {"log_rows": log, "regions": read_day_table(spark, f"{out}/{REGION_FUNNEL}", regions.schema),
               "profiles": read_day_table(spark, f"{out}/{PROFILES}", PROFILE_SCHEMA)}
    counted = [table.groupBy("day").agg(F.count(F.lit(1)).alias("n")).select(
        "day", *[F.when(F.lit(name == c), F.col("n")).alias(c) for c in written]) for name, table in written.items()]
    return reduce(DataFrame.unionByName, counted).groupBy("day").agg(*[F.max(c).alias(c) for c in written])


NIGHTLY_LOG_RUN_SQL = f"""SELECT {q.VALID_DAY} AS day, count(*)::BIGINT AS log_rows,
  count(DISTINCT (provincename, cityname))::BIGINT AS regions,
  count(DISTINCT coalesce({PRIMARY_ID_SQL}, '其他'))::BIGINT AS profiles
FROM ({INGEST_AD_LOG_SQL}) GROUP BY 1"""
