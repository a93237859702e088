"""Approximate reports: distinct users and devices, winning-price quantiles and
frequent keywords, each with a stated error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.funnel import conditions
from adpulse.functions.ids import primary_user_id
from adpulse.operators import approx as ops
from adpulse.operators import warehouse as wops
from adpulse.operators.reports import REGION_KEYS
from adpulse.operators.tags import with_kept_keywords
from adpulse.plans.reports import load_log
from adpulse.plans.tagging import load_stopwords
from adpulse.plans.warehouse import load_ods

# Keywords reported by the frequent-keyword summary: at least this share of
# all kept occurrences, with estimates within the stated share of them.
KEYWORD_SUPPORT = 0.005
KEYWORD_ERROR = 0.001


def approx_region_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct identified users (under 1% standard error) per province and city."""
    log = load_log(spark, data_dir).select(*REGION_KEYS, primary_user_id(anonymous=None).alias("u"))
    return log.groupBy(*REGION_KEYS).agg(F.count(F.lit(1)).alias("rows"),
                                         ops.approx_distinct("u").alias("users"))


def approx_channel_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct and exact total target-customer devices per channel group and day."""
    targets = wops.stage_slice(load_ods(spark, data_dir), wops.TARGET)
    return targets.groupBy(*wops.CHANNEL_KEYS).agg(
        ops.approx_distinct("device_num").alias("user_count"),
        F.count("device_num").alias("total_count"))


def approx_app_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact win count and approximate median and 90th-percentile winning price per app."""
    _, won = conditions()
    wins = load_log(spark, data_dir).where(won & F.col("winprice").isNotNull())
    agg = wins.groupBy("appid").agg(F.count(F.lit(1)).alias("wins"),
                                    ops.approx_quantiles("winprice", [0.5, 0.9]).alias("q"))
    return agg.select("appid", "wins", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_keywords(spark: SparkSession, data_dir: str, support: float = KEYWORD_SUPPORT,
                        error: float = KEYWORD_ERROR) -> DataFrame:
    """Keywords holding at least ``support`` of all kept occurrences, counted in one
    pass with mergeable sketches."""
    log = load_log(spark, data_dir).select("keywords")
    words = with_kept_keywords(log, load_stopwords(spark, data_dir)).select(
        F.explode("kept_words").alias("keyword"))
    return ops.frequent_items(words, "keyword", support, error)
