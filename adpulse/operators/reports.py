"""Funnel and volume reports over the bid log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions import tags as tagf
from adpulse.functions.funnel import (COUNT_MEASURES, FUNNEL_COLUMNS, INDEPENDENT, MEASURES, NESTED,
                                      conditions, funnel_flags, measure_aggregates, ratio_columns)
from adpulse.functions.text import not_blank, valid_day, valid_hour
from adpulse.functions.ids import primary_user_id
from adpulse.operators.lookup import lookup_side

REGION_KEYS = ["provincename", "cityname"]

# Name given to apps with neither a logged name nor a dictionary entry.
UNKNOWN_APP_NAME = "unknow"


def with_funnel_flags(log: DataFrame, rules: str = NESTED) -> DataFrame:
    """Add the per-row request, engagement and auction measures as columns."""
    return log.select("*", *funnel_flags(rules))


def funnel_by(log: DataFrame, keys: Sequence[str], rules: str = NESTED) -> DataFrame:
    """Sum the nine funnel measures per group (partial aggregation before the shuffle)."""
    return log.select(*keys, *FUNNEL_COLUMNS).groupBy(*keys).agg(*measure_aggregates(rules))


def region_counts(log: DataFrame) -> DataFrame:
    """Rows per province and city; NULL and empty names are separate groups."""
    return log.groupBy(*REGION_KEYS).agg(F.count(F.lit(1)).alias("ct"))


def region_funnel(log: DataFrame, rules: str = NESTED) -> DataFrame:
    """Nested (or independent) funnel per province and city."""
    return funnel_by(log, REGION_KEYS, rules)


def printed_digits(price: Column) -> tuple[Column, Column]:
    """A double as the decimal number it prints as: all digits as a whole number, and the
    power of ten to multiply it by.  Both are 0 for NULL and for what is not a number."""
    text = price.cast("string")
    mantissa = F.substring_index(text, "E", 1)
    digits = F.replace(mantissa, F.lit("."), F.lit("")).try_cast("decimal(20,0)")
    decimals = F.length(F.substring_index(mantissa, ".", -1))
    power = F.coalesce(F.regexp_extract(text, "E(.*)", 1).try_cast("int"), F.lit(0)) - decimals
    return (F.coalesce(digits, F.lit(0).cast("decimal(20,0)")),
            F.when(digits.isNotNull(), power).otherwise(F.lit(0)))


@F.udf(T.DoubleType(), useArrow=False)
def _total(parts) -> float:
    """Thousandths summed exactly over their powers of ten, then rounded once."""
    lowest = min(part["power"] for part in parts)
    total = sum(int(part["digits"]) * 10 ** (part["power"] - lowest) for part in parts)
    return float(f"{total}e{lowest - 3}")


def exact_region_funnel(log: DataFrame) -> DataFrame:
    """Nested funnel per province and city whose money totals are exact sums of the prices as
    printed, whatever their size, so that they do not depend on the order of rows.

    Whole numbers are summed per power of ten; only these few sums of each city pass through Python."""
    stages, won = conditions(NESTED)
    prices = {"spend": "winprice", "cost": "adpayment"}
    rows = log.select(*REGION_KEYS, *[stages[m].alias(m) for m in COUNT_MEASURES], *[
        column.alias(f"{name}_{part}") for name, price in prices.items()
        for part, column in zip(("digits", "power"), printed_digits(F.when(won, F.col(price))))])
    sums = rows.groupBy(*REGION_KEYS, *[f"{name}_power" for name in prices]).agg(
        *[F.count_if(F.col(m)).alias(m) for m in COUNT_MEASURES],
        *[F.sum(f"{name}_digits").alias(f"{name}_digits") for name in prices])
    parts = [F.collect_list(F.struct(F.col(f"{name}_power").alias("power"), F.col(f"{name}_digits").alias("digits"))
                            ).alias(name) for name in prices]
    cities = sums.groupBy(*REGION_KEYS).agg(*[F.sum(m).alias(m) for m in COUNT_MEASURES], *parts)
    return cities.select(*REGION_KEYS, *COUNT_MEASURES, *[_total(name).alias(name) for name in prices])


def resolve_app_name(log: DataFrame, apps: DataFrame, default: str = UNKNOWN_APP_NAME,
                     out: str = "appname") -> DataFrame:
    """Fill a blank ``appname`` from the dictionary ``(appid, appname)``, else ``default``.

    The dictionary is unique on ``appid``, so the row count is unchanged.
    """
    d = lookup_side(apps.select("appid", F.col("appname").alias("__dict_name")))
    joined = log.join(d, "appid", "left")
    name = F.coalesce(F.when(not_blank("appname"), F.col("appname")), F.col("__dict_name"),
                      F.lit(default))
    return joined.withColumn(out, name).drop("__dict_name")


def app_funnel(log: DataFrame, apps: DataFrame, rules: str = NESTED) -> DataFrame:
    """Nested funnel per resolved app name."""
    slim = log.select("appid", "appname", *FUNNEL_COLUMNS)
    return funnel_by(resolve_app_name(slim, apps), ["appname"], rules)


def distribution(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row count, independent funnel measures, win rate and click-through rate per group."""
    agg = log.select(*keys, *FUNNEL_COLUMNS).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"), *measure_aggregates(INDEPENDENT))
    return agg.select(*keys, "row_count", *MEASURES, *ratio_columns())


def order_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending by each key, NULLs first."""
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def with_event_day(log: DataFrame, out: str = "day", source: str = "requestdate") -> DataFrame:
    """Add the event day (valid ``yyyy-MM-dd`` prefix of the request time, else NULL)."""
    return log.withColumn(out, valid_day(source))


def daily_funnel(log: DataFrame, keys: Sequence[str], rules: str = NESTED) -> DataFrame:
    """Funnel per event day and ``keys``; rows without a valid day form the NULL day."""
    return funnel_by(with_event_day(log.select("requestdate", *keys, *FUNNEL_COLUMNS)),
                     ["day", *keys], rules)


def device_funnel(log: DataFrame, rules: str = NESTED) -> DataFrame:
    """Funnel per operating-system, network and carrier code."""
    coded = log.select(tagf.os_code().alias("os_tag"), tagf.network_code().alias("network_tag"),
                       tagf.carrier_code().alias("carrier_tag"), *FUNNEL_COLUMNS)
    return funnel_by(coded, ["os_tag", "network_tag", "carrier_tag"], rules)


def top_apps_by_impressions(log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` apps with most impressions per province, ties broken by app id.

    Counts are aggregated first, so the ranking window only sees one row per
    (province, app); the top-k filter lets Spark drop losers before the shuffle.
    """
    stages, _ = conditions(NESTED)
    counts = log.groupBy("provincename", "appid").agg(
        F.count_if(stages["impressions"]).alias("impressions")).where(F.col("impressions") > 0)
    w = Window.partitionBy("provincename").orderBy(F.col("impressions").desc(), F.col("appid"))
    ranked = counts.withColumn("app_rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("app_rank") <= k).select(
        "provincename", "app_rank", "appid", "impressions")


def hourly_volume(log: DataFrame) -> DataFrame:
    """Rows, raw requests, impressions and clicks per event hour."""
    stages, _ = conditions(NESTED)
    return log.select(valid_hour("requestdate").alias("hour"), *FUNNEL_COLUMNS).groupBy(
        "hour").agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(stages["raw_requests"]).alias("raw_requests"),
                    F.count_if(stages["impressions"]).alias("impressions"),
                    F.count_if(stages["clicks"]).alias("clicks"))


def daily_active_users(log: DataFrame) -> DataFrame:
    """Distinct identified users and all rows per event day."""
    users = log.select(valid_day("requestdate").alias("day"),
                       primary_user_id(anonymous=None).alias("user_id"))
    return users.groupBy("day").agg(F.count_distinct("user_id").alias("users"),
                                    F.count(F.lit(1)).alias("rows"))
