"""Campaign-delivery warehouse: raw sessions (ODS) to subject tables (DW) and marts (DM).

Every operator takes the raw or subject table and a ``[begin, end)`` day range
and returns the rows for the whole range at once: the range is one predicate
on the ``bdp_day`` partition column (pruned at the scan), and day is an
ordinary grouping key, so a 30-day backfill is one job, not 30.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import demographics as demo
from adpulse.functions.dates import in_range
from adpulse.functions.json import EXTENSION_KEYS, extensions, is_json_object
from adpulse.schemas import (DM_CHANNEL_COLUMNS, DM_CUSTOMER_DETAIL_COLUMNS, DW_CUSTOMER_COLUMNS,
                             DW_EXPOSURE_COLUMNS)
from adpulse.operators.lookup import spread_evenly

# Delivery stages by status code, in funnel order.
STAGES = [("00", "non_targets"), ("01", "targets"), ("02", "bids"), ("03", "exposures"),
          ("04", "clicks"), ("05", "arrivals"), ("06", "registrations")]
TARGET = "01"
EXPOSURE = "03"
SESSION_COLUMNS = ["release_session", "release_status", "device_num", "device_type", "sources",
                   "channels"]
CHANNEL_KEYS = ["sources", "channels", "device_type", "bdp_day"]


def load_year() -> Column:
    """The year of the row's load day, the default reference year for ages."""
    return F.substring("bdp_day", 1, 4).try_cast("int")


def stage_slice(ods: DataFrame, status: str, begin: str | None = None,
                end: str | None = None) -> DataFrame:
    """Rows of one stage (exact status code), optionally within a day range."""
    rows = ods.where(F.col("release_status") == F.lit(status))
    if begin is not None:
        rows = rows.where(in_range(begin, end if end is not None else begin))
    return rows


def with_extensions(df: DataFrame, keys=EXTENSION_KEYS) -> DataFrame:
    """Add each extension key as a string column, parsing ``exts`` once per row."""
    ext = extensions("exts")
    return df.withColumn("__ext", ext).select(
        *df.columns, *[F.col("__ext")[k].alias(k) for k in keys])


def with_demographics(df: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Add ``age`` and ``gender`` from ``idcard`` (ages from the load day's year by default)."""
    year = F.lit(as_of_year) if as_of_year is not None else load_year()
    return df.withColumn("age", demo.age("idcard", year)).withColumn("gender", demo.gender("idcard"))


def dw_customer(ods: DataFrame, begin: str, end: str, as_of_year: int | None = None) -> DataFrame:
    """Target-customer rows with extensions and demographics, in subject-table order."""
    rows = with_demographics(with_extensions(stage_slice(ods, TARGET, begin, end)), as_of_year)
    return rows.select(*DW_CUSTOMER_COLUMNS)


def dw_exposure(ods: DataFrame, begin: str, end: str) -> DataFrame:
    """Exposure-stage rows of the range in subject-table order."""
    return stage_slice(ods, EXPOSURE, begin, end).select(*DW_EXPOSURE_COLUMNS)


def dm_customer_detail(dw: DataFrame, begin: str, end: str) -> DataFrame:
    """Mart detail rows from customer subject rows: the age band added, locations dropped."""
    rows = dw.where(in_range(begin, end)).withColumn("age_range", demo.age_band("age"))
    return rows.select(*DM_CUSTOMER_DETAIL_COLUMNS)


def dm_channel_users(dw: DataFrame, begin: str, end: str) -> DataFrame:
    """Distinct and total non-NULL devices per source, channel, device type and day."""
    agg = dw.where(in_range(begin, end)).groupBy(*CHANNEL_KEYS).agg(
        F.count_distinct("device_num").alias("user_count"),
        F.count("device_num").alias("total_count"))
    return agg.select(*DM_CHANNEL_COLUMNS)


def dm_channel_sessions(dw: DataFrame, begin: str, end: str) -> DataFrame:
    """Per source, channel, device type and day: rows with a status and rows with a session."""
    agg = dw.where(in_range(begin, end)).groupBy(*CHANNEL_KEYS).agg(
        F.count("release_status").alias("user_count"),
        F.count("release_session").alias("total_count"))
    return agg.select(*DM_CHANNEL_COLUMNS)


def stage_counts(ods: DataFrame) -> DataFrame:
    """Rows and distinct sessions per load day and status code."""
    return ods.groupBy("bdp_day", "release_status").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("release_session").alias("sessions"))


def channel_stage_sessions(ods: DataFrame) -> DataFrame:
    """Distinct sessions reaching each stage per load day, source and channel.

    Sessions are first made distinct per (group, stage), so one shuffle
    carries each session once per stage instead of expanding every row into
    seven distinct aggregates; groups whose rows count nowhere still appear.
    """
    keys = ["bdp_day", "sources", "channels"]
    codes = [c for c, _ in STAGES]
    counted = F.col("release_session").isNotNull() & F.col("release_status").isin(codes)
    slim = ods.select(*keys, F.when(counted, F.col("release_status")).alias("stage"),
                      F.when(counted, F.col("release_session")).alias("session")).distinct()
    return slim.groupBy(*keys).agg(*[
        F.count_if(F.col("stage") == F.lit(code)).alias(name) for code, name in STAGES])


def customer_demographics(ods: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Target-customer rows and distinct devices per load day, age band and gender."""
    rows = with_demographics(with_extensions(stage_slice(ods, TARGET), ["idcard"]), as_of_year)
    banded = rows.withColumn("age_range", demo.age_band("age"))
    return banded.groupBy("bdp_day", "age_range", "gender").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("device_num").alias("devices"))


def exposure_by_channel(ods: DataFrame) -> DataFrame:
    """Exposure rows and distinct devices per load day, source, channel and device type."""
    return stage_slice(ods, EXPOSURE).groupBy("bdp_day", "sources", "channels", "device_type").agg(
        F.count(F.lit(1)).alias("exposures"), F.count_distinct("device_num").alias("devices"))


# Data-quality checks on raw delivery rows; each failing row is quarantined
# with the names of the checks it fails.
QUARANTINE_CHECKS = ["null_session", "null_device", "bad_exts", "unknown_status"]


def _check_columns() -> dict[str, Column]:
    ct_day = F.date_from_unix_date(F.floor(F.col("ct") / F.lit(86_400_000)).cast("int"))
    return {
        "null_session": F.col("release_session").isNull(),
        "null_device": F.col("device_num").isNull(),
        "bad_exts": ~is_json_object("exts"),
        "unknown_status": ~F.coalesce(F.col("release_status").isin([c for c, _ in STAGES]),
                                      F.lit(False)),
        "late_rows": F.coalesce(ct_day.cast("string") != F.col("bdp_day"), F.lit(True)),
    }


def validation_report(ods: DataFrame) -> DataFrame:
    """Per load day: all rows, failures of each check, late rows and repeated rows.

    Rows are first grouped on all columns (one shuffle; a copy is one row with
    its multiplicity), every check runs once per distinct row, and the day
    totals weight each check by the multiplicity.
    """
    distinct = ods.groupBy(*ods.columns).agg(F.count(F.lit(1)).alias("__n"))
    checks = _check_columns()
    n = F.col("__n")
    aggs = [F.sum(n).alias("rows")]
    aggs += [F.sum(F.when(checks[c], n).otherwise(0)).cast("long").alias(c)
             for c in [*QUARANTINE_CHECKS, "late_rows"]]
    aggs.append((F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"))
    return distinct.groupBy("bdp_day").agg(*aggs)


def failing_rows(ods: DataFrame) -> DataFrame:
    """Rows failing any quarantine check, with ``failed_checks`` naming them."""
    checks = _check_columns()
    reasons = F.array_compact(F.array(*[F.when(checks[c], F.lit(c)) for c in QUARANTINE_CHECKS]))
    return ods.withColumn("failed_checks", reasons).where(F.size("failed_checks") > 0)


def channel_attribution(ods: DataFrame) -> DataFrame:
    """Credit each registering device to the (source, channel) pairs it was exposed to.

    A device registers at its earliest stage-06 time; its touches are the distinct
    exposures up to then.  Equal times go to the smallest source, then channel.  Touches
    are counted per device and pair first, so a device has at most one row per pair.
    """
    rows = ods.where(F.col("device_num").isNotNull())
    registered = rows.where(F.col("release_status") == "06").groupBy("device_num").agg(
        F.min("ct").alias("__at"))
    touches = rows.where(F.col("release_status") == "03").select(
        "device_num", "ct", "sources", "channels").distinct()
    pairs = touches.join(spread_evenly(registered), "device_num").where(F.col("ct") <= F.col("__at")).groupBy(
        "device_num", "sources", "channels").agg(
        F.count(F.lit(1)).alias("n"), F.min("ct").alias("early"), F.max("ct").alias("late"))
    device = Window.partitionBy("device_num")
    first = F.struct("early", "sources", "channels")
    last = F.struct(-F.col("late"), "sources", "channels")
    credited = pairs.select(
        "sources", "channels", (first == F.min(first).over(device)).alias("is_first"),
        (last == F.min(last).over(device)).alias("is_last"),
        (F.col("n") / F.sum("n").over(device)).alias("share"))
    return credited.groupBy("sources", "channels").agg(
        F.count_if("is_first").alias("first_touch"), F.count_if("is_last").alias("last_touch"),
        F.sum("share").alias("shared_credit"))
