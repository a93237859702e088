import os

import pytest
from pyspark.sql import functions as F

from adpulse.functions.dates import range_days
from adpulse.operators import warehouse as ops
from adpulse.plans import warehouse as wh
from adpulse.sources.sinks import write_days
from tests.oracle import assert_same_rows

MONTH = (wh.SQL_BEGIN, wh.SQL_END)
RANGED = [
    (wh.dw_release_customer_load, wh.DW_CUSTOMER_SQL),
    (wh.dw_release_exposure_load, wh.DW_EXPOSURE_SQL),
    (wh.dm_customer_detail, wh.DM_DETAIL_SQL),
    (wh.dm_customer_channel_users, wh.DM_CHANNEL_USERS_SQL),
    (wh.dm_customer_sources_load, wh.DM_SOURCES_SQL),
    (wh.warehouse_backfill, wh.WAREHOUSE_BACKFILL_SQL),
]
CASES = [
    (wh.release_stage_counts, wh.STAGE_COUNTS_SQL),
    (wh.channel_stage_sessions, wh.CHANNEL_STAGE_SQL),
    (wh.customer_demographics, wh.CUSTOMER_DEMOGRAPHICS_SQL),
    (wh.exposure_by_channel, wh.EXPOSURE_BY_CHANNEL_SQL),
    (wh.ods_validation_report, wh.VALIDATION_SQL),
    (wh.channel_attribution, wh.CHANNEL_ATTRIBUTION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, sql):
    path = data_dir(scale)
    assert_same_rows(job(spark, path), sql, path)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", RANGED, ids=[c[0].__name__ for c in RANGED])
def test_day_range_matches_reference_sql(spark, data_dir, scale, job, sql):
    path = data_dir(scale)
    assert_same_rows(job(spark, path, *MONTH), sql, path)


@pytest.mark.parametrize("job", [c[0] for c in RANGED], ids=[c[0].__name__ for c in RANGED])
def test_a_range_must_be_given(spark, data_dir, job):
    with pytest.raises(TypeError):
        job(spark, data_dir("odd"))


def test_a_load_computes_its_rows_once(spark, tmp_out):
    seen = spark.sparkContext.accumulator(0)

    def count(rows):
        for row in rows:
            seen.add(1)
            yield row

    # Made-up rows on two days; a third day of the range is empty.
    rows = spark.createDataFrame(spark.sparkContext.parallelize(
        [("a", "2026-03-01"), ("b", "2026-03-02"), ("c", "2026-03-02")], 2).mapPartitions(count),
        "name string, day string")
    write_days(rows, os.path.join(tmp_out, "days"), ["2026-03-01", "2026-03-02", "2026-03-03"], "day")
    assert seen.value == 3


def test_a_load_without_rows_clears_its_days(spark, tmp_out):
    table = os.path.join(tmp_out, "days")
    rows = spark.createDataFrame([("a", "2026-03-01"), ("b", "2026-03-02")], "name string, day string")
    write_days(rows, table, ["2026-03-01", "2026-03-02"], "day")
    write_days(spark.createDataFrame([], rows.schema), table, ["2026-03-01"], "day")
    assert [r[0] for r in spark.read.schema(rows.schema).parquet(table).collect()] == ["b"]


def test_attribution_shares_and_ties(spark):
    # Made-up sessions: d1 sees a and b at once, then a again; d2 registers before it sees anything.
    rows = [("d1", "03", "b", "x", 1), ("d1", "03", "a", "x", 1), ("d1", "03", "a", "x", 1),
            ("d1", "03", "a", "x", 2), ("d1", "06", "z", "x", 2), ("d1", "03", "c", "x", 3),
            ("d2", "06", "z", "x", 1), ("d2", "03", "a", "x", 5), (None, "06", "z", "x", 9)]
    ods = spark.createDataFrame(
        rows, "device_num string, release_status string, sources string, channels string, ct long")
    got = {r[0]: (r[2], r[3], round(r[4], 6)) for r in ops.channel_attribution(ods).collect()}
    assert got == {"a": (1, 1, 0.666667), "b": (0, 0, 0.333333)}


def test_range_rules():
    assert range_days("2026-03-01", "2026-03-04") == ["2026-03-01", "2026-03-02", "2026-03-03"]
    assert range_days("2026-03-05", "2026-03-05") == ["2026-03-05"]
    for bad in [("2026-03-05", "2026-03-01"), ("2026/03/01", "2026-03-02"), ("2026-02-30", "2026-03-01")]:
        with pytest.raises(ValueError):
            range_days(*bad)


def test_bad_range_raises(spark, data_dir):
    with pytest.raises(ValueError):
        wh.dw_release_customer_load(spark, data_dir("odd"), "2026-03-09", "2026-03-01")


def test_rerun_replaces_only_range_and_clears_empty_days(spark, data_dir, tmp_out):
    path = data_dir("odd")
    store = os.path.join(tmp_out, "wh")
    wh.dw_release_customer_load(spark, path, "2026-03-01", "2026-03-31", warehouse=store)
    table = os.path.join(store, wh.DW_CUSTOMER_TABLE)
    keep_day = "2026-03-02"
    kept_files = sorted(os.listdir(os.path.join(table, f"bdp_day={keep_day}")))
    # Re-load a 3-day range from an ODS where one of those days lost all its rows.
    ods = wh.load_ods(spark, path).where(F.col("bdp_day") != "2026-03-04")
    rows = ops.dw_customer(ods, "2026-03-03", "2026-03-06")
    again = wh.write_range(rows, store, wh.DW_CUSTOMER_TABLE, "2026-03-03", "2026-03-06")
    days = {r[0] for r in again.select("bdp_day").distinct().collect()}
    assert "2026-03-04" not in days and "2026-03-03" in days
    full = wh.read_warehouse_table(spark, store, wh.DW_CUSTOMER_TABLE)
    assert full.where("bdp_day = '2026-03-04'").count() == 0
    assert sorted(os.listdir(os.path.join(table, f"bdp_day={keep_day}"))) == kept_files
    expected = wh.dw_release_customer_load(spark, path, *MONTH, warehouse=os.path.join(tmp_out, "fresh"))
    assert full.where("bdp_day <> '2026-03-04'").count() == expected.where(
        "bdp_day <> '2026-03-04'").count()


def test_backfill_writes_four_consistent_tables(spark, data_dir, tmp_out):
    path = data_dir("odd")
    store = os.path.join(tmp_out, "backfill")
    summary = wh.warehouse_backfill(spark, path, *MONTH, warehouse=store)
    tables = {r[0] for r in summary.select("table").distinct().collect()}
    assert tables == {wh.DW_CUSTOMER_TABLE, wh.DW_EXPOSURE_TABLE, wh.DM_CHANNEL_USERS_TABLE,
                      wh.DM_SOURCES_TABLE}
    assert_same_rows(wh.read_warehouse_table(spark, store, wh.DM_CHANNEL_USERS_TABLE),
                     wh.DM_CHANNEL_USERS_SQL, path)
    assert_same_rows(wh.read_warehouse_table(spark, store, wh.DM_SOURCES_TABLE),
                     wh.DM_SOURCES_SQL, path)
    assert_same_rows(wh.read_warehouse_table(spark, store, wh.DW_EXPOSURE_TABLE),
                     wh.DW_EXPOSURE_SQL, path)


def test_age_bands_and_demographics(spark):
    from adpulse.functions import demographics as demo
    # Made-up identity numbers covering each shape the delivery log carries.
    rows = [("11010119900307123X",), ("110101199003071",), ("",), (None,), ("unknown",),
            ("1101011990",)]
    df = spark.createDataFrame(rows, "idcard string").select(
        demo.age("idcard", 2026).alias("age"), demo.gender("idcard").alias("gender"))
    df = df.withColumn("band", demo.age_band("age"))
    got = [tuple(r) for r in df.collect()]
    assert got == [(36, 1, "4"), (36, None, "4"), (None, None, ""), (None, None, ""),
                   (None, None, ""), (36, None, "4")]


def test_quarantine_written(spark, data_dir, tmp_out):
    path = data_dir("odd")
    q = os.path.join(tmp_out, "quarantine")
    report = wh.ods_validation_report(spark, path, quarantine=q).collect()
    failing = sum(r["null_session"] + r["null_device"] + r["bad_exts"] + r["unknown_status"]
                  for r in report)
    stored = spark.read.parquet(q)
    assert stored.count() > 0
    assert stored.select(F.sum(F.size("failed_checks"))).first()[0] == failing
