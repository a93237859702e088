import os

import pytest
from pyspark.sql import functions as F

from adpulse.functions.ids import ID_COLUMNS
from adpulse.plans import profiles, reports, warehouse
from adpulse.plans.reports import load_log
from adpulse.schemas import AD_LOG_SCHEMA
from adpulse.streaming import jobs
from adpulse.streaming.common import change_log_writer, latest
from tests.oracle import assert_same_rows


def feed(table, folder, pieces, first, last):
    pos = table.select("*", F.col("_metadata.row_index").alias("__pos"))
    top = pos.agg(F.max("__pos")).first()[0] + 1
    for i in range(first, last):
        pos.where(F.floor(F.col("__pos") * pieces / top) == i).drop("__pos").coalesce(1).write.mode(
            "append").parquet(folder)


def test_region_funnel_resumes_without_double_counting(spark, data_dir, tmp_out):
    path = data_dir("odd")
    src, job = os.path.join(tmp_out, "in"), os.path.join(tmp_out, "job")
    feed(load_log(spark, path), src, 4, 0, 2)
    jobs.stream_region_funnel(spark, src, job, files_per_batch=1)
    again = jobs.stream_region_funnel(spark, src, job, files_per_batch=1)
    half = again.select(F.sum("raw_requests")).first()[0]
    feed(load_log(spark, path), src, 4, 2, 4)
    done = jobs.stream_region_funnel(spark, src, job, files_per_batch=1)
    assert_same_rows(done, reports.REGION_FUNNEL_SQL, path)
    assert half <= done.select(F.sum("raw_requests")).first()[0]


def test_late_rows_update_their_day(spark, data_dir, tmp_out):
    path = data_dir("odd")
    log = load_log(spark, path)
    src, job = os.path.join(tmp_out, "in"), os.path.join(tmp_out, "job")
    first_day = log.select(F.min(F.substring("requestdate", 1, 10))).first()[0]
    # Rows of the first day arrive last, after every other day has been seen.
    log.where(F.substring("requestdate", 1, 10) != first_day).write.parquet(src)
    jobs.stream_daily_app_funnel(spark, src, job, files_per_batch=1)
    log.where(F.substring("requestdate", 1, 10) == first_day).write.mode("append").parquet(src)
    done = jobs.stream_daily_app_funnel(spark, src, job, files_per_batch=1)
    assert_same_rows(done, reports.DAILY_APP_FUNNEL_SQL, path)


def test_snapshots_bound_what_readers_scan(spark, data_dir, tmp_out):
    from adpulse.streaming.common import snapshot_path
    path = data_dir("odd")
    src, job = os.path.join(tmp_out, "in"), os.path.join(tmp_out, "job")
    feed(load_log(spark, path), src, 5, 0, 5)
    done = jobs.stream_region_funnel(spark, src, job, files_per_batch=1, compact_every=2)
    assert_same_rows(done, reports.REGION_FUNNEL_SQL, path)
    snaps = snapshot_path(os.path.join(job, jobs.CHANGES))
    assert sorted(f for f in os.listdir(snaps) if f.startswith("batch_id=")) == ["batch_id=1", "batch_id=3"]
    plan = done._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in plan


def test_retried_batch_replaces_its_output(spark, tmp_out):
    path = os.path.join(tmp_out, "log")
    write = change_log_writer(path)
    schema = "k string, n long"
    write(spark.createDataFrame([("a", 1), (None, 2)], schema), 0)
    write(spark.createDataFrame([("a", 5)], schema), 1)
    write(spark.createDataFrame([("a", 5)], schema), 1)
    got = {r["k"]: r["n"] for r in latest(spark, path, spark.createDataFrame([], schema).schema,
                                            ["k"]).collect()}
    assert got == {"a": 5, None: 2}
    compacting = change_log_writer(path, spark.createDataFrame([], schema).schema, ["k"], 3)
    compacting(spark.createDataFrame([("b", 7)], schema), 2)
    compacting(spark.createDataFrame([("b", 7)], schema), 2)
    write(spark.createDataFrame([("a", 9)], schema), 3)
    got = {r["k"]: r["n"] for r in latest(spark, path, spark.createDataFrame([], schema).schema,
                                            ["k"]).collect()}
    assert got == {"a": 9, "b": 7, None: 2}


def _ids_row(*ids):
    row = {f.name: None for f in AD_LOG_SCHEMA.fields}
    for (col, prefix), value in zip(ID_COLUMNS, ids):
        row[col] = value
    return row


def test_identity_stream_merges_people_across_batches(spark, tmp_out):
    src, job = os.path.join(tmp_out, "in"), os.path.join(tmp_out, "job")
    # Made-up device ids: two people in the first file, linked by a row in the second.
    first = [_ids_row("b1", "m1"), _ids_row("a2", "m2"), _ids_row(None, None)]
    second = [_ids_row(None, "m1", None, None, None, None, None, None, None, None, None, "m2")]
    spark.createDataFrame(first, AD_LOG_SCHEMA).coalesce(1).write.parquet(src)
    got = {r["id"]: r["component"] for r in jobs.stream_identity_components(spark, src, job, files_per_batch=1).collect()}
    assert got == {"IMb1": "IMb1", "MCm1": "IMb1", "IMa2": "IMa2", "MCm2": "IMa2"}
    spark.createDataFrame(second, AD_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    got = {r["id"]: r["component"] for r in jobs.stream_identity_components(spark, src, job, files_per_batch=1).collect()}
    assert set(got.values()) == {"IMa2"} and len(got) == 4


def test_dw_stream_resumes_without_loss_or_duplicates(spark, data_dir, tmp_out):
    path = data_dir("odd")
    ods = warehouse.load_ods(spark, path)
    src, job = os.path.join(tmp_out, "in"), os.path.join(tmp_out, "job")
    feed(ods, src, 4, 0, 1)
    jobs.stream_dw_customer_load(spark, src, job, files_per_batch=1)
    feed(ods, src, 4, 1, 4)
    done = jobs.stream_dw_customer_load(spark, src, job, files_per_batch=1)
    assert_same_rows(done, warehouse.DW_CUSTOMER_ALL_DAYS_SQL, path)


@pytest.mark.parametrize("scale", ["odd"])
def test_profile_stream_equals_batch_profiles(spark, data_dir, scale, tmp_out):
    path = data_dir(scale)
    src, job = os.path.join(tmp_out, "in"), os.path.join(tmp_out, "job")
    feed(load_log(spark, path), src, 3, 0, 3)
    apps = profiles.load_apps(spark, path, keep_trailing=False)
    unused = spark.range(60_000).select(F.concat(F.lit("unused "), "id").alias("word"))
    nothing = profiles.load_store(spark, path).limit(0)
    streamed = jobs.stream_user_profiles(spark, src, nothing, apps, profiles.load_stopwords(spark, path).union(unused),
                                         profiles.load_cache(spark, path), job, files_per_batch=1, compact_every=2)
    batch = profiles.daily_user_profiles(spark, path, os.path.join(tmp_out, "store"))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_profile_stream_adds_to_stored_profiles(spark, tmp_out):
    src, job = os.path.join(tmp_out, "in"), os.path.join(tmp_out, "job")
    # Made-up log rows of two users, and a made-up store.
    def arrive(*users):
        rows = [{**_ids_row(u), "requestdate": "2026-03-05 10:00:00", "provincename": "P"} for u in users]
        spark.createDataFrame(rows, AD_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(src)

    stored = spark.createDataFrame(
        [("IMa", "2026-03-05", [("ZPP", 5), ("old", None)]), ("IMa", "2026-03-04", [("z", 1), ("a", None)]),
         ("IMc", "2026-03-05", [])], "user_id string, day string, tags array<struct<tag:string,weight:bigint>>")
    apps = spark.createDataFrame([], "appid string, appname string")
    words = spark.createDataFrame([], "word string")
    cache = spark.createDataFrame([], "geohash string, areas array<string>")

    def run():
        found = jobs.stream_user_profiles(spark, src, stored, apps, words, cache, job, files_per_batch=1, compact_every=2)
        return {(r["user_id"], r["day"]): [tuple(t) for t in r["tags"]] for r in found.collect()}

    arrive("a", "a")
    assert dict(run()["IMa", "2026-03-05"])["ZPP"] == 7
    assert dict(run()["IMa", "2026-03-05"])["ZPP"] == 7
    arrive("a", "b")
    arrive("b")
    got = run()
    assert len(got) == 4
    today = dict(got["IMa", "2026-03-05"])
    assert (today["ZPP"], today["old"]) == (8, 0) and dict(got["IMb", "2026-03-05"])["ZPP"] == 2
    assert got["IMa", "2026-03-04"] == [("z", 1), ("a", None)] and got["IMc", "2026-03-05"] == []


def test_continuous_run_then_catch_up(spark, data_dir, tmp_out):
    path = data_dir("odd")
    src, job = os.path.join(tmp_out, "in"), os.path.join(tmp_out, "job")
    feed(load_log(spark, path), src, 4, 0, 2)
    query = jobs.stream_region_funnel(spark, src, job, every="1 second")
    try:
        feed(load_log(spark, path), src, 4, 2, 4)
        query.processAllAvailable()
    finally:
        query.stop()
    done = jobs.stream_region_funnel(spark, src, job, files_per_batch=1)
    assert_same_rows(done, reports.REGION_FUNNEL_SQL, path)


def test_identity_stream_with_snapshots_matches_batch(spark, data_dir, tmp_out):
    from adpulse.plans import identity
    path = data_dir("odd")
    src, job = os.path.join(tmp_out, "in"), os.path.join(tmp_out, "job")
    feed(load_log(spark, path), src, 5, 0, 5)
    done = jobs.stream_identity_components(spark, src, job, files_per_batch=1, compact_every=2)
    assert_same_rows(done, identity.IDENTITY_COMPONENTS_SQL, path)
    written = spark.read.parquet(os.path.join(job, jobs.LABELS))
    # Later batches write only the labels they change, not the whole table.
    sizes = {r[0]: r[1] for r in written.groupBy("batch_id").count().collect()}
    assert sum(sizes.values()) < len(sizes) * done.count()


def test_unwritten_change_log_reads_empty(spark, tmp_out):
    schema = spark.createDataFrame([], "k string, n long").schema
    assert latest(spark, os.path.join(tmp_out, "never"), schema, ["k"]).count() == 0


def test_stream_with_nothing_to_count(spark, tmp_out):
    from adpulse.schemas import GEO_RESPONSE_SCHEMA
    src, job = os.path.join(tmp_out, "in"), os.path.join(tmp_out, "job")
    # Made-up geocoder answers that are all unusable (failed, truncated, missing).
    rows = [(1, 116.3, 39.9, '{"status":"0"}', None), (2, 116.3, 39.9, '{"status":"1","regeocode":{', None),
            (3, 116.3, 39.9, None, None)]
    spark.createDataFrame(rows, "response_id long, lon double, lat double, body string, fetched_at timestamp") \
        .select([F.col(f.name).cast(f.dataType) for f in GEO_RESPONSE_SCHEMA.fields]).write.parquet(src)
    assert jobs.stream_poi_type_counts(spark, src, job, files_per_batch=1).count() == 0
