import pytest
from pyspark.sql import functions as F

from adpulse.functions.demographics import register_functions
from adpulse.operators import warehouse as ops
from adpulse.plans import warehouse as wh
from adpulse.sources.catalog import insert_partitions, preview, read_catalog_table, sql_report


def test_insert_replaces_only_present_days(spark, data_dir):
    ods = wh.load_ods(spark, data_dir("odd"))
    spark.sql("DROP TABLE IF EXISTS dw_exposure_test")
    spark.sql("""CREATE TABLE dw_exposure_test (release_session STRING, release_status STRING,
        device_num STRING, device_type STRING, sources STRING, channels STRING, ct BIGINT,
        bdp_day STRING) USING parquet PARTITIONED BY (bdp_day)""")
    insert_partitions(ops.dw_exposure(ods, "2026-03-01", "2026-03-31"), "dw_exposure_test")
    before = {r[0]: r[1] for r in spark.table("dw_exposure_test").groupBy("bdp_day").count().collect()}
    one_day = ops.dw_exposure(ods, "2026-03-05", "2026-03-05").limit(1)
    insert_partitions(one_day, "dw_exposure_test")
    after = {r[0]: r[1] for r in spark.table("dw_exposure_test").groupBy("bdp_day").count().collect()}
    assert after["2026-03-05"] == 1
    assert {d: c for d, c in after.items() if d != "2026-03-05"} == \
        {d: c for d, c in before.items() if d != "2026-03-05"}
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") != "dynamic" or \
        spark.conf.get("spark.sql.sources.partitionOverwriteMode") is None
    got = read_catalog_table(spark, "dw_exposure_test", ["bdp_day", "upper(sources) AS s"])
    assert got.columns == ["bdp_day", "s"]


def test_age_range_sql_function(spark):
    register_functions(spark)
    got = [r[0] for r in spark.sql(
        "SELECT getAgeRange(a) FROM VALUES (0), (1), (17), (18), (25), (26), (45), (46), (100), "
        "(101), (NULL) AS t(a)").collect()]
    assert got == ["", "1", "1", "2", "2", "3", "4", "5", "5", "", ""]


def test_sql_report_and_preview(spark, data_dir):
    ods = wh.load_ods(spark, data_dir("odd"))
    df = sql_report(spark, "SELECT bdp_day, count(*) AS n FROM ods GROUP BY bdp_day", ods=ods)
    assert df.agg(F.sum("n")).first()[0] == ods.count()
    first = preview(df, 3, ["bdp_day"]).collect()
    assert [r["bdp_day"] for r in first] == sorted(r["bdp_day"] for r in df.collect())[:3]


@pytest.mark.parametrize("keys", [["provincename", "cityname"]])
def test_report_columns_are_pruned(spark, data_dir, keys):
    from adpulse.operators.reports import region_funnel
    from adpulse.plans.reports import load_log
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = region_funnel(load_log(spark, data_dir("odd")))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    schema = plan[plan.index("ReadSchema: struct<") + len("ReadSchema: struct<"):]
    schema = schema[:schema.index(">")]
    assert len(schema.split(",")) == 11
    assert "Python" not in plan and "ArrowEval" not in plan


def test_geocode_reader_skips_bad_lines(spark, tmp_out):
    import os
    from adpulse.sources.tables import read_geocode_responses
    path = os.path.join(tmp_out, "answers.jsonl")
    # Made-up geocoder answers: a good one, a failed one, a truncated one, one with a bad list item.
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"},7]},'
                '"pois":[{"type":"x;y","businessarea":"A"},"z"]}}\n')
        f.write('{"status":"0","regeocode":{}}\n')
        f.write('{"status":"1","regeocode":{"pois":[\n')
        f.write('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[[]]},"pois":[]}}\n')
    got = [(r["ok_status"], list(r["areas"]), len(r["pois"] or [])) for r in
           read_geocode_responses(spark, path).collect()]
    assert got == [(True, ["A"], 1), (False, [], 0), (False, [], 0), (True, [], 0)]


def test_row_flags_sum_to_report(spark, data_dir):
    from adpulse.functions.funnel import MEASURES
    from adpulse.operators.geo import filter_geo_bounds
    from adpulse.operators.reports import region_funnel, with_funnel_flags
    from adpulse.plans.reports import load_log
    log = load_log(spark, data_dir("odd"))
    summed = with_funnel_flags(log).groupBy("provincename", "cityname").agg(
        *[F.sum(m).alias(m) for m in MEASURES])
    report = region_funnel(log)
    key = ["provincename", "cityname"]
    a = {tuple(r[:2]): tuple(r[2:]) for r in summed.select(*key, *MEASURES).collect()}
    b = {tuple(r[:2]): tuple(r[2:]) for r in report.select(*key, *MEASURES).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][:7] == b[k][:7]
        assert all(abs(x - y) < 1e-6 for x, y in zip(a[k][7:], b[k][7:]))
    inside = filter_geo_bounds(log)
    assert 0 < inside.count() < log.count()


def test_lookup_is_broadcast_only_within_the_byte_threshold(spark, data_dir):
    from adpulse.operators.lookup import lookup_side
    from adpulse.plans.reports import load_apps, load_log
    path = data_dir("odd")
    log, apps = load_log(spark, path).select("appid"), load_apps(spark, path)

    def plan(threshold):
        before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        try:
            joined = log.join(lookup_side(apps), "appid", "left")
            return joined._jdf.queryExecution().executedPlan().toString()
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

    assert "BroadcastHashJoin" in plan("10g")
    small_limit = plan("10")
    assert "BroadcastHashJoin" not in small_limit and "SortMergeJoin" in small_limit


def test_report_text_and_json_round_trip(spark, data_dir, tmp_out):
    import os
    from adpulse.functions.funnel import MEASURES
    from adpulse.plans.reports import app_funnel_report, region_count_export, region_funnel_report
    path = data_dir("odd")
    text = os.path.join(tmp_out, "region_text")
    report = region_funnel_report(spark, path, text_out=text)
    back = {}
    for line in spark.read.text(text).collect():
        key, rest = line[0][1:].split(")", 1)
        values = [float(v) for v in rest.lstrip(",").split(",")]
        back[tuple(None if k == "null" else k for k in key.split(",", 1))] = values
    want = {(r[0], r[1]): [float(r[m]) for m in MEASURES] for r in report.collect()}
    assert back.keys() == want.keys()
    assert all(abs(a - b) < 1e-9 for k in want for a, b in zip(back[k], want[k]))
    app_text = os.path.join(tmp_out, "app_text")
    apps = app_funnel_report(spark, path, text_out=app_text)
    assert spark.read.text(app_text).count() == apps.count()
    out = os.path.join(tmp_out, "counts_json")
    counts = region_count_export(spark, path, json_out=out)
    stored = spark.read.schema("ct long, provincename string, cityname string").json(out)
    stored = stored.select("provincename", "cityname", "ct")
    # Folder names cannot tell an empty name from a missing one; both read back as NULL.
    expected = counts.select(*[F.when(F.col(c) != "", F.col(c)).alias(c)
                               for c in ("provincename", "cityname")], "ct")
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
    import pytest as _pytest
    with _pytest.raises(Exception):
        region_count_export(spark, path, json_out=out)


def test_day_range_prunes_partitions(spark, data_dir, tmp_out):
    import os
    path = data_dir("odd")
    store = os.path.join(tmp_out, "wh")
    wh.dw_release_exposure_load(spark, path, wh.SQL_BEGIN, wh.SQL_END, warehouse=store)
    df = wh.read_warehouse_table(spark, store, wh.DW_EXPOSURE_TABLE).where(
        "bdp_day >= '2026-03-03' AND bdp_day < '2026-03-05'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bdp_day" in plan
    assert {r[0] for r in df.select("bdp_day").distinct().collect()} <= {"2026-03-03", "2026-03-04"}


def test_command_line_lists_and_runs_jobs(spark, data_dir, tmp_out, capsys):
    import os
    from adpulse.__main__ import jobs, main
    names = jobs()
    assert {"region_funnel_report", "warehouse_backfill", "approx_top_keywords"} <= set(names)
    assert not any(n.startswith("load_") for n in names)
    out = os.path.join(tmp_out, "cli")
    assert main(["device_funnel", data_dir("odd"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_top_apps_limit_runs_before_the_shuffle(spark, data_dir):
    from adpulse.plans.reports import top_apps_per_province
    plan = top_apps_per_province(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    partial = plan.index("WindowGroupLimit", plan.index("Exchange hashpartitioning(provincename"))
    assert "Partial" in plan[partial:plan.index("\n", partial)]
