import os

import pytest
from pyspark.sql import functions as F

from adpulse.plans import ingest, profiles
from adpulse.plans.reports import REGION_FUNNEL_SQL, region_funnel_report
from adpulse.plans.sqlparts import app_dictionary
from tests.oracle import assert_same_rows

CASES = [
    (ingest.ingest_ad_log, ingest.INGEST_AD_LOG_SQL),
    (ingest.rejected_log_lines, ingest.REJECTED_LINES_SQL),
    (ingest.app_dictionary_load, f"SELECT appid, appname FROM {app_dictionary(True)}"),
    (profiles.profile_text_export, profiles.PROFILE_TEXT_SQL),
    (profiles.audience_tag_reach, profiles.AUDIENCE_REACH_SQL),
    (profiles.lookalike_audience, profiles.LOOKALIKE_SQL),
    (ingest.app_dictionary_conflicts, ingest.APP_CONFLICTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, sql):
    path = data_dir(scale)
    assert_same_rows(job(spark, path), sql, path)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rollup_matches_reference_sql(spark, data_dir, scale):
    path = data_dir(scale)
    assert_same_rows(profiles.profile_rollup(spark, path, profiles.SQL_BEGIN, profiles.SQL_END),
                     profiles.PROFILE_ROLLUP_SQL, path)


def test_ingest_accounts_for_every_line(spark, data_dir, tmp_out):
    path = data_dir("odd")
    out = ingest.ingest_log(spark, path, os.path.join(tmp_out, "ingest"))
    typed = spark.read.parquet(f"{out}/{ingest.TYPED_LOG}")
    rejected = spark.read.parquet(f"{out}/{ingest.QUARANTINE}")
    total = ingest.load_log_text(spark, path).count()
    assert typed.count() + rejected.count() == total
    assert len(typed.columns) == 85
    assert rejected.where("field_count >= 85").count() == 0


def test_ingest_coerces_java_style(spark):
    from adpulse.sources.ingest import ingest_ad_log
    # Made-up lines: numeric fields spelled the ways a raw log can spell them.
    spellings = ["+5", " 1", "1.0", "2147483648", "-0", "１", "abc", "", "7\r"]
    rows = []
    for s in spellings:
        fields = ["x"] * 85
        fields[1] = s          # advertisersid, an int
        fields[9] = s          # adprice, a double
        rows.append((",".join(fields),))
    rows.append(("too,short",))
    got = ingest_ad_log(spark.createDataFrame(rows, "line string")).select(
        "advertisersid", "adprice").collect()
    assert [r[0] for r in got] == [5, 0, 0, 0, 0, 0, 0, 0, 0]
    assert [r[1] for r in got] == [5.0, 1.0, 1.0, 2147483648.0, -0.0, 0.0, 0.0, 0.0, 7.0]


def test_region_report_text_lines(spark, data_dir, tmp_out):
    from adpulse.functions.funnel import MEASURES
    from adpulse.sources.sinks import report_lines
    path = data_dir("odd")
    report = region_funnel_report(spark, path)
    lines = report_lines(report, ["provincename", "cityname"], MEASURES).collect()
    assert len(lines) == report.count()
    assert all(r[0].startswith("(") and r[0].count(",") >= 10 for r in lines)
    assert_same_rows(report, REGION_FUNNEL_SQL, path)


def test_daily_profiles_conserve_tag_weight(spark, data_dir, tmp_out):
    path = data_dir("odd")
    store = os.path.join(tmp_out, "store")
    stored = profiles.daily_user_profiles(spark, path, store)
    tagged = profiles.tagged_users(spark, path)
    n_tags = tagged.select(F.sum(F.size("tags"))).first()[0]
    total = stored.select(F.inline("tags")).select(F.sum("weight")).first()[0]
    assert total == n_tags
    assert stored.groupBy("user_id", "day").count().where("count > 1").count() == 0
    assert stored.where("user_id = '其他'").count() > 0


def test_upsert_replaces_only_one_day(spark, data_dir, tmp_out):
    path = data_dir("odd")
    store = os.path.join(tmp_out, "upsert")
    profiles.write_profiles(profiles.load_store(spark, path), store)
    before = {r["day"]: r["count"] for r in profiles.read_store(spark, store).groupBy("day").count().collect()}
    other = sorted(before)[0]
    files_before = sorted(os.listdir(os.path.join(store, f"day={other}")))
    # Made-up batch: two users, one with unsorted tags.
    batch = spark.createDataFrame(
        [("IMx", [("b", 2), ("a", 1)]), ("MCy", [])],
        "user_id string, tags array<struct<tag:string,weight:bigint>>")
    day = "2026-03-07"
    for _ in range(2):
        after = profiles.upsert_profile_day(batch, store, day)
    got = {r["user_id"]: [tuple(t) for t in r["tags"]] for r in after.where(f"day = '{day}'").collect()}
    assert got == {"IMx": [("a", 1), ("b", 2)], "MCy": []}
    counts = {r["day"]: r["count"] for r in after.groupBy("day").count().collect()}
    assert {d: c for d, c in counts.items() if d != day} == {d: c for d, c in before.items() if d != day}
    assert sorted(os.listdir(os.path.join(store, f"day={other}"))) == files_before


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_profiles_match_reference_sql(spark, data_dir, scale, tmp_out):
    path = data_dir(scale)
    built = profiles.daily_user_profiles(spark, path, os.path.join(tmp_out, "store"))
    assert_same_rows(built, profiles.DAILY_PROFILES_SQL, path)
