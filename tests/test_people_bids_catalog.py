"""Settlement, catalog tables, people, bid curves, tag families, nearest areas and segments."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from adpulse.functions.demographics import register_functions
from adpulse.operators import geo as geo_ops
from adpulse.operators import graph, segments, winrate
from adpulse.operators.settlement import distinct_wins, settlement_lines
from adpulse.plans import catalog, people, profiles, warehouse
from tests.oracle import assert_same_rows

MONTH = (warehouse.SQL_BEGIN, warehouse.SQL_END)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_no_row_of_an_erased_person_remains(spark, data_dir, tmp_out, scale):
    path = data_dir(scale)
    asked = "SELECT user_id AS id FROM profile_store WHERE day = '2026-02-23'"
    requested = profiles.load_store(spark, path).where("day = '2026-02-23'").selectExpr("user_id AS id")
    report = people.erase_people(spark, path, requested, f"{tmp_out}/left")
    assert_same_rows(report, people.erase_people_sql(asked), path)
    persons = {r.person for r in report.collect()}
    members = graph.id_components(people.load_log(spark, path), people.SHARED_IDS).where(F.col("component").isin(list(persons)))
    gone = {r.id for r in members.collect()} | {r.id for r in report.collect()}
    log = spark.read.parquet(f"{tmp_out}/left/ad_log")
    store = spark.read.parquet(f"{tmp_out}/left/profile_store")
    assert log.columns == people.load_log(spark, path).columns
    assert graph.row_ids(log).where(F.arrays_overlap("ids", F.array(*[F.lit(i) for i in gone]))).count() == 0
    assert store.where(F.col("user_id").isin(list(gone))).count() == 0
    sums = report.dropDuplicates(["person"]).agg(F.sum("log_rows"), F.sum("profile_rows")).first()
    assert log.count() + sums[0] == people.load_log(spark, path).count()
    assert store.count() + sums[1] == profiles.load_store(spark, path).count()


def test_catalog_rerun_replaces_only_its_own_days(spark, data_dir):
    ods = warehouse.load_ods(spark, data_dir("odd"))
    database = catalog.new_database(spark)

    def rows():
        return {t: sorted(map(str, spark.table(f"{database}.{t}").collect()))
                for t in (warehouse.DW_CUSTOMER_TABLE, warehouse.DW_EXPOSURE_TABLE)}

    catalog.load_delivery_tables(ods, database, *MONTH)
    before = rows()
    assert all(before.values())
    catalog.load_delivery_tables(ods, database, "2026-03-04", "2026-03-09")
    assert rows() == before
    catalog.load_delivery_tables(ods.where("bdp_day <> '2026-03-05'"), database, "2026-03-04", "2026-03-06")
    assert rows() == {t: [r for r in kept if "bdp_day='2026-03-05'" not in r] for t, kept in before.items()}
    assert spark.sql(f"SELECT {database}.getAgeRange(30)").first()[0] == "3"
    register_functions(spark)  # the session's own function does not depend on a database
    assert spark.sql("SELECT getAgeRange(101)").first()[0] == ""
    with pytest.raises(ValueError):
        catalog.load_delivery_tables(ods, database, "2026-03-09", "2026-03-04")


def test_a_late_copy_changes_no_settled_line(spark):
    # Made-up wins: s1 arrives again a day later, s2 arrives a day late, s3 has no price.
    win = (1, 1, 1, 1, 7, 3)
    rows = [("s1", "2026-03-01 10:00:00", "2026-03-01 10:00:01", 500.0, 250.0, *win),
            ("s2", "2026-03-01 23:59:00", "2026-03-02 00:10:00", 100.0, 50.0, *win),
            ("s3", "", "2026-03-02 00:10:00", None, 50.0, *win)]
    schema = """sessionid string, requestdate string, callbackdate string, winprice double, adpayment double,
        iseffective int, isbilling int, isbid int, iswin int, adorderid int, advertisersid int, requestmode int, processnode int"""
    rows = [(*r, 2, 0) for r in rows]
    log = spark.createDataFrame(rows, schema)
    late = spark.createDataFrame([(rows[0][0], rows[0][1], "2026-03-05 00:00:00", *rows[0][3:])], schema)
    expected = {(3, "2026-03-01", "2026-03-01", 1, 0.5, 0.25, 0), (3, "2026-03-01", "2026-03-02", 1, 0.1, 0.05, 0),
                (3, None, "2026-03-02", 1, 0.0, 0.05, 1)}
    for table in (log, log.unionByName(log).unionByName(late)):
        assert {tuple(r) for r in settlement_lines(distinct_wins(table)).collect()} == expected


def test_pools_give_the_best_rising_function():
    pick = random.Random(8)
    for _ in range(200):
        bids = [pick.randrange(1, 5) for _ in range(pick.randrange(1, 12))]
        wins = [pick.randrange(n + 1) for n in bids]
        pools = winrate.pool_violators(bids, wins)
        mean = lambda a, b: Fraction(sum(wins[a:b + 1]), sum(bids[a:b + 1]))
        places = range(len(bids))
        best = [max(min(mean(a, b) for b in places if b >= i) for a in places if a <= i) for i in places]
        members = [[k for k in places if pools[k] == pools[i]] for i in places]
        assert best == [mean(m[0], m[-1]) for m in members]


def test_curve_over_many_slices_of_prices(spark):
    # Made-up bids: the chance of winning rises, then falls, so the end of the curve is one long pool.
    bids = spark.range(60_000).select(
        F.when(F.col("id") % 2 == 0, 1).alias("adspacetype"), F.when(F.col("id") % 100 == 1, float("nan")).otherwise(
            F.floor(F.col("id") / 4) / 8.0).alias("bidprice"),
        F.when(F.pmod(F.xxhash64("id"), F.lit(30_000)) < 30_000 - F.abs(F.col("id") - 30_000), 1).otherwise(0).alias("iswin"),
        *[F.lit(1).alias(c) for c in ("iseffective", "isbilling", "isbid", "adorderid", "requestmode", "processnode")])
    curve = winrate.win_rate_curve(bids).orderBy("adspacetype", "bidprice").collect()
    expected = bids.where("NOT isnan(bidprice)").groupBy("adspacetype").agg(F.count("iswin"), F.sum("iswin")).collect()
    assert len(expected) == 2
    for kind, n_bids, n_wins in expected:
        part = [r for r in curve if r.adspacetype == kind]
        rates = [r.win_probability for r in part]
        assert rates == sorted(rates) and len(set(rates)) > 10
        assert (sum(r.bids for r in part), sum(r.wins for r in part)) == (n_bids, n_wins)
        assert math.isclose(sum(r.bids * r.win_probability for r in part), n_wins)
        pools = winrate.pool_violators([r.bids for r in part], [r.wins for r in part])
        assert len(set(pools)) == len(set(rates))


def test_a_cell_meets_few_points_of_a_crowd(spark):
    points = [(113.5 + i * 0.0004, 34.5 + j * 0.0004, ["centre"]) for i in range(50) for j in range(50)]
    known = spark.createDataFrame(points, "lon double, lat double, areas array<string>")
    cells = spark.createDataFrame([(f"c{i}", 113.48 - i * 0.001, 34.51) for i in range(10)], "geohash string, lon double, lat double")
    pairs = geo_ops.pairs_in_reach(cells, known, 0.05)
    assert pairs.count() < len(points)  # of ten times as many
    nearest = pairs.groupBy("geohash").agg(F.min(F.struct("m", "__lon", "__lat")).alias("p")).select("p.*").collect()
    assert len(nearest) == 10 and {round(p["__lon"], 6) for p in nearest} == {113.5}
    assert {round(p["__lat"], 6) for p in nearest} == {34.51}


def test_nearest_answer_may_lie_across_the_date_line_or_an_ocean(spark):
    body = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"%s"}]}}}'
    answers = [(179.99, 10.0, body % "east"), (-60.0, -30.0, body % "far"), (20.0, 50.0, body % "b"), (20.0, 50.0, body % "a"),
               (20.001, 50.0, None)]
    responses = spark.createDataFrame(answers, "lon double, lat double, body string")
    cells = spark.createDataFrame([("w", -179.99, 10.0), ("s", -70.0, -80.0), ("n", 20.002, 50.0), ("o", 20.0, 50.0)],
                                  "geohash string, lon double, lat double")
    found = {r.geohash: (r.areas, r.distance_m) for r in geo_ops.nearest_areas(cells, responses).collect()}
    assert {k: v[0] for k, v in found.items()} == {"w": ["east"], "s": ["far"], "n": ["a"], "o": ["a"]}
    assert found["o"][1] == 0 and math.isclose(found["w"][1], 2190, rel_tol=0.01)
    none = geo_ops.nearest_areas(cells, responses.limit(0)).collect()
    assert len(none) == 4 and all(r.areas is None and r.distance_m is None for r in none)


def test_a_callers_tags_leave_all_others_as_they_are(spark, data_dir):
    path = data_dir("odd")
    with_categories = profiles.custom_tag_profiles(spark, path, [profiles.app_category_tags(spark, path, 3)])
    without = profiles.custom_tag_profiles(spark, path, [])
    rest = with_categories.withColumn("tags", F.filter("tags", lambda t: ~t.tag.startswith("CAT")))
    assert rest.exceptAll(without).count() == 0 and without.exceptAll(rest).count() == 0


def test_users_are_in_the_segment_that_fits_them_best(spark):
    # Made-up users of five kinds; "void" has no weight at all and is left out.
    pick = random.Random(2)
    rows = [(f"u{k}", [(f"kind{k % 5}", 50), (f"tag{pick.randrange(9)}", 5), (None, 9), ("empty", None)]) for k in range(200)]
    rows += [("u1", [("kind1", 7)]), ("void", [("kind1", 0), (None, 3)])]
    store = spark.createDataFrame(rows, "user_id string, tags array<struct<tag:string,weight:bigint>>")
    vectors = segments.tag_vectors(store)
    placed, centres = segments.segment_users(vectors, 5)
    kinds = {}
    for r in placed.collect():
        kinds.setdefault(r.segment, []).append(r.similarity)
    assert set(kinds) == set(range(5)) and sum(map(len, kinds.values())) == 200
    again = segments.place_users(vectors, centres, 5).withColumnRenamed("segment", "closest")
    joined = placed.join(again, "user_id")
    assert joined.count() == 200 and joined.where("segment <> closest").count() <= 2
    few, _ = segments.segment_users(vectors.where("user_id IN ('u0', 'u1')"), 5)
    assert {(r.segment, round(r.similarity, 9)) for r in few.collect()} == {(0, 1.0), (1, 1.0)}
    assert segments.segment_users(vectors.limit(0), 5)[0].count() == 0
