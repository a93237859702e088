import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.operators import clicks, profiles as profile_ops
from adpulse.plans import bidding, ingest, nightly, profiles
from tests.oracle import assert_same_rows

COUNTS = "appid string, adspacetype int, client int, networkmannername string, impressions long, clicks long"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nightly_run_accounts_for_every_line(spark, data_dir, tmp_out, scale):
    path = data_dir(scale)
    summary = nightly.nightly_log_run(spark, path, f"{tmp_out}/night")
    assert_same_rows(summary, nightly.NIGHTLY_LOG_RUN_SQL, path)
    rejected = spark.read.parquet(f"{tmp_out}/night/{ingest.QUARANTINE}").count()
    assert summary.agg(F.sum("log_rows")).first()[0] + rejected == ingest.load_log_text(spark, path).count()
    assert spark.read.parquet(f"{tmp_out}/night/{nightly.APP_FUNNEL}").count() > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rebuilt_profiles_match_reference_sql(spark, data_dir, scale):
    path = data_dir(scale)
    assert_same_rows(profiles.profile_store_daily_rebuild(spark, path, "2026-03-05"),
                     profiles.profile_rebuild_sql("2026-03-05"), path)


def test_profiles_compared_by_summed_tags(spark):
    schema = "user_id string, tags array<struct<tag:string,weight:bigint>>"
    # Made-up profiles: equal once summed, different, and on one side only.
    rebuilt = spark.createDataFrame([("a", [("y", 1), ("x", 1)]), ("a", [("x", 1)]), ("b", [("x", 1)]), ("c", [])], schema)
    stored = spark.createDataFrame([("a", [("x", 2), ("y", 1)]), ("b", [("x", None)]), ("d", [("x", 1)]), ("e", None)], schema)
    got = {r[0]: (r[1], r[2] and [tuple(t) for t in r[2]], r[3] and [tuple(t) for t in r[3]], r[4])
           for r in profile_ops.compare_profiles(rebuilt, stored).collect()}
    assert got == {"a": (2, [("x", 2), ("y", 1)], [("x", 2), ("y", 1)], True), "b": (1, [("x", 1)], [("x", 0)], False),
                   "c": (1, [], None, False), "d": (0, None, [("x", 1)], False), "e": (0, None, [], False)}


def fitted(rows):
    """Click probabilities by Newton's method on the penalised likelihood."""
    categories = sorted({(k, row[k]) for row in rows for k in range(4)}, key=str)
    x = np.array([[1.0] + [float(row[k] == v) for k, v in categories] for row in rows])
    n, clicked = np.array([row[4] for row in rows], float), np.array([row[5] for row in rows], float)
    penalty = np.diag([0.0] + [2 * clicks.PENALTY] * len(categories))
    effects = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ effects))
        slope = x.T @ (n * p - clicked) / n.sum() + penalty @ effects
        effects -= np.linalg.solve((x.T * (n * p * (1 - p))) @ x / n.sum() + penalty, slope)
    return 1 / (1 + np.exp(-x @ effects))


def test_click_model_reaches_the_minimum(spark, tmp_out):
    # Made-up counts with NULL and empty categories, and one that was never clicked.
    rows = [("a", 1, 1, "4G", 900, 90), ("a", 2, None, "", 40, 13), (None, 1, 2, "4G", 7, 0), ("", 2, 1, None, 300, 3),
            ("b", None, 2, "", 1, 1), ("b", 1, 1, None, 55, 20)]
    counts = spark.createDataFrame(rows, COUNTS)
    model = clicks.fit_click_model(counts, f"{tmp_out}/model")
    got = {tuple(r)[:4]: r["click_probability"] for r in clicks.click_probability(counts, model).collect()}
    for row, expected in zip(rows, fitted(rows)):
        assert got[row[:4]] == pytest.approx(expected, abs=1e-6)
    unseen = counts.limit(1).withColumn("appid", F.lit("new"))
    assert 0 < clicks.click_probability(unseen, model).first()["click_probability"] < 1


@pytest.mark.parametrize("clicked", [0, 5])
def test_click_model_with_one_outcome(spark, tmp_out, clicked):
    counts = spark.createDataFrame([("a", 1, 1, "4G", 5, clicked), ("b", 1, 1, "4G", 5, clicked)], COUNTS)
    got = clicks.click_probability(counts, clicks.fit_click_model(counts, f"{tmp_out}/model")).collect()
    assert [r["click_probability"] for r in got] == [clicked / 5] * 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_modelled_clicks_add_up(spark, data_dir, scale):
    found = bidding.click_probability_model(spark, data_dir(scale))
    modelled, counted = found.agg(F.sum(F.col("impressions") * F.col("click_probability")), F.sum("clicks")).first()
    assert modelled == pytest.approx(counted, rel=1e-6)
