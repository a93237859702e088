import math
import random

import pytest

from adpulse.operators.approx import frequent_items
from adpulse.plans import approx
from adpulse.plans.reports import PRIMARY_ID_SQL
from adpulse.plans.sqlparts import KEPT_WORDS, STOPWORDS
from tests.oracle import duckdb_rows

SCALES = ["sf0.01", "odd"]


def _key(r, n):
    return tuple(r[:n])


@pytest.mark.parametrize("scale", SCALES)
def test_region_users_within_five_percent(spark, data_dir, scale):
    path = data_dir(scale)
    _, exact = duckdb_rows(f"""SELECT provincename, cityname, count(*), count(DISTINCT {PRIMARY_ID_SQL})
        FROM ad_log GROUP BY 1, 2""", path)
    got = {_key(r, 2): (r["rows"], r["users"]) for r in approx.approx_region_users(spark, path).collect()}
    assert len(got) == len(exact)
    for p, c, rows, users in exact:
        g_rows, g_users = got[(p, c)]
        assert g_rows == rows
        assert abs(g_users - users) <= 0.05 * users


@pytest.mark.parametrize("scale", SCALES)
def test_channel_users_within_five_percent(spark, data_dir, scale):
    path = data_dir(scale)
    _, exact = duckdb_rows("""SELECT sources, channels, device_type, bdp_day,
        count(DISTINCT device_num), count(device_num) FROM ods_release_session
        WHERE release_status = '01' GROUP BY 1, 2, 3, 4""", path)
    got = {_key(r, 4): (r["user_count"], r["total_count"])
           for r in approx.approx_channel_users(spark, path).collect()}
    assert len(got) == len(exact)
    for s, c, d, day, users, total in exact:
        g_users, g_total = got[(s, c, d, day)]
        assert g_total == total
        assert abs(g_users - users) <= 0.05 * users


@pytest.mark.parametrize("scale", SCALES)
def test_price_quantile_ranks_within_one_percent(spark, data_dir, scale):
    path = data_dir(scale)
    _, rows = duckdb_rows("""SELECT appid, list_sort(list(winprice)) FROM ad_log
        WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0
        AND winprice IS NOT NULL GROUP BY 1""", path)
    got = {r["appid"]: r for r in approx.approx_app_price_quantiles(spark, path).collect()}
    assert len(got) == len(rows)
    for appid, prices in rows:
        g = got[appid]
        n = len(prices)
        assert g["wins"] == n
        for q, est in ((0.5, g["p50"]), (0.9, g["p90"])):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(prices) if v == est]
            assert ranks, (appid, est)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_top_keywords_bounds(spark, data_dir, scale):
    path = data_dir(scale)
    _, exact = duckdb_rows(f"""SELECT w, count(*) FROM (
        SELECT unnest({KEPT_WORDS}) AS w FROM ad_log, {STOPWORDS} sw) GROUP BY 1""", path)
    counts = dict(exact)
    n = sum(counts.values())
    got = {r["keyword"]: r["occurrences"] for r in approx.approx_top_keywords(spark, path).collect()}
    for w, c in counts.items():
        if c >= 0.005 * n:
            assert w in got
    for w, est in got.items():
        assert counts.get(w, 0) >= 0.0025 * n
        assert abs(est - counts[w]) <= 0.001 * n


def test_frequent_items_on_skewed_partitions(spark):
    # Made-up stream: one value holds a third of all rows, a few are frequent,
    # and a long tail of distinct values is spread over many partitions.
    rnd = random.Random(7)
    values = ["hot"] * 30000 + [f"warm{i}" for i in range(5) for _ in range(1500)]
    values += [f"tail{rnd.randrange(60000)}" for _ in range(62500)]
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "w string").repartition(16)
    got = {r["w"]: r["occurrences"] for r in frequent_items(df, "w", 0.01, 0.002).collect()}
    n = len(values)
    assert set(got) == {"hot", *[f"warm{i}" for i in range(5)]}
    assert abs(got["hot"] - 30000) <= 0.001 * n
    assert all(abs(got[f"warm{i}"] - 1500) <= 0.001 * n for i in range(5))
