from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adpulse.functions.funnel import INDEPENDENT, NESTED
from adpulse.operators.reports import funnel_by

SCHEMA = ("provincename string, requestmode int, processnode int, iseffective int, isbilling int, "
          "isbid int, iswin int, adorderid int, winprice double, adpayment double")

small = st.one_of(st.none(), st.integers(min_value=-1, max_value=4))
price = st.one_of(st.none(), st.integers(min_value=0, max_value=5000).map(float))
rows = st.lists(st.tuples(st.sampled_from(["p1", "p2", None]), small, small, small, small, small,
                          small, small, price, price), max_size=60)


def brute_force(data, rules):
    def z(v):
        return 0 if v is None else v
    out = {}
    for prov, rm, pn, eff, bill, bid, win, order, wp, pay in data:
        rm, pn, eff, bill, bid, win, order = map(z, (rm, pn, eff, bill, bid, win, order))
        billable = eff == 1 and bill == 1
        if rules == NESTED:
            won = billable and bid == 1 and win == 1 and order != 0
            flags = [rm == 1 and pn in (1, 2, 3), rm == 1 and pn in (2, 3), rm == 1 and pn == 3,
                     rm in (2, 3) and eff == 1, rm == 3 and eff == 1, billable and bid == 1, won]
            paid = won
        else:
            flags = [rm == 1 and pn >= 1, rm == 1 and pn >= 2, rm == 1 and pn == 3,
                     rm == 2 and eff == 1, rm == 3 and eff == 1, billable and bid == 1,
                     billable and win == 1 and order != 0]
            paid = billable and win == 1
        acc = out.setdefault(prov, [0] * 7 + [0.0, 0.0])
        for i, f in enumerate(flags):
            acc[i] += int(f)
        if paid:
            acc[7] += z(wp)
            acc[8] += z(pay)
    return {k: tuple(v[:7]) + (v[7] / 1000.0, v[8] / 1000.0) for k, v in out.items()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, rules=st.sampled_from([NESTED, INDEPENDENT]), parts=st.integers(1, 5))
def test_funnel_matches_brute_force_and_laws(spark, data, rules, parts):
    df = spark.createDataFrame(data, SCHEMA).repartition(parts)
    got = {r[0]: tuple(r[1:]) for r in funnel_by(df, ["provincename"], rules).collect()}
    want = brute_force(data, rules)
    assert set(got) == set(want)
    for k, g in got.items():
        w = want[k]
        assert g[:7] == w[:7]
        assert abs(g[7] - w[7]) < 1e-9 and abs(g[8] - w[8]) < 1e-9
        raw, valid, ad, imp, clk, bids, wins = g[:7]
        assert ad <= valid <= raw
        if rules == NESTED:
            # Only the nested rules count a click as an impression and a win as a bid.
            assert clk <= imp and wins <= bids


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(words=st.lists(st.text(alphabet="ab|c  \t文😀", max_size=12), max_size=30))
def test_keyword_tags_keep_repeats_and_lengths(spark, words):
    from adpulse.operators.tags import with_kept_keywords
    # Made-up keyword strings, stop list of one word.
    df = spark.createDataFrame([(w,) for w in words], "keywords string")
    stop = spark.createDataFrame([("abc",)], "line string").select(F.col("line").alias("word"))
    got = [list(r[0]) for r in with_kept_keywords(df, stop).select("kept_words").collect()]
    want = [[x for x in w.split("|") if 3 <= len(x) <= 8 and x != "abc"] for w in words]
    assert got == want
