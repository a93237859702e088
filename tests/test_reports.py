import random
from fractions import Fraction

import pytest

from adpulse.functions.funnel import MEASURES
from adpulse.operators.reports import REGION_KEYS, exact_region_funnel
from adpulse.plans import reports
from adpulse.sources.sinks import report_lines
from tests.oracle import assert_same_rows

CASES = [
    (reports.region_funnel_report, reports.REGION_FUNNEL_SQL),
    (reports.app_funnel_report, reports.APP_FUNNEL_SQL),
    (reports.app_distribution_report, reports.APP_DISTRIBUTION_SQL),
    (reports.region_count_export, reports.REGION_COUNT_SQL),
    (reports.daily_region_funnel, reports.DAILY_REGION_FUNNEL_SQL),
    (reports.daily_app_funnel, reports.DAILY_APP_FUNNEL_SQL),
    (reports.device_funnel, reports.DEVICE_FUNNEL_SQL),
    (reports.ad_slot_funnel, reports.AD_SLOT_FUNNEL_SQL),
    (reports.top_apps_per_province, reports.TOP_APPS_SQL),
    (reports.hourly_request_volume, reports.HOURLY_VOLUME_SQL),
    (reports.daily_active_devices, reports.DAILY_ACTIVE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, data_dir, scale, job, sql):
    path = data_dir(scale)
    assert_same_rows(job(spark, path), sql, path)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_region_distribution_is_ordered(spark, data_dir, scale):
    path = data_dir(scale)
    df = reports.region_distribution_report(spark, path)
    assert_same_rows(df, reports.REGION_DISTRIBUTION_SQL, path, ordered=True)


def test_region_text_sums_prices_as_decimals(spark):
    # Made-up won rows whose prices do not add up exactly as binary fractions.
    rows = [("p", "c", 2, 0, 1, 1, 1, 1, 7, price, 0.1) for price in (0.1, 0.2, 0.3, None)]
    rows += [(None, "", 1, 3, 0, 0, 0, 0, 0, 5.0, 5.0), ("q", "c", 3, 0, 1, 1, 1, 1, 7, 2e10, 0.5)]
    log = spark.createDataFrame(rows, """provincename string, cityname string, requestmode int, processnode int,
        iseffective int, isbilling int, isbid int, iswin int, adorderid int, winprice double, adpayment double""")
    lines = report_lines(exact_region_funnel(log), REGION_KEYS, MEASURES)
    assert {r[0] for r in lines.collect()} == {
        "(p,c),0.0,0.0,0.0,4.0,0.0,4.0,4.0,6.0E-4,4.0E-4",
        "(null,),1.0,1.0,1.0,0.0,0.0,0.0,0.0,0.0,0.0",
        "(q,c),0.0,0.0,0.0,1.0,1.0,1.0,1.0,2.0E7,5.0E-4"}


def test_money_totals_are_exact_at_any_scale(spark):
    # Made-up prices from 15 decimals up to 1e22; "NaN" counts as no price.
    pick = random.Random(3)
    prices = {"fine": [pick.randrange(10 ** 15) / 10 ** 15 for _ in range(200)] + [1e13],
              "wide": [1e-15, 1e22, 123456789.125, 0.1, 1e22], "none": [float("nan"), None]}
    rows = [("p", city, 2, 0, 1, 1, 1, 1, 7, price, price) for city, values in prices.items() for price in values]
    log = spark.createDataFrame(rows, """provincename string, cityname string, requestmode int, processnode int,
        iseffective int, isbilling int, isbid int, iswin int, adorderid int, winprice double, adpayment double""")
    expected = {city: float(sum(Fraction(repr(v)) for v in values if v == v and v is not None) / 1000)
                for city, values in prices.items()}
    found = exact_region_funnel(log.repartition(5)).collect()
    assert {r.cityname: (r.spend, r.cost) for r in found} == {city: (v, v) for city, v in expected.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_region_text_has_one_written_line_per_region(spark, data_dir, tmp_out, scale):
    path = data_dir(scale)
    lines = reports.region_funnel_text(spark, path, f"{tmp_out}/text")
    assert lines.columns == ["line"]
    assert lines.count() == reports.region_count_export(spark, path).count()
    assert lines.exceptAll(spark.read.text(f"{tmp_out}/text")).count() == 0
