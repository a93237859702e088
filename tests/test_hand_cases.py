import pytest
from pyspark.sql import functions as F

from adpulse.functions import demographics as demo
from adpulse.functions import tags as tagf
from adpulse.functions.dates import range_days
from adpulse.functions.funnel import INDEPENDENT, NESTED
from adpulse.functions.geo import with_geohash
from adpulse.functions.ids import primary_user_id
from adpulse.operators.geo import filter_geo_bounds
from adpulse.operators.reports import funnel_by

FUNNEL_INPUT = ("k string, requestmode int, processnode int, iseffective int, isbilling int, isbid int, "
                "iswin int, adorderid int, winprice double, adpayment double")

# (input row, nested measures, independent measures); prices are thousandths.
FUNNEL_CASES = [
    ((1, 1, 0, 0, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0, 0)),
    ((1, 3, 1, 1, 1, 1, 7, 2000, 1000), (1, 1, 1, 0, 0, 1, 1, 2, 1), (1, 1, 1, 0, 0, 1, 1, 2, 1)),
    ((1, 4, 0, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0, 0, 0, 0)),
    ((3, 0, 1, 0, 0, 0, 0, 0, 0), (0, 0, 0, 1, 1, 0, 0, 0, 0), (0, 0, 0, 0, 1, 0, 0, 0, 0)),
    ((2, 0, 1, 1, 0, 1, 7, 2000, 1000), (0, 0, 0, 1, 0, 0, 0, 0, 0), (0, 0, 0, 1, 0, 0, 1, 2, 1)),
    ((1, 2, 1, 1, 1, 1, 0, 2000, 1000), (1, 1, 0, 0, 0, 1, 0, 0, 0), (1, 1, 0, 0, 0, 1, 0, 2, 1)),
]


@pytest.mark.parametrize("row,nested,independent", FUNNEL_CASES)
def test_funnel_rule_sets(spark, row, nested, independent):
    values = tuple(row[:7]) + (float(row[7]), float(row[8]))
    df = spark.createDataFrame([("x", *values)], FUNNEL_INPUT)
    for rules, want in ((NESTED, nested), (INDEPENDENT, independent)):
        got = funnel_by(df, ["k"], rules).drop("k").first()
        assert tuple(got[:7]) == want[:7]
        assert (got[7], got[8]) == (float(want[7]), float(want[8]))


def test_slot_device_and_keyword_tags(spark):
    slots = spark.createDataFrame([(9, None), (10, "横幅"), (123, " "), (0, "插屏")],
                                  "adspacetype int, adspacetypename string")
    got = [list(r[0]) for r in slots.select(tagf.slot_tags()).collect()]
    assert got == [["LC09"], ["LC10", "LN横幅"], ["LC123"], ["LN插屏"]]
    devices = spark.createDataFrame([(1, "Wifi", "移动"), (0, "WIFI", None)],
                                    "client int, networkmannername string, ispname string")
    got = [list(r[0]) for r in devices.select(tagf.device_tags()).collect()]
    assert got == [["D00010001", "D00020001", "D00030001"], ["D00010004", "D00020005", "D00030004"]]
    words = spark.createDataFrame([("ab|abc|abc|the|abcdefgh|abcdefghi",)], "keywords string")
    got = list(words.select(tagf.keyword_tags(["the"])).first()[0])
    assert got == ["Kabc", "Kabc", "Kabcdefgh"]


def test_primary_user_id_order(spark):
    cols = ["imei", "mac", "idfa", "openudid", "androidid", "imeimd5", "macmd5", "idfamd5",
            "openudidmd5", "androididmd5", "imeisha1", "macsha1", "idfasha1", "openudidsha1",
            "androididsha1"]
    row1 = {c: None for c in cols} | {"imei": " ", "mac": "m", "imeimd5": "h"}
    row2 = {c: "\t" for c in cols}
    df = spark.createDataFrame([row1, row2], ", ".join(f"{c} string" for c in cols))
    assert [r[0] for r in df.select(primary_user_id()).collect()] == ["MCm", "其他"]


def test_bounds_read_coordinates_crosswise(spark):
    df = spark.createDataFrame([("73", "3"), ("39.9", "116.3"), ("116.3", "39.9"), ("x", "")],
                               "lat string, long string")
    kept = [tuple(r) for r in filter_geo_bounds(df).collect()]
    assert kept == [("73", "3"), ("116.3", "39.9")]


def test_geohash_cells(spark):
    df = spark.createDataFrame([(10.40744, 57.64911), (116.310003, 39.991957), (90.0, 45.0)],
                               "lon double, lat double")
    got = [r[0] for r in with_geohash(df, "lon", "lat").select("geohash").collect()]
    assert got == ["u4pruy", "wx4ew8", "y00000"]


def test_ages_genders_and_day_ranges(spark):
    # Made-up identity numbers.
    df = spark.createDataFrame([("000000199001010010",), ("00000020100101002X",), ("abc",)],
                               "idcard string")
    got = [tuple(r) for r in df.select(demo.age("idcard", 2024), demo.gender("idcard")).collect()]
    assert got == [(34, 1), (14, 0), (None, None)]
    bands = spark.createDataFrame([(a,) for a in [1, 17, 18, 25, 26, 35, 36, 45, 46, 100, 0, 101, None]],
                                  "age int")
    assert [r[0] for r in bands.select(demo.age_band("age")).collect()] == [
        "1", "1", "2", "2", "3", "3", "4", "4", "5", "5", "", "", ""]
    assert range_days("2024-01-01", "2024-01-01") == ["2024-01-01"]
    assert range_days("2024-01-01", "2024-01-03") == ["2024-01-01", "2024-01-02"]
    with pytest.raises(ValueError):
        range_days("2024-01-03", "2024-01-01")


def test_ingest_field_counts(spark):
    from adpulse.sources.ingest import ingest_ad_log, rejected_lines
    # Made-up raw lines: 84, 85 (trailing empties), 86 fields, and a quoted comma.
    lines = [",".join(["a"] * 84), ",".join(["b"] * 83) + ",,", ",".join(["c"] * 86),
             '"x,y"' + "," * 84]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    typed = ingest_ad_log(df)
    assert typed.count() == 3
    assert [r[0] for r in typed.select("sessionid").collect()] == ["b", "c", '"x']
    assert [tuple(r) for r in rejected_lines(df).collect()] == [(lines[0], 84)]
    assert typed.where(F.col("mediatype") != 0).count() == 0
