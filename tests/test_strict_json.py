"""Hand-made JSON texts that are malformed or only look like what is asked for."""

import pytest
from pyspark.sql import functions as F
from adpulse.operators.approx import approx_distinct
from adpulse.operators.graph import connected_components

BODY = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":%s},"pois":%s}}'


def responses(spark, *bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "response_id long, body string")


def test_an_empty_string_is_a_distinct_value(spark):
    table = spark.createDataFrame([("",), ("",), (None,)], "v string")
    assert table.agg(approx_distinct("v")).first()[0] == 1


def test_a_hub_id_is_split_in_component_joins(spark):
    from adpulse.operators import graph
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        rows = spark.range(60000).select(F.when(F.col("id") % 3 == 0, "hub").otherwise(F.col("id").cast("string")).alias("dst"),
                                         F.concat(F.lit("x"), "id").alias("src")).repartition(8)
        star = graph._large_star(rows)
        star.collect()
        assert "skew=true" in star._jdf.queryExecution().executedPlan().toString()
        assert connected_components(rows.select(F.col("src").alias("id")), rows).where(
            "component = 'hub'").count() == 20000
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
