"""The settlement job: lines by booking day, and wins without a price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import settlement as ops
from adpulse.plans import sqlparts as q
from adpulse.plans.reports import load_log
from adpulse.sources.sinks import read_day_table, write_days, write_parquet
from adpulse.storage import output_dir


def advertiser_settlement(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the settlement lines by booked day, and list wins that lack a price apart, for
    pricing by hand; returns the lines as written."""
    folder = folder or output_dir(spark, "settlement")
    wins = ops.distinct_wins(load_log(spark, data_dir))
    lines = ops.settlement_lines(wins)
    write_days(lines, f"{folder}/lines", day_col="booked_day")
    write_parquet(wins.where(F.isnull("winprice") | F.isnull("adpayment")), f"{folder}/unpriced_wins")
    return read_day_table(spark, f"{folder}/lines", lines.schema).select(*lines.columns)


SETTLEMENT_SQL = f"""WITH wins AS (
  SELECT DISTINCT ON (sessionid) advertisersid, winprice, adpayment, {q.VALID_DAY} AS event_day,
    {q.VALID_DAY.replace('requestdate', 'callbackdate')} AS booked_day
  FROM ad_log WHERE {q.WON} ORDER BY sessionid, callbackdate)
SELECT advertisersid, event_day, booked_day, count(*)::BIGINT AS wins,
  coalesce(sum(winprice), 0) / 1000 AS spend, coalesce(sum(adpayment), 0) / 1000 AS cost,
  count_if(winprice IS NULL OR adpayment IS NULL)::BIGINT AS unpriced
FROM wins GROUP BY 1, 2, 3"""
