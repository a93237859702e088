"""Jobs that prepare bidding decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import clicks as ops
from adpulse.operators import winrate
from adpulse.plans import sqlparts as q
from adpulse.plans.reports import load_log
from adpulse.sources.sinks import write_parquet
from adpulse.storage import cut_lineage, output_dir


def click_probability_model(spark: SparkSession, data_dir: str, model_out: str | None = None) -> DataFrame:
    """Fit and save a model of clicks by app, slot, system and network; returns every
    combination that occurs with its counts and modelled click probability.

    The saved model (a Spark ML pipeline) scores later impressions from the log's columns.
    """
    counts = cut_lineage(ops.impressions_and_clicks(load_log(spark, data_dir)))
    if counts.isEmpty():
        return counts.withColumn("click_probability", F.lit(None).cast("double"))
    model = ops.fit_click_model(counts, model_out or f"{output_dir(spark, 'click_model')}/model")
    return ops.click_probability(counts, model)


def win_rate_curve(spark: SparkSession, data_dir: str, curves_out: str | None = None) -> DataFrame:
    """How the chance of winning rises with the bid price, per slot type; the curves are saved
    so that later bids can be judged by them."""
    path = curves_out or f"{output_dir(spark, 'win_rate')}/curves"
    write_parquet(winrate.win_rate_curve(load_log(spark, data_dir)), path)
    return spark.read.parquet(path)


# The best rising function at a price is the highest, over ranges that start no later, of the
# lowest mean of the ranges that end no earlier.
WIN_RATE_SQL = f"""WITH counts AS (
  SELECT adspacetype, bidprice, count(*)::BIGINT AS bids, count_if({q.WIN} = 1 AND {q.ORD} <> 0)::BIGINT AS wins
  FROM ad_log WHERE {q.EFF} = 1 AND {q.BILL} = 1 AND {q.BID} = 1 AND NOT isnan(bidprice) GROUP BY 1, 2),
sums AS (
  SELECT *, row_number() OVER w AS k, sum(bids) OVER w AS to_bids, sum(wins) OVER w AS to_wins
  FROM counts WINDOW w AS (PARTITION BY adspacetype ORDER BY bidprice)),
means AS (
  SELECT a.adspacetype, a.k AS first, b.k AS last,
    (b.to_wins - a.to_wins + a.wins) / (b.to_bids - a.to_bids + a.bids) AS mean
  FROM sums a JOIN sums b ON a.adspacetype IS NOT DISTINCT FROM b.adspacetype AND b.k >= a.k),
lowest AS (
  SELECT adspacetype, last AS k, min(mean) OVER (PARTITION BY adspacetype, first ORDER BY last DESC) AS mean FROM means)
SELECT s.adspacetype, bidprice, bids, wins, max(mean)::DOUBLE AS win_probability
FROM sums s JOIN lowest l ON s.adspacetype IS NOT DISTINCT FROM l.adspacetype AND s.k = l.k GROUP BY 1, 2, 3, 4"""
