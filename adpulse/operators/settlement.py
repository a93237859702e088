"""Settling won ads with advertisers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.funnel import PRICE_SCALE, conditions
from adpulse.functions.text import valid_day

SETTLEMENT_KEYS = ["advertisersid", "event_day", "booked_day"]


def distinct_wins(log: DataFrame) -> DataFrame:
    """Won ads, each once: of rows that share a ``sessionid`` the one that arrived first, so a
    copy that arrives later changes nothing."""
    won = log.where(conditions()[1])
    row = F.struct("callbackdate", "requestdate", "advertisersid", "winprice", "adpayment")
    return won.groupBy("sessionid").agg(F.min(row).alias("win")).select(
        "sessionid", "win.advertisersid", valid_day("win.requestdate").alias("event_day"),
        valid_day("win.callbackdate").alias("booked_day"), "win.winprice", "win.adpayment")


def settlement_lines(wins: DataFrame) -> DataFrame:
    """Wins and money per advertiser, event day and booked day.  A win that arrives after its day
    is booked on the day of its arrival, as a correction; lines of earlier days stay as they are."""
    def money(price: str):
        return (F.coalesce(F.sum(price), F.lit(0.0)) / F.lit(PRICE_SCALE))
    return wins.groupBy(*SETTLEMENT_KEYS).agg(
        F.count(F.lit(1)).alias("wins"), money("winprice").alias("spend"), money("adpayment").alias("cost"),
        F.count_if(F.isnull("winprice") | F.isnull("adpayment")).alias("unpriced"))
