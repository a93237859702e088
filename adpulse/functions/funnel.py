"""Per-row funnel indicators and their aggregates.

Two rule sets exist.  ``nested`` treats each stage as a subset of the previous
one (node 1-3 requests, impressions include clicks, wins require a bid);
``independent`` tests each stage on its own (node >= 1, impressions are
request mode 2 only, wins need no bid).  NULL numbers read as 0 in both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NESTED = "nested"
INDEPENDENT = "independent"

COUNT_MEASURES = ["raw_requests", "valid_requests", "ad_requests", "impressions", "clicks",
                  "bids", "wins"]
MONEY_MEASURES = ["spend", "cost"]
MEASURES = COUNT_MEASURES + MONEY_MEASURES

# Prices are stored in thousandths of a currency unit.
PRICE_SCALE = 1000.0

FUNNEL_COLUMNS = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
                  "adorderid", "winprice", "adpayment"]


def _z(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def conditions(rules: str = NESTED) -> tuple[dict[str, Column], Column]:
    """Return the seven stage predicates and the predicate under which prices count."""
    rm, pn = _z("requestmode"), _z("processnode")
    eff, bill, bid = _z("iseffective"), _z("isbilling"), _z("isbid")
    win, order = _z("iswin"), _z("adorderid")
    billable = (eff == 1) & (bill == 1)
    if rules == NESTED:
        won = billable & (bid == 1) & (win == 1) & (order != 0)
        stages = {
            "raw_requests": (rm == 1) & pn.isin(1, 2, 3),
            "valid_requests": (rm == 1) & pn.isin(2, 3),
            "ad_requests": (rm == 1) & (pn == 3),
            "impressions": rm.isin(2, 3) & (eff == 1),
            "clicks": (rm == 3) & (eff == 1),
            "bids": billable & (bid == 1),
            "wins": won,
        }
        return stages, won
    if rules == INDEPENDENT:
        stages = {
            "raw_requests": (rm == 1) & (pn >= 1),
            "valid_requests": (rm == 1) & (pn >= 2),
            "ad_requests": (rm == 1) & (pn == 3),
            "impressions": (rm == 2) & (eff == 1),
            "clicks": (rm == 3) & (eff == 1),
            "bids": billable & (bid == 1),
            "wins": billable & (win == 1) & (order != 0),
        }
        return stages, billable & (win == 1)
    raise ValueError(f"unknown funnel rules: {rules!r}")


def funnel_flags(rules: str = NESTED) -> list[Column]:
    """Per-row measures: the seven 0/1 stage indicators, then spend and cost
    (price / 1000 on a paid row, else 0)."""
    stages, paid = conditions(rules)
    flags = [F.when(stages[m], F.lit(1)).otherwise(F.lit(0)).alias(m) for m in COUNT_MEASURES]
    for name, price in (("spend", "winprice"), ("cost", "adpayment")):
        flags.append(F.when(paid, F.coalesce(F.col(price), F.lit(0.0)) / F.lit(PRICE_SCALE))
                     .otherwise(F.lit(0.0)).alias(name))
    return flags


def measure_aggregates(rules: str = NESTED) -> list[Column]:
    """Aggregate expressions for the nine measures (7 bigint counts, spend and cost)."""
    stages, paid = conditions(rules)
    aggs = [F.count_if(stages[m]).alias(m) for m in COUNT_MEASURES]
    for name, price in (("spend", "winprice"), ("cost", "adpayment")):
        money = F.when(paid, F.coalesce(F.col(price), F.lit(0.0))).otherwise(F.lit(0.0))
        aggs.append((F.sum(money) / F.lit(PRICE_SCALE)).alias(name))
    return aggs


def ratio_columns() -> list[Column]:
    """Win rate and click-through rate, NULL on a zero divisor."""
    return [F.try_divide(F.col("wins"), F.col("bids")).cast("double").alias("win_rate"),
            F.try_divide(F.col("clicks"), F.col("impressions")).cast("double").alias("ctr")]
