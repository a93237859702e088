"""Win probability as a rising function of the bid price, by isotonic regression."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.funnel import conditions
from adpulse.operators.lookup import lookup_side
from adpulse.storage import cut_lineage


def bid_outcomes(log: DataFrame) -> DataFrame:
    """Bids and wins per slot type and bid price; bids without a price are left out."""
    stages, won = conditions()
    bids = log.where(stages["bids"] & F.col("bidprice").isNotNull() & ~F.isnan("bidprice"))
    return bids.groupBy("adspacetype", "bidprice").agg(F.count(F.lit(1)).alias("bids"), F.count_if(won).alias("wins"))


def pool_violators(bids: list[int], wins: list[int]) -> list[int]:
    """Numbers of the pools into which neighbours fall until win rates never fall from one pool
    to the next.  Rates are compared as whole numbers, so ties are exact."""
    pools: list[tuple[int, int, int]] = []  # bids, wins, members
    for n, won in zip(bids, wins):
        pool = (n, won, 1)
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = tuple(a + b for a, b in zip(pools.pop(), pool))
        pools.append(pool)
    return [number for number, pool in enumerate(pools) for _ in range(pool[2])]


def _pools_in_slices(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each row with ``pool``, the lowest price of its pool.  Rows come sorted by slot type and price."""
    for part in rows:
        for _, prices in part.groupby("adspacetype", dropna=False, sort=False):
            numbers = pd.Series(pool_violators(prices["bids"].tolist(), prices["wins"].tolist()), prices.index)
            yield prices.assign(pool=prices.groupby(numbers)["bidprice"].transform("first"))


def _rates(pools: pd.DataFrame) -> pd.DataFrame:
    """The curve over the pools of one slot type."""
    pools = pools.sort_values("pool")
    final = pools.groupby(pool_violators(pools["bids"].tolist(), pools["wins"].tolist()))
    rate = final["wins"].transform("sum") / final["bids"].transform("sum")
    return pd.DataFrame({"adspacetype": pools["adspacetype"].astype("Int32"), "pool": pools["pool"], "win_probability": rate})


def win_rate_curve(log: DataFrame) -> DataFrame:
    """Per slot type and bid price the bids, the wins, and the win probability of the rising
    function that fits the outcomes best (least squares).

    Neighbouring prices are pooled within slices of the price range first.  Pools of a slice
    stay together in the whole curve, so only pools, of which there are few, meet in one task
    for each slot type."""
    counts = bid_outcomes(log).repartitionByRange("adspacetype", "bidprice").sortWithinPartitions("adspacetype", "bidprice")
    pooled = cut_lineage(counts.mapInPandas(
        _pools_in_slices, "adspacetype int, bidprice double, bids long, wins long, pool double"))
    pools = pooled.groupBy("adspacetype", "pool").agg(F.sum("bids").alias("bids"), F.sum("wins").alias("wins"))
    rates = pools.groupBy("adspacetype").applyInPandas(_rates, "adspacetype int, pool double, win_probability double")
    rates = lookup_side(rates.withColumnsRenamed({"adspacetype": "__type", "pool": "__pool"}))
    same = F.col("adspacetype").eqNullSafe(F.col("__type")) & (F.col("pool") == F.col("__pool"))
    return pooled.join(rates, same).select("adspacetype", "bidprice", "bids", "wins", "win_probability")
