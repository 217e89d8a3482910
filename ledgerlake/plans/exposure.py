"""How closely shared counterparties tie accounts to a watchlist: a random walk that keeps returning to it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.tables import LayerStore

log = logging.getLogger("ledgerlake.exposure")

# Half of the allowed relative and absolute error.
RELATIVE_ERROR = 0.005
ABSOLUTE_ERROR = 5e-10
# Ties that a partition holds on average.
TIES_PER_PARTITION = 500_000


def payment_ties(silver: DataFrame) -> DataFrame:
    """Number of payments between each account and counterparty; rows that lack either are left out."""
    named = silver.where("account_id is not null and counterparty_id <> ''")
    return named.groupBy("account_id", "counterparty_id").agg(F.count(F.lit(1)).alias("payments"))


def _grouped(ties: DataFrame, by: str, parts: int) -> DataFrame:
    """``ties`` kept in ``parts`` partitions, sorted and each with all rows of its ``by``, so that joins on it needn't move them."""
    kept = ties.repartition(parts, by).sortWithinPartitions(by).persist()
    kept.count()  # until its rows are there, Spark can't tell how they are partitioned
    return kept


def _average(ties: DataFrame, values: DataFrame, over: str, by: str, parts: int) -> DataFrame:
    """Per ``by``, the average ``density`` of its payments' ``over``; ``ties`` are grouped by ``over`` in ``parts`` partitions."""
    weighted = F.sum(F.col("payments") * F.col("density")) / F.sum("payments")
    return ties.join(values.select(over, "density").repartition(parts, over), over).groupBy(by).agg(weighted.alias("density"))


def watchlist_exposure(store: LayerStore, ties: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per account: the share of rounds that the walk ends there (``exposure``), and that over its share of payments (``lift``).

    In each round the walk jumps to a random account of ``watchlist`` with chance 1/2. Otherwise it
    follows a random payment of its account to the counterparty, and a random payment of that one back
    to an account. ``watchlist`` has one row per account; accounts without ties play no part.

    The walk is followed by its density, the chance to be at an account divided by the account's
    payments. One step replaces a density by its average over payments, first per counterparty and then
    per account, so later densities stay between the lowest and highest of now. With the weight of later
    steps halving each time, this bounds what they can still change, and the walk ends once that is
    within the allowed error, after 31 steps at the latest. Every step is a stored table. The ties are
    moved twice in all, to be grouped by account and by counterparty; a step moves only sums.
    """
    store.write("ties", ties)
    parts = store.written_rows["ties"] // TIES_PER_PARTITION + 2  # Spark would deal a single one out again
    of_accounts, of_counterparties = (_grouped(store.read("ties"), by, parts) for by in ("account_id", "counterparty_id"))
    accounts = of_accounts.groupBy("account_id").agg(F.sum("payments").alias("payments"))
    watched = accounts.join(watchlist.select("account_id"), "account_id", "left_semi").select("account_id", F.lit(1.0).alias("watched"))
    size = max(watched.count(), 1)
    start = F.coalesce("watched", F.lit(0.0)) / F.lit(size) / F.col("payments")
    store.write("walk", accounts.join(watched, "account_id", "left").select("account_id", "payments", start.alias("density"), F.lit(0.0).alias("visited")))

    weight, reached = 1.0, -1
    while True:
        walk = store.read("walk")
        found = F.col("visited") + weight * F.col("density")
        here = F.when(F.col("density") > 0, F.col("density"))
        now = walk.agg(
            F.count(here).alias("reached"), F.min(here).alias("low"), F.max(here).alias("high"),
            F.min(F.when(found > 0, found)).alias("least"), F.max("payments").alias("most"), F.sum("payments").alias("all"),
        ).first()
        # Until the walk has reached all accounts that it can, the lowest density is zero.
        spread = (now.high or 0.0) - ((now.low or 0.0) if now.reached == reached else 0.0)
        change = weight / 2 * spread
        settled = now.reached == reached and change <= RELATIVE_ERROR * (now.least or 0.0)
        if not now.reached or settled or min(change * now.most, weight / 2) <= ABSOLUTE_ERROR:
            break
        reached, weight = now.reached, weight / 2
        shared = _average(of_accounts, walk, "account_id", "counterparty_id", parts)
        moved = _average(of_counterparties, shared, "counterparty_id", "account_id", parts)
        visited = F.col("visited") + weight * F.col("w.density")
        store.write("walk", walk.alias("w").join(moved.alias("m"), "account_id").select("account_id", "payments", "m.density", visited.alias("visited")))
    of_accounts.unpersist()
    of_counterparties.unpersist()
    log.info("the walk settled with %g of its weight left", weight)
    return walk.select("account_id", (found * F.col("payments")).alias("exposure"), (found * F.lit(now["all"])).alias("lift"))
