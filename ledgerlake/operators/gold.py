"""Gold reporting tables over silver, in two profiles.

``warehouse`` is the default reporting set; ``standalone`` is the set of the
one-pass job, stored under the same six table names. Totals and averages skip
NULL amounts; counts are ``COUNT(*)``. Every aggregate is a two-phase hash
aggregate, and top-k cuts plan as a take-ordered without a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the approximate distinct count; 1% keeps
# estimates well within 5% of the exact count.
APPROX_RSD = 0.01


def _day(ts: str = "transaction_timestamp") -> Column:
    return F.to_date(F.col(ts))


def total(amount: str = "amount") -> Column:
    """Sum of the non-NULL amounts, the same in any order of the rows where decimals hold all of them.

    Amounts with more than eight decimal places, or too large for decimals, are summed as they are.
    """
    exact = F.col(amount).try_cast("decimal(38,8)")
    changed = F.col(amount).isNotNull() & ~F.coalesce(exact.cast("double") == F.col(amount), F.lit(False))
    return F.coalesce(F.when(F.count_if(changed) == 0, F.try_sum(exact).cast("double")), F.sum(amount))


def _avg(amount: str = "amount") -> Column:
    return F.try_divide(total(amount), F.count(amount))


def _share(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


# ---- warehouse profile -----------------------------------------------------


def gold_daily(silver: DataFrame) -> DataFrame:
    """Per UTC day (NULL day kept): count, exact distinct accounts, sum/avg/min/max amount."""
    return (
        silver.groupBy(_day().alias("day"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.count_distinct("account_id").alias("unique_accounts"),
            total().alias("total_amount"),
            _avg().alias("avg_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .orderBy(F.col("day").asc_nulls_last())
    )


def _by(silver: DataFrame, key: str) -> DataFrame:
    return silver.groupBy(key).agg(
        F.count(F.lit(1)).alias("txn_count"), total().alias("total_amount"), _avg().alias("avg_amount")
    )


def gold_by_channel(silver: DataFrame) -> DataFrame:
    """Per byte-exact channel (NULL a group): count, total, average; busiest first."""
    return _by(silver, "channel").orderBy(F.col("txn_count").desc(), F.col("channel").asc_nulls_last())


def gold_by_type(silver: DataFrame) -> DataFrame:
    """Per byte-exact transaction type (NULL a group): count, total, average; unordered."""
    return _by(silver, "txn_type")


def gold_top_counterparties(silver: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` counterparties by signed total volume, NULL volume first; NULL and '' dropped."""
    cp = F.col("counterparty_id")
    return (
        silver.where(cp.isNotNull() & (cp != ""))
        .groupBy("counterparty_id")
        .agg(F.count(F.lit(1)).alias("txn_count"), total().alias("total_volume"))
        .orderBy(F.col("total_volume").desc_nulls_first(), cp.asc())
        .limit(n)
    )


def gold_by_mcc(silver: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` merchant codes by total amount, NULL total first; the NULL code competes."""
    return (
        silver.groupBy("mcc_code")
        .agg(F.count(F.lit(1)).alias("txn_count"), total().alias("total_amount"))
        .orderBy(F.col("total_amount").desc_nulls_first(), F.col("mcc_code").asc_nulls_last())
        .limit(n)
    )


def gold_channel_share(silver: DataFrame) -> DataFrame:
    """Per channel: count, total, and unrounded shares of all rows and of the amount total.

    The grand totals are summed from the per-channel aggregate, one row, so
    the cross join ships a single row to every task.
    """
    by = silver.groupBy("channel").agg(F.count(F.lit(1)).alias("txn_count"), total().alias("total_amount"))
    totals = by.agg(F.sum("txn_count").alias("_all_rows"), F.sum("total_amount").alias("_all_amount"))
    return (
        by.crossJoin(F.broadcast(totals))
        .select(
            "channel",
            "txn_count",
            "total_amount",
            _share(F.col("txn_count"), F.col("_all_rows")).alias("txn_share"),
            _share(F.col("total_amount"), F.col("_all_amount")).alias("amount_share"),
        )
        .orderBy(F.col("txn_count").desc(), F.col("channel").asc_nulls_last())
    )


def approx_daily_accounts(silver: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per UTC day: exact count and total, and a HyperLogLog++ estimate of distinct accounts."""
    return (
        silver.groupBy(_day().alias("day"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            total().alias("total_amount"),
            F.approx_count_distinct("account_id", rsd).alias("approx_accounts"),
        )
        .orderBy(F.col("day").asc_nulls_last())
    )


WAREHOUSE = {
    "gold_daily": gold_daily,
    "gold_by_channel": gold_by_channel,
    "gold_by_type": gold_by_type,
    "gold_top_counterparties": gold_top_counterparties,
    "gold_by_mcc": gold_by_mcc,
    "gold_channel_share": gold_channel_share,
}


# ---- standalone profile ----------------------------------------------------


def standalone_daily(silver: DataFrame) -> DataFrame:
    """Per UTC day, rows without a timestamp left out: count, total, average."""
    return (
        silver.where(F.col("transaction_timestamp").isNotNull())
        .groupBy(_day().alias("txn_date"))
        .agg(F.count(F.lit(1)).alias("txn_count"), total().alias("total_amount"), _avg().alias("avg_amount"))
        .orderBy("txn_date")
    )


def standalone_by_channel(silver: DataFrame) -> DataFrame:
    """Per byte-exact channel (NULL a group): count, total, average; busiest first (as the warehouse table)."""
    return gold_by_channel(silver)


def standalone_by_type(silver: DataFrame) -> DataFrame:
    """Per byte-exact transaction type (NULL a group): count, total, average; most frequent first."""
    return _by(silver, "txn_type").orderBy(F.col("txn_count").desc(), F.col("txn_type").asc_nulls_last())


def standalone_top_counterparties(silver: DataFrame, n: int = 100) -> DataFrame:
    """Top ``n`` counterparties by count, then id; NULL dropped, '' kept."""
    cp = F.col("counterparty_id")
    return (
        silver.where(cp.isNotNull())
        .groupBy("counterparty_id")
        .agg(F.count(F.lit(1)).alias("txn_count"), total().alias("total_amount"))
        .orderBy(F.col("txn_count").desc(), cp.asc())
        .limit(n)
    )


def standalone_by_mcc(silver: DataFrame) -> DataFrame:
    """Every merchant code (NULL a group): count, total, average; most frequent first."""
    return _by(silver, "mcc_code").orderBy(F.col("txn_count").desc(), F.col("mcc_code").asc_nulls_last())


def standalone_channel_share(silver: DataFrame) -> DataFrame:
    """Per channel: total amount and its percentage of the grand total, rounded to 4 places."""
    by = silver.groupBy("channel").agg(total().alias("channel_total"))
    grand = by.agg(F.sum("channel_total").alias("_grand"))
    pct = F.round(_share(F.col("channel_total") * F.lit(100.0), F.col("_grand")), 4)
    return (
        by.crossJoin(F.broadcast(grand))
        .select("channel", "channel_total", pct.alias("pct_of_total"))
        .orderBy(F.col("channel_total").desc_nulls_last(), F.col("channel").asc_nulls_last())
    )


# Defined order of each standalone table: (column, descending?) pairs, NULLs
# last; applied when a table is built and when a stored table is previewed.
STANDALONE_ORDER = {
    "gold_daily": [("txn_date", False)],
    "gold_by_channel": [("txn_count", True), ("channel", False)],
    "gold_by_type": [("txn_count", True), ("txn_type", False)],
    "gold_top_counterparties": [("txn_count", True), ("counterparty_id", False)],
    "gold_by_mcc": [("txn_count", True), ("mcc_code", False)],
    "gold_channel_share": [("channel_total", True), ("channel", False)],
}


def in_order(df: DataFrame, order: list[tuple[str, bool]]) -> DataFrame:
    """``df`` sorted by (column, descending) pairs, NULLs last."""
    return df.orderBy(*[F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in order])


STANDALONE = {
    "gold_daily": standalone_daily,
    "gold_by_channel": standalone_by_channel,
    "gold_by_type": standalone_by_type,
    "gold_top_counterparties": standalone_top_counterparties,
    "gold_by_mcc": standalone_by_mcc,
    "gold_channel_share": standalone_channel_share,
}

PROFILES = {"warehouse": WAREHOUSE, "standalone": STANDALONE}


def build_gold(silver: DataFrame, profile: str = "warehouse") -> dict[str, DataFrame]:
    """The six gold tables of ``profile`` over ``silver``, by stored table name."""
    return {name: fn(silver) for name, fn in PROFILES[profile].items()}


def account_daily_activity(silver: DataFrame) -> DataFrame:
    """Per non-NULL account and UTC day (NULL day kept): count, total, largest amount, counterparties.

    The input to per-account velocity review. Grouping by (account, day)
    pre-aggregates map-side, so a dominant account does not load one task.
    """
    return (
        silver.where(F.col("account_id").isNotNull())
        .groupBy("account_id", _day().alias("day"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            total().alias("total_amount"),
            F.max("amount").alias("max_amount"),
            F.count_distinct("counterparty_id").alias("counterparties"),
        )
    )


def counterparty_concentration(silver: DataFrame) -> DataFrame:
    """Per non-NULL account: gross volume, its largest counterparty and that counterparty's share.

    Gross volume is the sum of absolute non-NULL amounts to non-NULL, non-empty
    counterparties. Ties for the largest go to the smallest counterparty id.
    Both steps are grouped aggregates (no window per account), so an account
    with very many counterparties is merged map-side.
    """
    cp = F.col("counterparty_id")
    pairs = (
        silver.where(F.col("account_id").isNotNull() & cp.isNotNull() & (cp != "") & F.col("amount").isNotNull())
        .groupBy("account_id", "counterparty_id")
        .agg(F.sum(F.abs(F.col("amount"))).alias("volume"), F.count(F.lit(1)).alias("n"))
    )
    # The smallest (-volume, id) is the largest volume, then the smallest id.
    top = F.min(F.struct((-F.col("volume")).alias("neg"), F.col("counterparty_id").alias("id")))
    return (
        pairs.groupBy("account_id")
        .agg(
            F.sum("n").alias("txn_count"),
            F.count(F.lit(1)).alias("counterparties"),
            F.sum("volume").alias("gross_volume"),
            top.alias("_top"),
        )
        .select(
            "account_id",
            "txn_count",
            "counterparties",
            "gross_volume",
            F.col("_top.id").alias("top_counterparty"),
            _share(-F.col("_top.neg"), F.col("gross_volume")).alias("top_share"),
        )
    )


def account_velocity_alerts(daily: DataFrame, window_days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Account-days whose count or total jumps far above the account's own trailing days.

    ``daily`` is ``account_daily_activity``. For each dated account-day the
    trailing ``window_days`` earlier active days give a mean and standard
    deviation of the daily count and total; a day is flagged when its value
    exceeds mean + threshold * stddev with at least three earlier days. The
    window is per account over its days, so its size is bounded by the
    calendar, not by the account's transaction count.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("account_id").orderBy("day").rowsBetween(-window_days, -1)
    d = daily.where(F.col("day").isNotNull())
    prior_n = F.count(F.lit(1)).over(w)
    cnt_mean, cnt_sd = F.avg("txn_count").over(w), F.stddev_samp("txn_count").over(w)
    amt_mean, amt_sd = F.avg("total_amount").over(w), F.stddev_samp("total_amount").over(w)
    flagged = d.select(
        "account_id", "day", "txn_count", "total_amount",
        prior_n.alias("prior_days"),
        cnt_mean.alias("mean_count"), cnt_sd.alias("sd_count"),
        amt_mean.alias("mean_amount"), amt_sd.alias("sd_amount"),
    )
    count_jump = F.col("txn_count") > F.col("mean_count") + threshold * F.coalesce(F.col("sd_count"), F.lit(0.0))
    amount_jump = F.col("total_amount") > F.col("mean_amount") + threshold * F.coalesce(F.col("sd_amount"), F.lit(0.0))
    return (
        flagged.where((F.col("prior_days") >= 3) & (count_jump | F.coalesce(amount_jump, F.lit(False))))
        .select(
            "account_id", "day", "txn_count", "total_amount", "mean_count", "mean_amount",
            count_jump.alias("count_jump"), F.coalesce(amount_jump, F.lit(False)).alias("amount_jump"),
        )
    )
