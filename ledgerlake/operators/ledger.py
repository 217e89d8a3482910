"""Ledger views over silver: versions, restatements, statements, double bookings and pseudonyms."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.gold import total
from ledgerlake.operators.silver import silver_history
from ledgerlake.schema import KEY, SOURCE, TXN_COLUMNS

# Relative accuracy of approximate percentiles: errors stay within 1/2000 of a group's rank.
PERCENTILE_ACCURACY = 2000
REPEAT_SECONDS = 86_400


def version_history(raw: DataFrame, batch: str = SOURCE) -> DataFrame:
    """Every row version silver held, numbered per key, with the file that brought it and the one that replaced it."""
    by_file = Window.partitionBy(KEY).orderBy(batch)
    others = [c for c in TXN_COLUMNS if c != KEY]
    return silver_history(raw, batch).select(
        KEY,
        F.row_number().over(by_file).cast("long").alias("version_no"),
        *others,
        F.col(batch).alias("applied_file"),
        F.lead(batch).over(by_file).alias("replaced_by_file"),
    )


def daily_restatements(history: DataFrame) -> DataFrame:
    """Per file and UTC day (NULL day kept): rows and amounts that the file adds to the day and takes from it."""
    day = F.to_date("transaction_timestamp").alias("day")
    added = history.select(F.col("applied_file").alias("file_path"), day, F.lit(1).alias("added"), F.lit(0).alias("removed"), "amount")
    replaced = history.where("replaced_by_file is not null")
    removed = replaced.select(F.col("replaced_by_file").alias("file_path"), day, F.lit(0).alias("added"), F.lit(1).alias("removed"), "amount")
    both = added.union(removed)
    both = both.withColumns({f"amount_{k}": F.when(F.col(k) == 1, F.col("amount")) for k in ("added", "removed")})
    return both.groupBy("file_path", "day").agg(
        F.sum("added").alias("rows_added"),
        F.sum("removed").alias("rows_removed"),
        total("amount_added").alias("amount_added"),
        total("amount_removed").alias("amount_removed"),
    )


def monthly_statements(silver: DataFrame) -> DataFrame:
    """Per account and UTC month with transactions: opening, credits, debits, closing, and rows that post nothing."""
    posted = silver.where("account_id is not null and transaction_timestamp is not null").withColumns(
        {side: F.when(F.col("txn_type") == kind, F.col("amount")) for side, kind in (("credit", "C"), ("debit", "D"))}
    )
    months = posted.groupBy("account_id", F.trunc(F.to_date("transaction_timestamp"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(total("credit"), F.lit(0.0)).alias("credits"),
        F.coalesce(total("debit"), F.lit(0.0)).alias("debits"),
        F.count_if(F.coalesce("credit", "debit").isNull()).alias("unposted_count"),
    )
    so_far = Window.partitionBy("account_id").orderBy("month")
    net = F.sum(F.col("credits") - F.col("debits"))
    opening = net.over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    closing = net.over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    return months.select(
        "account_id", "month", "txn_count", F.coalesce(opening, F.lit(0.0)).alias("opening"), "credits", "debits",
        closing.alias("closing"), "unposted_count",
    )


def amount_percentiles(silver: DataFrame) -> DataFrame:
    """Per merchant code (NULL a group): number of amounts and their approximate 50th, 95th and 99th percentiles."""
    found = F.percentile_approx("amount", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), F.lit(PERCENTILE_ACCURACY))
    per = silver.groupBy("mcc_code").agg(F.count("amount").alias("amount_count"), found.alias("p"))
    return per.select("mcc_code", "amount_count", *[F.get("p", F.lit(i)).alias(n) for i, n in enumerate(("p50", "p95", "p99"))])


def duplicate_charges(silver: DataFrame) -> DataFrame:
    """Payments within a day of one with the same account, counterparty, type and amount but another key."""
    alike = ["account_id", "counterparty_id", "txn_type", "amount"]
    whole = silver.dropna(subset=[*alike, "transaction_timestamp"]).where("counterparty_id <> ''")
    in_time = Window.partitionBy(*alike).orderBy("transaction_timestamp", KEY)
    micros = F.unix_micros("transaction_timestamp")
    gap = (micros - F.lag(micros).over(in_time)) / F.lit(1e6)
    return (
        whole.withColumns({"previous_transaction_id": F.lag(KEY).over(in_time), "gap_seconds": gap})
        .where(F.col("gap_seconds") <= REPEAT_SECONDS)
        .select(KEY, "previous_transaction_id", *alike, "gap_seconds")
    )


def keyed_token(value: Column, secret: str, purpose: str) -> Column:
    """HMAC-SHA-256 of a value under a secret, one key for each purpose; NULL and '' stay."""
    key = hashlib.sha256(f"{purpose}:{secret}".encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))
    return F.when(value == "", value).otherwise(F.sha2(F.concat(outer, digest), 256))


def pseudonymised(silver: DataFrame, secret: str) -> DataFrame:
    """Silver with tokens for accounts and counterparties; equal values have equal tokens under one secret."""
    tokens = {c: keyed_token(F.col(c), secret, c).alias(c.replace("_id", "_token")) for c in ("account_id", "counterparty_id")}
    return silver.select(*[tokens.get(c, F.col(c)) for c in TXN_COLUMNS])
