"""How fast money leaves the accounts that receive it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.gold import total

DAY_MICROS = 86_400_000_000
CREDIT, DEBIT, DEADLINE = 0, 1, 2
# Amounts are shares of what the account receives in all, so 17 places lose nothing that a report could show.
SHARE = "decimal(18,17)"


def _exact(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast("decimal(34,17)")


def movements(silver: DataFrame, within_micros: int = DAY_MICROS) -> DataFrame:
    """Credits, debits and deadlines of every account that receives money, as shares of all it receives.

    Each credit also has a deadline, ``within_micros`` later. At one instant credits come first, then
    debits, then deadlines. A debit above all that the account ever receives counts as just that much.
    """
    amount = F.col("amount")
    moved = silver.where("account_id is not null and transaction_timestamp is not null and txn_type in ('C', 'D')")
    moved = moved.where((amount > 0) & (amount < float("inf"))).select(
        "account_id", F.to_date("transaction_timestamp").alias("date"), "transaction_timestamp", "txn_type", "amount",
        F.when(F.col("txn_type") == "C", amount).alias("credit"),
    )
    # The total of an account meets its payments day by day, so that those of a busy account spread over many tasks.
    days = moved.groupBy("account_id", "date").agg(total("credit").alias("credits"))
    received = days.select("account_id", "date", F.sum("credits").over(Window.partitionBy("account_id")).alias("received"))
    at = F.unix_micros("transaction_timestamp")

    def step(kind: int, when: Column) -> Column:
        return F.struct(when.alias("at"), F.lit(kind).alias("step"))

    steps = F.when(F.col("txn_type") == "C", F.array(step(CREDIT, at), step(DEADLINE, at + within_micros)))
    share = F.least(F.lit(1.0), amount / F.col("received")).cast(SHARE)
    return moved.join(received.where("received is not null"), ["account_id", "date"]).select(
        "account_id", "received", share.alias("share"), F.inline(F.coalesce(steps, F.array(step(DEBIT, at))))
    )


def passed_on(moves: DataFrame) -> DataFrame:
    """Per account: money received, the part spent, the part spent before its deadline, and that part's share.

    Money is spent oldest first. After any step the money spent is all debits so far, less what they
    needed beyond the balance: the lowest point of credits minus debits, where that is below zero. What a
    credit has passed on by its deadline is the money spent by then beyond all earlier credits.

    Running sums are made within days, and each day starts from the totals of the days before it, so one
    task holds a day of an account and never a whole busy account.
    """
    day = ["account_id", "day"]
    step, share = F.col("step"), F.col("share")
    by_kind = {name: F.when(step == kind, share).otherwise(F.lit(0).cast(SHARE)) for name, kind in (("credit", CREDIT), ("debit", DEBIT), ("due", DEADLINE))}
    so_far = Window.partitionBy(*day).orderBy("at", "step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = moves.withColumn("day", F.expr(f"at div {DAY_MICROS}")).withColumns(by_kind)
    steps = steps.withColumns({
        "net": _exact(F.sum(F.col("credit") - F.col("debit")).over(so_far)),
        "debits": _exact(F.sum("debit").over(so_far)),
        "dues": _exact(F.sum("due").over(so_far)),
    }).withColumn("low", F.min("net").over(so_far))

    days = steps.groupBy(*day).agg(
        _exact(F.sum(F.col("credit") - F.col("debit"))).alias("day_net"),
        F.min("net").alias("day_low"),
        _exact(F.sum("debit")).alias("day_debits"),
        _exact(F.sum("due")).alias("day_dues"),
    )
    earlier = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumns({f"{name}_before": _exact(F.sum(f"day_{name}").over(earlier)) for name in ("net", "debits", "dues")})
    low = F.min(_exact(F.col("net_before") + F.col("day_low"))).over(earlier)
    days = days.select(*day, "net_before", "debits_before", "dues_before", _exact(low).alias("low_before"))

    lowest = F.least(_exact(F.lit(0)), F.col("low_before"), _exact(F.col("net_before") + F.col("low")))
    spent = _exact(F.col("debits_before") + F.col("debits") + lowest)
    older = F.col("dues_before") + F.col("dues") - F.col("due")
    in_time = F.greatest(_exact(F.lit(0)), F.least(_exact(F.col("due")), _exact(F.col("spent") - older)))
    per_account = (
        steps.join(days, day)
        .withColumn("spent", spent)
        .groupBy("account_id", "received")
        .agg(F.max("spent").cast("double").alias("spent"), F.sum(in_time).cast("double").alias("pass_share"))
    )
    part = {c: F.least(F.lit(1.0), F.col(c)) for c in ("spent", "pass_share")}
    return per_account.select(
        "account_id",
        "received",
        (part["spent"] * F.col("received")).alias("spent"),
        (part["pass_share"] * F.col("received")).alias("passed_on"),
        part["pass_share"].alias("pass_share"),
    )
