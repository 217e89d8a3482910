"""Data-quality checks and profiling: uniqueness, not-null, row counts, previews.

Checks report and never filter. Each table is scanned once for all of its
not-null checks, and a uniqueness check is one grouped count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    check: str  # 'unique' or 'not_null'


# The declared checks on silver and the warehouse gold tables, in report order.
DECLARED_CHECKS: tuple[Check, ...] = (
    Check("silver", "transaction_id", "unique"),
    Check("silver", "transaction_id", "not_null"),
    Check("silver", "account_id", "not_null"),
    Check("silver", "amount", "not_null"),
    Check("gold_daily", "day", "unique"),
    Check("gold_daily", "day", "not_null"),
    Check("gold_daily", "txn_count", "not_null"),
    Check("gold_by_channel", "channel", "unique"),
    Check("gold_by_channel", "channel", "not_null"),
    Check("gold_by_type", "txn_type", "unique"),
    Check("gold_by_type", "txn_type", "not_null"),
    Check("gold_top_counterparties", "counterparty_id", "unique"),
    Check("gold_top_counterparties", "counterparty_id", "not_null"),
    Check("gold_by_mcc", "mcc_code", "unique"),
    Check("gold_by_mcc", "mcc_code", "not_null"),
    Check("gold_channel_share", "channel", "unique"),
    Check("gold_channel_share", "channel", "not_null"),
)


def duplicated_values(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``column`` that occur in more than one row, with their row count."""
    c = F.col(column)
    return (
        df.where(c.isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column with ``null_rows``, counted in a single pass over ``df``.

    Only SQL NULL counts: NaN and empty or blank strings are values.
    """
    cols = list(columns) if columns is not None else df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)").select(
        "column_name", F.col("null_rows").cast("long")
    )


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check] = DECLARED_CHECKS) -> DataFrame:
    """Evaluate ``checks`` into (table_name, column_name, check_name, failures, passed), in order.

    For 'unique', failures is the number of distinct non-NULL values occurring
    more than once (one grouped count per check); for 'not_null', the number
    of NULL rows. All not-null checks of a table share one pass over it.
    """
    parts = []
    not_null: dict[str, list[tuple[int, str]]] = {}
    for order, chk in enumerate(checks):
        if chk.check == "unique":
            failures = duplicated_values(tables[chk.table], chk.column, "_n").agg(F.count(F.lit(1)).alias("failures"))
            parts.append(
                failures.select(
                    F.lit(order).alias("_order"),
                    F.lit(chk.table).alias("table_name"),
                    F.lit(chk.column).alias("column_name"),
                    F.lit(chk.check).alias("check_name"),
                    F.col("failures").cast("long").alias("failures"),
                )
            )
        elif chk.check == "not_null":
            not_null.setdefault(chk.table, []).append((order, chk.column))
        else:
            raise ValueError(f"unknown check {chk.check!r}")
    for table, cols in not_null.items():
        counts = tables[table].agg(
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, (_, c) in enumerate(cols)]
        )
        stack = ", ".join(f"{o}, '{c}', _n{i}" for i, (o, c) in enumerate(cols))
        parts.append(
            counts.selectExpr(f"stack({len(cols)}, {stack}) as (_order, column_name, failures)").select(
                F.col("_order").cast("int").alias("_order"),
                F.lit(table).alias("table_name"),
                "column_name",
                F.lit("not_null").alias("check_name"),
                F.col("failures").cast("long").alias("failures"),
            )
        )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return (
        report.withColumn("passed", F.col("failures") == 0)
        .orderBy("_order")
        .drop("_order")
    )


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact row count of each table as (table_name, row_count), in the given order.

    Each count is its own small aggregate; the union of one-row results is tiny.
    """
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(i).alias("_order"), F.lit(name).alias("table_name"), "row_count"
        )
        for i, (name, df) in enumerate(tables.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_order").drop("_order")


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a table in its own defined order (the DataFrame's sort)."""
    return df.limit(n)
