"""Audit reports over landed data: repeats, late arrivals, conversion losses, schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import parse_amount_text, parse_timestamp_text, valid_key
from ledgerlake.schema import SOURCE, TXN_COLUMNS
from ledgerlake.sources.sizing import broadcast_if_small

LATE_AFTER_SECONDS = 7 * 24 * 3600


def exact_duplicate_rows(raw: DataFrame, columns: Sequence[str] = TXN_COLUMNS) -> DataFrame:
    """Groups of rows equal in every transaction column, ignoring the source file.

    NULL equals NULL and NaN equals NaN in the grouping. Reports the group's
    ``occurrences`` and the number of distinct ``files`` holding it.
    """
    return (
        raw.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct(SOURCE).alias("files"))
        .where(F.col("occurrences") > 1)
    )


def late_rows_by_file(raw: DataFrame, listing: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
                      ) -> DataFrame:
    """Per file: rows, NULL-time rows, rows older than the file by more than the limit, greatest lag.

    Lag is the file's ``modified_at`` minus the row's timestamp, in hours. The
    listing has one row per file; it is broadcast only after its size is checked.
    """
    files = listing.select(F.col("path").alias(SOURCE), "modified_at")
    j = raw.select(SOURCE, "transaction_timestamp").join(broadcast_if_small(files), SOURCE, "left")
    ts, mod = F.col("transaction_timestamp"), F.col("modified_at")
    lag_micros = F.unix_micros(mod) - F.unix_micros(ts)
    return (
        j.groupBy(SOURCE)
        .agg(
            F.first(mod, ignorenulls=True).alias("modified_at"),
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(ts.isNull()).alias("null_ts_rows"),
            F.count_if(lag_micros > F.lit(late_after_seconds * 1_000_000)).alias("late_rows"),
            (F.max(lag_micros) / F.lit(3_600_000_000.0)).alias("max_lag_hours"),
        )
        .withColumnRenamed(SOURCE, "file_path")
    )


def conform_failures_by_file(legacy_text: DataFrame) -> DataFrame:
    """Per legacy file: rows, missing keys, NULL and unparsable timestamps, unparsable amounts.

    ``legacy_text`` is the raw legacy rows, before conversion. 'NaN' converts
    and is not counted as a failure.
    """
    ts_text, amt_text = F.col("transaction_timestamp"), F.col("amount")
    return (
        legacy_text.groupBy(SOURCE)
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(~valid_key()).alias("null_keys"),
            F.count_if(ts_text.isNull()).alias("null_timestamps"),
            F.count_if(ts_text.isNotNull() & parse_timestamp_text(ts_text).isNull()).alias("bad_timestamps"),
            F.count_if(amt_text.isNotNull() & parse_amount_text(amt_text).isNull()).alias("bad_amounts"),
        )
        .withColumnRenamed(SOURCE, "file_path")
    )


def schema_drift(listing: DataFrame, columns: Sequence[str] = TXN_COLUMNS) -> DataFrame:
    """Per readable Parquet file: schema columns it lacks, extra columns, and whether order differs.

    Names are compared exactly. Lists are empty rather than NULL.
    """
    schema = F.array(*[F.lit(c) for c in columns])
    footer = F.col("footer_columns")
    present_file_order = F.filter(footer, lambda c: F.array_contains(schema, c))
    present_schema_order = F.filter(schema, lambda c: F.array_contains(footer, c))
    return listing.where(F.col("path").endswith(".parquet") & footer.isNotNull()).select(
        "path",
        F.filter(schema, lambda c: ~F.array_contains(footer, c)).alias("missing_columns"),
        F.filter(footer, lambda c: ~F.array_contains(schema, c)).alias("extra_columns"),
        (F.array_distinct(present_file_order) != present_schema_order).alias("reordered"),
    )
