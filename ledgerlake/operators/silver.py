"""Silver: the latest version of every transaction.

The ordering rule is the one a sequential upsert of files in batch order
produces: the greatest timestamp wins (NULL ranks last); among rows tied on a
real timestamp the earliest batch wins; when every timestamp of a key is NULL
the latest batch wins. Within a batch the remaining columns break ties so
reruns choose the same row.

Everything here is expressed as windows and aggregates over all files at
once, so rebuilding silver or computing per-file load metrics is one Spark
job rather than one job per file. ``row_number() == 1`` plans a partial
window group limit before the shuffle, so a key repeated in many rows is cut
to one row per map task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.clean import clean, null_nan_amounts, valid_key_rows
from ledgerlake.schema import KEY, SOURCE, TXN_COLUMNS, VERSION


def version_order(
    df: DataFrame,
    version: str = VERSION,
    batch: str | None = SOURCE,
    partition: Sequence[str] = (KEY,),
) -> list[Column]:
    """Sort keys ranking a key's rows from kept to discarded."""
    v = F.col(version)
    order = [v.desc_nulls_last()]
    if batch is not None:
        b = F.col(batch)
        order += [F.when(v.isNotNull(), b).asc_nulls_last(), F.when(v.isNull(), b).desc_nulls_last()]
    skip = set(partition) | {version} | ({batch} if batch else set())
    order += [F.col(c).asc_nulls_last() for c in df.columns if c not in skip]
    return order


def rank_versions(
    df: DataFrame,
    key: str = KEY,
    version: str = VERSION,
    batch: str | None = SOURCE,
    partition: Sequence[str] | None = None,
) -> Column:
    part = list(partition) if partition is not None else [key]
    w = Window.partitionBy(*part).orderBy(*version_order(df, version, batch, part))
    return F.row_number().over(w)


def latest_per_key(
    df: DataFrame,
    key: str = KEY,
    version: str = VERSION,
    batch: str | None = SOURCE,
    partition: Sequence[str] | None = None,
) -> DataFrame:
    """One whole row per key (or per ``partition``): the version that a sequential upsert keeps.

    With ``batch=None`` batch order plays no part and ties are broken by the
    other columns only.
    """
    rn = rank_versions(df, key, version, batch, partition)
    return df.withColumn("_rn", rn).where(F.col("_rn") == 1).drop("_rn")


def rebuild_silver(raw: DataFrame, batch: str = SOURCE, columns: Sequence[str] = TXN_COLUMNS) -> DataFrame:
    """Silver from all landed rows, equal to upserting the batches one at a time in ``batch`` order."""
    return latest_per_key(clean(raw), batch=batch).select(*columns)


def standalone_silver(raw: DataFrame, columns: Sequence[str] = TXN_COLUMNS) -> DataFrame:
    """Silver from all landed rows at once, with no batch order."""
    cleaned = clean(raw).select(*columns)
    return latest_per_key(cleaned, batch=None)


def dedup_in_batch(raw: DataFrame, batch: str = SOURCE) -> DataFrame:
    """One latest row per (batch, key): what a batch stages before its upsert."""
    cleaned = clean(raw)
    return latest_per_key(cleaned, batch=None, partition=[batch, KEY])


def superseded_rows(raw: DataFrame, batch: str = SOURCE) -> DataFrame:
    """Valid-key rows that silver discards, as a multiset, with their batch column and original amounts.

    Identical rows are counted first, so copies travel as one row. The kept row of each key is found
    with the skew-safe ``latest_per_key``; every distinct row meets it once, and the kept one gives
    up one of its copies. Adaptive execution can split a hot key's join across tasks.
    """
    valid = valid_key_rows(raw)
    cols = valid.columns
    counted = valid.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    # Ranked as silver ranks them: by the cleaned amount, and by the original one only where all else is equal.
    ranked = null_nan_amounts(counted.withColumn("_amount", F.col("amount")))
    kept = latest_per_key(ranked.drop("_n"), batch=batch).drop("amount").withColumnRenamed("_amount", "amount")
    kept = kept.select(F.col(KEY).alias("_key"), F.struct(*cols).alias("_kept"))
    left = F.col("_n") - F.when(F.struct(*cols).eqNullSafe(F.col("_kept")), 1).otherwise(0)
    surplus = counted.join(kept, F.col(KEY) == F.col("_key")).withColumn("_n", left).where("_n > 0")
    return surplus.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n")))).select(*cols)


def load_outcomes(
    raw: DataFrame,
    batch: str = SOURCE,
    key: str = KEY,
    version: str = VERSION,
) -> DataFrame:
    """Per (batch, key): what applying that batch after all earlier ones does to the key.

    Each batch contributes its latest timestamp per key. The stored row before
    a batch exists when an earlier batch held the key; its timestamp is the
    greatest non-NULL timestamp of earlier batches, or NULL if none had one.
    A key is inserted if not stored; updated if the stored timestamp is NULL or
    the incoming one is non-NULL and later; otherwise kept.

    The per-(batch, key) aggregate runs before the shuffle, so a hot key
    arrives at the window as one row per batch.
    """
    per_batch = clean(raw).groupBy(batch, key).agg(F.max(version).alias(version))
    return per_batch.select(batch, key, outcome(batch, key, version).alias("outcome"))


def outcome(batch: str = SOURCE, key: str = KEY, version: str = VERSION) -> Column:
    """What a batch does to its key ('insert', 'update' or 'keep'), over one row per batch and key."""
    earlier = Window.partitionBy(key).orderBy(F.col(batch).asc()).rowsBetween(Window.unboundedPreceding, -1)
    prior_rows = F.count(F.lit(1)).over(earlier)
    prior_max = F.max(version).over(earlier)
    v = F.col(version)
    return (
        F.when(prior_rows == 0, F.lit("insert"))
        .when(prior_max.isNull(), F.lit("update"))
        .when(v.isNotNull() & (v > prior_max), F.lit("update"))
        .otherwise(F.lit("keep"))
    )


def load_metrics(raw: DataFrame, batch: str = SOURCE) -> DataFrame:
    """Per batch: ``rows_loaded`` (distinct valid keys) and ``rows_upserted`` (inserted plus updated)."""
    return (
        load_outcomes(raw, batch)
        .groupBy(batch)
        .agg(
            F.count(F.lit(1)).alias("rows_loaded"),
            F.count_if(F.col("outcome") != "keep").alias("rows_upserted"),
            F.count_if(F.col("outcome") == "insert").alias("rows_inserted"),
        )
    )


def replay_report(metrics: DataFrame, batch: str = SOURCE) -> DataFrame:
    """Add each batch's 1-based position and silver size after it to per-batch metrics.

    The metrics hold one row per batch, so the running window over them is small.
    """
    w = Window.orderBy(F.col(batch).asc())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return metrics.select(
        "*",
        F.row_number().over(w).cast("int").alias("batch_no"),
        F.sum("rows_inserted").over(running).cast("long").alias("silver_rows"),
    )


def silver_history(raw: DataFrame, batch: str = SOURCE) -> DataFrame:
    """Every row version silver held: the applied (inserted or updated) row of each (batch, key).

    Silver as of batch ``b`` is the latest history row per key with batch <= b,
    so this one table stores silver after every batch without rewriting it per batch.
    """
    staged = dedup_in_batch(raw, batch)
    outcomes = load_outcomes(raw, batch).where(F.col("outcome") != "keep")
    return staged.join(outcomes, [batch, KEY], "inner")


def silver_as_of(history: DataFrame, upto: Column, batch: str = SOURCE) -> DataFrame:
    """Silver after the last batch satisfying ``upto``, read from ``silver_history``."""
    h = history.where(upto)
    w = Window.partitionBy(KEY).orderBy(F.col(batch).desc())
    return h.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*TXN_COLUMNS)
