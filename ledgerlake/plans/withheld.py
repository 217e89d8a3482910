"""What a store no longer takes in: withdrawn files, and the accounts and transactions of erased customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.tables import LayerStore
from ledgerlake.schema import KEY, SOURCE

WITHDRAWN = "withdrawn_files"
ERASED = "erased_ids"


def id_digest(column: str) -> Column:
    """Digest of an id, which tells the two kinds of ids apart."""
    return F.sha2(F.concat(F.lit(f"{column}:").cast("binary"), F.col(column).cast("binary")), 256)


def without_files(raw: DataFrame, files: DataFrame) -> DataFrame:
    gone = files.select(F.col(SOURCE).alias("_file"))
    return raw.join(gone, F.col(SOURCE) == F.col("_file"), "left_anti")


def without_erased(store: LayerStore, raw: DataFrame) -> DataFrame:
    """Rows that no erasure has removed. A row without an id isn't matched by it."""
    if store.exists(ERASED):
        gone = store.read(ERASED).select(F.col("digest").alias("_digest"))
        for column in {"account_id", KEY} & set(raw.columns):
            raw = raw.join(gone, id_digest(column) == F.col("_digest"), "left_anti")
    return raw


def admitted(store: LayerStore, raw: DataFrame) -> DataFrame:
    """The landed rows that may be loaded into ``store``: all, unless something was withdrawn or erased."""
    if store.exists(WITHDRAWN):
        raw = without_files(raw, store.read(WITHDRAWN))
    return without_erased(store, raw)
