"""The warehouse job: landed rows -> stored silver -> six stored gold tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.gold import build_gold
from ledgerlake.operators.silver import rebuild_silver
from ledgerlake.plans.tables import LayerStore
from ledgerlake.plans.withheld import admitted
from ledgerlake.schema import GOLD_TABLES
from ledgerlake.sources.landed import parquet_files

log = logging.getLogger("ledgerlake.warehouse")


def unreadable(listing: DataFrame) -> DataFrame:
    """Listed '.parquet' files whose footer could not be read."""
    return parquet_files(listing).where(F.col("footer_rows").isNull()).select("path")


def report_unreadable(listing: DataFrame | None) -> list[str]:
    """Log and return the unreadable files a load skips (a short list of paths)."""
    if listing is None:
        return []
    paths = [r.path for r in unreadable(listing).orderBy("path").collect()]
    for p in paths:
        log.warning("skipping unreadable file %s", p)
    return paths


def build_silver_layer(store: LayerStore, raw: DataFrame) -> DataFrame:
    """Rebuild and store silver (replacing the previous version), less what was withdrawn or erased; return it read back."""
    store.write("silver", rebuild_silver(admitted(store, raw)), mode="replace")
    return store.read("silver")


def refresh_gold(store: LayerStore, profile: str = "warehouse") -> dict[str, DataFrame]:
    """Rebuild all six gold tables from stored silver only, replacing them as one unit."""
    silver = store.read("silver")
    store.write_group("gold", build_gold(silver, profile))
    return {name: store.read("gold", name) for name in GOLD_TABLES}


def run(
    spark: SparkSession,
    raw: DataFrame,
    store: LayerStore,
    listing: DataFrame | None = None,
    layers: tuple[str, ...] = ("silver", "gold"),
) -> DataFrame:
    """Run the warehouse job; return (table_name, row_count) of every stored table.

    ``layers`` runs one layer alone, e.g. ``("gold",)`` rebuilds gold from
    existing silver. With no input rows the job warns, leaves silver as it is
    and stores nothing. Row counts are taken from the stored files' footers
    right after each write, so no data is read again.
    """
    stored: list[str] = []
    if "silver" in layers:
        report_unreadable(listing)
        if raw.isEmpty():
            log.warning("no input files: silver left unchanged, nothing stored")
            return spark.createDataFrame([], "table_name string, row_count bigint")
        build_silver_layer(store, raw)
        stored.append("silver")
    if "gold" in layers:
        refresh_gold(store)
        stored += [f"gold/{name}" for name in GOLD_TABLES]
    counts = [(label.removeprefix("gold/"), store.written_rows[label]) for label in stored]
    for name, n in counts:
        log.info("%s: %d rows", name, n)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
