"""The standalone one-pass job: all landed rows -> silver -> six standalone gold tables."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.gold import STANDALONE_ORDER, build_gold, in_order
from ledgerlake.operators.quality import preview
from ledgerlake.operators.silver import standalone_silver
from ledgerlake.plans.tables import LayerStore
from ledgerlake.schema import GOLD_TABLES

log = logging.getLogger("ledgerlake.standalone")


class NoInputFiles(RuntimeError):
    pass


def run(spark: SparkSession, bronze: DataFrame, store: LayerStore, show_samples: bool = True) -> DataFrame:
    """Build and store standalone silver and gold; return (table_name, row_count) for all eight.

    Bronze is every raw row, duplicates kept. Fails when there is no input.
    Prints the first five rows of each gold table in its own order. Stored
    tables are counted from their file footers; bronze is counted by a scan.
    """
    start = time.monotonic()
    if bronze.isEmpty():
        raise NoInputFiles("no landed Parquet rows to process")
    store.write("silver", standalone_silver(bronze), mode="replace")
    silver = store.read("silver")
    gold = build_gold(silver, "standalone")
    store.write_group("gold", gold)
    if show_samples:
        for name in GOLD_TABLES:
            print(f"--- {name}: first rows")
            stored = in_order(store.read("gold", name), STANDALONE_ORDER[name])
            for row in preview(stored).collect():
                print(row.asDict())
    counted = [("bronze", bronze.count()), ("silver", store.written_rows["silver"])]
    counted += [(name, store.written_rows[f"gold/{name}"]) for name in GOLD_TABLES]
    counts = spark.createDataFrame(counted, "table_name string, row_count bigint")
    elapsed = time.monotonic() - start
    log.info("standalone run finished in %.2f s", elapsed)
    print(f"standalone run finished in {elapsed:.2f} s")
    return counts
