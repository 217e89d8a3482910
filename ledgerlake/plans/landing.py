"""The warehouse job on a landing folder: real files in, stored silver and gold out, every file accounted for."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.clean import clean
from ledgerlake.operators.silver import rank_versions, rebuild_silver
from ledgerlake.plans.tables import LayerStore
from ledgerlake.plans.warehouse import refresh_gold
from ledgerlake.plans.withheld import admitted
from ledgerlake.schema import KEY, SOURCE, VERSION
from ledgerlake.sources.files import list_files, stage_files
from ledgerlake.sources.sizing import broadcast_if_small

log = logging.getLogger("ledgerlake.landing")

REPORT = "path string, status string, rows_loaded long, silver_rows long"


def run(spark: SparkSession, folder: str, store_root: str, pattern: str = "*.parquet") -> DataFrame:
    """Load every file below ``folder`` that matches ``pattern`` and store silver and the six gold tables.

    The tables lie under ``store_root`` (see ``LayerStore``): ``read("silver")``, ``read("gold",
    "gold_daily")`` and so on, and a rerun replaces them. Returns one row per file: ``path``,
    ``status``, ``rows_loaded`` (distinct valid keys) and ``silver_rows`` (rows of silver that come
    from this file).

    - ``unreadable``: the file has no footer or damaged data; none of its rows count, and both counts are NULL.
    - ``nothing_to_load``: no row has a key.
    - ``loaded``: all others.

    Rows that were withdrawn from the store or erased from it count as absent.

    Files are ranked by path. Without any file the job warns and leaves the stored tables as they are;
    with files but no valid row it stores empty tables.
    """
    paths = [r.path for r in list_files(spark, folder, pattern).select("path").orderBy("path").collect()]
    if not paths:
        log.warning("no file matches %s under %s: stored tables left unchanged", pattern, folder)
        return spark.createDataFrame([], REPORT)
    store = LayerStore(spark, store_root)
    raw, seconds = stage_files(spark, paths, f"{store.root}/bronze")
    raw = admitted(store, raw)
    store.write("silver", rebuild_silver(raw))
    refresh_gold(store)

    # Files go by their number in path order, which is shorter to shuffle than the path.
    numbered = [(p, taken is not None, i) for i, (p, taken) in enumerate(seconds.items())]
    files = spark.createDataFrame(numbered, f"{SOURCE} string, readable boolean, file int")
    keyed = clean(raw).join(broadcast_if_small(files), SOURCE).groupBy(KEY, "file").agg(F.max(VERSION).alias(VERSION))
    judged = keyed.withColumn("kept", rank_versions(keyed, batch="file") == 1)
    counted = judged.groupBy("file").agg(F.count(F.lit(1)).alias("rows_loaded"), F.count_if("kept").alias("silver_rows"))
    counted = files.join(counted, "file", "left")
    counts = [F.when(F.col("readable"), F.coalesce(c, F.lit(0))).alias(c) for c in ("rows_loaded", "silver_rows")]
    status = F.when(~F.col("readable"), "unreadable").when(F.col("rows_loaded") > 0, "loaded").otherwise("nothing_to_load")
    store.write("load_report", counted.select(F.col(SOURCE).alias("path"), status.alias("status"), *counts))
    return store.read("load_report")
