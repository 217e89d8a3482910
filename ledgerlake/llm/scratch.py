"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir``, or under the warehouse where that is unset."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/llm/{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str | None = None, large_rows: bool = False) -> DataFrame:
    """Write ``df`` as Parquet and return the written table.

    A lost executor then costs a re-read, not a recomputation, and later steps
    start from real sizes. With ``large_rows``, rows of many megabytes are read back one at a time.
    """
    spark = df.sparkSession
    path = path or shared_folder(spark)
    # Spark decodes thousands of rows together, but never beyond a row group.
    options = {"parquet.block.row.count.limit": "1"} if large_rows else {}
    df.write.options(compression="zstd", **options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def rows_one_by_one(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python one at a time in queries that run inside, so that a task holds one large row, not thousands."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def every_pair(shards: DataFrame, blocks: DataFrame, key: str, together: int = 64) -> DataFrame:
    """Every row of ``shards`` beside every row of the stated query set ``blocks``, which has a number ``block``.

    Where the blocks are too large for Spark to send to all tasks, groups of ``together`` shards share a
    copy of each. ``key`` is a column of ``shards`` whose values spread over the groups.
    """
    groups = 1 + shards.count() // together
    numbers = [F.lit(r["block"]).cast("long") for r in blocks.select("block").collect()]
    each = shards.withColumn("copy", F.pmod(F.xxhash64(key), F.lit(groups)))
    each = each.withColumn("block", F.explode(F.array(*numbers).cast("array<long>")))
    copies = blocks.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    return each.join(copies, ["block", "copy"]).drop("copy")


def slices(batch, column: str = "text", most_bytes: int = 1_000_000) -> Iterator:
    """An Arrow batch in slices of at most so many bytes of text or list elements, or one row, to bound a task's memory."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    length = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
    ends = np.cumsum(length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False))
    start, before = 0, 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start, before = stop, ends[stop - 1]
