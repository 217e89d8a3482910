"""The landed-data catalogue: the tables an ingest sees under one root folder.

A root holds ``txn_landing`` (rows of current-format files, each row carrying
its ``source_file``), ``txn_legacy`` (rows of older exports with a drifted
schema), ``file_listing`` (one row per file of the landing tree, with footer
facts), ``file_messages`` (file-arrival notifications) and ``account_flags``
(investigation labels). Each is one Parquet dataset named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.conform import conform
from ledgerlake.session import prepare


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def landing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of current-format files, in the typed schema plus ``source_file``."""
    prepare(spark)
    return conform(read_table(spark, root, "txn_landing"))


def legacy_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of legacy exports conformed to the typed schema plus ``source_file``."""
    prepare(spark)
    return conform(read_table(spark, root, "txn_legacy"))


def raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row of every file, matched by column name; NaN amounts kept."""
    return landing_rows(spark, root).unionByName(legacy_rows(spark, root))


def file_listing(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "file_listing")


def file_messages(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "file_messages")


def account_flags(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "account_flags")


def parquet_files(listing: DataFrame) -> DataFrame:
    """Listed files whose name ends in '.parquet', at any depth."""
    return listing.where(F.col("path").endswith(".parquet"))
