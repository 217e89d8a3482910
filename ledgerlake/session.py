"""Session settings the jobs rely on, and where they keep their tables."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

STORE_CONF = "ledgerlake.store.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC so calendar days are UTC days, keep AQE on, read nanosecond times and repeated JSON keys.

    Every job calls this, including on sessions handed in by a caller, because
    ``to_date`` of an instant follows the session time zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Nanosecond Parquet timestamps (common in pandas output) read as epoch
    # nanoseconds instead of failing the scan; conform turns them into instants.
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    # Valid JSON may repeat a key; the last one counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def store_root(spark: SparkSession) -> str:
    """Folder under which jobs store layers.

    ``ledgerlake.store.dir`` wins; otherwise the session's checkpoint folder or
    warehouse folder is used, which a cluster points at shared storage.
    """
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/ledgerlake"


def job_folder(spark: SparkSession, job: str, root: str) -> str:
    """The folder where ``job`` stores what it makes of the data under ``root``, the same in every run."""
    root = root.rstrip("/")
    name = re.sub(r"[^A-Za-z0-9.]+", "_", root).strip("_")
    return f"{store_root(spark)}/{job}/{name}_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
