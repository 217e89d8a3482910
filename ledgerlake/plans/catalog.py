"""Catalogue tables with statistics: row counts without scanning the data."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_ROWS = re.compile(r"(\d+)\s+rows")


def save_with_stats(spark: SparkSession, df: DataFrame, name: str, database: str = "default") -> str:
    """Save ``df`` as a new catalogue table and compute its statistics; return the table name."""
    table = f"{database}.ledgerlake_{name}_{uuid.uuid4().hex[:8]}"
    df.write.format("parquet").mode("overwrite").saveAsTable(table)
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")
    return table


def stats_row_count(spark: SparkSession, table: str) -> int | None:
    """Row count held in the table's statistics, or None when none have been computed."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row.col_name == "Statistics":
            m = _ROWS.search(row.data_type or "")
            return int(m.group(1)) if m else None
    return None
