"""User SQL over the layers: bronze, silver and the warehouse gold tables as views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.gold import build_gold
from ledgerlake.operators.silver import rebuild_silver

# Named queries a user can run by name; parameters are bound, never spliced.
NAMED_QUERIES = {
    "channel_day_volume": (
        "SELECT to_date(transaction_timestamp) AS day, count(*) AS txn_count, sum(amount) AS total_amount "
        "FROM silver WHERE channel = :channel GROUP BY 1 ORDER BY 1 NULLS LAST"
    ),
    "account_activity": (
        "SELECT account_id, count(*) AS txn_count, sum(amount) AS total_amount "
        "FROM silver WHERE account_id = :account_id GROUP BY account_id"
    ),
    "bronze_rejects": "SELECT count(*) AS rows FROM bronze WHERE transaction_id IS NULL OR transaction_id = ''",
}


def register_layers(spark: SparkSession, bronze: DataFrame, silver: DataFrame | None = None) -> dict[str, DataFrame]:
    """Create temporary views bronze, silver and the six gold tables; return them by name."""
    silver = rebuild_silver(bronze) if silver is None else silver
    views = {"bronze": bronze, "silver": silver}
    views.update(build_gold(silver, "warehouse"))
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def run_sql(spark: SparkSession, text_or_name: str, args: dict | None = None) -> DataFrame:
    """Run a named query or a SQL text against the registered layers with bound parameters."""
    return spark.sql(NAMED_QUERIES.get(text_or_name, text_or_name), args=args)
