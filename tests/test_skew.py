"""A key holding a third of all rows: results stay whole and exact."""

from pyspark.sql import functions as F

from ledgerlake.operators.silver import load_metrics, rebuild_silver, superseded_rows


def _skewed(spark):
    n = 30000
    df = spark.range(n, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, F.lit(" ")).otherwise(F.concat(F.lit("T"), (F.col("id") % 5000).cast("string")))
        .alias("transaction_id"),
        F.when(F.col("id") % 7 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("A"), (F.col("id") % 97).cast("string")))
        .alias("account_id"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.timestamp_seconds(1_700_000_000 + F.col("id") % 1000))
        .alias("transaction_timestamp"),
        (F.col("id") % 13).alias("mcc_code"),
        F.lit("UPI").alias("channel"),
        (F.col("id") % 100).cast("double").alias("amount"),
        F.lit("D").alias("txn_type"),
        F.lit(None).cast("string").alias("counterparty_id"),
        F.concat(F.lit("f"), (F.col("id") % 4).cast("string")).alias("source_file"),
    )
    return df


def test_hot_key_results(spark):
    raw = _skewed(spark).cache()
    silver = rebuild_silver(raw).cache()
    keys = raw.select("transaction_id").distinct().count()
    assert silver.count() == keys
    hot = silver.where(F.col("transaction_id") == " ").first()
    hot_rows = raw.where(F.col("transaction_id") == " ")
    latest = hot_rows.agg(F.max("transaction_timestamp")).first()[0]
    assert hot.transaction_timestamp == latest
    earliest_file = hot_rows.where(F.col("transaction_timestamp") == latest).agg(F.min("source_file")).first()[0]
    assert hot_rows.where((F.col("transaction_timestamp") == latest) & (F.col("source_file") == earliest_file)) \
        .where(F.col("amount") == hot.amount).count() >= 1
    metrics = load_metrics(raw).collect()
    assert sum(r.rows_loaded for r in metrics) == raw.select("source_file", "transaction_id").distinct().count()
    assert superseded_rows(raw).count() == raw.count() - silver.count()
