"""The transaction record and the names shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "transaction_id"
VERSION = "transaction_timestamp"
SOURCE = "source_file"

# Silver column order, as every layer stores it.
TXN_COLUMNS = [
    "transaction_id",
    "account_id",
    "transaction_timestamp",
    "mcc_code",
    "channel",
    "amount",
    "txn_type",
    "counterparty_id",
]

TXN_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("transaction_timestamp", T.TimestampType()),
        T.StructField("mcc_code", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("txn_type", T.StringType()),
        T.StructField("counterparty_id", T.StringType()),
    ]
)

# Raw rows keep the file they came from.
RAW_SCHEMA = T.StructType(TXN_SCHEMA.fields + [T.StructField(SOURCE, T.StringType())])

BRONZE_SCHEMA = T.StructType(TXN_SCHEMA.fields + [T.StructField("loaded_at", T.TimestampType())])

# Names of the six reporting tables, in the order jobs build and report them.
GOLD_TABLES = [
    "gold_daily",
    "gold_by_channel",
    "gold_by_type",
    "gold_top_counterparties",
    "gold_by_mcc",
    "gold_channel_share",
]

FILE_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("size", T.LongType()),
    ]
)

INGEST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_upserted", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("processing_time", T.DoubleType()),
        T.StructField("worker_id", T.StringType()),
        T.StructField("timestamp", T.DoubleType()),
    ]
)
