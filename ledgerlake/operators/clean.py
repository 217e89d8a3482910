"""Row cleaning before deduplication: the key filter, NaN amounts, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import key_reject_reason, nan_to_null, valid_key
from ledgerlake.schema import KEY


def null_nan_amounts(df: DataFrame, amount: str = "amount") -> DataFrame:
    """Replace NaN amounts by NULL; zero, negative and extreme values stay."""
    return df.withColumn(amount, nan_to_null(amount))


def valid_key_rows(df: DataFrame, key: str = KEY) -> DataFrame:
    """Rows whose key is neither NULL nor exactly ''; repeats kept, nothing trimmed."""
    return df.where(valid_key(key))


def clean(df: DataFrame, key: str = KEY, amount: str = "amount") -> DataFrame:
    """The cleaning every load applies: drop rows without a key, NULL the NaN amounts."""
    return null_nan_amounts(valid_key_rows(df, key), amount)


def rejected_rows(df: DataFrame, key: str = KEY) -> DataFrame:
    """Rows the key filter drops, each with its ``reason`` ('null_key' or 'empty_key')."""
    return df.withColumn("reason", key_reject_reason(key)).where(F.col("reason").isNotNull())
