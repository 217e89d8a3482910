"""Conform rows of any column set to the typed transaction schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import parse_amount_text, parse_timestamp_text
from ledgerlake.functions.timestamps import epoch_nanos_to_timestamp
from ledgerlake.schema import SOURCE, TXN_SCHEMA


def _convert(df: DataFrame, field: T.StructField) -> Column:
    name = field.name
    if name not in df.columns:
        return F.lit(None).cast(field.dataType).alias(name)
    source_type = df.schema[name].dataType
    c = F.col(name)
    if source_type == field.dataType:
        return c.alias(name)
    if isinstance(source_type, T.StringType):
        if isinstance(field.dataType, T.TimestampType):
            return parse_timestamp_text(c).alias(name)
        if isinstance(field.dataType, T.DoubleType):
            return parse_amount_text(c).alias(name)
    if isinstance(source_type, (T.LongType, T.IntegerType)) and isinstance(field.dataType, T.TimestampType):
        return epoch_nanos_to_timestamp(c).alias(name)
    if isinstance(source_type, T.TimestampNTZType) and isinstance(field.dataType, T.TimestampType):
        # A zoneless timestamp is read as UTC wall time (jobs pin the session to UTC).
        return c.cast("timestamp").alias(name)
    return c.try_cast(field.dataType).alias(name)


def conform(df: DataFrame, schema: T.StructType = TXN_SCHEMA, keep: tuple[str, ...] = (SOURCE,)) -> DataFrame:
    """Select ``schema``'s columns in order by exact name, typed; absent ones are NULL.

    Columns outside the schema are dropped, except those named in ``keep``
    (by default the ``source_file`` lineage column). Text timestamps and
    amounts are parsed; narrower numbers are widened; a value that cannot be
    converted becomes NULL rather than failing the job.
    """
    cols = [_convert(df, f) for f in schema.fields]
    cols += [F.col(k) for k in keep if k in df.columns]
    return df.select(*cols)
