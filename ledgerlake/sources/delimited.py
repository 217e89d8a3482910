"""Bulk delimited text: tab-separated with ``\\N`` for NULL, read back strictly typed.

Strings keep tabs, newlines, quotes and surrounding spaces: fields that need
it are quoted, quotes inside are doubled, and no trimming is done on either
side. Timestamps are written with microseconds and an offset; doubles use
their shortest exact text. A malformed line fails the read instead of being
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NULL_MARK = r"\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARK,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "header": "false",
    # Lines end in a line feed alone, so carriage returns stay part of a field.
    "lineSep": "\n",
}


def write_delimited(df: DataFrame, path: str, mode: str = "overwrite", sep: str = "\t",
                    header: bool = False) -> None:
    """Write ``df`` as delimited text; tab-separated without a header by default, CSV with ``sep=','``."""
    (
        df.write.mode(mode).options(**_COMMON)
        .option("sep", sep).option("header", str(header).lower()).option("quoteAll", "false")
        .csv(path)
    )


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t",
                   header: bool = False) -> DataFrame:
    """Read delimited text into ``schema``, failing on a malformed line."""
    return (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
        .csv(path)
    )
