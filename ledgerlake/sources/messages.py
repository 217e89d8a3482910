"""File-arrival notifications: validate JSON messages and resolve the files they name.

A message is normally ``{"type": "file", "path": ..., "timestamp": ..., "size": ...}``.
Parsing uses Spark's variant type, so key order, spacing and extra keys do
not matter, and the checks on types ('type' must be the string 'file',
'path' must be a string) are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.sizing import broadcast_if_small


def classify(messages: DataFrame, listing: DataFrame, body: str = "body") -> DataFrame:
    """Add ``outcome`` ('file', 'missing_file', 'unknown_type', 'bad_json', 'other_error') and ``file_path``."""
    v = F.try_parse_json(F.col(body))
    # The parser stops after the first value. Text after it can pass for the end of a list or of an object, not of both.
    wrapped = [F.try_parse_json(F.concat(F.lit(a), F.col(body), F.lit(b))) for a, b in (("[", "]"), ('{"":', "}"))]
    second = F.try_variant_get(wrapped[0], "$[1]", "variant")
    bad = v.isNull() | wrapped[0].isNull() | wrapped[1].isNull() | second.isNotNull()
    kind = F.schema_of_variant(v)
    type_v = F.try_variant_get(v, "$.type", "variant")
    path_v = F.try_variant_get(v, "$.path", "variant")
    is_object = kind.startswith("OBJECT")
    type_is_file = (F.schema_of_variant(type_v) == "STRING") & (F.try_variant_get(v, "$.type", "string") == "file")
    path_is_text = F.schema_of_variant(path_v) == "STRING"
    named = F.when(is_object & type_is_file & path_is_text, F.try_variant_get(v, "$.path", "string"))
    parsed = messages.select("*", bad.alias("_bad"), is_object.alias("_obj"),
                             type_is_file.alias("_file"), named.alias("_named"))
    known = broadcast_if_small(listing.select(F.col("path").alias("_named")).distinct().withColumn("_known", F.lit(True)))
    j = parsed.join(known, "_named", "left")
    outcome = (
        F.when(F.col("_bad"), F.lit("bad_json"))
        .when(~F.col("_obj"), F.lit("other_error"))
        .when(~F.coalesce(F.col("_file"), F.lit(False)), F.lit("unknown_type"))
        .when(F.col("_named").isNull(), F.lit("other_error"))
        .when(F.col("_known").isNull(), F.lit("missing_file"))
        .otherwise(F.lit("file"))
    )
    return j.select(
        *messages.columns,
        outcome.alias("outcome"),
        F.when(outcome.isin("file", "missing_file"), F.col("_named")).alias("file_path"),
    )
