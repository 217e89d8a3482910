"""Message-driven ingest as one batch plan over a queue of file notifications.

Messages are consumed in (enqueued_at, msg_id) order. Each valid 'file'
message applies its file to silver; a file announced twice is applied twice,
which reloads its keys but updates only those whose stored timestamp is NULL.
Because the upsert rule depends only on the order of batches, applying the
whole queue is the same windowed computation as a rebuild, with the message
sequence as the batch order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.silver import latest_per_key, load_outcomes
from ledgerlake.operators.clean import clean
from ledgerlake.schema import SOURCE, TXN_COLUMNS
from ledgerlake.sources.messages import classify
from ledgerlake.sources.sizing import broadcast_if_small

SEQ = "_seq"


def message_results(messages: DataFrame, listing: DataFrame) -> DataFrame:
    """Per message: ``status``, ``error_kind`` and ``file_path``, plus the queue position."""
    c = classify(messages, listing)
    readable = broadcast_if_small(listing.select(F.col("path").alias("file_path"), "footer_rows"))
    j = c.join(readable, "file_path", "left")
    kind = (
        F.when(F.col("outcome") != "file", F.col("outcome"))
        .when(F.col("footer_rows").isNull(), F.lit("unreadable_file"))
    )
    return j.select(
        "msg_id",
        F.struct("enqueued_at", "msg_id").alias(SEQ),
        F.when(kind.isNull(), F.lit("success")).otherwise(F.lit("error")).alias("status"),
        kind.alias("error_kind"),
        "file_path",
    )


def applied_rows(results: DataFrame, raw: DataFrame) -> DataFrame:
    """Raw rows of every successfully announced file, once per announcement, tagged with its position."""
    ok = results.where(F.col("status") == "success").select(SEQ, F.col("file_path").alias(SOURCE))
    return raw.join(broadcast_if_small(ok), SOURCE, "inner")


def ingest_log(results: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per message with rows loaded and upserted (NULL on error)."""
    metrics = (
        load_outcomes(applied_rows(results, raw), batch=SEQ)
        .groupBy(SEQ)
        .agg(F.count(F.lit(1)).alias("_loaded"), F.count_if(F.col("outcome") != "keep").alias("_upserted"))
    )
    j = results.join(metrics, SEQ, "left")
    ok = F.col("status") == "success"
    return j.select(
        "msg_id",
        "status",
        "error_kind",
        "file_path",
        F.when(ok, F.coalesce(F.col("_loaded"), F.lit(0))).cast("long").alias("rows_loaded"),
        F.when(ok, F.coalesce(F.col("_upserted"), F.lit(0))).cast("long").alias("rows_upserted"),
    )


def ingested_silver(results: DataFrame, raw: DataFrame) -> DataFrame:
    """Silver after consuming the whole queue."""
    return latest_per_key(clean(applied_rows(results, raw)), batch=SEQ).select(*TXN_COLUMNS)
