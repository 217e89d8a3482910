"""Consume file-notification messages as a stream and ingest the files they name.

Messages land as files (Parquet with ``msg_id, enqueued_at, body``) in a queue
folder. Each micro-batch classifies its messages exactly as the batch plan
does, checks the named paths on storage (existence, readable footer), and
applies the announced files to merge-on-read silver in queue order
(enqueued_at, then msg_id): a file announced twice is applied twice. One log
record per message is appended; a bad message never stops the stream.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators.ingest import message_results
from ledgerlake.plans.tables import LayerStore
from ledgerlake.schema import SOURCE, TXN_SCHEMA
from ledgerlake.session import prepare
from ledgerlake.sources.files import read_footers, stage_files
from ledgerlake.streaming.ingest import ARRIVAL, merge_ranked, silver_layer

log = logging.getLogger("ledgerlake.messages")

MESSAGE_SCHEMA = "msg_id long, enqueued_at timestamp, body string"
MESSAGE_LOG_SCHEMA = (
    "msg_id long, status string, error_kind string, file_path string, rows_loaded long, rows_upserted long, "
    "processing_time double, worker_id string, timestamp double"
)


class MessageIngest:
    """The ``foreachBatch`` body of the message stream."""

    def __init__(self, spark: SparkSession, store_root: str, worker_id: str, compact_every: int | None = None):
        self.spark = spark
        self.store = LayerStore(spark, store_root)
        self.silver_layer = silver_layer(self.store)
        self.worker_id = worker_id
        self.compact_every = compact_every
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _exists(self, path: str) -> bool:
        p = self._Path(path)
        return p.getFileSystem(self._conf).exists(p)

    def _listing(self, paths: list[str]) -> DataFrame:
        """(path, footer_rows) for the named paths that exist; footer_rows NULL when unreadable."""
        present = [p for p in paths if self._exists(p)]
        footers = read_footers(self.spark, present)
        rows = [(p, footers[p].rows if p in footers else None) for p in present]
        return self.spark.createDataFrame(rows, "path string, footer_rows long")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if self.silver_layer.is_committed(version):
            log.info("message batch %d already committed; skipping replay", batch_id)
            return
        msgs = batch.select("msg_id", "enqueued_at", "body").persist()
        empty = self.spark.createDataFrame([], "path string, footer_rows long")
        named = [r.file_path for r in message_results(msgs, empty).select("file_path").distinct().collect()
                 if r.file_path is not None]
        results = message_results(msgs, self._listing(named)).orderBy("_seq").collect()
        ok = [(i + 1, r.file_path) for i, r in enumerate(results) if r.status == "success"]
        per_position, changed, release, seconds = {}, self.spark.createDataFrame([], TXN_SCHEMA), None, {}
        if ok:
            rows, seconds = stage_files(self.spark, sorted({p for _, p in ok}), f"{self.store.root}/staging")
            rank = F.broadcast(self.spark.createDataFrame([(p, i) for i, p in ok], f"{SOURCE} string, {ARRIVAL} int"))
            per_position, changed, release = merge_ranked(self.silver_layer, rows.join(rank, SOURCE, "inner"))
        now = time.time()
        records = []
        for i, r in enumerate(results, start=1):
            status, kind, taken = r.status, r.error_kind, seconds.get(r.file_path)
            if status == "success" and taken is None:
                status, kind = "error", "unreadable_file"
            loaded, upserted = per_position.get(i, (0, 0)) if status == "success" else (None, None)
            records.append((r.msg_id, status, kind, r.file_path, loaded, upserted, taken, self.worker_id, now))
        self.store.append("message_log", self.spark.createDataFrame(records, MESSAGE_LOG_SCHEMA), str(batch_id))
        self.silver_layer.commit(changed, version)
        if release is not None:
            release()
        msgs.unpersist()
        self.silver_layer.compact_if_due(self.compact_every)


def start_message_ingest(
    spark: SparkSession,
    queue_folder: str,
    store_root: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str = "ledgerlake_messages",
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start consuming message files from ``queue_folder``; silver and the log live under ``store_root``."""
    prepare(spark)
    stream = (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .option("maxFileAge", "36500d")
        .parquet(queue_folder)
    )
    writer = (
        stream.writeStream.queryName(query_name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(MessageIngest(spark, store_root, query_name, compact_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def read_message_log(spark: SparkSession, store_root: str) -> DataFrame:
    return LayerStore(spark, store_root).read_appended("message_log", MESSAGE_LOG_SCHEMA)
