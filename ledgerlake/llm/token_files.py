"""Token ids of a corpus as compressed files that can be decoded in parallel.

A token table is a folder of Parquet files in ascending ``doc_id`` order. A row is a block of
whole documents: their ids and lengths, the number of tokens before the block in its file (a
checkpoint), the encoded tokens and a checksum. All blocks share one frequency table, stored
beside them, so any block can be decoded alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import shared_folder, stored
from ledgerlake.llm.tokens import encoder, tokenizer_file

#: Tokens from which a block is closed. A document is never split, so a block can be larger.
BLOCK = 1 << 19
KEYS = "file int, first long, n long, doc_ids array<long>, lengths array<long>"
BLOCKS = f"{KEYS}, checksum long, data binary"


def _raw_blocks(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """Blocks with plain ids as 16-bit or 32-bit integers."""

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        tokens, file = encoder(path), TaskContext.get().partitionId()
        end, width = np.uint32(end_id).tobytes(), np.uint16 if tokens.size <= 1 << 16 else np.uint32
        names = ["file", "first", "n", "doc_ids", "lengths", "data"]
        first, doc_ids, parts, size = 0, [], [], 0

        def block():
            ids = np.frombuffer(b"".join(parts), np.uint32).astype(width)
            cells = [file, first, len(ids), doc_ids, [len(p) // 4 for p in parts], ids.tobytes()]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(cells, kinds)], names)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), tokens.encode(batch)):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= BLOCK:
                    yield block()
                    first, doc_ids, parts, size = first + size, [], [], 0
        if parts:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(run, f"{KEYS}, data binary")


def _plain(data: bytes, n: int):
    import numpy as np

    return np.frombuffer(data, np.uint16 if len(data) == 2 * n else np.uint32)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text, end it with ``end_id`` and write a token table to ``folder``.

    Null and empty texts are the end id alone; rows with a null ``doc_id`` come first; rows sharing
    one follow each other. An empty table gives a table without blocks.
    """
    import numpy as np

    from ledgerlake.llm.rans import Frequencies, encode

    spark = docs.sparkSession
    raw = stored(_raw_blocks(docs, tokenizer, end_id))

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total = np.zeros(0, np.int64)
        for batch in batches:
            for data, n in zip(batch["data"], batch["n"]):
                seen = np.bincount(_plain(data.as_py(), n.as_py()), minlength=len(total))
                seen[: len(total)] += total
                total = seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    counts = raw.select("data", "n").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    vocabulary = max(encoder(tokenizer).size, end_id + 1)
    every = spark.range(vocabulary).join(counts, F.col("id") == F.col("token"), "left")
    every.select(F.col("id").alias("token"), F.coalesce("n", F.lit(0)).alias("n")).coalesce(1).write.parquet(f"{folder}/frequencies")
    table = spark.sparkContext.broadcast(read_frequencies(spark, folder))

    def pack(batches: Iterator) -> Iterator:
        import pyarrow as pa

        shared = Frequencies(table.value)
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                ids = _plain(row["data"][0].as_py(), row["n"][0].as_py()).astype(np.uint32)
                made = [pa.array([zlib.crc32(ids.tobytes())]), pa.array([encode(ids, shared)], pa.binary())]
                kept = [row[c] for c in ("file", "first", "n", "doc_ids", "lengths")]
                yield pa.RecordBatch.from_arrays(kept + made, ["file", "first", "n", "doc_ids", "lengths", "checksum", "data"])

    raw.mapInArrow(pack, BLOCKS).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_frequencies(spark: SparkSession, folder: str):
    """How often each id of the vocabulary occurs, as an array."""
    import numpy as np

    rows = spark.read.parquet(f"{folder}/frequencies").orderBy("token").toPandas()
    return rows["n"].to_numpy(np.int64)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` from a token table; ``start`` counts the tokens of all documents before.

    ``ids`` holds little-endian unsigned 32-bit integers. A block whose checksum fails is an error.
    """
    import numpy as np

    from ledgerlake.llm.rans import Frequencies, decode

    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    files = blocks.groupBy("file").agg(F.sum("n").alias("tokens"))
    ahead = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    blocks = blocks.join(files.select("file", ahead.alias("ahead")), "file")
    table = spark.sparkContext.broadcast(read_frequencies(spark, folder))

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        shared = Frequencies(table.value)
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                ids = decode(row["data"], row["n"], shared)
                if zlib.crc32(ids.tobytes()) != row["checksum"]:
                    raise ValueError(f"block at token {row['first']} of file {row['file']} is damaged")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                cells = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                places = pa.array(starts + row["ahead"] + row["first"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), places, pa.array(cells, pa.binary())], ["doc_id", "start", "ids"]
                )

    return blocks.mapInArrow(run, "doc_id long, start long, ids binary")


def token_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as byte-level tokens, read them back, and return where each one lies."""
    folder = shared_folder(spark)
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return read_tokens(spark, folder).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
