"""Packing documents into training sequences by multiway differencing.

Documents are cut into full windows and a rest. Rests are balanced over windows by the
Karmarkar-Karp method: partial partitions are merged, the fullest windows of one with the
emptiest of the other, until one partition with near-equal windows is left. If its fullest
window exceeds the capacity, the number of windows rises.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import stored
from ledgerlake.llm.tokens import encoder, tokenizer_file

#: Pieces that are packed together, on average. More pack closer and take longer.
GROUP = 512
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal the items, by index, into ``windows`` windows of near-equal total size.

    A partition is the sums of its windows in ascending order and a node for each: -1 if empty,
    an item, or a joint of two earlier nodes.
    """
    import numpy as np

    n, joints = len(sizes), []
    partitions = []
    for i, size in enumerate(sizes):
        sums, nodes = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[-1], nodes[-1] = size, i
        partitions.append((-size, i, sums, nodes))
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, i, sums, nodes = heapq.heappop(partitions)  # the two most uneven
        _, _, others, other_nodes = heapq.heappop(partitions)
        sums, other_nodes = sums + others[::-1], other_nodes[::-1]
        both = np.flatnonzero((nodes >= 0) & (other_nodes >= 0))
        merged = np.maximum(nodes, other_nodes)
        merged[both] = n + len(joints) + np.arange(len(both))
        joints += zip(nodes[both].tolist(), other_nodes[both].tolist())
        order = np.argsort(sums, kind="stable")
        heapq.heappush(partitions, (int(sums[order[0]] - sums[order[-1]]), i, sums[order], merged[order]))

    def items(node: int) -> list[int]:
        found, open_nodes = [], [node]
        while open_nodes:
            node = open_nodes.pop()
            if node >= n:
                open_nodes += joints[node - n]
            elif node >= 0:
                found.append(node)
        return found

    return [items(node) for node in partitions[0][3].tolist()] if partitions else []


def pack_items(sizes: list[int], capacity: int) -> list[list[int]]:
    """Windows of at most ``capacity``, as near-equal and as few as balancing finds; items must fit."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        dealt = balance(sizes, windows)
        if all(sum(sizes[i] for i in window) <= capacity for window in dealt):
            return [window for window in dealt if window]
        windows += max(1, windows // 100)


def cut(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool) -> DataFrame:
    """Every document's tokens and end id in pieces of at most ``capacity``."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        end = end_id.to_bytes(4, "little")
        names = [field.split()[0] for field in PIECES.split(", ")] + ["ids"] * with_ids
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder(tokenizer).encode(batch)):
                ids += end
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4, part)[: len(names)])
            kinds = [pa.int64()] * 5 + [pa.binary()] * with_ids
            cells = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cells, kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES + ", ids binary" * with_ids)


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, with_ids: bool = True) -> DataFrame:
    """One row per piece: where it lies in its document and in its training sequence.

    ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and, unless switched off,
    ``ids`` (little-endian unsigned 32-bit integers). Each id of each document, its end id included,
    lies in exactly one piece. Pieces fill a sequence from offset 0 without gaps. Null and empty
    texts are the end id alone; repeated rows are packed each; an empty table gives no pieces.
    """
    pieces = stored(cut(docs, tokenizer, end_id, capacity, with_ids))
    groups = 1 + pieces.where(F.col("length") < capacity).count() // GROUP

    def fill(table):
        import numpy as np
        import pyarrow as pa

        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        group, sizes = table["group"][0].as_py(), table["length"].to_numpy()
        rest = np.flatnonzero(sizes < capacity)
        sequences = [[i] for i in np.flatnonzero(sizes == capacity)]
        sequences += [[rest[i] for i in window] for window in pack_items(sizes[rest].tolist(), capacity)]
        sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
        for k, own in enumerate(sequences):
            sequence[own] = (group << 32) + k
            offset[own] = np.cumsum(sizes[own]) - sizes[own]
        return table.drop_columns("group").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = PIECES + ", ids binary" * with_ids + ", sequence_id long, offset long"
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(lambda table: fill(table), schema)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str | None = None) -> DataFrame:
    """The documents as training sequences: pieces with their token ids and places."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


def sequence_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2, with_ids=False)
