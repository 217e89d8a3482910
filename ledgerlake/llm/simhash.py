"""Near-duplicate detection by SimHash, linking fingerprints that meet in the middle.

Two fingerprints that differ in at most 2h bits share a variant that is within h bits of each.
So every distinct fingerprint stands for all its variants within h bits, the variants are
shuffled, and fingerprints that share one are linked. All fingerprints that share a variant lie
within 2h bits of each other, so linking them to one of them loses no connection and no group
is expanded into pairs.

The shuffle deals variants by parities of groups of their bits. A fingerprint's variants then
fall into few buckets: it travels once to each, and its variants are made there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.components import components, local_roots
from ledgerlake.llm.scratch import stored

SEED = 42
#: Variants that one task handles at a time, and shingles whose bits are counted at a time.
AT_ONCE, SHINGLES = 3_000_000, 65_536


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's lower-cased word shingles, hashed with XXH64; 0 without words."""
    import numpy as np
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[min(shingle, len(words)) - 1 :]
    spans = zip(starts.tolist(), ends.tolist())  # ends with the last whole shingle
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in spans), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SHINGLES):
        part = hashes[at : at + SHINGLES].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long)."""

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            marks = np.array([fingerprint(x.as_py(), shingle) for x in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, "doc_id long, fingerprint long")


class Buckets:
    """How variants are dealt into ``2 ** bits`` buckets.

    Bit i of a fingerprint counts towards parity ``i % bits``; the parities are the bucket.
    ``flips[d]`` holds the masks of up to ``half`` flipped bits that change the bucket by ``d``.
    """

    def __init__(self, bits: int, half: int):
        import numpy as np

        self.bits = bits
        self.groups = [sum(1 << i for i in range(j, 64, bits)) for j in range(bits)]
        flips: dict[int, list[int]] = {}
        for n in range(half + 1):
            for flipped in combinations(range(64), n):
                change = 0
                for i in flipped:
                    change ^= 1 << i % bits
                flips.setdefault(change, []).append(sum(1 << i for i in flipped))
        self.flips = {d: np.array(masks, np.uint64) for d, masks in flips.items()}

    def of(self, marks):
        import numpy as np

        out = np.zeros(len(marks), np.int64)
        for j, group in enumerate(self.groups):
            out |= (np.bitwise_count(marks & np.uint64(group)) & 1).astype(np.int64) << j
        return out


def _links_in_bucket(bucket: int, marks, buckets: Buckets, most_bits: int):
    """Index pairs of fingerprints that share a variant in this bucket."""
    import numpy as np

    change = buckets.of(marks) ^ bucket
    parts = [(np.flatnonzero(change == d), masks) for d, masks in buckets.flips.items()]
    total = sum(len(own) * len(masks) for own, masks in parts)
    passes = max(1, math.ceil(total / AT_ONCE))  # a crowded bucket is gone through part by part
    for turn in range(passes):
        variants, owners = [], []
        for own, masks in parts:
            step = max(1, AT_ONCE // len(masks))
            for at in range(0, len(own), step):
                some = own[at : at + step]
                made = (marks[some][:, None] ^ masks).ravel()
                owner = np.repeat(some, len(masks))
                if passes > 1:
                    mine = (made * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(passes) == turn
                    made, owner = made[mine], owner[mine]
                variants.append(made)
                owners.append(owner)
        made, owner = np.concatenate(variants), np.concatenate(owners)
        order = np.argsort(made)
        made, owner = made[order], owner[order]
        same = np.concatenate(([False], made[1:] == made[:-1]))
        head = np.maximum.accumulate(np.where(same, 0, np.arange(len(made))))
        pairs = np.unique(owner[same] * len(marks) + owner[head[same]])
        a, b = np.divmod(pairs, len(marks))
        near = np.bitwise_count(marks[a] ^ marks[b]) <= most_bits
        yield a[near], b[near]


def near_links(nodes: DataFrame, most_bits: int, count: int) -> DataFrame:
    """``a, b``: ids of fingerprints linked directly or through others, enough to connect each group.

    ``nodes`` has distinct ``id`` and ``fingerprint``; ``count`` is their number.
    """
    half = most_bits // 2
    variants = count * sum(math.comb(64, i) for i in range(half + 1))
    bits = min(30, max(1, math.ceil(math.log2(max(2, variants / AT_ONCE)))))

    def deal(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        buckets = Buckets(bits, half)
        changes = np.array(list(buckets.flips), np.int64)
        for batch in batches:
            ids, marks = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "fingerprint"))
            at = (buckets.of(marks.view(np.uint64))[:, None] ^ changes).ravel()
            order = np.argsort(at, kind="stable")
            own, (to, first) = order // len(changes), np.unique(at[order], return_index=True)
            parts = np.split(own, first[1:])
            cells = [[x[p].tobytes() for p in parts] for x in (ids, marks)] if len(to) else [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(to), *(pa.array(x, pa.binary()) for x in cells)], ["bucket", "ids", "marks"])

    def link(key, table):
        import numpy as np
        import pyarrow as pa

        ids, marks = (np.frombuffer(b"".join(table[c].to_pylist()), np.int64) for c in ("ids", "marks"))
        order = np.argsort(ids)  # so that the root of a group has its smallest id
        ids, marks = ids[order], marks[order].view(np.uint64)
        found = list(_links_in_bucket(key[0].as_py(), marks, Buckets(bits, half), most_bits))
        root = local_roots(len(ids), *(np.concatenate(x) for x in zip(*found)))
        moved = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    dealt = nodes.select("id", "fingerprint").mapInArrow(deal, "bucket long, ids binary, marks binary")
    return dealt.groupBy("bucket").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document that has a ``doc_id``.

    Documents are linked where their fingerprints differ in ``most_bits`` bits or fewer;
    ``component_id`` is the smallest ``doc_id`` reachable over links. A null or empty text has
    fingerprint 0 and is linked like any other; a text shorter than a shingle is one shingle.
    Rows that share a ``doc_id`` are linked. An empty table gives an empty result.
    """
    if most_bits % 2:
        raise ValueError("most_bits must be even: both fingerprints of a pair meet half way")
    marks = stored(fingerprints(docs.where("doc_id is not null"), shingle))
    nodes = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    roots = components(near_links(nodes, most_bits, nodes.count()))
    found = nodes.join(roots, nodes["id"] == roots["a"], "left").select(
        F.col("fingerprint").alias("mark"), F.coalesce("b", "id").alias("component_id")
    )
    return marks.join(found, marks["fingerprint"] == found["mark"]).select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str | None = None) -> DataFrame:
    """The documents with one of each near-duplicate group, that of the smallest ``doc_id``; columns unchanged.

    Rows that share a ``doc_id`` count as copies. Rows without one can't be told apart and all stay.
    """
    found = near_duplicates(docs)
    kept = found.where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its fingerprint and the smallest document id of its near-duplicate group."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
