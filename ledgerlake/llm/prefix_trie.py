"""The trie of all beginnings that conversations share, from their sorted turn sequences.

Distinct conversations are sorted over the cluster, so that all that begin alike stand together.
Inside a sorted stretch, a sparse table over the lengths of common beginnings of neighbours answers
range minima, and every beginning finds the first and the last conversation with it by two binary
searches of its own. Sums over such intervals give a node's figures. A node that goes on in the
next stretch is a beginning of the conversation at the border; the parts of these few are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import stored

#: Bytes of a turn's digest, turns in a sorted stretch, and ids that are joined to one string.
WIDTH, STRETCH, TOGETHER = 16, 1_000_000, 65_536
NODE = (
    "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string"
)


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns`` per conversation; a turn is ``mark``, a digest of role and text, and ``chars``, the text's length.

    Turns go by ``turn``, null first, then role, then text. Null roles and texts are empty. Rows
    without ``conv_id`` belong to no conversation. Other columns are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    mark = F.substring(F.sha2(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"), 256), 1, 2 * WIDTH)
    spot = F.concat_ws(" ", "conv_id", F.coalesce(F.col("turn").cast("string"), F.lit("-")), "role")
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
    rows = rows.select("*", mark.alias("mark"), spot.alias("spot"))
    marked = stored(rows.select("conv_id", "turn", "role", "mark", "spot", F.length("text").alias("chars")))
    # Texts decide only where one turn of a conversation has several, so no others are moved and sorted.
    tied = marked.groupBy("spot").agg(F.min("mark").alias("low"), F.max("mark").alias("high")).where("low <> high")
    texts = rows.select("spot", "mark", "text").join(tied.select("spot"), "spot", "left_semi").distinct()
    places = stored(texts.select("spot", "mark", F.row_number().over(Window.partitionBy("spot").orderBy("text")).alias("place")))
    turn = F.struct("turn", "role", F.coalesce("place", F.lit(0)).alias("place"), "mark", "chars")
    return marked.join(places, ["spot", "mark"], "left").groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["mark"].alias("mark"), t["chars"].alias("chars"))).alias("turns")
    )


def digests_of_ids(copies: DataFrame) -> DataFrame:
    """``copy, n, first, ids_sha256``: how many ids each ``copy`` has, the smallest, and the digest of all, joined by commas.

    Ids are joined in runs that never grow with the number of copies; one task then reads a copy's runs in order.
    """
    ids = F.sort_array(F.collect_list("conv_id"))
    run = F.floor(F.col("conv_id") / TOGETHER).alias("run")
    joined = copies.groupBy("copy", run).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("first"), F.array_join(ids.cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator) -> Iterator:
        import pyarrow as pa

        kind = ["copy", "n", "first", "ids_sha256"]
        last, total, first, state = None, 0, None, None

        def record(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.string()))], kind)

        for batch in batches:
            done = []
            for copy, n, low, text in zip(*(batch[c].to_pylist() for c in ("copy", "n", "first", "ids"))):
                if copy != last:
                    if state:
                        done.append((last, total, first, state.hexdigest()))
                    last, total, first, state = copy, n, low, hashlib.sha256(text.encode())
                else:
                    total += n
                    state.update(f",{text}".encode())
            if done:
                yield record(done)
        if state:
            yield record([(last, total, first, state.hexdigest())])

    ordered = joined.repartition("copy").sortWithinPartitions("copy", "run").select("copy", "n", "first", "ids")
    return ordered.mapInArrow(digest, "copy binary, n long, first long, ids_sha256 string")


class RangeMinimum:
    """A sparse table: the minimum of any stretch of ``values`` from two look-ups."""

    def __init__(self, values):
        import numpy as np

        self.rows = [values]
        while 2 << (len(self.rows) - 1) <= len(values):
            half, row = 1 << (len(self.rows) - 1), self.rows[-1]
            self.rows.append(np.minimum(row[:-half], row[half:]))

    def __call__(self, start, stop):
        """Minima of ``values[start:stop]`` for arrays of starts and later stops."""
        import numpy as np

        out, level = np.empty(len(start), self.rows[0].dtype), np.frexp(stop - start)[1] - 1
        for k, row in enumerate(self.rows):
            own = level == k
            out[own] = np.minimum(row[start[own]], row[stop[own] - (1 << k)])
        return out

    def last(self, at, depth):
        """From each place ``at``, how far one can go on while values stay ``depth`` or more."""
        import numpy as np

        at = at.copy()
        for k in reversed(range(len(self.rows))):
            row = self.rows[k]
            fits = at + (1 << k) <= len(self.rows[0])
            fits[fits] = row[at[fits]] >= depth[fits]
            at += np.where(fits, 1 << k, 0)
        return at


def beginnings(key: bytes) -> list[bytes]:
    """Digests of a sequence's first 0, 1, 2 and more turns."""
    state, out = hashlib.sha256(), []
    for i in range(0, len(key) + 1, WIDTH):
        out.append(state.digest()[:WIDTH])
        state.update(key[i : i + WIDTH])
    return out


def _nodes(group):
    """The nodes of one sorted stretch, an Arrow table that also has the neighbours of the stretch (``n`` is null)."""
    import numpy as np
    import pyarrow as pa

    group = group.sort_by("key").combine_chunks()
    keys = group["key"].to_pylist()
    own = group["n"].is_valid().to_numpy()
    size = np.array([len(k) // WIDTH for k in keys])
    offset = np.concatenate(([0], np.cumsum(size)))
    marks = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, WIDTH // 8)

    # Turns that each conversation has in common with the one before it; -1 where there is none.
    common = np.full(len(keys) + 1, -1)
    both = np.minimum(size[1:], size[:-1])
    start = np.concatenate(([0], np.cumsum(both)))
    place = np.arange(start[-1]) - np.repeat(start[:-1], both)
    differs = (marks[np.repeat(offset[:-2], both) + place] != marks[np.repeat(offset[1:-1], both) + place]).any(axis=1)
    wrong = np.flatnonzero(differs)
    nearest = np.append(wrong, start[-1])[np.searchsorted(wrong, start[:-1])]
    common[1:-1] = np.minimum(nearest - start[:-1], both)

    low, high = int(np.argmax(own)), len(own) - int(np.argmax(own[::-1]))
    n, first = (group[c].slice(low, high - low).to_numpy() for c in ("n", "first"))
    chars = [np.concatenate(([0], np.cumsum(c, dtype=np.int64))) for c in group["chars"].slice(low, high - low).to_pylist()]
    size, shared = size[low:high], common[low : high + 1]
    rows = np.arange(high - low)
    # Every beginning that a conversation has and the one before it in this stretch has not.
    inner = np.append(-1, shared[1:-1])
    made = size - inner
    begin = np.concatenate(([0], np.cumsum(made)))
    row = np.repeat(rows, made)
    depth = np.arange(begin[-1]) - np.repeat(begin[:-1], made) + inner[row] + 1
    minima = RangeMinimum(inner[1:])
    back = RangeMinimum(inner[1:][::-1])
    left = len(rows) - 1 - back.last(len(rows) - 1 - row, depth)
    right = minima.last(row, depth) + 1

    ahead = np.concatenate(chars)
    at = np.concatenate(([0], np.cumsum([len(c) for c in chars])))[:-1]
    whole = ahead[at + size]
    upto = lambda r, d: ahead[at[r] + np.maximum(d, 0)]
    sums = lambda x: np.concatenate(([0], np.cumsum(x)))
    convs, leaves, texts = sums(n), sums(shared[1:] < size), sums(n * whole)
    new = sums(whole - upto(rows, shared[:-1]))
    n_convs = convs[right] - convs[left]
    starts = depth > shared[left]
    # Texts of all members from this depth on, less one copy of each text that is new in this stretch.
    once = new[right] - new[left + 1] + whole[left] - upto(left, np.maximum(shared[left], depth - 1))
    saved = texts[right] - texts[left] - n_convs * upto(left, depth - 1) - once

    # A node's parent is the node one turn shorter of the first conversation with that beginning.
    parent = np.full(len(row), -1)
    deeper = depth > 0
    above = len(rows) - 1 - back.last(len(rows) - 1 - row[deeper], depth[deeper] - 1)
    parent[deeper] = begin[above] + depth[deeper] - 1 - inner[above] - 1
    children = np.bincount(parent[deeper & starts], minlength=len(row))
    smallest = RangeMinimum(first)(left, right)

    # Nodes that go on before or after the stretch are known by the digest of their turns.
    names: list[bytes | None] = [None] * len(row)
    for goes_on, key in ((left == 0) & (depth <= shared[0]), keys[low]), ((right == len(rows)) & (depth <= shared[-1]), keys[high - 1]):
        digests = beginnings(key)
        for i in np.flatnonzero(goes_on).tolist():
            names[i] = digests[depth[i]]
    ends = group["ids_sha256"].slice(low, high - low).to_pylist()
    closing = (size[left] == depth).tolist()
    return pa.table(
        {
            "node": pa.array(names, pa.binary()),
            "parent": pa.array([names[p] if p >= 0 else None for p in parent.tolist()], pa.binary()),
            "conv_id": smallest,
            "depth": depth,
            "parent_conv_id": pa.array(np.where(parent < 0, 0, smallest[parent]), mask=parent < 0),
            "n_convs": n_convs,
            "n_children": children,
            "n_leaves": leaves[right] - leaves[left],
            "saved_tokens": saved,
            "ends_sha256": pa.array([ends[i] if own_end else None for i, own_end in zip(left.tolist(), closing)], pa.string()),
        }
    )


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """The nodes of the trie over ``conv_id, turns`` (see ``turn_sequences``), ids being unique.

    A node is a beginning of one or more conversations, the root being the empty one. Returns
    ``conv_id`` (the smallest of its conversations), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes below or at it), ``saved_tokens`` (characters that
    its subtree need not hold again, as each node's last text is kept once) and ``ends_sha256``, the
    digest of the ids that end there. A conversation without turns ends at the root, a conversation's
    turns (16 bytes each) must fit one row, and an empty table gives no nodes.
    """
    key = F.unhex(F.array_join("turns.mark", ""))
    convs = stored(sequences.select("conv_id", key.alias("key"), F.col("turns.chars").alias("chars")))
    copy = F.substring(F.unhex(F.sha2("key", 256)), 1, WIDTH)
    ends = digests_of_ids(convs.select("conv_id", copy.alias("copy")))
    distinct = stored(ends.join(convs.withColumnRenamed("conv_id", "first"), "first").drop("copy"))
    turns = distinct.agg(F.sum(F.size("chars"))).first()[0] or 0
    stretches = distinct.repartitionByRange(1 + turns // STRETCH, "key").withColumn("stretch", F.spark_partition_id())
    stretches = stored(stretches)
    order = Window.orderBy("stretch")
    edges = stretches.groupBy("stretch").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    around = F.array(F.lag("high").over(order), F.lead("low").over(order))
    neighbours = edges.select("stretch", around.alias("around")).select("stretch", F.explode("around").alias("key")).where("key is not null")
    rows = stretches.unionByName(neighbours, allowMissingColumns=True)
    parts = stored(rows.groupBy("stretch").applyInArrow(_nodes, NODE))

    same = [F.first(c).alias(c) for c in ("parent", "depth")]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    least = [F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256")]
    joined = stored(parts.where("node is not null").groupBy("node").agg(*same, *sums, *least))
    parents = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    single = parts.where("node is null")
    below = single.where("parent is not null").drop("parent_conv_id").unionByName(joined.where("parent is not null"))
    every = (
        single.where("parent is null")
        .unionByName(joined.where("parent is null"), allowMissingColumns=True)
        .unionByName(below.join(parents, "parent"))
    )
    nothing = hashlib.sha256().hexdigest()
    return every.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
    )


def opened_alike(sequences: DataFrame, group: int = 100, most: int = 5) -> DataFrame:
    """``sequences`` with up to ``most`` first turns replaced by those of the first conversation of each ``group`` ids.

    How many depends on the id alone. Where that conversation is missing, nothing takes their place.
    """
    own = F.col("conv_id").cast("string").cast("binary")
    turns = (F.crc32(own) % (most + 1)).cast("int")
    opening = sequences.select(F.col("conv_id").alias("opener"), F.slice("turns", 1, most).alias("opening"))
    joined = sequences.withColumn("opener", F.col("conv_id") - F.col("conv_id") % group).join(opening, "opener", "left")
    rest = F.slice("turns", turns + 1, F.greatest(F.size("turns"), F.lit(1)))
    start = F.slice("opening", F.lit(1), turns)
    return joined.select("conv_id", F.concat(F.coalesce(start, F.slice("turns", 1, 0)), rest).alias("turns"))


def shared_openings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The trie of all conversations after conversations of each hundred ids were given common openings."""
    return prefix_trie(opened_alike(turn_sequences(spark.read.parquet(f"{sf_dir}/conversations.parquet"))))
