"""Removing passages that occur earlier in the corpus, found with suffix automata.

A suffix automaton of the whole corpus fits nowhere, and streaming all documents past many
broadcast automata would take work that grows with the square of the corpus. So text is routed
to small reference shards: equal windows of words have the same anchor, the least hash of the
short word sequences in them, and every window is judged in the shard of its anchor. A shard
streams its text in document order past an automaton of what came before. Only anchors that occur
more than once are worth a shard, so these are found first.

A passage that much of the corpus shares has different words around it each time, and the windows at
its edges have its anchors. Their text would outgrow one automaton, so windows of such busy anchors
are dealt out by their own hashes, and the earliest place of each is found by sorting.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import slices, stored
from ledgerlake.llm.suffix_automaton import SuffixAutomaton

#: Words in the sequences that anchors are chosen from, and documents per shard on average.
GRAM, SHARD = 8, 4000
#: Places of an anchor up to which one automaton takes their text.
BUSY = 2000
ODD, MIX = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9


def _mixed(x):
    import numpy as np

    x = (x ^ (x >> np.uint64(30))) * np.uint64(MIX)
    return x ^ (x >> np.uint64(27))


class Hasher:
    """64-bit hashes of all words of a text at once, from running sums of a polynomial over its bytes."""

    def __init__(self):
        self.powers = self.inverse = None

    def __call__(self, words: list[bytes]):
        import numpy as np

        data = np.frombuffer(b" ".join(words), np.uint8).astype(np.uint64) + np.uint64(1)
        if self.powers is None or len(self.powers) <= len(data):
            n = 2 * len(data) + 1
            self.powers, self.inverse = (
                np.multiply.accumulate(np.array([1] + [base] * n, np.uint64))
                for base in (ODD, pow(ODD, -1, 1 << 64))
            )
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(data * self.powers[: len(data)], dtype=np.uint64)))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes + 1) - sizes - 1
        return _mixed((sums[starts + sizes] - sums[starts]) * self.inverse[starts])


def segments(hashes, window: int):
    """Anchor, first window and number of windows of every run of windows with one anchor, and if it recurs in the run."""
    import numpy as np

    n = len(hashes) - GRAM + 1
    grams = np.zeros(n, np.uint64)
    for k in range(GRAM):
        grams = grams * np.uint64(ODD) + hashes[k : k + n]
    view = np.lib.stride_tricks.sliding_window_view(_mixed(grams), window - GRAM + 1)
    least = view.min(axis=1)
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    last = np.append(first[1:], len(least)) - 1
    leftmost, rightmost = first + view[first].argmin(axis=1), last + window - GRAM - view[last, ::-1].argmin(axis=1)
    return least[first], first, last - first + 1, leftmost < rightmost


def window_hashes(hashes, window: int):
    """A 64-bit hash of every window of words."""
    import numpy as np

    n = len(hashes) - window + 1
    out = np.zeros(n, np.uint64)
    for k in range(window):
        out = _mixed(out * np.uint64(ODD) + hashes[k : k + n])
    return out


def _later(ids, first, *keys):
    """Which places have an earlier one with equal keys."""
    import numpy as np

    order = np.lexsort((first, ids, *keys))
    later = np.zeros(len(ids), bool)
    later[order[1:]] = np.all([k[order[1:]] == k[order[:-1]] for k in keys], axis=0)
    return later


def _rows(parts: dict[int, list], names: list[str]):
    """One row per shard with packed arrays."""
    import numpy as np
    import pyarrow as pa

    cells = zip(*([np.concatenate(x).tobytes() for x in zip(*own)] for own in parts.values())) if parts else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(parts.keys(), pa.int64()), *(pa.array(c, pa.binary()) for c in cells)], ["shard", *names])


def _by_shard(shard, *columns):
    """Split columns by shard number."""
    import numpy as np

    order = np.argsort(shard, kind="stable")
    to, at = np.unique(shard[order], return_index=True)
    return dict(zip(to.tolist(), zip(*(np.split(c[order], at[1:]) for c in columns)))) if len(to) else {}


def repeated_anchors(docs: DataFrame, window: int, shards: int) -> DataFrame:
    """``doc_id, anchors``: each document's anchors that may stand for repeated windows, packed.

    An anchor that a task meets in several places is settled there: one of them is sent on, for
    other tasks to learn of it, so an anchor's shard gets it once from each slice of the input.
    """

    def collect(batches: Iterator) -> Iterator:
        import numpy as np

        hasher = Hasher()
        for batch in (part for whole in batches for part in slices(whole, most_bytes=16_000_000)):
            found = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = text.as_py().encode().split()
                if len(words) >= window:
                    anchors, _, _, recurs = segments(hasher(words), window)
                    found.append((anchors, np.full(len(anchors), doc_id), recurs))
            if not found:
                continue
            anchors, ids, settled = map(np.concatenate, zip(*found))
            _, first, own, times = np.unique(anchors, return_index=True, return_inverse=True, return_counts=True)
            settled |= times[own] > 1
            sent = np.zeros(len(anchors), bool)
            sent[first] = True
            shard = (anchors % np.uint64(shards)).astype(np.int64)
            yield _rows({k: [v] for k, v in _by_shard(shard[sent], anchors[sent], ids[sent]).items()}, ["anchors", "ids"])
            # Settled places only pass through, so they are spread by document.
            yield _rows({-1 - k: [v] for k, v in _by_shard(ids[settled] % shards, anchors[settled], ids[settled]).items()}, ["anchors", "ids"])

    def compare(key, table):
        import numpy as np
        import pyarrow as pa

        anchors, ids = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("anchors", np.uint64), ("ids", np.int64)))
        if key[0].as_py() >= 0:
            _, own, times = np.unique(anchors, return_inverse=True, return_counts=True)
            anchors, ids = anchors[times[own] > 1], ids[times[own] > 1]
        found = _by_shard(ids % shards, anchors, ids)  # one row for many documents
        return pa.Table.from_batches([_rows({k: [v] for k, v in found.items()}, ["anchors", "ids"])])

    def gather(table):
        import numpy as np
        import pyarrow as pa

        anchors, ids = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("anchors", np.uint64), ("ids", np.int64)))
        found = _by_shard(ids, anchors)
        return pa.table({"doc_id": pa.array(found.keys(), pa.int64()), "anchors": pa.array([x[0].tobytes() for x in found.values()], pa.binary())})

    sent = docs.select("doc_id", "text").mapInArrow(collect, "shard long, anchors binary, ids binary")
    found = sent.groupBy("shard").applyInArrow(compare, "shard long, anchors binary, ids binary")
    return found.groupBy("shard").applyInArrow(lambda table: gather(table), "doc_id long, anchors binary")


def busy_anchors(anchors: DataFrame, shards: int, most: int):
    """The anchors with more than ``most`` places, in an array."""
    import numpy as np

    def count(batches: Iterator) -> Iterator:
        for batch in batches:
            found, times = np.unique(np.frombuffer(b"".join(batch["anchors"].to_pylist()), np.uint64), return_counts=True)
            parts = _by_shard((found % np.uint64(shards)).astype(np.int64), found, times)
            yield _rows({k: [v] for k, v in parts.items()}, ["anchors", "times"])

    def total(table):
        import pyarrow as pa

        found, times = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("anchors", np.uint64), ("times", np.int64)))
        found, own = np.unique(found, return_inverse=True)
        return pa.table({"anchors": [found[np.bincount(own, times) > most].tobytes()]})

    counted = anchors.select("anchors").mapInArrow(count, "shard long, anchors binary, times binary")
    rows = counted.groupBy("shard").applyInArrow(lambda table: total(table), "anchors binary").collect()
    return np.frombuffer(b"".join(bytes(r["anchors"]) for r in rows), np.uint64)


NAMES = ["anchors", "recurs", "ids", "first", "n", "words"]


def routed(docs: DataFrame, anchors: DataFrame, window: int, shards: int, most: int) -> DataFrame:
    """Packed places by ``shard``, with what it takes to judge them.

    Shards from 0 get the text of segments, those from ``shards`` the hashes of single windows with busy
    anchors, and negative ones places that are known to be repeats.
    """
    crowded = docs.sparkSession.sparkContext.broadcast(busy_anchors(anchors, shards, most))

    def singles(found: list) -> Iterator:
        """Of equal windows the first goes to its shard; the others are repeats already."""
        import numpy as np

        own, keys, ids, first = map(np.concatenate, zip(*found))
        later = _later(ids, first, own, keys)
        new = ~later
        shard = shards + (keys[new] % np.uint64(shards)).astype(np.int64)
        one = np.ones(new.sum(), np.int64)
        yield _by_shard(shard, own[new], one.astype(bool), ids[new], first[new], one, keys[new])
        ids, first = ids[later], first[later]
        starts = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (first[1:] != first[:-1] + 1)))[: len(ids)])
        n = np.diff(np.append(starts, len(ids)))
        ids, first, none = ids[starts], first[starts], np.zeros(len(starts), np.uint64)
        # Repeats carry no text.
        parts = _by_shard(-1 - ids % shards, none, none.astype(bool), ids, first, n)
        yield {k: (*v, none[:0]) for k, v in parts.items()}

    def route(batches: Iterator) -> Iterator:
        import numpy as np

        hasher, busy = Hasher(), crowded.value
        for batch in (part for whole in batches for part in slices(whole, most_bytes=4_000_000)):
            parts: dict[int, list] = {}
            single = []
            seen: dict[bytes, tuple] = {}
            for at in np.argsort(batch["doc_id"].to_numpy(), kind="stable"):
                doc_id, words = batch["doc_id"][at].as_py(), batch["text"][at].as_py().encode().split()
                if len(words) < window:
                    continue
                hashes = hasher(words)
                own, first, n, recurs = segments(hashes, window)
                wanted = np.frombuffer(batch["anchors"][at].as_py(), np.uint64)
                shared, many = np.isin(own, wanted), np.isin(own, busy)
                if many.any():
                    at_busy = np.flatnonzero(np.repeat(many, n))
                    keys = window_hashes(hashes, window)[at_busy]
                    single.append((np.repeat(own, n)[at_busy], keys, np.full(len(keys), doc_id), at_busy))
                hashes = (hashes >> np.uint64(32)).astype(np.uint32)
                for i in np.flatnonzero(shared & ~many).tolist():
                    text = hashes[first[i] : first[i] + n[i] + window - 1]
                    # Of equal segments the first goes to the shard; the others are repeats already.
                    known = seen.setdefault(text.tobytes(), (doc_id, i)) != (doc_id, i)
                    shard = -1 - doc_id % shards if known else int(own[i] % np.uint64(shards))
                    row = (*(x[i : i + 1] for x in (own, recurs)), np.array([doc_id]), *(x[i : i + 1] for x in (first, n)), text[: 0 if known else None])
                    parts.setdefault(shard, []).append(row)
            yield _rows(parts, NAMES)
            for found in singles(single) if single else ():
                yield _rows({k: [v] for k, v in found.items()}, NAMES)

    packed = ", ".join(["shard long", *(f"{c} binary" for c in NAMES)])
    return docs.join(anchors, "doc_id").select("doc_id", "text", "anchors").mapInArrow(route, packed)


def repeated_windows(docs: DataFrame, anchors: DataFrame, window: int, shards: int, most: int) -> DataFrame:
    """``doc_id, first, n``: runs of windows that also start earlier."""
    kinds = ("uint64", "bool", "int64", "int64", "int64", "uint32")

    def judge(key, table):
        import numpy as np
        import pyarrow as pa

        shard = key[0].as_py()
        columns = [np.frombuffer(b"".join(table[c].to_pylist()), k) for c, k in zip(NAMES, kinds)]
        own, _, ids, first, n, words = columns
        if shard >= shards:
            later = _later(ids, first, own, words.view(np.uint64))
            found = ids[later], first[later], n[later]
        else:
            found = _repeats_in_shard(*columns, window) if shard >= 0 else (ids, first, n)
        return pa.table(dict(zip(("doc_id", "first", "n"), map(pa.array, found))))

    return routed(docs, anchors, window, shards, most).groupBy("shard").applyInArrow(judge, "doc_id long, first long, n long")


def _repeats_in_shard(anchors, recurs, ids, first, n, words, window: int):
    """Runs of repeated windows among a shard's segments, each anchor with an automaton of its own."""
    import numpy as np

    ends = np.cumsum(n + window - 1)
    found, anchor, texts, automaton = [], None, {}, None
    for i in np.lexsort((first, ids, anchors)).tolist():
        text = words[ends[i] - n[i] - window + 1 : ends[i]]
        if anchors[i] != anchor:
            anchor, texts, automaton = anchors[i], {}, None
        key = text.tobytes()
        if key in texts:
            found.append((ids[i], first[i], n[i]))
            continue
        if automaton is None and (texts or recurs[i]):
            automaton = SuffixAutomaton()
            for earlier in texts.values():
                for _ in automaton.matches(earlier):
                    pass
        texts[key] = text.tolist()
        if automaton:
            again = [size >= window for size in automaton.matches(texts[key])][window - 1 :]
            found += [(ids[i], first[i] + k, 1) for k, repeated in enumerate(again) if repeated]
    return np.array(found, np.int64).reshape(-1, 3).T


def remove_repeats(docs: DataFrame, window: int = 20, most: int = BUSY) -> DataFrame:
    """``doc_id, kept, n_words, n_removed`` for every row; ``kept`` has the words left, joined by spaces.

    A word goes if a run of ``window`` words around it also starts earlier: in a document with a
    smaller ``doc_id``, or further ahead in its own. Null and shorter texts lose nothing, nor do rows
    without a ``doc_id``. ``doc_id`` must be unique: rows that share one lose each other's places too.
    ``most`` is how many places of an anchor go to one automaton; the result is the same for any.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = docs.where("doc_id is not null and text is not null")
    shards = 1 + docs.count() // SHARD
    anchors = stored(repeated_anchors(known, window, shards))
    runs = stored(repeated_windows(known, anchors, window, shards, most))
    gone = runs.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list("first").alias("first"), F.collect_list("n").alias("n"))

    def remove(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in (part for whole in batches for part in slices(whole)):
            rows = []
            for text, first, n in zip(*(batch[c] for c in ("text", "first", "n"))):
                words = (text.as_py() or "").encode().split()
                kept = words
                if first.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    starts = np.minimum(first.values.to_numpy(), len(words))
                    np.add.at(change, starts, 1)
                    np.add.at(change, np.minimum(starts + n.values.to_numpy() + window - 1, len(words)), -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows))], ["doc_id", "kept", "n_words", "n_removed"])

    joined = docs.join(gone, F.col("doc_id") == F.col("of"), "left").select("doc_id", "text", "first", "n")
    return joined.mapInArrow(remove, "doc_id long, kept string, n_words long, n_removed long")


def without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how many words repeat earlier passages and a digest of the words that stay."""
    left = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
