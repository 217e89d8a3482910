"""Ranked search of whole texts by the words of a query.

An index is a table of shards. A shard has the posting lists of some thousand documents, so that
it is searched in one piece of bounded size. Queries go to all shards in blocks; a task carries
each query's best documents from shard to shard, where they set the bar for the next one.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import every_pair, rows_one_by_one, shared_folder, stored
from ledgerlake.llm.words import lower_ascii

#: A term is a run of letters and digits, all signs beyond ASCII included.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents and bytes of text in one shard, queries in one block, and blocks whose results a task holds.
DOCUMENTS, BYTES, QUERIES, HELD = 4096, 8_000_000, 256, 64
SHARD = "doc_ids array<long>, lengths array<long>, terms array<string>, counts array<int>, places array<int>, times array<int>"


def _shard(doc_ids, texts):
    """One shard of the index: its terms in order, and for each the documents with it and how often they have it."""
    import numpy as np
    import pyarrow as pa

    # Non-ASCII characters are terms throughout, so terms can be cut from the bytes.
    table = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
    known: dict[bytes, int] = {}
    ids, lengths = [], []
    for text in texts:
        own = [known.setdefault(word, len(known)) for word in text.translate(table).split()]
        ids.append(np.array(own, np.int64))
        lengths.append(len(own))
    place = np.repeat(np.arange(len(texts)), lengths)
    pairs, times = np.unique(np.concatenate(ids) * len(texts) + place, return_counts=True)
    counts = np.bincount(pairs // len(texts), minlength=len(known))
    cells = [doc_ids, lengths, [t.decode() for t in known], counts, pairs % len(texts), times]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
    names = ["doc_ids", "lengths", "terms", "counts", "places", "times"]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c).cast(t)) for c, t in zip(cells, kinds)]
    return pa.RecordBatch.from_arrays(lists, names)


def write_index(docs: DataFrame, folder: str) -> None:
    """Index every whole text of ``doc_id, text`` in ``folder``.

    Only A-Z are lower-cased. Null texts have no terms. Each row is a document, repeated or not; rows
    without ``doc_id`` are left out, as no result could name them. A very long text is a shard by itself.
    """

    def run(batches: Iterator) -> Iterator:
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_ids.append(doc_id.as_py())
                texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
                size += len(texts[-1])
                if size >= BYTES or len(texts) >= DOCUMENTS:
                    yield _shard(doc_ids, texts)
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield _shard(doc_ids, texts)

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    stored(rows.mapInArrow(run, SHARD), folder, large_rows=True)


def _query_blocks(index: DataFrame, queries: DataFrame, n_documents: int) -> DataFrame:
    """``block, queries``: the queries' terms, how often each is asked for, and its weight."""
    items = queries.where("item_id is not null").select(F.col("item_id").alias("item"), lower_ascii(F.col("text")).alias("text")).distinct()
    items = stored(items.withColumn("query", F.xxhash64("item", "text")))
    asked = items.select("item", "query", F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term"))
    asked = stored(asked.groupBy("item", "query", "term").agg(F.count("*").alias("asked")))
    held = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("x")).select("x.terms", "x.counts")
    held = held.join(asked.select(F.col("term").alias("terms")).distinct(), "terms", "left_semi")
    common = held.groupBy(F.col("terms").alias("term")).agg(F.sum("counts").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_documents + 2) / (2 * F.col("df") + 1))).alias("weight")
    weighed = asked.join(common, "term").select("item", "query", F.struct("term", (weight * F.col("asked")).alias("weight")).alias("term"))
    per = weighed.groupBy("item", "query").agg(F.collect_list("term").alias("terms"))
    blocks = 1 + items.count() // QUERIES
    return per.groupBy(F.pmod("query", F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("item", "query", "terms")).alias("queries"))


class _Block:
    """Queries with the best documents found for them so far."""

    def __init__(self, queries, k: int):
        import numpy as np
        import pyarrow as pa

        self.queries = [(q["item"], q["query"]) for q in queries]
        terms = pa.array([t["term"] for q in queries for t in q["terms"]], pa.string()).dictionary_encode()
        self.terms = terms.dictionary
        ends = np.cumsum([0, *(len(q["terms"]) for q in queries)])
        weights = np.array([t["weight"] for q in queries for t in q["terms"]], np.int64)
        codes = terms.indices.to_numpy()
        self.asked = [(codes[a:b], weights[a:b]) for a, b in zip(ends, ends[1:])]
        self.k, self.best = k, [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

    def search(self, shard, n_documents: int, n_terms: int) -> None:
        import numpy as np
        import pyarrow.compute as pc

        from ledgerlake.llm.interval_search import best_documents

        doc_ids, lengths, counts, places, times = (
            shard[c].values.to_numpy().astype(np.int64) for c in ("doc_ids", "lengths", "counts", "places", "times")
        )
        ends = np.cumsum(counts)
        at = pc.index_in(self.terms, value_set=shard["terms"].values).fill_null(-1).to_numpy()
        long = 75 + 25 * lengths * n_documents // n_terms
        frequency = 1_000_000_000 * times // (1000 * times + 12 * long[places])
        for i, (codes, weights) in enumerate(self.asked):
            own = at[codes]
            held = own >= 0
            n = counts[own[held]]
            if not len(n):
                continue
            rows = np.repeat(np.arange(len(n)), n)
            postings = np.arange(n.sum()) + np.repeat(ends[own[held]] - np.cumsum(n), n)
            scores, ids = self.best[i]
            least = int(scores[-1]) if len(scores) == self.k else 1
            impacts = np.repeat(weights[held], n) * frequency[postings]
            place, score = best_documents(rows, places[postings], impacts, len(doc_ids), self.k, least)
            scores, ids = np.concatenate((scores, score)), np.concatenate((ids, doc_ids[place]))
            order = np.lexsort((ids, -scores))[: self.k]
            self.best[i] = scores[order], ids[order]

    def found(self):
        import numpy as np
        import pyarrow as pa

        n = [len(scores) for scores, _ in self.best]
        cells = [[q[0] for q, m in zip(self.queries, n) for _ in range(m)], [q[1] for q, m in zip(self.queries, n) for _ in range(m)]]
        cells += [np.concatenate([ids for _, ids in self.best]), np.concatenate([scores for scores, _ in self.best])]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in cells], ["item_id", "query", "doc_id", "score"])


def search(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest scores above 0 for each query.

    ``index`` is a table that ``write_index`` wrote; ``queries`` has ``item_id`` and ``text``. Ties go
    to the smaller ``doc_id``. A query without terms that any document has gives no rows. Repeated
    queries are answered once; other texts under one id each have their own ranking. Queries without
    ``item_id`` are left out. An empty index or no queries give no rows.
    """
    spark = index.sparkSession
    sizes = index.select(F.explode("lengths").alias("n")).where("n > 0").agg(F.count("*"), F.sum("n")).first()
    n_documents, n_terms = sizes[0], sizes[1] or 0
    blocks = stored(_query_blocks(index, queries, n_documents))
    def run(batches: Iterator) -> Iterator:
        held: dict[int, _Block] = {}
        for batch in batches:
            for i in range(len(batch)):
                block = batch["block"][i].as_py()
                if block not in held:
                    if len(held) >= HELD:
                        yield from (b.found() for b in held.values())
                        held.clear()
                    held[block] = _Block(batch["queries"][i].as_py(), k)
                held[block].search({c: batch[c][i] for c in batch.schema.names}, n_documents, n_terms)
        yield from (b.found() for b in held.values())

    found = every_pair(index, blocks, "doc_ids").mapInArrow(run, "item_id long, query long, doc_id long, score long")
    with rows_one_by_one(spark):
        found = stored(found)
    rank = F.row_number().over(Window.partitionBy("item_id", "query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark item."""
    folder = shared_folder(spark)
    write_index(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder)
    return search(spark.read.parquet(folder), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
