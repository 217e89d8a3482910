"""Exact top-k search of embeddings over a cluster.

Vectors are stored in shards and queries in blocks, both of bounded size, and every block is joined
with every shard. A task indexes both in cover trees, searches one with the other, and carries each
query's best from shard to shard; these few rows are then ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import every_pair, stored

#: Queries in one block, vectors in one shard, and blocks whose results a task holds.
BLOCK, TREE, HELD = 4096, 16_384, 64


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """``id, vector`` with components ``floor(scale * x)``, without nulls, null components and non-finite ones."""
    number = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(number, lambda x: F.floor(x * scale).cast("long"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("id"), whole.alias("vector")
    )


def _shards(batches: Iterator) -> Iterator:
    """Vectors packed into rows of at most TREE each."""
    import pyarrow as pa

    for batch in (b.slice(i, TREE) for b in batches for i in range(0, len(b), TREE)):
        cells = (batch["id"], batch["vector"].flatten())
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in cells], ["ids", "vectors"])


def _tree(ids, vectors):
    """Ids and cover tree of one shard or block."""
    from ledgerlake.llm.cover_tree import CoverTree

    ids = ids.values.to_numpy()
    return ids, CoverTree(vectors.values.to_numpy().reshape(len(ids), -1))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` largest integer inner products.

    ``is_query`` is a condition on ``id``. All rows but the query's own take part; ties go to the
    smaller id. Rows with a null or unusable vector take no part. Vectors must have one length and
    products below 2 ** 53, where double-precision sums are exact. An empty table gives no rows.
    """
    vectors = stored(usable(vectors, scale))
    chosen = vectors.where(is_query)
    blocks = 1 + chosen.count() // BLOCK
    numbered = chosen.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    queries = numbered.agg(F.collect_list(F.struct("id", "vector")).alias("q"))
    queries = stored(queries.select("block", F.col("q.id").alias("query_ids"), F.flatten("q.vector").alias("queries")))
    shards = stored(vectors.mapInArrow(_shards, "ids array<long>, vectors array<long>"))

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        from ledgerlake.llm.cover_tree import no_matches, search

        held: dict[int, tuple] = {}
        last, data = None, None

        def found():
            for query_ids, _, (ids, scores) in held.values():
                q, place = np.nonzero(ids >= 0)
                cells = [query_ids[q], ids[q, place], scores[q, place].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in cells], ["query_id", "vec_id", "score"])

        for batch in batches:
            for i in range(len(batch)):
                block, ids = batch["block"][i].as_py(), batch["ids"][i]
                if last is None or not ids.values.equals(last):
                    last, data = ids.values, _tree(ids, batch["vectors"][i])
                if block not in held:
                    if len(held) == HELD:
                        yield from found()
                        held.clear()
                    query_ids, tree = _tree(batch["query_ids"][i], batch["queries"][i])
                    held[block] = (query_ids, tree, no_matches(len(query_ids), k))
                query_ids, tree, best = held[block]
                search(tree, data[1], query_ids, data[0], best)
        yield from found()

    found = every_pair(shards, queries, "ids", together=16).mapInArrow(run, "query_id long, vec_id long, score long")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    return top_k(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("id") % 100 == 0)
