"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import stored


def local_roots(n: int, a, b):
    """Smallest index in the component of each of 0 .. n-1, for links ``a[i]``-``b[i]`` (NumPy arrays)."""
    import numpy as np

    root = np.arange(n)
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while (root[root] != root).any():
            root = root[root]


def _least_neighbours(links: DataFrame) -> DataFrame:
    # Written out, because a join can split a node with very many links only between shuffled tables.
    return stored(links.groupBy("a").agg(F.min("b").alias("least")))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's least neighbour or the node itself."""
    both = links.union(links.select("b", "a").toDF("a", "b"))
    return (
        both.join(_least_neighbours(both), "a")
        .where("b > a")
        .select("b", F.least("a", "least"))
        .toDF("a", "b")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of these."""
    least = _least_neighbours(links)
    moved = links.join(least, "a").where("b > least").select("b", "least").toDF("a", "b")
    return moved.union(least.toDF("a", "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``a, b``: for every linked node but the least of its component, that least node.

    ``links`` has two long columns ``a, b``. Large-star and small-star steps alternate until
    every component is a star around its least node, which takes a few rounds even for long
    chains. No step gathers a component in one task.
    """
    links = links.toDF("a", "b").where("a <> b")
    links = stored(links.select(F.greatest("a", "b"), F.least("a", "b")).toDF("a", "b").distinct())
    mark = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    before, now = None, links.select(mark).first()
    while before != now:
        links = stored(_small_star(stored(_large_star(links))))
        before, now = now, links.select(mark).first()
    return links
