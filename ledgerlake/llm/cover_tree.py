"""Exact top-k search by inner product with two cover trees."""

from __future__ import annotations

import numpy as np

#: Vectors at which a node is not divided further, most children of a node, and products held at a time.
LEAF, CHILDREN, PRODUCTS = 256, 16, 1 << 21


class CoverTree:
    """Nested balls over integer vectors; ``order`` lists the rows so that each node owns a run of them.

    A node's children are balls around vectors more than half its radius apart. They are taken until
    half the radius covers all vectors or there are enough; each node keeps its true covering radius.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        self.centre, self.radius, self.start, self.stop, self.children = [], [], [], [], []
        self.order = np.arange(len(vectors))
        if len(vectors):
            self._divide(0, len(vectors))
        self.norm = np.linalg.norm(self.vectors[self.centre], axis=1) if self.centre else np.zeros(0)

    def _divide(self, start: int, stop: int) -> int:
        node, own = len(self.centre), self.order[start:stop]
        far = np.linalg.norm(self.vectors[own] - self.vectors[own[0]], axis=1)
        self.centre.append(own[0])
        self.radius.append(far.max())
        self.start.append(start)
        self.stop.append(stop)
        self.children.append([])
        if len(own) <= LEAF or not far.any():
            return node
        # Take centres until all vectors are covered, each vector going to the nearest centre so far.
        nearest, owner, half = far, np.zeros(len(own), np.int64), far.max() / 2
        n = 1
        while nearest.max() > half and n < CHILDREN:
            to_new = np.linalg.norm(self.vectors[own] - self.vectors[own[nearest.argmax()]], axis=1)
            closer = to_new < nearest
            nearest, owner = np.where(closer, to_new, nearest), np.where(closer, n, owner)
            n += 1
        self.order[start:stop] = own[np.argsort(owner, kind="stable")]
        ends = start + np.cumsum(np.bincount(owner, minlength=n))
        for a, b in zip([start, *ends[:-1]], ends):
            if a < b:
                self.children[node].append(self._divide(int(a), int(b)))
        return node


def no_matches(n: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of ``n`` queries before any search."""
    return np.full((n, k), -1, np.int64), np.full((n, k), -np.inf)


def search(queries: CoverTree, data: CoverTree, query_ids: np.ndarray, data_ids: np.ndarray, best_so_far) -> None:
    """Update ids and scores, best first, of the vectors with the largest inner product for each query.

    Ties go to the smaller id, a query's own id takes no part, and missing places have id -1. A pair
    of nodes is skipped if no vector of one can reach, with any query of the other, the worst kth
    score of those queries: centres' product plus radii times norms bounds all products.
    """
    ids, scores = best_so_far
    k = ids.shape[1]
    if not len(queries.vectors) or not len(data.vectors):
        return

    def bound(q: int, nodes: list[int]) -> np.ndarray:
        radius = np.asarray(data.radius)[nodes]
        product = data.vectors[np.asarray(data.centre)[nodes]] @ queries.vectors[queries.centre[q]]
        return product + queries.radius[q] * (data.norm[nodes] + radius) + radius * queries.norm[q]

    def compare(rows: np.ndarray, own: np.ndarray) -> None:
        new = queries.vectors[rows] @ data.vectors[own].T
        new[query_ids[rows][:, None] == data_ids[own]] = -np.inf
        all_scores = np.concatenate((scores[rows], new), axis=1)
        all_ids = np.concatenate((ids[rows], np.broadcast_to(data_ids[own], new.shape)), axis=1)
        all_ids[all_scores == -np.inf] = -1
        order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        scores[rows], ids[rows] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)

    def visit(q: int, d: int, best: float) -> None:
        rows = queries.order[queries.start[q] : queries.stop[q]]
        if best < scores[rows, -1].min():
            return
        if not data.children[d] and not queries.children[q]:
            own = data.order[data.start[d] : data.stop[d]]
            # Equal vectors are never divided, so their number has no bound here.
            for some in (rows[i : i + LEAF] for i in range(0, len(rows), LEAF)):
                for part in (own[i : i + PRODUCTS // LEAF] for i in range(0, len(own), PRODUCTS // LEAF)):
                    compare(some, part)
        elif queries.children[q] and (not data.children[d] or queries.radius[q] > data.radius[d]):
            for child in queries.children[q]:
                visit(child, d, bound(child, [d])[0])
        else:
            reach = bound(q, data.children[d])
            for i in np.argsort(-reach):
                visit(q, data.children[d][i], reach[i])

    visit(0, 0, np.inf)
