"""Best-first search of one shard's documents for one query, by bounds from range-maximum tables."""

from __future__ import annotations

import numpy as np

#: Intervals that are divided together, and cells of the table of places (terms times documents) held at a time.
WIDE, CELLS = 256, 1 << 23


class RangeMaximum:
    """Sparse tables over many posting lists that lie one after another, for ranges inside one list."""

    def __init__(self, impacts: np.ndarray, longest: int):
        self.impacts = np.append(impacts, 0)
        rows = [np.arange(len(impacts), dtype=np.int32)]
        while 2 << (len(rows) - 1) <= longest:
            half, row = 1 << (len(rows) - 1), rows[-1].copy()
            later = row[half:]
            row[:-half] = np.where(impacts[later] > impacts[row[:-half]], later, row[:-half])
            rows.append(row)
        self.rows = np.stack(rows)

    def largest(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Where the largest impact of each range lies; an empty range gives the place of a 0 at the end."""
        n = stop - start
        level = np.frexp(np.maximum(n, 1))[1] - 1
        first = self.rows[level, np.minimum(start, self.rows.shape[1] - 1)]
        last = self.rows[level, np.maximum(stop - (1 << level), 0)]
        best = np.where(self.impacts[last] > self.impacts[first], last, first)
        return np.where(n > 0, best, len(self.impacts) - 1)


def best_documents(terms, places, impacts, n_documents: int, k: int, least: int):
    """Places and scores of documents among which are the ``k`` of the largest summed impacts, if ``least`` or more.

    ``terms`` (from 0, ascending) and ``places`` (ascending in each term) name the postings. An
    interval of documents can reach at most the sum of its lists' largest impacts. The most
    promising intervals are divided at the document with the largest impact, which is scored, until
    no interval can reach the kth score. All ties with that score are among the documents returned.
    """
    found, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if not len(terms):
        return found[0], scores[0]
    n_terms = int(terms[-1]) + 1
    step = max(1, min(n_documents, CELLS // n_terms))
    top = np.full(k, least)
    for low in range(0, n_documents, step):
        own = slice(None) if step == n_documents else (places >= low) & (places < low + step)
        row, at, impact = terms[own], places[own] - low, impacts[own]
        if not len(row):
            continue
        n = min(step, n_documents - low)
        # Of each term, how many postings lie before each document: ranges of documents as ranges of postings.
        before = np.zeros((n_terms, n + 1), np.int32)
        before[row, at + 1] = 1
        longest = int(np.bincount(row).max())
        np.cumsum(before.ravel(), out=before.ravel())
        table = RangeMaximum(impact, longest)

        def bounds(start, stop):
            most = table.largest(before[:, start], before[:, stop])
            value = table.impacts[most]
            return value.sum(axis=0), most[value.argmax(axis=0), np.arange(len(start))]

        start, stop = np.array([0]), np.array([n])
        bound, most = bounds(start, stop)
        while True:
            alive = (bound >= top[0]) & (bound > 0)
            start, stop, bound, most = start[alive], stop[alive], bound[alive], most[alive]
            if not len(start):
                break
            order = np.argpartition(-bound, WIDE) if len(bound) > WIDE else np.arange(len(bound))
            now, later = order[:WIDE], order[WIDE:]
            split = at[most[now]]
            p = before[:, split]
            score = np.where(before[:, split + 1] > p, table.impacts[np.minimum(p, len(impact))], 0).sum(axis=0)
            good = score >= top[0]
            found.append(split[good] + low)
            scores.append(score[good])
            top = np.sort(np.concatenate((top, score[good])))[-k:]
            left, right = np.concatenate((start[now], split + 1)), np.concatenate((split, stop[now]))
            full = left < right
            new_bound, new_most = bounds(left[full], right[full])
            start, stop = np.concatenate((start[later], left[full])), np.concatenate((stop[later], right[full]))
            bound, most = np.concatenate((bound[later], new_bound)), np.concatenate((most[later], new_most))
    return np.concatenate(found), np.concatenate(scores)
