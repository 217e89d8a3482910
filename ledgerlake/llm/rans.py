"""Static range asymmetric numeral system over token ids, many interleaved lanes at a time."""

from __future__ import annotations

import numpy as np

#: Frequencies sum to 2 ** PRECISION; states stay at LOW or above and shed 32-bit words.
PRECISION, LOW, MOST_LANES = 20, 1 << 31, 2048
U = np.uint64


class Frequencies:
    """A shared table: every id of the vocabulary has a frequency of at least 1."""

    def __init__(self, counts: np.ndarray):
        total = 1 << PRECISION
        if len(counts) > total // 2:
            raise ValueError("the vocabulary is too large for the table's precision")
        share = counts / max(1, counts.sum()) * (total - len(counts))
        table = 1 + np.floor(share).astype(np.int64)
        table[np.argmax(table)] += total - table.sum()
        self.of = table.astype(U)
        self.before = (np.cumsum(table) - table).astype(U)
        self.owner = np.repeat(np.arange(len(table), dtype=np.uint32), table)


def encode(ids: np.ndarray, table: Frequencies) -> bytes:
    """Final states of all lanes, then the words they shed, in the order in which decoding wants them.

    Token i belongs to lane i modulo the number of lanes, which follows from the number of tokens.
    """
    lanes = n_lanes(len(ids))
    state = np.full(lanes, LOW, U)
    shed = []
    for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes) if len(ids) else ():
        own = ids[at : at + lanes]
        x, f = state[: len(own)], table.of[own]
        full = x >= f << U(63 - PRECISION)
        shed.append(x[full].astype(np.uint32))
        x = np.where(full, x >> U(32), x)
        whole = x // f
        state[: len(own)] = (whole << U(PRECISION)) + (x - whole * f) + table.before[own]
    return state.tobytes() + b"".join(w.tobytes() for w in reversed(shed))


def decode(data: bytes, n: int, table: Frequencies) -> np.ndarray:
    """The ``n`` ids of one encoded block."""
    lanes = n_lanes(n)
    state = np.frombuffer(data, U, lanes).copy()
    words = np.frombuffer(data, np.uint32, offset=8 * lanes)
    ids, read, low = np.empty(n, np.uint32), 0, U((1 << PRECISION) - 1)
    for at in range(0, n, lanes):
        x = state[: min(lanes, n - at)]
        slot = x & low
        own = table.owner[slot]
        ids[at : at + lanes] = own
        x = table.of[own] * (x >> U(PRECISION)) + slot - table.before[own]
        short = np.flatnonzero(x < LOW)
        x[short] = x[short] << U(32) | words[read : read + len(short)]
        read += len(short)
        state[: len(x)] = x
    return ids


def n_lanes(n: int) -> int:
    return max(1, min(MOST_LANES, n // 256))
