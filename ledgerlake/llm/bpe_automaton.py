"""A deterministic automaton over tokens that accepts exactly the right tokenizations of words.

It starts as one state that any byte may follow. Every merge of ``u`` and ``v`` into ``w`` is then
worked in as a gadget, in order of priority: ``w`` becomes an arc wherever ``u`` may be followed by
``v`` and leads where ``v`` led, and ``u`` leads from now on to a copy of its state without the arc
``v``. So there is at most one state more than merges. Arcs are not copied with a state: they follow
from the merges before and after it, and an arc, once asked for, is kept in the transition table.

All right tokenizations of a word's beginnings form one path each, so a word is encoded by one run
over its bytes: at each end, a single token continues the path of a shorter beginning.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from functools import cache

#: Bytes that byte-level vocabularies write as themselves; the others are written from U+0100 on, in order.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: Transitions that a worker keeps.
REMEMBERED = 1_000_000


@cache
def byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    others = [b for b in range(256) if b not in set(PRINTABLE)]
    return {chr(b): b for b in PRINTABLE} | {chr(0x100 + i): b for i, b in enumerate(others)}


def spelt(vocabulary: dict[str, int]) -> dict[int, bytes]:
    """The bytes of every id."""
    table = byte_of()
    return {i: bytes([table[c] for c in token]) for token, i in vocabulary.items()}


class TokenAutomaton:
    """Encodes words with a byte-level vocabulary and its merges."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[Sequence[str]]):
        # Of each token: the merge that made it (0 for bytes), its left part, and the state it leads to.
        self.made, self.left, self.leads_to = {}, {}, {}
        # States are numbered by the merge that made them. Of each: the token that leads there. Of each token: all
        # states it has led to since it lost an arc, and the state before. Of each lost arc: the merge that took it.
        self.token, self.copies, self.origin, self.lost = {}, {}, {}, {}
        self.arcs: dict[int, bool] = {}
        for token, i in vocabulary.items():
            if len(token) == 1:
                self.made[i], self.left[i], self.leads_to[i] = 0, i, 0
        for number, (u, v) in enumerate(merges, start=1):
            self._merge(number, vocabulary[u], vocabulary[v], vocabulary[u + v])
        self._find_tokens({label: i for i, label in spelt(vocabulary).items() if i in self.leads_to})

    def _find_tokens(self, known: dict[bytes, int]) -> None:
        """Tables that name, after each byte of a word, all tokens that end there, the longest first."""
        self.next: dict[int, int] = {}
        own: list[tuple] = [()]
        for label, i in known.items():
            at = 0
            for byte in label:
                key = at << 8 | byte
                at = self.next.get(key, 0)
                if not at:
                    at = self.next[key] = len(own)
                    own.append(())
            own[at] = ((len(label), i),)
        # By length: the longest other end of a place's bytes that begins a token is known when the place's turn comes.
        self.shorter, self.ending = [0] * len(own), own
        self.moves: dict[int, int] = {}
        below: dict[int, list[int]] = {}
        for key in self.next:
            below.setdefault(key >> 8, []).append(key)
        level = [0]
        while level:
            keys = [key for at in level for key in below.get(at, ())]
            for key in keys:
                place, up = self.next[key], key >> 8
                self.shorter[place] = self._move(self.shorter[up], key & 255) if up else 0
                own[place] += own[self.shorter[place]]
            level = [self.next[key] for key in keys]

    def _move(self, place: int, byte: int) -> int:
        """The place after one more byte."""
        while place and place << 8 | byte not in self.next:
            place = self.shorter[place]
        return self.next.get(place << 8 | byte, 0)

    def _merge(self, number: int, u: int, v: int, w: int) -> None:
        after = self.leads_to.get(u)
        if after is None or v not in self.leads_to or w in self.made or not self.has_arc(after, v):
            return  # an earlier merge takes one of the two apart, so they never meet
        self.made[w], self.left[w], self.leads_to[w] = number, u, self.leads_to[v]
        self.origin.setdefault(u, after)
        self.copies.setdefault(u, []).append(number)
        self.token[number] = u
        self.lost[u << 32 | v] = number
        self.leads_to[u] = number

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may come next in ``state``."""
        key = state << 32 | token
        found = self.arcs.get(key)
        if found is None:
            at, what, found = state, token, True
            while found and at:
                made, before = self.made[what], self.token[at]
                if made >= at:
                    what = self.left[what]  # a later token has an arc wherever its left part has one
                elif self.lost.get(before << 32 | what, at + 1) <= at:
                    found = False
                else:
                    older = self.copies[before]
                    n = bisect_right(older, made)
                    at = older[n - 1] if n else self.origin[before]
            if len(self.arcs) > REMEMBERED:
                self.arcs.clear()
            self.arcs[key] = found
        return found

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word, as merging its parts in order of priority gives them.

        Neighbours share the run over the bytes with which both begin, so sorted words are the fastest.
        """
        moves, ending, arcs, leads_to = self.moves, self.ending, self.arcs, self.leads_to
        if len(moves) > REMEMBERED:
            moves.clear()
        out, before = [], b""
        # After each byte: the place in the tables of tokens, the state, and the last token with its length.
        places, states, last = [0], [0], [(0, -1)]
        for word in words:
            same = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                same += 1
            del places[same + 1 :], states[same + 1 :], last[same + 1 :]
            place, before = places[-1], word
            for end in range(same + 1, len(word) + 1):
                key = place << 8 | word[end - 1]
                place = moves.get(key, -1)
                if place < 0:
                    place = moves[key] = self._move(key >> 8, key & 255)
                for found in ending[place]:
                    n, token = found
                    state = states[end - n]
                    fits = arcs.get(state << 32 | token)
                    if fits or fits is None and self.has_arc(state, token):
                        break
                places.append(place)
                states.append(leads_to[token])
                last.append(found)
            ids, end = [], len(word)
            while end:
                n, token = last[end]
                ids.append(token)
                end -= n
            out.append(ids[::-1])
        return out
