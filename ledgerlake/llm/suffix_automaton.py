"""Matching statistics against a suffix automaton that grows with the text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """All substrings of the sequences added so far; symbols can be any hashable values."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, moves: dict, link: int, length: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, state: int, symbol, target: int) -> int:
        """The state for ``state`` followed by ``symbol``, parted from longer contexts if need be."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, symbol) -> int:
        if symbol in self.next[last]:
            return self._split(last, symbol, self.next[last][symbol])
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, symbol, self.next[last][symbol])
        return new

    def matches(self, sequence: Sequence) -> Iterator[int]:
        """For each position, the length of the longest match ending there with text that ended earlier.

        Earlier text is every sequence added before and this one up to the position before. The
        sequence is added on the way.
        """
        last, state, size = 0, 0, 0
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if symbol in self.next[state]:
                state, size = self.next[state][symbol], size + 1
            yield size
            last = self._extend(last, symbol)
            while state and self.length[self.link[state]] >= size:  # the state may just have been split
                state = self.link[state]
