"""A suffix automaton over a set of strings, which lists those that end at each place of a text.

Its states are the parts of the strings, those that occur at the same places
taken as one. While a text is read, the automaton knows the longest part that
ends there; all strings that end there are found along that state's links.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping


class SuffixAutomaton:
    def __init__(self, strings: Mapping[bytes, int]):
        """``strings`` maps each string to the number that stands for it; an empty one never matches."""
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]  # the state of the longest part that ends a state's parts and occurs elsewhere, too
        self.length = [0]  # of a state's longest part
        ends = {}
        for string, number in strings.items():
            state = 0
            for byte in string:
                state = self.extended(state, byte)
            ends[state] = number
        ends.pop(0, None)
        self.number = [ends.get(state, -1) for state in range(len(self.link))]
        self.nearest = [0] * len(self.link)  # along the links, the first state whose longest part is one of the strings
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.nearest[state] = state if state in ends else self.nearest[self.link[state]]

    def added(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def extended(self, last: int, byte: int) -> int:
        """The state for the longest part of ``last`` followed by ``byte``."""
        if byte in self.next[last]:
            return self.exact(last, byte)
        new, at = self.added({}, self.length[last] + 1, 0), last
        while at >= 0 and byte not in self.next[at]:
            self.next[at][byte] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self.exact(at, byte)
        return new

    def exact(self, at: int, byte: int) -> int:
        """The state after ``at`` and ``byte``, parted from longer parts that it was one with."""
        state, length = self.next[at][byte], self.length[at] + 1
        if self.length[state] == length:
            return state
        shorter = self.added(dict(self.next[state]), length, self.link[state])
        self.link[state] = shorter
        while at >= 0 and self.next[at].get(byte) == state:
            self.next[at][byte] = shorter
            at = self.link[at]
        return shorter

    def matches(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """End, length and number of every occurrence, by end, the longest first."""
        following, link, length, nearest, number = self.next, self.link, self.length, self.nearest, self.number
        state = size = 0
        for end, byte in enumerate(text, 1):
            while state and byte not in following[state]:
                state = link[state]
                size = length[state]
            if byte not in following[state]:
                continue
            state = following[state][byte]
            size += 1
            # A part shorter than the state's longest isn't the string that the state may stand for.
            at = nearest[state if size == length[state] else link[state]]
            while at:
                yield end, length[at], number[at]
                at = nearest[link[at]]
