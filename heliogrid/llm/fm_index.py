"""Two-way FM-index: suffix-rank intervals over a sequence of symbols that grow to either side.

A pattern is known by the interval of positions where it begins, among all positions in order of
what follows them, and by the interval where it ends, in order of what precedes. Taking in one more
symbol on a side narrows both intervals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEFT, RIGHT = 0, 1


@dataclass
class Intervals:
    """Patterns, each by where its interval begins on either side, and their number of occurrences."""

    starts: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray

    def __getitem__(self, chosen: np.ndarray) -> Intervals:
        return Intervals((self.starts[0][chosen], self.starts[1][chosen]), self.sizes[chosen])


def stable_order(values: np.ndarray) -> np.ndarray:
    """Positions of non-negative numbers in ascending order, equal ones by position."""
    bits = len(values).bit_length()
    if not len(values) or int(values.max()) >> (63 - bits):
        return np.argsort(values, kind="stable")
    # numbers that hold their position sort several times faster than positions do
    return np.sort((values << bits) | np.arange(len(values))) & ((1 << bits) - 1)


def ranked(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Positions of a circular sequence, ordered by the ``depth`` symbols from each one on."""
    rank, known = symbols, 1
    order = stable_order(rank)
    while known < depth:
        steps = np.diff(rank[order], prepend=rank[order[:1]]) != 0
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(steps)
        step = min(known, depth - known)
        rank = rank * (int(rank.max()) + 1) + np.roll(rank, -step)
        order = stable_order(rank)
        known += step
    return order


class TwoWayIndex:
    """Index of a sequence of numbers, which can extend patterns of up to ``depth`` symbols.

    Symbols are below ``kinds``. Each side is built when it is first used.
    """

    def __init__(self, symbols: np.ndarray, depth: int, kinds: int = 0) -> None:
        self.text, self.depth = symbols.astype(np.int64), depth
        self.counts = np.bincount(self.text, minlength=kinds)
        self.begins = np.cumsum(self.counts) - self.counts
        self.built: dict[tuple[str, int], np.ndarray] = {}

    def places(self, side: int) -> np.ndarray:
        """Positions in the order of a side: where patterns begin (to extend them to the left) or end (to the right)."""
        if ("places", side) not in self.built:
            self.built["places", side] = ranked(self.text, self.depth) if side == LEFT else (
                len(self.text) - 1 - ranked(self.text[::-1], self.depth))
        return self.built["places", side]

    def next(self, side: int) -> np.ndarray:
        """The symbol beyond each of those positions."""
        if ("next", side) not in self.built:
            self.built["next", side] = np.roll(self.text, 1 if side == LEFT else -1)[self.places(side)]
        return self.built["next", side]

    def rank(self, side: int, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the interval begins or ends that comes from taking in a symbol on a side, for a border at ``at``."""
        if ("ranks", side) not in self.built:
            self.built["ranks", side] = np.sort(self.next(side) * (len(self.text) + 1) + np.arange(len(self.text)))
        return np.searchsorted(self.built["ranks", side], symbols * (len(self.text) + 1) + at)

    def symbols(self, chosen: np.ndarray) -> Intervals:
        """Intervals of single symbols."""
        begins = self.begins[chosen]
        return Intervals((begins, begins), self.counts[chosen])

    def step(self, side: int, starts: np.ndarray, sizes: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take in a given symbol on one side; returns starts on that side and sizes, 0 where nothing fits."""
        begins = self.rank(side, symbols, starts)
        return begins, self.rank(side, symbols, starts + sizes) - begins

    def extensions(self, side: int, found: Intervals, again: tuple[int, ...] = (LEFT, RIGHT)) -> tuple[np.ndarray, np.ndarray, Intervals]:
        """All patterns with one more symbol on a side: the pattern each comes from, the symbol, the intervals.

        Intervals are only worked out on the sides where they are to be extended ``again``.
        """
        ends = np.cumsum(found.sizes)
        total = int(ends[-1]) if len(ends) else 0
        before = ends - found.sizes
        origin = np.repeat(np.arange(len(ends)), found.sizes)
        at = np.arange(total) + np.repeat(found.starts[side] - before, found.sizes)
        width = len(self.counts)
        pairs, sizes = np.unique(origin * width + self.next(side)[at], return_counts=True)
        origin, symbols = np.divmod(pairs, width)
        own = other = np.zeros(len(sizes), np.int64)
        if side in again:
            own = self.rank(side, symbols, found.starts[side][origin])
        if 1 - side in again:  # there the new interval lies behind those of smaller symbols
            other = found.starts[1 - side][origin] + np.cumsum(sizes) - sizes - before[origin]
        return origin, symbols, Intervals((own, other) if side == LEFT else (other, own), sizes)
