"""An FM-index over a sequence of whole numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


def suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling the sorted length."""
    rank = np.unique(sequence, return_inverse=True)[1].astype(np.int64)
    n, width = len(rank), 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - width] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        width *= 2
        if rank[order[-1]] == n - 1 or width >= n:
            return order


class FMIndex:
    """Counts and finds patterns in a sequence of symbols from 1 up.

    The last column of the sorted rotations is kept as a wavelet tree, one row
    of bits per level; every ``rate``-th position of the sequence is kept, and
    others are found by stepping back to one of those.
    """

    def __init__(self, sequence: np.ndarray, symbols: int, rate: int = 8):
        sequence = np.append(sequence, 0)
        suffixes = suffix_array(sequence)
        last = sequence[suffixes - 1]
        self.below = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=symbols + 1))])
        self.levels = []
        rest = last
        for level in reversed(range(int(symbols).bit_length())):
            ones = (rest >> level) & 1
            rank = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((level, rank, len(rest) - int(rank[-1])))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])
        self.last = last
        self.origin = self._descend(np.arange(symbols + 1), np.zeros(symbols + 1, np.int64))
        self.sampled = np.where(suffixes % rate == 0, suffixes, -1)

    def __len__(self) -> int:
        return len(self.last)

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, ones, zeros in self.levels:
            at = np.where((symbols >> level) & 1, zeros + ones[at], at - ones[at])
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before a place of the last column."""
        return self._descend(symbols, at) - self.origin[symbols]

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of sorted suffixes that begin with each pattern. Patterns are
        rows, aligned to the right."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self), np.int64)
        width = patterns.shape[1]
        active = np.arange(len(patterns))
        for back in range(1, width + 1):
            active = active[(lengths[active] >= back) & (low[active] < high[active])]
            if not len(active):
                break
            symbols = patterns[active, width - back]
            low[active] = self.below[symbols] + self.rank(symbols, low[active])
            high[active] = self.below[symbols] + self.rank(symbols, high[active])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the suffixes in these rows."""
        found = np.empty(len(rows), np.int64)
        left, steps = np.arange(len(rows)), 0
        while len(left):
            here = self.sampled[rows]
            known = here >= 0
            found[left[known]] = here[known] + steps
            left, rows = left[~known], rows[~known]
            symbols = self.last[rows]
            rows = self.below[symbols] + self.rank(symbols, rows)
            steps += 1
        return found
