"""A full-text index of a sequence of word numbers, searched backwards (an FM-index).

The Burrows-Wheeler transform of the sequence is kept in a wavelet matrix,
which tells how often a word occurs before a place.  A phrase is looked up from
its last word to its first; where it occurs is read off sampled suffix
positions.  All searches of a set of phrases run side by side in numpy.
"""

from __future__ import annotations

import numpy as np

#: Every position divisible by this is kept in the index; others are reached in fewer steps than this.
SAMPLE_EVERY = 8


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    rank, width = np.unique(sequence, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-width or None] = rank[width:] + 1
        key = rank * (len(rank) + 2) + after
        order = np.argsort(key, kind="stable")
        ranks = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
        rank[order] = ranks
        width *= 2
        if ranks[-1] == len(rank) - 1 or width >= len(rank):
            return order


class WaveletMatrix:
    """Counts of each symbol before any place of a sequence."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for shift in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            bits = (symbols >> shift) & 1
            ones = np.concatenate([[0], np.cumsum(bits)]).astype(np.int32)
            self.levels.append((shift, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the place beside it."""
        first = np.zeros_like(place)
        for shift, ones, zeros in self.levels:
            one = (symbol >> shift) & 1 == 1
            first = np.where(one, zeros + ones[first], first - ones[first])
            place = np.where(one, zeros + ones[place], place - ones[place])
        return place - first


class FMIndex:
    """Index of ``sequence``, whose numbers run from 0 (parts stretches; never searched for) to ``n_symbols`` - 1."""

    def __init__(self, sequence: np.ndarray, n_symbols: int):
        order = suffix_order(sequence)
        self.transform = sequence[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=n_symbols))])
        self.matrix = WaveletMatrix(self.transform, n_symbols)
        # A step back over a 0 isn't needed when every place after one is kept.
        kept = (order % SAMPLE_EVERY == 0) | (self.transform == 0)
        self.position = np.where(kept, order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase, a row of equally many words."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.transform), np.int64)
        for word in phrases.T[::-1]:
            low = self.before[word] + self.matrix.rank(word, low)
            high = np.maximum(low, self.before[word] + self.matrix.rank(word, high))
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Where in the sequence the given suffixes start."""
        found, steps, left = np.full(len(suffixes), -1), 0, np.arange(len(suffixes))
        while len(left):
            here = self.position[suffixes]
            done = here >= 0
            found[left[done]] = here[done] + steps
            left, suffixes = left[~done], suffixes[~done]
            word = self.transform[suffixes]
            suffixes, steps = self.before[word] + self.matrix.rank(word, suffixes), steps + 1
        return found
