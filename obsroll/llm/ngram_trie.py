"""A compact n-gram trie: sorted levels in Elias-Fano form, with quantised probabilities."""

from __future__ import annotations

import mmap

import numpy as np

# Members with equal high bits that a search steps through before it halves the rest.
SHORT_STEPS = 3
_HALVES = [np.uint64(w) for w in (32, 16, 8, 4, 2, 1)]


def _mapped(values: np.ndarray) -> np.ndarray:
    """``values`` in an anonymous memory map, outside Python's heap."""
    if not values.nbytes:
        return values
    area = np.frombuffer(mmap.mmap(-1, values.nbytes), values.dtype)
    area[:] = values
    return area


class EliasFano:
    """A sorted sequence of distinct unsigned integers below ``universe``.

    Each value's low bits are kept as they are; the high bits are kept as one
    bit string in which the i-th one stands after as many zeros as the i-th
    value's high part says.
    """

    def __init__(self, values: np.ndarray, universe: int):
        n = max(1, len(values))
        self.size = len(values)
        self.low_bits = np.uint64(min(63, max(0, (universe // n).bit_length() - 1)))
        kind = next(t for t, b in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32), (np.uint64, 64)) if self.low_bits <= b)
        self.low_mask = (np.uint64(1) << self.low_bits) - np.uint64(1)
        self.low = _mapped((values & self.low_mask).astype(kind))
        high = (values >> self.low_bits).astype(np.int64)
        self.last_high = int(high[-1]) if len(high) else 0
        bits = np.zeros((len(values) + self.last_high + 3 + 63) // 64 * 64, np.uint8)
        bits[high + np.arange(len(high))] = 1
        zeros = (~np.packbits(bits, bitorder="little").view("<u8")).astype(np.uint64)
        self.zeros = _mapped(zeros)
        self.zeros_before = _mapped(np.concatenate([[0], np.cumsum(np.bitwise_count(zeros), dtype=np.int64)]))

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """Position of the k-th zero of the high bits, counted from 0 (past the end: the end)."""
        k = np.minimum(k, self.zeros_before[-1] - 1)
        word = np.searchsorted(self.zeros_before, k, side="right") - 1
        rest = (k - self.zeros_before[word]).astype(np.uint64)
        bits, at = self.zeros[word], np.zeros(len(k), np.uint64)
        for half in _HALVES:
            below = np.bitwise_count(bits & ((np.uint64(1) << half) - np.uint64(1))).astype(np.uint64)
            up = rest >= below
            rest = np.where(up, rest - below, rest)
            bits = np.where(up, bits >> half, bits)
            at = np.where(up, at + half, at)
        return word * 64 + at.astype(np.int64)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Index of the first member that is not below each value."""
        high = np.minimum((values >> self.low_bits).astype(np.int64), self.last_high + 1)
        low = values & self.low_mask
        found = np.where(high > 0, self._zero(np.maximum(high - 1, 0)) + 1 - high, 0)
        # Few members share their high bits as a rule: step through them.
        open_ = np.arange(len(values))
        for _ in range(SHORT_STEPS):
            at = found[open_] + high[open_]
            one = (self.zeros[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 0
            open_ = open_[one]
            open_ = open_[self.low[found[open_]] < low[open_]]
            found[open_] += 1
        # Where many do, halve the rest.
        start, end, low = found[open_], self._zero(high[open_]) - high[open_], low[open_]
        while (wide := start < end).any():
            middle = (start + end) // 2
            less = wide & (self.low[np.minimum(middle, self.size - 1)] < low)
            start = np.where(less, middle + 1, start)
            end = np.where(wide & ~less, middle, end)
        found[open_] = start
        return found


class Quantised:
    """Log probabilities as 16-bit steps between their smallest and largest."""

    def __init__(self, values: np.ndarray):
        self.least = float(values.min()) if len(values) else 0.0
        self.step = max((float(values.max()) - self.least) / 65535, 1e-12) if len(values) else 1.0
        self.codes = _mapped(np.rint((values - self.least) / self.step).astype(np.uint16))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self.least + self.step * self.codes[at]


class Trie:
    """Levels of n-grams; a node is found from its context's node and its last word.

    Level 1 holds the words' hashes. Each further level holds, for every node,
    (context's node on the level above) x (number of words) + (word), which rises
    from node to node, so that the successors of a context are neighbours.
    """

    def __init__(self, words: np.ndarray):
        self.words = len(words)
        self.levels = [EliasFano(words, 1 << 64)]
        self.log_probability: list[Quantised] = []

    def add_level(self, keys: np.ndarray) -> None:
        self.levels.append(EliasFano(keys, max(1, self.levels[-1].size * self.words)))

    def word(self, hashes: np.ndarray) -> np.ndarray:
        return self.levels[0].successor(hashes)

    def key(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        return context.astype(np.uint64) * np.uint64(self.words) + word.astype(np.uint64)

    def follow(self, level: int, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Nodes of ``level`` (from 1 for pairs) for words after contexts of the level above."""
        return self.levels[level].successor(self.key(context, word))
