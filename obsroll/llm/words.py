"""Hashes of words and of runs of words, computed in bulk."""

from __future__ import annotations

import numpy as np
import xxhash

# Words remembered by one Python worker; beyond it the memory starts anew.
REMEMBERED_WORDS = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)


class WordHashes(dict):
    """The 64-bit hash of each word, computed when a word is first asked for."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash for every run of ``words`` neighbouring words (none if there are fewer)."""
    n = len(hashes) - words + 1
    if n <= 0:
        return hashes[:0]
    total = np.zeros(n, np.uint64)
    for i in range(words):
        total = (total ^ hashes[i : i + n]) * _MIX
        total ^= total >> np.uint64(29)
    total *= _SPREAD
    return total ^ (total >> np.uint64(32))
