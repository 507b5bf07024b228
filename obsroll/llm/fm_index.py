"""A bidirectional FM-index over word numbers, for phrases of up to three words.

The text's places are sorted by the words that follow them; the words just
before them, in this order, are its Burrows-Wheeler transform. All occurrences
of a phrase are one interval of the sorted places, and the transform leads from
it to the interval of any phrase that is one word longer at the front. A second
transform, of the text read backwards, does the same at the end. A phrase keeps
its interval in both, so it can grow at either end.

Places are sorted by ``DEPTH`` words only: this is all that phrases of this
length need, and it takes one sort instead of one for each doubling of length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 3


@dataclass
class Phrases:
    """Phrases of one length, with the interval of each in both transforms.

    ``words`` has a row per phrase. The intervals start at ``low`` (text) and
    ``back_low`` (text read backwards); both are ``count`` long.
    """

    words: np.ndarray
    low: np.ndarray
    back_low: np.ndarray
    count: np.ndarray

    def where(self, kept: np.ndarray) -> Phrases:
        return Phrases(self.words[kept], self.low[kept], self.back_low[kept], self.count[kept])


def transform(text: np.ndarray) -> np.ndarray:
    """The word before each place of ``text``, in the order of the ``DEPTH`` words that follow the place.

    ``text`` is read as a ring. Words are numbers from 0.
    """
    base = int(text.max(initial=0)) + 1
    key = text.astype(np.int64)
    for i in range(1, DEPTH):
        if base**2 * (int(key.max(initial=0)) + 1) >= 1 << 62:
            # Too many different runs for one number: number the runs that occur.
            key = np.unique(key, return_inverse=True)[1]
        key = key * base + np.roll(text, -i)
    return np.roll(text, 1)[np.argsort(key, kind="stable")]


class FMIndex:
    """Both transforms of a text, with the number of places that begin with a smaller word."""

    def __init__(self, front: np.ndarray, back: np.ndarray):
        self.front, self.back = front, back
        self.smaller = np.append(0, np.cumsum(np.bincount(front)))

    @classmethod
    def of(cls, text: np.ndarray) -> FMIndex:
        return cls(transform(text), transform(text[::-1]))

    def single_words(self) -> Phrases:
        words = np.flatnonzero(np.diff(self.smaller))
        low = self.smaller[words]
        return Phrases(words[:, None], low, low, self.smaller[words + 1] - low)

    def _grow(self, transformed: np.ndarray, low: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every extension by one word: (phrase, word, low here, offset in the other transform, count).

        The extended phrase's interval begins where the word's places do, after as many of them as
        the transform has before the phrase's interval. In the other transform it lies inside the
        phrase's, after the extensions by smaller words.
        """
        owner = np.repeat(np.arange(len(low)), count)
        places = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + low[owner]
        word = transformed[places].astype(np.int64)
        order = np.argsort(owner * (len(self.smaller) + 1) + word, kind="stable")
        owner, word, places = owner[order], word[order], places[order]
        new = np.append(True, (owner[1:] != owner[:-1]) | (word[1:] != word[:-1])) if len(owner) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        number = np.diff(first, append=len(owner))
        begins = np.cumsum(count) - count
        return owner[first], word[first], places[first], first - begins[owner[first]], number

    def _rank(self, transformed: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How many earlier places of the transform hold the same word as each of ``places``."""
        order = np.argsort(transformed, kind="stable")
        where = np.empty(len(order), np.int64)
        where[order] = np.arange(len(order))
        return where[places] - self.smaller[transformed[places]]

    def grow_front(self, phrases: Phrases) -> Phrases:
        """All phrases with one more word before, each with its occurrences."""
        owner, word, places, offset, count = self._grow(self.front, phrases.low, phrases.count)
        low = self.smaller[word] + self._rank(self.front, places)
        return Phrases(np.column_stack([word, phrases.words[owner]]), low, phrases.back_low[owner] + offset, count)

    def grow_back(self, phrases: Phrases) -> Phrases:
        """All phrases with one more word after, each with its occurrences."""
        owner, word, places, offset, count = self._grow(self.back, phrases.back_low, phrases.count)
        back_low = self.smaller[word] + self._rank(self.back, places)
        return Phrases(np.column_stack([phrases.words[owner], word]), phrases.low[owner] + offset, back_low, count)
