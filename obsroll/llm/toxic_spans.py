"""Toxic words in texts, by a linear-chain conditional random field.

Each word is toxic or not. What speaks for it are the word itself and its
beginnings and ends, so that other forms of a known word are recognised, and
whether the words around it are toxic. The labels are on whole documents: the
words to learn from are those that toxic documents use in different places and
others hardly do. The forward-backward algorithm gives each word's probability,
and a document is as toxic as its most toxic word.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsroll.llm.arrow import add_columns

# Labelled documents of each kind that the model is fitted on, and the longest texts it learns from.
SAMPLE_ROWS = 2000
SAMPLE_CHARS = 20_000
# Hashed features of words.
FEATURES = 1 << 18
# Words that are tagged together; the next ones start anew.
STRETCH = 64
ROUNDS = 40
PENALTY = 1e-5
# A word is a label of toxicity if chance would put it into toxic documents that often less than once in e ** EVIDENCE
# cases, and at most one of so many of its places is in another document.
EVIDENCE = 16
PLACES_PER_STRAY = 20
# From this probability on a word counts as an offending span.
SPAN_PROBABILITY = 0.5
# Words that one task remembers the features of.
REMEMBERED_WORDS = 300_000
_WORD = re.compile(r"[^\W\d_]+")


def features(word: str) -> list[int]:
    """The hashed features of a word: itself, its beginnings and its last letters."""
    word = word.lower()
    parts = [f"={word}"] + [f"^{word[:n]}" for n in (3, 4, 5, 6) if len(word) > n] + [f"${word[-4:]}"]
    return [xxhash.xxh32_intdigest(p) % FEATURES for p in parts]


@dataclass
class Model:
    """Weights of the features for the state "toxic", and of each state following each other."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))
    bias: float = -30.0
    follows: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def leaning(self, word: str) -> float:
        return self.bias + float(self.weights[features(word)].sum())


def forward_backward(leaning: np.ndarray, follows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per stretch (a row of ``leaning``) each word's probability of being toxic, and over
    all of them the expected number of times that each state follows each other.
    """
    rows, width = leaning.shape
    # The place in the stretch comes first, so that each step works on neighbouring numbers.
    gain = np.exp(leaning.T.clip(-30, 30))
    inside = np.arange(width)[:, None] < lengths
    (cc, ct), (tc, tt) = np.exp(follows)
    # The share of each state so far: clean and toxic.
    clean, toxic = np.empty((width, rows)), np.empty((width, rows))
    clean[0], toxic[0] = 1 / (1 + gain[0]), gain[0] / (1 + gain[0])
    for t in range(1, width):
        c, x = clean[t - 1] * cc + toxic[t - 1] * tc, (clean[t - 1] * ct + toxic[t - 1] * tt) * gain[t]
        clean[t], toxic[t] = c / (c + x), x / (c + x)
    # What follows, seen from each state; nothing follows the last word.
    from_clean, from_toxic = np.ones(rows), np.ones(rows)
    chance, pairs = np.zeros((width, rows)), np.zeros((2, 2))
    for t in range(width - 1, -1, -1):
        both = toxic[t] * from_toxic
        chance[t] = np.where(inside[t], both / (both + clean[t] * from_clean), 0)
        if t:
            ahead = gain[t] * from_toxic
            weight = np.array([[clean[t - 1] * cc * from_clean, clean[t - 1] * ct * ahead], [toxic[t - 1] * tc * from_clean, toxic[t - 1] * tt * ahead]])
            pairs += (weight / weight.sum((0, 1)) * inside[t]).sum(2)
            c, x = cc * from_clean + ct * ahead, tc * from_clean + tt * ahead
            from_clean, from_toxic = np.where(inside[t], c / (c + x), 1), np.where(inside[t], x / (c + x), 1)
    return chance.T, pairs


def _stretches(leanings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word values in rows of ``STRETCH``, the last one filled up, and the length of each row."""
    rows = -(-len(leanings) // STRETCH)
    padded = np.zeros(rows * STRETCH)
    padded[: len(leanings)] = leanings
    return padded.reshape(rows, STRETCH), np.minimum(STRETCH, len(leanings) - STRETCH * np.arange(rows))


def _toxic_words(texts: list[list[str]], toxic: list[bool]) -> set[str]:
    """The words that mark toxic documents. Copies repeat the words around a word too, and so count once."""
    places = {True: set(), False: set()}
    for words, label in zip(texts, toxic, strict=True):
        places[label].update(zip(words, ["", *words], [*words[1:], ""]))
    counts = {label: Counter(word for word, _, _ in found) for label, found in places.items()}
    chance = len(places[True]) / max(1, len(places[True]) + len(places[False]))
    surprise = -np.log(max(chance, 1e-9))
    return {w for w, n in counts[True].items() if n * surprise >= EVIDENCE and n >= PLACES_PER_STRAY * counts[False][w]}


def train(texts: list[str], toxic: list[bool]) -> Model:
    """A model of labelled texts: the most probable one for the words' labels, by gradient ascent."""
    words = [[w.lower() for w in _WORD.findall(t)] for t in texts]
    marks = _toxic_words(words, toxic)
    model = Model()
    if not marks:
        return model
    # Learn from the stretches with a toxic word, and from as many others.
    runs = [(w[i : i + STRETCH], t) for w, t in zip(words, toxic, strict=True) for i in range(0, len(w), STRETCH)]
    marked = [run for run, label in runs if label and not marks.isdisjoint(run)]
    plain = [run for run, label in runs if not label]
    runs = marked + plain[:: max(1, len(plain) // len(marked))]
    lengths = np.array([len(r) for r in runs])
    places = [(i, j, w) for i, run in enumerate(runs) for j, w in enumerate(run)]
    kinds = {w: k for k, w in enumerate(sorted({w for _, _, w in places}))}
    kind = np.full((len(runs), STRETCH), len(kinds))
    row, column = np.array([p[0] for p in places]), np.array([p[1] for p in places])
    kind[row, column] = [kinds[w] for _, _, w in places]
    truth = np.append(np.array([w in marks for w in kinds], float), 0)[kind]
    known = truth.astype(int)
    after = np.arange(1, STRETCH) < lengths[:, None]
    seen = np.array([[(after & (known[:, :-1] == a) & (known[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    own = [features(w) for w in kinds]
    owner, feature = np.repeat(np.arange(len(own)), [len(f) for f in own]), np.concatenate(own)

    model.bias = -4.0
    speed = {"weights": np.full(FEATURES, 1e-8), "bias": 1e-8, "follows": np.full((2, 2), 1e-8)}
    for _ in range(ROUNDS):
        leaning = np.append(model.bias + np.bincount(owner, model.weights[feature], len(kinds)), 0)[kind]
        chance, pairs = forward_backward(leaning, model.follows, lengths)
        missing = np.bincount(kind.ravel(), (truth - chance).ravel(), len(kinds) + 1)[:-1]
        slopes = {
            "weights": np.bincount(feature, missing[owner], FEATURES) - PENALTY * len(places) * model.weights,
            "bias": missing.sum(),
            "follows": seen - pairs - PENALTY * len(places) * model.follows,
        }
        for name, slope in slopes.items():
            speed[name] = speed[name] + slope**2
            setattr(model, name, getattr(model, name) + slope / np.sqrt(speed[name]))
    return model


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> Model:
    """A model of what makes documents toxic, fitted on about ``sample_rows`` labelled ones of each kind.

    ``labels`` has ``toxic`` (0 or 1) by ``doc_id``. Documents are chosen by their
    id's hash; rows without a label or text and texts of more than
    ``SAMPLE_CHARS`` characters teach nothing.
    """
    known = labels.select(F.col(doc_id).alias("id"), (F.col(toxic) == 1).alias("toxic")).dropna().distinct()
    sizes = dict(map(tuple, known.groupBy("toxic").count().collect()))
    draw = F.xxhash64("id", F.lit(11)).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    rate = F.when(F.col("toxic"), sample_rows / max(1, sizes.get(True, 0))).otherwise(sample_rows / max(1, sizes.get(False, 0)))
    # At most a few thousand rows, so that no text moves to find its label.
    drawn = F.broadcast(known.where(draw < rate).limit(4 * sample_rows))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where(F.length("text") <= SAMPLE_CHARS)
    sample = texts.join(drawn, "id").select("text", "toxic").distinct().toPandas().sort_values(["toxic", "text"])
    return train(sample["text"].tolist(), sample["toxic"].tolist())


class _Leanings(dict):
    """How much each word by itself speaks for being toxic, computed when a word is first asked for."""

    def __init__(self, model: Model):
        self.model = model

    def __missing__(self, word: str) -> float:
        value = self[word] = self.model.leaning(word)
        return value


def _spans(text: str, chance: np.ndarray) -> list[dict]:
    found = [m.span() for m in _WORD.finditer(text)]
    return [{"start": found[i][0], "end": found[i][1], "probability": float(chance[i])} for i in np.flatnonzero(chance >= SPAN_PROBABILITY)]


def tag(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans``: where the offending words
    begin and end, in characters from 0, and how probably they are toxic.

    Null texts and those without a word have toxicity 0 and no spans. Same-named
    columns of ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        leanings = _Leanings(model)

        def score(texts: list[str | None]) -> tuple[list[float], list[list[dict]]]:
            rows, lengths, sizes = [], [], []
            for t in texts:
                words = _WORD.findall(t) if t else []
                row, length = _stretches(np.fromiter(map(leanings.__getitem__, words), float, len(words)))
                rows.append(row)
                lengths.append(length)
                sizes.append(len(words))
            chance, _ = forward_backward(np.concatenate(rows), model.follows, np.concatenate(lengths))
            ends = np.cumsum([len(r) for r in rows])
            scores, spans = [], []
            for t, end, row, size in zip(texts, ends, rows, sizes, strict=True):
                own = chance[end - len(row) : end].ravel()[:size]
                scores.append(float(own.max(initial=0.0)))
                spans.append(_spans(t, own) if scores[-1] >= SPAN_PROBABILITY else [])
            return scores, spans

        def make(columns: list[pa.Array]) -> list[list]:
            if len(leanings) > REMEMBERED_WORDS:
                leanings.clear()
            scores, spans = [], []
            # A few texts at a time, which bounds the table of probabilities.
            for i in range(0, len(columns[0]), 100):
                more = score(columns[0][i : i + 100].to_pylist())
                scores += more[0]
                spans += more[1]
            return [scores, spans]

        return make

    return add_columns(docs, [text], "toxicity double, toxic_spans array<struct<start: int, end: int, probability: double>>", start)
