"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed letter n-grams, weighted by TF-IDF and scaled to
length one. Each language is described by a few centroids, found by clustering
its sample, so that different kinds of text in one language need not average
out. The cosine to the nearest centroid decides; a text that is farther from all
centroids than known texts of its size are is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsroll.llm.arrow import add_columns
from obsroll.llm.saved import saved

DIMENSIONS = 4096
UNDETERMINED = "und"
CENTROIDS = 4
# Labelled texts that the model is fitted on, for all languages together, but at least one for each.
SAMPLE_ROWS = 3000
# Texts whose n-grams are in memory at a time.
BLOCK_ROWS = 200
# A text is rejected below this share of the cosine that all but the lowest hundredth of known texts of its size reach.
REJECT_SHARE = 0.7
REJECT_QUANTILE = 0.01
# Known texts are cut to these numbers of letters, to learn how near short ones are.
CUTS = [8 << i for i in range(9)]
# Cut texts of about one size that are compared with each other.
GROUP_ROWS = 200
_LETTERS = np.array([b if chr(b).islower() and b < 128 or b >= 128 else 32 for b in range(256)], np.uint32)


def counts(text: str | None) -> np.ndarray | None:
    """Occurrences of each hashed letter 2-gram and 3-gram, or None without any letter."""
    if not text or not any(map(str.isalpha, text)):
        return None
    letters = _LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    letters = letters[np.append(True, (letters[1:] != 32) | (letters[:-1] != 32))]
    two = letters[:-1] * 31337 + letters[1:]
    three = two[:-1] * 31337 + letters[2:]
    grams = np.concatenate([two, three]) * np.uint32(2654435761) >> np.uint32(20)
    return np.bincount(grams, minlength=DIMENSIONS)


@dataclass
class Model:
    """Centroids (one per row, of length one) with the language of each."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    # The least cosine of a known text, by the logarithm of its number of different n-grams.
    sizes: np.ndarray
    least: np.ndarray

    def vectors(self, found: np.ndarray) -> np.ndarray:
        weighted = np.log1p(found, dtype=np.float32) * self.idf
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)

    def least_cosines(self, found: np.ndarray) -> np.ndarray:
        return np.interp(_size(found), self.sizes, self.least)


def _size(found: np.ndarray) -> np.ndarray:
    return np.log((found > 0).sum(1))


def _learn_least(model: Model, texts: list[str]) -> None:
    """Set from which cosine ``model`` accepts a text of each size, by the beginnings of known ``texts``."""
    sizes, cosines = [], []
    for text in texts:
        parts = [counts(text[:n]) for n in CUTS if n < 2 * len(text)]
        if parts := [p for p in parts if p is not None]:
            found = np.array(parts)
            sizes.append(_size(found))
            cosines.append((model.vectors(found) @ model.centroids.T).max(1))
    if not sizes:
        return
    size, cosine = np.concatenate(sizes), np.concatenate(cosines)
    groups = np.array_split(np.argsort(size, kind="stable"), max(1, len(size) // GROUP_ROWS))
    model.sizes = np.array([0.0] + [np.median(size[g]) for g in groups])
    model.least = np.array([0.0] + [REJECT_SHARE * np.quantile(cosine[g], REJECT_QUANTILE) for g in groups])


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``vectors`` by cosine, started from vectors far apart."""
    chosen = [vectors.mean(0)]
    for _ in range(min(k, len(vectors)) - 1):
        chosen.append(vectors[np.argmin((vectors @ np.array(chosen).T).max(1))])
    centroids = np.array(chosen)
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        centroids = np.array([vectors[nearest == i].mean(0) for i in np.unique(nearest)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids


def fit(labelled: DataFrame, lang: str = "lang", text: str = "text", sample_rows: int = SAMPLE_ROWS) -> Model:
    """A model of the languages in ``labelled``, fitted on about ``sample_rows`` texts.

    Every language gets an equal part of the sample. Texts are chosen by their
    hash, so the same table gives the same model; copies count as one text. Rows
    without a language or without letters teach nothing.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    rows = rows.withColumn("key", F.xxhash64("text", F.lit(7)))
    # As a small table, so that joining it moves no text.
    sizes = saved(rows.groupBy("lang").agg(F.countDistinct("key").alias("count"), F.min("key").alias("smallest")), "languages")
    part = max(1, sample_rows / max(1, sizes.count()))
    draw = F.col("key").bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    drawn = rows.join(sizes, "lang").where((draw * F.col("count") < part) | (F.col("key") == F.col("smallest"))).dropDuplicates(["lang", "key"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    sample = drawn.withColumn("place", place).where(F.col("place") <= 2 * part).select("lang", "text")

    def start():
        def make(columns: list[pa.Array]) -> list[list]:
            found = [counts(t) for t in columns[0].to_pylist()]
            return [[None if f is None else np.minimum(f, 65535).astype(np.uint16).tobytes() for f in found]]

        return make

    table = add_columns(sample, ["text"], "grams binary", start).where("grams IS NOT NULL")
    table = table.select("lang", "grams", F.substring("text", 1, CUTS[-1]).alias("begins")).toPandas()
    table = table.sort_values(["lang", "grams", "begins"])
    nothing = np.zeros((0, DIMENSIONS), np.float32)
    if table.empty:
        return Model([], nothing, np.ones(DIMENSIONS, np.float32), np.zeros(1), np.zeros(1))
    found = np.frombuffer(b"".join(table["grams"]), np.uint16).reshape(-1, DIMENSIONS)
    idf = np.log((1 + len(found)) / (1 + (found > 0).sum(0))).astype(np.float32) + 1
    model = Model([], nothing, idf, np.zeros(1), np.zeros(1))
    vectors = model.vectors(found)
    of = table["lang"].to_numpy()
    groups = {name: _cluster(vectors[of == name], CENTROIDS) for name in sorted(set(of))}
    model.languages = [name for name, group in groups.items() for _ in group]
    model.centroids = np.concatenate(list(groups.values())).astype(np.float32)
    _learn_least(model, table["begins"].tolist())
    return model


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_rejected``.

    ``lang_score`` is the cosine to the nearest centroid. A null text, or one
    without a letter, is ``und`` with score 0, and rejected. A text farther from
    all centroids than known texts with as many different n-grams keeps its
    nearest language and is marked as rejected. Same-named columns of ``docs``
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        fitted = shared.value

        def judge(texts: list[str | None]) -> tuple[list[str], list[float], list[bool]]:
            found = [counts(t) for t in texts]
            known = [i for i, f in enumerate(found) if f is not None] if fitted.languages else []
            names, scores, rejected = [UNDETERMINED] * len(found), [0.0] * len(found), [True] * len(found)
            if known:
                grams = np.array([found[i] for i in known])
                cosines = fitted.vectors(grams) @ fitted.centroids.T
                best = np.argmax(cosines, axis=1)
                for i, b, row, least in zip(known, best.tolist(), cosines, fitted.least_cosines(grams).tolist(), strict=True):
                    names[i], scores[i] = fitted.languages[b], float(min(1.0, max(0.0, row[b])))
                    rejected[i] = scores[i] < least
            return names, scores, rejected

        def make(columns: list[pa.Array]) -> list[list]:
            blocks = [judge(columns[0][i : i + BLOCK_ROWS].to_pylist()) for i in range(0, len(columns[0]), BLOCK_ROWS)]
            return [[x for block in blocks for x in block[i]] for i in range(3)]

        return make

    return add_columns(docs, [text], "lang_pred string, lang_score double, lang_rejected boolean", start)


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a row, from 0 to ``folds`` - 1, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
