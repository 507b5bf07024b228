"""The best documents for each of a set of questions, by the words they share.

The documents are searched in shards. Each holds, for every word of the
questions, the documents with that word in order and what the word adds to their
score, under a table of range maxima: the largest of any stretch of the list is
the larger of two entries. Summed over a question's words, these maxima bound
the score of every document in an interval. The search takes the most promising
intervals first, splits each at the document with its largest single
contribution, and stops when no interval can beat the documents found. The bound
of one document alone is its score, so every result is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsroll.llm.arrow import add_columns, utf8
from obsroll.llm.saved import saved

# Questions searched for in one pass over the documents, which bounds the words that every task holds.
BLOCK_ITEMS = 2000
# Documents of one shard; at most 2 ** PLACE_BITS.
SHARD_DOCS = 1 << 12
PLACE_BITS = 20
# What separates words: every ASCII character but letters and digits.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters, digits and other than ASCII characters, A-Z in lower case."""
    return text.translate(_WORDS).split() if text else []


class Shard:
    """Documents ``0`` to ``size`` - 1 with their postings, and the range maxima over them.

    A posting is (word, document, what the word adds to the document's score).
    """

    def __init__(self, size: int, words: np.ndarray, docs: np.ndarray, gains: np.ndarray):
        self.size = size
        order = np.argsort(words.astype(np.int64) * size + docs)
        self.keys = (words.astype(np.int64) * size + docs)[order]
        # A gain and the document it is in, so that a maximum tells both.
        maxima = [(gains.astype(np.int64)[order] << PLACE_BITS) | docs[order]]
        while (step := 1 << (len(maxima) - 1)) * 2 <= max(1, min(size, len(order))):
            last = maxima[-1]
            maxima.append(np.append(np.maximum(last[:-step], last[step:]), last[-step:]))
        self.maxima = np.array(maxima)

    def _best(self, first: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The largest entry of each range of postings, 0 for an empty one."""
        length = after - first
        level = np.frexp(np.maximum(length, 1))[1] - 1
        last = np.maximum(after - (1 << level), 0)
        return np.where(length > 0, np.maximum(self.maxima[level, np.minimum(first, len(self.keys) - 1)], self.maxima[level, last]), 0)

    def split(self, words: np.ndarray, starts: np.ndarray, lows: np.ndarray, docs: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Cut intervals at a document each. Per interval: what the document scores, then for the part
        below it and the part above it the most that a document there can score, and which has the largest single gain.

        ``words`` are the words of all intervals' questions; those of interval ``i`` begin at ``starts[i]``.
        """
        owners = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(words)))
        base = words * self.size
        first, middle, after = (np.searchsorted(self.keys, base + edge[owners]) for edge in (lows, docs, highs))
        at = np.minimum(middle, len(self.keys) - 1)
        there = (middle < after) & (self.keys[at] == base + docs[owners])
        parts = []
        for best in (self._best(first, middle), self._best(middle + there, after)):
            parts += [np.add.reduceat(best >> PLACE_BITS, starts), np.maximum.reduceat(best, starts) & ((1 << PLACE_BITS) - 1)]
        return np.array([np.add.reduceat(np.where(there, self.maxima[0, at] >> PLACE_BITS, 0), starts), *parts])


def best_documents(
    shard: Shard, starts: np.ndarray, words: np.ndarray, k: int, least: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(question, document, score) of all that can be among each question's ``k`` best.

    Question ``i`` has the words from ``starts[i]`` to ``starts[i + 1]``. Documents
    that tie with the last of the best are all returned. ``least`` is a score per
    question that its best documents are known to reach.
    """
    questions = len(starts) - 1
    counts = np.diff(starts)
    least = np.ones(questions, np.int64) if least is None else np.maximum(1, least)
    found = np.zeros((3, 0), np.int64)
    # Question, first document, document after the last, bound, where to split. The first bounds need no search.
    every = np.flatnonzero(counts) if len(shard.keys) else np.zeros(0, np.int64)
    waiting = np.array([every, 0 * every, 0 * every + shard.size, 0 * every + np.iinfo(np.int64).max // 4, 0 * every + shard.size // 2])
    while True:
        waiting = waiting[:, waiting[3] >= least[waiting[0]]]
        if not waiting.shape[1]:
            return found[0], found[1], found[2]
        highest = np.zeros(questions, np.int64)
        np.maximum.at(highest, waiting[0], waiting[3])
        first = waiting[3] * 2 >= (highest + least)[waiting[0]]
        question, low, high, _, doc = waiting[:, first]
        number = counts[question]
        begin = np.cumsum(number) - number
        place = np.arange(number.sum()) + np.repeat(starts[question] - begin, number)
        score, below, below_doc, above, above_doc = shard.split(words[place], begin, low, doc, high)
        waiting = np.concatenate([waiting[:, ~first], [question, low, doc, below, below_doc], [question, doc + 1, high, above, above_doc]], axis=1)
        found = np.concatenate([found, [question, doc, score]], axis=1)
        found = found[:, found[2] >= least[found[0]]]
        found = found[:, np.lexsort((-found[2], found[0]))]
        last = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0]) == k - 1
        least[found[0, last]] = found[2, last]


def _postings(docs: DataFrame, text: str, known: dict[bytes, int]) -> DataFrame:
    """Per document its id, length in words, and the ``known`` words in it with their numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def start():
        number = shared.value.get

        def make(columns: list[pa.Array]) -> list[list]:
            sizes, words, times = [], [], []
            for text in utf8(columns[0]):
                found = terms(text)
                inside = Counter(map(number, found))
                inside.pop(None, None)
                sizes.append(len(found))
                words.append(list(inside))
                times.append(list(inside.values()))
            return [sizes, words, times]

        return make

    return add_columns(docs, [text], "size long, words array<int>, times array<int>", start, drop=text)


def search(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents per item: ``item_id, rank, doc_id, score``.

    Items are the questions; all documents are searched for each. A document
    scores by the item's different words in it: rare words count more, and so
    do repeated ones, less and less, and words of short documents. Equal scores
    go by ascending id. Items without a word found anywhere have no row; rows
    that share an item id are one item. Null texts have no words. Only the named
    columns are used.
    """
    asked = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).where("text IS NOT NULL")
    asked = asked.groupBy("item_id").agg(F.concat_ws(" ", F.collect_set("text")).alias("text"))
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = asked.toLocalIterator()
    found = None
    while (block := list(islice(rows, BLOCK_ITEMS))) or found is None:
        part = _search_block(docs, [r["item_id"] for r in block], [sorted(set(terms(r["text"].encode()))) for r in block], k)
        found = found.unionByName(part) if found else part
    types = items.select(F.col(item_id).alias("item_id")).schema["item_id"].dataType
    return found.withColumn("item_id", F.col("item_id").cast(types))


def _search_block(docs: DataFrame, names: list, questions: list[list[bytes]], k: int) -> DataFrame:
    known = {word: i for i, word in enumerate(sorted({w for q in questions for w in q}))}
    postings = saved(_postings(docs, "text", known), "postings")
    n_docs, n_words = postings.where("size > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    # One row per word of the questions.
    holding = postings.select(F.explode("words").alias("word")).groupBy("word").count().collect()
    weights = np.zeros(len(known), np.int64)
    for word, df in holding:
        weights[word] = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1)))
    starts = np.cumsum([0] + [len(q) for q in questions])
    asked = np.array([known[w] for q in questions for w in q], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((weights, starts, asked))

    def best_of(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        weights, starts, asked = shared.value
        table = pa.Table.from_batches(batches).combine_chunks()
        size = table["size"].to_numpy()
        # Neighbours of like length have like scores, so that the bounds are close.
        order = np.argsort(size, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        number = np.diff(table["words"].combine_chunks().offsets.to_numpy())
        doc = np.repeat(np.arange(len(size)), number)
        words = table["words"].combine_chunks().flatten().to_numpy()
        times = table["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        length = 10 + 90 * size * n_docs // max(1, n_words)
        gains = weights[words] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
        question, best, score = best_documents(Shard(len(size), words, place[doc], gains), starts, asked, k)
        return pa.RecordBatch.from_arrays(
            [pa.array(question, pa.int32()), table["doc_id"].combine_chunks().take(pa.array(order[best])), pa.array(score)], names=["question", "doc_id", "score"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= SHARD_DOCS:
                yield best_of(held)
                held, rows = [], 0
        if rows:
            yield best_of(held)

    id_type = dict(docs.dtypes)["doc_id"]
    best = postings.mapInArrow(run, f"question int, doc_id {id_type}, score long")
    rank = F.row_number().over(Window.partitionBy("question").orderBy(F.desc("score"), "doc_id"))
    labels = docs.sparkSession.createDataFrame([(i, str(n)) for i, n in enumerate(names)], "question int, item_id string")
    return best.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(labels), "question").select("item_id", "rank", "doc_id", "score")
