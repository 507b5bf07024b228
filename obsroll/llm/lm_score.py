"""Score texts with an n-gram language model learned from the same corpus.

The model counts all n-grams of the training texts and smooths each order with
the one below (a Dirichlet prior): P(w | context) = (c(context w) + M P(w |
shorter context)) / (c(context) + M). It grows with the corpus, so no task ever
holds all of it. Documents are dealt into blocks of bounded size:

1. each block lists its distinct n-grams, with their counts in training texts;
2. the lists are dealt by hash into shards, which add up the counts of all
   blocks and answer each list with the totals, in the list's own order;
3. each block builds a trie of its n-grams with their smoothed, quantised
   probabilities, and scores its texts by searching each word among the
   successors of its context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsroll.llm.ngram_trie import Quantised, Trie
from obsroll.llm.saved import saved
from obsroll.llm.words import WordHashes, shingles

ORDER = 2
PRIOR = 20.0  # M: how many observations the shorter context counts for
BLOCK_BYTES = 16 << 20
_END = b"\n"  # no word holds white space


class Block:
    """The tokens of a block's texts, and its distinct n-grams of each order."""

    def __init__(self, texts: list[bytes | None], hashes: WordHashes, order: int):
        found = [hashes.of([*(t or b"").lower().split(), _END]) for t in texts]
        self.lengths = np.array([len(f) for f in found], np.int64)
        self.tokens = np.concatenate(found)
        self.document = np.repeat(np.arange(len(found)), self.lengths)
        starts = np.cumsum(self.lengths) - self.lengths
        self.place = np.arange(len(self.tokens)) - np.repeat(starts, self.lengths)
        self.order = order

    def ngrams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every k-gram, and the position of its last word."""
        last = np.flatnonzero(self.place >= k - 1)
        return (self.tokens if k == 1 else shingles(self.tokens, k)[last - (k - 1)]), last


def _count(blocks: DataFrame, shards: int, order: int) -> DataFrame:
    width = (1 << 64) // shards + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, learn, number = [], [], None
        for batch in batches:
            texts += batch.column("text").cast(pa.binary()).to_pylist()
            learn += batch.column("held_out").to_pylist()
            number = batch.column("block")[0].as_py() if len(batch) else number
        if not texts:
            return
        block = Block(texts, WordHashes(), order)
        counted = ~np.array(learn, bool)[block.document]
        for k in range(1, order + 1):
            hashes, last = block.ngrams(k)
            distinct, at = np.unique(hashes, return_inverse=True)
            counts = np.bincount(at, weights=counted[last], minlength=len(distinct)).astype(np.uint32)
            cuts = np.searchsorted(distinct, np.array([i * width for i in range(1, shards)], np.uint64))
            parts = list(zip(np.split(distinct, cuts), np.split(counts, cuts), strict=True))
            rows = [(i, number, k, h.tobytes(), c.tobytes()) for i, (h, c) in enumerate(parts) if len(h)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)],
                    names=["shard", "block", "k", "hashes", "counts"],
                )

    return blocks.mapInArrow(run, "shard int, block int, k int, hashes binary, counts binary")


def _add_up(lists: DataFrame, shards: int) -> DataFrame:
    """Answers to the lists: ``block``, ``k``, ``shard``, ``counts``; and, for words, the shard's ``tokens`` and ``types``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in b.to_pylist()]
        for k in sorted({r["k"] for r in rows}):
            own = [r for r in rows if r["k"] == k]
            hashes = np.concatenate([np.frombuffer(r["hashes"], np.uint64) for r in own])
            _, at = np.unique(hashes, return_inverse=True)
            totals = np.bincount(at, weights=np.concatenate([np.frombuffer(r["counts"], np.uint32) for r in own]))
            answers = np.split(totals[at].astype(np.uint32), np.cumsum([len(r["hashes"]) // 8 for r in own])[:-1])
            said = [0] * len(own)
            tokens, types = [int(totals.sum()), *said[1:]], [int((totals > 0).sum()), *said[1:]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r["block"] for r in own], pa.int32()), pa.array([k] * len(own), pa.int32()),
                    pa.array([r["shard"] for r in own], pa.int32()), pa.array([a.tobytes() for a in answers], pa.binary()),
                    pa.array(tokens, pa.int64()), pa.array(types, pa.int64()),
                ],
                names=["block", "k", "shard", "counts", "tokens", "types"],
            )

    dealt = lists.repartitionById(shards, F.col("shard"))
    return dealt.mapInArrow(run, "block int, k int, shard int, counts binary, tokens bigint, types bigint")


def build_trie(block: Block, counts: list[np.ndarray], tokens: int, types: int, prior: float) -> Trie:
    """The trie of a block's n-grams, from the corpus counts of each order's sorted hashes."""
    words, at = np.unique(block.tokens, return_inverse=True)
    trie = Trie(words)
    probability = (counts[0] + 1.0) / (tokens + types + 1.0)
    trie.log_probability.append(Quantised(np.log10(probability)))
    node, count = at, counts[0].astype(np.float64)
    for k in range(2, block.order + 1):
        hashes, last = block.ngrams(k)
        _, distinct = np.unique(hashes, return_inverse=True)  # in the order of ``counts``
        example = np.zeros(len(counts[k - 1]), np.int64)
        example[distinct] = last
        context = node[example - 1]
        keys = trie.key(context, at[example])
        order = np.argsort(keys)
        corpus = counts[k - 1].astype(np.float64)
        shorter = probability[node[example]]
        probability = ((corpus + prior * shorter) / (count[context] + prior))[order]
        trie.add_level(keys[order])
        trie.log_probability.append(Quantised(np.log10(probability)))
        # Positions without a full context keep no node; they are never a context on the next level.
        node = np.zeros(len(block.tokens), np.int64)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        node[last] = rank[distinct]
        count = corpus[order]
    return trie


def score_tokens(trie: Trie, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each token's word, and its log10 probability after as much context as the model and the text have."""
    word = trie.word(block.tokens)
    node, score = word, trie.log_probability[0][word]
    for level in range(1, block.order):
        last = np.flatnonzero(block.place >= level)
        found = trie.follow(level, node[last - 1], word[last])
        score[last] = trie.log_probability[level][found]
        node = np.zeros(len(word), np.int64)
        node[last] = found
    return word, score


def score_texts(
    docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", order: int = ORDER, prior: float = PRIOR,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """A row for each row of ``docs``, scored by a model of the rows that are not ``held_out``.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that training texts have), ``train_tokens``,
    ``base_score`` (words alone, add-one smoothing) and ``score`` (the model),
    both log10 probabilities of the text. A-Z are lower-cased; words end at ASCII
    white space. A null text counts as empty, a null ``held_out`` as false.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = size // block_bytes + 1
    number = F.pmod(F.xxhash64(doc_id, text), F.lit(parts)).cast("int")
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"), number.alias("block")
    )
    lists = _count(rows.repartitionById(parts, F.col("block")), parts, order)
    answers = saved(_add_up(lists, parts), "ngram-counts")
    tokens, types = answers.where("k = 1").agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, texts, said = [], [], [], []
        for batch in batches:
            is_text = batch.column("k").is_null()
            own = batch.filter(is_text)
            ids.append(own.column("doc_id"))
            held += own.column("held_out").to_pylist()
            texts += own.column("text").cast(pa.binary()).to_pylist()
            said += batch.filter(batch.column("k").is_valid()).select(["k", "shard", "counts"]).to_pylist()
        if not texts:
            return
        said.sort(key=lambda r: (r["k"], r["shard"]))
        counts = [np.frombuffer(b"".join(r["counts"] for r in said if r["k"] == k), np.uint32) for k in range(1, order + 1)]
        block = Block(texts, WordHashes(), order)
        trie = build_trie(block, counts, tokens, types, prior)
        word, score = score_tokens(trie, block)
        known = counts[0][word]
        base = np.log10((known + 1.0) / (tokens + types + 1.0))
        total = lambda values: np.bincount(block.document, weights=values, minlength=len(texts))
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays(ids), pa.array(held, pa.bool_()), pa.array(block.lengths),
                pa.array(total(known > 0).astype(np.int64)), pa.array(np.full(len(texts), tokens, np.int64)),
                pa.array(total(base)), pa.array(total(score)),
            ],
            names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    both = rows.unionByName(answers.select("block", "k", "shard", "counts"), allowMissingColumns=True)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return both.repartitionById(parts, F.col("block")).mapInArrow(
        run,
        f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )
