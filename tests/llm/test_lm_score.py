import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from obsroll.llm.lm_score import PRIOR, score_texts
from obsroll.llm.ngram_trie import EliasFano


def tokens(text):
    return [*(text or "").encode().lower().split(), b"\n"]


@pytest.mark.parametrize("block_bytes", [1 << 24, 2000])
def test_equals_a_plain_model(docs, block_bytes):
    texts = [None, "", " \t", "One", "the cat and the dog", "THE cat", "unseen words only", "é É x"] + [f"the cat number {i % 7} sat on the mat {i}" for i in range(300)]
    frame = docs(texts).selectExpr("*", "1 AS block", "2 AS k")
    held = lambda i: i % 5 == 0
    learned = [tokens(t) for i, t in enumerate(texts, 1) if not held(i)]
    one, two = Counter(w for t in learned for w in t), Counter(p for t in learned for p in zip(t, t[1:]))
    total, kinds = sum(one.values()), len(one)
    rows = score_texts(frame, F.col("doc_id") % 5 == 0, block_bytes=block_bytes).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = tokens(texts[row.doc_id - 1])
        base = [(one[w] + 1) / (total + kinds + 1) for w in words]
        full = [base[0]] + [(two[a, b] + PRIOR * p) / (one[a] + PRIOR) for a, b, p in zip(words, words[1:], base[1:])]
        assert (row.n_tokens, row.n_known, row.train_tokens, row.held_out) == (len(words), sum(one[w] > 0 for w in words), total, held(row.doc_id))
        assert row.base_score == pytest.approx(sum(map(math.log10, base)))
        assert row.score == pytest.approx(sum(map(math.log10, full)), abs=1e-3 * len(words))


def test_empty_table(docs):
    assert score_texts(docs([]), F.lit(False)).count() == 0


@pytest.mark.parametrize("universe, n", [(10**6, 5000), (10**6, 300_000), (50, 50), (7, 1), (1 << 60, 2000)])
def test_successors(universe, n):
    rng = np.random.default_rng(1)
    dense = np.arange(min(universe, 900), dtype=np.uint64)
    members = np.unique(np.concatenate([rng.integers(0, universe, n, dtype=np.uint64), dense]))
    asked = np.concatenate([members, rng.integers(0, universe, 3000, dtype=np.uint64)])
    assert (EliasFano(members, universe).successor(asked) == np.searchsorted(members, asked)).all()
