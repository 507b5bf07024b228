import math
import random
from collections import Counter

import numpy as np
import pytest

from obsroll.llm import ranked_search
from obsroll.llm.ranked_search import Shard, best_documents, search, terms


def test_terms():
    assert terms("Ein Haus, 2x_größer\x00ÄB-c".encode()) == [w.encode() for w in ("ein", "haus", "2x", "größer", "Äb", "c")]
    assert terms(None) == terms(b"") == terms(b" .-_") == []


def plain_search(docs, items, k):
    """Every document scored for every item, one after the other."""
    counts = [(i, Counter(terms(t.encode() if t else None))) for i, t in docs]
    sizes = [c.total() for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holding = Counter(w for _, c in counts for w in c)
    found = []
    for item, text in items:
        scores = []
        for (doc, c), size in zip(counts, sizes, strict=True):
            m = 10 + 90 * size * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(terms((text or "").encode())) if c[w])
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(found)


@pytest.mark.parametrize("shard_docs", [ranked_search.SHARD_DOCS, 7])
def test_equals_a_plain_search(spark, docs, monkeypatch, shard_docs):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", shard_docs)
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rnd.choices(words, [1 / (i + 1) for i in range(60)], k=rnd.choice([1, 5, 30, 200]))) for _ in range(150)]
    texts += [None, "", "...", *texts[:20], "W3 w3 " * 3000]
    items = [(i, " ".join(rnd.choices(words, k=rnd.randint(1, 12)))) for i in range(20)] + [(20, None), (21, "nowhere"), (22, "")]
    frame = docs(texts).selectExpr("*", "1 AS score", "2 AS rank")
    got = search(frame, spark.createDataFrame(items, "item_id long, text string"), k=4).collect()
    assert sorted((r.item_id, r.rank, r.doc_id, r.score) for r in got) == plain_search(list(enumerate(texts, 1)), items, 4)


def test_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search(docs([]), items).count() == 0
    assert search(docs(["word"]), items.limit(0)).count() == 0


def test_finds_the_best_of_every_shard_with_ties():
    rng = np.random.default_rng(3)
    for size in (1, 2, 50, 333):
        there = np.argwhere(rng.random((9, size)) < 0.3)
        gains = rng.integers(0, 6, len(there))
        asked = [np.flatnonzero(rng.random(9) < 0.5) for _ in range(12)]
        starts = np.cumsum([0] + [len(a) for a in asked])
        question, doc, score = best_documents(Shard(size, there[:, 0], there[:, 1], gains), starts, np.concatenate(asked), 3)
        for q, words in enumerate(asked):
            sums = np.bincount(there[np.isin(there[:, 0], words), 1], gains[np.isin(there[:, 0], words)], size).astype(int)
            least = max(1, np.sort(sums)[::-1][:3][-1]) if size >= 3 else 1
            assert sorted(zip(doc[question == q], score[question == q], strict=True)) == [(d, s) for d, s in enumerate(sums) if s >= least]
