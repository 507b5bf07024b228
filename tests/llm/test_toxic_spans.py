import itertools
import random

import numpy as np

from obsroll.llm.toxic_spans import Model, fit, forward_backward, tag


def test_probabilities_equal_a_sum_over_all_taggings():
    rng = np.random.default_rng(2)
    leaning, follows, lengths = rng.normal(0, 2, (6, 5)), rng.normal(0, 1, (2, 2)), np.array([5, 1, 3, 0, 2, 5])
    chance, pairs = forward_backward(leaning, follows, lengths)
    want_pairs = np.zeros((2, 2))
    for row, n, got in zip(leaning, lengths, chance, strict=True):
        total, toxic, steps = 0.0, np.zeros(5), np.zeros((2, 2))
        for states in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(row[:n] @ np.array(states, float) + sum(follows[s] for s in itertools.pairwise(states)))
            total += weight
            toxic[:n] += weight * np.array(states)
            for s in itertools.pairwise(states):
                steps[s] += weight
        want_pairs += steps / total
        assert np.allclose(got, toxic / total)
    assert np.allclose(pairs, want_pairs)


def _corpus(seed, n):
    """Made-up sentences; in every fourth somebody is called a made-up name in one of its forms."""
    rnd = random.Random(seed)
    words = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("ran", "dell", "vo", "pim", "gast", "ne", "lu")]
    rows = []
    for i in range(n):
        text = rnd.choices(words, k=rnd.randint(5, 150))
        if i % 4 == 0:
            text[rnd.randrange(len(text))] = "Blorgo" + rnd.choice(["", "s", "ne", "tto", "nix"])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return rows


def test_finds_toxic_texts_and_words(spark):
    schema = "doc_id long, text string, toxic int"
    known, new = spark.createDataFrame(_corpus(1, 600), schema), _corpus(2, 200)
    model = fit(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    odd = [(1000, None, 0), (1001, "", 0), (1002, "123 ...", 0), (1003, "karan lodell " * 20_000, 0), (1004, "karan " * 5000 + "blorgonauts!", 1)]
    frame = spark.createDataFrame(new + odd, schema).selectExpr("*", "'x' AS toxicity", "1 AS start")
    for row in tag(frame, model).collect():
        assert (row.toxicity >= 0.5) == (row.toxic == 1), row.doc_id
        assert [row.text[s.start : s.end].lower()[:6] for s in row.toxic_spans] == ["blorgo"] * row.toxic


def test_nothing_to_learn(spark, docs):
    frame = docs(["a text", None])
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    for rows in (labels, labels.limit(0)):
        model = fit(frame, rows)
        assert not model.weights.any()
        assert all(r.toxicity < 0.01 and r.toxic_spans == [] for r in tag(frame, model).collect())
    assert tag(docs([]), Model()).count() == 0
