import random

from obsroll.llm.decontaminate import contained_items, without_contaminated


def test_equals_brute_force_containment(spark, docs):
    rng = random.Random(6)
    make = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]
    items = [make(n) for n in (5, 6, 12, 31, 32, 33, 80, 4, 1)] + [[]]
    texts = []
    for item in items * 3:
        changed = [w if rng.random() > 0.05 else "other" for w in item]
        texts.append(" ".join(make(rng.randint(0, 3000)) + changed + make(50)))
    texts += [None, "", " ".join(items[3]).upper() + "!", ", ".join(items[4])]
    runs = lambda words: {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    expected = set()
    for d, t in enumerate(texts, 1):
        own = runs((t or "").lower().replace("!", "").replace(",", "").split())
        expected |= {(d, i) for i, item in enumerate(items) if runs(item) and len(own & runs(item)) >= 0.8 * len(runs(item))}
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(0, " ".join(items[0])), (None, None)], "item_id int, text string")
    frame = docs(texts).union(docs(texts[:2])).selectExpr("*", "1 AS hash", "2 AS item_id")
    found = contained_items(frame, bench).collect()
    assert len(expected) > 10
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(expected)
    clean = without_contaminated(frame, bench)
    assert clean.columns == frame.columns
    leaked = {d for d, _ in expected}
    assert sorted(r.doc_id for r in clean.collect()) == sorted(d for d in [*range(1, len(texts) + 1), 1, 2] if d not in leaked)
    assert without_contaminated(frame, bench.limit(0)).count() == len(texts) + 2
    assert contained_items(frame.limit(0), bench).count() == 0
