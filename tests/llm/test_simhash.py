import random

import numpy as np
import pytest
import xxhash

from obsroll.llm.components import connected_components
from obsroll.llm.simhash import fingerprint, group_near_duplicates, near_links


def groups(nodes, linked):
    """Smallest reachable node of each, by plain union."""
    top = {n: n for n in nodes}

    def find(n):
        while top[n] != n:
            n = top[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def simple_fingerprint(text, k):
    words = text.lower().split()
    runs = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
    return value - (1 << 64) if value >> 63 else value


def test_fingerprint_equals_definition():
    rng = random.Random(4)
    for n in [0, 1, 3, 4, 5, 40, 900]:
        text = " ".join(rng.choice(["a", "Bc", "the", "x"]) for _ in range(n))
        assert fingerprint(text.encode(), 4) == simple_fingerprint(text, 4)


@pytest.mark.parametrize("max_bits", [3, 4])
@pytest.mark.parametrize("bucket_rows", [512, 3])
def test_links_equal_brute_force_also_in_large_buckets(spark, max_bits, bucket_rows):
    rng = random.Random(2)
    points = {rng.getrandbits(64) for _ in range(20)}
    for base in list(points)[:3]:
        for _ in range(80):
            points.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 7))))
    values = np.array(sorted(points), np.uint64)
    signed = values.view(np.int64).tolist()
    near = [(signed[i], signed[j]) for i in range(len(values)) for j in np.flatnonzero(np.bitwise_count(values[i] ^ values) <= max_bits) if i < j]
    frame = spark.createDataFrame([(p,) for p in signed], "point bigint")
    found = connected_components(near_links(frame, max_bits, bucket_rows), "a", "b").collect()
    expected = groups(signed, near)
    assert {r.node: r.component for r in found} == {n: c for n, c in expected.items() if list(expected.values()).count(c) > 1}


def test_groups_of_documents(docs):
    text = " ".join(f"word{i}" for i in range(400))
    texts = ["unlike anything else here", text, text, text + " more", None, "", " \n", text.upper()]
    frame = docs(texts).union(docs([text], first=2)).selectExpr("*", "7 AS fingerprint", "8 AS component")
    rows = group_near_duplicates(frame, "doc_id", words=4, max_bits=4).collect()
    assert len(rows) == 9
    assert {r.doc_id: r.component_id for r in rows} == {1: 1, 2: 2, 3: 2, 4: 2, 5: 5, 6: 5, 7: 5, 8: 2}
    assert group_near_duplicates(frame.limit(0), "doc_id", words=4, max_bits=4).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(3, 3), (None, 5)]
    found = connected_components(spark.createDataFrame(links, "x int, y int"), "x", "y").collect()
    nodes = {n for a, b in links if a is not None for n in (a, b)}
    assert {r.node: r.component for r in found} == groups(nodes, [e for e in links if e[0] is not None])
