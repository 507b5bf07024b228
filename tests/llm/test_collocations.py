import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from obsroll.llm import collocations as library
from obsroll.llm.collocations import collocations
from obsroll.llm.fm_index import FMIndex


@pytest.mark.parametrize("length, kinds", [(1, 1), (5, 2), (400, 5), (3000, 300)])
def test_phrases_grow_at_both_ends(length, kinds):
    text = np.random.default_rng(length).integers(0, kinds, length)
    index = FMIndex.of(text)
    one = index.single_words()
    two = index.grow_front(one)
    for phrases, size in ((one, 1), (two, 2), (index.grow_back(one), 2), (index.grow_back(two), 3), (index.grow_front(two), 3)):
        want = Counter(tuple(int(text[(i + j) % length]) for j in range(size)) for i in range(length))
        assert dict(zip(map(tuple, phrases.words.tolist()), phrases.count.tolist(), strict=True)) == want


def plain_collocations(rows, least, top):
    """All phrases counted one after the other."""
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    counts = defaultdict(lambda: [None, Counter(), Counter(), Counter()])
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                counts[lang or "und"][k].update(zip(*(words[i:] for i in range(k)), strict=False))
    found = []
    for lang, f in counts.items():
        around = Counter()
        for phrase, a in f[3].items():
            for part in (phrase[:2], phrase[1:]) if a >= least else ():
                around[part] = max(around[part], a)
        best = []
        for phrase, a in [*f[2].items(), *f[3].items()]:
            if a >= least and (len(phrase) == 3 or 100 * around[phrase] < 50 * a):
                cuts = [(phrase[:k], phrase[k:]) for k in range(1, len(phrase))]
                score, _, left, right = min((10**6 * a * a // (f[len(x)][x] * f[len(y)][y]), len(x), f[len(x)][x], f[len(y)][y]) for x, y in cuts)
                best.append((-score, -a, " ".join(phrase).encode(), left, right))
        total = f[1].total()
        found += [(lang, i + 1, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top])]
    return sorted(found)


@pytest.mark.parametrize("shard_words", [library.SHARD_WORDS, 500])
def test_equals_plain_counting(spark, monkeypatch, shard_words):
    monkeypatch.setattr(library, "SHARD_WORDS", shard_words)
    rnd = random.Random(8)
    words = ["New", "york", "CITY", "hall", "é", "É", "the", "of", "a\x00b", "\x1c", "ünd"]
    signs = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b"]
    texts = ["".join(rnd.choice(words[:4] if rnd.random() < 0.5 else words) + rnd.choice(signs) for _ in range(rnd.choice([3, 40, 300]))) for _ in range(90)]
    rows = [(t, rnd.choice(["en", "de", None])) for t in [*texts, *texts[:9], "new york " * 2000]] + [(None, "en"), ("", "fr"), (" .. ", "fr"), ("one word", "es")]
    frame = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS a", "2 AS score")
    for least, top in ((10, 2000), (3, 5)):
        assert sorted(map(tuple, collocations(frame, least, top).collect())) == plain_collocations(rows, least, top)


def test_counts_beyond_64_bits(spark):
    a, l, r = 3_000_000_000, 5_000_000_000, 7_000_000_001
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long")
    assert row.select(library._ratio(row.a, row.l, row.r)).first()[0] == 10**6 * a * a // (l * r)


def test_empty_table(docs):
    assert collocations(docs([])).count() == 0
