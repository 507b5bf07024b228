import os
import random

import numpy as np
from tokenizers import Tokenizer

from obsroll.llm import bpe
from obsroll.llm.bpe import decode_ids, default_tokenizer, encode_texts


def test_equals_the_library_on_odd_texts(docs):
    rng = random.Random(1)
    texts = [None, "", " ", "aaaaaaaaaaa aaaaaa", "<|endoftext|> a<|endoftext|>", "  \n\n x y\x1cz ", "²½ x² ٣٤", "日本語 漢字", "😀😀 “q” — x", "\U000323b5՘\U00010940 x", "don't I'll 'S"]
    texts += ["".join(rng.choice("aab \n'ts12é😀̀") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += ["word " * 50_000] * 2
    library = Tokenizer.from_file(default_tokenizer())
    rows = encode_texts(docs(texts), decoded="back").orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.n_tokens == len(ids)
        assert row.back == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_decoding_and_clashing_columns(spark, docs):
    frame = encode_texts(docs(["one two", None]).selectExpr("*", "'old' AS n_tokens"))
    assert frame.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids", "n_tokens"]
    back = decode_ids(frame).orderBy("doc_id").collect()
    assert [r.decoded_text for r in back] == ["one two", ""]
    assert encode_texts(docs(["x"]).limit(0)).count() == 0
    assert os.path.exists(default_tokenizer())


def test_words_stay_right_when_the_memory_is_renewed(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 3)
    with open(default_tokenizer(), encoding="utf-8") as f:
        spec = f.read()
    library, coder = Tokenizer.from_str(spec), bpe.ByteBPE(spec)
    for texts in (["one two three four"], ["two five"], ["two six seven eight", None], ["five two", ""]):
        expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in coder.encode(texts)] == expected
        assert len(coder.known) + len(coder.older) <= 11
