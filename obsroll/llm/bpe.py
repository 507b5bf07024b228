"""Byte-level BPE encoding and decoding with a pair occurrence index.

Texts are split into words by the tokenizer's own pattern. All words that a
task has not met yet are encoded together: an index maps each mergeable pair
to every position where it occurs, ranks are applied in ascending order, and
each merge updates the lists of the pairs beside it. Words already encoded are
looked up, so the cost of merging follows the vocabulary, not the text.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from obsroll.llm.arrow import add_columns

SPLIT = regex.compile(
    r"'(?:[stmd]|re|ve|ll)| ?(?:\p{L}++|\p{N}++|[^\s\p{L}\p{N}]++)|\s+(?!\S)|\s+"
)
# Characters whose class has been the same in all recent Unicode versions. Texts
# with others are split by the tokenizer library, whose tables are decisive.
UNSETTLED = re.compile(r"[^\x00-՗‐-‧‰-⁞ぁ-ゖァ-ヺ一-龥가-힣]")
# A pair of tokens a, b is the number a * WIDTH + b.
WIDTH = 1 << 31
# Words after which a Python worker starts a new memory of encoded words. It keeps the
# one before, and takes over from it what occurs again.
REMEMBERED_WORDS = 300_000
# Texts whose words are in memory, and merged, at once.
BLOCK_TEXTS = 200


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary, by letter."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBPE:
    """Encoder and decoder for one tokenizer file (a byte-level BPE)."""

    def __init__(self, spec: str):
        settings = json.loads(spec)
        if settings["model"]["type"] != "BPE" or settings["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("the tokenizer is not a byte-level BPE")
        self.prefix_space = settings["pre_tokenizer"].get("add_prefix_space", False)
        self.library_split = Tokenizer.from_str(spec).pre_tokenizer
        letters = byte_letters()
        self.letters = letters
        vocab: dict[str, int] = settings["model"]["vocab"]
        self.first = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.first[byte] = vocab[letter]
        self.merges: dict[int, tuple[int, int]] = {}  # by pair: its rank and the merged token
        for rank, pair in enumerate(settings["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[a] * WIDTH + vocab[b]] = (rank, vocab[a + b])
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.special_pattern = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
            if self.special
            else None
        )
        self.pieces = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.pieces[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """The words that the tokenizer encodes one by one; special tokens stay whole."""
        if self.special_pattern and self.special_pattern.search(text):
            found: list[str] = []
            for part in self.special_pattern.split(text):
                found += [part] if part in self.special else self.plain_words(part)
            return found
        return self.plain_words(text)

    def plain_words(self, text: str) -> list[str]:
        if self.prefix_space and text and not text[0].isspace():
            text = " " + text
        if not UNSETTLED.search(text):
            return SPLIT.findall(text)
        return [
            bytes(self.letters[c] for c in word).decode() for word, _ in self.library_split.pre_tokenize_str(text)
        ]

    def merge(self, words: list[str]) -> list[bytes]:
        """Packed token ids of each word, all words merged together."""
        # One symbol per byte. A byte that UTF-8 never uses ends each word, as a symbol that no merge knows.
        data = np.frombuffer(b"".join([w.encode() + b"\xff" for w in words]), np.uint8)
        start = np.where(data == 255, -1, self.first[data])
        # The lists are one longer at each end, so that every symbol has neighbours.
        symbols: list[int] = [-1, *start.tolist(), -1]
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        merges = self.merges
        pairs = start[:-1] * WIDTH + start[1:]
        order = np.argsort(pairs, kind="stable")
        found, begins = np.unique(pairs[order], return_index=True)
        positions = (order + 1).tolist()
        # By pair: every position where it begins.
        places = {
            pair: positions[a:b]
            for pair, a, b in zip(found.tolist(), begins.tolist(), [*begins[1:].tolist(), len(positions)], strict=True)
            if pair in merges
        }
        active = [(merges[pair][0], pair) for pair in places]
        heapq.heapify(active)
        while active:
            _, pair = heapq.heappop(active)
            left, right = divmod(pair, WIDTH)
            made = merges[pair][1]
            at = places.pop(pair)
            if left == right:
                at.sort()  # in a run of equal symbols the leftmost pair goes first
            for i in at:
                j = after[i]
                if symbols[i] != left or symbols[j] != right:
                    continue  # an earlier merge took one of the two
                symbols[i], symbols[j] = made, -1
                after[i] = k = after[j]
                before[k] = i
                h = before[i]
                for new, where in ((symbols[h] * WIDTH + made, h), (made * WIDTH + symbols[k], i)):
                    if new in places:
                        places[new].append(where)
                    elif new in merges:
                        places[new] = [where]
                        heapq.heappush(active, (merges[new][0], new))
        merged = np.array(symbols[1:-1], np.int64)
        kept = merged >= 0
        ends = (4 * np.cumsum(kept)[data == 255]).tolist()
        packed = merged[kept].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        split = [self.words(t or "") for t in texts]
        new = []
        for word in set().union(*split).difference(known):
            if word in older:
                known[word] = older[word]
            elif word in self.special:
                known[word] = np.array([self.special[word]], "<u4").tobytes()
            else:
                new.append(word)
        if new:
            known.update(zip(new, self.merge(new), strict=True))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are not UTF-8 become U+FFFD."""
        piece = self.pieces.__getitem__
        return b"".join(map(piece, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_loaded: dict[str, ByteBPE] = {}


def _coder(spec: str) -> ByteBPE:
    """One coder for each Python worker, which keeps it from task to task."""
    if spec not in _loaded:
        _loaded.clear()
        _loaded[spec] = ByteBPE(spec)
    return _loaded[spec]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(
    docs: DataFrame, tokenizer: str | None = None, text: str = "text", decoded: str | None = None
) -> DataFrame:
    """``docs`` with ``token_ids`` (binary: little-endian unsigned 32-bit ids) and ``n_tokens``.

    A null text counts as empty: no ids. Special tokens written out in a text
    become their own ids, as the tokenizer library does by default. ``decoded``
    names a further column for the text decoded from the ids. Same-named
    columns of ``docs`` are replaced. ``tokenizer`` is the path of a tokenizer
    file that Spark's driver can open; its content, about 1.5 MB and never
    dependent on the data, is sent to the tasks.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        coder = _coder(spec.value)

        def make(columns: list[pa.Array]) -> list[list]:
            texts = columns[0].to_pylist()
            blocks = [coder.encode(texts[i : i + BLOCK_TEXTS]) for i in range(0, len(texts), BLOCK_TEXTS)]
            ids = [x for block in blocks for x in block]
            return [ids, [len(x) // 4 for x in ids], *([[coder.decode(x) for x in ids]] if decoded else [])]

        return make

    also = f", `{decoded}` string" if decoded else ""
    return add_columns(docs, [text], f"token_ids binary, n_tokens bigint{also}", start)


def decode_ids(docs: DataFrame, tokenizer: str | None = None, ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded_text``, the text of its packed ids (null ids: empty text)."""
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        coder = _coder(spec.value)
        return lambda columns: [[coder.decode(x or b"") for x in columns[0].to_pylist()]]

    return add_columns(docs, [ids], "decoded_text string", start)
