"""Phrases of two or three words that occur together far more often than chance would have it.

Each shard of the texts becomes an FM-index over word numbers, kept as one row of
a table. A first pass over the indexes counts words, a second pairs, a third
grows the frequent pairs to triples; the counts of all shards are then added up.
A triple cannot be frequent unless both its pairs are, so each pass only grows
what the one before left. Which words and pairs are frequent is sent to the
shards as a fixed number of bits: some rare one may pass, and is dropped by its
count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsroll.llm.arrow import utf8
from obsroll.llm.fm_index import FMIndex, Phrases
from obsroll.llm.saved import saved
from obsroll.llm.words import WordHashes

# Words that one task indexes together.
SHARD_WORDS = 500_000
# Texts cut into words at a time.
BLOCK_TEXTS = 200
# Phrases handed over at a time.
BLOCK_PHRASES = 50_000
FILTER_BITS = 26
UNKNOWN_LANGUAGE = "und"
_STOP = b"."
# A-Z in lower case, and one sign for all that phrases do not go across.
_SIGNS = bytes(b + 32 if 65 <= b <= 90 else _STOP[0] if b in b".,;:!?\n\v\f\r" else b for b in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _words(texts: list[bytes]) -> list[bytes]:
    """The words of the texts in order, with a stop between any two that no phrase goes across."""
    return (_STOP.join(texts) + _STOP).translate(_SIGNS).replace(_STOP, b" . ").split()


def _index(docs: DataFrame) -> DataFrame:
    """One row per shard and language: its words in the order of their numbers, and both transforms."""

    def shard(lang: str, words: list[bytes], hashes: WordHashes) -> dict:
        found, first, text = np.unique(hashes.of(words), return_index=True, return_inverse=True)
        stop = int(np.searchsorted(found, hashes[_STOP]))
        # The stop is word 0, all others follow in the order of their hashes.
        number = np.arange(len(found)) + 1
        number[stop:] -= 1
        number[stop] = 0
        index = FMIndex.of(number[text])
        known = b"\n".join(words[i] for i in np.delete(first, stop))
        return {"lang": lang, "words": known, "front": index.front.astype(np.int32).tobytes(), "back": index.back.astype(np.int32).tobytes()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, number = WordHashes(), {}, 0
        schema = pa.schema([("lang", pa.string()), ("words", pa.binary()), ("front", pa.binary()), ("back", pa.binary())])

        def flush():
            for lang in list(held):
                yield pa.RecordBatch.from_pylist([shard(lang, held.pop(lang), hashes)], schema)

        blocks = (batch.slice(i, BLOCK_TEXTS) for batch in batches for i in range(0, batch.num_rows, BLOCK_TEXTS))
        for block in blocks:
            texts = {}
            for lang, text in zip(block["lang"].to_pylist(), utf8(block["text"]), strict=True):
                texts.setdefault(lang, []).append(text)
            for lang, group in texts.items():
                words = _words(group)
                held.setdefault(lang, []).extend(words)
                number += len(words)
            if number >= SHARD_WORDS:
                yield from flush()
                number = 0
        yield from flush()

    return docs.mapInArrow(run, "lang string, words binary, front binary, back binary")


def _counted(index: DataFrame, length: int, make: Callable[[FMIndex, np.ndarray], Phrases], texts: bool = False) -> DataFrame:
    """The phrases that ``make`` finds in each shard, with their counts over all shards (``a``).

    A phrase is given by the hashes of its words, ``w1`` and so on. ``make``
    also gets the hash of each word number.
    """
    names = [f"w{i + 1}" for i in range(length)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words = batch["words"][row].as_py().split(b"\n") if len(batch["words"][row].as_py()) else []
                known = np.fromiter(chain([0], map(xxhash.xxh64_intdigest, words)), np.uint64).view(np.int64)
                index = FMIndex(*(np.frombuffer(batch[c][row].as_buffer(), np.int32) for c in ("front", "back")))
                found = make(index, known)
                found = found.where((found.words > 0).all(1))
                for start in range(0, len(found.count), BLOCK_PHRASES):
                    numbers, count = (x[start : start + BLOCK_PHRASES] for x in (found.words, found.count))
                    columns = [pa.repeat(batch["lang"][row], len(count))]
                    columns += [pa.array(known[numbers[:, i]]) for i in range(length)] + [pa.array(count.astype(np.int64))]
                    if texts:
                        columns.append(pa.array([words[i - 1].decode() for i in numbers[:, 0]], pa.string()))
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", *names, "a", *(["word"] if texts else [])])

    fields = "lang string, " + "".join(f"{n} long, " for n in names) + "a long" + (", word string" if texts else "")
    return index.mapInArrow(run, fields).groupBy("lang", *names, *(["word"] if texts else [])).agg(F.sum("a").alias("a"))


def _bit(*hashes: np.ndarray) -> np.ndarray:
    """The bit that stands for a word or a pair of words."""
    mixed = np.uint64(len(hashes))
    for word in hashes:
        mixed = (mixed ^ word.view(np.uint64)) * _ODD
        mixed ^= mixed >> np.uint64(32)
    return (mixed * _ODD) >> np.uint64(64 - FILTER_BITS)


def _filter(phrases: DataFrame, *names: str) -> np.ndarray:
    """The bits of all ``phrases``: 8 MB to the driver, however many there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = _bit(*(batch[c].to_numpy() for c in names))
            value = np.left_shift(np.uint64(1), bit & np.uint64(63)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((bit >> np.uint64(6)).astype(np.int32)), pa.array(value)], names=["place", "bits"])

    merged = phrases.select(*names).mapInArrow(run, "place int, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[merged["place"].to_numpy(np.int64)] = merged["bits"].to_numpy(np.int64)
    return table


def _likely(phrases: Phrases, hashes: np.ndarray, bits: np.ndarray, last: int) -> Phrases:
    """The phrases whose ``last`` (1 or 2) words are in ``bits``; more may pass, but none of these is missing."""
    bit = _bit(*(hashes[phrases.words[:, -i]] for i in range(last, 0, -1)))
    return phrases.where((bits[bit >> np.uint64(6)].view(np.uint64) >> (bit & np.uint64(63))) & np.uint64(1) == 1)


def _ratio(a: Column, left: Column, right: Column) -> Column:
    """Millionths of ``a`` squared over ``left`` times ``right``, rounded down, without overflow."""
    wide = "decimal(19,0)"
    return F.call_function("div", a.cast(wide) * a.cast("decimal(13,0)") * F.lit(1_000_000).cast("decimal(7,0)"), left.cast(wide) * right.cast(wide))


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases per language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs (at least ``least`` times), ``l`` and
    ``r`` how often its two parts do where it is cut, ``n`` the words of the
    language. The score is a² / (l r) in millionths, by the cut that gives the
    lowest. A phrase goes if a longer one around it accounts for half of its
    occurrences. Phrases do not go across punctuation or line ends.

    Texts without a language are ``und``; null texts have no words. Only the
    named columns are used.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text")).where("text IS NOT NULL")
    # Readers and writers hold one row group, and these rows have megabytes each.
    index = saved(_index(rows), "word-index", **{"parquet.block.row.count.limit": 4})
    words = saved(_counted(index, 1, lambda i, _: i.single_words(), texts=True), "words")
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n"))
    words = words.where(F.col("a") >= least)
    share = docs.sparkSession.sparkContext.broadcast
    known_words = share(_filter(words, "w1"))

    def pairs_of(index: FMIndex, hashes: np.ndarray) -> Phrases:
        known = _likely(index.single_words(), hashes, known_words.value, 1)
        return _likely(index.grow_back(known), hashes, known_words.value, 1)

    pairs = saved(_counted(index, 2, pairs_of).where(F.col("a") >= least), "pairs")
    known_pairs = share(_filter(pairs, "w1", "w2"))

    def triples_of(index: FMIndex, hashes: np.ndarray) -> Phrases:
        known = _likely(index.grow_front(_likely(index.single_words(), hashes, known_words.value, 1)), hashes, known_pairs.value, 2)
        return _likely(index.grow_back(known), hashes, known_pairs.value, 2)

    triples = saved(_counted(index, 3, triples_of).where(F.col("a") >= least), "triples")

    one = {i: words.select("lang", F.col("w1").alias(f"w{i}"), F.col("a").alias(f"f{i}"), F.col("word").alias(f"word{i}")) for i in (1, 2, 3)}
    around = triples.select("lang", F.inline(F.array(F.struct("w1", "w2", "a"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))))
    around = around.groupBy("lang", "w1", "w2").agg(F.max("a").alias("longer"))
    whole = pairs.join(around, ["lang", "w1", "w2"], "left").where(F.coalesce(F.col("longer") * 2 < F.col("a"), F.lit(True)))
    whole = whole.join(one[1], ["lang", "w1"]).join(one[2], ["lang", "w2"])
    twos = whole.select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.col("f1").alias("l"), F.col("f2").alias("r"), _ratio(F.col("a"), F.col("f1"), F.col("f2")).alias("score"))
    cut = triples.join(pairs.withColumnRenamed("a", "f12"), ["lang", "w1", "w2"])
    cut = cut.join(pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("f23")), ["lang", "w2", "w3"])
    for i in (1, 2, 3):
        cut = cut.join(one[i], ["lang", f"w{i}"])
    cuts = [F.struct(_ratio(F.col("a"), F.col(l), F.col(r)).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
            for k, l, r in ((1, "f1", "f23"), (2, "f12", "f3"))]
    threes = cut.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", F.least(*cuts).alias("c"))
    found = twos.unionByName(threes.select("lang", "phrase", "a", "c.l", "c.r", "c.score"))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within parts of a language, so that no task ranks all of its phrases.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    found = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return found.join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
