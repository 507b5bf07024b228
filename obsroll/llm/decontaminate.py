"""Find benchmark items inside documents: MinHash containment, partitioned by item size.

An item counts as contained when a document holds at least ``containment`` of
its word shingles, wherever they stand. The smallest hashes of an item's
shingles are its sketch. If a document lacks at most a share of an item's
shingles, it holds at least one of any larger number of them, so a sketch of
that many hashes never misses. How many are needed depends on the item's size:
items are partitioned by size, and each partition has a sketch length of its own.
Documents that hold a sketch hash are compared on all shingles of the item.

Documents are read once, whole. A bit map of fixed size tells which of their
shingles can belong to an item at all; only those leave the task and are joined
with the items.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsroll.llm.arrow import add_columns
from obsroll.llm.saved import saved
from obsroll.llm.words import WordHashes, shingles

WORDS = 5
CONTAINMENT = 0.8
# Bits of a map that tells which hashes occur: 2 MB, whatever the number of items.
MAP_BITS = 24
_BREAKS = bytes(32 if chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else b for b in range(256))


def text_shingles(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Distinct shingle hashes of a text, without regard to case, punctuation and spacing."""
    found = (text or "").lower().encode("utf-8", "replace").translate(_BREAKS).split()
    return np.unique(shingles(hashes.of(found), words))


def item_sketches(items: DataFrame, item_id: str, text: str, words: int, containment: float) -> DataFrame:
    """One row per item and shingle: ``item_id``, ``item``, ``size``, ``hash``, ``in_sketch``.

    ``item`` tells rows with equal ids and different texts apart.
    """

    def start():
        hashes = WordHashes()

        def make(columns: list[pa.Array]) -> list[list]:
            found = [text_shingles(t, words, hashes) for t in columns[0].to_pylist()]
            return [[f.view(np.int64) for f in found]]

        return make

    rows = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).distinct()
    found = add_columns(rows, ["text"], "hashes array<bigint>", start)
    size = F.size("hashes")
    # The largest size in the partition: partitions double in size.
    largest = F.pow(2, F.floor(F.log2(size)) + 1) - 1
    sketch = F.floor(largest * (1 - containment) + 1e-9) + 1
    unsigned = "transform(hashes, h -> struct(h < 0 AS high, h AS hash))"
    ordered = found.where(size > 0).select(
        "item_id", F.xxhash64("item_id", "text").alias("item"), size.alias("size"), sketch.alias("sketch"),
        F.posexplode(F.expr(f"array_sort({unsigned})")).alias("place", "h"),
    )
    return ordered.select("item_id", "item", "size", "h.hash", (F.col("place") < F.col("sketch")).alias("in_sketch"))


def hash_map(hashes: DataFrame) -> np.ndarray:
    """A bit for each value of the top ``MAP_BITS`` bits that occurs in the column ``hash``."""
    top = F.shiftrightunsigned("hash", 64 - MAP_BITS)
    bytes_ = hashes.groupBy(F.shiftright(top, 3).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(hash, {64 - MAP_BITS}) & 7 AS int))")).alias("bits")
    )
    rows = bytes_.toArrow()
    found = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    found[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return found


def _occurs(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    top = hashes >> np.uint64(64 - MAP_BITS)
    return (found[top >> np.uint64(3)] >> (top & np.uint64(7)).astype(np.uint8)) & 1 == 1


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    words: int = WORDS,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """One row per document and item it contains.

    Columns: ``doc_id``, ``text_hash`` (of the document's text), ``item_id``,
    ``shared`` and ``size`` (shingles found, and in the item), ``containment``.
    Null and empty texts, and items of fewer than ``words`` words, contain and
    match nothing. Repeated rows of either table count once.
    """
    sketches = saved(item_sketches(items, item_id, text, words, containment), "item-sketches")
    spark = docs.sparkSession
    maps = spark.sparkContext.broadcast((hash_map(sketches.where("in_sketch")), hash_map(sketches)))

    def start():
        hashes = WordHashes()
        in_sketch, in_item = maps.value

        def hits(t: str | None) -> np.ndarray | None:
            found = text_shingles(t, words, hashes)
            return found[_occurs(in_item, found)].view(np.int64) if _occurs(in_sketch, found).any() else None

        return lambda columns: [[hits(t) for t in columns[0].to_pylist()]]

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    found = add_columns(rows, ["text"], "hashes array<bigint>", start, drop="text").where("hashes IS NOT NULL")
    found = found.select("doc_id", "text_hash", F.explode("hashes").alias("hash")).distinct()
    shared = (
        found.join(sketches, "hash")
        .groupBy("doc_id", "text_hash", "item_id", "item", "size")
        .agg(F.count("*").alias("shared"), F.max("in_sketch").alias("candidate"))
    )
    share = F.col("shared") / F.col("size")
    return (
        shared.where(F.col("candidate") & (share >= containment))
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.max_by(F.struct("shared", "size"), share).alias("best"))
        .select("doc_id", "text_hash", "item_id", "best.*", (F.col("best.shared") / F.col("best.size")).alias("containment"))
    )


def without_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """The rows of ``docs`` whose text contains none of ``items``, with the columns of ``docs``."""
    found = contained_items(docs, items, doc_id=doc_id, text=text, **how)
    # As a table of known size, so that Spark can send a small one to the documents instead of sorting both.
    leaked = saved(found.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct(), "leaks")
    return docs.join(leaked, docs[doc_id].eqNullSafe(F.col("__id")) & (F.xxhash64(docs[text]) == F.col("__hash")), "left_anti")
