"""Near-duplicate documents by SimHash, with pivot distance tables.

Documents get a 64-bit fingerprint of their word shingles; fingerprints that
differ in few bits are linked, and linked documents form a group. Equal
fingerprints are one fingerprint from the start, so copies cost nothing more.

Two fingerprints within ``max_bits`` of each other agree on some blocks of
bits, which brings them into one bucket. In a bucket, each fingerprint's
Hamming distances to a fixed set of reference fingerprints (the pivots) are
tabulated once. By the triangle inequality a pair whose distances to any pivot
differ by more than ``max_bits`` cannot be near, so it is dropped unseen; the
rest are compared bit by bit.

A bucket above ``BUCKET_ROWS`` is not compared pair by pair. Its fingerprints
are linked through the points halfway between them instead: two are within
``max_bits`` exactly when some point is within half of that from both. This
takes the same work for each fingerprint however crowded its surroundings are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsroll.llm.arrow import add_columns, utf8
from obsroll.llm.components import connected_components
from obsroll.llm.saved import saved

BITS = 64
PIVOTS = 16
BUCKET_ROWS = 512
HASH_SEED = 42
_BIT_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_COLUMN = np.arange(8) * 256


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer.

    A-Z are lower-cased and words end at ASCII white space. Shingles that
    repeat count each time. Fewer words than a shingle has make one shingle; no
    words give 0. A bit is 1 if it is set in more than half of the hashes.
    """
    found = text.lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    hashed = xxhash.xxh64_digest
    if len(found) <= words:
        digests = hashed(line, HASH_SEED)
    else:
        ends = np.cumsum([len(w) + 1 for w in found])
        starts = [0, *ends[:-words].tolist()]
        digests = b"".join(
            [hashed(line[a:b], HASH_SEED) for a, b in zip(starts, (ends[words - 1 :] - 1).tolist(), strict=True)]
        )
    table = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    counts = np.bincount((table + _COLUMN).ravel(), minlength=2048).reshape(8, 256)
    ones = np.einsum("ij,jk->ik", counts, _BIT_OF_BYTE).ravel()
    return int.from_bytes(np.packbits(2 * ones > len(table)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int, text: str = "text") -> DataFrame:
    """``docs`` with a bigint column ``fingerprint`` in place of ``text``; a null text counts as empty."""

    def start():
        return lambda columns: [[fingerprint(t or b"", words) for t in utf8(columns[0])]]

    return add_columns(docs, [text], "fingerprint bigint", start, drop=text)


def _bucket_masks(max_bits: int) -> list[int]:
    """Bit masks, at least one of which covers only equal bits of any near pair.

    The bits are cut into ``max_bits`` + 3 blocks. At most ``max_bits`` of them
    differ, so three are equal; each mask covers three blocks.
    """
    cuts = np.linspace(0, BITS, max_bits + 4).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [sum(c) for c in combinations(blocks, 3)]


def pivots() -> np.ndarray:
    """The reference fingerprints: fixed, far apart, the same in every task."""
    return np.array([xxhash.xxh64_intdigest(b"pivot", i) for i in range(PIVOTS)], np.uint64)


def near_in_buckets(keys: np.ndarray, points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions with equal keys whose points are near; ``keys`` are sorted."""
    table = np.bitwise_count(points[:, None] ^ pivots()[None, :]).astype(np.int8)
    found_a, found_b = [], []
    at = np.arange(len(keys))
    lag = 1
    while len(at := at[at + lag < len(keys)]) and len(at := at[keys[at] == keys[at + lag]]):
        a = at
        for p in range(PIVOTS):
            a = a[np.abs(table[a, p] - table[a + lag, p]) <= max_bits]
        a = a[np.bitwise_count(points[a] ^ points[a + lag]) <= max_bits]
        found_a.append(a)
        found_b.append(a + lag)
        lag += 1
    none = np.zeros(0, np.int64)
    return (np.concatenate(found_a), np.concatenate(found_b)) if found_a else (none, none)


def _bucket_links(max_bits: int, bucket_rows: int):
    """Reads buckets in order of their key; gives links, and members of large buckets linked to null."""

    def made(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        other = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), other], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, points = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        crowded = None  # the key of a large bucket whose first rows are gone

        def settle(keys: np.ndarray, points: np.ndarray) -> Iterator[pa.RecordBatch]:
            _, run_of, size = np.unique(keys, return_inverse=True, return_counts=True)
            large = (size[run_of] > bucket_rows) | (keys == crowded if crowded is not None else False)
            if large.any():
                yield made(np.unique(points[large]), None)
            rest = ~large & (size[run_of] > 1)
            keys, points = keys[rest], points[rest]
            a, b = near_in_buckets(keys, points, max_bits)
            if len(a):
                yield made(points[a], points[b])

        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            points = np.concatenate([points, batch.column("point").to_numpy().view(np.uint64)])
            if not len(keys):
                continue
            last = keys == keys[-1]  # this bucket may go on in the next batch
            yield from settle(keys[~last], points[~last])
            keys, points = keys[last], points[last]
            if len(keys) > bucket_rows or keys[-1] == crowded:
                yield made(points, None)
                crowded = keys[-1]
                keys, points = keys[:0], points[:0]
        yield from settle(keys, points)

    return run


def near_links(points: DataFrame, max_bits: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a``, ``b`` between near fingerprints that connect all that are near.

    ``points`` has distinct, non-null values in a bigint column ``point``; near
    is within ``max_bits``. In large buckets not every near pair has a link of
    its own, but a chain of links.
    """
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in _bucket_masks(max_bits)]
    key = F.explode(F.array([F.xxhash64(F.lit(i), F.col("point").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)]))
    buckets = points.select("point", key.alias("key")).repartition("key").sortWithinPartitions("key")
    found = buckets.mapInArrow(_bucket_links(max_bits, bucket_rows), "a bigint, b bigint")
    found = saved(found.distinct(), "near-links")
    crowded = found.where("b IS NULL").select("a")
    if crowded.isEmpty():
        return found
    return found.where("b IS NOT NULL").union(_halfway_links(crowded, max_bits))


def _halfway_links(points: DataFrame, max_bits: int) -> DataFrame:
    """Links each point to the smallest one with which it shares a halfway point.

    Two points within 2r bits share a point within r of both; within 2r + 1
    bits, one within r of the one and r + 1 of the other. No other two do.
    """

    def around(bits: int) -> DataFrame:
        flipped = points.select("a", F.explode(F.lit(_flips(bits))).alias("flip"))
        return flipped.select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("halfway"))

    least = around(max_bits // 2).groupBy("halfway").agg(F.min("a").alias("b"))
    return around((max_bits + 1) // 2).join(least, "halfway").where("a <> b").select("a", "b").distinct()


def _flips(bits: int) -> list[int]:
    """All masks of up to ``bits`` bits, as signed integers."""
    found = [sum(1 << i for i in c) for n in range(bits + 1) for c in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in found]


def group_near_duplicates(docs: DataFrame, doc_id: str, words: int, max_bits: int, text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Fingerprints within ``max_bits`` are linked; ``component_id`` is the
    smallest ``doc_id`` that links lead to, the row's own included. Null and
    blank texts have fingerprint 0 and are linked like any other. Repeated rows
    stay, each with the same group; a null id never names a group with others.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), text)
    marked = saved(fingerprints(rows, words, text).select("doc_id", "fingerprint"), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = near_links(first.select(F.col("fingerprint").alias("point")), max_bits)
    linked = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    # Only fingerprints with a link change their group.
    joined = first.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    group = joined.join(least, "component").select("fingerprint", "component_id")
    return marked.join(group, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_fingerprint(fingerprint: str = "fingerprint"):
    """A fingerprint column as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
