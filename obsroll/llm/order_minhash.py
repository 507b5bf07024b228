"""Document fingerprints that follow edit distance: Order MinHash.

Plain MinHash sees a text as a set, so moving its parts about changes nothing.
Order MinHash numbers the occurrences of each k-mer (a run of words), selects
minimal ones by hash, and hashes the selected ones in the order in which the
text has them. Texts get equal entries only where they share k-mers in the same
order, as texts with a small edit distance do.

One hash function serves for all entries: the hash values are divided into
equal ranges, and each range selects its own smallest k-mers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words in a k-mer, and k-mers in each entry (2: their order is what an entry records).
KMER_WORDS = 3
RANGE_BITS = 6  # 64 entries
ENTRY_BITS = 26
# A k-mer is kept as a number: its hash above, its place in the text in the low bits.
PLACE_BITS = 24
_PLACE = (1 << PLACE_BITS) - 1


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as an array<bigint> column ``name``.

    Equal texts have equal fingerprints. A null text counts as empty and has no
    entries; a text shorter than a k-mer is one k-mer. Of texts above 16 million
    words the order of the words beyond is not told apart.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    step = docs.withColumn("__w", F.transform(words, lambda w: F.xxhash64(w)))
    count = F.greatest(F.size("__w") - (KMER_WORDS - 1), F.least(F.size("__w"), F.lit(1)))
    kmer = ", ".join(["h", *(f"get(__w, i + {j})" for j in range(1, KMER_WORDS))])
    placed = f"transform(slice(__w, 1, __n), (h, i) -> (xxhash64({kmer}) & ~{_PLACE}L) | least(i, {_PLACE}))"
    step = step.withColumn("__n", count).withColumn("__k", F.expr(f"sort_array({placed})"))
    # Equal k-mers are neighbours now. How many equal ones stand before tells the occurrence;
    # it is found by halving steps, so long runs of one k-mer stay cheap.
    steps = ", ".join(str(1 << b) for b in reversed(range(PLACE_BITS)))
    same = f"shiftright(get(__k, i - {{0}}), {PLACE_BITS}) = shiftright(v, {PLACE_BITS})"
    before = f"aggregate(array({steps}), 0, (n, s) -> IF({same.format('n - s')}, n + s, n))"
    numbered = f"(xxhash64(shiftright(v, {PLACE_BITS}), {before}) & ~{_PLACE}L) | (v & {_PLACE})"
    step = step.withColumn("__o", F.expr(f"sort_array(transform(__k, (v, i) -> IF({same.format(1)}, {numbered}, v)))"))
    # The first k-mer of each range and the one after it, in text order.
    top = f"shiftright({{0}}, {64 - RANGE_BITS})"
    second = f"IF({top.format('get(__o, i + 1)')} = {top.format('v')}, get(__o, i + 1), NULL)"
    ordered = f"IF((v & {_PLACE}) <= coalesce(q & {_PLACE}, {_PLACE}), xxhash64(v & ~{_PLACE}L, q & ~{_PLACE}L), xxhash64(q & ~{_PLACE}L, v & ~{_PLACE}L))"
    pair = ordered.replace("q", f"{second}")
    entry = f"shiftleft(shiftrightunsigned(v, {64 - RANGE_BITS}), {ENTRY_BITS}) | ({pair} & {(1 << ENTRY_BITS) - 1})"
    first = f"coalesce({top.format('get(__o, i - 1)')} <> {top.format('v')}, true)"
    step = step.withColumn(name, F.expr(f"filter(transform(__o, (v, i) -> IF({first}, {entry}, NULL)), e -> e IS NOT NULL)"))
    return step.drop("__w", "__n", "__k", "__o")


def likeness(a: str, b: str) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    The share of equal entries, with a square root that undoes the pairing: it
    is then on the scale of the share of k-mers that the texts have in common.
    Two texts without words are alike.
    """
    ranges = F.size(F.expr(f"array_union(transform({a}, e -> shiftright(e, {ENTRY_BITS})), transform({b}, e -> shiftright(e, {ENTRY_BITS})))"))
    return F.when(ranges == 0, F.lit(1.0)).otherwise(F.sqrt(F.size(F.array_intersect(a, b)) / ranges))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each entry."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda e: F.lpad(F.hex(e), 8, "0")), ""))
