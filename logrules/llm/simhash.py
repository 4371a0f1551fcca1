"""Near-duplicates by SimHash: fingerprints that differ in at most two bits are linked.

Candidates come from the pigeonring principle. Cut the 64 bits into 16 segments on a ring. If
two fingerprints differ in at most 2 bits in all, then from some segment on, every chain of l
consecutive segments differs in at most l * 2 / 16 bits: none within the first 7, at most one
within 15. So the first 7 segments agree exactly, and of the next 8 one half agrees too. These
44 bits are the key two fingerprints meet under; the remaining budgets prune what meets by
chance, before the full distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrules.llm.components import connected_components
from logrules.llm.words import settled

SEGMENTS, SEGMENT_BITS, MAX_BITS = 16, 4, 2
#: Fingerprints under one key that are compared in pairs; larger groups are linked by shared neighbours.
PAIRED = 24
_HEAD, _HALF = 7 * SEGMENT_BITS, 4 * SEGMENT_BITS
_CHAIN = (1 << 15 * SEGMENT_BITS) - 1
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8).reshape(-1, 1), axis=1, bitorder="little").astype(int)


def fingerprint(text: bytes | None, shingle: int = 3, step: int = 200_000) -> int:
    """The SimHash of a UTF-8 text's word shingles (XXH64, seed 42); 0 if it has no word.

    A-Z count as a-z. Words are split at ASCII white space. A text of fewer words than a shingle
    is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    ones, total = np.zeros(64, dtype=np.int64), len(words) - shingle + 1
    for at in range(0, total, step):
        part = words[at:min(at + step, total) + shingle - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), dtype="<u8")
        for byte, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            ones[8 * byte:8 * byte + 8] += np.bincount(column, minlength=256) @ _BITS_OF_BYTE
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text column, as a signed long."""
    @F.arrow_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in texts.cast(pa.binary())]
            yield pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
    return run(text)


def _keys(bits: Column) -> Column:
    """Each fingerprint as ``key`` (start segment, half and the 44 bits that must agree) and ``ring``
    (the fingerprint turned so that the chain starts at its lowest bit)."""
    keys = []
    for start in range(SEGMENTS):
        turn = start * SEGMENT_BITS
        ring = F.shiftrightunsigned(bits, turn).bitwiseOR(F.shiftleft(bits, 64 - turn)) if turn else bits
        head = ring.bitwiseAND(F.lit((1 << _HEAD) - 1))
        for half in (0, 1):
            tail = F.shiftrightunsigned(ring, _HEAD + half * _HALF).bitwiseAND(F.lit((1 << _HALF) - 1))
            name = F.lit((2 * start + half) << (_HEAD + _HALF))
            keys.append(F.struct(name.bitwiseOR(F.shiftleft(tail, _HEAD)).bitwiseOR(head).alias("key"),
                                 ring.alias("ring")))
    return F.array(*keys)


def _free_bits(half: int) -> list[int]:
    """Bits of a ring that its key leaves open."""
    fixed = {*range(_HEAD), *range(_HEAD + half * _HALF, _HEAD + (half + 1) * _HALF)}
    return [b for b in range(64) if b not in fixed]


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints (column ``bits``) at 2 or fewer bits.

    Every link is real, and fingerprints within reach of each other are joined directly or through
    others. A key shared by many fingerprints isn't paired out: two of them differ in the key's open
    bits only, so they are within 2 bits exactly if they have a common neighbour at one bit or less,
    and each such neighbour joins its few fingerprints to the smallest of them.
    """
    keyed = prints.select(F.explode(_keys(F.col("bits"))).alias("k")).select("k.*")
    met = keyed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("n > 1")
    earlier = Window.partitionBy("key").orderBy("ring").rowsBetween(-PAIRED, -1)
    pairs = met.where(F.col("n") <= PAIRED).withColumn("others", F.collect_list("ring").over(earlier)) \
        .select("key", "ring", F.explode("others").alias("other"))
    half = F.shiftright("key", _HEAD + _HALF).bitwiseAND(F.lit(1))
    flips = [F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), b) for b in _free_bits(h)])
             for h in (0, 1)]
    near = met.where(F.col("n") > PAIRED).select("key", "ring", F.explode(
        F.transform(F.when(half == 0, flips[0]).otherwise(flips[1]), lambda m: m.bitwiseXOR(F.col("ring"))))
        .alias("neighbour"))
    stars = near.select("key", "ring", F.min("ring").over(Window.partitionBy("key", "neighbour")).alias("other"))
    differ = F.col("ring").bitwiseXOR(F.col("other"))
    kept = pairs.where((F.bit_count(differ.bitwiseAND(F.lit(_CHAIN))) <= 1) & (F.bit_count(differ) <= MAX_BITS)) \
        .unionAll(stars.where("ring != other"))
    turn = (F.shiftright("key", _HEAD + _HALF + 1) * SEGMENT_BITS).cast("int")
    back = lambda ring: F.when(turn == 0, ring).otherwise(
        F.call_function("shiftleft", ring, turn).bitwiseOR(F.call_function("shiftrightunsigned", ring, 64 - turn)))
    return kept.select(back(F.col("ring")).alias("a"), back(F.col("other")).alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id``, ``key`` (hash of id and text), ``bits`` (fingerprint) and ``component_id``
    (the smallest id reachable over links) per row.

    Texts without a word (null ones too) have fingerprint 0 and are linked like any other. Equal
    texts are one node however many copies there are; repeated ids keep a row each; a null id is
    never the smallest unless a component has no other. An empty table gives an empty result.
    """
    prints = settled(docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("key"),
        fingerprints(F.col(text_col), shingle).alias("bits")))
    nodes = settled(prints.groupBy("bits").agg(F.min("doc_id").alias("first")))
    roots = connected_components(linked_fingerprints(nodes))
    inside = roots.join(nodes, roots["node"] == nodes["bits"])
    smallest = inside.groupBy("root").agg(F.min("first").alias("component_id"))
    known = inside.join(smallest, "root").select("node", "component_id")
    named = nodes.join(known, nodes["bits"] == known["node"], "left").select(
        "bits", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(named, "bits").select("doc_id", "key", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row of ``docs`` per component: that of its smallest ``doc_id``, or one of them if the id repeats."""
    found = near_duplicates(docs, shingle=shingle).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = found.groupBy("component_id").agg(F.min("key").alias("key")).select("key")
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("row"))
    return keyed.join(kept, "key").dropDuplicates(["key"]).select("row.*")
