"""Repeated passages by suffix sorting: every byte of a long string that also starts elsewhere goes.

Two equal strings of ``length`` bytes hold the same short gram at the same place: the one with the
smallest hash. So each text is cut into stretches, runs of neighbouring strings that share that
gram, and stretches meet under it. There a two-stage suffix sort puts equal strings next to each
other. Only suffixes smaller than their successor are sorted by comparison; the others follow from
one scan over the 256 buckets of first bytes, and common prefixes of neighbours tell which repeat.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrules.session import new_run_dir
from logrules.sources.versions import written

#: Bytes worked on at once, and different stretches under one gram that one task sorts together.
PORTION, CROWD = 1 << 20, 4096
_SPANS = "array<struct<start:int,end:int>>"


def _least_grams(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the gram at every position, and for every string the position of its least gram."""
    gram, hashes, step = 1, data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15
    while gram * 4 < length / 2:
        hashes = hashes[:-gram] * np.uint64(step) + hashes[gram:]
        hashes ^= hashes >> np.uint64(31)
        gram, step = gram * 2, step * step % (1 << 64)
    place = np.uint64((1 << math.ceil(math.log2(len(data) + 1))) - 1)
    least, reach, wanted = hashes & ~place | np.arange(len(hashes), dtype=np.uint64), 1, length - gram + 1
    while reach < wanted:
        more = min(reach, wanted - reach)
        least, reach = np.minimum(least[:-more], least[more:]), reach + more
    return hashes, (least & place).astype(np.int64)


def stretches(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings with the same least gram: text number, start, number of strings, gram, hash of the bytes.

    Texts are taken in portions, so a very long one needs no more memory than others.
    """
    pieces, size = [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, PORTION):
            pieces.append((number, at, text[at:at + PORTION + length - 1]))
            size += len(pieces[-1][2])
            if size >= PORTION:
                yield _stretches(pieces, length)
                pieces, size = [], 0
    if pieces:
        yield _stretches(pieces, length)


def _stretches(pieces: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, ...]:
    joined = b"".join(p[2] for p in pieces)
    sizes = np.array([len(p[2]) for p in pieces])
    first = np.cumsum(sizes) - sizes
    hashes, least = _least_grams(np.frombuffer(joined, np.uint8), length)
    left = np.repeat(first + sizes, sizes) - np.arange(len(joined))
    at = np.flatnonzero(left[:len(least)] >= length)  # strings don't cross from one piece to the next
    fresh = np.flatnonzero(np.diff(least[at], prepend=-1))
    start, run = at[fresh], np.diff(fresh, append=len(at))
    prints = np.fromiter((xxhash.xxh3_64_intdigest(joined[s:s + n + length - 1]) for s, n in zip(start.tolist(), run.tolist())),
                         np.uint64, len(start))
    piece = np.searchsorted(first, start, side="right") - 1
    number, offset = (np.array(c) for c in list(zip(*pieces))[:2])
    return number[piece], start - first[piece] + offset[piece], run, hashes[least[start]].view(np.int64), prints.view(np.int64)


def suffix_order(data: bytes, first: np.ndarray, last: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """``wanted`` positions of ``data`` in the order of the ``length`` bytes that follow them.

    ``data`` is a row of texts that start at ``first`` and end with byte ``last``; ``wanted`` marks
    the first positions of each text, all with at least ``length`` bytes left in it.
    """
    codes = np.frombuffer(data, np.uint8)
    final = np.zeros(len(codes), bool)
    final[last] = True
    # A suffix is smaller than its successor if the next different byte is larger.
    turns = np.flatnonzero(np.append(codes[1:] != codes[:-1], True) | final)
    rises = np.append(codes[1:] > codes[:-1], False) & ~final
    smaller = np.repeat(rises[turns], np.diff(turns, prepend=-1))
    # Others need their successor's place, so the set reaches on to the next smaller one.
    before = np.cumsum(smaller) - smaller
    stop = np.repeat(first + np.add.reduceat(wanted.astype(np.int64), first) - 1, last - first + 1)
    used = wanted | (before == before[stop])
    larger = used & ~smaller
    follows = np.append(False, larger[:-1])
    follows[first] = False

    direct = np.flatnonzero(used & smaller).tolist()
    direct.sort(key=lambda i: data[i:i + length])
    direct = np.array(direct, np.int64)
    edges = np.searchsorted(codes[direct], np.arange(257))
    induced = defaultdict(list)

    def induce(found: np.ndarray) -> None:
        heads = codes[found]
        order = np.argsort(heads, kind="stable")
        cuts = np.flatnonzero(np.diff(heads[order])) + 1
        for part in np.split(found[order], cuts):
            if len(part):
                induced[codes[part[0]]].append(part)

    induce(np.flatnonzero(larger & final))
    out = []
    for byte in range(256):
        bucket = induced.pop(byte, [])
        for wave in bucket:  # grows while a run of this byte goes on
            longer = wave[follows[wave]] - 1
            longer = longer[codes[longer] == byte]
            if len(longer):
                bucket.append(longer)
        bucket.append(direct[edges[byte]:edges[byte + 1]])
        bucket = np.concatenate(bucket)
        out.append(bucket)
        ahead = bucket[follows[bucket]] - 1
        induce(ahead[codes[ahead] > byte])
    order = np.concatenate(out)
    return order[wanted[order]]


def common_prefixes(data: bytes, order: np.ndarray, length: int, step: int = 1 << 15) -> np.ndarray:
    """Bytes, ``length`` at most, that each position of ``order`` shares with the next one."""
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), length)
    shared = np.zeros(max(0, len(order) - 1), np.int64)
    for at in range(0, len(shared), step):
        part = order[at:at + step + 1]
        same = strings[part[:-1]] == strings[part[1:]]
        shared[at:at + step] = np.where(same.all(axis=1), length, same.argmin(axis=1))
    return shared


def repeats(stretch: list[bytes], length: int) -> np.ndarray:
    """Whether each string of ``length`` bytes starts elsewhere too; strings in the order of the stretches."""
    data, sizes = b"".join(stretch), np.array([len(s) for s in stretch])
    last = np.cumsum(sizes) - 1
    first = last - sizes + 1
    wanted = np.arange(len(data)) <= np.repeat(last - length + 1, sizes)
    order = suffix_order(data, first, last, wanted, length)
    equal = common_prefixes(data, order, length) >= length
    found = np.zeros(len(data), bool)
    found[order[:-1][equal]] = found[order[1:][equal]] = True
    return found[wanted]


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1).to_pylist()
            for number, start, run, gram, print_ in stretches(texts, length):
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(number)), pa.array(start.astype(np.int32)), pa.array(run.astype(np.int32)),
                     pa.array(gram), pa.array(print_)], ["text_key", "start", "run", "gram", "print"])
    return run


def _fetch(length: int):
    """The bytes of the stretches asked for from each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, asked in zip(batch.column(0), batch.column(1)):
                text, asked = text.as_py(), asked.values.flatten()
                columns = dict(zip(("start", "run", "gram", "print", "copies", "crowded"), asked))
                data = [text[s:s + n + length - 1] for s, n in zip(columns["start"].to_pylist(), columns["run"].to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [columns["gram"], columns["print"], columns["copies"], columns["crowded"], pa.array(data, pa.binary())],
                    ["gram", "print", "copies", "crowded", "bytes"])
    return run


def _sort(length: int):
    """Which strings of each stretch repeat, for groups of stretches under one gram."""
    def solve(held: list[dict]) -> pa.RecordBatch:
        # A stretch found more than once stands in the data twice, so that it meets itself.
        found = repeats([s["bytes"] for s in held for _ in range(min(2, s["copies"]))], length)
        at, rows = 0, []
        for s in held:
            run = len(s["bytes"]) - length + 1
            edges = np.flatnonzero(np.diff(found[at:at + run], prepend=False, append=False)).tolist()
            rows.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            at += run * min(2, s["copies"])
        return pa.RecordBatch.from_arrays(
            [pa.array([s["gram"] for s in held]), pa.array([s["print"] for s in held]),
             pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
            ["gram", "print", "repeated"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for group in batch.column(0):
                held += group.as_py()
                size += sum(len(s["bytes"]) for s in held[-len(group):])
                if size >= PORTION // 4:
                    yield solve(held)
                    held, size = [], 0
        if held:
            yield solve(held)
    return run


def _singles(length: int):
    """Every string of a stretch on its own, by a 128-bit hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for gram, print_, copies, data in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = [xxhash.xxh3_128_digest(data[i:i + length]) for i in range(len(data) - length + 1)]
                n = len(hashes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), pa.array(np.arange(n, dtype=np.int32)), pa.array(np.full(n, gram)),
                     pa.array(np.full(n, print_)), pa.array(np.full(n, copies))], ["string", "at", "gram", "print", "copies"])
    return run


def _without(text: Column, repeated: Column, length: int) -> Column:
    """``spans`` (maximal runs of removed bytes) and ``kept`` (the other bytes) of each text."""
    @F.arrow_udf(f"spans {_SPANS}, kept binary")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            spans, kept = [], []
            for text, stretches_ in zip(texts, found):
                text, merged = text.as_py() or b"", []
                starts = sorted((s["start"] + r["start"], s["start"] + r["end"] + length - 1)
                                for s in stretches_.as_py() or () for r in s["repeated"])
                for start, end in starts:
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                edges = [0, *(e for s in merged for e in s.values()), len(text)]
                spans.append(merged)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.StructArray.from_arrays(
                [pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())],
                ["spans", "kept"])
    return run(text, repeated)


def drop_repeats(docs: DataFrame, text_col: str = "text", length: int = 200) -> DataFrame:
    """``docs`` with ``spans`` (removed byte ranges, ``end`` excluded) and ``kept`` (the bytes left).

    A byte goes if any string of ``length`` bytes over it also starts elsewhere, in the same text or
    another one; strings are judged on the given texts and never cross from one text to the next.
    Both copies of a repeat go. Null texts count as empty, texts shorter than ``length`` are kept,
    and rows that repeat lose all their bytes if they are long enough. Columns of ``docs`` named
    ``spans`` or ``kept`` are replaced.

    Equal texts are cut once, and equal stretches are sorted once. A gram with more than ``CROWD``
    different stretches, such as the edge of a passage that very many texts quote, is too much for
    one task: its strings are counted one by one instead.
    """
    folder = new_run_dir(docs.sparkSession, "repeats")
    names = [c for c in docs.columns if c not in ("spans", "kept")]
    text = F.col(text_col).cast("binary")
    long_texts = docs.where(F.octet_length(text) >= length).select(F.unhex(F.md5(text)).alias("text_key"), text.alias("bytes"))
    cut = written(long_texts.mapInArrow(_cut(length), "text_key binary, start int, run int, gram long, print long"), f"{folder}/cut")
    shared = cut.groupBy("gram").count().where("count > 1").select("gram")
    met = written(cut.join(shared, "gram", "left_semi").groupBy("text_key", "start", "run", "gram", "print")
                  .agg(F.count(F.lit(1)).alias("copies")), f"{folder}/met")
    kinds = written(met.groupBy("gram", "print").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("text_key", "start", "run")).alias("one")), f"{folder}/kinds")
    crowds = kinds.groupBy("gram").count().where(F.col("count") > CROWD).select("gram", F.lit(True).alias("crowded"))
    asked = kinds.join(crowds, "gram", "left").groupBy("one.text_key").agg(F.collect_list(F.struct(
        "one.start", "one.run", "gram", "print", "copies", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("asked"))
    found = long_texts.groupBy("text_key").agg(F.first("bytes").alias("bytes")).join(asked, "text_key")
    data = written(found.select("bytes", "asked").mapInArrow(
        _fetch(length), "gram long, print long, copies long, crowded boolean, bytes binary"), f"{folder}/data")

    repeated = f"gram long, print long, repeated {_SPANS}"
    groups = data.where("not crowded").groupBy("gram").agg(F.collect_list(F.struct("gram", "print", "copies", "bytes")).alias("group"))
    sorted_ = groups.select("group").mapInArrow(_sort(length), repeated)
    singles = data.where("crowded").select("gram", "print", "copies", "bytes").mapInArrow(
        _singles(length), "string binary, at int, gram long, print long, copies long")
    twice = singles.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    counted = singles.join(twice, "string", "left_semi").groupBy("gram", "print").agg(F.transform(
        F.collect_list("at"), lambda a: F.struct(a.alias("start"), (a + 1).alias("end"))).alias("repeated"))
    spans = met.join(sorted_.where(F.size("repeated") > 0).unionAll(counted), ["gram", "print"]) \
        .groupBy("text_key").agg(F.collect_list(F.struct("start", "repeated")).alias("found"))
    rows = docs.select(F.struct(*names).alias("row"), F.unhex(F.md5(text)).alias("text_key"))
    left = rows.join(spans, "text_key", "left").select(
        "row", _without(F.col("row")[text_col].cast("binary"), F.col("found"), length).alias("left"))
    return left.select("row.*", "left.*")
