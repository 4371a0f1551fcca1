"""Token ids in bit-packed files.

Every id takes as many bits as the vocabulary needs, the lowest bit first. A file is a sequence
of blocks of 65,536 ids, then a footer in Arrow's stream format with each document's id, first
id and number of ids, each block's place, and the width; the last 8 bytes give the footer's
length. Any document is read by unpacking the blocks it lies in.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logrules.llm.files import located, own_file
from logrules.llm.words import Remembering, WordMemo, portions, settled

BLOCK_IDS = 65_536


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` as a bit string of ``bits`` bits each."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(each.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(data: bytes, n: int, bits: int) -> np.ndarray:
    """The first ``n`` ids of what :func:`pack` made."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", n).astype(np.uint32)
    each = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    return each.astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


class WordTokenizer(Remembering):
    """A tokenizer that drops white space, applied to each distinct word once.

    White space always ends a token, so a text's ids are those of its words in a row.
    """

    #: So many words are encoded at once, which takes half the time of one by one.
    GROUP = 200

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.encode("a b", add_special_tokens=False).ids != self._plain(["a", "b"]):
            raise ValueError(f"{path} keeps white space in its tokens; words can't be encoded apart")
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.mark, self.mark_id = self._rare_word()
        self.words = WordMemo(self._encode, 1_000_000)

    def _plain(self, words: list[str]) -> list[int]:
        return [i for word in words for i in self.tokenizer.encode(word, add_special_tokens=False).ids]

    def _rare_word(self) -> tuple[str, int]:
        """A word with an id of its own that texts hardly hold: a control character, else the last in the vocabulary."""
        vocabulary = (self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size() - 1, -1, -1))
        # A token can have a sign for the end of a word after its letters.
        letters = (found[0] for token in vocabulary if (found := re.search(r"[^\W\d_]+", token)))
        for word in chain("\x01\x02\x03\x04", letters):
            if len(ids := self._plain([word])) == 1:
                return word, ids[0]
        raise ValueError("no word has an id of its own")

    def _encode(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word. A rare word stands between neighbours, so its id shows where each one ends."""
        groups = [words[i:i + self.GROUP] for i in range(0, len(words), self.GROUP)]
        between = f" {self.mark} "
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([between.join(g) for g in groups],
                                                                         add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = (4 * np.flatnonzero(ids == self.mark_id)).tolist()
            if len(ends) == len(group) - 1:
                data = ids.tobytes()
                yield from (data[i:j] for i, j in zip([0, *(e + 4 for e in ends)], [*ends, len(data)]))
            else:  # the rare word is among them
                yield from (np.array(self._plain([word]), "<u4").tobytes() for word in group)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts, four bytes each."""
        self.take_room()
        lists = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = lists.flatten().dictionary_encode()
        # A row per word in the order of the texts, so their bytes lie in a row.
        ids = pa.array(self.words.each(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(words.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[np.frombuffer(lists.buffers()[1], np.int32)[:len(texts) + 1]].tolist()
        return [bytes(memoryview(data or b"")[i:j]) for i, j in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def tokenizer_of(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept with what it remembers between the tasks of a worker."""
    return WordTokenizer(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids in ascending order of ``doc_id``.

    Returns one row per file: ``part`` (ascending with ``doc_id``), ``path``, ``start`` (ids in all
    files before it) and ``n_ids``. Null and empty texts have the end id alone; null ids come first;
    rows of one id are ordered by a hash of the text; an empty table writes no file.
    """
    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("tie"),
                          F.col(text_col).alias("text")) \
        .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, path, out = tokenizer_of(tokenizer_path), None, None
        doc_ids, counts, blocks, rest = [], [], [0], b""
        for batch in batches:
            if out is None and batch.num_rows:
                path = own_file(folder, ".ids")
                store, name = located(path)
                out = store.open_output_stream(name)
            encoded = (ids + end for part in portions(batch.column(1), 4_000_000) for ids in tokenizer.encode(part))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded):
                doc_ids.append(doc_id)
                counts.append(len(ids) // 4)
                rest += ids
                whole = len(rest) // 4 // BLOCK_IDS
                for k in range(whole):
                    data = pack(np.frombuffer(rest, "<u4", BLOCK_IDS, 4 * BLOCK_IDS * k), tokenizer.bits)
                    out.write(data)
                    blocks.append(blocks[-1] + len(data))
                rest = rest[4 * BLOCK_IDS * whole:]
        if out is None:
            return
        data = pack(np.frombuffer(rest, "<u4"), tokenizer.bits)
        out.write(data)
        blocks.append(blocks[-1] + len(data))
        footer = pa.BufferOutputStream()
        row = pa.record_batch([pa.array([v]) for v in (doc_ids, counts, blocks, tokenizer.bits)],
                              ["doc_ids", "counts", "blocks", "bits"])
        with pa.ipc.new_stream(footer, row.schema) as writer:
            writer.write_batch(row)
        out.write(tail := footer.getvalue())
        out.write(struct.pack("<Q", len(tail)))
        out.close()
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [path],
                                          "n_ids": [sum(counts)]})

    files = settled(ordered.mapInArrow(write, "part long, path string, n_ids long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("part", "path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids")


class TokenFile:
    """Random access to one file."""

    def __init__(self, path: str):
        store, name = located(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        tail, = struct.unpack("<Q", self.file.read_at(8, size - 8))
        row = pa.ipc.open_stream(self.file.read_at(tail, size - 8 - tail)).read_next_batch()
        self.doc_ids, counts, blocks, self.bits = (c[0].as_py() for c in row.columns)
        self.blocks, self.ends = np.array(blocks), np.cumsum(np.array(counts, dtype=np.int64))
        self.starts = self.ends - counts
        self.at, self.held = -1, np.zeros(0, np.uint32)

    def _block(self, k: int) -> np.ndarray:
        if k != self.at:
            n = min(BLOCK_IDS, int(self.ends[-1]) - k * BLOCK_IDS)
            data = self.file.read_at(int(self.blocks[k + 1] - self.blocks[k]), int(self.blocks[k]))
            self.at, self.held = k, unpack(data, n, self.bits)
        return self.held

    def ids(self, i: int) -> np.ndarray:
        """All ids of the ``i``-th document."""
        first, end = int(self.starts[i]), int(self.ends[i])
        return np.concatenate([self._block(k)[max(0, first - k * BLOCK_IDS):end - k * BLOCK_IDS]
                               for k in range(first // BLOCK_IDS, (end - 1) // BLOCK_IDS + 1)])


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                sums = [zlib.crc32(file.ids(i).astype("<u4")) for i in range(len(file.doc_ids))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids, pa.int64()), pa.array(file.starts + start),
                     pa.array(file.ends - file.starts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.select("path", "start").repartition(max(1, files.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
