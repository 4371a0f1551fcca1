"""Words of a text, results remembered per word, bounded samples and settled tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrules.session import scratch_root

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null. Builds strings only, never a list of all words."""
    marks = F.regexp_replace(text, WORD, "x")
    return F.coalesce(F.length(F.translate(marks, SPACES, "")), F.lit(0)).cast("long")


class WordMemo(dict):
    """Bytes computed once per distinct word.

    ``make`` gets a list of unseen words and returns bytes for each. The memo is emptied
    when it would pass ``limit`` words, and words of more than ``LONGEST`` characters are not
    kept, so memory stays bounded whatever the corpus holds; frequent words are back after one
    more computation.
    """

    LONGEST = 64

    def __init__(self, make: Callable[[list[str]], Iterable[bytes]], limit: int):
        super().__init__()
        self.make, self.limit = make, limit

    @contextmanager
    def _holding(self, words: Collection[str]) -> Iterator[None]:
        """All of ``words``, which are distinct, can be looked up inside."""
        unseen = [w for w in words if w not in self]
        if len(self) + len(unseen) > self.limit:
            self.clear()
            unseen = list(words)
        self.update(zip(unseen, self.make(unseen)))
        yield
        for word in unseen:
            if len(word) > self.LONGEST:
                del self[word]

    def each(self, words: list[str]) -> list[bytes]:
        """The bytes of each of ``words``, which are distinct; each is looked up once, as most of the time goes there."""
        found = list(map(self.get, words))
        if unseen := [w for w, data in zip(words, found) if data is None]:
            made = list(self.make(unseen))
            if len(self) + len(unseen) > self.limit:
                self.clear()
            self.update((w, data) for w, data in zip(unseen, made) if len(w) <= self.LONGEST)
            new = iter(made)
            found = [next(new) if data is None else data for data in found]
        return found

    def joined(self, lists: list[list[str]]) -> list[bytes]:
        """For each list, the bytes of its words in order as one string."""
        with self._holding({w for words in lists for w in words}):
            return [b"".join(map(self.__getitem__, words)) for words in lists]


class Remembering:
    """Something that keeps word memos between the tasks of a worker, which has room for those of one task.

    A worker outlives the step that started it. Without :meth:`take_room` the memos of every
    earlier step would stay beside those of the current one.
    """

    _last_task: WeakKeyDictionary[Remembering, int] = WeakKeyDictionary()

    def memos(self) -> list[WordMemo]:
        return [m for m in vars(self).values() if isinstance(m, WordMemo)]

    def take_room(self) -> None:
        """Empty the memos that the current task has not used, other than this object's own."""
        task = context.taskAttemptId() if (context := TaskContext.get()) else -1
        if self._last_task.get(self) != task:
            for other, last in list(self._last_task.items()):
                if other is not self and last != task:
                    for memo in other.memos():
                        memo.clear()
                    del self._last_task[other]
            self._last_task[self] = task


def portions(texts: pa.Array, chars: int = 1_000_000) -> Iterator[list[str]]:
    """The texts of an Arrow batch, null as empty, in lists of about ``chars`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held


class Substrings:
    """Finds where the pieces of a vocabulary occur in many short words at once."""

    _STEP = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces), default=1)
        hashes = np.zeros(len(pieces), np.uint64)
        lengths = np.array([len(p) for p in pieces])
        for k, codes in enumerate(self._codes(pieces).T, 1):
            hashes = np.where(lengths >= k, hashes * self._STEP + codes, hashes)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    @staticmethod
    def _codes(words: list[str]) -> np.ndarray:
        width = max(map(len, words), default=0)
        data = "".join(w.ljust(width, "\0") for w in words).encode("utf-32-le", "surrogatepass")
        return np.frombuffer(data, "<u4").reshape(len(words), width).astype(np.uint64)

    def find(self, words: list[str]) -> list[np.ndarray]:
        """For each length from 1 on, the number of the piece that starts at (position, word), or -1."""
        codes, found = self._codes(words).T, []
        hashes = np.zeros_like(codes)
        for k in range(1, min(self.longest, len(codes)) + 1):
            hashes = hashes[:len(codes) - k + 1] * self._STEP + codes[k - 1:]
            at = np.nonzero(self.maybe[hashes >> np.uint64(44)])
            place = np.minimum(np.searchsorted(self.hashes, asked := hashes[at]), len(self.hashes) - 1)
            numbers = np.full(hashes.shape, -1, np.int32)
            numbers[at] = np.where(self.hashes[place] == asked, self.order[place], -1)
            found.append(numbers)
        return found


def by_length(words: list[str], size: int = 4096, cells: int = 1 << 18) -> Iterator[list[int]]:
    """Positions of ``words`` in groups of similar length, of ``size`` words and about ``cells`` characters at most."""
    group = []
    for i in sorted(range(len(words)), key=lambda i: len(words[i])):
        if group and (len(group) == size or (len(group) + 1) * len(words[i]) > cells):
            yield group
            group = []
        group.append(i)
    if group:
        yield group


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if there are fewer), chosen by a hash of ``key``."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int((1 << 30) * rows / total))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the session's shared checkpoint folder."""
    sc = df.sparkSession.sparkContext
    folder = scratch_root(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
