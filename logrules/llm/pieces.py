"""SentencePiece encoding by a streaming Viterbi search, and decoding.

The likeliest cut of a text into pieces is found from left to right. Only a window as long as
the longest piece is kept: as soon as all surviving paths pass through one boundary, the ids
before it are final and leave the search. No piece holds a space after another character, so
all paths meet before every such space; what lies between two of them is encoded once per
distinct string and remembered.

Unigram models bring the log-probabilities of their pieces. BPE models only rank their pieces;
a rank r then counts as the log-probability -log(r) of Zipf's law. Their ids are the likeliest
cut, which may differ from the result of the model's merges; decoding gives back the same text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from logrules.llm.words import Remembering, Substrings, WordMemo, by_length, portions

SPACE = "▁"
#: Stands for a text's own ``▁``, which is no space. No valid text holds this character.
_SIGN = "\udc00"
_UNITS = re.compile(r" *[^ \n]+| +|\n")


class PieceModel(Remembering):
    """Pieces and scores of a model file with byte fallback."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(n)]
        self.bytes = {i: int(self.pieces[i][1:-1], 16) for i in range(n) if model.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        normal = [i for i in range(n) if i not in self.bytes and not (
            model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) and model.get_score(i) > -1e8]
        scores = [model.get_score(i) for i in normal]
        if all(s == round(s) for s in scores):  # ranks, not log-probabilities
            scores = [-math.log(1 - s) for s in scores]
        self.scores = {self.pieces[i]: (s, i) for i, s in zip(normal, scores)}
        if any(SPACE in p.lstrip(SPACE) for p in self.scores):
            raise ValueError("pieces with a space after another character are not supported")
        self.longest = max(map(len, self.scores))
        self.unknown = min(scores) - 10
        # Beginnings of pieces lead to None, so a search can stop where no piece goes on.
        self.steps = {p[:k]: None for p in self.scores for k in range(1, len(p))} | self.scores
        self.pairs = {p[k:k + 2] for p in self.scores for k in range(len(p) - 1)}
        self.table = Substrings(list(self.scores))
        self.score_of, self.id_of = (np.array(x) for x in zip(*self.scores.values()))
        self.parts = WordMemo(self._parts, 350_000)
        self.memo = WordMemo(self._units, 500_000)

    def segments(self, chars: str) -> Iterator[int]:
        """Ids of the likeliest cut of ``chars``, given out as soon as they are final.

        A character that no piece covers has the id -1 - its position.
        """
        steps, longest, n = self.steps, self.longest, len(chars)
        window = 4 * longest
        # Per end, counted from the last final boundary: best score, start and id of its last piece.
        done, score, start_of, piece_of = 0, [0.0], [0], [0]
        for start in range(n):
            at = start - done
            if len(score) <= at + longest:
                more = min(n - done + 1, at + window + 1) - len(score)
                score += [-math.inf] * more
                start_of += [0] * more
                piece_of += [0] * more
            base = score[at]
            if steps.get(chars[start]) is None and base + self.unknown > score[at + 1]:
                score[at + 1], start_of[at + 1], piece_of[at + 1] = base + self.unknown, at, -1 - start
            for end in range(start + 1, min(n, start + longest) + 1):
                found = steps.get(chars[start:end], 0)
                if found:
                    total = base + found[0]
                    if total > score[end - done]:
                        score[end - done], start_of[end - done], piece_of[end - done] = total, at, found[1]
                elif found == 0:
                    break
            if start == n - 1:
                ends = {n - done}
            elif at >= window and at % longest == 0:
                ends = {e for e in range(at + 1, len(score)) if score[e] > -math.inf}
            else:
                continue
            while len(ends) > 1:  # follow the open paths back until they share one boundary
                ends.remove(last := max(ends))
                ends.add(start_of[last])
            ids, at = [], (meet := ends.pop())
            while at:
                ids.append(piece_of[at])
                at = start_of[at]
            yield from reversed(ids)
            done += meet
            score, piece_of = score[meet:], piece_of[meet:]
            start_of = [s - meet for s in start_of[meet:]]

    def _part(self, part: str) -> bytes:
        ids = []
        for i in self.segments(part):
            if i >= 0:
                ids.append(i)
            else:  # a character outside the vocabulary, byte by byte
                char = part[-1 - i].replace(SPACE, " ").replace(_SIGN, SPACE)
                ids.extend(self.byte_ids[b] for b in char.encode())
        return np.array(ids, dtype="<i4").tobytes()

    def _parts(self, parts: list[str]) -> list[bytes]:
        """The same search over many short strings side by side; long ones and unknown characters go one by one."""
        out = [b""] * len(parts)
        for group in by_length(parts):
            long = [i for i in group if len(parts[i]) > 4 * self.longest]
            for i in long:
                out[i] = self._part(parts[i])
            if not (group := group[:len(group) - len(long)]):
                continue
            ends = np.array([len(parts[i]) for i in group])
            score = np.full((ends.max() + 1, len(group)), -np.inf)
            start_of, piece_of = np.zeros(score.shape, np.int64), np.full(score.shape, -1)
            score[0] = 0
            found = self.table.find([parts[i] for i in group])
            for start in range(ends.max()):
                lost = np.flatnonzero(found[0][start] < 0)
                total = score[start, lost] + self.unknown
                better = total > score[start + 1, lost]
                score[start + 1, lost[better]], start_of[start + 1, lost[better]] = total[better], start
                piece_of[start + 1, lost[better]] = -1
                for k, numbers in enumerate(found, 1):
                    if start < len(numbers) and (hit := np.flatnonzero(numbers[start] >= 0)).size:
                        total = score[start, hit] + self.score_of[numbers[start, hit]]
                        better = total > score[start + k, hit]
                        hit, total = hit[better], total[better]
                        score[start + k, hit], start_of[start + k, hit] = total, start
                        piece_of[start + k, hit] = self.id_of[numbers[start, hit]]
            for column, (i, end) in enumerate(zip(group, ends.tolist())):
                starts, pieces, ids = start_of[:, column].tolist(), piece_of[:, column].tolist(), []
                while end:
                    ids.append(pieces[end])
                    end = starts[end]
                out[i] = self._part(parts[i]) if -1 in ids else np.array(ids[::-1], dtype="<i4").tobytes()
        return out

    def _units(self, units: list[str]) -> list[bytes]:
        """Cut where no piece holds both neighbours, since every path passes there, and search the parts."""
        pairs, cut = self.pairs, []
        for unit in units:
            chars = unit.replace(SPACE, _SIGN).replace(" ", SPACE)
            cuts = [0, *(i for i in range(1, len(chars)) if chars[i - 1:i + 1] not in pairs), len(chars)]
            cut.append([chars[i:j] for i, j in zip(cuts, cuts[1:])])
        return self.parts.joined(cut)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts; none for an empty one."""
        self.take_room()
        return [np.frombuffer(b, "<i4") for b in self.memo.joined(
            [_UNITS.findall(" " + t) if t else [] for t in texts])]


@lru_cache(maxsize=2)
def model_of(path: str) -> PieceModel:
    """The model of a file, kept with what it remembers between the tasks of a worker."""
    return PieceModel(path)


@lru_cache(maxsize=2)
def _piece_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a model's ids stand for in UTF-8: all bytes in a row, and each id's start and length."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = ((model.is_byte(i), model.id_to_piece(i)) for i in range(model.get_piece_size()))
    found = [bytes([int(p[1:-1], 16)]) if byte else p.replace(SPACE, " ").encode() for byte, p in pieces]
    lengths = np.array([len(f) for f in found])
    return np.frombuffer(b"".join(found), np.uint8), np.cumsum(lengths) - lengths, lengths


def decode(ids: np.ndarray, path: str) -> str:
    """The text that was encoded."""
    data, starts, lengths = _piece_bytes(path)
    size = lengths[ids]
    ends = np.cumsum(size)
    places = np.repeat(starts[ids] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
    return data[places].tobytes()[1:].decode()


def _lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.zeros(0, "<i4")])))


def encode_pieces(text: Column, model_path: str) -> Column:
    """The struct ``ids`` (of the whole text) and ``restored`` (whether they decode to the same text).

    Null and empty texts have no ids, equal texts equal ones.
    """
    @F.arrow_udf("ids array<int>, restored boolean")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = model_of(model_path)
        for texts in batches:
            ids, restored = [_lists([])], []
            for part in portions(texts):
                ids.append(_lists(found := model.encode(part)))
                restored += [decode(i, model_path) == t for i, t in zip(found, part)]
            yield pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.array(restored, pa.bool_())],
                                             ["ids", "restored"])
    return run(text)


def decode_pieces(ids: Column, model_path: str) -> Column:
    """The text of an array of ids; null ids give null."""
    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.array([decode(x.values.to_numpy(), model_path) if x.is_valid else None for x in lists],
                           pa.string())
    return run(ids)
