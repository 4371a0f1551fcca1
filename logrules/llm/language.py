"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. A word's
probability in a language is the sum over all ways to cut it into pieces, computed by the
forward algorithm; a text's is the product over its words. Words are scored once and
remembered, so the cost follows the number of distinct words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrules.llm.words import Remembering, Substrings, WordMemo, bounded_sample, by_length, portions, settled

UNDETERMINED = "und"
#: Probability of a character outside the vocabulary, the same in every language.
UNKNOWN = 1e-7
_LETTERS = re.compile(r"[^\W\d_]+")


def letter_pieces(model_file: str) -> list[str]:
    """The vocabulary's pieces made of letters, lower-cased, with ``▁`` for the start of a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not model.is_byte(i)}
    return sorted(p for p in pieces if p.lstrip("▁").isalpha() and "▁" not in p[1:]) + ["▁"]


def _cores(word: str) -> list[str]:
    return ["▁" + run for run in _LETTERS.findall(word.lower()) if any(map(str.isalpha, run))]


def _log_sum(a: float, b: float) -> float:
    """Log of the sum of two numbers given by their logs."""
    low, high = sorted((a, b))
    return high + math.log1p(math.exp(low - high)) if low > -math.inf else high


def _expected_counts(word: str, prob: dict[str, float], longest: int) -> Iterator[tuple[str, float]]:
    """How often each piece occurs in ``word``, averaged over its segmentations by probability."""
    n = len(word)
    cuts = [(i, j, math.log(p)) for i in range(n) for j in range(i + 1, min(n, i + longest) + 1)
            if (p := prob.get(word[i:j], UNKNOWN if j == i + 1 else 0.0))]
    forward, backward = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
    for i, j, p in cuts:
        forward[j] = _log_sum(forward[j], forward[i] + p)
    for i, j, p in reversed(cuts):
        backward[i] = _log_sum(backward[i], backward[j] + p)
    for i, j, p in cuts:
        yield word[i:j], math.exp(forward[i] + p + backward[j] - forward[n])


def fit_languages(labelled: DataFrame, model_file: str, fit_rows: int = 4000, rounds: int = 2,
                  key: str = "doc_id") -> tuple[list[str], dict[str, tuple[float, ...]]]:
    """Piece probabilities per language from ``text`` and ``lang`` of a bounded sample of rows.

    Returns the languages in order and a map from piece to its probability in each. Its size is
    bounded by the vocabulary. ``fit_rows`` is about how many rows are read; expected piece
    counts are refined ``rounds`` times.
    """
    sample = bounded_sample(labelled.where("text is not null and lang is not null"), key, fit_rows)
    words = settled(sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
                    .where("word != ''").groupBy("lang", "word").count())
    pieces = letter_pieces(model_file)
    known, longest = set(pieces), max(map(len, pieces))
    langs = sorted(r.lang for r in words.select("lang").distinct().collect())
    model = {lang: dict.fromkeys(pieces, 1 / len(pieces)) for lang in langs}
    for _ in range(rounds):
        def count(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            sums: dict[tuple[str, str], float] = {}
            for b in batches:
                for lang, word, n in zip(*(c.to_pylist() for c in b.columns)):
                    for piece, share in _expected_counts("▁" + word, model[lang], longest):
                        sums[lang, piece] = sums.get((lang, piece), 0.0) + n * share
            rows = [(*k, v) for k, v in sums.items() if k[1] in known]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.string(), pa.string(), pa.float64()))], ["lang", "piece", "n"])

        counts = words.mapInArrow(count, "lang string, piece string, n double") \
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()
        found = {lang: {r.piece: r.n for r in counts if r.lang == lang} for lang in langs}
        model = {lang: {p: (n.get(p, 0.0) + 0.05) / (sum(n.values()) + 0.05 * len(pieces)) for p in pieces}
                 for lang, n in found.items()}
    return langs, {p: tuple(model[lang][p] for lang in langs) for p in pieces}


class LanguageScorer(Remembering):
    """Log-likelihood of texts in each language."""

    #: Characters after which sums are brought back to the range of a double.
    RESCALE = 8

    def __init__(self, langs: list[str], pieces: dict[str, tuple[float, ...]]):
        self.langs, self.pieces = langs, pieces
        self.table = Substrings(list(pieces))
        # The last row stands for no piece.
        self.prob = np.array([*pieces.values(), (0.0,) * len(langs)]).reshape(len(pieces) + 1, len(langs))
        self.cores = WordMemo(self._forward, 300_000)
        self.memo = WordMemo(self._words, 500_000)

    def __reduce__(self):
        return LanguageScorer, (self.langs, self.pieces)

    def _forward(self, words: list[str]) -> list[bytes]:
        """Log of the probability summed over all segmentations in each language, then a 1 for the count."""
        out = [b""] * len(words)
        for group in by_length(words):
            part = [words[i] for i in group]
            ends = np.array([len(w) for w in part])
            sums = np.zeros((ends.max() + 1, len(part), len(self.langs)))
            sums[0] = 1
            scale, logs = np.zeros(sums.shape[1:]), np.zeros(sums.shape[1:])
            for k, numbers in enumerate(found := self.table.find(part), 1):
                if k == 1:
                    unknown = np.where(numbers < 0, UNKNOWN, 0.0)[:, :, None]
            for start in range(ends.max() + 1):
                if start and start % self.RESCALE == 0:
                    reached = sums[start:start + self.table.longest + 1]
                    top = reached.max(axis=0)
                    top[top == 0] = 1  # words that ended before
                    reached /= top
                    scale += np.log(top)
                if (ended := np.flatnonzero(ends == start)).size:
                    logs[ended] = np.log(sums[start, ended]) + scale[ended]
                if start == ends.max():
                    break
                sums[start + 1] += sums[start] * unknown[start]
                for k, numbers in enumerate(found, 1):
                    if start < len(numbers) and (hit := np.flatnonzero(numbers[start] >= 0)).size:
                        sums[start + k, hit] += sums[start, hit] * self.prob[numbers[start, hit]]
            for i, row in zip(group, np.column_stack([logs, np.ones(len(part))])):
                out[i] = row.tobytes()
        return out

    def _words(self, words: list[str]) -> list[bytes]:
        cores = [_cores(w) for w in words]
        return [np.frombuffer(b).reshape(-1, len(self.langs) + 1).sum(axis=0).tobytes()
                if len(b) > 8 * len(self.langs) + 8 or not b else b for b in self.cores.joined(cores)]

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its posterior probability."""
        self.take_room()
        out = []
        for data in self.memo.joined([t.split() for t in texts]):
            *sums, letters = np.frombuffer(data).reshape(-1, len(self.langs) + 1).sum(axis=0)
            if not sums or not letters:
                out.append((UNDETERMINED, 0.0))
                continue
            best = int(np.argmax(sums))
            out.append((self.langs[best], float(1 / np.exp(np.maximum(np.array(sums) - sums[best], -700)).sum())))
        return out


def predict_language(docs: DataFrame, langs: list[str], pieces: dict[str, tuple[float, ...]],
                     text_col: str = "text") -> Column:
    """The struct column ``lang_pred``, ``score`` (0 to 1), predicted from the whole text alone.

    A text that is null or has no letter gets ``und`` and 0. Equal texts get equal results.
    """
    # The model is bounded by its vocabulary; as a broadcast it keeps its word memo between tasks.
    scorer = docs.sparkSession.sparkContext.broadcast(LanguageScorer(langs, pieces))

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [f for part in portions(texts) for f in scorer.value.predict(part)]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["lang_pred", "score"])

    return predict(docs[text_col])
