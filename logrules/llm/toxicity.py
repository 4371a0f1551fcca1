"""Toxicity from a weighted lexicon, matched in disguised spellings too.

Texts are folded first: lower case, look-alike letters of other alphabets and digits or signs
used as letters become plain letters. One Aho-Corasick pass over the folded text finds the
lexicon's terms at word starts; a term inside an exception phrase doesn't count. The weights
found are summed and set against the length of the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrules.llm.words import bounded_sample, settled

#: Cyrillic and Greek letters that look like Latin ones, then digits and signs used as letters.
#: A 1 stands for i or l, so these two fold together.
FOLDED = str.maketrans("авекмнорстухіјѕԁԛԝαβεικνορτυχ03457@$1l", "abekmhopctyxijsdqwabeikvoptuxoeastasii")
_SIGNS = re.compile(r"^[\W\d_]+")


def fold(text: str | None) -> str:
    """``text`` with disguises undone, of the same length save for rare capitals that grow."""
    return (text or "").lower().translate(FOLDED)


def _words(text: str | None) -> list[str]:
    """Folded words without the signs they begin with, such as quotes and brackets."""
    return [_SIGNS.sub("", word) for word in fold(text).split()]


def _terms(text: str | None, shortest: int, longest: int) -> set[str]:
    """Stems a lexicon could hold: the beginnings of the text's words."""
    found = set()
    for word in set(_words(text)):
        n = next((i for i, c in enumerate(word[:longest]) if not c.isalpha()), min(len(word), longest))
        found.update(word[:k] for k in range(shortest, n + 1))
    return found


def _phrases(text: str | None, terms: set[str], longest: int) -> set[str]:
    """Words that begin with one of ``terms``, each with the word before and with the word after it."""
    words, found = _words(text), set()
    for i, word in enumerate(words):
        if any(word[:k] in terms for k in range(1, longest + 1)):
            found.update(" ".join(pair) for pair in (words[i - 1:i + 1] if i else [], words[i:i + 2]) if len(pair) == 2)
    return found


class ToxicityLexicon:
    """Terms with weights, exception phrases and the score at which a text counts as toxic."""

    def __init__(self, weights: dict[str, float], cut: float = 1.0, exceptions: tuple[str, ...] = ()):
        self.weights, self.cut, self.exceptions = weights, cut, exceptions
        self.automaton = ahocorasick.Automaton()
        for phrase in {*weights, *map(fold, exceptions)}:
            self.automaton.add_word(phrase, phrase)
        if weights or exceptions:
            self.automaton.make_automaton()

    def __reduce__(self):
        return ToxicityLexicon, (self.weights, self.cut, self.exceptions)

    def strength(self, text: str | None) -> float:
        """Summed weight of the terms in ``text`` over the logarithm of its length."""
        if not self.weights or not text:
            return 0.0
        folded, hits, harmless = fold(text), [], []
        for end, phrase in self.automaton.iter(folded):
            start = end - len(phrase) + 1
            if start and folded[start - 1].isalpha():
                continue
            if weight := self.weights.get(phrase):
                hits.append((start, end, weight))
            else:
                harmless.append((start, end))
        # Of stems that start at one place the heaviest counts.
        best: dict[int, float] = {}
        spans = iter(sorted(harmless))
        span = next(spans, None)
        for start, end, weight in sorted(hits):
            while span and span[1] < start:
                span = next(spans, None)
            if not (span and span[0] <= start and end <= span[1]):
                best[start] = max(best.get(start, 0.0), weight)
        return sum(best.values()) / math.log2(8 + len(folded))

    def score(self, text: str | None) -> float:
        """Between 0 and 1; 0.5 at the cut, 0 for a text without any term."""
        s = self.strength(text)
        return s / (s + self.cut)


def _one_per_passage(sample: DataFrame) -> DataFrame:
    """Leaves out copies and near copies: texts of one label whose smallest hash of a word pair is the same."""
    words = F.split(F.lower("text"), r"\s+")
    # Zipped, since a lambda that reads the word list would split the text anew for every word.
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda w, after: F.xxhash64(w, after))
    return sample.withColumn("passage", F.array_min(pairs)).dropDuplicates(["toxic", "passage"]).drop("passage")


def fit_lexicon(labelled: DataFrame, fit_rows: int = 8000, shortest: int = 3, longest: int = 12,
                key: str = "doc_id", harmless_texts: int = 5) -> ToxicityLexicon:
    """Learn terms and weights from ``text`` and ``toxic`` (0 or 1) of about ``fit_rows`` rows.

    A term is a word beginning of ``shortest`` to ``longest`` letters whose log odds between toxic
    and other texts, its weight, exceed 3 and can't be chance (a log-likelihood ratio of 30 leaves
    less than one false term among a million). A word pair with a term is an exception if at least
    ``harmless_texts`` texts that aren't toxic hold it and it is commoner in these than in toxic ones.
    Rows with a null text or label are left out.
    """
    sample = settled(_one_per_passage(bounded_sample(
        labelled.where("text is not null and toxic is not null"), key, fit_rows)
        .select((F.col("toxic") > 0).cast("int").alias("toxic"), "text")))

    def counted(found: Callable[[str], set[str]]) -> DataFrame:
        """Toxic (``bad``) and other (``good``) texts that hold each string."""
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: tuple[Counter, Counter] = (Counter(), Counter())
            for b in batches:
                for toxic, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                    sums[toxic].update(found(text))
            for toxic, terms in enumerate(sums):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(terms), pa.string()), pa.array([n * toxic for n in terms.values()], pa.int64()),
                     pa.array([n * (1 - toxic) for n in terms.values()], pa.int64())], ["term", "bad", "good"])
        return sample.mapInArrow(count, "term string, bad long, good long").groupBy("term") \
            .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))

    texts = dict(sample.groupBy("toxic").count().collect())
    bad, good = texts.get(1, 0), texts.get(0, 0)
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    seen, total = F.col("bad") + F.col("good"), max(1, bad + good)
    part = lambda n, all_of: F.when(n > 0, n * F.log(n * total / (seen * all_of))).otherwise(0.0)
    terms = counted(lambda text: _terms(text, shortest, longest)) \
        .where((odds > 3) & (2 * (part(F.col("bad"), bad) + part(F.col("good"), good)) > 30)) \
        .select("term", "bad", odds.alias("odds")).collect()
    # Of beginnings that occur in the same texts only the longest is kept.
    longer = {(r.term[:-1], r.bad) for r in terms}
    chosen = {r.term: r.odds for r in terms if (r.term, r.bad) not in longer}
    held = set(chosen)
    exceptions = tuple(r.term for r in counted(lambda text: _phrases(text, held, longest))
                       .where((F.col("good") >= harmless_texts) & (odds < 0)).select("term").collect())
    # At a cut of 1 a score s comes from the strength s / (1 - s).
    scored = sample.select(toxicity(sample, ToxicityLexicon(chosen, exceptions=exceptions)).alias("score"), F.col("toxic") > 0).collect()
    ranked = sorted((s / (1 - s), toxic) for s, toxic in scored)
    # The cut with the fewest wrong texts, half-way to the next strength below it.
    wrong = sum(not toxic for _, toxic in ranked)
    best, cut = (wrong + 1, 1.0)
    for i, (strength, toxic) in enumerate(ranked):
        below = ranked[i - 1][0] if i else 0.0
        if strength > below and wrong < best:
            best, cut = wrong, (strength + below) / 2
        wrong += 1 if toxic else -1
    return ToxicityLexicon(chosen, cut, exceptions)


def toxicity(docs: DataFrame, lexicon: ToxicityLexicon, text_col: str = "text") -> Column:
    """Score of the whole text, 0 to 1; null and empty texts get 0, equal texts equal scores."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)  # bounded by the sample it was learned from

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())
    return run(docs[text_col])
