"""Quality rules whose thresholds follow the data.

Five counts per text are turned into shares. For each language and source a quantile sketch of
every share is built in one pass; sketches merge, so a small group falls back to all sources of
its language, and then to all texts. A text is dropped if a share lies far outside what is usual
for its group. Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrules.llm.words import SPACES, WORD, settled

#: Texts with fewer words, or with a larger share of words in repeated passages, always fail.
LEAST_WORDS, MOST_REPEATED, PASSAGE_WORDS = 20, 0.3, 8
#: Share -> how far above the median a text may always lie, however alike its group is.
SLACK = {"symbol_share": 0.04, "line_share": 0.4, "word_length": 3.0}
#: Lower half-widths above the median that a share may reach.
SPREADS = 8.0
#: Texts a group needs for thresholds of its own.
GROUP_ROWS = 200
SYMBOLS = "#*$%&|<>"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words of the array ``words`` that lie in a passage of 8 words found twice or more in it.

    Passages are compared by a 64-bit hash. Sorting them brings equal ones together, so the work
    grows as n log n even for a text that repeats itself throughout.
    """
    starts = F.sequence(F.lit(1), F.size(words) - (PASSAGE_WORDS - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, PASSAGE_WORDS)))
    ordered = lambda h: F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    again = lambda s: F.filter(s, lambda e, i: (e.x == F.get(s, i - 1).x) | (e.x == F.get(s, i + 1).x))
    places = lambda s: F.array_sort(F.transform(again(s), lambda e: e.i))
    covered = lambda p: F.aggregate(
        F.transform(p, lambda at, i: F.least(F.lit(PASSAGE_WORDS), F.coalesce(
            F.get(p, i + 1) - at, F.lit(PASSAGE_WORDS)))), F.lit(0), lambda a, b: a + b)
    count = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
        _let(ordered(h), lambda s: _let(places(s), covered))))
    return F.when(F.size(words) > PASSAGE_WORDS, count).otherwise(0).cast("long")


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
             source_col: str = "source") -> DataFrame:
    """The counts behind the rules, one row per text; see :func:`judge`."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    left = lambda signs: F.length(F.translate(text, signs, "")).cast("long")
    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    raw = docs.select(
        F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
        F.xxhash64(id_col, text_col).alias("key"), left(SPACES).alias("word_chars"),
        (F.length(text) - left(SYMBOLS)).alias("n_symbols"),
        _let(worded, lambda l: F.struct(F.size(l).cast("long").alias("all"),
                                        (F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("dup"))).alias("lines"),
        _let(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), lambda w: F.struct(
            F.size(w).cast("long").alias("all"), repeated_words(w).alias("repeated"))).alias("words"))
    return raw.select(
        "doc_id", "lang", "source", "key", F.col("words.all").alias("n_words"), "word_chars", "n_symbols",
        F.col("lines.all").alias("n_lines"), F.col("lines.dup").alias("n_dup_lines"),
        F.col("words.repeated").alias("n_repeat_words"))


def judge(docs: DataFrame, **columns) -> DataFrame:
    """Counts and verdict per row of ``docs``.

    ``base_failed`` marks texts that are too short or mostly repeat themselves. ``kept`` is false
    for them, and for texts with a share beyond their group's threshold: the median plus 8 times
    the distance from the lower quartile to it, and at least the median plus the share's slack.
    Thresholds come from the lower half, so junk widens none unless it is the greater part.

    A null text has no words and fails; null languages and sources form groups of their own;
    equal rows get equal verdicts; an empty table gives an empty result; other columns are not read.
    """
    base = settled(measured(docs, **columns).withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                   | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
                   .withColumn("symbol_share", F.col("n_symbols") / F.greatest("word_chars", F.lit(1)))
                   .withColumn("line_share", F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)))
                   .withColumn("word_length", F.col("word_chars") / F.greatest("n_words", F.lit(1))))
    own = settled(base.where("not base_failed").groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("rows"), *[F.kll_sketch_agg_double(F.col(c)).alias(c) for c in SLACK]))
    merged = [F.sum("rows").alias("rows"), *[F.kll_merge_agg_double(c).alias(c) for c in SLACK]]
    wider = own.groupBy("lang").agg(*merged).select(F.col("lang").alias("l"), F.struct("rows", *SLACK).alias("by_lang"))
    widest = own.agg(*merged).select(F.struct(*SLACK).alias("overall"))
    groups = own.select("lang", "source", F.struct("rows", *SLACK).alias("own")) \
        .join(wider, F.col("lang").eqNullSafe(F.col("l"))).join(F.broadcast(widest))
    bounds = []
    for share, slack in SLACK.items():
        sketch = F.when(F.col("own.rows") >= GROUP_ROWS, F.col("own")[share]) \
            .when(F.col("by_lang.rows") >= GROUP_ROWS, F.col("by_lang")[share]).otherwise(F.col("overall")[share])
        low, mid = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5))
        bounds.append((mid + F.greatest(F.lit(slack), SPREADS * (mid - low))).alias(f"most_{share}"))
    limits = groups.select(F.col("lang").alias("l"), F.col("source").alias("s"), *bounds)
    usual = F.lit(True)
    for share in SLACK:
        usual = usual & (F.col(share) <= F.col(f"most_{share}"))
    return base.join(limits, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left") \
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False))).drop("l", "s")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps."""
    good = judge(docs).where("kept").select("key").distinct()
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("row"))
    return keyed.join(good, "key", "left_semi").select("row.*")
