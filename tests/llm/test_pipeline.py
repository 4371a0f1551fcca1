"""Stages of the document pipeline: what each drops, what it keeps, and columns that stay as they were."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, key string, found int"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts of two invented languages, with copies, junk, nulls and columns that stages use themselves."""
    rng = random.Random(11)
    syllables = {"aa": ["lo", "mi", "ta", "ne"], "bb": ["sch", "ung", "ver", "ik"]}
    prose = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(2, 5))) for _ in range(n))
    rows = [(i, prose(lang, 60), lang, f"s{i % 2}", "k", i) for i in range(120) for lang in ["aa" if i % 2 else "bb"]]
    copies = [(200 + i, rows[0][1], "bb", "s0", "k", 0) for i in range(30)]
    odd = [(300, None, None, None, None, None), (301, "", "aa", "s0", None, 1), (302, "12 34 !?", "aa", None, "k", 1),
           (303, "lomi tane", "aa", "s1", "k", 1), (304, "lomi tane mita neta lolo mimi tata nene " * 20, "aa", "s1", "k", 1),
           (305, prose("aa", 20_000), "aa", "s1", "k", 1)]
    return spark.createDataFrame(rows + copies + odd, SCHEMA).cache()


def ids(df):
    return Counter(r.doc_id for r in df.select("doc_id").collect())


def test_language_stage_drops_texts_without_letters(spark, docs):
    kept = pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert set(ids(docs)) - set(ids(kept)) == {300, 301, 302}


def test_quality_stage_drops_short_and_repeating_texts(spark, docs):
    kept = pipeline.good_quality(spark, docs, "")
    assert kept.columns == docs.columns
    assert set(ids(docs)) - set(ids(kept)) == {300, 301, 302, 303, 304}


def test_one_text_of_each_group_of_copies_stays(spark, docs):
    kept = pipeline.without_near_duplicates(spark, docs.where("length(text) > 100"), "")
    assert kept.columns == docs.columns
    found = ids(kept)
    assert max(found.values()) == 1 and sum(i == 0 or 200 <= i < 230 for i in found) == 1
    assert {*range(1, 120), 304, 305} <= set(found)


def test_mix_takes_whole_documents_at_most_twice(spark, docs):
    taken = pipeline.mixed_sources(spark, docs, "")
    assert taken.columns == docs.columns and max(ids(taken).values()) == 2
    texts = dict(docs.select("doc_id", "text").collect())
    assert all(texts[r.doc_id] == r.text for r in taken.collect())


def test_whole_pipeline_on_documents_and_on_an_empty_table(spark, docs, tmp_path):
    for name, rows in [("some", docs), ("none", docs.limit(0))]:
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        out = pipeline.run(spark, f"{tmp_path}/{name}").collect()
        assert bool(out) == (name == "some") and all(len(r.ids) for r in out)
        assert not {r.doc_id for r in out} & {300, 301, 302, 303, 304}
