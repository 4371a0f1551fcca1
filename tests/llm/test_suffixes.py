"""Removal of repeated passages against a count of every string."""

import random
from collections import Counter

import pytest

from logrules.llm import suffixes

LENGTH = 12


def spans_of(texts: list[bytes]) -> list[list[tuple[int, int]]]:
    """Removed ranges per text, by counting every string of LENGTH bytes."""
    counts = Counter(t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    found = []
    for t in texts:
        gone = {i + k for i in range(len(t) - LENGTH + 1) if counts[t[i:i + LENGTH]] > 1 for k in range(LENGTH)}
        edges = [i for i in range(len(t) + 1) if (i in gone) != (i - 1 in gone)]
        found.append(list(zip(edges[::2], edges[1::2])))
    return found


def test_suffix_sort_finds_every_repeat():
    rng = random.Random(1)
    for trial in range(60):
        texts = [bytes(rng.choices(b"ab" if trial % 2 else b"abcz", k=rng.randint(LENGTH, 50))) for _ in range(rng.randint(1, 9))]
        counts = Counter(t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
        expected = [counts[t[i:i + LENGTH]] > 1 for t in texts for i in range(len(t) - LENGTH + 1)]
        assert suffixes.repeats(texts, LENGTH).tolist() == expected


@pytest.mark.parametrize("crowd, portion", [(4096, 1 << 20), (1, 64)])
def test_repeated_passages_go_from_every_text(spark, monkeypatch, crowd, portion):
    """Made-up texts: nulls, short ones, copies, runs of one letter, a passage in many texts, clashing columns."""
    monkeypatch.setattr(suffixes, "CROWD", crowd)
    monkeypatch.setattr(suffixes, "PORTION", portion)
    rng = random.Random(2)
    word = lambda n: "".join(rng.choices("abcdé ", k=n))
    passage, copied = word(30), word(80)
    texts = [None, "", "short", copied, copied, copied[:40] + "X" + copied[40:], "z" * 50, word(400)]
    texts += [word(rng.randint(0, 60)) + passage + word(rng.randint(0, 60)) for _ in range(12)]
    rows = [(i if i % 5 else None, t, "row", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gram string, kept int")
    found = suffixes.drop_repeats(docs, length=LENGTH).collect()
    data = [(t or "").encode() for t in texts]
    expected = Counter()
    for text, b, spans in zip(texts, data, spans_of(data)):
        edges = [0, *(e for s in spans for e in s), len(b)]
        expected[text, tuple(spans), b"".join(b[x:y] for x, y in zip(edges[::2], edges[1::2]))] += 1
    assert Counter((r.text, tuple((s.start, s.end) for s in r.spans), bytes(r.kept)) for r in found) == expected
    assert found[0].__fields__ == ["doc_id", "text", "gram", "spans", "kept"]
    assert suffixes.drop_repeats(docs.where("false"), length=LENGTH).count() == 0
