"""The conversation trie against a trie built in memory."""

import hashlib
import random
from collections import defaultdict

import pytest

from logrules.llm import prefixes


def test_sums_over_trees_equal_a_plain_pass():
    rng = random.Random(2)
    for _ in range(100):
        parents = [-1] + [rng.randint(max(0, i - rng.choice([1, 2, 50])), i - 1) for i in range(1, rng.randint(2, 60))]
        values = [(rng.randint(0, 9), 1) for _ in parents]
        expected = [list(v) for v in values]
        for v in range(len(parents) - 1, 0, -1):
            expected[parents[v]] = [a + b for a, b in zip(expected[parents[v]], expected[v])]
        assert prefixes.roll_up(parents, values) == [tuple(v) for v in expected]


def trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    below, rows = {}, set()
    for p in sorted(members, key=len, reverse=True):
        words = len(p[-1][1].split(" ")) if p and p[-1][1] else 0
        parts = [below[q] for q in children[p]]
        below[p] = ((len(members[p]) - 1) * words + sum(s for s, _ in parts), sum(n for _, n in parts) or 1)
        ends = ",".join(str(c) for c in members[p] if len(conversations[c]) == len(p))
        rows.add((members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]),
                  below[p][1], below[p][0], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("limit", [10_000, 6])
def test_trie_of_made_up_conversations(spark, monkeypatch, limit):
    """Chat turns invented for the test: copies, long shared beginnings, nulls, ties and no turns at all."""
    monkeypatch.setattr(prefixes, "COMPONENT_TURNS", limit)
    rng = random.Random(3)
    long = [("user" if i % 2 else "bot", f"turn {i % 3}") for i in range(40)]
    conversations = {c: long[:rng.randint(0, 40)] for c in range(12)}
    conversations |= {c: [("user", rng.choice(["hi", "hello there", ""])) for _ in range(rng.randint(0, 4))] for c in range(12, 60)}
    rows = [(c, None if i == 0 else i, role, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert {tuple(r) for r in prefixes.prefix_trie(turns, ids).collect()} == trie(conversations)


def test_ties_are_ordered_by_role_and_text(spark):
    rows = [(1, 5, "b", "x"), (1, 5, "a", "z"), (1, 5, "a", None), (1, None, "z", "first"), (1, 5, "a", "z")]
    found = prefixes.numbered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.role, r.text) for r in sorted(found, key=lambda r: r.position)] == \
        [("z", "first"), ("a", ""), ("a", "z"), ("a", "z"), ("b", "x")]


def test_no_conversations_give_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefixes.prefix_trie(turns, turns.select("conv_id")).count() == 0
