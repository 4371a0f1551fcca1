"""Blocks, outages and broken links compared with DuckDB SQL and row-by-row checks."""

import datetime as dt
import random

import pytest

from logrules.operators.asof import with_latest
from logrules.plans import incidents
from tests.helpers import assert_same_rows, duck, tables_dir

CASES = [
    (incidents.requests_while_blocked, incidents.REQUESTS_WHILE_BLOCKED_SQL),
    (incidents.outages, incidents.OUTAGES_SQL),
    (incidents.broken_links, incidents.BROKEN_LINKS_SQL),
    (incidents.threshold_rules, incidents.THRESHOLD_RULES_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    expected = duck(tables_dir(tables)).sql(sql).df()
    assert len(expected)
    assert_same_rows(job(spark, tables_dir(tables)).toPandas(), expected)


def test_latest_event_of_a_key_with_very_many(spark):
    """Made-up events, most of them of one key, several in the same second and some at the row's own time."""
    rng, start = random.Random(4), dt.datetime(2026, 3, 1)
    pick = lambda: "hot" if rng.random() < 0.8 else rng.choice("abc")
    at = lambda: start + dt.timedelta(seconds=rng.randint(0, 5000))
    rows = [(n, pick(), at()) for n in range(400)]
    events = [(pick(), at(), n, rng.choice(["x", None])) for n in range(1500)]
    found = with_latest(spark.createDataFrame(rows, "n int, k string, t timestamp"),
                        spark.createDataFrame(events, "k string, written_at timestamp, write_id int, value string"),
                        "k", "t", ["written_at", "write_id"], chunk_seconds=60).collect()
    expected = {n: max(((w, i, v) for e, w, i, v in events if e == k and w <= t), key=lambda e: e[:2], default=None)
                for n, k, t in rows}
    assert {r.n: r.latest and tuple(r.latest) for r in found} == expected and len(found) == len(rows)
