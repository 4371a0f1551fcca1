"""The compare chain in its three scopes: SQL, a row-by-row fold, and hand cases."""

import datetime as dt

import pandas as pd
import pytest

from logrules.operators import reconcile
from logrules.plans import reconcile as plans
from logrules.plans.ingest import valid_rows
from logrules.schema import PAYLOAD_FIELDS, RECORD
from logrules.sources.state_store import stored_records
from tests.helpers import assert_same_rows, duck, tables_dir

CASES = [
    (plans.align_with_state, plans.ALIGN_WITH_STATE_SQL),
    (plans.drop_unchanged, plans.DROP_UNCHANGED_SQL),
    (plans.drop_same_response, plans.DROP_SAME_RESPONSE_SQL),
    (plans.keep_larger_response, plans.KEEP_LARGER_RESPONSE_SQL),
    (plans.reconcile_by_key, plans.RECONCILE_BY_KEY_SQL),
    (plans.reconcile_by_batch, plans.RECONCILE_BY_BATCH_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    folder = tables_dir(tables)
    assert_same_rows(job(spark, folder).toPandas(), duck(folder).sql(sql).df())


def fold(records: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
    """Row-by-row brute force: judge each record against the record its client holds now."""
    current = {r.id: r for r in stored.itertuples(index=False)}
    out = []
    recs = records.sort_values(["timestamp", "partition", "offset"])
    for r in recs.itertuples(index=False):
        c = current.get(r.id)
        if c is None:
            v, size = "inserted", r.responseSize
        elif all(getattr(c, f) == getattr(r, f) for f in PAYLOAD_FIELDS):
            v, size = "identical", None
        elif c.responseCode == r.responseCode and c.responseSize == r.responseSize:
            v, size = "same_response", None
        elif c.responseSize >= r.responseSize:
            v, size = "kept_old", c.responseSize
        else:
            v, size = "replaced", r.responseSize
        if v in ("inserted", "replaced"):
            current[r.id] = r
        out.append((r.partition, r.offset, r.id, v, size))
    df = pd.DataFrame(out, columns=["partition", "offset", "id", "verdict", "emitted_size"])
    df["emitted_size"] = df["emitted_size"].astype("Int32")
    return df


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("chunk", [3600, 60])
def test_running_reconcile_equals_fold(spark, tables, chunk):
    folder = tables_dir(tables)
    records, stored = valid_rows(spark, folder), stored_records(spark, folder)
    got = reconcile.running_reconcile(records, stored, chunk_seconds=chunk).toPandas()
    expected = fold(records.toPandas(), stored.toPandas())
    assert_same_rows(got, expected)
    counts = plans.reconcile_verdict_counts(spark, folder).toPandas().set_index("verdict")
    for v in ["inserted", "identical", "same_response", "kept_old", "replaced"]:
        sub = expected[expected["verdict"] == v]
        assert counts.loc[v, "rows"] == len(sub)
        assert counts.loc[v, "distinct_ids"] == sub["id"].nunique()


T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _records(spark, specs, start=T0, step=1):
    """Records ``id:code:size:page`` in arrival order, one second apart, all else equal."""
    rows = []
    for i, spec in enumerate(specs):
        rid, code, size, page = spec.split(":")
        rows.append((0, i, start + dt.timedelta(seconds=i * step), rid, "- - d", "GET", page, "HTTP/1.1",
                     int(code), int(size), "agent"))
    return spark.createDataFrame(rows, RECORD)


def _stored(spark, specs):
    rows = []
    for spec in specs:
        rid, code, size, page = spec.split(":")
        rows.append((rid, "- - d", "GET", page, "HTTP/1.1", int(code), int(size), "agent", T0, None))
    return spark.createDataFrame(rows, "id string, date string, requestType string, requestPage string, "
                                      "httpProtocolVersion string, responseCode int, responseSize int, "
                                      "userAgent string, written_at timestamp, expires_at timestamp")


STATE = ["a:200:500:/x", "b:200:300:/x"]


@pytest.mark.parametrize("incoming,verdict,emitted", [
    ("c:200:100:/x", "inserted", 100), ("a:200:500:/x", "identical", None),
    ("a:200:500:/y", "same_response", None), ("a:404:500:/x", "kept_old", 500),
    ("a:200:499:/x", "kept_old", 500), ("a:200:1000:/x", "replaced", 1000),
])
def test_key_scope_hand_cases(spark, incoming, verdict, emitted):
    out = reconcile.reconcile_by_key(_records(spark, [incoming]), _stored(spark, STATE)).collect()[0]
    assert out.verdict == verdict
    assert out.responseSize == emitted


@pytest.mark.parametrize("incoming,verdict", [
    (["a:200:500:/x", "b:200:300:/x"], "identical"),
    (["b:200:300:/x", "a:200:500:/x"], "passthrough"),
    (["a:200:500:/x", "a:200:500:/x"], "passthrough"),
    (["a:200:100:/x", "c:200:100:/x"], "passthrough"),
    (["a:200:500:/x", "b:200:900:/x"], "same_response"),
    (["a:200:500:/x", "b:404:300:/x"], "kept_old"),
    (["a:200:400:/x", "b:200:900:/x"], "kept_old"),
    (["a:200:600:/x", "b:200:100:/x"], "replaced"),
])
def test_batch_scope_hand_cases(spark, incoming, verdict):
    out = reconcile.reconcile_by_batch(_records(spark, incoming), _stored(spark, STATE)).collect()
    assert len(out) == 1 and out[0].verdict == verdict and out[0].rows == 2


def test_sizes_compare_as_numbers(spark):
    out = reconcile.reconcile_by_key(_records(spark, ["a:200:1000:/x"]), _stored(spark, ["a:200:999:/x"]))
    assert out.collect()[0].verdict == "replaced"


def test_one_row_batches_agree_across_scopes(spark):
    """With one record per batch, the batch verdict equals the record's key verdict (but inserted)."""
    recs = _records(spark, ["a:200:500:/x", "b:200:301:/x", "a:404:500:/x"], step=60)
    by_key = {r.offset: r.verdict for r in reconcile.reconcile_by_key(recs, _stored(spark, STATE)).collect()}
    by_batch = reconcile.reconcile_by_batch(recs, _stored(spark, STATE)).orderBy("batch_start").collect()
    assert [b.verdict for b in by_batch] == [by_key[i] for i in range(3)]


def test_only_batches_in_order_are_compared_with_stored_records(spark, monkeypatch):
    # Made-up records: a busy client fills the first batch, the second is in order.
    fields = "date string, requestType string, requestPage string, httpProtocolVersion string, responseCode int, responseSize int, userAgent string"
    payload = ("d", "GET", "/", "HTTP/1.1", 200, 5, "agent")
    at = lambda s: dt.datetime(2026, 3, 1, 0, 0, s, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame([(0, n, at(n), "busy", *payload) for n in range(9)]
                                    + [(0, 20, at(20), "a", *payload), (0, 21, at(21), "busy", *payload)],
                                    f"partition int, offset long, timestamp timestamp, id string, {fields}")
    stored = spark.createDataFrame([(i, *payload) for i in ("a", "busy")], f"id string, {fields}")
    compared = []
    align = reconcile.align_with_state
    monkeypatch.setattr(reconcile, "align_with_state", lambda rows, s: compared.append(rows) or align(rows, s))
    found = reconcile.reconcile_by_batch(records, stored)
    assert [tuple(r)[1:] for r in found.orderBy("batch_start").collect()] == [(9, "passthrough", 9), (2, "identical", 0)]
    assert sorted(r.offset for rows in compared for r in rows.collect()) == [20, 21]
