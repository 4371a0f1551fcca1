"""Sessions against SQL, sketches against exact answers within their bounds, learning by quality."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from logrules.operators import behaviour
from logrules.plans import analytics
from logrules.plans.ingest import valid_rows
from tests.helpers import assert_same_rows, duck, tables_dir


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(analytics.client_sessions, analytics.CLIENT_SESSIONS_SQL),
                                     (analytics.review_labels_latest, analytics.REVIEW_LABELS_LATEST_SQL)],
                         ids=["client_sessions", "review_labels_latest"])
def test_matches_sql(spark, tables, job, sql):
    folder = tables_dir(tables)
    assert_same_rows(job(spark, folder).toPandas(), duck(folder).sql(sql).df())


def test_sessions_with_small_chunks_and_boundary_gap(spark):
    import datetime as dt

    from logrules.operators.sessions import client_sessions
    from logrules.schema import RECORD
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up requests: the second is exactly one gap after the first, the third one microsecond more.
    times = [t0, t0 + dt.timedelta(minutes=30), t0 + dt.timedelta(minutes=60, microseconds=1)]
    rows = [(0, i, t, "a", "d", "GET", "/p", "HTTP/1.1", 200, 1, "ua") for i, t in enumerate(times)]
    out = client_sessions(spark.createDataFrame(rows, RECORD), 1800, chunk_seconds=60).orderBy("session_start")
    assert [r.requests for r in out.collect()] == [2, 1]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sketches_within_bounds(spark, tables):
    folder = tables_dir(tables)
    rec = valid_rows(spark, folder).toPandas()
    rec["hour"] = rec["timestamp"].dt.floor("h")
    est = analytics.approx_distinct_ids(spark, folder).toPandas()
    exact = rec.groupby("hour")["id"].nunique()
    for r in est.itertuples(index=False):
        true = exact[r.hour]
        assert abs(r.approx_distinct_ids - true) <= 0.05 * true
    q = analytics.approx_size_quantiles(spark, folder).toPandas()
    for r in q.itertuples(index=False):
        sizes = np.sort(rec.loc[rec["responseCode"] == r.responseCode, "responseSize"].to_numpy())
        n = len(sizes)
        assert r.rows == n
        for quant, val in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            target = math.ceil(quant * n)
            positions = np.nonzero(sizes == val)[0] + 1
            assert len(positions) and min(abs(positions - target)) <= 0.01 * n + 1e-9
    top = analytics.approx_top_pages(spark, folder).toPandas()
    counts = rec["requestPage"].value_counts()
    n = len(rec)
    reported = set(top["requestPage"])
    assert set(counts[counts >= 0.01 * n].index) <= reported
    assert not (reported & set(counts[counts < 0.009 * n].index))
    for r in top.itertuples(index=False):
        assert abs(r.approx_requests - counts[r.requestPage]) <= 0.001 * n


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_bot_classifier_ranks_reviewed_clients(spark, tables):
    folder = tables_dir(tables)
    scored = analytics.bot_classifier(spark, folder)
    labels = analytics.review_labels_latest(spark, folder)
    joined = scored.join(labels.withColumnRenamed("ip", "id"), "id").toPandas()
    assert joined["reviewed"].all()
    assert _auc(joined["p_bot"], joined["label"] == "bot") >= 0.8
    all_ids = valid_rows(spark, folder).select("id").distinct().count()
    out = scored.toPandas()
    assert len(out) == all_ids and out["id"].is_unique
    assert out["p_bot"].between(0, 1).all()
    assert ((out["p_bot"] >= 0.5) == (out["predicted"] == "bot")).all()


def test_client_clusters_cover_every_client(spark):
    folder = tables_dir("sf0.01")
    out = analytics.client_clusters(spark, folder).toPandas()
    assert out["id"].is_unique
    assert len(out) == valid_rows(spark, folder).select("id").distinct().count()
    assert out["cluster"].nunique() > 1


@pytest.mark.parametrize("tables", ["sf0.1"])
def test_bot_classifier_held_out(spark, tables):
    """Train on half of the reviewed clients (split by a hash of the address), score the other half."""
    from logrules.operators.behaviour import bot_scores
    folder = tables_dir(tables)
    labels = analytics.review_labels_latest(spark, folder)
    half = F.pmod(F.xxhash64("ip"), F.lit(2))
    train, held = labels.where(half == 0), labels.where(half == 1)
    scored = bot_scores(valid_rows(spark, folder), train, analytics.BROWSER_MARK)
    joined = scored.join(held.withColumnRenamed("ip", "id"), "id").toPandas()
    assert len(joined) >= 20
    assert not joined["reviewed"].any()
    assert _auc(joined["p_bot"], joined["label"] == "bot") >= 0.75


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rolling_active_clients_within_five_per_cent(spark, tables):
    seen = {}
    for r in valid_rows(spark, tables_dir(tables)).select("id", "timestamp").collect():
        seen.setdefault(r.timestamp.replace(minute=0, second=0, microsecond=0), set()).add(r.id)
    within = lambda hour, n: len(set().union(*(ids for h, ids in seen.items() if 0 <= (hour - h).total_seconds() < n * 3600)))
    found = analytics.rolling_active_clients(spark, tables_dir(tables)).collect()
    assert {r.hour for r in found} == set(seen) and len(found) == len(seen)
    for r in found:
        assert r.clients_24h == pytest.approx(within(r.hour, 24), rel=0.05)
        assert r.clients_7d == pytest.approx(within(r.hour, 168), rel=0.05)


def test_thresholds_count_audited_clients_without_a_review(spark):
    scores = spark.createDataFrame([(str(i), i / 10) for i in range(11)], "id string, p_bot double")
    audits = spark.createDataFrame([(str(i), "bot" if i > 5 else "human") for i in range(2, 12)], "ip string, label string")
    reviews = spark.createDataFrame([("9", "bot")], "ip string, label string")
    found = {r.threshold: tuple(r)[1:] for r in behaviour.score_thresholds(scores, audits, reviews).collect()}
    assert found[50] == (8, 4, 5, 4, 0.8, 1.0) and found[90] == (8, 4, 1, 1, 1.0, 0.25) and len(found) == 9
    nobody = behaviour.score_thresholds(scores.where("false"), audits, reviews).collect()
    assert len(nobody) == 9 and all(tuple(r)[1:] == (0, 0, 0, 0, None, None) for r in nobody)


def test_learning_copes_without_reviews_and_without_a_log(spark):
    records, labels = valid_rows(spark, tables_dir("sf0.001")), spark.createDataFrame([], "ip string, label string")
    assert {(r.p_bot, r.reviewed) for r in behaviour.bot_scores(records, labels, "Render/").collect()} == {(0.5, False)}
    assert behaviour.client_clusters(records.where("false"), "Render/").count() == 0
