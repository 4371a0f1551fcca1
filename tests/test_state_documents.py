"""Stored records, key-value writes and documents: SQL where the result is fixed, laws elsewhere."""

import json

import pytest
from pyspark.sql import functions as F

from logrules.operators import state as state_ops
from logrules.plans import documents, state
from logrules.sources import state_store as store_src
from tests.helpers import assert_same_rows, duck, tables_dir

CASES = [
    (state.unpack_state, state.UNPACK_STATE_SQL),
    (state.state_rejects, state.STATE_REJECTS_SQL),
    (state.state_lookup, state.STATE_LOOKUP_SQL),
    (state.stale_state_keys, state.STALE_STATE_KEYS_SQL),
    (state.expired_state_keys, state.EXPIRED_STATE_KEYS_SQL),
    (state.state_upsert, state.STATE_UPSERT_SQL),
    (state.state_upsert_ttl, state.STATE_UPSERT_TTL_SQL),
    (documents.index_upsert, documents.INDEX_UPSERT_SQL),
    (documents.csv_roundtrip, documents.CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    folder = tables_dir(tables)
    assert_same_rows(job(spark, folder).toPandas(), duck(folder).sql(sql).df())


def test_unpack_and_rejects_cover_every_key_once(spark):
    folder = tables_dir("odd")
    ids = [r.id for r in state.unpack_state(spark, folder).select("id").collect()]
    rejected = [r.key for r in state.state_rejects(spark, folder).select("key").collect()]
    keys = [r.key for r in store_src.read_state_store(spark, folder).select("key").collect()]
    assert sorted(ids + rejected) == sorted(keys)


def test_unpack_hand_cases(spark):
    # Made-up stored values covering each layout rule.
    good_json = json.dumps({"date": "- - 01/mar/2026:00:00:00 +0000", "requestType": "GET",
                            "requestPage": "/a,b", "httpProtocolVersion": "HTTP/1.1",
                            "responseCode": 200, "responseSize": 5, "userAgent": "Ä (x, y)", "extra": 1})
    rows = [
        ("a", good_json), ("b", good_json.replace('"responseSize": 5', '"responseSize": "5"')),
        ("c", good_json.replace('"responseSize": 5', '"responseSize": 5.0')),
        ("d", good_json.replace('"responseSize": 5', '"responseSize": 2147483648')),
        ("e", good_json[:-5]), ("f", ""), ("g", "(d,GET,/x,HTTP/1.1,+200,12,agent)"),
        ("h", "(d,GET,/x,HTTP/1.1,200,12,agent, with comma)"), ("i", "(d,GET,/x,HTTP/1.1,200, 12,agent)"),
        ("j", "(d,GET,/x,HTTP/1.1,200,12,agent"), ("k", "[1, 2]"),
    ]
    df = spark.createDataFrame([(k, v, None, None) for k, v in rows],
                               "key string, value string, written_at timestamp, expires_at timestamp")
    got = {r.key: r.reason for r in store_src.classify(df).collect()}
    assert got == {"a": None, "b": "bad_json", "c": "bad_json", "d": "bad_json", "e": "bad_json",
                   "f": "empty", "g": None, "h": "bad_legacy", "i": "bad_legacy", "j": "bad_legacy",
                   "k": "bad_json"}
    unpacked = {r.id: r for r in store_src.unpack_state(df).collect()}
    assert unpacked["a"].userAgent == "Ä (x, y)" and unpacked["a"].requestPage == "/a,b"
    assert unpacked["g"].responseCode == 200 and unpacked["g"].layout == "legacy"


def test_pack_then_unpack_is_lossless(spark):
    folder = tables_dir("odd")
    packed = state.pack_state(spark, folder)
    as_store = packed.select(F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string"))
                             .alias("key"), F.col("payload").alias("value"),
                             F.current_timestamp().alias("written_at"),
                             F.lit(None).cast("timestamp").alias("expires_at"))
    back = store_src.unpack_state(as_store).drop("written_at", "expires_at", "layout")
    from logrules.plans.ingest import valid_rows
    original = valid_rows(spark, folder).select(
        F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("id"),
        "date", "requestType", "requestPage", "httpProtocolVersion", "responseCode", "responseSize", "userAgent")
    assert_same_rows(back.toPandas(), original.toPandas())


def test_upsert_is_idempotent(spark):
    from logrules.plans.ingest import valid_rows
    folder = tables_dir("odd")
    stored = store_src.stored_records(spark, folder).select(
        "id", "date", "requestType", "requestPage", "httpProtocolVersion", "responseCode", "responseSize",
        "userAgent")
    records = valid_rows(spark, folder)
    once = state_ops.upsert(stored, records)
    twice = state_ops.upsert(once.drop("source", "partition", "offset"), records)
    first, second = once.toPandas(), twice.toPandas()
    assert_same_rows(first.drop(columns=["source", "partition", "offset"]),
                     second.drop(columns=["source", "partition", "offset"]))
    assert first["id"].is_unique


def test_log_documents_parse_back_to_fields(spark):
    from logrules.plans.ingest import valid_rows
    folder = tables_dir("odd")
    docs = {(r.partition, r.offset): json.loads(r.doc) for r in documents.log_documents(spark, folder).collect()}
    recs = valid_rows(spark, folder).collect()
    assert len(docs) == len(recs)
    for r in recs:
        d = docs[(r.partition, r.offset)]
        assert set(d) == {"id", "date", "requestType", "requestPage", "httpProtocolVersion", "responseCode",
                          "responseSize", "userAgent"}
        assert all(d[k] == getattr(r, k) for k in d)
        assert isinstance(d["responseCode"], int) and isinstance(d["responseSize"], int)


def test_index_any_table_takes_a_whole_newest_version(spark):
    folder = tables_dir("odd")
    out = documents.index_any_table(spark, folder).toPandas()
    contacts = duck(folder).sql("SELECT * FROM contacts").df()
    assert out["id"].is_unique
    assert set(out["id"]) == set(contacts["id"])
    for r in out.itertuples(index=False):
        versions = contacts[contacts["id"] == r.id]
        newest = versions[versions["updated_at"] == versions["updated_at"].max()]
        match = [(v.name, v.age, v.addr) for v in newest.itertuples(index=False)]
        norm = lambda t: tuple(None if x is None or x != x else x for x in t)
        assert norm((r.name, r.age, r.addr)) in [norm(m) for m in match]


def test_publish_sends_bounded_chunks_then_commits_once(spark, tmp_path):
    from logrules.operators.documents import publish
    from tests.recording_index import RecordingIndex
    df = spark.range(5).repartition(1).select(F.col("id").cast("string").alias("id"))
    factory = RecordingIndex(str(tmp_path))
    assert publish(df, factory, chunk_size=2)
    assert factory.requests() == [2, 2, 1]
    assert factory.commits() == 1
    assert not publish(df.where("false"), factory, chunk_size=2)
    assert factory.commits() == 1


def test_write_pairs_sends_each_pair_once_in_chunks(spark, tmp_path):
    from logrules.operators.state import pairs_from_state, write_pairs
    from tests.recording_index import RecordingStore
    folder = tables_dir("odd")
    state_rows = store_src.stored_records(spark, folder).repartition(3)
    store = RecordingStore(str(tmp_path))
    write_pairs(pairs_from_state(state_rows), store, chunk_size=7, ttl_seconds=60)
    requests = store.requests()
    assert all(len(r) <= 7 for r in requests)
    sent = [p for r in requests for p in r]
    assert sorted(p[0] for p in sent) == sorted(r.id for r in state_rows.select("id").collect())
    assert all(p[2] == 60 for p in sent)
    back = {p[0]: json.loads(p[1]) for p in sent}
    one = state_rows.first()
    assert back[one.id]["userAgent"] == one.userAgent and back[one.id]["responseSize"] == one.responseSize


def test_index_jobs_send_every_document_once_and_commit_once(spark, tmp_path):
    from tests.recording_index import RecordingIndex
    for job, fields in [(documents.index_upsert, 8), (documents.index_any_table, 4)]:
        index = RecordingIndex(str(tmp_path / job.__name__))
        (tmp_path / job.__name__).mkdir()
        rows = job(spark, tables_dir("odd"), index).collect()
        assert index.contents() == {r.id: dict(list(r.asDict().items())[:fields]) for r in rows}
        assert sum(index.requests()) == len(rows) and index.commits() == 1


def test_loaded_tables_are_written_with_their_rejects(spark, tmp_path):
    from logrules.plans import ingest
    folder = tables_dir("odd")
    for load, good, bad in [(ingest.parse_access_log, ingest.valid_rows, ingest.parse_rejects),
                            (state.unpack_state, state.readable_state, state.state_rejects)]:
        target = str(tmp_path / load.__name__)
        load(spark, folder, target)
        assert_same_rows(spark.read.parquet(f"{target}/records").toPandas(), good(spark, folder).toPandas())
        assert_same_rows(spark.read.parquet(f"{target}/rejects").toPandas(), bad(spark, folder).toPandas())
