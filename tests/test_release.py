"""Index changes and the log for analysts."""

import hashlib
import hmac
import os

import pytest

from logrules.operators.reconcile import order_breaks
from logrules.plans import documents
from logrules.plans.ingest import valid_rows
from logrules.schema import PAYLOAD_FIELDS
from tests.helpers import assert_same_rows, duck, tables_dir
from tests.recording_index import RecordingIndex


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_index_changes_match_sql_and_bring_the_index_in_line(spark, tmp_path, tables):
    folder = tables_dir(tables)
    index = RecordingIndex(str(tmp_path / "index"))
    os.makedirs(index.folder)
    changes = documents.index_sync(spark, folder, client_factory=index)
    expected = duck(folder).sql(documents.INDEX_SYNC_SQL).df()
    assert len(expected)
    assert_same_rows(changes.toPandas(), expected)
    added = {r.id: r.asDict() for r in changes.where("action != 'delete'").drop("action").collect()}
    assert index.contents() == added and index.commits() == 1
    assert not documents.documents.apply_changes(changes.where("false"), index) and index.commits() == 1
    old = documents.readable_state(spark, folder).select("id", *PAYLOAD_FIELDS)
    after = old.join(changes, "id", "left_anti").unionByName(changes.where("action != 'delete'").drop("action"))
    wanted = documents.state.upsert(documents.stored_records(spark, folder, documents.state.DEFAULT_KV_AS_OF), valid_rows(spark, folder))
    assert documents.documents.index_changes(after, wanted, PAYLOAD_FIELDS).count() == 0


def test_shareable_log_hides_clients_but_keeps_them_apart(spark):
    folder = tables_dir("odd")
    records = {(r.partition, r.offset): r for r in valid_rows(spark, folder).collect()}
    agents = {}
    for r in records.values():
        agents.setdefault(r.userAgent, set()).add(r.id)
    found = documents.shareable_log(spark, folder, secret="made up for the test").collect()
    assert len(found) == len(records)
    for r in found:
        record = records[r.partition, r.offset]
        assert r.client == hmac.new(b"made up for the test", record.id.encode(), hashlib.sha256).hexdigest()
        assert r.requestPage == record.requestPage.split("?")[0]
        assert r.userAgent == (record.userAgent if len(agents[record.userAgent]) >= 5 else None)


def test_order_of_a_batch_is_summed_up_slice_by_slice(spark):
    import datetime as dt
    import random
    rng, start = random.Random(6), dt.datetime(2026, 3, 1)
    rows, expected = [], {}
    for batch in range(12):
        ids = sorted(rng.sample(range(100, 999), 40))
        for _ in range(batch % 4):
            i = rng.randrange(39)
            ids[i], ids[i + 1] = ids[i + 1], ids[i]
        at = sorted(rng.randint(0, 19_999_999) for _ in ids)
        begin = start + dt.timedelta(seconds=20 * batch)
        rows += [(begin, begin + dt.timedelta(microseconds=t), 0, n, str(i)) for n, (t, i) in enumerate(zip(at, ids))]
        expected[begin] = sum(a >= b for a, b in zip(ids, ids[1:]))
    found = order_breaks(spark.createDataFrame(rows, "batch_start timestamp, timestamp timestamp, partition int, offset long, id string"))
    assert {r.batch_start: r.breaks for r in found.collect()} == expected
