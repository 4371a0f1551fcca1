"""Versions of client records: equal to a pass over the whole log, also after a restart."""

from collections import defaultdict

import pytest

from logrules.operators import reconcile
from logrules.plans import streams
from logrules.plans.ingest import valid_rows
from logrules.schema import PAYLOAD_FIELDS
from logrules.sources.state_store import stored_records
from logrules.streaming.client_versions import client_versions, start_client_versions
from logrules.streaming.source import file_message_stream
from tests.helpers import assert_same_rows, tables_dir
from tests.test_streaming import DRAIN, split_log, stage_files


def versions_row_by_row(records, seed):
    found = defaultdict(list)
    for r in seed.collect():
        found[r.id].append((None, None, None, *(r[c] for c in PAYLOAD_FIELDS)))
    size = 3 + PAYLOAD_FIELDS.index("responseSize")
    for r in sorted(records.collect(), key=lambda r: (r.timestamp, r.partition, r.offset)):
        if not found[r.id] or r.responseSize > found[r.id][-1][size]:
            found[r.id].append((r.partition, r.offset, r.timestamp, *(r[c] for c in PAYLOAD_FIELDS)))
    return {(i, n, p, o, since, versions[n][2] if n < len(versions) else None, *payload)
            for i, versions in found.items() for n, (p, o, since, *payload) in enumerate(versions, 1)}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_versions_equal_a_pass_over_the_whole_log(spark, tables):
    folder = tables_dir(tables)
    found = [tuple(r) for r in streams.stream_state(spark, folder).collect()]
    assert set(found) == versions_row_by_row(valid_rows(spark, folder), stored_records(spark, folder)) and len(set(found)) == len(found)


def test_versions_survive_cuts_and_a_restart(spark, tmp_path):
    """Copies and late messages fall into different files, and the stream stops half-way."""
    folder, inbox, run = tables_dir("sf0.001"), str(tmp_path / "inbox"), str(tmp_path / "run")
    pieces = split_log(spark, folder, str(tmp_path / "pieces"), pieces=3)
    for upto in (1, 3):
        stage_files(pieces, inbox, upto)
        q = start_client_versions(file_message_stream(spark, inbox, "*.parquet", max_files_per_trigger=1), f"{run}/versions",
                                  f"{run}/checkpoint", trigger=DRAIN)
        q.awaitTermination()
        assert q.exception() is None
    records, seed = valid_rows(spark, folder), stored_records(spark, folder)
    found = client_versions(spark, f"{run}/versions", seed)
    assert {tuple(r) for r in found.collect()} == versions_row_by_row(records, seed)
    current = found.where("valid_to is null").select("id", *PAYLOAD_FIELDS, "partition", "offset")
    assert_same_rows(current.toPandas(), reconcile.final_state_by_key(records, seed).toPandas())
    first = spark.read.parquet(f"{run}/versions/batch_id=0").select("id").distinct().count()
    assert 0 < spark.read.parquet(f"{run}/versions/batch_id=2").select("id").distinct().count() < first
