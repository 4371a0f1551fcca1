"""Blocks of scanning clients compared with a pass over each client's requests, one by one."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from logrules.operators.asof import requests_while_blocked
from logrules.operators.blocking import block_scanners
from logrules.plans import incidents
from logrules.plans.ingest import valid_rows
from tests.helpers import tables_dir

DAY = 86_400


def blocks_row_by_row(rows, pages, window, lifetime):
    """``rows``: id, timestamp, partition, offset, requestPage and responseCode."""
    window, lifetime = dt.timedelta(seconds=window), dt.timedelta(seconds=lifetime)
    of_client, blocks = defaultdict(list), []
    for row in sorted(rows, key=lambda r: r[1:4]):
        of_client[row[0]].append(row)
    for client, asked in of_client.items():
        missed, block = [], None
        for _, at, partition, offset, page, code in asked:
            if block and at < block[2]:
                block[5] += 1
                continue
            if code != 404:
                continue
            missed = [m for m in missed if m[0] >= at - window] + [(at, page)]
            if len({p for _, p in missed}) >= pages:
                block, missed = [client, at, at + lifetime, partition, offset, 0], []
                blocks.append(block)
    return sorted(map(tuple, blocks))


def columns(df):
    return df.select("id", "timestamp", "partition", "offset", "requestPage", "responseCode")


@pytest.mark.parametrize("tables,pages,window,lifetime", [("sf0.01", 5, DAY, DAY), ("odd", 5, DAY, DAY), ("sf0.01", 3, 7200, 30_000)])
def test_equal_to_a_pass_over_each_client(spark, tables, pages, window, lifetime):
    folder = tables_dir(tables)
    found = incidents.block_scanners(spark, folder, pages, window, lifetime)
    expected = blocks_row_by_row([tuple(r) for r in columns(valid_rows(spark, folder)).collect()], pages, window, lifetime)
    assert expected and sorted(tuple(r) for r in found.collect()) == expected


def test_busy_client_across_chunks_with_ties(spark):
    """Made-up requests, most of one client, often in the same second, with lifetimes shorter and longer than the window."""
    rng, start = random.Random(7), dt.datetime(2026, 3, 1)
    rows = [(rng.choice(["hot", "hot", "hot", "a", "b"]), start + dt.timedelta(seconds=rng.randint(0, 9000)), rng.randint(0, 2), n,
             f"/{int(rng.expovariate(0.4))}", rng.choice([200, 404, 404])) for n in range(1500)]
    log = spark.createDataFrame(rows, "id string, timestamp timestamp, partition int, offset long, requestPage string, responseCode int")
    for pages, window, lifetime in [(4, 300, 1000), (6, 1500, 400), (1, 60, 2000)]:
        found = block_scanners(log.where("responseCode = 404"), log, pages, window, lifetime)
        assert sorted(tuple(r) for r in found.collect()) == blocks_row_by_row(rows, pages, window, lifetime)
    assert block_scanners(log.limit(0), log).count() == 0


def test_pairs_block_the_same_requests(spark, tmp_path):
    folder = tables_dir("sf0.01")
    blocks = incidents.block_scanners(spark, folder, target=str(tmp_path / "run"))
    pairs = spark.read.parquet(str(tmp_path / "run" / "pairs")).selectExpr("monotonically_increasing_id() as write_id", "*")
    blocked = requests_while_blocked(valid_rows(spark, folder), pairs).where("timestamp > blocked_at").count()
    assert blocked == blocks.agg({"requests_stopped": "sum"}).first()[0] > 0
    assert {r.key for r in pairs.collect()} == {f"block:{r.id}" for r in blocks.collect()}
