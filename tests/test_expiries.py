"""Expired key-value pairs: equal to SQL and to live pairs, each reported once, also with stops and late writes."""

import datetime as dt

import pytest

from logrules.operators.state import live_pairs
from logrules.plans import streams
from logrules.streaming.expiries import WRITES, close_expiries, reported_expiries, start_key_expiries
from logrules.streaming.source import file_message_stream
from tests.helpers import assert_same_rows, duck, tables_dir

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def drain(spark, inbox, run, **options):
    stream = file_message_stream(spark, inbox, max_files_per_trigger=1, schema=WRITES)
    query = start_key_expiries(stream, f"{run}/expiries", f"{run}/checkpoint", trigger=streams.DRAIN, **options)
    query.awaitTermination()
    assert query.exception() is None


def add(spark, inbox, *writes):
    spark.createDataFrame(writes, WRITES).coalesce(1).write.mode("append").parquet(inbox)


def found(spark, run):
    return sorted(r.write_id for r in reported_expiries(spark, f"{run}/expiries").collect())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql_and_the_live_pairs(spark, tables):
    folder = tables_dir(tables)
    expired = streams.key_expiries(spark, folder)
    expected = duck(folder).sql(streams.KEY_EXPIRIES_SQL).df()
    assert len(expected)
    assert_same_rows(expired.toPandas(), expected)
    one = expired.orderBy("expired_at").first()
    when = one.expired_at.replace(tzinfo=dt.timezone.utc)
    writes = spark.read.parquet(f"{folder}/kv_writes.parquet")
    assert one.key not in {r.key for r in live_pairs(writes, when).collect()}
    assert one.key in {r.key for r in live_pairs(writes, when - dt.timedelta(seconds=1)).collect()}


def test_any_order_and_a_restart_without_a_delay(spark, tmp_path):
    """Made-up writes whose files come latest first; the stream stops between them."""
    inbox, run = str(tmp_path / "inbox"), str(tmp_path / "run")
    add(spark, inbox, (4, "a", "x", 60, at(30)), (5, "b", None, None, at(5)), (6, "c", "x", 0, at(1)))
    drain(spark, inbox, run)
    assert found(spark, run) == []
    add(spark, inbox, (1, "a", "x", 60, at(0)), (2, "b", "x", 300, at(0)), (3, "c", "", 120, at(0)), (7, "A", "x", 6000, at(0)))
    add(spark, inbox, (4, "a", "x", 60, at(30)))
    drain(spark, inbox, run)
    close_expiries(spark, f"{run}/expiries", at(31))
    assert found(spark, run) == [1, 3, 4]  # 2 was deleted in the instant of its expiry, 6 is invalid, 7 still lives
    close_expiries(spark, f"{run}/expiries", at(200))
    close_expiries(spark, f"{run}/expiries", at(200))
    assert found(spark, run) == [1, 3, 4, 7]


def test_reports_follow_the_newest_write_at_a_delay(spark, tmp_path):
    """Made-up writes: one late but within the delay saves a pair, one past it is set aside."""
    inbox, run, delay = str(tmp_path / "inbox"), str(tmp_path / "run"), dt.timedelta(minutes=10)
    add(spark, inbox, (1, "a", "x", 60, at(0)), (2, "b", "x", 720, at(0)), (3, "c", "x", None, at(15)))
    drain(spark, inbox, run, delay=delay)
    assert found(spark, run) == [1]
    add(spark, inbox, (4, "b", "y", None, at(11)), (5, "a", "x", 60, at(2)), (6, "c", "x", 60, at(40)))
    drain(spark, inbox, run, delay=delay)
    add(spark, inbox, (7, "d", "x", 60, at(90)))
    drain(spark, inbox, run, delay=delay)
    assert found(spark, run) == [1, 6]
    assert [r.write_id for r in spark.read.parquet(f"{run}/expiries/late").collect()] == [5]
