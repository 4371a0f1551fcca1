"""Key-value pairs whose lifetime ran out, each reported once, while the writes stream in.

A pair expires unless its key is written again in time, so a report is safe only once no more writes
from before the expiry can arrive. A clock says up to when that holds. It follows the newest write at
a stated delay, or stands still until :func:`close_expiries` sets it. When it moves, expiries up to it
are reported and only the writes that can still expire later, or whose turn hasn't come, are carried
on; while it stands still, a micro-batch just adds its writes to what waits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logrules.functions import floor_time, micros
from logrules.operators.scan import running
from logrules.operators.state import valid_kv_writes
from logrules.schema import BATCH_SECONDS
from logrules.sources.versions import VersionedTable

WRITES = "write_id long, key string, value string, ttl_seconds long, written_at timestamp"
REPORT = ["write_id", "key", "value", "written_at", "expired_at"]
#: Writes of one key that a task puts in order together: an hour's worth.
CHUNK_SECONDS = 3600


def expiring(writes: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Valid writes with ``next_at``, the time of their key's next write, and ``expired_at``, null if that never comes.

    A write in the very instant of the expiry still comes in time. Writes without a key take no part.
    """
    order = ["written_at", "write_id"]
    followed = running(valid_kv_writes(writes).where("key is not null"), ["key"], order, F.col("written_at"), floor_time("written_at", chunk_seconds),
                       "next_at", agg="min", frame="after")
    end = F.timestamp_micros(micros("written_at") + F.col("ttl_seconds") * 1_000_000)
    lapses = F.col("value").isNotNull() & (F.col("next_at").isNull() | (F.col("next_at") > end))
    return followed.withColumn("expired_at", F.when(lapses, end))


class ExpiryClock:
    """Up to when expiries are reported, and the writes that wait, as numbered steps under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.steps, self.arrived, self.judged, self.reports, self.late = (
            VersionedTable(spark, f"{self.root}/{name}") for name in ("steps", "arrived", "judged", "reports", "late"))

    def step(self, number: int, arrived: DataFrame | None = None, delay: dt.timedelta | None = None, upto: int | None = None) -> None:
        """Add writes and move the clock, to ``upto`` (microseconds) or to the newest write less ``delay``.

        A step starts from the one before it, so a repeated step does the same again. Writes from
        before the clock's time come too late to be judged and are kept in the folder ``late``.
        """
        base = self.steps.latest(before=number)
        done, before = self.steps.read(base).first() if base is not None else (None, [])
        waiting = before
        if arrived is not None:
            if done is not None:
                self.late.write(arrived.where(micros("written_at") <= done), number)
                arrived = arrived.where(micros("written_at") > done)
            waiting = [*waiting, self.arrived.write(arrived, number)]
            if delay is not None:
                newest = self.arrived.read(number).agg(F.max(micros("written_at"))).first()[0]
                upto = None if newest is None else newest - delay // dt.timedelta(microseconds=1)
        if upto is not None and waiting and (done is None or upto > done):
            held = self.spark.read.schema(f"{WRITES}, due boolean").parquet(*waiting).where("due is not true") \
                .drop("due").dropDuplicates(["write_id"])
            due = F.coalesce(micros("expired_at") <= upto, F.lit(False))
            later = (micros("written_at") > upto) | (micros("expired_at") > upto)
            waiting = [self.judged.write(expiring(held).withColumn("due", due).where(F.col("due") | later), number)]
            self.reports.write(self.judged.read(number).where("due").select(*REPORT), number)
            done = upto
        self.steps.write(self.spark.createDataFrame([(done, waiting)], "upto long, waiting array<string>").coalesce(1), number)
        if base is not None:  # what the step before needs stays, in case this one is repeated
            self.steps.drop_before(base)
            for table in (self.arrived, self.judged):
                table.drop_before(min([int(path.rsplit("=", 1)[1]) for path in before], default=base))


def start_key_expiries(stream: DataFrame, root: str, checkpoint: str, delay: dt.timedelta | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Report expired pairs under ``root`` as writes stream in, ``delay`` behind the newest write.

    Without a ``delay`` writes may come in any order, and nothing is reported before :func:`close_expiries`.
    """
    clock = ExpiryClock(stream.sparkSession, root)

    def run(df: DataFrame, batch_id: int) -> None:
        clock.step(2 * int(batch_id), df, delay)  # odd numbers are left for closing between micro-batches

    return stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or {"processingTime": f"{BATCH_SECONDS} seconds"})).start()


def close_expiries(spark: SparkSession, root: str, upto: dt.datetime) -> None:
    """Report everything that expired not after ``upto``: all writes up to then have been read. The stream must be stopped."""
    clock = ExpiryClock(spark, root)
    last = clock.steps.latest()
    if last is not None:
        clock.step(last | 1, upto=int(upto.timestamp()) * 1_000_000 + upto.microsecond)


def reported_expiries(spark: SparkSession, root: str) -> DataFrame:
    """All reports so far, one row per write that expired."""
    reports = ExpiryClock(spark, root).reports
    paths = [reports.path(v) for v in reports.versions()]
    return spark.read.parquet(*paths) if paths else spark.createDataFrame([], f"{WRITES}, expired_at timestamp").select(*REPORT)
