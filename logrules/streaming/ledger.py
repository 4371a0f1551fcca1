"""Admission of each message exactly once across micro-batches, restarts and replays.

At-least-once delivery can hand the same ``(topic, partition, offset)`` to a
job twice, possibly in different micro-batches. The ledger keeps the offsets
already admitted as ranges: traffic that arrives in order is one range per
partition however long it runs, and every gap adds one more. Version ``n + 1``
of the ranges is version ``n`` with micro-batch ``n``'s offsets, so a replayed
batch reads what it read before and admits the same messages again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logrules.sources.versions import VersionedTable

PARTITION = ["topic", "partition"]
KEY = [*PARTITION, "offset"]


def offset_ranges(messages: DataFrame, bucket_size: int) -> DataFrame:
    """Distinct offsets as ranges (``start``, ``end``), cut at multiples of ``bucket_size``."""
    bucket = F.floor(F.col("offset") / F.lit(bucket_size))
    order = Window.partitionBy(*PARTITION, "bucket").orderBy("offset")
    return messages.select(*KEY, bucket.alias("bucket")) \
        .withColumn("run", F.col("offset") - F.row_number().over(order)) \
        .groupBy(*PARTITION, "bucket", "run").agg(F.min("offset").alias("start"), F.max("offset").alias("end")) \
        .select(*PARTITION, "start", "end")


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that touch or overlap, as one."""
    earlier = Window.partitionBy(*PARTITION).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*PARTITION).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("start") > F.max("end").over(earlier) + 1, F.lit(True))
    return ranges.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(so_far)) \
        .groupBy(*PARTITION, "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")


class MessageLedger:
    """Offsets of admitted messages under ``root``, as ranges."""

    def __init__(self, spark: SparkSession, root: str, bucket_size: int = 1_000_000):
        self.ranges = VersionedTable(spark, root)
        self.bucket_size = int(bucket_size)

    def admit(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's messages not admitted by an earlier batch, one row per message.

        Records them in the ledger. The returned DataFrame is persisted; the
        caller unpersists it at the end of the batch.
        """
        fresh = batch.dropDuplicates(KEY)
        before = self.ranges.latest(before=batch_id + 1)
        known = None if before is None else self.ranges.read(before)
        if known is not None:
            fresh = fresh.persist()
            extent = fresh.groupBy(*PARTITION).agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
            # Only ranges within the batch's extent matter, cut into the buckets that the messages meet them in.
            bucket = lambda at: F.floor(at / F.lit(self.bucket_size)).cast("long")
            near = known.join(extent, PARTITION).where("end >= low and start <= high").select(
                *PARTITION, "start", "end",
                F.explode(F.sequence(bucket(F.greatest("start", "low")), bucket(F.least("end", "high")))).alias("bucket"))
            seen = (fresh["topic"] == near["topic"]) & (fresh["partition"] == near["partition"]) \
                & (bucket(fresh["offset"]) == near["bucket"]) & fresh["offset"].between(near["start"], near["end"])
            admitted = fresh.join(near, seen, "left_anti").persist()
        else:
            admitted = fresh.persist()
        added = offset_ranges(admitted, self.bucket_size)
        self.ranges.write(joined_ranges(added if known is None else known.unionByName(added)), batch_id + 1)
        self.ranges.drop_before(batch_id)
        if known is not None:
            fresh.unpersist()
        return admitted
