"""Streaming readers with the broker's envelope schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logrules.schema import ENVELOPE


def file_message_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                        max_files_per_trigger: int | None = None, schema: StructType | str = ENVELOPE) -> DataFrame:
    """Envelopes, or rows of another ``schema``, from Parquet files arriving in ``folder`` (files matching ``pattern``)."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                         starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """Envelopes from Kafka topics; needs Spark's Kafka connector on the classpath.

    ``options`` are passed to the reader as they are, for example security settings or ``maxOffsetsPerTrigger``.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting_offsets)
            .options(**(options or {}))
            .load())
