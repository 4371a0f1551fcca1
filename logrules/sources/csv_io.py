"""CSV files with a header, written and read back without loss.

Every field is quoted and inner quotes are doubled, leading and trailing
spaces are kept, and records may span lines (a field can hold a carriage
return or newline). Reading uses the declared schema, never inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header line; empty strings stay quoted."""
    (df.write.mode("errorifexists").options(**_OPTIONS)
     .option("quoteAll", "true").option("emptyValue", '""').option("nullValue", "")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with an explicit schema."""
    return (spark.read.options(**_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
            .option("emptyValue", "").option("nullValue", None)
            .schema(schema).csv(path))
