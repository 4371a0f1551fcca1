"""The stored-record dump: one value per client, in a JSON or an older comma layout.

JSON values are parsed into Spark's variant type, which keeps the type of
every member, so a size written as a JSON string or a decimal is told apart
from a JSON integer without a Python parser. Values that fail are quarantined
with a reason instead of failing the load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logrules.functions import int32_text
from logrules.schema import NUMERIC_PAYLOAD_FIELDS, PAYLOAD_FIELDS, TEXT_PAYLOAD_FIELDS
from logrules.session import table_path

# Stored records count as live when they expire after this instant (or never).
DEFAULT_AS_OF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

_INT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def read_state_store(spark: SparkSession, tables_dir: str, name: str = "state_store") -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _json_fields(value: Column) -> tuple[Column, dict[str, Column]]:
    v = F.try_parse_json(value)
    ok = F.schema_of_variant(v).startswith("OBJECT<")
    fields = {}
    for name in TEXT_PAYLOAD_FIELDS:
        ok = ok & (F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant")) == F.lit("STRING"))
        fields[name] = F.variant_get(v, f"$.{name}", "string")
    for name in NUMERIC_PAYLOAD_FIELDS:
        kind = F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))
        number = F.try_variant_get(v, f"$.{name}", "int")
        ok = ok & kind.isin(*_INT_TYPES) & number.isNotNull()
        fields[name] = number
    return F.coalesce(ok, F.lit(False)), fields


def _legacy_fields(value: Column) -> tuple[Column, dict[str, Column]]:
    inner = F.substring(value, F.lit(2), F.length(value) - 2)
    parts = F.split(inner, ",", -1)
    fields = {name: F.get(parts, i) for i, name in enumerate(PAYLOAD_FIELDS)}
    fields["responseCode"] = int32_text(fields["responseCode"])
    fields["responseSize"] = int32_text(fields["responseSize"])
    ok = (value.endswith(")") & (F.length(value) >= 2) & (F.size(parts) == len(PAYLOAD_FIELDS))
          & fields["responseCode"].isNotNull() & fields["responseSize"].isNotNull())
    return F.coalesce(ok, F.lit(False)), fields


def classify(store: DataFrame) -> DataFrame:
    """Every stored pair with its layout, its seven typed fields and a reject reason.

    ``reason`` is null for a readable value, else ``empty``, ``bad_legacy``
    (starts with ``(`` but breaks the comma layout) or ``bad_json``.
    """
    value = F.col("value")
    legacy = value.startswith("(")
    json_ok, json_f = _json_fields(value)
    legacy_ok, legacy_f = _legacy_fields(value)
    reason = (F.when(value == "", F.lit("empty"))
              .when(legacy & ~legacy_ok, F.lit("bad_legacy"))
              .when(~legacy & ~json_ok, F.lit("bad_json")))
    fields = [F.when(legacy, legacy_f[n]).otherwise(json_f[n]).alias(n) for n in PAYLOAD_FIELDS]
    return store.select(
        "key", "value", "written_at", "expires_at", *fields,
        F.when(legacy, F.lit("legacy")).otherwise(F.lit("json")).alias("layout"),
        reason.alias("reason"))


def unpack_state(store: DataFrame) -> DataFrame:
    """Typed stored records, one per readable key: id, seven fields, times, layout."""
    return (classify(store).where(F.col("reason").isNull())
            .select(F.col("key").alias("id"), *PAYLOAD_FIELDS, "written_at", "expires_at", "layout"))


def state_rejects(store: DataFrame) -> DataFrame:
    """Stored pairs that cannot be read as a record, with the reason."""
    return classify(store).where(F.col("reason").isNotNull()).select("key", "value", "reason")


def live(records: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Records that have not expired at ``as_of`` (no expiry, or expiry later)."""
    return records.where(F.col("expires_at").isNull() | (F.col("expires_at") > F.lit(as_of)))


def stored_records(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Live typed stored records of the dump in ``tables_dir``."""
    return live(unpack_state(read_state_store(spark, tables_dir)), as_of)
