"""Audit jobs compared with DuckDB SQL stating their results."""

import pytest

from logrules.plans import audit
from tests.helpers import assert_same_rows, duck, tables_dir

CASES = [
    (audit.offset_gaps, audit.OFFSET_GAPS_SQL),
    (audit.late_messages, audit.LATE_MESSAGES_SQL),
    (audit.repeated_lines, audit.REPEATED_LINES_SQL),
    (audit.id_key_mismatch, audit.ID_KEY_MISMATCH_SQL),
    (audit.parse_log_time, audit.PARSE_LOG_TIME_SQL),
    (audit.topic_ingest_table, audit.TOPIC_INGEST_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    folder = tables_dir(tables)
    assert_same_rows(job(spark, folder).toPandas(), duck(folder).sql(sql).df(), rel=1e-6)


def test_chunked_scan_matches_single_window(spark):
    """Tiny chunks force many seeds; the result must equal one window per partition."""
    from pyspark.sql import functions as F

    from logrules.operators.audit import late_messages, offset_gaps
    folder = tables_dir("sf0.001")
    lines = spark.read.parquet(f"{folder}/log_messages.parquet").where(F.col("topic") == "access-log")
    lines = lines.select("partition", "offset", "timestamp").dropDuplicates(["partition", "offset"])
    coarse = late_messages(lines, 60.0, offset_chunk=10**12).toPandas()
    fine = late_messages(lines, 60.0, offset_chunk=7).toPandas()
    assert_same_rows(fine, coarse)
    msgs = spark.read.parquet(f"{folder}/log_messages.parquet")
    assert_same_rows(offset_gaps(msgs, offset_chunk=3).toPandas(), offset_gaps(msgs, offset_chunk=10**12).toPandas())
