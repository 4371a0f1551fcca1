"""Jobs over the parsed log compared with DuckDB SQL stating their results."""

import pytest

from logrules.plans import ingest, rules, traffic
from tests.helpers import assert_same_rows, duck, tables_dir

CASES = [
    (ingest.parse_access_log, ingest.PARSE_ACCESS_LOG_SQL),
    (ingest.parse_rejects, ingest.PARSE_REJECTS_SQL),
    (ingest.decode_key_value, ingest.DECODE_KEY_VALUE_SQL),
    (ingest.redelivered_messages, ingest.REDELIVERED_MESSAGES_SQL),
    (rules.filter_status, rules.FILTER_STATUS_200_SQL),
    (rules.alerts_404, rules.ALERTS_404_SQL),
    (rules.alerts_503, rules.ALERTS_503_SQL),
    (rules.count_404, rules.COUNT_404_SQL),
    (rules.count_503, rules.COUNT_503_SQL),
    (rules.id_repetitions, rules.ID_REPETITIONS_SQL),
    (rules.distinct_id_count, rules.DISTINCT_ID_COUNT_SQL),
    (rules.distinct_ids, rules.DISTINCT_IDS_SQL),
    (rules.largest_200, rules.LARGEST_200_SQL),
    (rules.max_size_200, rules.MAX_SIZE_200_SQL),
    (rules.rule_report, rules.RULE_REPORT_SQL),
    (traffic.client_error_summary, traffic.CLIENT_ERROR_SUMMARY_SQL),
    (traffic.top_clients, traffic.TOP_CLIENTS_SQL),
    (traffic.page_hits, traffic.PAGE_HITS_SQL),
    (traffic.bytes_per_client, traffic.BYTES_PER_CLIENT_SQL),
    (traffic.user_agent_counts, traffic.USER_AGENT_COUNTS_SQL),
    (traffic.status_by_hour, traffic.STATUS_BY_HOUR_SQL),
    (traffic.status_counts_per_batch, traffic.STATUS_COUNTS_PER_BATCH_SQL),
    (traffic.largest_200_per_batch, traffic.LARGEST_200_PER_BATCH_SQL),
    (traffic.largest_200_per_client, traffic.LARGEST_200_PER_CLIENT_SQL),
    (traffic.reports_per_batch, traffic.REPORTS_PER_BATCH_SQL),
    (traffic.host_page_counts, traffic.HOST_PAGE_COUNTS_SQL),
]

ORDERED = {"id_repetitions", "client_error_summary", "top_clients"}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    folder = tables_dir(tables)
    actual = job(spark, folder).toPandas()
    expected = duck(folder).sql(sql).df()
    assert_same_rows(actual, expected, ordered=job.__name__ in ORDERED)
