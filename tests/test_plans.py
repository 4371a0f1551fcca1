"""Physical plans: no Python in parsing, rules or reconciliation; no window over all rows in one task."""

import re

import pytest

from logrules.plans import analytics, audit, documents, ingest, reconcile, rules, state, traffic
from tests.helpers import tables_dir

JOBS = [ingest.valid_rows, ingest.parse_rejects, rules.rule_report, rules.id_repetitions,
        traffic.client_error_summary, traffic.reports_per_batch, traffic.largest_200_per_client,
        audit.late_messages, audit.offset_gaps, audit.repeated_lines, state.readable_state, state.state_lookup,
        reconcile.reconcile_by_key, reconcile.reconcile_by_batch, reconcile.running_reconcile,
        documents.newest_documents, analytics.client_sessions, analytics.approx_top_pages]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_the_jvm_and_partitions_windows(spark, job):
    plan = plan_text(job(spark, tables_dir("sf0.001")))
    assert not re.search(r"Python|ArrowEval|BatchEval", plan)
    for line in plan.splitlines():
        if re.search(r"\bWindow\b", line) and "windowspecdefinition" in line:
            assert "], [], [" not in line, line


def test_topic_filter_and_columns_reach_the_scan(spark):
    plan = plan_text(rules.count_404(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,access-log)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


@pytest.mark.parametrize("job", [rules.alerts_404, rules.alerts_503, audit.id_key_mismatch])
def test_selective_jobs_filter_before_the_shuffle(spark, job):
    plan = plan_text(job(spark, tables_dir("sf0.001")))
    exchange = plan.index("Exchange hashpartitioning(partition")
    asked = {"alerts_404": "= 404)", "alerts_503": "= 503)"}.get(job.__name__, "NOT (")
    assert asked in plan[exchange:]
