"""Physical-plan checks: pushdown, pruning, and Python only where it is needed."""

import pytest

from auditspark.jobs import correlation, detections, health, library, sinks


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def formatted(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_analytic_scans_skip_unread_columns(spark, sf001):
    text = formatted(library.failed_auth(spark, sf001))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans
    for line in scans:
        assert "user_agent" not in line and "url" not in line and "scopes" not in line


PYTHON_FREE = [
    library.failed_auth, library.api_key_lifecycle, library.compliance_self_audit, library.actor_ip_distribution,
    library.cross_vendor_cohorts, detections.api_heartbeat, detections.tool_calls, detections.chat_volume_spikes,
    detections.takeover_candidates, detections.impossible_travel_candidates, health.stale_alarm, health.feed_gaps,
    correlation.enrich_geo, correlation.actions_after_costly_call, sinks.number_flush_batches,
]


@pytest.mark.parametrize("job", PYTHON_FREE, ids=lambda j: j.__name__)
def test_no_python_in_the_plan(spark, sf001, job):
    text = plan_of(job(spark, sf001))
    for marker in ("ArrowEvalPython", "BatchEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text, marker
