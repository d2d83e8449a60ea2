"""The query library against its reference SQL at sf0.01."""

import pytest

from auditspark.jobs import library as jobs
from auditspark.plans import sql

from .compare import assert_same_rows, rows_of_spark, rows_of_sql

CASES = [
    ("failed_auth", True),
    ("api_key_lifecycle", False),
    ("compliance_self_audit", True),
    ("actor_ip_distribution", True),
    ("cross_vendor_cohorts", True),
]


@pytest.mark.parametrize("name,ordered", CASES)
def test_matches_reference_sql(spark, sf001, name, ordered):
    got = rows_of_spark(getattr(jobs, name)(spark, sf001))
    want = rows_of_sql(sf001, sql.load(name))
    assert len(want) > 0
    assert_same_rows(got, want, ordered=ordered)


def test_lifecycle_is_newest_first(spark, sf001):
    times = [r.event_time for r in jobs.api_key_lifecycle(spark, sf001).collect()]
    assert times == sorted(times, reverse=True)
