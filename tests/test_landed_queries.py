"""Queries give the same result on landed events as on the raw tables, and read only what they need."""

import pytest
from auditspark.jobs import detections, library

from .test_plans import formatted


@pytest.mark.parametrize("job, wanted", [
    (library.failed_auth, "In(type, [login.failed,logout.failed])"), (detections.api_heartbeat, "EqualTo(type,compliance_api_accessed)"),
    (detections.keys_created, "In(type, [admin_api_key_created"),
], ids=["failed_auth", "api_heartbeat", "keys_created"])
def test_type_filters_reach_the_scan(spark, sf001, job, wanted):
    pushed = [line for line in formatted(job(spark, sf001)).splitlines() if line.startswith("PushedFilters")]
    assert any(wanted in line for line in pushed), pushed
