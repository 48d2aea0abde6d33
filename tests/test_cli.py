"""The command line finds jobs by module and function name."""

from __future__ import annotations

import pytest

from irradiant.__main__ import resolve
from irradiant.plans import regions
from irradiant.streaming import jobs


def test_resolve_jobs():
    assert resolve("regions.cluster_hourly_means") is regions.cluster_hourly_means
    assert resolve("streaming.jobs.stream_ingest_readings") is jobs.stream_ingest_readings
    with pytest.raises(SystemExit):
        resolve("regions.no_such_job")
