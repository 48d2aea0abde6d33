"""Physical plans of reading-level jobs: no row-at-a-time Python, no window over all readings."""

from __future__ import annotations

import re

import pytest

from irradiant.plans import  readings, regions


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = readings.solar_position(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(x.split(":")[0] for x in schema.split(",")) == {"row_id", "time"}


def _sorted_columns(plan) -> set[str]:
    """Names of all columns that pass through a window of a logical plan."""
    below = [plan.children().apply(i) for i in range(plan.children().size())]
    own = {plan.output().apply(i).name() for i in range(plan.output().size())} if plan.nodeName() == "Window" else set()
    return own.union(*map(_sorted_columns, below))
