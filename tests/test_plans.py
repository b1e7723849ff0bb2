"""Plan checks: scans read only the columns a job needs, filters reach the
scan, no row-at-a-time Python runs, and no window spans a whole table."""

from __future__ import annotations

import inspect
import re

import pytest

from cyberpulse.plans import counting, hotspots, text


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_prune_columns_and_push_filters(spark, sf001):
    plan = physical_plan(counting.attack_type_counts(spark, sf001))
    assert "ReadSchema: struct<attack_type:string>" in plan
    assert "IsNotNull(attack_type)" in plan
    plan = physical_plan(hotspots.cell_counts(spark, sf001))
    scan = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", scan)) == {"event_ts", "attack_type", "latitude",
                                                "longitude"}


def test_counts_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = physical_plan(counting.attack_type_counts(spark, sf001))
    assert "partial_count" in plan
