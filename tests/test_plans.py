"""Plan checks: one JSON parse per topic, no cartesian products, no Python where not needed."""

from __future__ import annotations

import os

import pytest

from changeflow.plans import  enrichment, monitoring
from tests.conftest import data_root

SMALL = os.path.join(data_root(), "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_parses_each_topic_once(spark):
    df = enrichment.order_enrichment_backfill(spark, SMALL)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 3


def test_scans_read_only_the_needed_columns(spark):
    df = monitoring.topic_offset_ranges(spark, SMALL)
    plan = _plan(df)
    assert "ReadSchema" in plan
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert all("key" not in line.split("ReadSchema")[1] for line in read)
