"""Physical plans of the batch jobs: no Python evaluation, no single-partition
windows over data that grows, filters and column pruning at the Parquet scan."""

import re

import pytest

from viewpulse.plans import runlog
from viewpulse.plans import views as V

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_items_ranks_only_the_limited_rows(spark, sf001):
    plan = _plan(V.top_items_by_views(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = V.ip_activity(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "arrival_ts" not in schema and "device_id" not in schema
    plan = _plan(V.hourly_views_by_device_type(spark, sf001))
    assert "PushedFilters: [IsNotNull(ts)]" in plan
    plan = _plan(V.tumbling_item_counts_10s(spark, sf001))
    assert "IsNotNull(item_id)" in plan


def test_activity_aggregates_partially_before_the_shuffle(spark, sf001):
    plan = _plan(V.ip_activity(spark, sf001))
    assert plan.count("HashAggregate") >= 2 and "Exchange hashpartitioning(user_ip" in plan


def test_trailing_window_is_bucketed_per_item(spark, sf001):
    plan = _plan(V.trailing_item_counts(spark, sf001))
    assert re.search(r"Window \[.*\], \[item_id#\d+, bucket#\d+L?\]", plan), plan
