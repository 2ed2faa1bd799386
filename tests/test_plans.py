"""Plan shape: JVM-side expressions, partitioned windows, pruned scans."""

from __future__ import annotations

import pytest

from cohortlens.plans import catalog

ROW_LEVEL = ["order_fact", "cohort_payback", "survival_input", "customer_lifetime", "monthly_unit_economics",
             "repeat_purchase_rate", "kaplan_meier", "quarantine_invalid_orders", "daily_channel_orders"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ROW_LEVEL)
def test_no_python_evaluation_and_no_single_partition_exchange(spark, tiny, name):
    plan = _plan(getattr(catalog, name)(spark, tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    assert "SinglePartition" not in plan


def test_order_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(catalog.check_order_bounds(spark, tiny))
    assert "order_status" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_filters_reach_the_scan(spark, tiny):
    plan = _plan(catalog.stage_channel_spend(spark, tiny))
    assert "PushedFilters: [IsNotNull(spend_month)]" in plan


@pytest.mark.parametrize("name", ["cohort_payback", "cohort_retention", "cumulative_ltv", "survival_input", "kaplan_meier", "segment_economics"])
def test_marts_read_the_orders_once(spark, tiny, name):
    scans = [line for line in _plan(getattr(catalog, name)(spark, tiny)).splitlines() if "FileScan" in line and "raw_orders" in line]
    assert len(scans) == 1
