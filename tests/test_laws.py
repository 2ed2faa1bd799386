"""Laws the staging and marts obey whatever the layout or session settings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import staging as st
from cohortlens.plans import catalog
from cohortlens.plans.models import Models


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_repeating_input_rows_changes_nothing(spark, tiny):
    m = Models(spark, tiny)
    doubled_orders = m.raw_orders.unionByName(m.raw_orders)
    doubled_customers = m.raw_customers.unionByName(m.raw_customers)
    assert _rows(st.stage_orders(doubled_orders)) == _rows(st.stage_orders(m.raw_orders))
    assert _rows(st.stage_customers(doubled_customers)) == _rows(st.stage_customers(m.raw_customers))


def test_channel_case_and_spaces_do_not_matter(spark, tiny):
    raw = Models(spark, tiny).raw_customers
    noisy = raw.withColumn(
        "acquisition_channel_id",
        F.concat(F.lit("  \t"), F.upper("acquisition_channel_id"), F.lit(" ")),
    )
    assert _rows(st.stage_customers(noisy)) == _rows(st.stage_customers(raw))


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_marts_do_not_depend_on_session_time_zone(spark, tiny, zone):
    base = {n: _rows(getattr(catalog, n)(spark, tiny)) for n in ("order_fact", "survival_input", "cohort_payback")}
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for name, rows in base.items():
            assert _rows(getattr(catalog, name)(spark, tiny)) == rows
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_marts_do_not_depend_on_partitioning(spark, tiny):
    base = _rows(catalog.cohort_payback(spark, tiny))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert _rows(catalog.cohort_payback(spark, tiny)) == base
        assert _rows(catalog.kaplan_meier(spark, tiny)) == _rows(catalog.kaplan_meier(spark, tiny))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
