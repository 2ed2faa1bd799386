"""Hand-worked staging, sequencing, payback and survival cases.

The customers, orders and spend below are made up for the test; each row
exercises one rule (case and spaces in codes, a zero gross, an unknown
customer, a missing id, sparse months, the 90-day churn boundary).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import cohorts as co
from cohortlens.operators import lifetime as lt
from cohortlens.operators import payback as pb
from cohortlens.operators import quality as qa
from cohortlens.operators import staging as st
from cohortlens.sources.schemas import RAW_CHANNEL_SPEND, RAW_CUSTOMERS, RAW_ORDERS


def ts(s):
    return dt.datetime.fromisoformat(s)


CUSTOMERS = [
    ("A", ts("2024-01-05 00:00:00"), " Meta_Ads ", " us"),
    ("B", ts("2024-01-10 00:00:00"), "meta_ads", "CA"),
    ("C", ts("2024-01-20 00:00:00"), "creator_network", "GB"),
    ("D", ts("2025-09-01 00:00:00"), "direct", "DE"),
    ("E", ts("2025-09-01 00:00:00"), "direct", "US"),
    ("F", ts("2024-01-01 00:00:00"), "google_ads", "US"),
    (None, ts("2024-01-01 00:00:00"), "direct", "US"),
]
LANDED = ts("2026-02-01 00:00:00")
ORDERS = [
    ("o1", "A", ts("2024-01-31 18:00:00"), 100.0, 10.0, 35.0, 0.0, " Completed", LANDED),
    ("o2", "A", ts("2024-02-01 06:00:00"), 50.0, 0.0, 20.0, 0.0, "completed", LANDED),
    ("o3", "A", ts("2024-04-15 05:00:00"), 80.0, 8.0, 28.0, 80.0, "refunded", LANDED),
    ("o4", "B", ts("2024-01-10 00:00:00"), 40.0, 0.0, 15.0, 0.0, "completed", LANDED),
    ("o5", "C", ts("2024-02-02 00:00:00"), 60.0, 15.0, 20.0, 0.0, "completed", LANDED),
    ("o6", "D", ts("2025-10-02 23:59:59"), 30.0, 0.0, 10.0, 0.0, "completed", LANDED),
    ("o7", "E", ts("2025-10-02 23:59:58"), 30.0, 0.0, 10.0, 0.0, "completed", LANDED),
    ("o8", "F", ts("2024-01-02 00:00:00"), 0.0, 0.0, 0.0, 0.0, "completed", LANDED),
    ("o9", "Z", ts("2024-01-02 00:00:00"), 10.0, 0.0, 3.0, 0.0, "completed", LANDED),
    (None, "B", ts("2024-03-01 00:00:00"), 10.0, 0.0, 3.0, 0.0, "completed", LANDED),
]
SPEND = [
    (dt.date(2024, 1, 1), "meta_ads", 90.0),
    (dt.date(2024, 2, 1), "creator_network", 10.0),
    (dt.date(2024, 1, 1), "google_ads", 500.0),
]


@pytest.fixture(scope="module")
def built(spark):
    customers = st.stage_customers(spark.createDataFrame(CUSTOMERS, RAW_CUSTOMERS))
    orders = st.stage_orders(spark.createDataFrame(ORDERS, RAW_ORDERS))
    spend = st.stage_channel_spend(spark.createDataFrame(SPEND, RAW_CHANNEL_SPEND))
    cohorts = co.assign_cohorts(customers, orders)
    fact = co.order_fact(orders, cohorts)
    cac = co.channel_cac(cohorts, spend)
    return {
        "raw_customers": spark.createDataFrame(CUSTOMERS, RAW_CUSTOMERS),
        "raw_orders": spark.createDataFrame(ORDERS, RAW_ORDERS),
        "customers": customers,
        "fact": fact,
        "payback": pb.cohort_payback(pb.cohort_activity(co.customer_months(customers, orders)), spend),
        "survival": lt.survival_input(lt.customer_lives(customers, orders)),
    }


def test_staging_normalizes_codes(built):
    a = built["customers"].where(F.col("customer_id") == "A").first()
    assert (a["acquisition_channel_id"], a["country_code"]) == ("meta_ads", "US")
    assert built["customers"].where(F.col("customer_id").isNull()).count() == 0


def test_fact_keeps_orders_of_known_customers_with_positive_gross(built):
    assert sorted(r[0] for r in built["fact"].select("order_id").collect()) == [f"o{i}" for i in range(1, 8)]


def test_sequence_gaps_and_margins_of_customer_a(built):
    rows = built["fact"].where(F.col("customer_id") == "A").orderBy("customer_order_sequence").collect()
    assert [r["cohort_month_index"] for r in rows] == [0, 1, 3]
    assert [r["days_since_prior_order"] for r in rows] == [0, 0, 73]
    assert [r["gross_contribution_margin"] for r in rows] == [Decimal("55.00"), Decimal("30.00"), Decimal("-36.00")]


EXPECTED_PAYBACK = [
    # cohort, channel, index, size, retention, margin, running, cac, ltv, recovered, ratio, status
    ("2024-01-01", "meta_ads", 0, 2, 1.0, "80.00", "80.00", 45.0, 40.0, -10.0, 0.89, "Unrecovered Capital"),
    ("2024-01-01", "meta_ads", 1, 2, 0.5, "30.00", "110.00", 45.0, 55.0, 20.0, 1.22, "Breakeven / Recovered"),
    ("2024-01-01", "meta_ads", 3, 2, 0.5, "-36.00", "74.00", 45.0, 37.0, -16.0, 0.82, "Unrecovered Capital"),
    ("2024-02-01", "creator_network", 0, 1, 1.0, "25.00", "25.00", 10.0, 25.0, 15.0, 2.5, "Profitable Compounding"),
    ("2025-10-01", "direct", 0, 2, 1.0, "40.00", "40.00", 0.0, 20.0, 40.0, None, "Organic / Pure Profit"),
]


def test_payback_mart(built):
    got = sorted(
        (
            str(r["cohort_month"]),
            r["acquisition_channel_id"],
            r["cohort_month_index"],
            r["cohort_starting_customers"],
            r["retention_rate"],
            str(r["period_net_margin"]),
            str(r["cumulative_net_margin"]),
            r["channel_cac"],
            r["cumulative_margin_ltv"],
            r["net_capital_recovery_dollars"],
            r["cumulative_ltv_to_cac_ratio"],
            r["payback_status"],
        )
        for r in built["payback"].collect()
    )
    assert got == sorted(EXPECTED_PAYBACK)


EXPECTED_SURVIVAL = {
    # customer: paid, discount share, orders, margin, duration, churned
    "A": (True, 0.1, 3, "49.00", "2.45", 1),
    "B": (True, 0.0, 1, "25.00", "0.99", 1),
    "C": (False, 0.25, 1, "25.00", "0.99", 1),
    "D": (False, 0.0, 1, "20.00", "0.99", 0),
    "E": (False, 0.0, 1, "20.00", "0.99", 1),
}


def test_survival_mart_and_churn_boundary(built):
    got = {
        r["customer_id"]: (
            r["is_paid_acquisition"],
            r["m0_discount_share"],
            r["lifetime_orders_count"],
            str(r["lifetime_margin_total"]),
            str(r["observed_duration_t"]),
            r["event_churned_e"],
        )
        for r in built["survival"].collect()
    }
    assert got == EXPECTED_SURVIVAL


def test_input_checks_find_the_planted_faults(built):
    fk = qa.check_foreign_key(built["raw_orders"], built["raw_customers"]).first()
    assert fk["violations"] == 1
    bounds = {r["check"]: r["violations"] for r in qa.check_order_bounds(built["raw_orders"]).collect()}
    assert bounds["gross_positive"] == 1
    assert sum(bounds.values()) == 1


def test_retention_starts_at_one_and_running_margin_ends_at_total(built):
    payback = built["payback"]
    assert {r[0] for r in payback.where(F.col("cohort_month_index") == 0).select("retention_rate").collect()} == {1.0}
    last = payback.where(F.col("cohort_month_index") == 3).first()
    assert last["cumulative_net_margin"] == Decimal("74.00")
