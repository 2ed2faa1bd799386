"""Projection against published planning outputs and its own laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import projection as pj
from cohortlens.operators import quality as qa
from cohortlens.sources.schemas import PROJECTION_PARAMS, SCENARIO_PARAMS

# Planning constants per channel: hazard multiplier, band width, first-month
# margin, later monthly margin, acquisition cost.
PLANNING = [
    ("organic_search", 0.65, 0.035, 46.0, 32.0, 0.0),
    ("direct", 0.78, 0.040, 44.0, 28.0, 0.0),
    ("google_ads", 1.00, 0.045, 42.0, 25.0, 46.0),
    ("meta_ads", 1.30, 0.050, 38.0, 22.0, 38.0),
    ("creator_network", 1.60, 0.060, 34.0, 18.0, 32.0),
]

# Published rows: channel, t, S, lower, upper, period margin, factor,
# nominal total, DCF total, ratio, flags.
GOLDEN = [
    ("organic_search", 1, 0.7278, 0.7183, 0.7374, 23.29, 0.9906, 69.29, 69.07, None, 1, 1),
    ("organic_search", 24, 0.0135, 0.0, 0.0481, 0.43, 0.7972, 172.59, 166.08, None, 1, 1),
    ("direct", 12, 0.059, 0.0213, 0.0966, 1.65, 0.8929, 128.11, 124.98, None, 1, 1),
    ("google_ads", 0, 1.0, 1.0, 1.0, 42.0, 1.0, 42.0, 42.0, 0.91, 0, 0),
    ("google_ads", 1, 0.6362, 0.6198, 0.6525, 15.9, 0.9906, 57.9, 57.75, 1.26, 1, 1),
    ("meta_ads", 0, 1.0, 1.0, 1.0, 38.0, 1.0, 38.0, 38.0, 1.0, 1, 1),
    ("creator_network", 24, 0.0001, 0.0, 0.0601, 0.0, 0.7972, 59.3, 58.62, 1.83, 1, 1),
]


@pytest.fixture(scope="module")
def params(spark):
    return spark.createDataFrame(PLANNING, PROJECTION_PARAMS)


def test_published_rows(params):
    curves = {(r[0], r[1]): r for r in pj.weibull_curves(params).collect()}
    dcf = {(r[0], r[1]): r for r in pj.planning_dcf_ltv(params).collect()}
    for ch, t, s, lo, hi, margin, factor, nominal, total, ratio, f1, f2 in GOLDEN:
        c, d = curves[(ch, t)], dcf[(ch, t)]
        assert (c["survival_probability_s_t"], c["ci_lower_bound"], c["ci_upper_bound"]) == (s, lo, hi)
        assert d["weibull_survival_s_t"] == s
        assert d["expected_period_margin"] == margin
        assert d["discount_factor"] == factor
        assert (d["cumulative_undiscounted_ltv"], d["cumulative_dcf_ltv"]) == (nominal, total)
        assert d["dcf_ltv_to_cac_ratio"] == ratio
        assert (d["undiscounted_payback_flag"], d["dcf_payback_flag"]) == (f1, f2)


def test_channel_summary_totals(params):
    summary = {r[0]: r for r in pj.channel_summary(pj.planning_dcf_ltv(params)).collect()}
    assert (summary["organic_search"]["nominal_ltv_24"], summary["organic_search"]["dcf_ltv_24"]) == (172.59, 166.08)
    assert (summary["direct"]["nominal_ltv_24"], summary["direct"]["dcf_ltv_24"]) == (135.33, 131.16)
    assert (summary["google_ads"]["nominal_ltv_24"], summary["google_ads"]["dcf_ltv_24"]) == (103.81, 101.44)
    assert summary["google_ads"]["payback_month"] == 1
    assert (summary["meta_ads"]["nominal_ltv_24"], summary["meta_ads"]["dcf_ltv_24"]) == (77.95, 76.69)
    assert summary["meta_ads"]["payback_month"] == 0
    assert (summary["creator_network"]["nominal_ltv_24"], summary["creator_network"]["dcf_ltv_24"]) == (59.3, 58.62)
    assert summary["organic_search"]["portfolio_status"] == "Organic / Pure Profit"


def test_projection_invariants_hold(params):
    report = qa.check_projection(pj.weibull_curves(params), pj.planning_dcf_ltv(params))
    assert {r["check"]: r["violations"] for r in report.collect()} == {
        "survival_in_range": 0,
        "survival_non_increasing": 0,
        "dcf_within_nominal": 0,
    }


def test_zero_rate_scenario_makes_dcf_equal_nominal(spark, params):
    scenarios = spark.createDataFrame([(1, "flat", 0.0, 1.0), (2, "stress", 0.2, 0.8)], SCENARIO_PARAMS)
    rows = pj.dcf_scenarios(params, scenarios).collect()
    for r in rows:
        if r["param_id"] == 1:
            assert r["nominal_ltv_24"] == r["dcf_ltv_24"]
        else:
            assert r["dcf_ltv_24"] < r["nominal_ltv_24"]
    base = {r[0]: r for r in pj.channel_summary(pj.planning_dcf_ltv(params)).collect()}
    flat = {r["acquisition_channel_id"]: r for r in rows if r["param_id"] == 1}
    assert flat["google_ads"]["nominal_ltv_24"] == base["google_ads"]["nominal_ltv_24"]


def test_fitted_curves_order_by_hazard(spark):
    fit = spark.createDataFrame(
        [("slow", 1.2, 0.1), ("fast", 1.2, 0.3)], "acquisition_channel_id string, shape double, rate double"
    )
    curves = {(r[0], r[1]): r[2] for r in pj.fitted_curves(fit).collect()}
    for t in range(1, 25):
        assert curves[("fast", t)] <= curves[("slow", t)]
    assert curves[("fast", 0)] == 1.0


def test_budget_response_is_null_without_base_spend(spark):
    lives = spark.createDataFrame(
        [("paid", 10.0), ("organic", 5.0)], "acquisition_channel_id string, lifetime_margin_total double"
    ).withColumn("lifetime_margin_total", F.col("lifetime_margin_total").cast("decimal(24,2)"))
    spend = spark.createDataFrame([("paid", 100.0)], "acquisition_channel_id string, marketing_spend double")
    mult = spark.createDataFrame([(1, 1.0), (2, 2.0)], "scenario_id long, spend_multiplier double")
    rows = {(r[0], r[1]): r for r in pj.budget_response(lives, spend, mult).collect()}
    assert rows[("organic", 2)]["projected_margin"] is None
    assert rows[("paid", 1)]["marginal_return"] is None
    assert rows[("paid", 2)]["projected_margin"] == pytest.approx(10.0 * 2**0.85)
