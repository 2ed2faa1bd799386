"""Queries without a fixed statement, checked against exact or brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import projection as pj
from cohortlens.operators import reporting as rp
from cohortlens.operators import weibull as wb
from cohortlens.plans import catalog
from cohortlens.plans.models import Models


def _bound(exact: int) -> float:
    return max(0.05 * exact, 2)


def test_approximate_retention_is_within_bounds(spark, small):
    exact = {
        (r[0], r[1], r[2]): r for r in catalog.cohort_retention(spark, small).collect()
    }
    approx = catalog.approx_cohort_retention(spark, small).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r[0], r[1], r[2])]
        assert abs(r["cohort_starting_customers"] - e["cohort_starting_customers"]) <= _bound(e["cohort_starting_customers"])
        assert abs(r["active_retained_customers"] - e["active_retained_customers"]) <= _bound(e["active_retained_customers"])


def test_gap_quantiles_satisfy_the_rank_condition(spark, small):
    fact = Models(spark, small).fact
    gaps = {}
    for r in fact.where("customer_order_sequence > 1").select("acquisition_channel_id", "days_since_prior_order").collect():
        gaps.setdefault(r[0], []).append(r[1])
    for r in rp.inter_order_gap_quantiles(fact).collect():
        g = np.array(gaps[r["acquisition_channel_id"]])
        assert r["repeat_orders"] == len(g)
        assert r["mean_days"] == pytest.approx(g.mean())
        for q, v in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            assert (g <= v).mean() >= q - 0.01
            assert (g >= v).mean() >= 1 - q - 0.01


def test_risk_scores_rank_and_hazard(spark, tiny):
    scores = catalog.cox_risk_scores(spark, tiny).toPandas()
    lp = scores["linear_predictor"].to_numpy()
    expected = np.array([1 + int((lp > x).sum()) for x in lp])
    assert (scores["risk_rank"].to_numpy() == expected).all()
    assert np.allclose(scores["relative_hazard"], np.exp(lp))


def test_cox_summary_is_consistent(spark, tiny):
    summary = catalog.cox_ph(spark, tiny).toPandas()
    assert summary["covariate"].iloc[0] == "m0_gross_order_value"
    assert np.allclose(summary["hazard_ratio_exp_coef"], np.exp(summary["coef"]))
    z = (summary["coef"] / summary["se_coef"]).abs()
    assert np.allclose(summary["p"], [math.erfc(v / math.sqrt(2)) for v in z])
    assert np.allclose(summary["neg_log2_p"], -np.log2(summary["p"]))


def _profile_loglik(groups, k):
    total = 0.0
    for t, d in groups.values():
        dg = d.sum()
        rate_k = dg / np.power(t, k).sum()
        total += dg * math.log(k) + dg * math.log(rate_k) + (k - 1) * (d * np.log(t)).sum() - rate_k * np.power(t, k).sum()
    return total


def test_weibull_fit_maximizes_the_likelihood(spark, tiny):
    m = Models(spark, tiny)
    rows = m.survival.join(m.acquisition_channels.select("acquisition_channel_id"), "acquisition_channel_id", "left_semi")
    fit = wb.fit_weibull(rows).collect()
    groups = {}
    for r in rows.select("acquisition_channel_id", "observed_duration_t", "event_churned_e").collect():
        groups.setdefault(r[0], ([], []))
        groups[r[0]][0].append(max(float(r[1]), 0.01))
        groups[r[0]][1].append(r[2])
    groups = {g: (np.array(t), np.array(d, dtype=float)) for g, (t, d) in groups.items()}
    k = fit[0]["shape"]
    best = _profile_loglik(groups, k)
    for h in (1e-4, -1e-4):
        assert _profile_loglik(groups, k + h) <= best
    for r in fit:
        t, d = groups[r["acquisition_channel_id"]]
        assert r["rate"] == pytest.approx((d.sum() / np.power(t, k).sum()) ** (1 / k))
        assert (r["customers"], r["events"]) == (len(t), int(d.sum()))


def test_fitted_curves_follow_the_formula(spark, tiny):
    fit = catalog.fit_weibull(spark, tiny)
    params = {r[0]: (r["rate"], r["shape"]) for r in fit.collect()}
    for r in pj.fitted_curves(fit, rounded=False).collect():
        rate, shape = params[r[0]]
        expected = 1.0 if r[1] == 0 else math.exp(-((rate * r[1]) ** shape))
        assert r["survival_probability_s_t"] == pytest.approx(expected, abs=1e-15)
        assert r["ci_lower_bound"] == r["survival_probability_s_t"] == r["ci_upper_bound"]


def test_data_driven_ltv_has_one_row_per_fitted_channel(spark, tiny):
    got = catalog.data_driven_ltv(spark, tiny).collect()
    fitted = {r[0] for r in catalog.fit_weibull(spark, tiny).collect()}
    assert {r[0] for r in got} == fitted
    for r in got:
        assert r["dcf_ltv_24"] <= r["nominal_ltv_24"] + 1e-9 or r["dcf_ltv_24"] < 0


def test_tracking_strings_map_to_channels(spark):
    # Made-up first-touch strings: a tagged landing URL, a path, junk and a plain id.
    raw = spark.createDataFrame(
        [
            ("meta_ads?utm_source=ig&utm_medium=paid_social&utm_campaign=spring",),
            ("google_ads/cpc/brand-exact/kw",),
            ("(not set)",),
            (" Direct ",),
            (None,),
        ],
        "acquisition_channel_id string",
    )
    channels = spark.createDataFrame(
        [("meta_ads", "Meta Ads", "Paid Social"), ("google_ads", "Google Ads", "Paid Search"), ("direct", "Direct", "Organic/Owned")],
        "acquisition_channel_id string, channel_name string, channel_type string",
    )
    got = {r["raw_channel"]: r for r in rp.parse_utm_channels(raw.withColumn("customer_id", F.lit("x")), channels).collect()}
    tagged = got["meta_ads?utm_source=ig&utm_medium=paid_social&utm_campaign=spring"]
    assert (tagged["acquisition_channel_id"], tagged["utm_source"], tagged["utm_medium"], tagged["utm_campaign"]) == (
        "meta_ads", "ig", "paid_social", "spring",
    )
    assert got["google_ads/cpc/brand-exact/kw"]["channel_type"] == "Paid Search"
    assert got["(not set)"]["acquisition_channel_id"] is None
    assert got[" Direct "]["acquisition_channel_id"] == "direct"
    assert got[None]["acquisition_channel_id"] is None
