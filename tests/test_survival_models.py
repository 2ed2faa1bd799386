"""Survival estimators against published remission times.

Leukaemia remission times in weeks (Freireich et al. 1963, analysed in Cox
1972); the second value is 1 for an observed relapse and 0 for a censored time.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import cox, survival, weibull

TREATED = [(6, 1), (6, 1), (6, 1), (6, 0), (7, 1), (9, 0), (10, 1), (10, 0), (11, 0), (13, 1), (16, 1),
           (17, 0), (19, 0), (20, 0), (22, 1), (23, 1), (25, 0), (32, 0), (32, 0), (34, 0), (35, 0)]
CONTROL = [(1, 1), (1, 1), (2, 1), (2, 1), (3, 1), (4, 1), (4, 1), (5, 1), (5, 1), (8, 1), (8, 1), (8, 1),
           (8, 1), (11, 1), (11, 1), (12, 1), (12, 1), (15, 1), (17, 1), (22, 1), (23, 1)]


@pytest.fixture(scope="module")
def remission(spark):
    rows = [(f"t{i}", "treated", float(t), e, 0.0) for i, (t, e) in enumerate(TREATED)]
    rows += [(f"c{i}", "control", float(t), e, 1.0) for i, (t, e) in enumerate(CONTROL)]
    return spark.createDataFrame(
        rows, "customer_id string, acquisition_channel_id string, observed_duration_t double, event_churned_e int, control double"
    )


def test_kaplan_meier_treated_arm(remission):
    km = survival.kaplan_meier(remission).where(F.col("acquisition_channel_id") == "treated")
    got = {r["duration_t"]: r for r in km.collect()}
    expected = {
        6: (21, 3, 0.8571, 0.0764, 0.6197, 0.9516),
        7: (17, 1, 0.8067, 0.0869, 0.5631, 0.9228),
        10: (15, 1, 0.7529, 0.0963, 0.5032, 0.8894),
        13: (12, 1, 0.6902, 0.1068, 0.4316, 0.8491),
        16: (11, 1, 0.6275, 0.1141, 0.3675, 0.8049),
        22: (7, 1, 0.5378, 0.1282, 0.2678, 0.7468),
        23: (6, 1, 0.4482, 0.1346, 0.1881, 0.6801),
    }
    for t, (n, d, s, se, lo, hi) in expected.items():
        r = got[float(t)]
        assert (r["at_risk"], r["events"]) == (n, d)
        assert r["survival"] == pytest.approx(s, abs=5e-5)
        assert r["greenwood_se"] == pytest.approx(se, abs=5e-5)
        assert r["ci_lower"] == pytest.approx(lo, abs=5e-5)
        assert r["ci_upper"] == pytest.approx(hi, abs=5e-5)


def test_kaplan_meier_reaches_zero_in_control_arm(remission):
    km = survival.kaplan_meier(remission).where(F.col("acquisition_channel_id") == "control")
    last = km.orderBy(F.col("duration_t").desc()).first()
    assert last["duration_t"] == 23.0
    assert last["survival"] == 0.0
    assert last["ci_lower"] == 0.0 and last["ci_upper"] == 0.0


def test_kaplan_meier_without_censoring_is_one_minus_ecdf(spark):
    times = [1.0, 2.0, 2.0, 3.5, 4.0, 4.0, 4.0, 7.25]
    df = spark.createDataFrame([("a", t, 1) for t in times], "acquisition_channel_id string, observed_duration_t double, event_churned_e int")
    for r in survival.kaplan_meier(df).collect():
        ecdf = sum(1 for t in times if t <= r["duration_t"]) / len(times)
        assert r["survival"] == pytest.approx(1 - ecdf, abs=1e-12)


def test_step_function_reads_last_estimate_at_months(remission):
    km = survival.kaplan_meier(remission)
    curve = {
        (r["acquisition_channel_id"], r["tenure_month_t"]): r["survival_probability_s_t"]
        for r in survival.step_function_at_months(km, horizon=24).collect()
    }
    assert curve[("treated", 0)] == 1.0
    assert curve[("treated", 5)] == 1.0
    assert curve[("treated", 6)] == 0.8571
    assert curve[("treated", 9)] == 0.8067
    assert curve[("treated", 24)] == 0.4482
    assert curve[("control", 24)] == 0.0


def test_weibull_shared_shape(remission):
    fit = {r["acquisition_channel_id"]: r for r in weibull.fit_weibull(remission, reference="treated").collect()}
    assert fit["treated"]["shape"] == pytest.approx(1.3658, abs=5e-4)
    assert fit["treated"]["rate"] == pytest.approx(0.02973, abs=5e-5)
    assert fit["control"]["rate"] == pytest.approx(0.10557, abs=5e-5)
    assert fit["treated"]["hazard_mult"] == pytest.approx(1.0)
    assert fit["control"]["customers"] == 21 and fit["control"]["events"] == 21


def test_weibull_single_arm(spark, remission):
    arm = remission.where(F.col("acquisition_channel_id") == "treated")
    fit = weibull.fit_weibull(arm, reference="treated").first()
    assert fit["shape"] == pytest.approx(1.3537, abs=5e-4)
    assert fit["rate"] == pytest.approx(0.02962, abs=5e-5)


def test_weibull_without_events_fails(spark):
    df = spark.createDataFrame([("a", 1.0, 0), ("a", 2.0, 0)], "acquisition_channel_id string, observed_duration_t double, event_churned_e int")
    with pytest.raises(weibull.NoMaximum):
        weibull.fit_weibull(df)


@pytest.mark.parametrize("ties,coef,se", [("efron", 1.5721, 0.4124), ("breslow", 1.5092, 0.4096)])
def test_cox_single_covariate(remission, ties, coef, se):
    fit = cox.fit_cox(remission, ["control"], [F.col("control")], ties=ties)
    b, s = fit.coef, fit.se
    assert b[0] == pytest.approx(coef, abs=5e-4)
    assert math.exp(b[0]) == pytest.approx(math.exp(coef), rel=1e-3)
    assert s[0] == pytest.approx(se, abs=5e-4)


def test_a_category_counts_like_a_column_of_zeros_and_ones(remission):
    as_number = cox.fit_cox(remission, ["control"], [F.col("control")])
    as_category = cox.fit_cox(remission, [], [], "acquisition_channel_id")
    assert as_category.names == ["acquisition_channel_id_treated"]
    assert as_category.coef[0] == pytest.approx(-as_number.coef[0], rel=1e-8)
    assert as_category.se[0] == pytest.approx(as_number.se[0], rel=1e-8)


@pytest.mark.parametrize("ties", [1, 7, 1024, 1025, 5000, 3_000_000])
@pytest.mark.parametrize("others", [0.0, 1e-3, 2.5, 1e9])
@pytest.mark.parametrize("efron", [True, False])
def test_tie_sums_equal_adding_every_tie(ties, others, efron):
    tied = 1.3 * ties
    u = np.arange(ties) / ties * efron
    p = others + tied * (1 - u)
    expected = [math.fsum(v) for v in (np.log(p), 1 / p, u / p, 1 / p**2, u / p**2, (u / p) ** 2)]
    assert cox.tie_sums(ties, others + tied, tied, efron) == pytest.approx(expected, rel=1e-9)


def _naive_efron(t, e, x, beta):
    """Efron log partial likelihood written directly from its definition."""
    ll = 0.0
    for u in np.unique(t[e == 1]):
        tied = (t == u) & (e == 1)
        risk = t >= u
        d = tied.sum()
        w = np.exp(x @ beta)
        ll += (x[tied] @ beta).sum()
        for l in range(d):
            ll -= np.log(w[risk].sum() - l / d * w[tied].sum())
    return ll


def test_cox_several_covariates_maximize_naive_likelihood(spark):
    rng = np.random.default_rng(7)
    n = 400
    x = np.column_stack([rng.normal(50, 10, n), rng.uniform(0, 0.3, n), rng.integers(0, 2, n)]).astype(float)
    t = np.round(rng.exponential(1.0 / np.exp(0.02 * x[:, 0] - 2 * x[:, 1] + 0.5 * x[:, 2]), n) * 4) / 4 + 0.25
    e = (rng.uniform(size=n) < 0.8).astype(int)
    df = spark.createDataFrame(
        [(float(t[i]), int(e[i]), float(x[i, 0]), float(x[i, 1]), float(x[i, 2])) for i in range(n)],
        "observed_duration_t double, event_churned_e int, a double, b double, c double",
    )
    beta = cox.fit_cox(df, ["a", "b", "c"], [F.col("a"), F.col("b"), F.col("c")]).coef
    best = _naive_efron(t, e, x, beta)
    for j in range(3):
        for h in (1e-3, -1e-3):
            moved = beta.copy()
            moved[j] += h * max(1.0, abs(beta[j]))
            assert _naive_efron(t, e, x, moved) <= best + 1e-9


def test_cox_without_events_fails(spark):
    df = spark.createDataFrame([(1.0, 0, 1.0), (2.0, 0, 2.0)], "observed_duration_t double, event_churned_e int, a double")
    with pytest.raises(cox.CoxFitError):
        cox.fit_cox(df, ["a"], [F.col("a")])


def test_cox_constant_covariate_fails(spark):
    df = spark.createDataFrame([(1.0, 1, 1.0), (2.0, 1, 1.0)], "observed_duration_t double, event_churned_e int, a double")
    with pytest.raises(cox.CoxFitError):
        cox.fit_cox(df, ["a"], [F.col("a")])


def _residuals(t, e, x, beta):
    """Schoenfeld residuals with Efron's ties written directly from their definition: one row per churned customer."""
    w = np.exp(x @ beta)
    found = []
    for u in np.unique(t[e == 1]):
        tied, risk = (t == u) & (e == 1), t >= u
        d = tied.sum()
        means = [
            ((w[risk, None] * x[risk]).sum(0) - l / d * (w[tied, None] * x[tied]).sum(0)) / (w[risk].sum() - l / d * w[tied].sum())
            for l in range(d)
        ]
        found += [(u, x[i] - np.mean(means, axis=0)) for i in np.flatnonzero(tied)]
    return np.array([u for u, _ in found]), np.array([r for _, r in found])


def test_proportionality_check_equals_its_definition(spark):
    rng = np.random.default_rng(3)
    n = 300
    value, share, channel = np.round(rng.normal(50, 10, n), 2), np.round(rng.uniform(0, 0.3, n), 4), rng.integers(0, 3, n)
    t = np.round(rng.exponential(6.0, n) * 4) / 4 + 0.25
    e = (rng.uniform(size=n) < 0.7).astype(int)
    names = np.array(["a", "b", "c"])
    survival_rows = spark.createDataFrame(
        [(str(i), str(names[channel[i]]), float(t[i]), int(e[i]), float(value[i]), float(share[i])) for i in range(n)],
        "customer_id string, acquisition_channel_id string, observed_duration_t double, event_churned_e int, m0_gross_order_value double, m0_discount_share double",
    )
    channels = spark.createDataFrame([(c,) for c in "abc"], "acquisition_channel_id string")
    summary = cox.cox_ph(survival_rows, channels).collect()
    x = np.column_stack([value, share, channel == 1, channel == 2]).astype(float)
    beta = np.array([r["coef"] for r in summary])
    at, residuals = _residuals(t, e, x, beta)
    assert np.allclose(residuals.sum(axis=0), 0, atol=1e-6)

    # The inverse information, from second differences of the likelihood.
    p, step = len(beta), np.array([1e-4, 1e-2, 1e-3, 1e-3])
    moved = lambda j, k, a, b: _naive_efron(t, e, x, beta + a * step * (np.arange(p) == j) + b * step * (np.arange(p) == k))
    information = np.array(
        [[-(moved(j, k, 1, 1) - moved(j, k, 1, -1) - moved(j, k, -1, 1) + moved(j, k, -1, -1)) / (4 * step[j] * step[k]) for k in range(p)] for j in range(p)]
    )
    v, events = np.linalg.inv(information), len(at)
    scaled, g = events * residuals @ v, at - at.mean()
    got = cox.proportionality_check(survival_rows, channels).collect()
    assert [r["covariate"] for r in got] == [r["covariate"] for r in summary]
    for k, r in enumerate(got):
        chi = (g @ scaled[:, k]) ** 2 / (events * v[k, k] * (g @ g))
        assert r["events"] == events
        assert r["trend_per_month"] == pytest.approx(g @ scaled[:, k] / (g @ g), rel=1e-3)
        assert r["chi_square"] == pytest.approx(chi, rel=1e-3)
        assert r["p"] == pytest.approx(math.erfc(math.sqrt(chi / 2)), rel=1e-3)


def test_proportionality_needs_churn_at_two_durations(spark):
    rows = [(str(i), "a", 2.0 if i < 6 else 5.0, int(i < 6), float(i % 4), 0.1 * (i % 3)) for i in range(12)]
    survival_rows = spark.createDataFrame(
        rows,
        "customer_id string, acquisition_channel_id string, observed_duration_t double, event_churned_e int, m0_gross_order_value double, m0_discount_share double",
    )
    got = cox.proportionality_check(survival_rows, spark.createDataFrame([("a",)], "acquisition_channel_id string")).collect()
    assert [(r["events"], r["trend_per_month"], r["chi_square"], r["p"]) for r in got] == [(6, None, None, None)] * 2
