"""Cox proportional-hazards churn model fitted by Newton's method on Spark.

Each Newton step is one distributed aggregate over the customer rows: with
v = exp(z . beta) over the numeric covariates z, sums of v, v z and v z z' per
distinct duration, channel and outcome. A channel's own part of the hazard is
the same for all its customers, so it is multiplied in afterwards. Durations
have two decimals, so this table is small whatever the number of customers, and
it is the only thing that reaches the driver. Risk sets are reverse cumulative
sums of that table.

Tied durations use Efron's approximation (Breslow's on request), whose sums
over the ties of a duration take a bounded number of steps however many
customers share it.

Covariates are centred and scaled for the iterations; coefficients and
standard errors are reported in original units. The partial likelihood does
not depend on centring, so this changes conditioning only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ..functions.ranking import rank_desc
from ..plans.workspace import durable

NUMERIC = ("m0_gross_order_value", "m0_discount_share")
CATEGORICAL = "acquisition_channel_id"

# The last ties of a duration are summed one by one, the others as integrals over these points.
LAST_TIES = 1024
NODES, NODE_WEIGHTS = np.polynomial.legendre.leggauss(12)


class CoxFitError(ValueError):
    """Raised when the partial likelihood has no finite maximum."""


def cox_rows(
    survival: DataFrame,
    channels: DataFrame,
    numeric: Sequence[str] = NUMERIC,
    categorical: str = CATEGORICAL,
) -> DataFrame:
    """Customers the model uses: numeric covariates present, channel in the dimension."""
    ok = None
    for c in numeric:
        cond = F.col(c).isNotNull()
        ok = cond if ok is None else ok & cond
    kept = survival.where(ok) if ok is not None else survival
    return kept.join(channels.select(categorical).distinct(), categorical, "left_semi")


def _moments(frame: DataFrame, beta: np.ndarray, numeric: int, levels: dict[str | None, np.ndarray]) -> dict[str, np.ndarray]:
    """Sums at ``beta`` per distinct duration, longest first.

    ``d`` customers churned at ``t``; ``x`` is the sum of their covariates, ``e0``
    to ``e2`` are their sums of w, w x and w x x' with w = exp(x . beta), and
    ``s0`` to ``s2`` those of all customers. ``levels`` holds the covariates that
    depend on the category alone, which follow the ``numeric`` ones.
    """
    z = [F.col(f"z{j}") for j in range(numeric)]
    pairs = [(j, k) for j in range(numeric) for k in range(j, numeric)]
    weighed = frame.withColumn("v", F.exp(sum((c * float(b) for c, b in zip(z, beta)), F.lit(0.0))))
    v = F.col("v")
    sums = [F.count("*"), F.sum(v), *(F.sum(c) for c in z), *(F.sum(v * c) for c in z), *(F.sum(v * z[j] * z[k]) for j, k in pairs)]
    groups = weighed.groupBy("t", "e", "level").agg(*(c.alias(f"s{i}") for i, c in enumerate(sums))).collect()

    found = np.array([r[3:] for r in groups], dtype="float64").reshape(len(groups), len(sums))
    n, total = found[:, 0], found[:, 1]
    plain, first, products = np.split(found[:, 2:], [numeric, 2 * numeric], axis=1)
    second = np.zeros((len(groups), numeric, numeric))
    for i, (j, k) in enumerate(pairs):
        second[:, j, k] = second[:, k, j] = products[:, i]
    own = np.array([levels[r["level"]] for r in groups]).reshape(len(groups), -1)
    mixed = np.einsum("gj,gk->gjk", first, own)
    outer = np.einsum("g,gj,gk->gjk", total, own, own)
    factor = np.exp(own @ beta[numeric:])
    x = np.hstack([plain, n[:, None] * own])
    w0 = factor * total
    w1 = factor[:, None] * np.hstack([first, total[:, None] * own])
    w2 = factor[:, None, None] * np.block([[second, mixed], [mixed.transpose(0, 2, 1), outer]])

    times, at = np.unique([-r["t"] for r in groups], return_inverse=True)
    churned = np.array([r["e"] == 1 for r in groups], dtype=bool)

    def per_time(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(times), *values.shape[1:]))
        np.add.at(out, at[rows], values[rows])
        return out

    everyone = np.ones(len(groups), dtype=bool)
    sums_of = {"d": n, "x": x, "e0": w0, "e1": w1, "e2": w2}
    return {
        "t": -times,
        **{name: per_time(values, churned) for name, values in sums_of.items()},
        **{name: per_time(values, everyone) for name, values in {"s0": w0, "s1": w1, "s2": w2}.items()},
    }


def tie_sums(ties: int, at_risk: float, tied: float, efron: bool = True) -> np.ndarray:
    """Sums over l = 0 to ``ties - 1`` of ln p, 1/p, u/p, 1/p^2, u/p^2 and u^2/p^2, with u = l / ties and p = at_risk - u tied.

    Without ``efron``, u is 0. The last terms may change fast and are added one
    by one. The sum of the others is their integral, taken over stretches that
    double in length, less a correction at both ends; it is exact to about 14
    digits. So even a billion ties take a few thousand steps.
    """

    def terms(left: np.ndarray) -> np.ndarray:
        u = (ties - left) / ties if efron else np.zeros_like(left)
        p = at_risk - tied + tied * left / ties if efron else np.full_like(left, at_risk)
        return np.array([np.log(p), 1 / p, u / p, 1 / p**2, u / p**2, (u / p) ** 2])

    last = min(ties, LAST_TIES)
    total = terms(np.arange(1.0, last + 1)).sum(axis=1)
    if ties > last:
        low, end = last + 0.5, ties + 0.5
        while low < end:
            high = min(2 * low, end)
            total += terms((low + high) / 2 + (high - low) / 2 * NODES) @ NODE_WEIGHTS * (high - low) / 2
            low = high
        near, next_near, far, next_far = terms(np.array([last, last + 1.0, ties, ties + 1.0])).T
        total -= ((near - next_near) - (far - next_far)) / 24
    return total


class Likelihood(NamedTuple):
    """The log partial likelihood at some coefficients, and its derivatives.

    ``scores`` has a row for each distinct duration in ``t``: the covariates of
    the ``d`` customers who churned then, less their expected values. These are
    sums of Schoenfeld residuals, and add up to the gradient.
    """

    loglik: float
    gradient: np.ndarray
    information: np.ndarray
    t: np.ndarray
    d: np.ndarray
    scores: np.ndarray


def _evaluate(frame: DataFrame, beta: np.ndarray, numeric: int, levels: dict[str | None, np.ndarray], efron: bool) -> Likelihood:
    m = _moments(frame, beta, numeric, levels)
    r0 = np.cumsum(m["s0"])
    r1 = np.cumsum(m["s1"], axis=0)
    r2 = np.cumsum(m["s2"], axis=0)
    d = m["d"]
    ts = np.zeros((len(d), 6))
    for i in np.flatnonzero(d):
        ts[i] = tie_sums(int(d[i]), r0[i], m["e0"][i], efron)
    slog, s01, s11, s02, s12, s22 = (ts[:, i] for i in range(6))
    loglik = float((m["x"] @ beta).sum() - slog.sum())
    e1 = m["e1"]
    scores = m["x"] - (r1 * s01[:, None] - e1 * s11[:, None])
    info = (
        r2 * s01[:, None, None]
        - m["e2"] * s11[:, None, None]
        - np.einsum("tj,tk->tjk", r1, r1) * s02[:, None, None]
        + (np.einsum("tj,tk->tjk", r1, e1) + np.einsum("tj,tk->tjk", e1, r1)) * s12[:, None, None]
        - np.einsum("tj,tk->tjk", e1, e1) * s22[:, None, None]
    ).sum(axis=0)
    return Likelihood(loglik, scores.sum(axis=0), info, m["t"], d, scores)


class Fit(NamedTuple):
    """The maximum over scaled covariates: coefficients, their covariance, the covariates' scales and the likelihood there."""

    names: list[str]
    beta: np.ndarray
    covariance: np.ndarray
    scale: np.ndarray
    at: Likelihood

    @property
    def coef(self) -> np.ndarray:
        return self.beta / self.scale

    @property
    def se(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance)) / self.scale


def fit_cox(
    rows: DataFrame,
    names: Sequence[str],
    cols: Sequence[F.Column],
    categorical: str | None = None,
    duration: str = "observed_duration_t",
    event: str = "event_churned_e",
    ties: str = "efron",
    tol: float = 1e-10,
    max_iter: int = 60,
    max_abs_coef: float = 30.0,
) -> Fit:
    """The coefficients that maximize the partial likelihood.

    Covariates are the numeric ``cols``, then one for each value of
    ``categorical`` but the first. ``rows`` is read once per Newton step, so it
    should be materialized (``model_rows`` does that).
    """
    if ties not in ("efron", "breslow"):
        raise ValueError("ties must be 'efron' or 'breslow'")
    level = F.col(categorical).cast("string") if categorical else F.lit(None).cast("string")
    stats = rows.agg(*(F.avg(c) for c in cols), *(F.stddev_samp(c) for c in cols)).first() if cols else ()
    sizes = {r["level"]: r["count"] for r in rows.groupBy(level.alias("level")).count().collect()}
    known = sorted(v for v in sizes if v is not None)
    names = [*names, *(f"{categorical}_{v}" for v in known[1:])]
    p, numeric, n = len(names), len(cols), sum(sizes.values())
    if p == 0:
        raise CoxFitError("no covariates")
    share = np.array([sizes[v] / n for v in known[1:]])
    mean = np.array([*(v or 0.0 for v in stats[:numeric]), *share])
    sd = np.array([*(v or 0.0 for v in stats[numeric:]), *np.sqrt(share * (1 - share) * n / max(1, n - 1))])
    constant = [names[j] for j in range(p) if not sd[j] > 0]
    if constant:
        raise CoxFitError(f"singular information matrix: constant covariates {constant}")
    levels = {v: (np.array([v == other for other in known[1:]], dtype=float) - share) / sd[numeric:] for v in sizes}
    frame = rows.select(
        F.col(duration).cast("double").alias("t"),
        F.col(event).cast("int").alias("e"),
        level.alias("level"),
        *[((c - float(mean[j])) / float(sd[j])).alias(f"z{j}") for j, c in enumerate(cols)],
    )
    efron = ties == "efron"
    beta = np.zeros(p)
    best = _evaluate(frame, beta, numeric, levels, efron)
    if best.d.sum() <= 0:
        raise CoxFitError("no events: the partial likelihood has no maximum")
    for _ in range(max_iter):
        if not np.all(np.isfinite(best.information)) or np.linalg.cond(best.information) > 1e12:
            raise CoxFitError("singular information matrix")
        step = np.linalg.solve(best.information, best.gradient)
        # Newton decrement: the likelihood gain a full step would bring.
        if float(best.gradient @ step) / 2 <= tol * tol:
            break
        scale = 1.0
        while True:
            trial = beta + scale * step
            found = _evaluate(frame, trial, numeric, levels, efron)
            if found.loglik >= best.loglik - 1e-12 * max(1.0, abs(best.loglik)) or scale < 1e-6:
                break
            scale /= 2
        moved = np.max(np.abs(trial - beta))
        beta, best = trial, found
        if np.max(np.abs(beta)) > max_abs_coef:
            raise CoxFitError("a coefficient diverges: the partial likelihood has no finite maximum")
        if moved < tol:
            break
    else:
        raise CoxFitError("Newton iterations did not converge")
    if np.linalg.cond(best.information) > 1e12:
        raise CoxFitError("singular information matrix")
    return Fit(names, beta, np.linalg.inv(best.information), sd, best)


SUMMARY_SCHEMA = StructType(
    [
        StructField("covariate", StringType()),
        StructField("coef", DoubleType()),
        StructField("hazard_ratio_exp_coef", DoubleType()),
        StructField("se_coef", DoubleType()),
        StructField("p", DoubleType()),
        StructField("neg_log2_p", DoubleType()),
    ]
)


def _summary(spark: SparkSession, names: list[str], coef: np.ndarray, se: np.ndarray) -> DataFrame:
    out = []
    for name, b, s in zip(names, coef, se):
        z = abs(b / s)
        pval = math.erfc(z / math.sqrt(2.0))
        neg_log2 = float(-math.log2(pval)) if pval > 0 else math.inf
        out.append(Row(name, float(b), float(math.exp(b)), float(s), float(pval), neg_log2))
    return spark.createDataFrame(out, SUMMARY_SCHEMA)


def model_rows(
    survival: DataFrame,
    channels: DataFrame,
    numeric: Sequence[str] = NUMERIC,
    categorical: str = CATEGORICAL,
    duration: str = "observed_duration_t",
    event: str = "event_churned_e",
) -> DataFrame:
    """The modelled customers with only the columns the fit reads, materialized once."""
    rows = cox_rows(survival, channels, numeric, categorical)
    return durable(rows.select("customer_id", categorical, duration, event, *numeric), cached=True)


def cox_ph(
    survival: DataFrame,
    channels: DataFrame,
    numeric: Sequence[str] = NUMERIC,
    categorical: str = CATEGORICAL,
    ties: str = "efron",
    rows: DataFrame | None = None,
) -> DataFrame:
    """Coefficient, hazard ratio, standard error and Wald p-value per covariate.

    Channel dummies are named ``<categorical>_<level>``; the alphabetically
    first level present is the baseline. Fails with ``CoxFitError`` when no
    maximum exists. ``rows`` may pass in ``model_rows`` already built.
    """
    rows = rows if rows is not None else model_rows(survival, channels, numeric, categorical)
    fit = fit_cox(rows, numeric, [F.col(c).cast("double") for c in numeric], categorical, ties=ties)
    return _summary(rows.sparkSession, fit.names, fit.coef, fit.se)


def proportionality_check(
    survival: DataFrame, channels: DataFrame, numeric: Sequence[str] = NUMERIC, categorical: str = CATEGORICAL
) -> DataFrame:
    """Whether each covariate's effect on churn changes with time, which the model assumes it does not.

    One row per covariate of ``cox_ph``: the slope of its scaled Schoenfeld
    residuals over the months, which is how much its coefficient seems to grow
    each month, and a chi-square test of no slope. Both are NULL if all who
    churned did so at the same duration. Residuals are only needed as sums per
    duration, which the fit already has. Fails when the model has no fit.
    """
    rows = model_rows(survival, channels, numeric, categorical)
    fit = fit_cox(rows, numeric, [F.col(c).cast("double") for c in numeric], categorical)
    t, d = fit.at.t, fit.at.d
    events = float(d.sum())
    since = t - (d * t).sum() / events
    spread = float((d * since * since).sum()) if np.count_nonzero(d) > 1 else 0.0
    slopes = events * fit.covariance @ (since @ fit.at.scores) / fit.scale
    variances = events * fit.se**2
    out = []
    for name, slope, variance in zip(fit.names, slopes, variances, strict=True):
        if spread > 0:
            chi = float(slope**2 / (variance * spread))
            out.append((name, int(events), float(slope / spread), chi, math.erfc(math.sqrt(chi / 2))))
        else:
            out.append((name, int(events), None, None, None))
    return rows.sparkSession.createDataFrame(out, "covariate string, events bigint, trend_per_month double, chi_square double, p double")


def cox_risk_scores(
    survival: DataFrame,
    channels: DataFrame,
    summary: DataFrame | None = None,
    numeric: Sequence[str] = NUMERIC,
    categorical: str = CATEGORICAL,
) -> DataFrame:
    """Linear predictor, relative hazard and rank (1 = highest risk) per modelled customer.

    Without ``summary`` the model is fitted first on the same rows.
    """
    rows = model_rows(survival, channels, numeric, categorical)
    if summary is None:
        summary = cox_ph(survival, channels, numeric, categorical, rows=rows)
    coefs = {r["covariate"]: r["coef"] for r in summary.collect()}
    lp = F.lit(0.0)
    for c in numeric:
        lp = lp + F.col(c).cast("double") * F.lit(coefs[c])
    prefix = f"{categorical}_"
    for name, b in coefs.items():
        if name.startswith(prefix) and name not in numeric:
            lp = lp + F.when(F.col(categorical) == name[len(prefix):], F.lit(b)).otherwise(F.lit(0.0))
    scored = rows.select(
        "customer_id",
        categorical,
        lp.alias("linear_predictor"),
    ).withColumn("relative_hazard", F.exp("linear_predictor"))
    return rank_desc(scored, "linear_predictor", "risk_rank").select(
        "customer_id", categorical, "linear_predictor", "relative_hazard", "risk_rank"
    )
