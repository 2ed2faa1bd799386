"""Censored maximum-likelihood Weibull fit with one shared shape.

Model: S_g(t) = exp(-(rate_g t)^k) for segment g. For a fixed shape k the
best rate of each segment has a closed form, rate_g^k = D_g / sum_i t_i^k, so
the likelihood reduces to a function of k alone:

    l(k) = D ln k + (k - 1) sum_events ln t + sum_g D_g ln(D_g / A_g(k)) - D,
    A_g(k) = sum_{i in g} t_i^k.

Its sufficient statistics are counts per (segment, duration, event), which
Spark aggregates in one pass; durations have two decimals, so this table is
bounded by the number of distinct durations, not by the number of customers.
Newton's method on k then runs on that small table and reaches the exact
maximum (l is concave in k).
"""

from __future__ import annotations

import math
import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

BY = "acquisition_channel_id"
MIN_DURATION = 0.01
REFERENCE_SEGMENT = "google_ads"


class NoMaximum(ValueError):
    """Raised when the likelihood has no finite maximum."""


def duration_counts(
    survival: DataFrame,
    by: str = BY,
    duration: str = "observed_duration_t",
    event: str = "event_churned_e",
    min_duration: float = MIN_DURATION,
) -> DataFrame:
    """Customers and events per (segment, duration), durations floored at ``min_duration``."""
    t = F.greatest(F.col(duration).cast("double"), F.lit(min_duration))
    return survival.groupBy(F.col(by).alias("segment"), t.alias("t")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(event).cast("long")).alias("d")
    )


def profile_newton(segments: dict, tol: float = 1e-13, max_iter: int = 100) -> tuple[float, dict]:
    """Shared shape and per-segment rates from {segment: (t array, n array, d array)}."""
    total_d = sum(float(d.sum()) for _, _, d in segments.values())
    if total_d <= 0:
        raise NoMaximum("no events: the Weibull likelihood has no maximum")
    for g, (_, _, d) in segments.items():
        if d.sum() <= 0:
            raise NoMaximum(f"segment {g!r} has no events: its rate has no maximum")
    log_sum = sum(float((d * np.log(t)).sum()) for t, _, d in segments.values())
    k = 1.0
    for _ in range(max_iter):
        grad = total_d / k + log_sum
        hess = -total_d / (k * k)
        for t, n, d in segments.values():
            lt = np.log(t)
            tk = n * np.power(t, k)
            a0, a1, a2 = tk.sum(), (tk * lt).sum(), (tk * lt * lt).sum()
            dg = d.sum()
            grad -= dg * a1 / a0
            hess -= dg * (a2 / a0 - (a1 / a0) ** 2)
        if not (hess < 0) or not math.isfinite(grad):
            raise NoMaximum("the Weibull likelihood is not concave here: no unique maximum")
        step = -grad / hess
        new_k = k + step
        while new_k <= 0:
            step /= 2
            new_k = k + step
        k = new_k
        if abs(step) <= tol * max(1.0, k):
            break
    else:
        raise NoMaximum("Weibull shape did not converge")
    rates = {}
    for g, (t, n, d) in segments.items():
        rates[g] = (d.sum() / (n * np.power(t, k)).sum()) ** (1.0 / k)
    return k, rates


FIT_SCHEMA = StructType(
    [
        StructField(BY, StringType(), True),
        StructField("customers", LongType(), True),
        StructField("events", LongType(), True),
        StructField("shape", DoubleType(), True),
        StructField("rate", DoubleType(), True),
        StructField("hazard_mult", DoubleType(), True),
        StructField("ci_width", DoubleType(), True),
    ]
)


def fit_weibull(
    survival: DataFrame,
    by: str = BY,
    reference: str = REFERENCE_SEGMENT,
    duration: str = "observed_duration_t",
    event: str = "event_churned_e",
    min_duration: float = MIN_DURATION,
) -> DataFrame:
    """One row per segment: customers, events, shared shape, rate and hazard multiplier.

    ``hazard_mult`` is the segment's rate over the ``reference`` segment's
    (NULL when it is absent) and ``ci_width`` is 0.0, so the result can feed
    the projection in place of planning constants.
    """
    spark: SparkSession = survival.sparkSession
    rows = duration_counts(survival, by, duration, event, min_duration).collect()
    grouped: dict = {}
    for r in rows:
        grouped.setdefault(r["segment"], []).append((r["t"], r["n"], r["d"]))
    segments = {
        g: tuple(np.array(col, dtype="float64") for col in zip(*sorted(v)))
        for g, v in grouped.items()
    }
    if not segments:
        raise NoMaximum("no rows to fit")
    k, rates = profile_newton(segments)
    ref = rates.get(reference)
    out = [
        Row(
            g,
            int(segments[g][1].sum()),
            int(segments[g][2].sum()),
            float(k),
            float(rates[g]),
            float(rates[g] / ref) if ref else None,
            0.0,
        )
        for g in sorted(segments, key=lambda x: (x is None, x))
    ]
    schema = FIT_SCHEMA if by == BY else StructType([StructField(by, StringType(), True), *FIT_SCHEMA.fields[1:]])
    return spark.createDataFrame(out, schema)

