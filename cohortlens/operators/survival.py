"""Kaplan-Meier estimates, curves read at whole months, and median lifetime.

The estimator first aggregates customers to (segment, duration) counts.
Durations carry two decimals of a month, so a segment has a few thousand
distinct durations however many customers it holds; the windows that follow
(reverse running sum for the risk set, running product for S) run over those
aggregated rows only. ``F.product`` is used rather than ``exp(sum(log))`` so
that a zero factor (everyone at risk churns) gives S = 0 instead of NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BY = ("acquisition_channel_id",)
Z_95 = 1.959964
HORIZON = 24


def kaplan_meier(
    survival: DataFrame,
    by: Sequence[str] = BY,
    duration: str = "observed_duration_t",
    event: str = "event_churned_e",
    z: float = Z_95,
) -> DataFrame:
    """S(t), Greenwood standard error and log-log interval at every observed duration.

    Customers censored at t are still at risk at t. G sums d / (n (n - d))
    over durations up to t where n > d; the interval is S^exp(+/- z sqrt(G) / |ln S|),
    collapsed to S when S is 0 or 1.
    """
    counts = survival.groupBy(*by, F.col(duration).cast("double").alias("duration_t")).agg(
        F.count(F.lit(1)).alias("_n_t"),
        F.sum(F.col(event).cast("long")).alias("events"),
    ).withColumn("censored", F.col("_n_t") - F.col("events"))
    desc = Window.partitionBy(*by).orderBy(F.col("duration_t").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    asc = Window.partitionBy(*by).orderBy("duration_t").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    n = F.col("at_risk").cast("double")
    d = F.col("events").cast("double")
    steps = counts.withColumn("at_risk", F.sum("_n_t").over(desc)).withColumn(
        "_factor", F.lit(1.0) - d / n
    ).withColumn(
        "_g", F.when(F.col("at_risk") > F.col("events"), d / (n * (n - d))).otherwise(F.lit(0.0))
    )
    est = steps.withColumn("survival", F.product("_factor").over(asc)).withColumn(
        "_G", F.sum("_g").over(asc)
    )
    s = F.col("survival")
    root_g = F.sqrt(F.col("_G"))
    c = F.lit(z) * root_g / F.abs(F.log(s))
    edge = (s == 0) | (s == 1)
    return est.select(
        *by,
        "duration_t",
        "at_risk",
        "events",
        "censored",
        "survival",
        (s * root_g).alias("greenwood_se"),
        F.when(edge, s).otherwise(F.pow(s, F.exp(c))).alias("ci_lower"),
        F.when(edge, s).otherwise(F.pow(s, F.exp(-c))).alias("ci_upper"),
    )


def step_function_at_months(
    km: DataFrame, by: Sequence[str] = BY, horizon: int = HORIZON, rounded: bool = True
) -> DataFrame:
    """The Kaplan-Meier step function read at tenure months 0..horizon.

    Each month takes the values of the greatest duration not above it (1.0
    before the first one). Months and estimates are merged into one ordered
    stream per segment and the last estimate is carried forward, so no pairs
    of rows are formed.
    """
    estimates = km.select(
        *by,
        F.col("duration_t").alias("_time"),
        F.lit(0).alias("_is_month"),
        F.col("survival").alias("_s"),
        F.col("ci_lower").alias("_lo"),
        F.col("ci_upper").alias("_hi"),
    )
    grid = km.select(*by).distinct().select(
        *by,
        F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("_month"),
    )
    months = grid.select(
        *by,
        F.col("_month").cast("double").alias("_time"),
        F.lit(1).alias("_is_month"),
        F.lit(None).cast("double").alias("_s"),
        F.lit(None).cast("double").alias("_lo"),
        F.lit(None).cast("double").alias("_hi"),
    )
    w = Window.partitionBy(*by).orderBy("_time", "_is_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged = estimates.unionByName(months).select(
        *by,
        "_time",
        "_is_month",
        *[F.last(c, ignorenulls=True).over(w).alias(c) for c in ("_s", "_lo", "_hi")],
    )

    def value(c: str) -> F.Column:
        v = F.coalesce(F.col(c), F.lit(1.0))
        return F.round(v, 4) if rounded else v

    return merged.where(F.col("_is_month") == 1).select(
        *by,
        F.col("_time").cast("int").alias("tenure_month_t"),
        value("_s").alias("survival_probability_s_t"),
        value("_lo").alias("ci_lower_bound"),
        value("_hi").alias("ci_upper_bound"),
    )


def km_survival_curves(
    survival: DataFrame, by: Sequence[str] = BY, horizon: int = HORIZON, rounded: bool = True
) -> DataFrame:
    """Survival curves mart from data: Kaplan-Meier read at months 0..horizon."""
    return step_function_at_months(kaplan_meier(survival, by), by, horizon, rounded)


def median_survival_time(km: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Smallest duration with S <= 0.5 (NULL if never), customers and churned per segment."""
    return km.groupBy(*by).agg(
        F.max("at_risk").alias("customers"),
        F.sum("events").alias("churned"),
        F.min(F.when(F.col("survival") <= 0.5, F.col("duration_t"))).alias("median_duration"),
    )


def restrict_to_dimension(df: DataFrame, dimension: DataFrame, key: str = "acquisition_channel_id") -> DataFrame:
    """Rows of ``df`` whose ``key`` is an id of the dimension table."""
    return df.join(dimension.select(key).distinct(), key, "left_semi")

