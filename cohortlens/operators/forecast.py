"""Forecasts from a fitted churn curve: what customers will still earn, and how earlier forecasts turned out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import broadcast_if_small
from ..functions.numeric import count_decimal, double_as_cents_decimal, exact_quotient, ratio_half_up
from ..functions.timefns import month_start, months_since
from .cohorts import with_cac
from .lifetime import STUDY_CUTOFF, customer_lives
from .payback import null_safe_join, status_rule
from .projection import ANNUAL_WACC, HORIZON, discount_factor, monthly_rate
from .staging import stage_orders

CHANNEL = "acquisition_channel_id"


def _wear(t: F.Column) -> F.Column:
    """-ln S(t) of the row's Weibull curve."""
    return F.pow(F.col("rate") * t, F.col("shape"))


def _total(terms: int, term) -> F.Column:
    """The sum of ``term`` over months 1 to ``terms``, added up in that order."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0), lambda total, t: total + term(t))


def customer_future_value(
    survival: DataFrame, fit: DataFrame, margins: DataFrame, horizon: int = HORIZON, annual_wacc: float = ANNUAL_WACC
) -> DataFrame:
    """Each customer's margin so far and the discounted margin expected of it over the next ``horizon`` months.

    ``fit`` is the result of ``fit_weibull`` and ``margins`` that of
    ``segment_margins``. A customer who has stayed for d months is still there
    after t more with probability S(d + t) / S(d); churned customers are
    expected to earn nothing. Customers of channels without a fit are absent.

    What is to come depends on channel and duration alone. It is worked out once
    for each pair of these: a few thousand per channel at most, as durations
    have two decimals of a month.
    """
    stayed = F.col("observed_duration_t").cast("double")
    r = monthly_rate(annual_wacc)
    months = _total(horizon, lambda t: F.exp(_wear(stayed) - _wear(stayed + t)) * discount_factor(r, t))
    active = survival.where("event_churned_e = 0").select(CHANNEL, "observed_duration_t").distinct()
    curves = fit.select(CHANNEL, "rate", "shape").join(margins.select(CHANNEL, "aov_margin"), CHANNEL)
    expected = active.join(F.broadcast(curves), CHANNEL).select(
        CHANNEL, "observed_duration_t", F.lit(0).alias("event_churned_e"), (F.col("aov_margin") * months).alias("_expected")
    )
    customers = survival.join(F.broadcast(fit.select(CHANNEL)), CHANNEL, "left_semi")
    scored = customers.join(broadcast_if_small(expected), [CHANNEL, "observed_duration_t", "event_churned_e"], "left")
    future = F.coalesce("_expected", F.lit(0.0))
    return scored.select(
        "customer_id",
        CHANNEL,
        "event_churned_e",
        "observed_duration_t",
        "lifetime_margin_total",
        future.alias("future_margin"),
        (F.coalesce(F.col("lifetime_margin_total").cast("double"), F.lit(0.0)) + future).alias("total_value"),
    )


def lives_known_at(customers: DataFrame, raw_orders: DataFrame, at: str) -> DataFrame:
    """``customer_lives`` as they could be computed at a past time, from the order rows that had landed by then."""
    return customer_lives(customers, stage_orders(raw_orders.where(F.col("ingested_at") <= F.lit(at).cast("timestamp_ntz"))))


def compare_forecast(
    fit: DataFrame, margins: DataFrame, months: DataFrame, first_cohort: str, last_cohort: str, horizon: int = 6
) -> DataFrame:
    """The margin per customer that a fit predicts for later cohorts, and what they earned, month by month.

    ``months`` is the result of ``customer_months``; its cohorts from
    ``first_cohort`` to ``last_cohort`` are compared. Both values are running
    totals without discount. Channels need a fit and customers in those cohorts.
    """
    index = F.col("cohort_month_index")
    until = [F.coalesce(F.sum(F.when(index <= t, F.col("gross_contribution_margin"))), F.lit(0)) for t in range(horizon + 1)]
    earned = (
        months.where(F.col("cohort_month").between(F.lit(first_cohort).cast("date"), F.lit(last_cohort).cast("date")))
        .groupBy(CHANNEL)
        .agg(F.count(F.when(index == 0, 1)).alias("test_customers"), F.array(*until).alias("_earned"))
    )
    rows = earned.join(fit.select(CHANNEL, "rate", "shape"), CHANNEL).join(margins, CHANNEL)
    repeat = [_total(t, lambda u: F.exp(-_wear(u))) if t else F.lit(0.0) for t in range(horizon + 1)]
    rows = rows.withColumn("_expected", F.array(*repeat)).select("*", F.posexplode("_earned").alias("forecast_month_t", "_margin"))
    predicted = F.col("m0") + F.col("aov_margin") * F.get("_expected", "forecast_month_t")
    actual = exact_quotient("_margin", "test_customers").cast("double")
    return rows.select(
        CHANNEL,
        "forecast_month_t",
        "test_customers",
        predicted.alias("predicted_ltv"),
        actual.alias("actual_ltv"),
        (predicted - actual).alias("forecast_error"),
    )


def forecast_cohort_payback(ltv: DataFrame, spend: DataFrame, cutoff: str = STUDY_CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """The payback mart of every cohort up to month ``horizon``, months after the cutoff being forecast.

    ``ltv`` is the result of ``cumulative_ltv``. A cohort's margin grows from one
    month to the next as that of its channel's older cohorts did together (the
    chain-ladder method). It ends early where no older cohort shows how, or
    where their margin was not above 0. All rows here are cohort cells.
    """
    cohort = ["cohort_month", CHANNEL]
    last = month_start(F.lit(cutoff).cast("timestamp_ntz"))
    known = ltv.groupBy(*cohort).agg(F.max("cohort_starting_customers").alias("cohort_starting_customers"))
    known = known.where(F.col("cohort_month") <= last).withColumn("_seen", F.least(months_since(last, "cohort_month"), F.lit(horizon)))
    cells = known.select("*", F.explode(F.sequence(F.lit(0), "_seen")).alias("cohort_month_index"))
    cells = null_safe_join(cells, ltv.select(*cohort, "cohort_month_index", "cumulative_net_margin"), [*cohort, "cohort_month_index"], "left")
    months = Window.partitionBy(*cohort).orderBy("cohort_month_index")
    margin = F.last("cumulative_net_margin", ignorenulls=True).over(months.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cells = cells.withColumn("_margin", margin)

    pairs = cells.withColumn("_next", F.lead("_margin").over(months)).where("_next is not null")
    growth = pairs.groupBy(CHANNEL, "cohort_month_index").agg(F.sum("_margin").alias("_from"), F.sum("_next").alias("_to")).where("_from > 0")
    rate = F.struct("cohort_month_index", F.col("_to").cast("double") / F.col("_from").cast("double"))
    growth = growth.groupBy(CHANNEL).agg(F.map_from_entries(F.collect_list(rate)).alias("_growth"))

    young = null_safe_join(cells.where((F.col("cohort_month_index") == F.col("_seen")) & (F.col("_seen") < horizon)), growth, [CHANNEL])
    grow = lambda path, i: F.concat(path, F.array(F.element_at(path, -1) * F.try_element_at("_growth", i)))
    path = F.aggregate(F.sequence("_seen", F.lit(horizon - 1)), F.array(F.col("_margin").cast("double")), grow)
    ahead = young.select(*cohort, "cohort_starting_customers", "_seen", F.posexplode(path).alias("_ahead", "_expected")).where("_ahead > 0 and _expected is not null")

    row = lambda index, forecast, value: [*cohort, "cohort_starting_customers", index.alias("cohort_month_index"), F.lit(forecast).alias("is_forecast"), value.cast("double").alias("cumulative_net_margin")]
    mart = cells.select(*row(F.col("cohort_month_index"), False, F.col("_margin"))).unionByName(
        ahead.select(*row(F.col("_seen") + F.col("_ahead"), True, F.col("_expected")))
    )
    customers = F.col("cohort_starting_customers")
    # Observed margins are whole cents, whose quotient is rounded exactly.
    ltv_now = F.when(F.col("is_forecast"), F.round(F.col("cumulative_net_margin") / customers, 2)).otherwise(
        ratio_half_up("cumulative_net_margin", count_decimal("cohort_starting_customers"), 2)
    )
    mart = with_cac(mart.withColumns({"acquired_customers_count": customers, "cumulative_margin_ltv": ltv_now}), spend)
    cac, value = double_as_cents_decimal("channel_cac"), double_as_cents_decimal("cumulative_margin_ltv")
    return mart.select(
        *cohort,
        "cohort_month_index",
        "is_forecast",
        "cohort_starting_customers",
        "channel_cac",
        "cumulative_net_margin",
        "cumulative_margin_ltv",
        F.when(cac > 0, ratio_half_up(value, cac, 2)).alias("cumulative_ltv_to_cac_ratio"),
        status_rule(value, cac).alias("payback_status"),
    )
