"""Cohort activity, retention, cumulative margin LTV and the payback mart.

All of these work on cohort cells (cohort month x segment x months since
acquisition), which are aggregated from one row per customer and month, so the
windows here only ever see a few hundred rows per cohort.
Segment columns default to the acquisition channel; a NULL segment value is
its own group, so the joins between cells use null-safe equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import count_decimal, double_as_cents_decimal, ratio_half_up
from .cohorts import MONEY_SUMS, with_cac

BY = ("acquisition_channel_id",)

STATUS_ORGANIC = "Organic / Pure Profit"
STATUS_UNRECOVERED = "Unrecovered Capital"
STATUS_BREAKEVEN = "Breakeven / Recovered"
STATUS_PROFITABLE = "Profitable Compounding"


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL, keeping one copy of each key."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])


def status_rule(ltv: F.Column, cac: F.Column) -> F.Column:
    """Portfolio status: organic when CAC is 0, then LTV against 1x and 2x CAC."""
    return (
        F.when(cac == 0, F.lit(STATUS_ORGANIC))
        .when(ltv < cac, F.lit(STATUS_UNRECOVERED))
        .when(ltv < cac * 2, F.lit(STATUS_BREAKEVEN))
        .otherwise(F.lit(STATUS_PROFITABLE))
    )


PERIOD_SUMS = {
    "period_gross_revenue": "gross_order_value",
    "period_discounts": "discount_amount",
    "period_refunds": "refund_amount",
    "period_cogs": "cogs_amount",
    "period_net_revenue": "net_order_revenue",
    "period_net_margin": "gross_contribution_margin",
}


def _period_sums() -> list[F.Column]:
    return [F.sum(c).cast(MONEY_SUMS[c]).alias(name) for name, c in PERIOD_SUMS.items()]


def cohort_activity(months: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Distinct buyers, orders and money sums per cohort cell with at least one order, from ``customer_months``."""
    return months.groupBy("cohort_month", *by, "cohort_month_index").agg(
        F.count(F.lit(1)).alias("active_retained_customers"),
        F.sum("orders").alias("total_orders"),
        *_period_sums(),
    )


def fact_activity(fact: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """``cohort_activity`` of a written order fact.

    Only customer ids are shuffled, to count each buyer once; money is added up where it lies.
    """
    cell = ["cohort_month", *by, "cohort_month_index"]
    buyers = fact.select("customer_id", *cell).distinct().groupBy(*cell).agg(F.count(F.lit(1)).alias("active_retained_customers"))
    sums = fact.groupBy(*cell).agg(F.count(F.lit(1)).alias("total_orders"), *_period_sums())
    return null_safe_join(buyers, sums, cell)


def _customers(by: Sequence[str]) -> F.Column:
    """Customers of a cohort: those active in its first month, in which all of them placed an order."""
    first = F.when(F.col("cohort_month_index") == 0, F.col("active_retained_customers"))
    return F.sum(first).over(Window.partitionBy("cohort_month", *by))


def _retention_cells(activity: DataFrame, by: Sequence[str]) -> DataFrame:
    return activity.withColumn("cohort_starting_customers", _customers(by)).withColumn(
        "retention_rate",
        ratio_half_up(
            count_decimal("active_retained_customers"), count_decimal("cohort_starting_customers"), 4
        ),
    )


def cohort_retention(activity: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Retention rate of every cohort cell that has activity (empty months are absent)."""
    return _retention_cells(activity, by).select(
        "cohort_month",
        *by,
        "cohort_month_index",
        "cohort_starting_customers",
        "active_retained_customers",
        "retention_rate",
    )


def _with_cumulative(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    w = (
        Window.partitionBy("cohort_month", *by)
        .orderBy("cohort_month_index")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    period = F.coalesce(F.col("period_net_margin"), F.lit(0).cast("decimal(24,2)")).cast("decimal(24,2)")
    out = cells.withColumn("period_net_margin", period).withColumn(
        "cumulative_net_margin", F.sum("period_net_margin").over(w).cast("decimal(34,2)")
    )
    return out.withColumn(
        "cumulative_margin_ltv",
        ratio_half_up(F.col("cumulative_net_margin"), count_decimal("cohort_starting_customers"), 2),
    )


def cumulative_ltv(activity: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Running margin and margin LTV per acquired customer along each cohort's months."""
    cells = _with_cumulative(_retention_cells(activity, by), by)
    return cells.select(
        "cohort_month",
        *by,
        "cohort_month_index",
        "cohort_starting_customers",
        "period_net_margin",
        "cumulative_net_margin",
        "cumulative_margin_ltv",
    )


PAYBACK_COLUMNS = [
    "cohort_month",
    "acquisition_channel_id",
    "cohort_month_index",
    "cohort_starting_customers",
    "active_retained_customers",
    "retention_rate",
    "period_net_margin",
    "cumulative_net_margin",
    "channel_cac",
    "cumulative_margin_ltv",
    "net_capital_recovery_dollars",
    "cumulative_ltv_to_cac_ratio",
    "payback_status",
]


def cohort_payback(activity: DataFrame, spend: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """The payback mart: retention, cumulative LTV, CAC, capital recovered, ratio, status.

    ``activity`` has the cells of ``cohort_activity`` by the same segments, one
    of which is the channel; the others, such as the country, share the cost of
    their channel. A paid cohort without spend has a CAC of 0.
    """
    cells = _with_cumulative(_retention_cells(activity, by), by)
    out = with_cac(cells.withColumn("acquired_customers_count", _customers(["acquisition_channel_id"])), spend)
    cac_d = double_as_cents_decimal("channel_cac")
    ltv_d = double_as_cents_decimal("cumulative_margin_ltv")
    cost = F.round(count_decimal("cohort_starting_customers") * cac_d, 2)
    out = out.select(
        "cohort_month",
        *by,
        "cohort_month_index",
        "cohort_starting_customers",
        "active_retained_customers",
        "retention_rate",
        "period_net_margin",
        "cumulative_net_margin",
        cac_d.cast("double").alias("channel_cac"),
        "cumulative_margin_ltv",
        (F.col("cumulative_net_margin") - cost).cast("double").alias("net_capital_recovery_dollars"),
        F.when(cac_d > 0, ratio_half_up(ltv_d, cac_d, 2)).alias("cumulative_ltv_to_cac_ratio"),
        status_rule(ltv_d, cac_d).alias("payback_status"),
    )
    return out


def cohort_payback_month(payback: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """First month index whose cumulative LTV repays CAC (equality counts), per cohort."""
    repaid = (F.col("channel_cac") <= 0) | (F.col("cumulative_margin_ltv") >= F.col("channel_cac"))
    return payback.groupBy("cohort_month", *by).agg(
        F.max("cohort_starting_customers").alias("cohort_starting_customers"),
        F.max("channel_cac").alias("channel_cac"),
        F.min(F.when(repaid, F.col("cohort_month_index"))).alias("payback_month_index"),
        F.max_by("cumulative_margin_ltv", "cohort_month_index").alias("latest_margin_ltv"),
        F.count(F.lit(1)).alias("months_observed"),
    )


def approx_cohort_retention(
    cohorts: DataFrame, fact: DataFrame, by: Sequence[str] = BY, rsd: float = 0.01
) -> DataFrame:
    """Cohort retention from HyperLogLog++ distinct counts (relative error ``rsd``).

    The cells are the same as ``cohort_retention``; only the buyer counts are
    sketches, which merge map-side without a per-customer shuffle.
    """
    keys = ["cohort_month", *by, "cohort_month_index"]
    active = fact.groupBy(*keys).agg(
        F.approx_count_distinct("customer_id", rsd).alias("active_retained_customers")
    )
    sizes = cohorts.groupBy("cohort_month", *by).agg(
        F.approx_count_distinct("customer_id", rsd).alias("cohort_starting_customers")
    )
    cells = null_safe_join(active, sizes, ["cohort_month", *by])
    return cells.select(
        "cohort_month",
        *by,
        "cohort_month_index",
        "cohort_starting_customers",
        "active_retained_customers",
        ratio_half_up(
            count_decimal("active_retained_customers"), count_decimal("cohort_starting_customers"), 4
        ).alias("retention_rate"),
    )
