"""Per-customer lifetime and the right-censored survival mart.

Everything here comes from ``customer_lives``, one pass over the orders. A hot
account does not skew it: ``groupBy`` aggregates partially on the map side, so
each task ships at most one partial row per customer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import count_decimal, ratio_half_up
from ..functions.timefns import MICROS_PER_DAY, micros_between
from .cohorts import economics_columns, with_cohort

STUDY_CUTOFF = "2025-12-31 23:59:59"
INACTIVITY_DAYS = 90
SINGLE_ORDER_DAYS = 30
# Average month length in days used for durations: 365.25 / 12.
DAYS_PER_MONTH = Decimal("30.4375")


def customer_lives(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per staged customer with orders: its cohort, its first order, and totals of all its orders.

    ``first_order_margin`` and the covariates are those of the first order by
    time and order id. ``orders_with_margin`` counts the orders that
    ``lifetime_margin_total`` adds up; those with an unknown amount have none.
    """
    margin = "gross_contribution_margin"
    first = F.min(F.struct("order_timestamp", "order_id", "gross_order_value", "discount_amount", margin))
    lives = orders.select("*", *economics_columns()).groupBy("customer_id").agg(
        first.alias("_first"),
        F.max("order_timestamp").alias("last_order_timestamp"),
        F.count(F.lit(1)).alias("lifetime_orders_count"),
        F.count(margin).alias("orders_with_margin"),
        F.sum(margin).cast("decimal(24,2)").alias("lifetime_margin_total"),
    )
    lives = lives.select(
        "*",
        F.col("_first.order_timestamp").alias("first_order_timestamp"),
        F.col(f"_first.{margin}").alias("first_order_margin"),
        F.col("_first.gross_order_value").alias("m0_gross_order_value"),
        ratio_half_up("_first.discount_amount", "_first.gross_order_value", 4).alias("m0_discount_share"),
    )
    return with_cohort(customers.join(lives.drop("_first"), "customer_id"))


def fact_lives(fact: DataFrame) -> DataFrame:
    """The columns of ``customer_lives`` that ``survival_input`` reads, from a written order fact."""
    first = lambda name: F.max(F.when(F.col("customer_order_sequence") == 1, F.col(name)))
    lives = fact.groupBy("customer_id", "acquisition_channel_id", "is_paid_acquisition", "cohort_month").agg(
        F.min("order_timestamp").alias("first_order_timestamp"),
        F.max("order_timestamp").alias("last_order_timestamp"),
        F.count(F.lit(1)).alias("lifetime_orders_count"),
        F.sum("gross_contribution_margin").cast("decimal(24,2)").alias("lifetime_margin_total"),
        first("gross_order_value").alias("m0_gross_order_value"),
        first("discount_amount").alias("_discount"),
    )
    return lives.withColumn("m0_discount_share", ratio_half_up("_discount", "m0_gross_order_value", 4)).drop("_discount")


def customer_lifetime(lives: DataFrame) -> DataFrame:
    """First and last order time, order count and total margin per cohort customer."""
    return lives.select(
        "customer_id",
        "acquisition_channel_id",
        "is_paid_acquisition",
        "cohort_month",
        "first_order_timestamp",
        "last_order_timestamp",
        "lifetime_orders_count",
        "lifetime_margin_total",
    )


def first_order_covariates(lives: DataFrame) -> DataFrame:
    """Basket value and discount share of each customer's first order.

    The share is NULL when the discount is NULL or the staged gross is 0.00.
    """
    return lives.select("customer_id", "m0_gross_order_value", "m0_discount_share")


def observed_duration(span_micros: F.Column) -> F.Column:
    """Span in months of 30.4375 days, rounded half up to 3 places and then to 2."""
    micros_per_month = Decimal(MICROS_PER_DAY) * DAYS_PER_MONTH
    months = count_decimal(span_micros) / F.lit(micros_per_month).cast("decimal(20,0)")
    return F.round(F.round(months, 3), 2).cast("decimal(18,2)")


def survival_input(
    lives: DataFrame,
    cutoff: str = STUDY_CUTOFF,
    inactivity_days: int = INACTIVITY_DAYS,
    single_order_days: int = SINGLE_ORDER_DAYS,
) -> DataFrame:
    """One right-censored row per customer: covariates, duration in months, churn flag.

    One-time buyers get a flat span of ``single_order_days``; repeat buyers the
    span from first to last order. A customer has churned when the cutoff is
    strictly more than ``inactivity_days`` after the last order, so orders after
    the cutoff keep a customer active.
    """
    span = F.when(
        F.col("lifetime_orders_count") > 1,
        micros_between("first_order_timestamp", "last_order_timestamp"),
    ).otherwise(F.lit(single_order_days * MICROS_PER_DAY))
    cut = F.lit(cutoff).cast("timestamp_ntz")
    churned = micros_between("last_order_timestamp", cut) > F.lit(inactivity_days * MICROS_PER_DAY)
    return lives.select(
        "customer_id",
        "acquisition_channel_id",
        "is_paid_acquisition",
        "cohort_month",
        "m0_gross_order_value",
        "m0_discount_share",
        "lifetime_orders_count",
        "lifetime_margin_total",
        observed_duration(span).alias("observed_duration_t"),
        F.when(churned, 1).otherwise(0).cast("int").alias("event_churned_e"),
    )
