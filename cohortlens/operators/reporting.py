"""Reporting views: cohort matrices, monthly economics, leakage and dimensions.

Matrices pivot the long cohort cells with an explicit list of month indexes,
so Spark plans a single aggregate without first scanning for the distinct
pivot values. Grids (months x channels) are generated from the dimension with
``explode(sequence)``, and dimension tables join by broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import broadcast_if_small
from ..functions.numeric import count_decimal, ratio_half_up
from .cohorts import economics_columns
from .staging import normalize_channel

BY = ("acquisition_channel_id",)
CUTOFF_MONTH = "2025-12-01"
HORIZON = 24
SIGNUP_START = "2024-01-01"
SIGNUP_END = "2025-12-01"


def _observed(i: int, cutoff_month: str) -> F.Column:
    return F.add_months(F.col("cohort_month"), i) <= F.lit(cutoff_month).cast("date")


def _pivot(cells: DataFrame, value: str, by: Sequence[str], horizon: int) -> DataFrame:
    return (
        cells.where(F.col("cohort_month_index").between(0, horizon))
        .groupBy("cohort_month", *by)
        .pivot("cohort_month_index", list(range(horizon + 1)))
        .agg(F.first(value))
    )


def retention_matrix(
    retention: DataFrame, by: Sequence[str] = BY, horizon: int = HORIZON, cutoff_month: str = CUTOFF_MONTH
) -> DataFrame:
    """Wide m0..m24 retention per cohort: observed empty months 0.0, unobserved NULL."""
    wide = _pivot(retention, "retention_rate", by, horizon)
    cols = [
        F.when(_observed(i, cutoff_month), F.coalesce(F.col(str(i)), F.lit(0.0))).alias(f"m{i}")
        for i in range(horizon + 1)
    ]
    return wide.select("cohort_month", *by, *cols)


def margin_ltv_matrix(
    cumulative: DataFrame, by: Sequence[str] = BY, horizon: int = HORIZON, cutoff_month: str = CUTOFF_MONTH
) -> DataFrame:
    """Wide m0..m24 cumulative margin LTV; observed empty months carry the last value."""
    wide = _pivot(cumulative, "cumulative_margin_ltv", by, horizon)
    carried = []
    for i in range(horizon + 1):
        prev = carried[-1] if carried else F.lit(None).cast("double")
        carried.append(F.coalesce(F.col(str(i)), prev))
    cols = [F.when(_observed(i, cutoff_month), carried[i]).alias(f"m{i}") for i in range(horizon + 1)]
    return wide.select("cohort_month", *by, *cols)


def monthly_unit_economics(fact: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Orders, buyers, first-time buyers and money sums per order month and segment.

    A customer has exactly one order with sequence 1, so first-time buyers
    are counted without a second distinct aggregate.
    """
    return fact.groupBy("order_month", *by).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("buyers"),
        F.count_if(F.col("customer_order_sequence") == 1).alias("new_buyers"),
        F.sum("gross_order_value").alias("gross_revenue"),
        F.sum("discount_amount").alias("discounts"),
        F.sum("refund_amount").alias("refunds"),
        F.sum("cogs_amount").alias("cogs"),
        F.sum("net_order_revenue").alias("net_revenue"),
        F.sum("gross_contribution_margin").alias("contribution_margin"),
    )


def discount_refund_leakage(fact: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Shares of gross lost to discounts and refunds, margin share, and full refunds."""
    agg = fact.groupBy(*by).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("gross_order_value").alias("gross"),
        F.sum("discount_amount").alias("_disc"),
        F.sum("refund_amount").alias("_ref"),
        F.sum("gross_contribution_margin").alias("_margin"),
        F.count_if(F.col("refund_amount") == F.col("gross_order_value")).alias("full_refund_orders"),
    )
    return agg.select(
        *by,
        "orders",
        "gross",
        ratio_half_up("_disc", "gross", 4).alias("discount_share"),
        ratio_half_up("_ref", "gross", 4).alias("refund_share"),
        ratio_half_up("_margin", "gross", 4).alias("margin_share"),
        "full_refund_orders",
    )


def repeat_purchase_rate(fact: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Share of each cohort's customers with two or more orders, and mean orders per customer."""
    per_customer = fact.groupBy("cohort_month", *by, "customer_id").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_customer.groupBy("cohort_month", *by).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_n") >= 2).alias("repeat_customers"),
        F.sum("_n").alias("_orders"),
    )
    return agg.select(
        "cohort_month",
        *by,
        "customers",
        "repeat_customers",
        ratio_half_up(count_decimal("repeat_customers"), count_decimal("customers"), 4).alias("repeat_rate"),
        (F.col("_orders").cast("double") / F.col("customers").cast("double")).alias("mean_orders"),
    )


def signup_counts(
    customers: DataFrame,
    channels: DataFrame,
    start_month: str = SIGNUP_START,
    end_month: str = SIGNUP_END,
) -> DataFrame:
    """Signups per month and dimension channel on a dense grid, zero-filled."""
    grid = channels.select(
        "acquisition_channel_id",
        F.explode(
            F.sequence(
                F.lit(start_month).cast("date"), F.lit(end_month).cast("date"), F.expr("INTERVAL 1 MONTH")
            )
        ).alias("signup_month"),
    )
    counts = (
        customers.where(F.col("signup_month").isNotNull() & F.col("acquisition_channel_id").isNotNull())
        .groupBy("signup_month", "acquisition_channel_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return grid.join(counts, ["signup_month", "acquisition_channel_id"], "left").select(
        "signup_month", "acquisition_channel_id", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("signups")
    )


def calendar_dimension(orders: DataFrame, ts: str = "order_timestamp") -> DataFrame:
    """One row per date from the first to the last order date, with month, quarter and year."""
    bounds = orders.agg(F.min(F.col(ts).cast("date")).alias("_lo"), F.max(F.col(ts).cast("date")).alias("_hi"))
    days = bounds.where(F.col("_lo").isNotNull()).select(F.explode(F.sequence("_lo", "_hi")).alias("date_key"))
    return days.select(
        "date_key",
        F.date_format("date_key", "MMMM").alias("month_name"),
        F.month("date_key").alias("month_number"),
        F.quarter("date_key").alias("quarter"),
        F.year("date_key").alias("year"),
    )


def orders_with_dimensions(fact: DataFrame, channels: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact orders tagged with channel name and type and the calendar attributes of the order date."""
    dims = channels.select("acquisition_channel_id", "channel_name", "channel_type")
    cal = calendar.select(F.col("date_key").alias("order_date"), "month_name", "quarter", "year")
    tagged = fact.withColumn("order_date", F.col("order_timestamp").cast("date"))
    return (
        tagged.join(broadcast_if_small(dims), "acquisition_channel_id", "left")
        .join(cal, "order_date", "left")
        .select(
            "order_id",
            "customer_id",
            "acquisition_channel_id",
            "channel_name",
            "channel_type",
            "order_date",
            "month_name",
            "quarter",
            "year",
            "gross_contribution_margin",
        )
    )


def inter_order_gap_quantiles(fact: DataFrame, by: Sequence[str] = BY, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of repeat-order gaps in days, and the exact mean.

    ``percentile_approx`` keeps a mergeable sketch per segment, so the gaps of
    a large segment are never gathered in one place.
    """
    repeat = fact.where(F.col("customer_order_sequence") > 1)
    agg = repeat.groupBy(*by).agg(
        F.count(F.lit(1)).alias("repeat_orders"),
        F.percentile_approx("days_since_prior_order", [0.5, 0.9], accuracy).alias("_q"),
        F.avg(F.col("days_since_prior_order").cast("double")).alias("mean_days"),
    )
    return agg.select(
        *by,
        "repeat_orders",
        F.col("_q")[0].cast("bigint").alias("p50_days"),
        F.col("_q")[1].cast("bigint").alias("p90_days"),
        "mean_days",
    )


def _utm(param: str) -> F.Column:
    value = F.nullif(F.regexp_extract(F.col("_raw"), rf"[?&]{param}=([^&#]*)", 1), F.lit(""))
    return F.coalesce(F.try_url_decode(value), value)


def parse_utm_channels(raw_customers: DataFrame, channels: DataFrame) -> DataFrame:
    """Channel and channel type derived from raw first-touch tracking strings.

    One row per distinct raw value. The channel is the leading token of the
    normalized string (before any ``?``, ``/``, ``&`` or ``#``) when it is a
    dimension id, else the UTM source when that is one; UTM source, medium and
    campaign are read from the query string when present and decoded. Unmatched values keep a NULL channel.
    """
    raw = raw_customers.groupBy(F.col("acquisition_channel_id").alias("raw_channel")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    parsed = raw.withColumn("_raw", normalize_channel("raw_channel")).withColumn(
        "_token", F.regexp_extract(F.col("_raw"), r"^([^?/&#]*)", 1)
    )
    named = channels.select(F.col("acquisition_channel_id").alias("_token"), F.col("channel_type").alias("_named"))
    tagged = channels.select(F.col("acquisition_channel_id").alias("_source"), F.col("channel_type").alias("_tagged"))
    out = (
        parsed.withColumn("_source", _utm("utm_source"))
        .join(broadcast_if_small(named), "_token", "left")
        .join(broadcast_if_small(tagged), "_source", "left")
        .withColumn("channel_type", F.coalesce("_named", "_tagged"))
    )
    return out.select(
        "raw_channel",
        F.when(F.col("_named").isNotNull(), F.col("_token"))
        .when(F.col("_tagged").isNotNull(), F.col("_source"))
        .alias("acquisition_channel_id"),
        "channel_type",
        _utm("utm_source").alias("utm_source"),
        _utm("utm_medium").alias("utm_medium"),
        _utm("utm_campaign").alias("utm_campaign"),
        (F.col("_raw") != F.col("_token")).alias("had_tracking"),
        "customers",
    )


def daily_channel_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, gross and margin per order date and the staged customer's channel.

    ``orders`` are staged orders; unknown customers and NULL channels form the
    NULL channel group.
    """
    priced = orders.select("customer_id", F.col("order_timestamp").cast("date").alias("order_date"), "gross_order_value", *economics_columns())
    # Summed per customer first: a shared account then brings one row a day to the join.
    daily = priced.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("gross_order_value").alias("gross"),
        F.sum("gross_contribution_margin").alias("margin"),
    )
    return (
        daily.join(customers.select("customer_id", "acquisition_channel_id"), "customer_id", "left")
        .groupBy("order_date", "acquisition_channel_id")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("gross").cast("decimal(22,2)").alias("gross"),
            F.sum("margin").cast("decimal(24,2)").alias("margin"),
        )
    )
