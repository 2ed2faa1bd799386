"""Cohorts, order sequencing, unit economics and acquisition cost.

Cohorts are taken from each customer's first staged order. Numbering orders
needs each customer's orders in order, and one account (a shared guest checkout)
can hold a large share of them. The few busy accounts are therefore numbered in
two levels: within short spans of time, one window per customer and span, and
then over one row per customer and span, which says how many orders came
earlier. Any other customer is one window, which holds a small share of all
orders. Both kinds go through the same shuffle of the orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import count_decimal, ratio_half_up
from ..functions.timefns import epoch_micros, month_start, months_since, whole_days_between

PAID_CHANNELS = ("meta_ads", "google_ads")

# Length of the time spans in which a busy account's orders are numbered, in seconds.
SPAN_SECONDS = 600

# Accounts with more than this share of all orders are busy.
BUSY_SHARE = 0.001

COHORT_COLUMNS = [
    "acquisition_channel_id",
    "is_paid_acquisition",
    "country_code",
    "signup_timestamp",
    "first_order_timestamp",
    "cohort_month",
]


def with_cohort(buyers: DataFrame, paid_channels: Sequence[str] = PAID_CHANNELS) -> DataFrame:
    """Staged customers with their ``first_order_timestamp``, and the cohort that it puts them in."""
    paid = F.coalesce(F.col("acquisition_channel_id").isin(*paid_channels), F.lit(False))
    return buyers.withColumns({"is_paid_acquisition": paid, "cohort_month": month_start("first_order_timestamp")})


def assign_cohorts(
    customers: DataFrame,
    orders: DataFrame,
    paid_channels: Sequence[str] = PAID_CHANNELS,
) -> DataFrame:
    """One row per staged customer with at least one staged order.

    ``first_order_timestamp`` is the earliest order and ``cohort_month`` its
    month, whatever the signup date. The paid flag is false for a NULL channel.
    """
    first = orders.groupBy("customer_id").agg(
        F.min("order_timestamp").alias("first_order_timestamp")
    )
    return with_cohort(customers.join(first, "customer_id"), paid_channels).select("customer_id", *COHORT_COLUMNS)


def _span(seconds: int) -> F.Column:
    return F.floor(epoch_micros("order_timestamp") / F.lit(seconds * 1_000_000)).alias("_span")


def order_spans(orders: DataFrame, seconds: int = SPAN_SECONDS) -> DataFrame:
    """One row per customer and span of time with orders.

    ``_earlier`` orders of the customer came before the span, the last of them
    at ``_before``; ``first_order_timestamp`` is the first of all.
    """
    spans = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id", _span(seconds)).agg(
        F.count(F.lit(1)).alias("_orders"), F.min("order_timestamp").alias("_first"), F.max("order_timestamp").alias("_last")
    )
    customer = Window.partitionBy("customer_id").orderBy("_span")
    return spans.select(
        "customer_id",
        "_span",
        (F.sum("_orders").over(customer) - F.col("_orders")).alias("_earlier"),
        F.lag("_last").over(customer).alias("_before"),
        F.first("_first").over(customer).alias("first_order_timestamp"),
    )


def busy_accounts(orders: DataFrame, share: float = BUSY_SHARE) -> list[str]:
    """All customers with more than ``share`` of the orders, staged or raw, and maybe others: ``1 / share`` at most.

    One pass over the customer ids finds them, without a shuffle.
    """
    ids = orders.where(F.col("customer_id").isNotNull()).select("customer_id")
    return ids.stat.freqItems(["customer_id"], share).first()[0] or []


def _numbered(orders: DataFrame, accounts: DataFrame, seconds: int, busy: Sequence[str] | None) -> DataFrame:
    """Orders of the customers in ``accounts`` with the columns there, their first order's time, sequence and day gap."""
    is_busy = F.col("customer_id").isin(list(busy_accounts(orders) if busy is None else busy))
    spans = order_spans(orders.where(is_busy), seconds).withColumnRenamed("first_order_timestamp", "_begin")
    known = accounts.join(spans, "customer_id", "left").withColumn("_span", F.coalesce("_span", F.lit(0)))
    span = Window.partitionBy("customer_id", "_span").orderBy("order_timestamp", "order_id")
    rows = orders.where(F.col("customer_id").isNotNull()).withColumn("_span", F.when(is_busy, _span(seconds)).otherwise(0))
    rows = rows.withColumns(
        {
            "_place": F.row_number().over(span),
            "_prior": F.lag("order_timestamp").over(span),
            "_first": F.first("order_timestamp").over(span),
        }
    )
    prior = F.coalesce("_prior", "_before")
    return rows.join(known, ["customer_id", "_span"]).withColumns(
        {
            "first_order_timestamp": F.coalesce("_begin", "_first"),
            "customer_order_sequence": (F.coalesce("_earlier", F.lit(0)) + F.col("_place")).cast("bigint"),
            "days_since_prior_order": F.coalesce(whole_days_between(prior, "order_timestamp"), F.lit(0)).cast("bigint"),
        }
    )


def sequence_orders(customers: DataFrame, orders: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Order number per customer, months since cohort and whole days since the prior order.

    Orders are numbered by time, ties broken by ``order_id``; the first order
    has a gap of 0. Orders of unknown customers drop out.
    """
    return customer_order_fact(customers, orders, span_seconds).select(
        "order_id",
        "customer_id",
        "cohort_month",
        "order_month",
        "order_timestamp",
        "cohort_month_index",
        "customer_order_sequence",
        "days_since_prior_order",
    )


def economics_columns() -> list[F.Column]:
    net = (F.col("gross_order_value") - F.col("discount_amount") - F.col("refund_amount")).cast("decimal(13,2)")
    return [
        net.alias("net_order_revenue"),
        (net - F.col("cogs_amount")).cast("decimal(14,2)").alias("gross_contribution_margin"),
    ]


def order_economics(orders: DataFrame) -> DataFrame:
    """Net revenue (gross - discount - refund) and margin (net - COGS), exact decimals."""
    return orders.select(
        "order_id",
        "gross_order_value",
        "discount_amount",
        "refund_amount",
        "cogs_amount",
        *economics_columns(),
    )


def cohort_orders(orders: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Every order of a cohort customer with all cohort columns, months since the cohort and economics.

    Cohort cells need no order numbers, so no ordering per customer is done.
    """
    index = months_since("order_month", "cohort_month").cast("int").alias("cohort_month_index")
    return orders.join(cohorts, "customer_id").select("*", index, *economics_columns())


FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "cohort_month",
    "order_month",
    "acquisition_channel_id",
    "is_paid_acquisition",
    "order_timestamp",
    "cohort_month_index",
    "customer_order_sequence",
    "days_since_prior_order",
    "gross_order_value",
    "discount_amount",
    "refund_amount",
    "cogs_amount",
    "net_order_revenue",
    "gross_contribution_margin",
]


def order_fact(
    orders: DataFrame, cohorts: DataFrame, span_seconds: int = SPAN_SECONDS, busy: Sequence[str] | None = None
) -> DataFrame:
    """Every cohort-assigned order with cohort, channel, sequence, gap and economics.

    ``busy`` are the ``busy_accounts``, if they are known already.
    """
    known = cohorts.select("customer_id", "cohort_month", "acquisition_channel_id", "is_paid_acquisition")
    return _fact(_numbered(orders, known, span_seconds, busy))


def customer_order_fact(
    customers: DataFrame, orders: DataFrame, span_seconds: int = SPAN_SECONDS, busy: Sequence[str] | None = None
) -> DataFrame:
    """``order_fact`` of the staged customers' own cohorts, found in the same pass as the order numbers."""
    known = customers.select("customer_id", "acquisition_channel_id")
    return _fact(with_cohort(_numbered(orders, known, span_seconds, busy)))


def _fact(numbered: DataFrame) -> DataFrame:
    index = months_since("order_month", "cohort_month").cast("int").alias("cohort_month_index")
    return numbered.select("*", index, *economics_columns()).select(*FACT_COLUMNS)


MONEY_SUMS = {
    "gross_order_value": "decimal(22,2)",
    "discount_amount": "decimal(22,2)",
    "refund_amount": "decimal(22,2)",
    "cogs_amount": "decimal(22,2)",
    "net_order_revenue": "decimal(23,2)",
    "gross_contribution_margin": "decimal(24,2)",
}


def customer_months(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per staged customer and month with orders: the cohort, months since it, ``orders``, the last of them and sums of all money.

    Orders are added up before they are shuffled, so a customer has one row a
    month in the steps that follow, however many orders it placed.
    """
    months = orders.select("*", *economics_columns()).groupBy("customer_id", "order_month").agg(
        F.min("order_timestamp").alias("_first"),
        F.max("order_timestamp").alias("last_order_timestamp"),
        F.count(F.lit(1)).alias("orders"),
        *(F.sum(c).alias(c) for c in MONEY_SUMS),
    )
    first = F.min("_first").over(Window.partitionBy("customer_id"))
    buyers = months.withColumn("first_order_timestamp", first).drop("_first")
    return with_cohort(customers.join(buyers, "customer_id")).withColumn(
        "cohort_month_index", months_since("order_month", "cohort_month").cast("int")
    )


def channel_cac(cohorts: DataFrame, spend: DataFrame) -> DataFrame:
    """Acquired customers, matched spend and CAC per cohort month and channel.

    Spend matches on equal month and exactly equal channel; unmatched cohorts
    get 0.00 spend and CAC 0, unmatched spend is ignored. A NULL channel is
    its own group and matches no spend.
    """
    acquired = cohorts.groupBy("cohort_month", "acquisition_channel_id").agg(
        F.count_distinct("customer_id").alias("acquired_customers_count")
    )
    return with_cac(acquired, spend).select(
        "cohort_month", "acquisition_channel_id", "acquired_customers_count", "total_marketing_spend", "channel_cac"
    )


def with_cac(acquired: DataFrame, spend: DataFrame) -> DataFrame:
    """Rows of a cohort month and channel with the spend on them, and its share of each of ``acquired_customers_count``."""
    monthly = spend.groupBy(F.col("spend_month").alias("_month"), F.col("acquisition_channel_id").alias("_channel")).agg(
        F.sum("marketing_spend").alias("_spend")
    )
    same = (F.col("cohort_month") == F.col("_month")) & (F.col("acquisition_channel_id") == F.col("_channel"))
    total = F.coalesce(F.col("_spend"), F.lit(0)).cast("decimal(22,2)")
    return acquired.join(monthly, same, "left").withColumn("total_marketing_spend", total).drop("_month", "_channel", "_spend").withColumn(
        "channel_cac", ratio_half_up("total_marketing_spend", count_decimal("acquired_customers_count"), 2)
    )
