"""Staging: typed, de-duplicated rows from the raw landings.

Each function is a pure ``DataFrame -> DataFrame`` step. De-duplication keeps
the first row per business key of a ``row_number`` window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import to_money, trim_unicode
from ..functions.timefns import month_start


def normalize_channel(c) -> F.Column:
    """Channel codes compare lower-cased and stripped of edge white space."""
    return F.lower(trim_unicode(c))


def normalize_country(c) -> F.Column:
    return F.upper(trim_unicode(c))


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """One typed row per customer id with signup month and normalized codes.

    Rows without an id are dropped. When an id arrives several times the
    earliest signup wins (a NULL signup counts as latest), then the smallest
    normalized channel (NULL last), then the smallest country (NULL last).
    The pick is a ``row_number`` window: one shuffle by id and one sort,
    where a struct minimum would need sort-based aggregation on both sides.
    """
    c = raw_customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "signup_timestamp",
        normalize_channel("acquisition_channel_id").alias("acquisition_channel_id"),
        normalize_country("country_code").alias("country_code"),
    )
    w = Window.partitionBy("customer_id").orderBy(
        F.col("signup_timestamp").asc_nulls_last(),
        F.col("acquisition_channel_id").asc_nulls_last(),
        F.col("country_code").asc_nulls_last(),
    )
    best = c.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return best.select(
        "customer_id",
        "signup_timestamp",
        month_start("signup_timestamp").alias("signup_month"),
        "acquisition_channel_id",
        "country_code",
    )


# The raw columns of an order that the order fact is made of.
FACT_INPUTS = ("customer_id", "order_timestamp", "gross_order_value", "discount_amount", "cogs_amount", "refund_amount")


def latest_landing(raw_orders: DataFrame, ties: Sequence[str] = ()) -> DataFrame:
    """The latest landing of every non-NULL order id, all raw columns kept.

    Rows with equal ``order_id`` and ``ingested_at`` are copies, so keeping
    the first row of each id by descending ``ingested_at`` is deterministic.
    ``ties`` are columns to sort by after that. Every branch of a plan then
    needs them, so branches that read no others share one shuffle of the rows.
    """
    w = Window.partitionBy("order_id").orderBy(F.col("ingested_at").desc(), *ties)
    latest = (
        raw_orders.where(F.col("order_id").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
    )
    return latest.drop("_rank")


def type_orders(latest: DataFrame, *more: str) -> DataFrame:
    """Typed staged columns from latest raw landings, then ``more`` as they are; drops non-positive gross."""
    return latest.where(F.col("gross_order_value") > 0).select(
        "order_id",
        "customer_id",
        "order_timestamp",
        month_start("order_timestamp").alias("order_month"),
        to_money("gross_order_value").alias("gross_order_value"),
        to_money("discount_amount").alias("discount_amount"),
        to_money("cogs_amount").alias("cogs_amount"),
        to_money("refund_amount").alias("refund_amount"),
        F.lower(trim_unicode("order_status")).alias("order_status"),
        *more,
    )


def stage_orders(raw_orders: DataFrame, ties: Sequence[str] = ()) -> DataFrame:
    """One typed row per order id: latest landing wins, then gross must be > 0.

    The gross test is on the raw double, so 0.004 stays (and stages as 0.00).
    Orders of unknown customers and orders after any cutoff are kept.
    """
    return type_orders(latest_landing(raw_orders, ties))


def stage_channel_spend(raw_spend: DataFrame) -> DataFrame:
    """Typed spend rows; only rows without a month are dropped."""
    return raw_spend.where(F.col("spend_month").isNotNull()).select(
        F.col("spend_month").cast("date").alias("spend_month"),
        normalize_channel("acquisition_channel_id").alias("acquisition_channel_id"),
        to_money("marketing_spend").alias("marketing_spend"),
    )
