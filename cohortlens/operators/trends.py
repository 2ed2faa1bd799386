"""How customer behaviour and reported figures change over time.

Survival per cohort month, the share of customers with a second order by each
day after their first, and every month's margin as it was known at each close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefns import month_start, whole_days_between
from .cohorts import economics_columns
from .lifetime import INACTIVITY_DAYS, STUDY_CUTOFF
from .staging import type_orders
from .survival import HORIZON, kaplan_meier, step_function_at_months


def survival_by_cohort(
    survival: DataFrame, cutoff: str = STUDY_CUTOFF, inactivity_days: int = INACTIVITY_DAYS, horizon: int = HORIZON
) -> DataFrame:
    """Kaplan-Meier curves per cohort month, read at tenure months 0 to ``horizon``.

    A customer counts as lost only after ``inactivity_days`` without an order,
    so a cohort's months too close to the cutoff have no estimate yet (NULL).
    """
    by = ["cohort_month"]
    steps = step_function_at_months(kaplan_meier(survival, by), by, horizon, rounded=False)
    staying = [F.count_if(F.col("observed_duration_t") >= t) for t in range(horizon + 1)]
    sizes = survival.groupBy(*by).agg(F.count(F.lit(1)).alias("customers"), F.array(*staying).alias("_staying"))
    last_seen = F.trunc(F.date_sub(F.lit(cutoff).cast("date"), inactivity_days), "month")
    seen = F.add_months("cohort_month", F.col("tenure_month_t")) <= last_seen
    return steps.join(sizes, by).select(
        "cohort_month",
        "tenure_month_t",
        "customers",
        F.element_at("_staying", F.col("tenure_month_t") + 1).alias("at_risk"),
        *[F.when(seen, F.col(c)).alias(c) for c in ("survival_probability_s_t", "ci_lower_bound", "ci_upper_bound")],
    )


def second_order_conversion(fact: DataFrame, cutoff: str = STUDY_CUTOFF) -> DataFrame:
    """Share of each channel's customers with a second order by each day after their first.

    Customers without one by the cutoff are followed up to it and then leave
    the count (Kaplan-Meier), so recent customers do not lower the share.
    """
    end = F.lit(cutoff).cast("timestamp_ntz")
    nth = lambda n: F.min(F.when(F.col("customer_order_sequence") == n, F.col("order_timestamp")))
    early = fact.where((F.col("customer_order_sequence") <= 2) & (F.col("order_timestamp") <= end))
    pairs = early.groupBy("customer_id", "acquisition_channel_id").agg(nth(1).alias("first"), nth(2).alias("second"))
    days = pairs.select(
        "acquisition_channel_id",
        whole_days_between("first", F.coalesce("second", end)).alias("day"),
        F.col("second").isNotNull().cast("int").alias("converted"),
    )
    return kaplan_meier(days, duration="day", event="converted").where("events > 0").select(
        "acquisition_channel_id",
        F.col("duration_t").cast("bigint").alias("days_since_first_order"),
        "at_risk",
        F.col("events").alias("second_orders"),
        (1 - F.col("survival")).alias("converted_share"),
    )


def restated_monthly_margin(raw_orders: DataFrame) -> DataFrame:
    """Orders, refunds and margin of each order month as known at each monthly close.

    Each order's landings are reduced to one version per close month. A version
    adds its amounts at its close and takes them back at the close of the next
    one, so the figures known at a close are running sums of these changes.
    """
    landed = raw_orders.where(F.col("order_id").isNotNull()).withColumn("close_month", month_start("ingested_at"))
    latest = Window.partitionBy("order_id", "close_month").orderBy(F.col("ingested_at").desc())
    versions = landed.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1")
    following = F.lead("close_month").over(Window.partitionBy("order_id").orderBy("close_month"))
    priced = type_orders(versions.withColumn("next_close", following), "close_month", "next_close").select("*", *economics_columns())
    turns = F.array(
        F.struct(F.col("close_month").alias("close_month"), F.lit(1).alias("sign")),
        F.struct(F.col("next_close").alias("close_month"), F.lit(-1).alias("sign")),
    )
    changes = priced.select("order_month", "refund_amount", "gross_contribution_margin", F.inline(turns)).where("close_month is not null")
    signed = lambda c: F.sum(F.when(F.col("sign") > 0, F.col(c)).otherwise(-F.col(c)))
    changes = changes.groupBy("order_month", "close_month").agg(
        F.sum("sign").alias("orders"), signed("refund_amount").alias("refunds"), signed("gross_contribution_margin").alias("margin")
    )
    # Every close from a month's first one to the last of all, whether or not it changed anything.
    last_close = raw_orders.agg(month_start(F.max("ingested_at"))).scalar()
    closes = changes.groupBy("order_month").agg(F.min("close_month").alias("first")).withColumn("last", last_close)
    closes = closes.select("order_month", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("close_month"))
    by_close = Window.partitionBy("order_month").orderBy("close_month")
    running = by_close.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c, dtype: F.coalesce(F.sum(c).over(running), F.lit(0)).cast(dtype)
    known = closes.join(changes, ["order_month", "close_month"], "left").select(
        "order_month",
        "close_month",
        total("orders", "bigint").alias("orders"),
        total("refunds", "decimal(22,2)").alias("refunds"),
        total("margin", "decimal(24,2)").alias("contribution_margin"),
    )
    before = F.lag("contribution_margin").over(by_close)
    restated = F.col("contribution_margin") - F.coalesce(before, F.col("contribution_margin"))
    return known.where("orders > 0").withColumn("restatement", restated.cast("decimal(25,2)"))
