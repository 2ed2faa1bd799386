"""Whether deep discounts on first orders bring customers who are worth them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import ratio_half_up
from ..functions.timefns import month_start, months_since
from .cohorts import economics_columns, with_cohort

CHANNEL = "acquisition_channel_id"
DEEP_DISCOUNT = 0.15
FOLLOWED_MONTHS = 6
LAST_COHORT = "2025-06-01"


def early_values(customers: DataFrame, orders: DataFrame, months: int = FOLLOWED_MONTHS) -> DataFrame:
    """Staged customers with orders: their cohort, first discount share, and margin and orders up to ``months`` later.

    Orders are added up per customer and month before they meet, so a customer
    with very many orders has one row a month.
    """
    first = F.min(F.struct("order_timestamp", "order_id", "gross_order_value", "discount_amount"))
    monthly = orders.select("*", *economics_columns()).groupBy("customer_id", "order_month").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("_orders"), F.sum("gross_contribution_margin").alias("_margin")
    )
    monthly = monthly.withColumn("_first", F.min("_first").over(Window.partitionBy("customer_id")))
    early = monthly.where(months_since("order_month", month_start("_first.order_timestamp")) <= months)
    buyers = early.groupBy("customer_id").agg(
        F.min("_first").alias("_first"), F.sum("_orders").alias("orders"), F.coalesce(F.sum("_margin"), F.lit(0)).cast("double").alias("value")
    )
    share = ratio_half_up("_first.discount_amount", "_first.gross_order_value", 4)
    buyers = buyers.withColumns({"first_order_timestamp": F.col("_first.order_timestamp"), "m0_discount_share": share})
    return with_cohort(customers.join(buyers.drop("_first"), "customer_id"))


def first_discount_effect(values: DataFrame, deep: float = DEEP_DISCOUNT, last_cohort: str = LAST_COHORT) -> DataFrame:
    """What a deep first discount changes in later value and repeat orders, per channel.

    ``values`` is the result of ``early_values``. Customers with a discount
    share above ``deep`` are compared with the others of the same cohort month,
    channel and country, where there are two of each at least. Differences are
    averaged by the number of customers with deep discounts.
    """
    known = values.where(F.col("m0_discount_share").isNotNull() & (F.col("cohort_month") <= F.lit(last_cohort).cast("date")))
    known = known.withColumns({"_deep": F.col("m0_discount_share") > deep, "_repeats": (F.col("orders") >= 2).cast("double")})

    def side(is_deep: bool, name: str) -> list[F.Column]:
        of = lambda c: F.when(F.col("_deep") == is_deep, F.col(c))
        columns = {"n": F.count(of("value")), "value": F.avg(of("value")), "repeats": F.avg(of("_repeats")), "variance": F.var_samp(of("value"))}
        return [c.alias(f"{name}_{k}") for k, c in columns.items()]

    strata = known.groupBy("cohort_month", CHANNEL, "country_code").agg(*side(True, "deep"), *side(False, "other"))
    strata = strata.where("deep_n >= 2 and other_n >= 2")
    n, total = F.col("deep_n"), F.sum("deep_n")
    mean = lambda c: F.sum(n * (F.col(f"deep_{c}") - F.col(f"other_{c}"))) / total
    variance = F.col("deep_variance") / n + F.col("other_variance") / F.col("other_n")
    return strata.groupBy(CHANNEL).agg(
        total.alias("deep_customers"),
        F.sum("other_n").alias("other_customers"),
        mean("value").alias("value_effect"),
        (F.sqrt(F.sum(n.cast("double") * n * variance)) / total).alias("value_std_error"),
        mean("repeats").alias("repeat_effect"),
    )
