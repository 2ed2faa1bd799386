"""How many customers are active: movements from month to month, and daily counts from stored summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefns import month_start
from .lifetime import INACTIVITY_DAYS, STUDY_CUTOFF

CHANNEL = "acquisition_channel_id"

# Sketches of 2^14 registers count with a standard error of 0.8%.
SKETCH_BITS = 14

MOVES = ("new_customers", "returned_customers", "lapsed_customers")


def customer_base_movement(
    months: DataFrame, cutoff: str = STUDY_CUTOFF, inactivity_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """New, returned and lapsed customers of each channel and month, between the active ones before and after.

    ``months`` is the result of ``customer_months``. A customer is active at the
    end of a month if it ordered in the ``inactivity_days`` before. Every month
    with orders keeps a customer active up to some later month; where the next
    order comes after that, the customer has lapsed and returned. Each customer
    and month thus gives two movements at most, and the active customers are
    their running sum. Months run from a channel's first order to the cutoff.
    """
    last = month_start(F.lit(cutoff).cast("timestamp_ntz"))
    # The month after the last one at whose end the latest order still counts.
    lapse = month_start(F.col("last_order_timestamp") + F.make_dt_interval(F.lit(inactivity_days)))
    customer = Window.partitionBy("customer_id").orderBy("order_month")
    spells = months.where(F.col("order_month") <= last).select("customer_id", CHANNEL, "order_month", lapse.alias("_lapse"))
    spells = spells.withColumns({"_lapsed": F.lag("_lapse").over(customer), "_next": F.lead("order_month").over(customer)})
    started = F.when(F.col("_lapsed").isNull(), "new_customers").when(F.col("_lapsed") < F.col("order_month"), "returned_customers")
    ended = F.when(F.coalesce(F.col("_next") > F.col("_lapse"), F.lit(True)) & (F.col("_lapse") <= last), "lapsed_customers")
    move = lambda month, kind: F.struct(F.col(month).alias("month"), kind.alias("move"))
    moves = spells.select(CHANNEL, F.inline(F.array(move("order_month", started), move("_lapse", ended)))).where("move is not null")
    counts = moves.groupBy(CHANNEL, "month").agg(*(F.count_if(F.col("move") == m).alias(m) for m in MOVES))

    # A month without movements still has a row: each month is followed by those up to the next with any.
    channel = Window.partitionBy(CHANNEL).orderBy("month")
    following = F.coalesce(F.add_months(F.lead("month").over(channel), -1), last)
    filled = counts.withColumn("_until", following).select(
        CHANNEL, F.explode(F.sequence("month", "_until", F.expr("interval 1 month"))).alias("_each"), "month", *MOVES
    )
    filled = filled.select(CHANNEL, F.col("_each").alias("month"), *(F.when(F.col("_each") == F.col("month"), F.col(m)).otherwise(0).alias(m) for m in MOVES))
    change = F.col("new_customers") + F.col("returned_customers") - F.col("lapsed_customers")
    closing = F.sum(change).over(channel.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filled.withColumn("closing_active", closing).select(
        "month", CHANNEL, (F.col("closing_active") - change).alias("opening_active"), *MOVES, "closing_active"
    )


def daily_customer_summaries(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One mergeable summary (a HyperLogLog sketch) of the customers who ordered, per channel and order date.

    Its size depends on channels and days only, whatever the number of orders.
    """
    days = orders.select("customer_id", F.col("order_timestamp").cast("date").alias("order_date")).distinct()
    return days.join(customers.select("customer_id", CHANNEL), "customer_id").groupBy(CHANNEL, "order_date").agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")
    )


def distinct_customers(summaries: DataFrame, first: str, last: str, channels: Sequence[str | None] | None = None) -> int:
    """About how many customers ordered from ``first`` to ``last``, both included, in ``channels`` (all by default)."""
    days = summaries.where(F.col("order_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    if channels is not None:
        named = F.coalesce(F.col(CHANNEL).isin([c for c in channels if c is not None]), F.lit(False))
        days = days.where(named | F.col(CHANNEL).isNull() if None in channels else named)
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0] if days.take(1) else 0


def daily_active_customers(summaries: DataFrame, days: int = INACTIVITY_DAYS) -> DataFrame:
    """Customers of each channel with an order on a date or in the ``days`` - 1 before, for every date.

    Dates run from a channel's first order to the last order of all. The
    calendar is cut into blocks of ``days``. Any span of that length is the end
    of one block and the start of the next, so each summary is merged twice
    instead of once for every date that it counts for.
    """
    last = summaries.agg(F.max("order_date")).scalar()
    dates = summaries.groupBy(CHANNEL).agg(F.min("order_date").alias("_first")).withColumn("_last", last)
    dates = dates.select(F.col(CHANNEL).alias("_channel"), F.explode(F.sequence("_first", "_last")).alias("activity_date"))
    same = dates["_channel"].eqNullSafe(summaries[CHANNEL]) & (dates["activity_date"] == summaries["order_date"])
    daily = dates.join(summaries, same, "left").select(F.col("_channel").alias(CHANNEL), "activity_date", "customers")
    daily = daily.withColumn("_block", F.floor(F.unix_date("activity_date") / days))
    block = Window.partitionBy(CHANNEL, "_block")

    def merged(order: F.Column) -> F.Column:
        span = block.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.when(F.count("customers").over(span) > 0, F.hll_union_agg("customers").over(span))

    daily = daily.withColumns({"_start": merged(F.col("activity_date")), "_end": merged(F.col("activity_date").desc())})
    earlier = F.lag(F.struct("_block", "_end"), days - 1).over(Window.partitionBy(CHANNEL).orderBy("activity_date"))
    # Before a channel has that many dates, its span begins with the channel's first date.
    opening = F.first(F.struct("_block", "_end")).over(Window.partitionBy(CHANNEL).orderBy("activity_date"))
    daily = daily.withColumn("_before", F.coalesce(earlier, opening))
    before = F.when(F.col("_before._block") < F.col("_block"), F.col("_before._end"))
    both = F.coalesce(F.hll_union("_start", before), "_start", before)
    return daily.select("activity_date", CHANNEL, F.coalesce(F.hll_sketch_estimate(both), F.lit(0)).cast("bigint").alias("active_customers"))
