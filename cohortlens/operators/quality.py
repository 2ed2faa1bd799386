"""Data-quality checks on the raw inputs, the marts and the projection.

Every check returns rows of ``(check, rows_checked, violations)`` (input
checks also name their table) built from one aggregate each, so a report is
a handful of global aggregates rather than row-level output. ``assert_clean``
turns a report into an error before anything is published.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import join_in_parts
from .staging import normalize_channel

RESULT = ["check", "rows_checked", "violations"]


class QualityError(RuntimeError):
    """Raised when a check reports violations."""


def _rows(agg: DataFrame, checks: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Unpivot one aggregate row into (check, rows_checked, violations) rows."""
    checks = list(checks)
    parts = ", ".join(f"'{name}', CAST({rows} AS BIGINT), CAST({bad} AS BIGINT)" for name, rows, bad in checks)
    return agg.selectExpr(f"stack({len(checks)}, {parts}) AS (check, rows_checked, violations)")


def duplicate_keys(df: DataFrame, key: str, check: str, table: str) -> DataFrame:
    """Distinct non-NULL ``key`` values that occur in more than one row."""
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    agg = per.agg(
        F.sum("_n").alias("_rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("_bad"),
    )
    return agg.select(
        F.lit(check).alias("check"),
        F.lit(table).alias("table_name"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows_checked"),
        F.col("_bad").cast("bigint").alias("violations"),
    )


def check_unique_keys(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Repeated customer ids and repeated order ids, compared exactly."""
    return duplicate_keys(raw_customers, "customer_id", "unique_customer_id", "raw_customers").unionByName(
        duplicate_keys(raw_orders, "order_id", "unique_order_id", "raw_orders")
    )


def check_foreign_key(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Distinct non-NULL order customer ids equal to no non-NULL customer id."""
    per = raw_orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    parents = raw_customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().withColumn(
        "_parent", F.lit(True)
    )
    agg = per.join(parents, "customer_id", "left").agg(
        F.sum("_n").alias("_rows"), F.count_if(F.col("_parent").isNull()).alias("_bad")
    )
    return agg.select(
        F.lit("orders_customer_fk").alias("check"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows_checked"),
        F.col("_bad").cast("bigint").alias("violations"),
    )


ORDER_RULES = [
    ("gross_positive", "gross_order_value > 0"),
    ("discount_non_negative", "discount_amount >= 0"),
    ("discount_within_gross", "discount_amount <= gross_order_value"),
    ("refund_within_gross", "refund_amount <= gross_order_value"),
    ("cogs_non_negative", "cogs_amount >= 0"),
]


def check_order_bounds(raw_orders: DataFrame) -> DataFrame:
    """Rows breaking each money rule; a NULL operand counts as a violation."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~F.coalesce(F.expr(rule), F.lit(False))).alias(f"_bad{i}") for i, (_, rule) in enumerate(ORDER_RULES)]
    agg = raw_orders.agg(*aggs)
    return _rows(agg, [(name, "_rows", f"_bad{i}") for i, (name, _) in enumerate(ORDER_RULES)])


# What tells the orders of one customer apart.
PLACED = ["order_timestamp", "order_id"]


def earliest_signups(raw_customers: DataFrame) -> DataFrame:
    """Earliest non-NULL signup per exact customer id."""
    return (
        raw_customers.where(F.col("customer_id").isNotNull() & F.col("signup_timestamp").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("signup_timestamp").alias("_signup"))
    )


def check_order_after_signup(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Orders placed strictly before their customer's earliest signup."""
    agg = join_in_parts(raw_orders, earliest_signups(raw_customers), "customer_id", PLACED).agg(
        F.count("_signup").alias("_rows"),
        F.count_if(F.col("order_timestamp") < F.col("_signup")).alias("_bad"),
    )
    return _rows(agg, [("order_after_signup", "_rows", "_bad")])


def check_marts(payback: DataFrame, survival: DataFrame) -> DataFrame:
    """The four publication rules of the payback and survival marts; NULL passes range rules."""
    p = payback.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if((F.col("retention_rate") < 0) | (F.col("retention_rate") > 1)).alias("_range"),
        F.count_if(F.col("cumulative_net_margin").isNull() | F.col("cumulative_margin_ltv").isNull()).alias("_null"),
        F.count_if(F.col("cohort_starting_customers") <= 0).alias("_size"),
    )
    s = survival.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(
            (F.col("observed_duration_t") < 0) | ~F.col("event_churned_e").isin(0, 1)
        ).alias("_bounds"),
    )
    return _rows(
        p,
        [
            ("retention_in_range", "_rows", "_range"),
            ("cumulative_not_null", "_rows", "_null"),
            ("cohort_size_positive", "_rows", "_size"),
        ],
    ).unionByName(_rows(s, [("survival_bounds", "_rows", "_bounds")]))


def check_projection(curves: DataFrame, dcf: DataFrame, by: str = "acquisition_channel_id") -> DataFrame:
    """Survival in [0, 1], survival never rising, cumulative DCF never above nominal."""
    cols = ["survival_probability_s_t", "ci_lower_bound", "ci_upper_bound"]
    outside = None
    for c in cols:
        bad = (F.col(c) < 0) | (F.col(c) > 1)
        outside = bad if outside is None else outside | bad
    w = Window.partitionBy(by).orderBy("tenure_month_t")
    step = curves.withColumn("_prev", F.lag("survival_probability_s_t").over(w)).withColumn(
        "_prev_t", F.lag("tenure_month_t").over(w)
    )
    later = (F.col("tenure_month_t") >= 1)
    rising = later & (F.col("_prev_t") == F.col("tenure_month_t") - 1) & (
        F.col("survival_probability_s_t") > F.col("_prev")
    )
    c = step.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(outside).alias("_range"),
        F.count_if(later).alias("_later"),
        F.count_if(rising).alias("_rising"),
    )
    d = dcf.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("cumulative_dcf_ltv") > F.col("cumulative_undiscounted_ltv")).alias("_above"),
    )
    return _rows(
        c, [("survival_in_range", "_rows", "_range"), ("survival_non_increasing", "_later", "_rising")]
    ).unionByName(_rows(d, [("dcf_within_nominal", "_rows", "_above")]))


def check_spend_coverage(cac: DataFrame, spend: DataFrame) -> DataFrame:
    """Paid cohorts without a spend row, and spend rows that match no cohort.

    Only channels with some spend above 0 can miss spend; zero spend rows are
    not reported as unmatched. Repeated spend rows give repeated issues.
    """
    keys = spend.select(
        F.col("spend_month").alias("_m"), F.col("acquisition_channel_id").alias("_c")
    ).distinct()
    spending = spend.where(F.col("marketing_spend") > 0).select("acquisition_channel_id").distinct()
    cohort_gap = (
        cac.join(spending, "acquisition_channel_id", "left_semi")
        .join(keys, (F.col("cohort_month") == F.col("_m")) & (F.col("acquisition_channel_id") == F.col("_c")), "left_anti")
        .select(
            F.lit("cohort_without_spend").alias("issue"),
            F.col("cohort_month").alias("month"),
            "acquisition_channel_id",
            F.lit(None).cast("decimal(12,2)").alias("amount"),
            F.col("acquired_customers_count").cast("bigint").alias("customers"),
        )
    )
    cells = cac.select(F.col("cohort_month").alias("_m"), F.col("acquisition_channel_id").alias("_c"))
    spend_gap = (
        spend.where(~F.coalesce(F.col("marketing_spend") == 0, F.lit(False)))
        .join(cells, (F.col("spend_month") == F.col("_m")) & (F.col("acquisition_channel_id") == F.col("_c")), "left_anti")
        .select(
            F.lit("spend_without_cohort").alias("issue"),
            F.col("spend_month").alias("month"),
            "acquisition_channel_id",
            F.col("marketing_spend").cast("decimal(12,2)").alias("amount"),
            F.lit(None).cast("bigint").alias("customers"),
        )
    )
    return cohort_gap.unionByName(spend_gap)


def input_quality_report(
    raw_customers: DataFrame, raw_orders: DataFrame, raw_spend: DataFrame
) -> DataFrame:
    """Every input check in one report with the table each one reads."""

    def tag(df: DataFrame, table: str) -> DataFrame:
        return df.select("check", F.lit(table).alias("table_name"), "rows_checked", "violations")

    nulls_c = _rows(
        raw_customers.agg(F.count(F.lit(1)).alias("_r"), F.count_if(F.col("customer_id").isNull()).alias("_b")),
        [("customer_id_not_null", "_r", "_b")],
    )
    nulls_o = _rows(
        raw_orders.agg(F.count(F.lit(1)).alias("_r"), F.count_if(F.col("order_id").isNull()).alias("_b")),
        [("order_id_not_null", "_r", "_b")],
    )
    per_key = raw_spend.groupBy("spend_month", normalize_channel("acquisition_channel_id").alias("_c")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    month = F.col("spend_month")
    spend = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_r"),
        F.coalesce(F.sum(F.when(month.isNull(), F.col("_n"))), F.lit(0)).alias("_b"),
        F.count_if(month.isNotNull() & (F.col("_n") > 1)).alias("_d"),
    )
    spend_checks = _rows(spend, [("spend_month_not_null", "_r", "_b"), ("spend_key_unique", "_r", "_d")])
    return (
        check_unique_keys(raw_customers, raw_orders)
        .unionByName(tag(check_foreign_key(raw_orders, raw_customers), "raw_orders"))
        .unionByName(tag(check_order_bounds(raw_orders), "raw_orders"))
        .unionByName(tag(check_order_after_signup(raw_orders, raw_customers), "raw_orders"))
        .unionByName(tag(nulls_c, "raw_customers"))
        .unionByName(tag(nulls_o, "raw_orders"))
        .unionByName(tag(spend_checks, "raw_channel_spend"))
    )


REJECT_REASONS = (
    "null_order_id",
    "superseded",
    "bad_gross",
    "unknown_customer",
    "amount_out_of_bounds",
    "before_signup",
)


def classify_raw_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Distinct raw order rows with ``reject_reason`` (NULL for accepted rows).

    The reason is the first rule that holds, in the order of ``REJECT_REASONS``.
    """
    rows = raw_orders.distinct()
    latest = rows.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("ingested_at").alias("_latest")
    )
    known = (
        raw_customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("signup_timestamp").alias("_signup"))
        .withColumn("_known", F.lit(True))
    )
    tagged = join_in_parts(rows.join(latest, "order_id", "left"), known, "customer_id", PLACED)
    g, disc, ref, cogs = (F.col(c) for c in ("gross_order_value", "discount_amount", "refund_amount", "cogs_amount"))
    out_of_bounds = (
        disc.isNull() | ref.isNull() | cogs.isNull() | (disc < 0) | (disc > g) | (ref > g) | (cogs < 0)
    )
    reason = (
        F.when(F.col("order_id").isNull(), "null_order_id")
        .when(F.col("ingested_at") < F.col("_latest"), "superseded")
        .when(g.isNull() | (g <= 0), "bad_gross")
        .when(F.col("_known").isNull(), "unknown_customer")
        .when(out_of_bounds, "amount_out_of_bounds")
        .when(F.col("order_timestamp") < F.col("_signup"), "before_signup")
    )
    return tagged.select(*raw_orders.columns, reason.alias("reject_reason"))


def quarantine_invalid_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Distinct raw order rows that are rejected, with the first rule each breaks."""
    return classify_raw_orders(raw_orders, raw_customers).where(F.col("reject_reason").isNotNull())


def assert_clean(report: DataFrame) -> None:
    """Raise ``QualityError`` listing every check with violations above 0."""
    bad = [r.asDict() for r in report.where(F.col("violations") > 0).collect()]
    if bad:
        raise QualityError(f"quality checks failed: {bad}")
