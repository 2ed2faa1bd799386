"""Batch jobs: build, check and publish the marts; exports; incremental merge.

Jobs read the raw tables with declared schemas, build the models lazily, and
materialize the staged orders once (a reliable checkpoint when the session has a
shared checkpoint folder) because several outputs read them. Outputs replace
earlier ones of the same name, so a rerun on the same input leaves the same
files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import activity as ac
from ..operators import cohorts as co
from ..operators import cox
from ..operators import forecast as fc
from ..operators import lifetime as lt
from ..operators import payback as pb
from ..operators import projection as pj
from ..operators import quality as qa
from ..operators import staging as st
from ..operators import survival as sv
from ..operators import weibull as wb
from ..sources.readers import read_table
from ..sources.releases import publish, read_published
from ..sources.writers import read_csv_export, write_bucketed, write_csv_export, write_partitioned
from .workspace import durable, scratch_path, shared

PAYBACK_MART = "mart_cohort_retention_payback"
SURVIVAL_MART = "mart_customer_survival_input"
FACT_EXPORT = "fact_order_transactions"
CURVES_MART = "mart_survival_curves"
DCF_MART = "mart_dcf_ltv_projections"
COX_MART = "mart_cox_hazard_summary"
PAYBACK_FORECAST = "mart_cohort_payback_forecast"
CUSTOMER_SUMMARIES = "daily_customer_summaries"


def _order_fact(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    orders = st.stage_orders(raw_orders, st.FACT_INPUTS)
    return co.customer_order_fact(st.stage_customers(raw_customers), orders, busy=co.busy_accounts(raw_orders))


def _fact_marts(fact: DataFrame, raw_spend: DataFrame) -> dict[str, DataFrame]:
    """The payback and survival marts of a written order fact."""
    return {
        PAYBACK_MART: pb.cohort_payback(pb.fact_activity(fact), st.stage_channel_spend(raw_spend)),
        SURVIVAL_MART: lt.survival_input(lt.fact_lives(fact)),
    }


def read_raw_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, folder, "raw_customers"),
        read_table(spark, folder, "raw_orders"),
        read_table(spark, folder, "raw_channel_spend"),
    )


def build_cohort_marts(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Raw inputs to checked, written marts; returns the payback mart as written.

    ``check_marts`` runs first and any violation stops the job before a
    single file is written under ``output``. The three marts are written there
    as headered CSV and replace earlier ones.
    """
    raw_customers, raw_orders, raw_spend = read_raw_inputs(spark, folder)
    # The checks and the exports read the same rows, built once.
    fact = shared(_order_fact(raw_customers, raw_orders), "order-fact")
    marts = {name: shared(df, name) for name, df in _fact_marts(fact, raw_spend).items()}
    qa.assert_clean(qa.check_marts(marts[PAYBACK_MART], marts[SURVIVAL_MART]))
    schemas: dict[str, StructType] = {}
    for name, df in (marts | {FACT_EXPORT: fact}).items():
        write_csv_export(df, os.path.join(output, name))
        schemas[name] = df.schema
    return read_csv_export(spark, os.path.join(output, PAYBACK_MART), schemas[PAYBACK_MART])


def build_survival_projection(spark: SparkSession, params: DataFrame, output: str) -> DataFrame:
    """Planning constants to the written curves mart and DCF mart; returns the DCF mart as written."""
    curves = pj.weibull_curves(params)
    dcf = pj.planning_dcf_ltv(params)
    write_csv_export(curves, os.path.join(output, CURVES_MART))
    write_csv_export(dcf, os.path.join(output, DCF_MART))
    return read_csv_export(spark, os.path.join(output, DCF_MART), dcf.schema)


def build_survival_marts(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Raw inputs to survival curves, Cox summary and DCF projection, all measured; returns the projection as published.

    The orders are read once. Fits and checks come first: if one fails, nothing
    is written. The three marts are then published together under ``output``
    (see ``sources.releases``).
    """
    raw_customers, raw_orders, raw_spend = read_raw_inputs(spark, folder)
    channels = read_table(spark, folder, "acquisition_channels")
    lives = durable(lt.customer_lives(st.stage_customers(raw_customers), st.stage_orders(raw_orders)))
    survival = lt.survival_input(lives)
    fit = wb.fit_weibull(sv.restrict_to_dimension(survival, channels))
    marts = {
        CURVES_MART: sv.km_survival_curves(survival),
        COX_MART: cox.cox_ph(survival, channels),
        DCF_MART: pj.fitted_dcf_ltv(fit, pj.segment_economics(lives, st.stage_channel_spend(raw_spend))),
    }
    for curves in (marts[CURVES_MART], pj.fitted_curves(fit)):
        qa.assert_clean(qa.check_projection(curves, marts[DCF_MART]))
    publish(marts, output)
    return read_published(spark, output, DCF_MART)


def build_payback_forecast(ltv: DataFrame, spend: DataFrame, output: str) -> DataFrame:
    """Publish the payback mart completed to month 24 under ``output``, in place of an earlier one, and return it."""
    publish({PAYBACK_FORECAST: fc.forecast_cohort_payback(ltv, spend)}, output)
    return read_published(ltv.sparkSession, output, PAYBACK_FORECAST)


def build_customer_summaries(customers: DataFrame, orders: DataFrame, output: str) -> DataFrame:
    """Publish one summary of the customers per channel and order date under ``output``, and return them."""
    publish({CUSTOMER_SUMMARIES: ac.daily_customer_summaries(customers, orders)}, output)
    return read_published(orders.sparkSession, output, CUSTOMER_SUMMARIES)


def export_marts(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write the three exports and report the rows each one holds when read back.

    The order fact is written first and the other two are built from its export,
    so the orders are staged and numbered once.
    """
    raw_customers, raw_orders, raw_spend = read_raw_inputs(spark, folder)

    def exported(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(output, name)
        write_csv_export(df, path)
        return read_csv_export(spark, path, df.schema)

    fact = exported(FACT_EXPORT, _order_fact(raw_customers, raw_orders))
    marts = {name: exported(name, df) for name, df in _fact_marts(fact, raw_spend).items()}
    counts = [(name, df.count()) for name, df in (marts | {FACT_EXPORT: fact}).items()]
    return spark.createDataFrame(counts, "mart_name string, rows_written bigint")


MODEL_VIEWS = (
    "stg_customers",
    "stg_orders",
    "stg_channel_spend",
    "int_customer_cohort_assignments",
    "int_order_transactions_sequenced",
    "int_monthly_channel_cac",
    "mart_cohort_retention_payback",
    "mart_customer_survival_input",
)


def register_views(raw_customers: DataFrame, raw_orders: DataFrame, raw_spend: DataFrame) -> dict[str, DataFrame]:
    """Register the eight models of the given raw inputs as temporary views, by name."""
    customers = st.stage_customers(raw_customers)
    orders = st.stage_orders(raw_orders)
    spend = st.stage_channel_spend(raw_spend)
    cohorts = co.assign_cohorts(customers, orders)
    models = dict(
        zip(
            MODEL_VIEWS,
            (
                customers,
                orders,
                spend,
                cohorts,
                co.customer_order_fact(customers, orders),
                co.channel_cac(cohorts, spend),
                pb.cohort_payback(pb.cohort_activity(co.customer_months(customers, orders)), spend),
                lt.survival_input(lt.customer_lives(customers, orders)),
            ),
        )
    )
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return models


def register_model_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the eight models as temporary views; one row per view with its row count."""
    register_views(*read_raw_inputs(spark, folder))
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        for name in MODEL_VIEWS
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def write_order_fact_partitioned(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact with one folder per order month; rerun months are replaced.

    Returns rows written per month, read back from the table.
    """
    write_partitioned(fact, path, "order_month")
    spark = fact.sparkSession
    written = spark.read.schema(fact.schema).parquet(path)
    return written.groupBy("order_month").agg(F.count(F.lit(1)).alias("rows_written"))


INCREMENT_CUT = "2025-10-01 00:00:00"


def merge_landings(current_latest: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Latest landing per order id over the current state, which has one row per id, and newly landed rows.

    A state that is bucketed by order id is read where it lies; only new rows are shuffled.
    """
    columns = [c for c in current_latest.columns if c != "order_id"]
    old = current_latest.select("order_id", F.struct(*columns).alias("_old"))
    new = st.latest_landing(new_rows).select("order_id", F.struct(*columns).alias("_new"))
    landed = F.col("_new.ingested_at") >= F.col("_old.ingested_at")
    newest = F.when(F.col("_old").isNull() | landed, F.col("_new")).otherwise(F.col("_old"))
    return old.join(new, "order_id", "full").select("order_id", newest.alias("_row")).select("order_id", "_row.*")


def upsert_fact(
    fact: DataFrame,
    latest: DataFrame,
    new_rows: DataFrame,
    customers: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Merge ``new_rows`` into a fact built from the landings in ``latest``.

    Returns the merged landing state and the new fact (see ``merge_fact``).
    Merging the same rows again finds the same latest landings and changes nothing.
    """
    merged = merge_landings(latest, new_rows)
    return merged, merge_fact(fact, latest, new_rows, merged, customers)


def merge_fact(
    fact: DataFrame, latest: DataFrame, new_rows: DataFrame, merged: DataFrame, customers: DataFrame
) -> DataFrame:
    """The fact of the ``merged`` landings, from that of the ``latest`` ones before ``new_rows``.

    Customers that own no changed order (in its old or new version) keep their
    fact rows, and all others are numbered anew. A busy account whose changed
    orders all come after its first one keeps its cohort and the rows before
    the earliest change: only later orders are renumbered, offset by the kept
    count and gapped from the last kept order.
    """
    busy = co.busy_accounts(fact)
    is_busy = F.col("customer_id").isin(busy)
    changed_ids = new_rows.where(F.col("order_id").isNotNull()).select("order_id", "customer_id", "order_timestamp")
    old = latest.join(changed_ids.select("order_id").distinct(), "order_id", "left_semi")
    touched = (
        changed_ids.unionByName(old.select(*changed_ids.columns))
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_timestamp").alias("_from"))
    )
    firsts = fact.where(is_busy & (F.col("customer_order_sequence") == 1)).select(
        "customer_id", F.col("order_timestamp").alias("_first")
    )
    # One row per busy account at most.
    suffix = F.broadcast(touched.where(is_busy).join(firsts, "customer_id").where(F.col("_from") > F.col("_first")).drop("_first"))

    orders = st.type_orders(merged)
    whole = touched.join(suffix, "customer_id", "left_anti")
    owners = customers.join(whole, "customer_id", "left_semi")
    rebuilt = co.customer_order_fact(owners, orders.join(whole, "customer_id", "left_semi"), busy=busy)

    prefix = fact.where(is_busy).join(suffix, "customer_id").where(F.col("order_timestamp") < F.col("_from"))
    prefix_stats = prefix.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_offset"),
        F.max("order_timestamp").alias("_last"),
        F.max("cohort_month").alias("cohort_month"),
        F.max("acquisition_channel_id").alias("acquisition_channel_id"),
        F.max("is_paid_acquisition").alias("is_paid_acquisition"),
    )
    later = orders.where(is_busy).join(suffix, "customer_id").where(F.col("order_timestamp") >= F.col("_from")).drop("_from")
    renumbered = co.order_fact(later, prefix_stats, busy=busy).join(
        F.broadcast(prefix_stats.select("customer_id", "_offset", "_last")), "customer_id"
    )
    first_later = F.col("customer_order_sequence") == 1
    renumbered = renumbered.withColumn(
        "days_since_prior_order",
        F.when(first_later, co.whole_days_between("_last", "order_timestamp")).otherwise(
            F.col("days_since_prior_order")
        ).cast("bigint"),
    ).withColumn(
        "customer_order_sequence", (F.col("customer_order_sequence") + F.col("_offset")).cast("bigint")
    )

    kept = fact.join(touched, "customer_id", "left_anti")
    parts = [part.select(*co.FACT_COLUMNS) for part in (kept, prefix, renumbered, rebuilt)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def incremental_fact_upsert(
    spark: SparkSession, folder: str, cut: str = INCREMENT_CUT, work: str | None = None
) -> DataFrame:
    """Fact from landings before ``cut``, then rows landed at or after it merged in.

    Each state is written as its own table under ``work`` (by default a new
    folder under the shared checkpoint folder) so a merge never overwrites
    the table it reads. The result equals the fact rebuilt from all rows.
    """
    work = work or scratch_path(spark, "fact-upsert")
    raw_customers = read_table(spark, folder, "raw_customers")
    raw_orders = read_table(spark, folder, "raw_orders")
    customers = st.stage_customers(raw_customers)
    boundary = F.lit(cut).cast("timestamp_ntz")
    before = raw_orders.where(F.col("ingested_at") < boundary)
    after = raw_orders.where(F.col("ingested_at") >= boundary)

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(work, name)
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    latest = write_bucketed(st.latest_landing(before), os.path.join(work, "landings-0"), "order_id")
    fact = stored(co.customer_order_fact(customers, st.type_orders(latest), busy=co.busy_accounts(latest)), "fact-0")
    merged = stored(merge_landings(latest, after), "landings-1")
    return stored(merge_fact(fact, latest, after, merged, customers), "fact-1")


ACCEPTED_ORDERS = "clean_orders"
QUARANTINED_ORDERS = "quarantined_orders"


def quarantine_orders(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Split distinct raw order rows into a clean table and a quarantine table.

    Each distinct raw row is classified once and lands in exactly one of the
    two Parquet tables under ``output``; the quarantine table keeps the first
    rule each row breaks. Returns the quarantined rows as written.
    """
    raw_customers, raw_orders, _ = read_raw_inputs(spark, folder)
    classified = durable(qa.classify_raw_orders(raw_orders, raw_customers))
    accepted = classified.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = classified.where(F.col("reject_reason").isNotNull())
    accepted.write.mode("overwrite").parquet(os.path.join(output, ACCEPTED_ORDERS))
    rejected.write.mode("overwrite").parquet(os.path.join(output, QUARANTINED_ORDERS))
    return spark.read.schema(rejected.schema).parquet(os.path.join(output, QUARANTINED_ORDERS))
