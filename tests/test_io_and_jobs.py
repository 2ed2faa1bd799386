"""Readers, exports, partitioned writes and the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import cohorts as co
from cohortlens.operators import quality as qa
from cohortlens.plans import catalog, jobs
from cohortlens.plans.models import Models
from cohortlens.sources.readers import SchemaMismatch, read_raw, read_raw_orders
from cohortlens.sources.schemas import RAW_ORDERS


def _same(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_raw_orders_keep_every_row(spark, odd):
    df = read_raw_orders(spark, os.path.join(odd, "raw_orders.parquet"))
    assert df.schema == RAW_ORDERS
    assert df.count() == spark.read.parquet(os.path.join(odd, "raw_orders.parquet")).count()


def test_reader_rejects_missing_column_and_wrong_type(spark, scratch):
    path = os.path.join(scratch, "bad")
    spark.createDataFrame([("x", 1)], "order_id string, gross_order_value int").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_raw(spark, path, RAW_ORDERS)
    path2 = os.path.join(scratch, "bad2")
    spark.range(1).select(*[F.lit("x").alias(f.name) for f in RAW_ORDERS.fields]).write.parquet(path2)
    with pytest.raises(SchemaMismatch):
        read_raw(spark, path2, RAW_ORDERS)


def test_build_marts_writes_nothing_when_a_check_fails(spark, scratch, tiny, monkeypatch):
    def failing(payback, survival):
        return spark.createDataFrame([("retention_in_range", 1, 1)], "check string, rows_checked long, violations long")

    monkeypatch.setattr(qa, "check_marts", failing)
    out = os.path.join(scratch, "blocked")
    with pytest.raises(qa.QualityError):
        jobs.build_cohort_marts(spark, tiny, out)
    assert not os.path.exists(out)


def test_checks_and_exports_read_marts_that_were_built_once(spark, scratch, tiny, monkeypatch):
    check, write, read_from = qa.check_marts, jobs.write_csv_export, {}

    def noting_check(payback, survival):
        read_from["checked"] = [sorted(payback.inputFiles()), sorted(survival.inputFiles())]
        return check(payback, survival)

    def noting_write(df, path):
        read_from[os.path.basename(path)] = sorted(df.inputFiles())
        write(df, path)

    monkeypatch.setattr(qa, "check_marts", noting_check)
    monkeypatch.setattr(jobs, "write_csv_export", noting_write)
    jobs.build_cohort_marts(spark, tiny, os.path.join(scratch, "once"))
    assert read_from["checked"] == [read_from[jobs.PAYBACK_MART], read_from[jobs.SURVIVAL_MART]]
    assert not any("raw_" in f for files in read_from["checked"] for f in files)


def test_partitioned_fact_rerun_replaces_months(spark, scratch, tiny):
    fact = catalog.order_fact(spark, tiny)
    path = os.path.join(scratch, "fact")
    jobs.write_order_fact_partitioned(fact, path)
    counts = jobs.write_order_fact_partitioned(fact, path)
    assert counts.agg(F.sum("rows_written")).first()[0] == fact.count()
    back = spark.read.schema(fact.schema).parquet(path)
    assert _same(back.select(*fact.columns), fact)
    months = {d.name for d in os.scandir(path) if d.is_dir()}
    assert all(m.startswith("order_month=") for m in months)


def test_incremental_merge_equals_full_rebuild_and_is_idempotent(spark, scratch, odd):
    merged = jobs.incremental_fact_upsert(spark, odd, work=os.path.join(scratch, "upsert"))
    full = catalog.order_fact(spark, odd)
    assert _same(merged, full)
    m = Models(spark, odd)
    from cohortlens.operators import staging as st

    latest = st.latest_landing(m.raw_orders)
    _, again = jobs.upsert_fact(full, latest, m.raw_orders, m.stg_customers)
    assert _same(again, full)


def test_views_are_registered(spark, tiny):
    counts = {r[0]: r[1] for r in jobs.register_model_views(spark, tiny).collect()}
    assert counts["mart_cohort_retention_payback"] == spark.table("mart_cohort_retention_payback").count()
    assert set(counts) == set(jobs.MODEL_VIEWS)


def test_quarantine_puts_every_distinct_row_in_exactly_one_table(spark, scratch, odd):
    out = os.path.join(scratch, "quarantine")
    rejected = jobs.quarantine_orders(spark, odd, out)
    accepted = spark.read.parquet(os.path.join(out, jobs.ACCEPTED_ORDERS))
    raw = read_raw_orders(spark, os.path.join(odd, "raw_orders.parquet")).distinct()
    both = accepted.unionByName(rejected.drop("reject_reason"))
    assert both.count() == raw.count()
    assert _same(both, raw)
    assert rejected.where(F.col("reject_reason").isNull()).count() == 0
    reasons = {r[0] for r in rejected.select("reject_reason").distinct().collect()}
    assert reasons <= set(qa.REJECT_REASONS)
    assert "superseded" in reasons and "bad_gross" in reasons


def test_csv_reader_rejects_swapped_columns(spark, scratch):
    path = os.path.join(scratch, "swapped.csv")
    spark.createDataFrame([("1", "2")], "b string, a string").write.option("header", True).csv(path)
    with pytest.raises(Exception, match="(?i)header"):
        read_raw(spark, path, spark.createDataFrame([], "a string, b string").schema).collect()


def test_empty_spend_has_no_rows_checked(spark, tiny):
    models = Models(spark, tiny)
    report = qa.input_quality_report(models.raw_customers, models.raw_orders, models.raw_channel_spend.limit(0))
    assert {r.rows_checked for r in report.where("table_name = 'raw_channel_spend'").collect()} == {0}


def test_incremental_merge_numbers_orders_from_the_stored_landings(spark, scratch, odd, monkeypatch):
    number, read_from = co.customer_order_fact, []

    def noting(customers, orders, *args, **options):
        read_from.append({os.path.basename(os.path.dirname(f)) for f in orders.inputFiles()})
        return number(customers, orders, *args, **options)

    monkeypatch.setattr(co, "customer_order_fact", noting)
    jobs.incremental_fact_upsert(spark, odd, work=os.path.join(scratch, "stored"))
    assert "landings-0" in read_from[0] and len(read_from[0]) == 1
    assert "landings-1" in read_from[1]
