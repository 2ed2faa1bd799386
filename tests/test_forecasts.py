"""Customer values, the forecast's backtest and the published survival marts."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import cox
from cohortlens.operators import forecast as fc
from cohortlens.operators import projection as pj
from cohortlens.plans import catalog, jobs
from cohortlens.plans.models import Models
from cohortlens.sources.releases import NothingPublished, publish, read_published


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _survivors(fit, t: float) -> float:
    return math.exp(-((fit["rate"] * t) ** fit["shape"]))


def _repeat_margins(fact) -> dict:
    """Mean margin of repeat orders per channel, one order at a time."""
    found = defaultdict(list)
    for r in fact.where("customer_order_sequence > 1 and gross_contribution_margin is not null").collect():
        found[r.acquisition_channel_id].append(float(r.gross_contribution_margin))
    return {c: math.fsum(m) / len(m) for c, m in found.items()}


def test_customer_value_equals_a_loop_over_months(spark, tiny):
    fit = {r.acquisition_channel_id: r for r in catalog.fit_weibull(spark, tiny).collect()}
    margins = _repeat_margins(catalog.order_fact(spark, tiny))
    got = {r.customer_id: r for r in catalog.customer_future_value(spark, tiny).collect()}
    customers = [r for r in catalog.survival_input(spark, tiny).collect() if r.acquisition_channel_id in fit]
    assert len(got) == len(customers) > 100
    for c in customers:
        curve, d, future = fit[c.acquisition_channel_id], float(c.observed_duration_t), 0.0
        if not c.event_churned_e:
            for t in range(1, 25):
                future += _survivors(curve, d + t) / _survivors(curve, d) / 1.12 ** (t / 12)
            future *= margins.get(c.acquisition_channel_id, 0.0)
        r = got[c.customer_id]
        assert r.future_margin == pytest.approx(future, rel=1e-9)
        assert r.total_value == pytest.approx(future + float(c.lifetime_margin_total or 0), rel=1e-9)
        assert r[:5] == (c.customer_id, c.acquisition_channel_id, c.event_churned_e, c.observed_duration_t, c.lifetime_margin_total)
    assert any(r.future_margin > 0 for r in got.values())


def test_backtest_compares_with_what_cohorts_earned(spark, small):
    got = catalog.backtest_ltv_forecast(spark, small).collect()
    earned, buyers = defaultdict(float), defaultdict(set)
    for r in catalog.order_fact(spark, small).where("cohort_month between '2025-01-01' and '2025-06-01'").collect():
        buyers[r.acquisition_channel_id].add(r.customer_id)
        for t in range(r.cohort_month_index, 7):
            earned[r.acquisition_channel_id, t] += float(r.gross_contribution_margin or 0)
    assert len({r.acquisition_channel_id for r in got}) * 7 == len(got) > 0
    for r in got:
        n = len(buyers[r.acquisition_channel_id])
        assert r.test_customers == n
        assert r.actual_ltv == pytest.approx(earned[r.acquisition_channel_id, r.forecast_month_t] / n)
        assert r.forecast_error == pytest.approx(r.predicted_ltv - r.actual_ltv)


def test_predicted_value_by_hand(spark):
    fit = spark.createDataFrame([("a", 0.5, 1.0)], "acquisition_channel_id string, rate double, shape double")
    margins = spark.createDataFrame([("a", 10.0, 4.0)], "acquisition_channel_id string, m0 double, aov_margin double")
    months = spark.createDataFrame(
        [("a", "2025-02-01", 0, 6.0), ("a", "2025-02-01", 0, None), ("a", "2025-02-01", 2, 3.0), ("a", "2025-07-01", 0, 99.0)],
        "acquisition_channel_id string, cohort_month string, cohort_month_index int, gross_contribution_margin double",
    ).withColumns({"cohort_month": F.to_date("cohort_month"), "gross_contribution_margin": F.col("gross_contribution_margin").cast("decimal(24,2)")})
    rows = fc.compare_forecast(fit, margins, months, "2025-01-01", "2025-06-01", horizon=2).orderBy("forecast_month_t").collect()
    repeat = [0.0, math.exp(-0.5), math.exp(-0.5) + math.exp(-1.0)]
    assert [r.predicted_ltv for r in rows] == pytest.approx([10.0 + 4.0 * s for s in repeat])
    assert [(r.test_customers, r.actual_ltv) for r in rows] == [(2, 3.0), (2, 3.0), (2, 4.5)]


def test_later_landings_do_not_change_what_was_known(spark, tiny):
    m = Models(spark, tiny)
    at = "2024-12-31 23:59:59"
    late = F.col("ingested_at") > F.lit(at).cast("timestamp_ntz")
    changed = m.raw_orders.withColumns(
        {"gross_order_value": F.when(late, 1e6).otherwise(F.col("gross_order_value")), "customer_id": F.when(late, F.lit("CUST_GUEST")).otherwise(F.col("customer_id"))}
    )
    known = fc.lives_known_at(m.stg_customers, m.raw_orders, at)
    assert _rows(fc.lives_known_at(m.stg_customers, changed, at)) == _rows(known)
    assert 0 < known.count() < m.lives.count()


def test_survival_marts_are_the_measured_models(spark, tiny, scratch):
    returned = jobs.build_survival_marts(spark, tiny, scratch)
    assert _rows(read_published(spark, scratch, jobs.CURVES_MART)) == _rows(catalog.km_survival_curves(spark, tiny))
    hazards = {r.covariate: r.coef for r in read_published(spark, scratch, jobs.COX_MART).collect()}
    assert hazards == pytest.approx({r.covariate: r.coef for r in catalog.cox_ph(spark, tiny).collect()})
    summary = {r.acquisition_channel_id: r for r in catalog.data_driven_ltv(spark, tiny).collect()}
    last = returned.where("forecast_month_t = 24").collect()
    assert len(last) == len(summary) and returned.count() == 25 * len(summary)
    for r in last:
        s = summary[r.acquisition_channel_id]
        assert (r.cumulative_undiscounted_ltv, r.cumulative_dcf_ltv, r.allocated_cac) == (s.nominal_ltv_24, s.dcf_ltv_24, s.cac)


def test_failed_fit_publishes_nothing(spark, tiny, scratch, monkeypatch):
    def no_fit(*_):
        raise cox.CoxFitError("no maximum")

    monkeypatch.setattr(cox, "cox_ph", no_fit)
    with pytest.raises(cox.CoxFitError):
        jobs.build_survival_marts(spark, tiny, scratch)
    assert os.listdir(scratch) == []


def test_a_stop_while_publishing_leaves_the_earlier_release(spark, scratch):
    table = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    publish({"a": table(1), "b": table(1, 2)}, scratch)
    stops = F.udf(lambda i: 1 // (i - i), "long")
    broken = table(5).select(stops("id").alias("id"))
    for tables in ({"a": broken, "b": table(9)}, {"a": table(9), "b": broken}):
        with pytest.raises(Exception, match="ZeroDivisionError"):
            publish(tables, scratch)
        assert (_rows(read_published(spark, scratch, "a")), _rows(read_published(spark, scratch, "b"))) == ([(1,)], [(1,), (2,)])
    publish({"a": table(3), "b": table()}, scratch)
    assert (_rows(read_published(spark, scratch, "a")), _rows(read_published(spark, scratch, "b"))) == ([(3,)], [])


def test_nothing_published_yet(spark, scratch):
    spark.createDataFrame([], "number bigint, folder string").write.parquet(f"{scratch}/releases")
    with pytest.raises(NothingPublished):
        read_published(spark, scratch, "a")


def test_channel_without_repeat_orders_has_no_repeat_margin(spark):
    lives = spark.createDataFrame(
        [("a", 5.0, 5.0, 1), ("a", None, None, 0), ("b", 2.0, 12.0, 3)],
        "acquisition_channel_id string, first_order_margin double, lifetime_margin_total double, orders_with_margin long",
    )
    lives = lives.withColumns({c: F.col(c).cast("decimal(24,2)") for c in ("first_order_margin", "lifetime_margin_total")})
    assert _rows(pj.segment_margins(lives)) == [("a", 5.0, 0.0), ("b", 2.0, 5.0)]
