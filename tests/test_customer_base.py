"""Active customers, discounts, budgets, payback forecasts and intervals, each against a plain loop over the orders."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

import numpy as np
import pytest

from cohortlens.operators import activity as ac
from cohortlens.operators import intervals as iv
from cohortlens.operators import projection as pj
from cohortlens.operators import weibull as wb
from cohortlens.plans import catalog, jobs
from cohortlens.plans.models import Models

LAST = dt.date(2025, 12, 1)


def _later(month: dt.date, n: int) -> dt.date:
    months = month.year * 12 + month.month - 1 + n
    return dt.date(months // 12, months % 12 + 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def shop(request, spark):
    folder = request.getfixturevalue("tiny" if request.param == "sf0.001" else "odd")
    return folder, catalog.order_fact(spark, folder).collect()


def test_customer_base_movement(spark, shop):
    folder, fact = shop
    times, first = defaultdict(lambda: defaultdict(list)), {}
    for r in fact:
        times[r.acquisition_channel_id][r.customer_id].append(r.order_timestamp)
        first[r.customer_id] = r.cohort_month

    def active(channel, month):
        end = dt.datetime.combine(_later(month, 1), dt.time())
        return {c for c, ts in times[channel].items() if any(end - dt.timedelta(90) <= t < end for t in ts)}

    want = set()
    for channel, customers in times.items():
        month = min(first[c] for c in customers)
        while month <= LAST:
            opening, closing = active(channel, _later(month, -1)), active(channel, month)
            new = {c for c in customers if first[c] == month}
            want.add((month, channel, len(opening), len(new), len(closing - opening - new), len(opening - closing), len(closing)))
            month = _later(month, 1)
    got = [tuple(r) for r in catalog.customer_base_movement(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_daily_active_customers(spark, shop, scratch):
    folder, fact = shop
    days = defaultdict(lambda: defaultdict(set))
    for r in fact:
        days[r.acquisition_channel_id][r.order_timestamp.date()].add(r.customer_id)
    last = max(max(d) for d in days.values())
    got = {(r.acquisition_channel_id, r.activity_date): r.active_customers for r in catalog.daily_active_customers(spark, folder).collect()}
    assert len(got) == sum((last - min(d)).days + 1 for d in days.values())
    for (channel, day), n in got.items():
        exact = len(set().union(*(days[channel].get(day - dt.timedelta(i), set()) for i in range(90))))
        assert abs(n - exact) <= max(2, 0.05 * exact), (channel, day)

    m = Models(spark, folder)
    summaries = jobs.build_customer_summaries(m.stg_customers, m.stg_orders, scratch)
    for channels in (None, ["google_ads", None], ["email"], []):
        chosen = days if channels is None else channels
        exact = len({c for ch in chosen for day, who in days.get(ch, {}).items() if dt.date(2024, 3, 5) <= day <= dt.date(2025, 2, 1) for c in who})
        assert abs(ac.distinct_customers(summaries, "2024-03-05", "2025-02-01", channels) - exact) <= max(2, 0.05 * exact)


def test_first_discount_effect(spark, small):
    country = {r.customer_id: r.country_code for r in catalog.assign_cohorts(spark, small).collect()}
    share = {r.customer_id: r.m0_discount_share for r in catalog.first_order_covariates(spark, small).collect()}
    values, place = defaultdict(list), {}
    for r in catalog.order_fact(spark, small).collect():
        place[r.customer_id] = (r.acquisition_channel_id, r.cohort_month, country[r.customer_id])
        if r.cohort_month_index <= 6:
            values[r.customer_id].append(float(r.gross_contribution_margin or 0))
    strata = defaultdict(lambda: ([], []))
    for c, v in values.items():
        if share[c] is not None and place[c][1] <= dt.date(2025, 6, 1):
            strata[place[c]][share[c] <= 0.15].append((math.fsum(v), float(len(v) > 1)))
    channels = defaultdict(list)
    for (channel, *_), (deep, other) in strata.items():
        if min(len(deep), len(other)) >= 2:
            channels[channel].append((deep, other))
    got = {r.acquisition_channel_id: r for r in catalog.first_discount_effect(spark, small).collect()}
    assert set(got) == set(channels) and got
    for channel, pairs in channels.items():
        n = sum(len(deep) for deep, _ in pairs)
        effect = [sum(len(d) / n * (statistics.fmean(x[i] for x in d) - statistics.fmean(x[i] for x in o)) for d, o in pairs) for i in (0, 1)]
        spread = lambda side: statistics.variance(x[0] for x in side) / len(side)
        error = math.sqrt(sum((len(d) / n) ** 2 * (spread(d) + spread(o)) for d, o in pairs))
        r = got[channel]
        assert (r.deep_customers, r.other_customers) == (n, sum(len(o) for _, o in pairs))
        assert (r.value_effect, r.value_std_error, r.repeat_effect) == pytest.approx((effect[0], error, effect[1]), abs=1e-9)


def test_payback_forecast(spark, shop):
    folder, fact = shop
    margin, size = defaultdict(float), defaultdict(set)
    for r in fact:
        margin[r.acquisition_channel_id, r.cohort_month, r.cohort_month_index] += float(r.gross_contribution_margin or 0)
        size[r.acquisition_channel_id, r.cohort_month].add(r.customer_id)
    total = {}
    for channel, month in size:
        for i in range(25):
            if _later(month, i) <= LAST:
                total[channel, month, i] = total.get((channel, month, i - 1), 0.0) + margin.get((channel, month, i), 0.0)
    want = {k: (False, v) for k, v in total.items()}
    for channel, month in size:
        for i in range(24):
            before = want.get((channel, month, i))
            if (channel, month, i + 1) in want or before is None:
                continue
            older = [m for c, m in size if c == channel and (c, m, i + 1) in total]
            base = sum(total[channel, m, i] for m in older)
            if base > 1e-6:
                want[channel, month, i + 1] = (True, before[1] * sum(total[channel, m, i + 1] for m in older) / base)
    rows = catalog.forecast_cohort_payback(spark, folder).collect()
    got = {(r.acquisition_channel_id, r.cohort_month, r.cohort_month_index): r for r in rows}
    assert len(rows) == len(got) and set(got) == set(want) and any(r.is_forecast for r in rows)
    mart = {(r.acquisition_channel_id, r.cohort_month, r.cohort_month_index): r for r in catalog.cohort_payback(spark, folder).collect()}
    for key, r in got.items():
        assert (r.is_forecast, r.cumulative_net_margin) == (want[key][0], pytest.approx(want[key][1], abs=1e-6))
        assert r.cumulative_margin_ltv == pytest.approx(want[key][1] / len(size[key[:2]]), abs=0.00501)
        if key in mart and not r.is_forecast:
            assert all(r[c] == mart[key][c] for c in ("channel_cac", "cumulative_margin_ltv", "cumulative_ltv_to_cac_ratio", "payback_status"))


def test_payback_forecast_replaces_the_earlier_one(spark, tiny, scratch):
    m = Models(spark, tiny)
    ltv = catalog.cumulative_ltv(spark, tiny)
    all_rows = jobs.build_payback_forecast(ltv, m.stg_channel_spend, scratch).count()
    one = jobs.build_payback_forecast(ltv.where("acquisition_channel_id = 'email'"), m.stg_channel_spend, scratch)
    assert 0 < one.count() < all_rows and {r[0] for r in one.select("acquisition_channel_id").distinct().collect()} == {"email"}


def _split(spark, budgets):
    channels = spark.createDataFrame([(c, "Organic/Owned" if c == "own" else "Partner") for c, *_ in budgets], "acquisition_channel_id string, channel_type string")
    rows = spark.createDataFrame(budgets, "acquisition_channel_id string, base_spend double, base_margin double")
    return {r.acquisition_channel_id: r for r in pj.reallocate_budget(rows, channels).collect()}


def test_budget_goes_where_it_earns_most(spark, tiny):
    made_up = [("a", 100.0, 900.0), ("b", 400.0, 3000.0), ("c", 300.0, 2400.0), ("d", 50.0, 450.0), ("own", 5.0, 99.0), ("idle", 0.0, 9.0), ("loss", 9.0, -1.0)]
    got = _split(spark, made_up)
    assert set(got) == {"a", "b", "c", "d"}
    for rows in (got, {r.acquisition_channel_id: r for r in catalog.reallocate_budget(spark, tiny).collect()}):
        full = [r for r in rows.values() if r.new_spend == 2 * r.base_spend]
        free = [r for r in rows.values() if r.new_spend < 2 * r.base_spend]
        assert len(full) + len(free) == len(rows) > 0 and free
        assert sum(r.new_spend for r in rows.values()) == pytest.approx(sum(r.base_spend for r in rows.values()))
        assert [r.marginal_return for r in free] == pytest.approx([free[0].marginal_return] * len(free))
        assert all(r.marginal_return >= free[0].marginal_return * (1 - 1e-9) for r in full)
        assert sum(r.projected_margin for r in rows.values()) >= sum(r.base_margin for r in rows.values()) * (1 - 1e-12)
    assert _split(spark, made_up[:1])["a"].new_spend == pytest.approx(100.0)
    assert _split(spark, made_up[4:]) == {}


def test_ltv_intervals_equal_those_of_plain_resampling(spark, small):
    got = {r.acquisition_channel_id: r for r in catalog.ltv_confidence_intervals(spark, small).collect()}
    summary = {r.acquisition_channel_id: r for r in catalog.data_driven_ltv(spark, small).collect()}
    assert set(got) == set(summary)
    m = Models(spark, small)
    stays = {r.customer_id: r for r in m.survival.collect()}
    channels = defaultdict(list)
    for r in m.lives.collect():
        if r.acquisition_channel_id in got:
            first = r.first_order_margin
            counted = first is not None
            s = stays[r.customer_id]
            repeat = float((r.lifetime_margin_total or 0) - (first or 0))
            channels[r.acquisition_channel_id].append((max(float(s.observed_duration_t), 0.01), s.event_churned_e, counted, float(first or 0), r.orders_with_margin - counted, repeat))
    tables = {c: np.array(rows, float) for c, rows in channels.items()}
    rng, drawn = np.random.default_rng(1), defaultdict(list)
    for _ in range(1500):
        again = {c: t[rng.integers(0, len(t), len(t))] for c, t in tables.items()}
        shape, rates = wb.profile_newton({c: (t[:, 0], np.ones(len(t)), t[:, 1]) for c, t in again.items()}, tol=1e-8)
        for c, t in again.items():
            sums = t.sum(0)
            drawn[c].append(iv.discounted_value(shape, rates[c], sums[3] / sums[2], sums[5] / max(sums[4], 1)))
    for c, r in got.items():
        low, high = np.quantile(drawn[c], (0.025, 0.975))
        assert r.dcf_ltv_24 == pytest.approx(summary[c].dcf_ltv_24, abs=0.00501)
        assert abs(r.ltv_lower - low) < 0.15 * (high - low) and abs(r.ltv_upper - high) < 0.15 * (high - low), c
        assert r.ltv_to_cac_lower == (pytest.approx(r.ltv_lower / r.cac) if r.cac > 0 else None)
