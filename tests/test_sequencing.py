"""Numbering orders in spans of time gives the numbers of one ordered pass over each customer."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from cohortlens.operators import cohorts as co
from cohortlens.operators import staging as st
from cohortlens.plans.models import Models
from cohortlens.sources.schemas import RAW_CUSTOMERS, RAW_ORDERS

def _expected(orders, customers) -> dict:
    """Sequence and day gap of every order, by going through each customer's orders one by one."""
    known = {r.customer_id for r in customers.select("customer_id").collect()}
    of_customer = defaultdict(list)
    for r in orders.select("customer_id", "order_timestamp", "order_id").collect():
        if r.customer_id in known:
            of_customer[r.customer_id].append((r.order_timestamp, r.order_id))
    found = {}
    for placed in of_customer.values():
        placed.sort()
        for i, (at, order) in enumerate(placed):
            found[order] = (i + 1, (at - placed[i - 1][0]).days if i else 0)
    return found


def _got(fact) -> dict:
    return {r.order_id: (r.customer_order_sequence, r.days_since_prior_order) for r in fact.collect()}


@pytest.mark.parametrize("seconds", [co.SPAN_SECONDS, 86_400 * 45])
def test_equals_one_pass_over_each_customer(spark, odd, seconds):
    m = Models(spark, odd)
    want = _expected(m.stg_orders, m.stg_customers)
    assert _got(co.customer_order_fact(m.stg_customers, m.stg_orders, seconds)) == want
    assert _got(co.order_fact(m.stg_orders, m.cohorts, seconds)) == want


def test_ties_and_span_edges_of_one_account(spark):
    # A made-up account with orders on both sides of the edges of spans and
    # several orders at the same instant.
    base = dt.datetime(2024, 3, 1)
    landed = dt.datetime(2026, 1, 1)
    times = [base + dt.timedelta(hours=h) for h in (0, 0, 1, 1, 1, 5, 23, 24, 24, 48, 49, 200)]
    orders = [
        (f"X{i:03d}", "HOT", t, 10.0 + i, 0.0, 1.0, 0.0, "completed", landed) for i, t in enumerate(times)
    ] + [("Y001", "COLD", base, 5.0, 0.0, 1.0, 0.0, "completed", landed)]
    customers = st.stage_customers(spark.createDataFrame([("HOT", base, "direct", "US"), ("COLD", base, "email", "US")], RAW_CUSTOMERS))
    staged = st.stage_orders(spark.createDataFrame(orders, RAW_ORDERS))
    got = _got(co.customer_order_fact(customers, staged, 3_600))
    assert got == _expected(staged, customers)
    assert [got[f"X{i:03d}"][0] for i in range(12)] == list(range(1, 13))


def test_written_layers_give_the_same_marts(spark, odd):
    lazy = Models(spark, odd)
    written = Models(spark, odd, write_layers=True)
    for name in ("payback", "survival", "fact"):
        a, b = getattr(lazy, name), getattr(written, name)
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.select(*a.columns).collect()), key=repr)


def test_busy_accounts_only_decide_how_orders_are_numbered(spark, odd):
    m = Models(spark, odd)
    want = _expected(m.stg_orders, m.stg_customers)
    some = sorted({r.customer_id for r in m.stg_orders.select("customer_id").distinct().collect() if r.customer_id})[::2]
    for busy in ([], some):
        assert _got(co.customer_order_fact(m.stg_customers, m.stg_orders, 3_600, busy)) == want


def test_every_account_with_many_orders_is_busy(spark):
    ids = spark.range(20_000).selectExpr("if(id % 10 = 0, 'GUEST', if(id % 7 = 0, null, string(id))) as customer_id")
    busy = co.busy_accounts(ids.repartition(8), 0.01)
    assert "GUEST" in busy and None not in busy and len(busy) <= 100
    assert co.busy_accounts(ids.limit(0)) == []
