"""The checks of inputs, marts and projections, on small made-up tables with faults of each kind."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.functions.joins import join_in_parts, with_parameter_rows
from cohortlens.operators import quality as qa


def _times(df, *columns):
    return df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in columns})


def test_orders_before_the_earliest_signup_are_counted(spark):
    customers = _times(
        spark.createDataFrame(
            [("a", "2024-03-02 10:00:00"), ("a", "2024-03-01 10:00:00"), ("b", None), ("guest", "2024-01-01 00:00:00"), (None, "2025-01-01 00:00:00")],
            "customer_id string, signup_timestamp string",
        ),
        "signup_timestamp",
    )
    orders = [
        ("1", "a", "2024-03-01 10:00:00"),  # at the signup itself
        ("2", "a", "2024-03-01 09:59:59"),  # before it
        ("3", "b", "2020-01-01 00:00:00"),  # no signup to compare with
        ("4", "unknown", "2020-01-01 00:00:00"),
        (None, None, "2020-01-01 00:00:00"),
        ("5", "a", None),
        *[(str(i), "guest", f"2023-12-31 23:{i % 60:02}:00") for i in range(100, 400)],
        *[("6", "guest", "2023-12-31 00:00:00")] * 3,
    ]
    rows = _times(spark.createDataFrame(orders, "order_id string, customer_id string, order_timestamp string"), "order_timestamp")
    report = qa.check_order_after_signup(rows, customers).collect()
    assert [(r.rows_checked, r.violations) for r in report] == [(306, 304)]


def test_join_in_parts_is_a_left_join(spark):
    rows = spark.createDataFrame([(i, "hot" if i % 3 else None if i % 2 else str(i % 5)) for i in range(300)] * 2, "n long, k string")
    table = spark.createDataFrame([("hot", 1), ("2", 2), ("unused", 3), (None, 4)], "k string, v long")
    both = [sorted(map(tuple, df.select("n", "k", "v").collect()), key=repr) for df in (join_in_parts(rows, table, "k", ["n"]), rows.join(table, "k", "left"))]
    assert both[0] == both[1] and len(both[0]) == 600


def _found(report):
    return {r[0]: (r.rows_checked, r.violations) for r in report.collect()}


def test_repeated_keys_are_counted_once_each(spark):
    customers = spark.createDataFrame([("a",), ("a",), ("a",), ("A",), ("b",), (None,), (None,)], "customer_id string")
    orders = spark.createDataFrame([("1",), ("2",), ("2",), ("3",), ("3",)], "order_id string")
    assert sorted((r.table_name, r.rows_checked, r.violations) for r in qa.check_unique_keys(customers, orders).collect()) == [
        ("raw_customers", 7, 1),
        ("raw_orders", 5, 2),
    ]


def test_each_rule_of_the_marts_finds_its_fault(spark):
    payback = spark.createDataFrame(
        [(1.0, 5.0, 1.0, 5), (None, 5.0, 1.0, 5), (1.01, 5.0, 1.0, 5), (-0.1, 5.0, 1.0, 5), (0.5, None, 1.0, 5), (0.5, 5.0, None, 5), (0.5, 5.0, 1.0, 0)],
        "retention_rate double, cumulative_net_margin double, cumulative_margin_ltv double, cohort_starting_customers long",
    )
    survival = spark.createDataFrame([(0.0, 0), (3.5, 1), (-0.01, 1), (1.0, 2), (None, 0)], "observed_duration_t double, event_churned_e int")
    assert _found(qa.check_marts(payback, survival)) == {
        "retention_in_range": (7, 2),
        "cumulative_not_null": (7, 2),
        "cohort_size_positive": (7, 1),
        "survival_bounds": (5, 2),
    }


def test_each_rule_of_the_projection_finds_its_fault(spark):
    curves = spark.createDataFrame(
        [("a", 0, 1.0, 1.0, 1.0), ("a", 1, 0.5, 0.4, 0.6), ("a", 2, 0.6, 0.4, 0.7), ("b", 0, 1.0, 1.0, 1.1), ("b", 1, 1.0, -0.1, 1.0), ("b", 2, 0.9, 0.9, 0.9)],
        "acquisition_channel_id string, tenure_month_t int, survival_probability_s_t double, ci_lower_bound double, ci_upper_bound double",
    )
    dcf = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.1, 3.0)], "cumulative_dcf_ltv double, cumulative_undiscounted_ltv double")
    assert _found(qa.check_projection(curves, dcf)) == {
        "survival_in_range": (6, 2),
        "survival_non_increasing": (4, 1),
        "dcf_within_nominal": (3, 1),
    }


def test_each_row_meets_every_parameter_once(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "name string")
    params = spark.range(257).selectExpr("id AS n", "nullif(id % 5, 0) AS rest").union(spark.sql("SELECT 7L, 2L"))
    for block_rows in (10, 1000):
        got = with_parameter_rows(rows, params, block_rows)
        assert got.columns == ["name", "n", "rest"]
        counted = {tuple(r[:2]): r["count"] for r in got.groupBy("name", "n").count().collect()}
        assert counted == {(name, n): (1 + (name == "b")) * (1 + (n == 7)) for name in ("a", "b", None) for n in range(257)}
    assert with_parameter_rows(rows, params.limit(0)).count() == 0
