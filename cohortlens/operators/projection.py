"""Survival curves, discounted lifetime value and channel summaries.

Curves and cash flows are generated per segment with ``explode(sequence)``
and accumulated with running-sum windows over the 25 months of one segment,
so nothing here grows with the order volume: the inputs are one parameter row
per segment (planning constants, fitted models, or economics measured from
orders).

The planning model assumes that every surviving customer buys each month, so
``S(t) x aov_margin`` overstates value for infrequent buyers; the formula is
kept as specified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import with_parameter_rows
from ..functions.numeric import exact_quotient, round_half_even_exact
from .cohorts import with_cac
from .payback import null_safe_join, status_rule

BY = ("acquisition_channel_id",)
HORIZON = 24
WEIBULL_RATE = 0.38
WEIBULL_SHAPE = 0.82
ANNUAL_WACC = 0.12
BUDGET_BETA = 0.85


def monthly_rate(annual: F.Column | float) -> F.Column:
    """Monthly discount rate equivalent to an annual one: (1 + a)^(1/12) - 1."""
    a = annual if isinstance(annual, F.Column) else F.lit(float(annual))
    return F.pow(F.lit(1.0) + a, F.lit(1.0 / 12.0)) - F.lit(1.0)


def discount_factor(r: F.Column, t: F.Column) -> F.Column:
    return F.lit(1.0) / F.pow(F.lit(1.0) + r, t.cast("double"))


def months(horizon: int, name: str) -> F.Column:
    return F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias(name)


def weibull_survival(rate: F.Column, shape: F.Column, t: F.Column) -> F.Column:
    """S(t) = exp(-(rate x t)^shape), exactly 1.0 at t = 0."""
    return F.when(t == 0, F.lit(1.0)).otherwise(
        F.exp(-F.pow(rate * t.cast("double"), shape))
    )


def weibull_curves(
    params: DataFrame,
    by: Sequence[str] = BY,
    horizon: int = HORIZON,
    rate: float = WEIBULL_RATE,
    shape: float = WEIBULL_SHAPE,
    rounded: bool = True,
) -> DataFrame:
    """Planning curves S(t) = exp(-(rate x hazard_mult x t)^shape), t = 0..horizon.

    The band S +/- ci_width x (1 - S), clamped to [0, 1], is a fixed-width
    heuristic rather than a confidence interval. ``rounded`` gives 4 places
    the way Python's ``round`` does; projections use ``rounded=False``.
    """
    t = F.col("tenure_month_t")
    grid = params.select(*by, "hazard_mult", "ci_width", months(horizon, "tenure_month_t"))
    s = weibull_survival(F.lit(rate) * F.col("hazard_mult"), F.lit(shape), t)
    band = F.col("ci_width") * (F.lit(1.0) - F.col("survival_probability_s_t"))
    out = grid.select(*by, "tenure_month_t", "ci_width", s.alias("survival_probability_s_t")).select(
        *by,
        "tenure_month_t",
        "survival_probability_s_t",
        F.greatest(F.lit(0.0), F.col("survival_probability_s_t") - band).alias("ci_lower_bound"),
        F.least(F.lit(1.0), F.col("survival_probability_s_t") + band).alias("ci_upper_bound"),
    )
    if rounded:
        out = round_curve(out, by)
    return out


def round_curve(curves: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return curves.select(
        *by,
        "tenure_month_t",
        *[
            round_half_even_exact(c, 4).alias(c)
            for c in ("survival_probability_s_t", "ci_lower_bound", "ci_upper_bound")
        ],
    )


def cash_flows(
    rows: DataFrame,
    keys: Sequence[str],
    annual_wacc: F.Column | float = ANNUAL_WACC,
    margin_multiplier: F.Column | float = 1.0,
) -> DataFrame:
    """Unrounded DCF rows from (keys, forecast_month_t, s, m0, aov_margin, cac).

    Period margin is ``m0`` at t = 0 and ``s x aov_margin`` after, times the
    multiplier; both running sums accumulate in month order on one window.
    """
    t = F.col("forecast_month_t")
    mult = margin_multiplier if isinstance(margin_multiplier, F.Column) else F.lit(float(margin_multiplier))
    r = monthly_rate(annual_wacc)
    margin = F.when(t == 0, F.col("m0")).otherwise(F.col("s") * F.col("aov_margin"))
    flows = rows.withColumn("expected_period_margin", margin * mult).withColumn(
        "discount_factor", discount_factor(r, t)
    ).withColumn(
        "discounted_period_margin", F.col("expected_period_margin") * F.col("discount_factor")
    )
    w = Window.partitionBy(*keys).orderBy(t).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flows.withColumn(
        "cumulative_undiscounted_ltv", F.sum("expected_period_margin").over(w)
    ).withColumn("cumulative_dcf_ltv", F.sum("discounted_period_margin").over(w))


def _paid(cum: str) -> F.Column:
    return F.when((F.col("cac") <= 0) | (F.col(cum) >= F.col("cac")), 1).otherwise(0).cast("int")


def dcf_ltv(
    curves: DataFrame,
    economics: DataFrame,
    by: Sequence[str] = BY,
    annual_wacc: float = ANNUAL_WACC,
) -> DataFrame:
    """The DCF LTV mart from unrounded curves and (m0, aov_margin, cac) per segment.

    Flags, sums and the ratio use unrounded values; the output rounds S and
    the discount factor to 4 places and money and ratio to 2, as Python does.
    """
    rows = null_safe_join(
        curves.select(*by, F.col("tenure_month_t").alias("forecast_month_t"), F.col("survival_probability_s_t").alias("s")),
        economics.select(*by, "m0", "aov_margin", "cac"),
        list(by),
    )
    flows = cash_flows(rows, by, annual_wacc)

    def r2(c):
        return round_half_even_exact(c, 2)

    return flows.select(
        *by,
        "forecast_month_t",
        round_half_even_exact("s", 4).alias("weibull_survival_s_t"),
        r2("expected_period_margin").alias("expected_period_margin"),
        round_half_even_exact("discount_factor", 4).alias("discount_factor"),
        r2("discounted_period_margin").alias("discounted_period_margin"),
        r2("cumulative_undiscounted_ltv").alias("cumulative_undiscounted_ltv"),
        r2("cumulative_dcf_ltv").alias("cumulative_dcf_ltv"),
        F.col("cac").alias("allocated_cac"),
        F.when(F.col("cac") > 0, r2(F.col("cumulative_dcf_ltv") / F.col("cac"))).alias("dcf_ltv_to_cac_ratio"),
        _paid("cumulative_undiscounted_ltv").alias("undiscounted_payback_flag"),
        _paid("cumulative_dcf_ltv").alias("dcf_payback_flag"),
    )


def planning_dcf_ltv(
    params: DataFrame,
    by: Sequence[str] = BY,
    horizon: int = HORIZON,
    rate: float = WEIBULL_RATE,
    shape: float = WEIBULL_SHAPE,
    annual_wacc: float = ANNUAL_WACC,
) -> DataFrame:
    """DCF mart from one table holding both curve constants and economics."""
    curves = weibull_curves(params, by, horizon, rate, shape, rounded=False)
    return dcf_ltv(curves, params, by, annual_wacc)


def channel_summary(dcf: DataFrame, by: Sequence[str] = BY, horizon: int = HORIZON) -> DataFrame:
    """One row per segment from DCF rows as output: CAC, payback month, LTVs, gap, ratio, status."""
    t = F.col("forecast_month_t")

    def at_end(c):
        return F.max(F.when(t == horizon, F.col(c)))

    agg = dcf.groupBy(*by).agg(
        F.max("allocated_cac").alias("cac"),
        F.min(F.when(F.col("dcf_payback_flag") == 1, t)).cast("int").alias("payback_month"),
        at_end("cumulative_undiscounted_ltv").alias("nominal_ltv_24"),
        at_end("cumulative_dcf_ltv").alias("dcf_ltv_24"),
        at_end("dcf_ltv_to_cac_ratio").alias("dcf_ltv_to_cac"),
    )
    return agg.select(
        *by,
        "cac",
        "payback_month",
        "nominal_ltv_24",
        "dcf_ltv_24",
        round_half_even_exact(F.col("nominal_ltv_24") - F.col("dcf_ltv_24"), 2).alias("dcf_gap"),
        F.when(F.col("cac") > 0, F.col("dcf_ltv_to_cac")).alias("dcf_ltv_to_cac"),
        status_rule(F.col("dcf_ltv_24"), F.col("cac")).alias("portfolio_status"),
    )


def dcf_scenarios(
    params: DataFrame,
    scenarios: DataFrame,
    by: Sequence[str] = BY,
    horizon: int = HORIZON,
    rate: float = WEIBULL_RATE,
    shape: float = WEIBULL_SHAPE,
) -> DataFrame:
    """Channel LTV summary under every (cost of capital, margin multiplier) scenario.

    The scenario table is a small, size-checked parameter grid that every
    curve row expands into.
    """
    curves = weibull_curves(params, by, horizon, rate, shape, rounded=False)
    rows = null_safe_join(
        curves.select(*by, F.col("tenure_month_t").alias("forecast_month_t"), F.col("survival_probability_s_t").alias("s")),
        params.select(*by, "m0", "aov_margin", "cac"),
        list(by),
    )
    grid = with_parameter_rows(rows, scenarios.select("param_id", "wacc_hurdle_rate", "margin_multiplier"))
    flows = cash_flows(
        grid, ["param_id", *by], F.col("wacc_hurdle_rate"), F.col("margin_multiplier")
    )
    t = F.col("forecast_month_t")

    def at_end(c):
        return F.max(F.when(t == horizon, F.col(c)))

    agg = flows.groupBy("param_id", *by).agg(
        F.max("wacc_hurdle_rate").alias("wacc_hurdle_rate"),
        F.max("margin_multiplier").alias("margin_multiplier"),
        F.max("cac").alias("cac"),
        F.min(F.when(F.col("cumulative_dcf_ltv") >= F.col("cac"), t)).alias("_first"),
        at_end("cumulative_undiscounted_ltv").alias("_nominal"),
        at_end("cumulative_dcf_ltv").alias("_dcf"),
    )
    cac = F.col("cac")
    return agg.select(
        "param_id",
        *by,
        "wacc_hurdle_rate",
        "margin_multiplier",
        "cac",
        F.when(cac <= 0, F.lit(0)).otherwise(F.col("_first")).cast("int").alias("payback_month"),
        round_half_even_exact("_nominal", 2).alias("nominal_ltv_24"),
        round_half_even_exact("_dcf", 2).alias("dcf_ltv_24"),
        F.when(cac > 0, round_half_even_exact(F.col("_dcf") / cac, 2)).alias("dcf_ltv_to_cac"),
        status_rule(F.col("_dcf"), cac).alias("portfolio_status"),
    )


_MARGINS = ("_m0_sum", "_m0_n", "_rep_sum", "_rep_n")


def _margin_sums() -> list[F.Column]:
    """Sums and counts of the margins of first and of repeat orders, over ``customer_lives``."""
    first = F.col("first_order_margin")
    repeat = F.col("lifetime_margin_total") - F.coalesce(first, F.lit(0))
    counted = F.when(first.isNull(), 0).otherwise(1)
    columns = (F.sum(first), F.count(first), F.sum(repeat), F.sum(F.col("orders_with_margin") - counted))
    return [c.alias(name) for c, name in zip(columns, _MARGINS, strict=True)]


def _mean_margins() -> list[F.Column]:
    mean = lambda total, n: exact_quotient(total, n).cast("double")
    return [mean("_m0_sum", "_m0_n").alias("m0"), F.coalesce(mean("_rep_sum", "_rep_n"), F.lit(0.0)).alias("aov_margin")]


def segment_margins(lives: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Mean first-order margin ``m0`` and mean repeat-order margin ``aov_margin`` (0 without any) per segment."""
    return lives.groupBy(*by).agg(*_margin_sums()).select(*by, *_mean_margins())


def segment_economics(lives: DataFrame, spend: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Mean first-order margin, mean repeat-order margin and blended CAC per segment.

    Means are exact decimal quotients turned into doubles; blended CAC is
    total matched spend over total acquired customers of the segment.
    """
    cohorts = lives.groupBy("cohort_month", *by).agg(*_margin_sums(), F.count(F.lit(1)).alias("acquired_customers_count"))
    totals = with_cac(cohorts, spend).groupBy(*by).agg(
        *(F.sum(c).alias(c) for c in (*_MARGINS, "total_marketing_spend", "acquired_customers_count"))
    )
    cac = exact_quotient("total_marketing_spend", "acquired_customers_count").cast("double")
    return totals.select(*by, *_mean_margins(), cac.alias("cac"))


def empirical_dcf_ltv(
    months: DataFrame,
    curves: DataFrame,
    by: Sequence[str] = BY,
    annual_wacc: float = ANNUAL_WACC,
) -> DataFrame:
    """Discounted LTV from observed mean margin by month index (of ``customer_months``) and a survival curve.

    ``curves`` holds unrounded (segment, tenure_month_t, survival_probability_s_t)
    rows, such as Kaplan-Meier curves. The mean margin of month t is the margin
    of orders in month index t over distinct buyers in it, across all cohorts.
    """
    cells = months.groupBy(*by, "cohort_month_index").agg(
        F.sum("gross_contribution_margin").alias("_margin"),
        F.count(F.lit(1)).alias("_buyers"),
    ).withColumnRenamed("cohort_month_index", "forecast_month_t")
    grid = curves.select(
        *by,
        F.col("tenure_month_t").alias("forecast_month_t"),
        F.col("survival_probability_s_t").alias("survival"),
    )
    rows = null_safe_join(grid, cells, [*by, "forecast_month_t"], "left")
    mean = F.coalesce(exact_quotient("_margin", "_buyers").cast("double"), F.lit(0.0))
    r = monthly_rate(annual_wacc)
    t = F.col("forecast_month_t")
    flows = rows.select(
        *by,
        "forecast_month_t",
        mean.alias("mean_margin"),
        "survival",
        discount_factor(r, t).alias("discount_factor"),
    ).withColumn(
        "_nominal", F.col("mean_margin") * F.col("survival")
    ).withColumn("discounted_period_margin", F.col("_nominal") * F.col("discount_factor"))
    w = Window.partitionBy(*by).orderBy(t).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flows.select(
        *by,
        "forecast_month_t",
        "mean_margin",
        "survival",
        "discount_factor",
        "discounted_period_margin",
        F.sum("_nominal").over(w).alias("cumulative_undiscounted_ltv"),
        F.sum("discounted_period_margin").over(w).alias("cumulative_dcf_ltv"),
    )


def km_ltv_summary(
    empirical: DataFrame, economics: DataFrame, by: Sequence[str] = BY, horizon: int = HORIZON
) -> DataFrame:
    """Payback month and 24-month LTVs from the empirical DCF rows and blended CAC, unrounded."""
    rows = null_safe_join(empirical, economics.select(*by, "cac"), list(by), "left").withColumn(
        "cac", F.coalesce(F.col("cac"), F.lit(0.0))
    )
    t = F.col("forecast_month_t")

    def at_end(c):
        return F.max(F.when(t == horizon, F.col(c)))

    repaid = (F.col("cac") <= 0) | (F.col("cumulative_dcf_ltv") >= F.col("cac"))
    agg = rows.groupBy(*by).agg(
        F.max("cac").alias("cac"),
        F.min(F.when(repaid, t)).cast("int").alias("payback_month"),
        at_end("cumulative_undiscounted_ltv").alias("nominal_ltv_24"),
        at_end("cumulative_dcf_ltv").alias("dcf_ltv_24"),
    )
    cac = F.col("cac")
    return agg.select(
        *by,
        "cac",
        "payback_month",
        "nominal_ltv_24",
        "dcf_ltv_24",
        (F.col("nominal_ltv_24") - F.col("dcf_ltv_24")).alias("dcf_gap"),
        F.when(cac > 0, F.col("dcf_ltv_24") / cac).alias("dcf_ltv_to_cac"),
        status_rule(F.col("dcf_ltv_24"), cac).alias("portfolio_status"),
    )


def fitted_curves(fit: DataFrame, by: Sequence[str] = BY, horizon: int = HORIZON, rounded: bool = True) -> DataFrame:
    """Curves from fitted (rate, shape) per segment; the band has width 0."""
    t = F.col("tenure_month_t")
    grid = fit.select(*by, "rate", "shape", months(horizon, "tenure_month_t"))
    s = weibull_survival(F.col("rate"), F.col("shape"), t)
    out = grid.select(
        *by,
        "tenure_month_t",
        s.alias("survival_probability_s_t"),
        s.alias("ci_lower_bound"),
        s.alias("ci_upper_bound"),
    )
    return round_curve(out, by) if rounded else out


def fitted_dcf_ltv(
    fit: DataFrame,
    economics: DataFrame,
    by: Sequence[str] = BY,
    horizon: int = HORIZON,
    annual_wacc: float = ANNUAL_WACC,
) -> DataFrame:
    """The DCF LTV mart with fitted survival and measured economics, for segments that have both.

    A missing CAC counts as 0.
    """
    econ = economics.select(*by, "m0", "aov_margin", F.coalesce(F.col("cac"), F.lit(0.0)).alias("cac"))
    return dcf_ltv(fitted_curves(fit, by, horizon, rounded=False), econ, by, annual_wacc)


def data_driven_ltv(
    fit: DataFrame,
    economics: DataFrame,
    by: Sequence[str] = BY,
    horizon: int = HORIZON,
    annual_wacc: float = ANNUAL_WACC,
) -> DataFrame:
    """Channel summary of the DCF projection with fitted survival and measured economics."""
    return channel_summary(fitted_dcf_ltv(fit, economics, by, horizon, annual_wacc), by, horizon)


def channel_budgets(lives: DataFrame, spend: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Marketing spend so far (0 without any) and the margin of all customers, per known segment."""
    base = (
        lives.where(F.col(by[0]).isNotNull())
        .groupBy(*by)
        .agg(F.sum("lifetime_margin_total").cast("double").alias("base_margin"))
    )
    spent = spend.groupBy(*by).agg(F.sum("marketing_spend").alias("_spend"))
    return base.join(spent, list(by), "left").select(
        *by, "base_margin", F.coalesce(F.col("_spend"), F.lit(0)).cast("double").alias("base_spend")
    )


def budget_response(
    lives: DataFrame,
    spend: DataFrame,
    multipliers: DataFrame,
    by: Sequence[str] = BY,
    beta: float = BUDGET_BETA,
) -> DataFrame:
    """Projected margin margin x (new spend / base spend)^beta for each spend multiplier.

    ``marginal_return`` is the change in margin per unit of extra spend; both
    are NULL when the base spend is 0, and the return also when spend is unchanged.
    """
    grid = with_parameter_rows(channel_budgets(lives, spend, by), multipliers.select("scenario_id", "spend_multiplier"))
    new = F.col("base_spend") * F.col("spend_multiplier")
    grid = grid.withColumn("new_spend", new)
    has_base = F.col("base_spend") != 0
    projected = F.when(
        has_base,
        F.col("base_margin") * F.pow(F.col("new_spend") / F.col("base_spend"), F.lit(beta)),
    )
    grid = grid.withColumn("projected_margin", projected)
    marginal = F.when(
        has_base & (F.col("spend_multiplier") != 1.0),
        (F.col("projected_margin") - F.col("base_margin")) / (F.col("new_spend") - F.col("base_spend")),
    )
    return grid.select(
        *by,
        "scenario_id",
        "spend_multiplier",
        "base_spend",
        "new_spend",
        "base_margin",
        "projected_margin",
        marginal.alias("marginal_return"),
    )


def reallocate_budget(
    budgets: DataFrame, channels: DataFrame, beta: float = BUDGET_BETA, limit: float = 2.0, owned: str = "Organic/Owned"
) -> DataFrame:
    """The split of today's budget over the paid channels that brings the highest projected margin.

    ``budgets`` is the result of ``channel_budgets``. No channel gets more than
    ``limit`` times its spend. Without limits, the best split is in proportion
    to spend x (margin / spend)^(1 / (1 - beta)), where one more unit of spend
    brings the same everywhere. Channels reach their limits in the order of
    margin per spend; each takes its limit if its share of what the channels
    before it leave would exceed it. The windows hold one row per channel.
    """
    paid = channels.where(F.col("channel_type") != owned).select("acquisition_channel_id").distinct()
    rows = budgets.where("base_spend > 0 and base_margin > 0").join(paid, "acquisition_channel_id", "left_semi")
    ratio = F.col("base_margin") / F.col("base_spend")
    everyone = Window.partitionBy(F.lit(0))
    best_first = everyone.orderBy(F.desc("_ratio"), "acquisition_channel_id")
    before = best_first.rowsBetween(Window.unboundedPreceding, -1)
    onwards = best_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = rows.withColumn("_ratio", ratio).withColumns(
        {"_pull": F.col("base_spend") * F.pow(F.col("_ratio") / F.max("_ratio").over(everyone), F.lit(1 / (1 - beta))), "_most": F.col("base_spend") * limit}
    )
    left = F.sum("base_spend").over(everyone) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    rows = rows.withColumn("_unit", left / F.sum("_pull").over(onwards))
    rows = rows.withColumn("_full", F.col("_unit") * F.col("_pull") > F.col("_most"))
    unit = F.max(F.when(~F.col("_full"), F.col("_unit"))).over(everyone)
    rows = rows.withColumn("new_spend", F.when(F.col("_full"), F.col("_most")).otherwise(unit * F.col("_pull")))
    projected = F.col("base_margin") * F.pow(F.col("new_spend") / F.col("base_spend"), F.lit(beta))
    return rows.withColumn("projected_margin", projected).select(
        "acquisition_channel_id",
        "base_spend",
        "new_spend",
        "base_margin",
        "projected_margin",
        (F.lit(beta) * F.col("projected_margin") / F.col("new_spend")).alias("marginal_return"),
    )
