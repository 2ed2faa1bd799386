"""Queries over a folder of input tables, one function per query.

Every function takes a ``SparkSession`` and the folder holding the input
tables (``raw_customers.parquet``, ``raw_orders.parquet`` and so on) and
returns the query's DataFrame without running it. They are thin: the work is
in ``cohortlens.operators``; these only wire inputs to operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import activity as ac
from ..operators import cohorts as co
from ..operators import cox
from ..operators import discounts as ds
from ..operators import forecast as fc
from ..operators import intervals as iv
from ..operators import lifetime as lt
from ..operators import payback as pb
from ..operators import projection as pj
from ..operators import quality as qa
from ..operators import reporting as rp
from ..operators import survival as sv
from ..operators import trends as tr
from ..operators import weibull as wb
from ..sources.readers import read_raw_orders as _read_raw_orders
from ..sources.readers import table_path
from . import jobs
from .models import Models
from .workspace import durable, scratch_path


def models(spark: SparkSession, folder: str) -> Models:
    return Models(spark, folder)


# staging
def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).stg_customers


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).stg_orders


def stage_channel_spend(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).stg_channel_spend


def read_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _read_raw_orders(spark, table_path(folder, "raw_orders"))


# cohorts and the order fact
def assign_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).cohorts


def sequence_orders(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return co.sequence_orders(m.stg_customers, m.stg_orders)


def order_economics(spark: SparkSession, folder: str) -> DataFrame:
    return co.order_economics(models(spark, folder).stg_orders)


def order_fact(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).fact


def channel_cac(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).cac


# payback marts
def cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).activity


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return pb.cohort_retention(m.activity)


def cumulative_ltv(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return pb.cumulative_ltv(m.activity)


def cohort_payback(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).payback


def cohort_payback_month(spark: SparkSession, folder: str) -> DataFrame:
    return pb.cohort_payback_month(models(spark, folder).payback)


def approx_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return pb.approx_cohort_retention(m.cohorts, co.cohort_orders(m.stg_orders, m.cohorts))


def cohort_payback_by_country(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    by = ("acquisition_channel_id", "country_code")
    return pb.cohort_payback(pb.cohort_activity(m.months, by), m.stg_channel_spend, by)


# change over time
def survival_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return tr.survival_by_cohort(models(spark, folder).survival)


def second_order_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return tr.second_order_conversion(models(spark, folder).fact)


def restated_monthly_margin(spark: SparkSession, folder: str) -> DataFrame:
    return tr.restated_monthly_margin(models(spark, folder).raw_orders)


# survival dataset
def customer_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).lifetime


def first_order_covariates(spark: SparkSession, folder: str) -> DataFrame:
    return lt.first_order_covariates(models(spark, folder).lives)


def survival_input(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).survival


def kaplan_meier(spark: SparkSession, folder: str) -> DataFrame:
    return sv.kaplan_meier(models(spark, folder).survival)


def km_survival_curves(spark: SparkSession, folder: str) -> DataFrame:
    return sv.km_survival_curves(models(spark, folder).survival)


def median_survival_time(spark: SparkSession, folder: str) -> DataFrame:
    return sv.median_survival_time(sv.kaplan_meier(models(spark, folder).survival))


def cox_ph(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return cox.cox_ph(m.survival, m.acquisition_channels)


def cox_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return cox.cox_risk_scores(m.survival, m.acquisition_channels)


def cox_proportionality_check(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return cox.proportionality_check(m.survival, m.acquisition_channels)


def _fit(m: Models) -> DataFrame:
    return wb.fit_weibull(sv.restrict_to_dimension(m.survival, m.acquisition_channels))


def fit_weibull(spark: SparkSession, folder: str) -> DataFrame:
    return _fit(models(spark, folder))


def fitted_weibull_curves(spark: SparkSession, folder: str) -> DataFrame:
    return pj.fitted_curves(_fit(models(spark, folder)))


def inter_order_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return rp.inter_order_gap_quantiles(models(spark, folder).fact)


# projection
def weibull_curves(spark: SparkSession, folder: str) -> DataFrame:
    return pj.weibull_curves(models(spark, folder).projection_params)


def dcf_ltv(spark: SparkSession, folder: str) -> DataFrame:
    return pj.planning_dcf_ltv(models(spark, folder).projection_params)


def channel_summary(spark: SparkSession, folder: str) -> DataFrame:
    return pj.channel_summary(pj.planning_dcf_ltv(models(spark, folder).projection_params))


def dcf_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return pj.dcf_scenarios(m.projection_params, m.scenario_params)


def segment_economics(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return pj.segment_economics(m.lives, m.stg_channel_spend)


def empirical_dcf_ltv(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return pj.empirical_dcf_ltv(m.months, sv.km_survival_curves(m.survival, rounded=False))


def km_ltv_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    empirical = pj.empirical_dcf_ltv(m.months, sv.km_survival_curves(m.survival, rounded=False))
    return pj.km_ltv_summary(empirical, pj.segment_economics(m.lives, m.stg_channel_spend))


def data_driven_ltv(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return pj.data_driven_ltv(_fit(m), pj.segment_economics(m.lives, m.stg_channel_spend))


def customer_future_value(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    lives = durable(m.lives)
    survival = lt.survival_input(lives)
    fit = wb.fit_weibull(sv.restrict_to_dimension(survival, m.acquisition_channels))
    return fc.customer_future_value(survival, fit, pj.segment_margins(lives))


FORECAST_MADE = "2024-12-31 23:59:59"
TEST_COHORTS = ("2025-01-01", "2025-06-01")


def backtest_ltv_forecast(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    lives = durable(fc.lives_known_at(m.stg_customers, m.raw_orders, FORECAST_MADE))
    survival = lt.survival_input(lives, FORECAST_MADE)
    fit = wb.fit_weibull(sv.restrict_to_dimension(survival, m.acquisition_channels))
    return fc.compare_forecast(fit, pj.segment_margins(lives), m.months, *TEST_COHORTS)


def budget_response(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return pj.budget_response(m.lives, m.stg_channel_spend, m.budget_scenarios)


def reallocate_budget(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return pj.reallocate_budget(pj.channel_budgets(m.lives, m.stg_channel_spend), m.acquisition_channels)


def ltv_confidence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    lives = durable(m.lives)
    survival = sv.restrict_to_dimension(lt.survival_input(lives), m.acquisition_channels)
    return iv.ltv_confidence_intervals(survival, lives, wb.fit_weibull(survival), pj.segment_economics(lives, m.stg_channel_spend))


def first_discount_effect(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return ds.first_discount_effect(ds.early_values(m.stg_customers, m.stg_orders))


# active customers
def customer_base_movement(spark: SparkSession, folder: str) -> DataFrame:
    return ac.customer_base_movement(models(spark, folder).months)


def daily_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return ac.daily_active_customers(jobs.build_customer_summaries(m.stg_customers, m.stg_orders, scratch_path(spark, "customer-summaries")))


# reporting
def retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return rp.retention_matrix(pb.cohort_retention(m.activity))


def margin_ltv_matrix(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return rp.margin_ltv_matrix(pb.cumulative_ltv(m.activity))


def monthly_unit_economics(spark: SparkSession, folder: str) -> DataFrame:
    return rp.monthly_unit_economics(models(spark, folder).fact)


def discount_refund_leakage(spark: SparkSession, folder: str) -> DataFrame:
    return rp.discount_refund_leakage(models(spark, folder).fact)


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return rp.repeat_purchase_rate(models(spark, folder).fact)


def signup_counts(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return rp.signup_counts(m.stg_customers, m.acquisition_channels)


def calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return rp.calendar_dimension(models(spark, folder).stg_orders)


def orders_with_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return rp.orders_with_dimensions(m.fact, m.acquisition_channels, rp.calendar_dimension(m.stg_orders))


def daily_channel_orders(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return rp.daily_channel_orders(m.stg_orders, m.stg_customers)


def parse_utm_channels(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return rp.parse_utm_channels(m.raw_customers, m.acquisition_channels)


# checks
def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return qa.check_unique_keys(m.raw_customers, m.raw_orders)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return qa.check_foreign_key(m.raw_orders, m.raw_customers)


def check_order_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return qa.check_order_bounds(models(spark, folder).raw_orders)


def check_order_after_signup(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return qa.check_order_after_signup(m.raw_orders, m.raw_customers)


def check_marts(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return qa.check_marts(m.payback, m.survival)


def check_projection(spark: SparkSession, folder: str) -> DataFrame:
    params = models(spark, folder).projection_params
    return qa.check_projection(pj.weibull_curves(params), pj.planning_dcf_ltv(params))


def check_spend_coverage(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return qa.check_spend_coverage(m.cac, m.stg_channel_spend)


def input_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return qa.input_quality_report(m.raw_customers, m.raw_orders, m.raw_channel_spend)


def quarantine_invalid_orders(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.quarantine_orders(spark, folder, scratch_path(spark, "quarantine"))


# jobs: outputs go to a new folder under the session's shared checkpoint folder
def build_cohort_marts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.build_cohort_marts(spark, folder, scratch_path(spark, "cohort-marts"))


def build_survival_projection(spark: SparkSession, folder: str) -> DataFrame:
    params = models(spark, folder).projection_params
    return jobs.build_survival_projection(spark, params, scratch_path(spark, "projection-marts"))


def build_survival_marts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.build_survival_marts(spark, folder, scratch_path(spark, "survival-marts"))


def forecast_cohort_payback(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return jobs.build_payback_forecast(pb.cumulative_ltv(m.activity), m.stg_channel_spend, scratch_path(spark, "payback-forecast"))


def export_marts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.export_marts(spark, folder, scratch_path(spark, "exports"))


def register_model_views(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.register_model_views(spark, folder)


def write_order_fact_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.write_order_fact_partitioned(models(spark, folder).fact, scratch_path(spark, "order-fact"))


def incremental_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.incremental_fact_upsert(spark, folder)
