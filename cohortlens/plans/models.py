"""The layered models of one input folder, built once and shared.

``Models`` reads the raw tables of a folder with their declared schemas and
exposes every staged, intermediate and mart model as a lazily built
DataFrame; one plan serves every input size. Jobs that read many models of a
large folder can ask for the layers they share to be written once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import cohorts as co
from ..operators import lifetime as lt
from ..operators import payback as pb
from ..operators import staging as st
from ..sources.readers import read_table
from .workspace import shared


class Models:
    """Lazily built models over the tables in ``folder``.

    With ``write_layers`` the staged orders, cohorts, lives and order fact are
    written to the shared checkpoint folder when first read, instead of being
    computed in every branch of a plan that reads them.
    """

    def __init__(self, spark: SparkSession, folder: str, write_layers: bool = False):
        self.spark = spark
        self.folder = folder
        self.write_layers = write_layers

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        return shared(df, name) if self.write_layers else df

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    # raw inputs
    @cached_property
    def raw_customers(self) -> DataFrame:
        return self.table("raw_customers")

    @cached_property
    def raw_orders(self) -> DataFrame:
        return self.table("raw_orders")

    @cached_property
    def raw_channel_spend(self) -> DataFrame:
        return self.table("raw_channel_spend")

    @cached_property
    def acquisition_channels(self) -> DataFrame:
        return self.table("acquisition_channels")

    @cached_property
    def projection_params(self) -> DataFrame:
        return self.table("projection_params")

    @cached_property
    def scenario_params(self) -> DataFrame:
        return self.table("scenario_params")

    @cached_property
    def budget_scenarios(self) -> DataFrame:
        return self.table("budget_scenarios")

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return st.stage_customers(self.raw_customers)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._shared(st.stage_orders(self.raw_orders), "staged-orders")

    @cached_property
    def stg_channel_spend(self) -> DataFrame:
        return st.stage_channel_spend(self.raw_channel_spend)

    # intermediate
    @cached_property
    def cohorts(self) -> DataFrame:
        return self._shared(co.assign_cohorts(self.stg_customers, self.stg_orders), "cohorts")

    @cached_property
    def fact(self) -> DataFrame:
        orders = self.stg_orders if self.write_layers else st.stage_orders(self.raw_orders, st.FACT_INPUTS)
        busy = co.busy_accounts(self.raw_orders)
        return self._shared(co.customer_order_fact(self.stg_customers, orders, busy=busy), "order-fact")

    @cached_property
    def months(self) -> DataFrame:
        return co.customer_months(self.stg_customers, self.stg_orders)

    @cached_property
    def lives(self) -> DataFrame:
        return self._shared(lt.customer_lives(self.stg_customers, self.stg_orders), "lives")

    @cached_property
    def cac(self) -> DataFrame:
        return co.channel_cac(self.cohorts, self.stg_channel_spend)

    # marts
    @cached_property
    def activity(self) -> DataFrame:
        return pb.cohort_activity(self.months)

    @cached_property
    def payback(self) -> DataFrame:
        return pb.cohort_payback(self.activity, self.stg_channel_spend)

    @cached_property
    def lifetime(self) -> DataFrame:
        return lt.customer_lifetime(self.lives)

    @cached_property
    def survival(self) -> DataFrame:
        return lt.survival_input(self.lives)
