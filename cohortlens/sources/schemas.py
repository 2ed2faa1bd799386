"""Declared schemas of the raw inputs and the planning tables.

Raw tables are read with these schemas, never inferred, so that a file with a
missing column or another type fails instead of being cast silently.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("signup_timestamp", TimestampNTZType()),
    ("acquisition_channel_id", StringType()),
    ("country_code", StringType()),
)

RAW_ORDERS = _schema(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("order_timestamp", TimestampNTZType()),
    ("gross_order_value", DoubleType()),
    ("discount_amount", DoubleType()),
    ("cogs_amount", DoubleType()),
    ("refund_amount", DoubleType()),
    ("order_status", StringType()),
    ("ingested_at", TimestampNTZType()),
)

RAW_CHANNEL_SPEND = _schema(
    ("spend_month", DateType()),
    ("acquisition_channel_id", StringType()),
    ("marketing_spend", DoubleType()),
)

ACQUISITION_CHANNELS = _schema(
    ("acquisition_channel_id", StringType()),
    ("channel_name", StringType()),
    ("channel_type", StringType()),
)

PROJECTION_PARAMS = _schema(
    ("acquisition_channel_id", StringType()),
    ("hazard_mult", DoubleType()),
    ("ci_width", DoubleType()),
    ("m0", DoubleType()),
    ("aov_margin", DoubleType()),
    ("cac", DoubleType()),
)

SCENARIO_PARAMS = _schema(
    ("param_id", LongType()),
    ("scenario_name", StringType()),
    ("wacc_hurdle_rate", DoubleType()),
    ("margin_multiplier", DoubleType()),
)

BUDGET_SCENARIOS = _schema(
    ("scenario_id", LongType()),
    ("spend_multiplier", DoubleType()),
)

SCHEMAS: dict[str, StructType] = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "raw_channel_spend": RAW_CHANNEL_SPEND,
    "acquisition_channels": ACQUISITION_CHANNELS,
    "projection_params": PROJECTION_PARAMS,
    "scenario_params": SCENARIO_PARAMS,
    "budget_scenarios": BUDGET_SCENARIOS,
}
