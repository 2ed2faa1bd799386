"""Readers for the raw inputs with declared schemas.

Parquet files carry their own schema; the reader compares it with the declared
one and fails on a missing column or a type mismatch, then selects the declared
columns in order. Headered CSV is read with the schema given directly, in
``FAILFAST`` mode, so a malformed field is an error instead of a NULL, and so is
a header whose names are not the declared ones in order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """Raised when a file does not hold the declared columns and types."""


def conform(df: DataFrame, schema: StructType, source: str = "input") -> DataFrame:
    """Check ``df`` against ``schema`` and project the declared columns in order."""
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise SchemaMismatch(f"{source}: missing columns {missing}")
    wrong = [
        f"{f.name}: {have[f.name].simpleString()} instead of {f.dataType.simpleString()}"
        for f in schema.fields
        if have[f.name] != f.dataType
    ]
    if wrong:
        raise SchemaMismatch(f"{source}: type mismatch {wrong}")
    return df.select(*[f.name for f in schema.fields])


def read_raw(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    fmt: str | None = None,
) -> DataFrame:
    """Load one raw table from Parquet or headered CSV.

    With ``schema`` the columns and types are enforced; without it CSV types are
    inferred (for exploration only). ``fmt`` defaults to the file extension.
    """
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    if fmt == "csv":
        reader = spark.read.option("header", True).option(
            "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
        )
        if schema is None:
            return reader.option("inferSchema", True).csv(path)
        return reader.schema(schema).option("mode", "FAILFAST").option("enforceSchema", False).csv(path)
    df = spark.read.parquet(path)
    return conform(df, schema, path) if schema is not None else df


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``name`` from ``folder`` with its declared schema."""
    return read_raw(spark, table_path(folder, name), SCHEMAS[name])


def read_raw_orders(spark: SparkSession, path: str) -> DataFrame:
    """Every raw order row as received, with the nine declared columns."""
    return read_raw(spark, path, SCHEMAS["raw_orders"])
