"""Several tables published together, so that readers never see some of them new and others old.

Each release is a folder of its own under a root. Its tables are written first
and its name last, as one row of the table ``releases``, in a single file that
appears whole. Readers take the newest release named there: a job that stops at
any point leaves them the one before. Earlier releases stay readable until
whoever owns the root deletes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RELEASES = "number bigint, folder string"


class NothingPublished(LookupError):
    """Raised when a root has no release yet."""


def _newest(spark: SparkSession, root: str) -> tuple[int, str] | None:
    named = spark.read.schema(RELEASES).parquet(f"{root}/releases")
    return named.orderBy(F.col("number").desc(), F.col("folder").desc()).first()


def publish(tables: Mapping[str, DataFrame], root: str) -> None:
    """Write ``tables`` by name as a new release and make it the one that readers get."""
    spark = next(iter(tables.values())).sparkSession
    folder = f"release-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(f"{root}/{folder}/{name}")
    # The first release finds the table of names empty instead of missing.
    spark.createDataFrame([], RELEASES).write.mode("append").parquet(f"{root}/releases")
    newest = _newest(spark, root)
    number = newest[0] + 1 if newest else 1
    spark.createDataFrame([(number, folder)], RELEASES).coalesce(1).write.mode("append").parquet(f"{root}/releases")


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the newest release under ``root``."""
    newest = _newest(spark, root)
    if newest is None:
        raise NothingPublished(f"no release under {root}")
    return spark.read.parquet(f"{root}/{newest[1]}/{name}")
