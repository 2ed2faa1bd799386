"""Where jobs keep intermediate data: the session's shared checkpoint folder.

The cluster names a shared folder in ``spark.checkpoint.dir``; reliable
checkpoints and scratch tables go there so that they survive the loss of an
executor. Nothing here sets that folder; a session without one keeps
iterative inputs persisted in memory and on local disk instead.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str | None:
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    return spark.conf.get("spark.checkpoint.dir", None)


def durable(df: DataFrame, cached: bool = False) -> DataFrame:
    """``df`` materialized once for repeated use, cutting its lineage when possible.

    With a checkpoint folder the rows are written there and survive the loss of
    an executor. ``cached`` keeps them in memory and on local disk as well, for
    fits that read them many times; a lost block is then read from the
    checkpoint. Long-running jobs leave it out, so that nothing piles up.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        df = df.checkpoint(eager=True)
        return df.persist(StorageLevel.MEMORY_AND_DISK) if cached else df
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path for a job-owned table under the shared checkpoint folder."""
    base = checkpoint_folder(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit output path")
    return os.path.join(base, "cohortlens", f"{name}-{uuid.uuid4().hex}")


def shared(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a Parquet table under the shared checkpoint folder.

    Several branches of a plan read the staged orders, cohorts and fact, each
    pruned to its own columns, and pruned plans do not match for exchange
    reuse, so without this every branch would stage and reshuffle the orders
    again. Reading the written table back gives each branch a pruned columnar
    scan instead, and the table survives the loss of an executor. Without a
    checkpoint folder the frame is returned as it is.
    """
    spark = df.sparkSession
    if not checkpoint_folder(spark):
        return df
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
