"""Intermediate tables, hot-key joins and byte access shared by the corpus operators."""

from __future__ import annotations

import re
import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share, named by ``spark.checkpoint.dir``.

    Where that is unset, a session on one machine takes a new local folder; on
    a cluster, where others could not read it, this is an error.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="corpus-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession) -> str:
    """A new path in the shared folder, whose files go when the session ends."""
    path = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    That cuts the lineage, so losing an executor costs no recomputation, and
    fixes values such as partition numbers. The files go when the session ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def running_total(rows: DataFrame, by: list[str], amount: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``amount`` over all rows before each one, in the order of ``by``.

    Rows are dealt by ranges and added up in each; only one sum per range meets in one task.
    """
    ranges = stored(rows.repartitionByRange(*by).withColumn("_range", F.spark_partition_id()))
    sums = ranges.groupBy("_range").agg(F.sum(amount).alias("_sum"))
    before = lambda window, what: F.coalesce(F.sum(what).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = sums.select("_range", before(Window.orderBy("_range"), "_sum").alias("_earlier"))
    inside = ranges.withColumn(name, before(Window.partitionBy("_range").orderBy(*by), amount))
    return inside.join(sums, "_range").withColumn(name, (F.col(name) + F.col("_earlier")).cast("long")).drop("_range", "_earlier")


def lookup(rows: DataFrame, table: DataFrame, key: str, spread: Column, parts: int = 64) -> DataFrame:
    """Left join of ``rows`` with ``table`` (one row per ``key``) that no frequent key can slow.

    Rows are dealt into ``parts`` by ``spread``. Each key is looked up once per
    part, and each row then reads the answer of its own part, so a key that a
    third of all rows share lies in ``parts`` tasks instead of one.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(parts)).cast("int"))
    answers = dealt.select("_part", key).distinct().join(table, key)
    return dealt.join(answers, ["_part", key], "left").drop("_part")


def row_hash(docs: DataFrame) -> Column:
    """A hash of all columns of a row; maps, which Spark does not hash, go in as JSON."""
    return F.xxhash64(*(F.to_json(f.name) if "map<" in f.dataType.simpleString() else F.col(f.name) for f in docs.schema))


def keep_rows(docs: DataFrame, keys: list[Column], kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``keys`` are in ``kept``, one for each key.

    ``kept`` has as many columns as there are keys, in their order. Null keys
    are equal to each other. Of rows that repeat a key, the one
    with the smallest hash of all its columns stays, so reruns agree.
    """
    names = [f"_key{i}" for i in range(len(keys))]
    packed = docs.select(F.struct("*").alias("_row"), row_hash(docs).alias("_hash"), *(k.alias(n) for k, n in zip(keys, names, strict=True)))
    wanted = kept.toDF(*(f"{n}_kept" for n in names))
    same = [packed[n].eqNullSafe(wanted[f"{n}_kept"]) for n in names]
    first = F.row_number().over(Window.partitionBy(*names).orderBy("_hash"))
    return packed.join(wanted, same, "left_semi").withColumn("_nth", first).filter("_nth = 1").select("_row.*")


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; a null counts as empty."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()
