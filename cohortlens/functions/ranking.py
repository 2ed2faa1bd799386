"""Global rank of a numeric column without a single-partition window.

``rank() OVER (ORDER BY x DESC)`` with no partition sends every row to one
task. Here ties are first collapsed to (value, count) with partial
aggregation, distinct values are cut into value ranges at approximate
quantiles (a bounded list of split points), and each range is ranked in its
own task. A range's offset is the number of rows in all higher ranges, taken
from a table with one row per range. The rank is 1 + the number of rows with a
strictly greater value, so ties share a rank and the next rank is skipped.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 4096


def rank_desc(df: DataFrame, col: str, name: str = "rank", ranges: int = RANGES) -> DataFrame:
    """``df`` with an int column ``name``: 1 for the largest ``col``, ties share a rank."""
    values = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_cnt"))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = values.approxQuantile(col, probs, 1.0 / (4 * ranges)) if ranges > 1 else []
    splits = sorted({c for c in cuts if c is not None and math.isfinite(c)})
    splits = [-math.inf, *splits, math.inf]
    bucketed = Bucketizer(splits=splits, inputCol=col, outputCol="_range").transform(values)
    within = Window.partitionBy("_range").orderBy(F.col(col).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = bucketed.withColumn("_before", F.coalesce(F.sum("_cnt").over(within), F.lit(0)))
    totals = bucketed.groupBy("_range").agg(F.sum("_cnt").alias("_total"))
    higher = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_total").over(higher), F.lit(0)).alias("_offset"))
    ranks = local.join(F.broadcast(offsets), "_range").select(
        col, (F.col("_offset") + F.col("_before") + F.lit(1)).cast("int").alias(name)
    )
    return df.join(ranks, col, "left")
