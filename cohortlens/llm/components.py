"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import lookup, stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for each linked node.

    ``links`` has two whole-number columns, one row per link in any direction;
    nulls, loops and repeated links are ignored. Nodes that are the smallest of
    their component, or not linked, are not listed.

    Every round links the larger neighbours of each node to its smallest one,
    then does the same with the smaller neighbours, until only stars are left:
    a logarithmic number of rounds, none of which adds links.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("root")))
    edges, before = stored(edges.distinct()), None
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("node", "root") % 2**31))
    while (now := edges.agg(mark).first()[0]) != before:
        before = now
        upward = edges.select(F.col("root").alias("at"), F.col("node").alias("next"))
        around = upward.union(edges.select("node", "root")).groupBy("at").agg(F.min("next").alias("low"))
        lowest = around.select("at", F.least("at", "low").alias("low"))
        large = lookup(upward, lowest, "at", F.col("next")).select(F.col("next").alias("node"), F.col("low").alias("root")).distinct()
        small = large.join(large.groupBy("node").agg(F.min("root").alias("low")), "node")
        small = small.select(F.inline(F.array(F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))))
        edges = stored(small.filter("node != root").distinct())
    return edges
