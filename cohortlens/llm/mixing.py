"""Mixing the sources of a corpus to target weights by repeating or leaving out whole documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import row_hash, stored

# Larger rates are drawn as sums of independent draws, so that a short table of probabilities serves any rate.
LARGEST_RATE = 16
TERMS = 64


def tempered_weights(docs: DataFrame, source_col: str = "source", exponent: float = 0.5) -> DataFrame:
    """Target weights that even out sources: each source's number of documents to the power ``exponent``."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, source_col: str = "source", size: float = 1.0) -> DataFrame:
    """How often a document of each source is to appear on average: ``source``, ``rate``.

    The mixed corpus has ``size`` times as many documents as ``docs`` in the mean.
    """
    counts = docs.groupBy(F.col(source_col).alias("name")).agg(F.count("*").alias("n"))
    positive = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    present = counts.join(weights, F.col("name").eqNullSafe(F.col("source"))).select("source", "n", positive.alias("weight"))
    weight = present.agg(F.sum("weight")).first()[0] or 1.0
    return present.select("source", (F.lit(size * docs.count() / weight) * F.col("weight") / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source", size: float = 1.0, seed: int = 0) -> DataFrame:
    """``docs`` repeated to the target ``weights`` (``source``, ``weight``) and shuffled globally.

    Each document appears a Poisson number of times whose mean is its source's
    rate; the number depends only on the document and ``seed``, so reruns and
    retried tasks agree. The result has the columns of ``docs``, then ``copy``
    (from 1; replaces a column of that name). Documents without a source are a
    source of their own, weighed by the row whose source is null. A source
    without a weight, or one of zero or less, is left out. Equal rows draw the
    same number. An empty table stays empty.
    """
    draws = F.greatest(F.lit(1.0), F.ceil(F.col("rate") / LARGEST_RATE)).cast("int")
    rates = repetition_rates(docs, weights, source_col, size).select(F.col("source").alias("rated"), draws.alias("draws"), (F.col("rate") / draws).alias("rate"))
    first = F.exp(-F.col("rate"))
    cumulated = F.aggregate(
        F.sequence(F.lit(1), F.lit(TERMS)),
        F.struct(first.alias("p"), F.array(first).alias("upto")),
        lambda done, k: F.struct(
            (done["p"] * F.col("rate") / k).alias("p"),
            F.concat(done["upto"], F.array(F.element_at(done["upto"], -1) + done["p"] * F.col("rate") / k)).alias("upto"),
        ),
    )["upto"]
    # Stored first: its true size then decides how it is joined.
    rates = stored(rates.select("rated", "draws", cumulated.alias("upto")))

    packed = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"), F.xxhash64(F.col(id_col), row_hash(docs)).alias("drawn"))
    packed = packed.join(rates, F.col("source").eqNullSafe(F.col("rated"))).select("doc", "drawn", "upto", F.explode(F.sequence(F.lit(1), "draws")).alias("draw"))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "drawn", "draw"), 11) / F.lit(2.0**53)
    count = F.size(F.filter("upto", lambda p: p <= F.col("uniform")))
    copies = packed.withColumn("uniform", uniform).withColumn("count", count).filter("count > 0")
    copies = copies.select("doc", "drawn", "draw", F.explode(F.sequence(F.lit(1), "count")).alias("nth"))
    copies = copies.select("doc", ((F.col("draw") - 1) * (TERMS + 1) + F.col("nth")).alias("copy"), F.xxhash64(F.lit(seed + 1), "drawn", "draw", "nth").alias("order"))
    mixed = copies.repartition("order").sortWithinPartitions("order")
    return mixed.select(*(F.col("doc")[c].alias(c) for c in docs.columns if c != "copy"), "copy")
