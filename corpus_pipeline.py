"""From raw documents to training tokens.

Poor documents go first, then copies and near copies; the sources are mixed to
their target weights, and what is left is encoded. Each stage is written as
Parquet and read back, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import exact_dedup, mixing, pieces, quality, simhash_dedup
from cohortlens.llm.queries import GOOD_QUALITY
from cohortlens.llm.tables import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model does not reject; it learns from the labelled ones among them."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.train(docs, labels, F.lit(True))
    return docs.filter(quality.quality_score(spark, F.col("text"), model) >= GOOD_QUALITY)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text, upper and lower case being the same."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that large sources weigh less, in random order."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids in place of the texts."""
    return pieces.encode(docs, pieces.PieceModel(pieces.default_model()))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_duplicates),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
