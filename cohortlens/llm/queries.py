"""The corpus operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import exact_dedup, language_id, language_model, mixing, neighbours, pieces, quality, sharding, simhash_dedup, token_files, url_filter
from cohortlens.llm.tables import scratch_path

# Documents with a lower score are of poor quality.
GOOD_QUALITY = 0.3

URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    found = exact_dedup.exact_duplicates(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex(F.substring("key", 1, 32))).alias("text_sha256")
    )


def uniform_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt whole into 24 equal, uniformly shuffled shards: each one's place, and the size and checksum of the text there."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + F.lit(8)).cast("long").alias("size")
    return sharding.uniform_shards(_table(spark, folder, "documents"), 24).select(
        "doc_id", size, F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated or left out so that large sources weigh less, in random order."""
    docs = _table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, and whether the rules let it in."""
    verdict = url_filter.judge_url(spark, F.col("url"), URL_RULES)
    return _table(spark, folder, "pages").select("page_id", verdict.alias("judged")).select("page_id", "judged.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    found = simhash_dedup.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first_id").alias("component_id"))


def _remainder(modulus: int) -> Column:
    """A number that tells training documents from those held out."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two thirds of the documents."""
    docs = _table(spark, folder, "documents")
    model = language_id.train(docs, _remainder(3) != 1)
    found = language_id.language(spark, F.col("text"), model)
    return docs.select("doc_id", (_remainder(3) == 1).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from four fifths of the labelled documents."""
    docs = _table(spark, folder, "documents")
    model = quality.train(docs, _table(spark, folder, "labels"), _remainder(5) != 0)
    scored = docs.select("doc_id", (_remainder(5) == 0).alias("held_out"), quality.quality_score(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, and the text they decode to."""
    model = pieces.PieceModel(pieces.default_model())
    encoded = pieces.encode(_table(spark, folder, "documents").select("doc_id", "text"), model)
    decoded = pieces.decode(spark, F.col("token_ids"), F.col("chunk"), model)
    return encoded.select("doc_id", "chunk", F.size("token_ids").alias("n_tokens"), "token_ids", decoded.alias("decoded"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model of six sevenths of the documents."""
    found = language_model.text_scores(_table(spark, folder, "documents"), _remainder(7) != 2)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def token_sequence(spark: SparkSession, folder: str, end_id: int = 2) -> DataFrame:
    """All documents written as one sequence of token ids and read back: each one's place, length and checksum in it."""
    path = scratch_path(spark)
    token_files.write_token_ids(_table(spark, folder, "documents"), path, token_files.default_tokenizer(), end_id)
    return token_files.read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
