"""The operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqueue.llm import counting, encoding, exact, lines, minhash, mixing, secrets, sharding, toxicity, vectors, whitening

SHARDS = 8
#: Target shares of all tokens by the ``quality`` of ``labels``.
QUALITY_SHARES = {"1": 0.95, "0": 0.05}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over eight equal shards, and where a ninth would take them."""
    return sharding.shard_documents(_table(spark, folder, "documents"), [1.0] * SHARDS)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings in every document."""
    return secrets.find_secrets(_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, checked by decoding."""
    return encoding.encode_documents(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85 % of their five-word shingles."""
    return minhash.near_duplicates(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _table(spark, folder, "documents")
    grammar = toxicity.learn_grammar(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, less the lines that many sources share."""
    return lines.drop_boilerplate(_table(spark, folder, "documents"))


def document_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that labelled quality gets its share of tokens."""
    labelled = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("domain"))
    return mixing.document_rates(_table(spark, folder, "documents"), labelled, QUALITY_SHARES)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts, white space aside."""
    return exact.mark_duplicates(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.9 or more."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of SentencePiece tokens of every document."""
    return counting.count_tokens(_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on the four largest principal components, whitened."""
    return whitening.whiten(_table(spark, folder, "embeddings"))
