"""From raw documents to training ids: the stages a corpus goes through.

Each stage takes ``(spark, docs, folder)`` and works on what the stage before
kept; ``run`` writes each stage's result to the shared checkpoint folder, so
that a lost executor never costs more than one stage. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqueue.llm import encoding, lines, minhash, mixing, toxicity
from catqueue.workspace import stored

#: Target shares of all tokens by the ``quality`` of ``labels``.
QUALITY_SHARES = {"1": 0.9, "0": 0.1}


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many sources share."""
    return lines.drop_boilerplate(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return minhash.drop_near_duplicates(docs, percent=80)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of domains below their target share; none is given up."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return mixing.mix_documents(docs, labels.select("doc_id", F.col("quality").alias("domain")), QUALITY_SHARES)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode texts as SentencePiece ids."""
    return encoding.encode_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("near-duplicate removal", without_near_duplicates),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
