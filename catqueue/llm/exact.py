"""Exact duplicates by progressive refinement.

Texts are first told apart by their length, then by a hash of their
beginning, and only texts that still have a possible partner are hashed in
full. No text is ever shuffled: the documents are scanned again, and rows
without a possible partner are left out before their content is hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catqueue.llm.prefilter import possible_matches
from catqueue.workspace import stored

PREFIX = 256


def normalized(text: Column | str) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def repeated_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text_sha256, keep_id, group_size) of every text that two or more rows have."""
    texts = docs.select(F.col(id_col).alias("id"), normalized(text_col).alias("norm"))
    length, prefix = F.length("norm"), F.xxhash64(F.substring("norm", 1, PREFIX))
    measured = texts.select(length.alias("length"), prefix.alias("prefix")).groupBy("length", "prefix").agg(F.count(F.lit(1)).alias("n"))
    measured = stored(measured, "measured")
    lengths = measured.groupBy("length").agg(F.sum("n").alias("n_length")).where("n_length > 1")
    still_open = measured.join(lengths, "length", "left_semi").where("n > 1").select("length", "prefix")
    return (
        possible_matches(texts, [length, prefix], still_open)
        .groupBy(F.sha2("norm", 256).alias("text_sha256"))
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    )


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id`` (the least id with an equal
    text), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their normalized forms are, and null equals empty.
    A row without an id stays only if no other row has its text. Rows that
    repeat the kept id all stay. Other columns are ignored; an empty table
    gives an empty result.
    """
    repeated = stored(repeated_texts(docs, id_col, text_col), "repeated-texts").withColumnRenamed("text_sha256", "of")
    own = docs.select(F.col(id_col).alias("id"), F.sha2(normalized(text_col), 256).alias("text_sha256"))
    keep = F.when(F.col("of").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return own.join(repeated, F.col("text_sha256") == F.col("of"), "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"), "text_sha256",
    )
