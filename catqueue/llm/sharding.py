"""Assign records to weighted shards by rendezvous hashing.

Every shard draws a number for a record from the record's key, and the
highest draw, stretched by the shard's weight, wins. A shard's draws do not
depend on the other shards: one more shard only takes records into itself,
and one shard less only gives its own away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catqueue.operators.ordering import number_rows
from catqueue.workspace import stored


def shard_of(key: Column | str, weights: Sequence[float]) -> Column:
    """The shard (0, 1, …) of a record; shard ``i`` gets a share of all keys
    in proportion to ``weights[i]``. Equal keys, nulls too, share a shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    draws = []
    for shard, weight in enumerate(weights):
        # 53 hash bits as a fraction strictly between 0 and 1
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        draws.append(F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("draw"), F.lit(-shard).alias("tie")))
    best = F.greatest(*draws) if len(draws) > 1 else draws[0]
    return (-best["tie"]).cast("int")


def number_in_shards(records: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``slot``: 0, 1, … within each ``shard``, without gaps, by ``order``.

    The rows are range-sorted, so a large shard is numbered by many tasks.
    """
    numbered = number_rows(stored(records, "sharded"), ["shard"], [F.col(c).asc_nulls_first() for c in order], "slot")
    return numbered.withColumn("slot", F.col("slot") - 1)


def shard_documents(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Shard, slot and size of every document, keyed on ``doc_id``.

    ``size`` is the text's length in UTF-8 bytes plus 1, and a null text
    counts as empty. ``grown_shard`` is where the document would go with one
    more shard of weight 1. Repeated ids share a shard and each row gets its
    own slot. Other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of("doc_id", weights).alias("shard"), shard_of("doc_id", [*weights, 1.0]).alias("grown_shard"),
    )
    return number_in_shards(sized, ["doc_id", "text_crc32"]).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
