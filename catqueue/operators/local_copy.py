"""Backlog bibs that the library has already cataloged, here or under another bib."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catqueue.functions.text import clean_isbn
from catqueue.operators import holdings, local_fields
from catqueue.sources.catalog import Catalog


def book_number(isbn: Column) -> Column:
    """What both forms of an ISBN have in common, whatever their check digits; NULL for other text."""
    bare = F.upper(F.regexp_replace(clean_isbn(isbn), "[-:]", ""))
    return (
        F.when(bare.rlike("^978[0-9]{10}$"), F.substring(bare, 4, 9))
        .when(bare.rlike("^[0-9]{9}[0-9X]$"), F.substring(bare, 1, 9))
        .when(bare.rlike("^[0-9]{13}$"), F.substring(bare, 1, 12))
    )


def local_copies(cat: Catalog) -> DataFrame:
    """Backlog bibs with a call number of their own or of a bib with the same ISBN.

    One row per bib: its distinct backlog ``items``, how many ``cataloged_bibs``
    match (itself included), the one to copy from (itself, or the lowest) and
    the call number of that one's lowest holdings record that has one.
    """
    numbers = cat.bib_text.select("bib_id", book_number(F.col("isbn")).alias("number"))
    shelved = cat.mfhd_master.where(~holdings.no_call_number(F.col("normalized_call_no"))).join(cat.bib_mfhd, "mfhd_id")
    own = shelved.groupBy("bib_id").agg(F.min_by("normalized_call_no", "mfhd_id").alias("own_call_number"))
    alike = own.join(numbers, "bib_id").where("number IS NOT NULL").groupBy("number").agg(
        F.count(F.lit(1)).alias("others"), F.min(F.struct("bib_id", "own_call_number")).alias("least"))
    waiting = holdings.backlog_rows(cat, bibs=local_fields.drop_marked(cat.bib_text, cat.bib_field)).groupBy("bib_id").agg(F.countDistinct("item_id").alias("items"))
    found = waiting.join(numbers, "bib_id").join(own, "bib_id", "left").join(alike, "number", "left")
    itself = F.col("own_call_number").isNotNull()
    return found.where(itself | F.col("others").isNotNull()).select(
        "bib_id", "items", F.coalesce("others", F.lit(1)).cast("long").alias("cataloged_bibs"),
        F.when(itself, F.col("bib_id")).otherwise(F.col("least.bib_id")).alias("match_bib_id"),
        F.when(itself, F.col("own_call_number")).otherwise(F.col("least.own_call_number")).alias("call_number"))
