"""Which classified candidates each profile reports, and in what shape.

Policies:

* ``all`` - every row;
* ``members`` - member copy only;
* ``members_by_level`` - member copy at encoding levels I, L, 4 or full (' ');
* ``nonfull_or_member`` - records not at full level (an unknown level counts
  as not full), and every member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catqueue.functions.marc import REPORTED_LEVELS
from catqueue.functions.text import isbn_key
from catqueue.operators.classify import MEMBER

PICKLIST_COLUMNS = [
    "profile", "lang", "cat_lang", "item_id", "bib_id", "isbn", "oclcnum", "elvi", "title",
    "callno", "loc", "item_created", "lc_copy", "pcc", "place", "vendor",
]


def policy_keeps(policy: Column, guess: Column, elvi: Column) -> Column:
    member = F.coalesce(guess == MEMBER, F.lit(False))
    return (
        F.when(policy == "all", F.lit(True))
        .when(policy == "members", member)
        .when(policy == "members_by_level", member & F.coalesce(elvi.isin(*REPORTED_LEVELS), F.lit(False)))
        .when(policy == "nonfull_or_member", F.coalesce(elvi != " ", F.lit(True)) | member)
        .otherwise(F.lit(False))
    )


def apply_policy(verdicts: DataFrame, elvi: str = "v_elvi") -> DataFrame:
    return verdicts.where(policy_keeps(F.col("policy"), F.col("guess"), F.col(elvi)))


def project(kept: DataFrame) -> DataFrame:
    """The report's columns. ``lang`` is the record's language, not the catalog's."""
    vendor = F.col("with_vendor")
    return kept.select(
        "profile",
        F.col("v_lang").alias("lang"),
        F.col("v_cat_lang").alias("cat_lang"),
        "item_id", "bib_id",
        isbn_key(F.col("clean_isbn")).alias("isbn"),
        F.col("v_oclcnum").alias("oclcnum"),
        F.col("v_elvi").alias("elvi"),
        F.col("title"),
        F.col("v_callno").alias("callno"),
        F.col("location_name").alias("loc"),
        F.col("create_date").alias("item_created"),
        F.col("v_lc_copy").alias("lc_copy"),
        F.col("v_pcc").alias("pcc"),
        F.when(vendor, F.col("pub_place")).alias("place"),
        F.when(vendor, F.col("vendor_code")).alias("vendor"),
        # carried for ordering and formatting the report files
        F.col("language").alias("_language"),
        F.col("vendor_code").alias("_vendor_code"),
        F.col("with_vendor").alias("_with_vendor"),
    )
