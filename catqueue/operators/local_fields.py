"""Local MARC fields of catalog bibs (the long ``bib_field`` table).

The catalog exposes these through stored functions; here each is a grouped
aggregate joined back by ``bib_id``. ``min_by(value, seq)`` is computed
partially on every task before the shuffle, so a bib with many fields or a
skewed bib costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_subfield(bib_field: DataFrame, tag: str, code: str | None) -> DataFrame:
    """(bib_id, value): the value of the bib's lowest-``seq`` ``tag``/``code`` row.

    ``code=None`` selects control fields (008), which have no subfield code.
    Exact duplicate rows share a ``seq`` and a value, so they count once.
    """
    rows = bib_field.where(F.col("tag") == tag)
    rows = rows.where(F.col("code").isNull() if code is None else F.col("code") == code)
    return rows.groupBy("bib_id").agg(F.min_by("value", "seq").alias("value"))


def subfield_lookup(bibs: DataFrame, bib_field: DataFrame, tag: str = "904", code: str = "e") -> DataFrame:
    """Every bib with its first ``tag``$``code`` value; '' and absent give NULL.

    Never adds or drops bibs (a left join on a one-row-per-bib aggregate).
    """
    first = first_subfield(bib_field, tag, code).select(
        "bib_id", F.when(F.col("value") == "", None).otherwise(F.col("value")).alias("value")
    )
    return bibs.select("bib_id").join(first, "bib_id", "left")


def publication_place(bib_field: DataFrame) -> DataFrame:
    """(bib_id, pub_place): 008 positions 15-17 of the bib's first 008.

    Blanks are kept; a short 008 gives what exists from position 15.
    """
    first = first_subfield(bib_field, "008", None)
    return first.select("bib_id", F.substring("value", 16, 3).alias("pub_place"))


def marked_bibs(bib_field: DataFrame, tag: str = "902", code: str = "a") -> DataFrame:
    """Bibs whose first ``tag``$``code`` is not '' (already handled locally)."""
    return first_subfield(bib_field, tag, code).where(F.col("value") != "").select("bib_id")


def drop_marked(df: DataFrame, bib_field: DataFrame, tag: str = "902", code: str = "a") -> DataFrame:
    """Keep rows of bibs without a non-empty first ``tag``$``code``."""
    return df.join(marked_bibs(bib_field, tag, code), "bib_id", "left_anti")
