"""Count-history files in the legacy text layout.

Each line is ``yyyyMMdd,count,profile``. Some files start with the header
``Date,Count,Hold`` and some do not, so the header is recognized by its
content rather than by position: a line whose count field is not a number
and whose date field is the heading is not a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqueue import schemas

HEADINGS = ("Date", "Count", "Hold")


def read_history_text(spark: SparkSession, path: str) -> DataFrame:
    """Typed (date, count, profile) rows from a folder or glob of history files."""
    raw = spark.read.schema(schemas.HISTORY_TEXT).option("header", "false").csv(path)
    data = raw.where(~((F.col("date") == HEADINGS[0]) & (F.col("count") == HEADINGS[1])))
    return data.select(
        F.to_date("date", "yyyyMMdd").alias("date"),
        F.col("count").cast("long").alias("count"),
        F.col("profile"),
    )
