"""The weekly backlog profile: dated snapshot plus treemap leaves by group."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqueue.functions.dates import whole_years
from catqueue.operators import summary
from catqueue.operators.sizing import broadcast_if_small
from catqueue.sources import sinks
from catqueue.sources.catalog import Catalog


def leaves_from_summary(snapshot: DataFrame, spark: SparkSession,
                        groups: dict[str, str] | None = None) -> DataFrame:
    """Treemap leaves from the per-language summary (no second catalog scan)."""
    mapping = broadcast_if_small(summary.language_groups(spark, groups))
    return snapshot.join(mapping, "lang").select(
        F.col("total").alias("value"), "lang", "group",
        whole_years(F.col("max_age_in_days")).alias("age"),
        F.date_format("maxdate", "yyyy-MM-dd").alias("maxdate"),
    )


def backlog_treemap(spark: SparkSession, cat: Catalog, as_of: dt.date, out: str) -> DataFrame:
    """Write the dated snapshot and the treemap JSON; return the leaves."""
    run_date = as_of.strftime("%Y%m%d")
    sinks.write_snapshot(summary.backlog_by_language(cat, as_of), f"{out}/snapshots")
    snapshot = sinks.read_snapshot(spark, f"{out}/snapshots", run_date)
    leaves = leaves_from_summary(snapshot, spark)
    sinks.write_treemap_json(summary.treemap_json(leaves), f"{out}/treemap")
    return leaves
