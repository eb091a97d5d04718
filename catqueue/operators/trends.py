"""Picklist count history: counts, appends and sparkline scaling.

The history is an append-only series of (date, count, profile) with an
append sequence number ``run_seq``. Same-day reruns and restored rows are
separate points; the latest point is the one with the greatest date, ties
going to the greatest ``run_seq``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catqueue import params
from catqueue.operators.sizing import broadcast_if_small


def picklist_counts(picklist: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rows per profile; profiles with an empty picklist count 0."""
    counts = picklist.groupBy("profile").agg(F.count(F.lit(1)).alias("count"))
    return profiles.select("profile").join(counts, "profile", "left").select(
        "profile", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def new_history_rows(history: DataFrame, counts: DataFrame, as_of: dt.date) -> DataFrame:
    """Today's (date, count, profile) rows not already in the history, with
    ``run_seq`` continuing the table's maximum in ascending profile order."""
    today = counts.select(F.lit(as_of).alias("date"), "count", "profile")
    fresh = today.join(history.select("date", "count", "profile"), ["date", "count", "profile"], "left_anti")
    top = history.agg(F.max("run_seq")).first()[0]
    base = -1 if top is None else int(top)
    seq = F.row_number().over(Window.orderBy("profile"))
    return fresh.select("date", "count", "profile", (F.lit(base) + seq).cast("long").alias("run_seq"))


def trend_scale(history: DataFrame, width: int = params.SPARK_WIDTH,
                height: int = params.SPARK_HEIGHT) -> DataFrame:
    """Add sparkline x (dates over [0, width-2]) and y (counts, height-4 at the
    lowest to 0 at the highest). A constant series maps to x 0 or y height-4."""
    xmax, ymax = float(width - 2), float(height - 4)
    bounds = history.groupBy("profile").agg(
        F.min("date").alias("_d0"), F.max("date").alias("_d1"),
        F.min("count").alias("_c0"), F.max("count").alias("_c1"),
    )
    j = history.join(broadcast_if_small(bounds), "profile")
    dspan = F.datediff("_d1", "_d0")
    cspan = F.col("_c1") - F.col("_c0")
    x = F.when(dspan == 0, F.lit(0.0)).otherwise(
        F.lit(xmax) * F.datediff("date", "_d0").cast("double") / dspan.cast("double")
    )
    y = F.when(cspan == 0, F.lit(ymax)).otherwise(
        F.lit(ymax) - F.lit(ymax) * (F.col("count") - F.col("_c0")).cast("double") / cspan.cast("double")
    )
    return j.select("profile", "date", "count", "run_seq", x.alias("x"), y.alias("y"))


def trend_latest(history: DataFrame) -> DataFrame:
    """The last point of each profile's series."""
    pick = F.max_by(F.struct("date", "count", "run_seq"), F.struct("date", "run_seq"))
    return history.groupBy("profile").agg(pick.alias("p")).select("profile", "p.date", "p.count", "p.run_seq")


def mark_latest(scaled: DataFrame, latest: DataFrame) -> DataFrame:
    tag = latest.select("run_seq", F.lit(True).alias("_latest"))
    return scaled.join(tag, "run_seq", "left").select(
        *scaled.columns, F.coalesce("_latest", F.lit(False)).alias("latest")
    )


def quarterly_trends(history: DataFrame) -> DataFrame:
    """Each profile's last, lowest and highest count per calendar quarter, with
    its band in the quarter's stack (profiles upon each other by name).

    Every profile has a row for every quarter of the history. Of several counts
    on one date only the last appended one is a point.
    """
    points = history.groupBy("profile", "date").agg(F.max_by("count", "run_seq").alias("n"))
    seen = points.groupBy("profile", F.trunc("date", "quarter").alias("quarter")).agg(
        F.max_by("n", "date").alias("count"), F.min("n").alias("low"), F.max("n").alias("high"))
    span = history.agg(F.trunc(F.min("date"), "quarter").alias("first"), F.trunc(F.max("date"), "quarter").alias("last")).first()
    quarters = F.sequence(*[F.lit(day).cast("date") for day in span], F.expr("INTERVAL 3 MONTHS"))
    grid = history.select("profile").distinct().select("profile", F.explode(quarters).alias("quarter"))
    height = F.coalesce("count", F.lit(0))
    top = F.sum(height).over(Window.partitionBy("quarter").orderBy("profile"))
    return grid.join(seen, ["profile", "quarter"], "left").select(
        "quarter", "profile", "count", "low", "high", (top - height).alias("stack_from"), top.alias("stack_to"))
