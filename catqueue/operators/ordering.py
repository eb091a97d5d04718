"""Gap-free row numbers within groups, without one task per group.

``row_number()`` over ``Window.partitionBy(group)`` sends each group to a
single task, and one profile may hold a third of all rows. Here the rows
are globally range-sorted (balanced across tasks by sampling), stored with
their positions so every use sees the same order, and numbered
from a table of one row per (partition, group): the group's rows in
earlier partitions and its first position in this one. That table is
bounded by the partition and group counts, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catqueue.workspace import stored


def number_rows(df: DataFrame, group: list[str], order: list[Column], name: str = "row_no") -> DataFrame:
    """Add ``name`` = 1, 2, … within each ``group`` following ``order``."""
    keys = [F.col(g).asc_nulls_first() for g in group] + order
    ranked = stored(
        df.orderBy(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()), "ordered",
    )
    # position of each row inside its (sorted) partition
    ranked = ranked.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # one row per (partition, group): a group's rows are contiguous in the
    # global order, so this table has at most partitions + groups rows
    runs = ranked.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_p0"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("_pid").alias("_rpid"), *[F.col(g).alias(f"_rg{i}") for i, g in enumerate(group)], "_p0",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
    )
    runs = stored(runs, "runs")
    cond = F.col("_pid") == F.col("_rpid")
    for i, g in enumerate(group):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_rg{i}"))
    out = ranked.join(runs, cond)
    return out.select(*df.columns, (F.col("_off") + F.col("_pos") - F.col("_p0") + 1).alias(name))


def report_order() -> list[Column]:
    """Picklist order: catalog language, item id, then bib and vendor."""
    return [
        F.col("language").asc_nulls_first(),
        F.col("item_id").asc_nulls_first(),
        F.col("bib_id").asc_nulls_first(),
        F.col("vendor_code").asc_nulls_first(),
    ]
