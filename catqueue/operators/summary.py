"""Backlog size and age by language and treemap group.

The weekly backlog profile counts uncataloged items (status 22, holdings
without a call number, bib not marked done by a local 902$a) per catalog
language, with the oldest item and the range of the local 904$e dates. It
applies no location, ISBN, barcode or suppression test. Items are summed up per
holdings record before they meet their bibs, and facts of bibs are joined to
the bibs, so neither a hot record nor a hot language weighs on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqueue import params
from catqueue.functions.dates import days_until, whole_years
from catqueue.operators import holdings, local_fields
from catqueue.operators.sizing import broadcast_if_small
from catqueue.sources.catalog import Catalog


def language_groups(spark: SparkSession, groups: dict[str, str] | None = None) -> DataFrame:
    groups = params.LANGUAGE_GROUPS if groups is None else groups
    return spark.createDataFrame(list(groups.items()), "lang string, group string")


def treemap_bibs(cat: Catalog, languages: list[str] | None = None) -> DataFrame:
    """Bibs of the treemap: no 902$a, language among the groups' codes."""
    languages = list(params.LANGUAGE_GROUPS) if languages is None else languages
    return local_fields.drop_marked(cat.bib_text.where(F.col("language").isin(*languages)), cat.bib_field)


def treemap_backlog(cat: Catalog, languages: list[str] | None = None) -> DataFrame:
    """Backlog rows of the treemap's bibs."""
    return holdings.backlog_rows(cat, bibs=treemap_bibs(cat, languages))


def backlog_by_language(cat: Catalog, as_of: dt.date, languages: list[str] | None = None) -> DataFrame:
    """One row per language: total rows, 904$e range, oldest item and its age."""
    f904 = local_fields.first_subfield(cat.bib_field, "904", "e").where(F.col("value") != "")
    bibs = treemap_bibs(cat, languages).join(f904.withColumnRenamed("value", "f904"), "bib_id", "left")
    agg = holdings.backlog_records(cat, bibs).groupBy(F.col("language").alias("lang")).agg(
        F.sum("rows").alias("total"),
        F.max("f904").alias("max904"),
        F.min("f904").alias("min904"),
        F.min("oldest").alias("_oldest"),
    )
    maxdate = F.to_date("_oldest")
    return agg.select(
        "lang", "total", "max904", "min904",
        F.date_format("_oldest", "yyyyMMdd").alias("mincre"),
        F.lit(as_of.strftime("%Y%m%d")).alias("today"),
        days_until(maxdate, as_of).alias("max_age_in_days"),
        maxdate.alias("maxdate"),
    )


def backlog_age(cat: Catalog, as_of: dt.date) -> DataFrame:
    rows = holdings.backlog_records(cat, treemap_bibs(cat))
    agg = rows.groupBy(F.col("language").alias("lang")).agg(F.min("oldest").alias("_oldest"))
    maxdate = F.to_date("_oldest")
    days = days_until(maxdate, as_of)
    return agg.select(
        "lang", maxdate.alias("maxdate"), F.date_format(maxdate, "yyyyMMdd").alias("mincre"),
        days.alias("age_days"), whole_years(days).alias("age_years"),
    )


def treemap_leaves(cat: Catalog, as_of: dt.date, groups: dict[str, str] | None = None) -> DataFrame:
    """value, lang, group, age (whole years) and maxdate ('yyyy-MM-dd') per language."""
    spark = cat.item.sparkSession
    mapping = language_groups(spark, groups)
    rows = holdings.backlog_records(cat, treemap_bibs(cat, list(groups or params.LANGUAGE_GROUPS)))
    agg = rows.groupBy(F.col("language").alias("lang")).agg(F.sum("rows").alias("value"), F.min("oldest").alias("_oldest"))
    oldest = F.to_date("_oldest")
    return agg.join(broadcast_if_small(mapping), "lang").select(
        "value", "lang", "group",
        whole_years(days_until(oldest, as_of)).alias("age"),
        F.date_format(oldest, "yyyy-MM-dd").alias("maxdate"),
    )


def treemap_rollup(leaves: DataFrame) -> DataFrame:
    """Leaves (group, lang) and group totals: summed value, greatest age."""
    rolled = leaves.rollup("group", "lang").agg(
        F.sum("value").cast("long").alias("value"),
        F.max("age").alias("age"),
        F.grouping_id().alias("_gid"),
    )
    return rolled.where(F.col("_gid") < 3).select(
        F.when(F.col("_gid") == 0, F.lit("lang")).otherwise(F.lit("group")).alias("level"),
        "group", "lang", "value", "age",
    )


def treemap_json(leaves: DataFrame) -> DataFrame:
    """(lang, json) with keys value, lang, group, age, maxdate in that order."""
    return leaves.select(
        "lang", F.to_json(F.struct("value", "lang", "group", "age", "maxdate")).alias("json")
    )
