"""The daily picklist job and its two halves (extract, then lookup).

One plan covers every profile: the catalog is scanned once, candidates are
routed to all profiles, checked against the verdict cache, and only new or
stale ones are joined to the newest landed responses. The per-candidate
verdicts are written once to the run folder; the picklist files, the next
cache snapshot and the returned rows all read that table, so the expensive
part of the plan runs once and its lineage is cut. Tables that a run needs only
on its way are deleted when it ends.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqueue.operators import cache as cache_ops
from catqueue.operators import classify, holdings, ordering, routing
from catqueue.operators import picklist as pick
from catqueue.operators.sizing import broadcast_if_small
from catqueue.sources import sinks, versions
from catqueue.sources.catalog import Catalog
from catqueue.workspace import temporary_tables


@dataclass(frozen=True)
class PicklistRun:
    picklist: DataFrame   # report rows of every profile run
    lines: DataFrame      # (profile, line_no, line) as written
    csv_path: str         # folder with one sub-folder and file per profile
    cache_path: str       # the new cache snapshot


def select_profiles(profiles: DataFrame, profile: str | None) -> DataFrame:
    """All profiles, or the one named; an unknown name is an error."""
    if profile is None:
        return profiles
    one = profiles.where(F.col("profile") == profile)
    if one.limit(1).count() == 0:
        raise ValueError(f"unknown profile: {profile!r}")
    return one


def picklist_lines(picklist: DataFrame, profiles: DataFrame, as_of: dt.date) -> DataFrame:
    """Every line of every profile's CSV: header first, rows in report order."""
    order = [
        F.col("_language").asc_nulls_first(), F.col("item_id").asc_nulls_first(),
        F.col("bib_id").asc_nulls_first(), F.col("_vendor_code").asc_nulls_first(),
    ]
    numbered = ordering.number_rows(picklist, ["profile"], order)
    data = numbered.select(
        "profile", (F.col("row_no") + 1).alias("line_no"),
        sinks.picklist_line(F.col("_with_vendor")).alias("line"),
    )
    return sinks.picklist_header(profiles, as_of).unionByName(data)


def run_picklists(spark: SparkSession, cands: DataFrame, profiles: DataFrame,
                  responses: DataFrame | None, cache: DataFrame, as_of: dt.date, out: str,
                  max_age: int = cache_ops.DEFAULT_MAX_AGE, facts: DataFrame | None = None) -> PicklistRun:
    """Classify candidates with the warm cache, write picklists and the next cache.

    Responses come either raw (``responses``, parsed here) or as facts
    stored at ingest (``facts``, see ``sources.responses.ingest_responses``).
    """
    with temporary_tables():
        return _run(spark, cands, profiles, responses, cache, as_of, out, max_age, facts)


def _run(spark: SparkSession, cands: DataFrame, profiles: DataFrame, responses: DataFrame | None,
         cache: DataFrame, as_of: dt.date, out: str, max_age: int, facts: DataFrame | None) -> PicklistRun:
    latest = classify.latest_from_facts(facts) if facts is not None else classify.latest_responses(responses)
    marked = cache_ops.mark_freshness(cands, cache, as_of, max_age)
    verdicts = cache_ops.warm_verdicts(marked, latest)
    verdicts.write.mode("overwrite").parquet(f"{out}/verdicts")
    v = spark.read.parquet(f"{out}/verdicts")

    picklist = pick.project(pick.apply_policy(v))
    picklist_lines(picklist, profiles, as_of).write.mode("overwrite").parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    sinks.write_lines(lines, f"{out}/picklists")

    new_rows = cache_ops.upsert_rows(v.where(F.col("source") == "lookup"), as_of)
    store = versions.CacheStore(spark, f"{out}/cache")
    cache_path = store.write(cache_ops.upsert(cache, new_rows))
    return PicklistRun(picklist.select(*pick.PICKLIST_COLUMNS), lines, f"{out}/picklists", cache_path)


def daily_picklists(spark: SparkSession, cat: Catalog, profiles: DataFrame, responses: DataFrame,
                    cache: DataFrame, as_of: dt.date, out: str, profile: str | None = None,
                    first: int = 0, last: int = 0,
                    max_age: int = cache_ops.DEFAULT_MAX_AGE, facts: DataFrame | None = None) -> PicklistRun:
    """The picklist job: all profiles, or one profile and an optional item range."""
    chosen = select_profiles(profiles, profile)
    with temporary_tables():
        cands = holdings.in_item_range(routing.candidates(cat, chosen), first, last)
        return _run(spark, cands, chosen, responses, cache, as_of, out, max_age, facts)


# --- extract and lookup as separate runs ------------------------------------

def candidate_projection(cands: DataFrame) -> DataFrame:
    """The reported catalog columns of each candidate row."""
    vendor = F.col("with_vendor")
    return cands.select(
        "profile", "language", "item_id", "bib_id",
        F.col("clean_isbn").alias("isbn"), "title_brief", "title", "location_name", "create_date",
        "bib_format",
        F.when(vendor, F.col("pub_place")).alias("pub_place"),
        F.when(vendor, F.col("vendor_code")).alias("vendor_code"),
    )


def extract_candidates(spark: SparkSession, cat: Catalog, profiles: DataFrame, path: str) -> DataFrame:
    """Stage every profile's candidates under ``path`` and return them as read back."""
    staged = candidate_projection(routing.candidates(cat, profiles)).drop("title_brief")
    names = [r[0] for r in profiles.select("profile").collect()]
    sinks.write_stage(staged, names, path)
    return sinks.read_stage(spark, path)


def staged_candidates(spark: SparkSession, path: str, profiles: DataFrame) -> DataFrame:
    """Read a stage back as candidate rows carrying their profile's settings."""
    staged = sinks.read_stage(spark, path)
    attrs = broadcast_if_small(profiles.select(*routing.PROFILE_ATTRS))
    return staged.join(attrs, "profile").withColumnRenamed("isbn", "clean_isbn")


def staged_lookup(spark: SparkSession, stage_path: str, profiles: DataFrame, responses: DataFrame,
                  cache: DataFrame, as_of: dt.date, out: str,
                  max_age: int = cache_ops.DEFAULT_MAX_AGE) -> PicklistRun:
    """The lookup half alone, from a stage written by :func:`extract_candidates`."""
    cands = staged_candidates(spark, stage_path, profiles)
    return run_picklists(spark, cands, profiles, responses, cache, as_of, out, max_age)
