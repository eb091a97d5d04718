"""The verdict cache: freshness, lookup worklist, warm verdicts and upsert.

A verdict is cached per (item_id, ISBN key, rule): the ISBN key is the
cleaned ISBN or 'none', and the rule is the profile's member rule, so two
profiles that judge an item differently never overwrite each other. A
cached verdict is fresh while the absolute distance between its date and the
run date is under ``max_age`` days; dates in the future count by distance
too. The cache is never evicted and never rewritten in place: each run
writes a new snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catqueue import schemas
from catqueue.functions.text import empty_to_null, isbn_key
from catqueue.operators import classify
from catqueue.operators.holdings import IN_PROCESS, no_call_number
from catqueue.sources.catalog import Catalog

CACHE_KEY = ["item_id", "isbn", "rule"]
CACHE_COLUMNS = [f.name for f in schemas.VERDICT_CACHE.fields]
DEFAULT_MAX_AGE = 30
RECORD_COLUMNS = ["lang", "cat_lang", "elvi", "oclcnum", "callno", "pcc", "lc_copy"]


def distinct_cache(cache: DataFrame) -> DataFrame:
    """One row per key (rows equal in the key are copies)."""
    return cache.dropDuplicates(CACHE_KEY)


def mark_freshness(cands: DataFrame, cache: DataFrame, as_of: dt.date,
                   max_age: int = DEFAULT_MAX_AGE) -> DataFrame:
    """Add ``cache_isbn``, ``state`` (new, stale, fresh) and the cached row as ``c_*``."""
    cached = distinct_cache(cache).select(
        F.col("item_id"), F.col("isbn").alias("cache_isbn"), F.col("rule"),
        F.lit(True).alias("_hit"),
        *[F.col(c).alias(f"c_{c}") for c in CACHE_COLUMNS if c not in CACHE_KEY],
    )
    keyed = cands.withColumn("cache_isbn", isbn_key(F.col("clean_isbn")))
    joined = keyed.join(cached, ["item_id", "cache_isbn", "rule"], "left")
    age = F.abs(F.datediff(F.col("c_date"), F.lit(as_of)))
    state = (
        F.when(F.col("_hit").isNull(), F.lit("new"))
        .when(age >= max_age, F.lit("stale"))
        .otherwise(F.lit("fresh"))
    )
    return joined.withColumn("state", state).drop("_hit")


def lookup_worklist(marked: DataFrame) -> DataFrame:
    """Distinct (id_type, id) that new or stale candidates with an ISBN need."""
    return (
        marked.where(F.col("state").isin("new", "stale") & F.col("clean_isbn").isNotNull())
        .select("id_type", F.col("clean_isbn").alias("id"))
        .distinct()
    )


_RECORD_SOURCE = {
    "lang": "r_rec_lang", "cat_lang": "r_cat_lang", "elvi": "r_elvi",
    "oclcnum": "r_oclcnum", "callno": "r_callno", "lit": "r_lit_form",
}


def warm_verdicts(marked: DataFrame, latest: DataFrame) -> DataFrame:
    """Every candidate with exactly one verdict for this run.

    Fresh candidates take the cached verdict and record columns ('' read as
    unknown) with ``source`` 'cache'; new and stale ones are classified from
    their newest response with ``source`` 'lookup'. Only new and stale
    candidates are matched to responses, in a single join. The verdict's
    record columns are ``v_lang``, ``v_cat_lang``, ``v_elvi``,
    ``v_oclcnum``, ``v_callno``, ``v_lit``, ``v_pcc`` and ``v_lc_copy``.
    """
    fresh = F.col("state") == "fresh"
    looked = lookup_verdicts(marked, latest, lookup=~fresh)
    replaced = {
        "source": F.when(fresh, F.lit("cache")).otherwise(F.lit("lookup")),
        "outcome": F.when(~fresh, F.col("outcome")),
        "guess": F.when(fresh, empty_to_null(F.col("c_guess"))).otherwise(F.col("guess")),
        **{f"v_{c}": F.when(fresh, empty_to_null(F.col(f"c_{c}"))).otherwise(F.col(f"v_{c}"))
           for c in [*RECORD_COLUMNS, "lit"]},
    }
    return looked.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in looked.columns])


def lookup_verdicts(cands: DataFrame, latest: DataFrame, lookup: Column | None = None) -> DataFrame:
    """Candidates classified from their newest response, with ``source``
    'lookup' and the verdict's record columns ``v_*`` (NULL without a found
    record; pcc and lc_copy are 'no' then). ``lookup`` limits which rows
    are matched to responses (see :func:`classify.enrich`)."""
    looked = classify.verdict(classify.enrich(cands, latest, lookup))
    found = F.col("outcome") == "found"
    return looked.select(
        "*",
        F.lit("lookup").alias("source"),
        *[F.when(found, F.col(src)).alias(f"v_{c}") for c, src in _RECORD_SOURCE.items()],
        F.col("pcc").alias("v_pcc"),
        F.col("lc_copy").alias("v_lc_copy"),
    )


def upsert_rows(classified: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """Today's cache rows: one per new or stale key whose outcome is known.
    ``as_of`` dates the verdicts.

    ``classified`` are new/stale candidates after :func:`classify.verdict`.
    Failed and malformed keys produce no row, so their old row survives.
    """
    found = F.col("outcome") == "found"
    known = classified.where(
        F.col("state").isin("new", "stale") & F.col("outcome").isin("found", "not_found", "no_isbn")
    )

    def rec(src: str) -> Column:
        return F.when(found, F.coalesce(F.col(src), F.lit(""))).otherwise(F.lit(""))

    values = F.struct(
        rec("r_rec_lang").alias("lang"),
        F.coalesce(F.col("guess"), F.lit("")).alias("guess"),
        rec("r_elvi").alias("elvi"),
        rec("r_lit_form").alias("lit"),
        rec("r_oclcnum").alias("oclcnum"),
        rec("r_callno").alias("callno"),
        F.col("pcc").alias("pcc"),
        F.col("lc_copy").alias("lc_copy"),
        rec("r_cat_lang").alias("cat_lang"),
        F.lit(as_of).alias("date"),
    )
    rows = known.select(
        "item_id", F.col("cache_isbn").alias("isbn"), "rule", values.alias("v")
    ).groupBy(*CACHE_KEY).agg(F.min("v").alias("v"))
    return rows.select(
        "item_id", "v.lang", "v.guess", "isbn", "v.elvi", "v.lit", "v.oclcnum",
        "v.date", "v.callno", "v.pcc", "v.lc_copy", "rule", "v.cat_lang",
    )


def upsert(cache: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Next cache: old rows whose key was not re-verdicted, plus today's rows."""
    kept = distinct_cache(cache).join(new_rows.select(*CACHE_KEY), CACHE_KEY, "left_anti")
    return kept.select(*CACHE_COLUMNS).unionByName(new_rows.select(*CACHE_COLUMNS))


def cache_report(cache: DataFrame, as_of: dt.date, max_age: int = DEFAULT_MAX_AGE) -> DataFrame:
    """Cache rows by rule, freshness at the run date and future dating."""
    days = F.datediff(F.col("date"), F.lit(as_of))
    return (
        cache.select(
            "rule", "item_id", "guess",
            F.when(F.abs(days) < max_age, "fresh").otherwise("stale").alias("state"),
            (days > 0).alias("future"),
        )
        .groupBy("rule", "state", "future")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("item_id").alias("items"),
            F.sum(F.when(F.col("guess") == "", 1).otherwise(0)).cast("long").alias("unknown"),
        )
    )


def rebuilt_rows(cands: DataFrame, facts: DataFrame, as_of: dt.date) -> DataFrame:
    """Cache rows made anew from landed responses, for a cache that was lost.

    Each candidate key with an ISBN takes its newest response up to ``as_of``
    that was found or not found, dated by its fetch; later failures do not hide
    it. Keys without such a response get no row.
    """
    usable = facts.where(F.col("outcome").isin("found", "not_found") & (F.to_date("fetched_at") <= F.lit(as_of)))
    keys = cands.where(F.col("clean_isbn").isNotNull()).select("item_id", "clean_isbn", "rule", "id_type").distinct()
    answered = classify.enrich(keys, classify.latest_from_facts(usable)).where(F.col("r_outcome").isNotNull())
    # a key has one row per id type that its profiles look it up by
    newest = Window.partitionBy("item_id", "clean_isbn", "rule").orderBy(F.desc("r_fetched_at"), "id_type")
    answered = answered.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n")
    judged = classify.verdict(answered).withColumns({"state": F.lit("new"), "cache_isbn": F.col("clean_isbn")})
    return upsert_rows(judged, F.to_date("r_fetched_at"))


def verdict_yield(cache: DataFrame, cat: Catalog) -> DataFrame:
    """What became of the items of cached verdicts, per rule and guess: gone,
    cataloged, still waiting (In Process) or moved on without a call number."""
    items = cat.item.select("item_id", "mfhd_id").join(
        cat.mfhd_master.select("mfhd_id", no_call_number(F.col("normalized_call_no")).alias("open")), "mfhd_id")
    waiting = cat.item_status.where(F.col("item_status") == IN_PROCESS).select("item_id", F.lit(True).alias("waits")).distinct()
    # few verdicts an item: counted per item before the catalog joins
    verdicts = cache.groupBy("item_id", "rule", "guess").agg(F.count(F.lit(1)).alias("n"))
    fate = (
        F.when(F.col("open").isNull(), "gone").when(~F.col("open"), "cataloged")
        .when(F.col("waits"), "waiting").otherwise("moved")
    )
    followed = verdicts.join(items, "item_id", "left").join(waiting, "item_id", "left").withColumn("fate", fate)
    counts = [F.sum(F.when(F.col("fate") == f, F.col("n")).otherwise(0)).alias(f) for f in ("gone", "cataloged", "waiting", "moved")]
    decided = F.col("cataloged") + F.col("waiting")
    return followed.groupBy("rule", "guess").agg(F.sum("n").alias("verdicts"), *counts).withColumn(
        "cataloged_rate", F.when(decided > 0, F.col("cataloged") / decided))
