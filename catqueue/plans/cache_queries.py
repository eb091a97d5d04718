"""Named queries about the verdict cache and the lookup worklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqueue.operators import cache as cache_ops
from catqueue.operators import classify, lifetimes, likelihood, ordering, routing
from catqueue.plans.inputs import AS_OF, MAX_AGE, Inputs
from catqueue.sources import responses, versions
from catqueue.plans.sql_common import CANDIDATES_CTE, with_ctes
from catqueue.workspace import run_dir, stored

#: An hour of lookups at 2.25 seconds each.
DAILY_LOOKUPS = 1600


def _marked(spark: SparkSession, base: str) -> tuple[Inputs, DataFrame]:
    inp = Inputs(spark, base)
    cands = routing.candidates(inp.cat, inp.profiles)
    return inp, cache_ops.mark_freshness(cands, inp.cache, AS_OF, MAX_AGE)


def cache_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Each candidate marked new, stale or fresh against the cache."""
    _, m = _marked(spark, base)
    fresh = F.col("state") == "fresh"
    return m.select(
        "profile", "item_id", "bib_id", "state",
        F.when(fresh, F.col("c_guess")).alias("cached_guess"), F.col("c_date").alias("cache_date"),
    )


def cache_state_mix(spark: SparkSession, base: str) -> DataFrame:
    """Candidates per profile and cache state, with distinct keys and ISBNs."""
    _, m = _marked(spark, base)
    return m.groupBy("profile", "state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("item_id", "cache_isbn").alias("keys"),
        F.count("clean_isbn").alias("with_isbn"),
    )


def lookup_worklist(spark: SparkSession, base: str) -> DataFrame:
    """Distinct identifiers that today's run must look up."""
    _, m = _marked(spark, base)
    return cache_ops.lookup_worklist(m)


def approx_lookup_isbns(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of today's lookup identifiers per id type (1% error)."""
    _, m = _marked(spark, base)
    need = m.where(F.col("state").isin("new", "stale") & F.col("clean_isbn").isNotNull())
    return need.groupBy("id_type").agg(
        F.approx_count_distinct("clean_isbn", 0.01).cast("double").alias("estimate")
    )


def verdict_union(spark: SparkSession, base: str) -> DataFrame:
    """Exactly one verdict per candidate: fresh from the cache, the rest looked up."""
    inp, m = _marked(spark, base)
    v = cache_ops.warm_verdicts(m, classify.latest_responses(inp.responses))
    return v.select("profile", "item_id", "bib_id", "source", "guess")


def cache_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The next cache, written as a new snapshot and read back."""
    inp, m = _marked(spark, base)
    looked = classify.verdict(
        classify.enrich(m.where(F.col("state") != "fresh"), classify.latest_responses(inp.responses))
    )
    today = stored(cache_ops.upsert_rows(looked, AS_OF), "verdicts")  # read as replacements and as new rows
    nxt = cache_ops.upsert(inp.cache, today)
    store = versions.CacheStore(spark, run_dir(spark, "cache"))
    store.write(nxt)
    return store.read()


def cache_lifetime_replay(spark: SparkSession, base: str) -> DataFrame:
    """What several cache lifetimes would have spared and hidden in earlier years."""
    return lifetimes.replay_lifetimes(Inputs(spark, base).verdict_log)


def stale_cache_report(spark: SparkSession, base: str) -> DataFrame:
    """Cache rows by rule, freshness and future dating at the run date."""
    return cache_ops.cache_report(Inputs(spark, base).cache, AS_OF, MAX_AGE)


def cache_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """A lost cache made anew from landed lookups, written as a snapshot."""
    inp = Inputs(spark, base)
    facts = responses.with_members(responses.response_facts(inp.responses, distinct=False))
    store = versions.CacheStore(spark, run_dir(spark, "cache"))
    store.write(cache_ops.rebuilt_rows(routing.candidates(inp.cat, inp.profiles), facts, AS_OF))
    return store.read()


def picklist_yield(spark: SparkSession, base: str) -> DataFrame:
    """What became of the items of every cached verdict."""
    inp = Inputs(spark, base)
    return cache_ops.verdict_yield(inp.cache, inp.cat)


def lookup_priority_worklist(spark: SparkSession, base: str, daily_quota: int = DAILY_LOOKUPS) -> DataFrame:
    """Every identifier to look up with a run day, likely member copy first."""
    inp, m = _marked(spark, base)
    wanted = m.where((F.col("state") != "fresh") & F.col("clean_isbn").isNotNull()).select(
        "bib_id", "id_type", F.col("clean_isbn").alias("id"), "rule")
    likely = likelihood.identifier_likelihood(wanted, inp.verdict_log, likelihood.bib_facts(inp.cat), AS_OF)
    return likelihood.schedule_lookups(likely, AS_OF, daily_quota)


# --- result SQL (DuckDB) stating what the queries above return ----------

_MARKED_CAND = """,
vc AS (SELECT DISTINCT ON (item_id, isbn, rule) * FROM verdict_cache),
mk AS (
  SELECT c.*, coalesce(c.clean_isbn, 'none') AS cache_isbn, v.guess AS c_guess, v.date AS c_date,
         CASE WHEN v.item_id IS NULL THEN 'new'
              WHEN abs(date_diff('day', v.date, DATE '2024-02-01')) >= 30 THEN 'stale'
              ELSE 'fresh' END AS state
  FROM cand c LEFT JOIN vc v
    ON v.item_id = c.item_id AND v.isbn = coalesce(c.clean_isbn, 'none') AND v.rule = c.rule
)"""

CACHE_FRESHNESS_SQL = with_ctes(CANDIDATES_CTE, _MARKED_CAND[1:]) + """
SELECT profile, item_id, bib_id, state, CASE WHEN state = 'fresh' THEN c_guess END AS cached_guess,
       c_date AS cache_date
FROM mk
"""

LOOKUP_WORKLIST_SQL = with_ctes(CANDIDATES_CTE, _MARKED_CAND[1:]) + """
SELECT DISTINCT id_type, clean_isbn AS id FROM mk
WHERE state IN ('new', 'stale') AND clean_isbn IS NOT NULL
"""

CACHE_STATE_MIX_SQL = with_ctes(CANDIDATES_CTE, _MARKED_CAND[1:]) + """
SELECT profile, state, count(*) AS rows, count(DISTINCT (item_id, cache_isbn)) AS keys,
       count(clean_isbn) AS with_isbn
FROM mk GROUP BY profile, state
"""

STALE_CACHE_REPORT_SQL = """
SELECT rule, state, future, count(*) AS rows, count(DISTINCT item_id) AS items,
       sum(CASE WHEN guess = '' THEN 1 ELSE 0 END)::BIGINT AS unknown
FROM (SELECT *, date_diff('day', DATE '2024-02-01', date) AS d,
             CASE WHEN abs(date_diff('day', DATE '2024-02-01', date)) < 30 THEN 'fresh' ELSE 'stale' END AS state,
             date_diff('day', DATE '2024-02-01', date) > 0 AS future
      FROM verdict_cache)
GROUP BY rule, state, future
"""

PICKLIST_YIELD_SQL = """
WITH fates AS (
  SELECT v.rule, v.guess,
         CASE WHEN m.mfhd_id IS NULL THEN 'gone' WHEN coalesce(m.normalized_call_no, '') <> '' THEN 'cataloged'
              WHEN v.item_id IN (SELECT item_id FROM item_status WHERE item_status = 22) THEN 'waiting' ELSE 'moved' END AS fate
  FROM verdict_cache v LEFT JOIN item i ON i.item_id = v.item_id LEFT JOIN mfhd_master m ON m.mfhd_id = i.mfhd_id
)
SELECT rule, guess, count(*), count(*) FILTER (fate = 'gone'), count(*) FILTER (fate = 'cataloged') AS c,
       count(*) FILTER (fate = 'waiting') AS w, count(*) FILTER (fate = 'moved'), CASE WHEN c + w > 0 THEN c / (c + w) END
FROM fates GROUP BY rule, guess
"""

CACHE_REBUILD_SQL = with_ctes(CANDIDATES_CTE) + """,
usable AS (
  SELECT DISTINCT ON (c.item_id, c.clean_isbn, c.rule) c.item_id, c.clean_isbn, c.rule, f.*, f.outcome = 'found' AS is_found
  FROM cand c JOIN response_facts f ON f.id_type = c.id_type AND f.id = c.clean_isbn
  WHERE f.outcome IN ('found', 'not_found') AND f.fetched_at < DATE '2024-02-02'
  ORDER BY c.item_id, c.clean_isbn, c.rule, f.fetched_at DESC, c.id_type
)
SELECT item_id, CASE WHEN is_found THEN rec_lang ELSE '' END AS lang,
       CASE WHEN NOT is_found THEN 'not found in oclc'
            WHEN CASE rule WHEN 'standard' THEN member_standard WHEN 'dvd' THEN member_dvd ELSE member_recap END THEN 'member'
            ELSE 'in oclc but not member' END AS guess,
       clean_isbn AS isbn, CASE WHEN is_found THEN elvi ELSE '' END, CASE WHEN is_found THEN lit_form ELSE '' END,
       CASE WHEN is_found THEN oclcnum ELSE '' END, fetched_at::DATE AS date, CASE WHEN is_found THEN callno ELSE '' END,
       CASE WHEN is_found THEN pcc ELSE 'no' END, CASE WHEN is_found THEN lc_copy ELSE 'no' END, rule,
       CASE WHEN is_found THEN cat_lang ELSE '' END
FROM usable
"""


def member_copy_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Candidates never looked up, ranked per profile by their chance of member copy."""
    inp, m = _marked(spark, base)
    bibs = stored(likelihood.bib_facts(inp.cat), "bib-facts")  # describes verdicts and candidates
    model = likelihood.fit(stored(likelihood.cached_examples(inp.cache, inp.cat, bibs), "examples"))
    need = m.where((F.col("state") == "new") & F.col("clean_isbn").isNotNull()).select(
        "profile", "item_id", "bib_id", "id_type", F.col("clean_isbn").alias("id"), "rule").distinct()
    scored = likelihood.score(likelihood.with_facts(need, bibs), *model)
    ranked = ordering.number_rows(
        scored, ["profile"],
        [F.col("p_member").desc(), F.col("item_id").asc(), F.col("bib_id").asc(), F.col("id").asc()],
        name="rank",
    )
    return ranked.select("profile", "rank", "item_id", "bib_id", "id_type", "id", "p_member")


def cache_churn(spark: SparkSession, base: str) -> DataFrame:
    """How today's run changes the cache, per rule: keys added, keys whose
    verdict was overturned, re-verdicted unchanged, and kept as they were."""
    inp, m = _marked(spark, base)
    looked = classify.verdict(
        classify.enrich(m.where(F.col("state") != "fresh"), classify.latest_responses(inp.responses))
    )
    todays = cache_ops.upsert_rows(looked, AS_OF)
    old = cache_ops.distinct_cache(inp.cache).select(*cache_ops.CACHE_KEY, F.col("guess").alias("old_guess"))
    new = todays.select(*cache_ops.CACHE_KEY, F.col("guess").alias("new_guess"))
    j = old.join(new, cache_ops.CACHE_KEY, "full")
    change = (
        F.when(F.col("old_guess").isNull(), F.lit("added"))
        .when(F.col("new_guess").isNull(), F.lit("kept"))
        .when(F.col("old_guess") != F.col("new_guess"), F.lit("overturned"))
        .otherwise(F.lit("confirmed"))
    )
    return j.groupBy("rule", change.alias("change")).agg(F.count(F.lit(1)).alias("keys"))
