"""Named queries of the picklist job: policy, shape, counts and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqueue.operators import cache as cache_ops
from catqueue.operators import classify, routing, trends
from catqueue.operators import picklist as pick
from catqueue.plans import picklists
from catqueue.plans.inputs import AS_OF, MAX_AGE, Inputs
from catqueue.plans.sql_common import COLD_VERDICT_CTE, POLICY_KEEPS, WARM_VERDICT_CTE, with_ctes
from catqueue.workspace import run_dir


def _cold_verdicts(inp: Inputs) -> DataFrame:
    cands = routing.candidates(inp.cat, inp.profiles)
    return cache_ops.lookup_verdicts(cands, classify.latest_responses(inp.responses))


def picklist_policy(spark: SparkSession, base: str) -> DataFrame:
    """Cold-cache rows each profile's policy reports."""
    kept = pick.apply_policy(_cold_verdicts(Inputs(spark, base)))
    return kept.select("profile", "item_id", "bib_id", "guess", F.col("v_elvi").alias("elvi"))


def picklist_projection(spark: SparkSession, base: str) -> DataFrame:
    """Cold-cache picklist rows in the report's columns."""
    kept = pick.apply_policy(_cold_verdicts(Inputs(spark, base)))
    return pick.project(kept).select(*pick.PICKLIST_COLUMNS)


def cold_cache_picklist_counts(spark: SparkSession, base: str) -> DataFrame:
    """Candidates, picklist rows and members per profile with an empty cache."""
    inp = Inputs(spark, base)
    v = _cold_verdicts(inp)
    keep = pick.policy_keeps(F.col("policy"), F.col("guess"), F.col("v_elvi"))
    agg = v.groupBy("profile").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.sum(F.when(keep, 1).otherwise(0)).cast("long").alias("picklist"),
        F.sum(F.when(keep & (F.col("guess") == classify.MEMBER), 1).otherwise(0)).cast("long").alias("members"),
    )
    j = inp.profiles.select("profile").join(agg, "profile", "left")
    return j.select(
        "profile", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("candidates", "picklist", "members")]
    )


def warm_picklist(inp: Inputs) -> DataFrame:
    """Today's kept rows with the warm cache (not written anywhere)."""
    m = cache_ops.mark_freshness(routing.candidates(inp.cat, inp.profiles), inp.cache, AS_OF, MAX_AGE)
    return pick.apply_policy(cache_ops.warm_verdicts(m, classify.latest_responses(inp.responses)))


def picklist_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per profile in today's picklists; 0 for an empty one."""
    inp = Inputs(spark, base)
    return trends.picklist_counts(warm_picklist(inp), inp.profiles)


def _run(spark: SparkSession, base: str, **kw) -> picklists.PicklistRun:
    inp = Inputs(spark, base)
    return picklists.daily_picklists(
        spark, inp.cat, inp.profiles, inp.responses, inp.cache, AS_OF, run_dir(spark, "picklists"), **kw
    )


def picklist_run(spark: SparkSession, base: str) -> DataFrame:
    """The daily job for all profiles; returns the report rows."""
    return _run(spark, base).picklist


def picklist_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """The daily job; returns every line of every profile's CSV file."""
    return _run(spark, base).lines


def single_profile_picklist(spark: SparkSession, base: str) -> DataFrame:
    """Rerun of the offsite-storage profile alone."""
    return _run(spark, base, profile="recap").picklist


def candidate_extract_run(spark: SparkSession, base: str) -> DataFrame:
    """Stage every profile's candidates; returns the staged rows as read back."""
    inp = Inputs(spark, base)
    return picklists.extract_candidates(spark, inp.cat, inp.profiles, run_dir(spark, "stage"))


def staged_lookup_run(spark: SparkSession, base: str) -> DataFrame:
    """Extract, then run the lookup half from the stage alone."""
    inp = Inputs(spark, base)
    stage = run_dir(spark, "stage")
    picklists.extract_candidates(spark, inp.cat, inp.profiles, stage)
    run = picklists.staged_lookup(
        spark, stage, inp.profiles, inp.responses, inp.cache, AS_OF, run_dir(spark, "picklists")
    )
    return run.picklist


# --- result SQL (DuckDB, with a response_facts view) --------------------

_COLD_KEEPS = POLICY_KEEPS.format(guess="guess", elvi="elvi_v")
_WARM_KEEPS = POLICY_KEEPS.format(guess="w_guess", elvi="w_elvi")

PICKLIST_POLICY_SQL = with_ctes(COLD_VERDICT_CTE) + """
SELECT profile, item_id, bib_id, guess, elvi_v AS elvi FROM verdict WHERE """ + _COLD_KEEPS

COLD_PICKLIST_COUNTS_SQL = with_ctes(COLD_VERDICT_CTE) + """,
agg AS (
  SELECT profile, count(*) AS candidates,
         sum(CASE WHEN """ + _COLD_KEEPS + """ THEN 1 ELSE 0 END)::BIGINT AS picklist,
         sum(CASE WHEN (""" + _COLD_KEEPS + """) AND guess = 'member' THEN 1 ELSE 0 END)::BIGINT AS members
  FROM verdict GROUP BY profile
)
SELECT p.profile, coalesce(candidates, 0)::BIGINT, coalesce(picklist, 0)::BIGINT, coalesce(members, 0)::BIGINT
FROM hold_profile p LEFT JOIN agg a ON a.profile = p.profile
"""

WARM_PICKLIST_COUNTS_SQL = with_ctes(WARM_VERDICT_CTE) + """,
kept AS (SELECT profile FROM final WHERE """ + _WARM_KEEPS + """)
SELECT p.profile, count(k.profile) AS count
FROM hold_profile p LEFT JOIN kept k ON k.profile = p.profile GROUP BY p.profile
"""

# The report rows without the title (decoded from cut bytes, which SQL here
# does not repair).
PICKLIST_RUN_UNTITLED_SQL = with_ctes(WARM_VERDICT_CTE) + """,
place AS (SELECT bib_id, substr(arg_min(value, seq), 16, 3) AS pub_place FROM bib_field
          WHERE tag = '008' AND code IS NULL GROUP BY bib_id)
SELECT f.profile, w_lang AS lang, w_cat_lang AS cat_lang, f.item_id, f.bib_id, cache_isbn AS isbn,
       w_oclcnum AS oclcnum, w_elvi AS elvi, w_callno AS callno, location_name AS loc,
       create_date AS item_created, w_lc_copy AS lc_copy, w_pcc AS pcc,
       CASE WHEN with_vendor THEN pl.pub_place END AS place,
       CASE WHEN with_vendor THEN vendor_code END AS vendor
FROM final f LEFT JOIN place pl ON pl.bib_id = f.bib_id
WHERE """ + _WARM_KEEPS + "\n"

VERDICT_UNION_SQL = with_ctes(WARM_VERDICT_CTE) + """
SELECT profile, item_id, bib_id, source, w_guess AS guess FROM final
"""

CACHE_UPSERT_SQL = with_ctes(WARM_VERDICT_CTE) + """,
todays AS (
  SELECT item_id, cache_isbn AS isbn, rule,
         min(struct_pack(
           lang := CASE WHEN outcome = 'found' THEN coalesce(r_lang, '') ELSE '' END,
           guess := coalesce(guess, ''),
           elvi := CASE WHEN outcome = 'found' THEN coalesce(r_elvi, '') ELSE '' END,
           lit := CASE WHEN outcome = 'found' THEN coalesce(r_lit, '') ELSE '' END,
           oclcnum := CASE WHEN outcome = 'found' THEN coalesce(r_oclcnum, '') ELSE '' END,
           callno := CASE WHEN outcome = 'found' THEN coalesce(r_callno, '') ELSE '' END,
           pcc := pcc_v, lc_copy := lc_copy_v,
           cat_lang := CASE WHEN outcome = 'found' THEN coalesce(r_cat_lang, '') ELSE '' END)) AS v
  FROM final
  WHERE state IN ('new', 'stale') AND outcome IN ('found', 'not_found', 'no_isbn')
  GROUP BY item_id, cache_isbn, rule
)
SELECT item_id, lang, guess, isbn, elvi, lit, oclcnum, date, callno, pcc, lc_copy, rule, cat_lang
FROM vc WHERE (item_id, isbn, rule) NOT IN (SELECT (item_id, isbn, rule) FROM todays)
UNION ALL
SELECT item_id, v.lang, v.guess, isbn, v.elvi, v.lit, v.oclcnum, DATE '2024-02-01', v.callno, v.pcc,
       v.lc_copy, rule, v.cat_lang
FROM todays
"""

CACHE_CHURN_SQL = CACHE_UPSERT_SQL.split("SELECT item_id, lang, guess, isbn")[0] + """
SELECT coalesce(o.rule, t.rule) AS rule,
       CASE WHEN o.item_id IS NULL THEN 'added' WHEN t.item_id IS NULL THEN 'kept'
            WHEN o.guess <> t.v.guess THEN 'overturned' ELSE 'confirmed' END AS change,
       count(*) AS keys
FROM vc o FULL JOIN todays t ON o.item_id = t.item_id AND o.isbn = t.isbn AND o.rule = t.rule
GROUP BY 1, 2
"""
