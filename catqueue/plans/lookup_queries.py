"""Named queries over landed lookup responses and cold-cache verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqueue.functions import marc
from catqueue.operators import classify, routing
from catqueue.plans.inputs import Inputs
from catqueue.plans.sql_common import CANDIDATES_CTE, COLD_VERDICT_CTE, with_ctes
from catqueue.sources import responses as resp
from catqueue.workspace import run_dir

KEY = resp.RESPONSE_KEY


def response_outcome(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct fetch labelled found, not_found, failed or malformed."""
    p = resp.parsed_responses(Inputs(spark, base).responses, tags=())
    return p.select(*KEY, "outcome").dropDuplicates(KEY)


def response_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Store deduplicated, labelled responses and quarantine unusable bodies."""
    return resp.ingest_responses(Inputs(spark, base).responses, run_dir(spark, "responses"))


def malformed_response_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Unusable status-200 bodies with the first reason, stored in their own table."""
    out = run_dir(spark, "quarantine")
    resp.quarantine(Inputs(spark, base).responses).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def marc_parse(spark: SparkSession, base: str) -> DataFrame:
    """Found records as nested MARC: leader, control fields, data fields."""
    f = resp.found_records(Inputs(spark, base).responses)
    return f.select(*KEY, "marc.leader", "marc.controlfields", "marc.datafields")


def _facts(spark: SparkSession, base: str) -> DataFrame:
    facts = resp.with_members(resp.response_facts(Inputs(spark, base).responses))
    return facts.where(F.col("outcome") == "found")


def marc_fixed_fields(spark: SparkSession, base: str) -> DataFrame:
    """Encoding level, record type, form of item, literary form, language, number."""
    return _facts(spark, base).select(
        *KEY, "elvi", "record_type", "form_of_item", "lit_form", "rec_lang", "oclcnum"
    )


def call_number_list(spark: SparkSession, base: str) -> DataFrame:
    """LC then local call numbers of each found record, bar-separated."""
    return _facts(spark, base).select(*KEY, "callno")


def call_number_flags(spark: SparkSession, base: str) -> DataFrame:
    """Presence and usability of 050 and 090 call numbers."""
    return _facts(spark, base).select(*KEY, "has_050", "usable_050", "has_090", "usable_090")


def subject_flags(spark: SparkSession, base: str) -> DataFrame:
    """Subject headings and LC subject indicator of each found record."""
    return _facts(spark, base).select(*KEY, "has_subject", "has_lcsh")


def cataloging_language(spark: SparkSession, base: str) -> DataFrame:
    """Language of cataloging (040$b values) of each found record."""
    return _facts(spark, base).select(*KEY, "cat_lang")


def pcc_flag(spark: SparkSession, base: str) -> DataFrame:
    """Program-authenticated records by the last 042$a."""
    return _facts(spark, base).select(*KEY, "pcc")


def lc_copy_flag(spark: SparkSession, base: str) -> DataFrame:
    """Records whose 050 indicators say LC assigned the call number."""
    return _facts(spark, base).select(*KEY, "lc_copy")


def member_standard(spark: SparkSession, base: str) -> DataFrame:
    """Member copy under the standard rule, per found record."""
    return _facts(spark, base).select(*KEY, F.col("member_standard").alias("member"))


def member_dvd(spark: SparkSession, base: str) -> DataFrame:
    """Member copy under the video rule, per found record."""
    return _facts(spark, base).select(*KEY, F.col("member_dvd").alias("member"))


def member_recap(spark: SparkSession, base: str) -> DataFrame:
    """Member copy under the offsite-storage rule, per found record."""
    return _facts(spark, base).select(*KEY, F.col("member_recap").alias("member"))


def lookup_id_status(spark: SparkSession, base: str) -> DataFrame:
    """Fetch history per identifier: count, first/last fetch, latest outcome, late landings."""
    facts = resp.response_facts(Inputs(spark, base).responses)
    late = F.col("landed_at") > F.col("fetched_at") + F.expr("INTERVAL 1 DAY")
    return facts.groupBy(*resp.LOOKUP_KEY).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.max_by(F.struct("status", "outcome"), "fetched_at").alias("_l"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late"),
    ).select(
        *resp.LOOKUP_KEY, "fetches", "first_fetched", "last_fetched",
        F.col("_l.status").alias("latest_status"), F.col("_l.outcome").alias("latest_outcome"), "late",
    )


def lookup_demand_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Fetches per day by outcome, distinct ids and the busiest id's share."""
    facts = resp.response_facts(Inputs(spark, base).responses).withColumn("day", F.to_date("fetched_at"))
    per_id = facts.groupBy("day", *resp.LOOKUP_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.when(F.col("outcome") == o, 1).otherwise(0)).alias(o)
          for o in ("found", "not_found", "failed", "malformed")],
    )
    agg = per_id.groupBy("day").agg(
        F.sum("n").cast("long").alias("fetches"), F.count(F.lit(1)).alias("ids"),
        *[F.sum(o).cast("long").alias(o) for o in ("found", "not_found", "failed", "malformed")],
        F.max("n").alias("_top"),
    )
    return agg.select(
        "day", "fetches", "ids", "found", "not_found", "failed", "malformed",
        (F.col("_top") / F.col("fetches")).cast("double").alias("top_id_share"),
    )


# --- cold-cache classification of candidates -------------------------------

def _cold(spark: SparkSession, base: str) -> tuple[Inputs, DataFrame]:
    inp = Inputs(spark, base)
    return inp, classify.classify(routing.candidates(inp.cat, inp.profiles), inp.responses)


def response_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Each candidate with its lookup identifier and that one's newest response, if any."""
    inp = Inputs(spark, base)
    e = classify.enrich(routing.candidates(inp.cat, inp.profiles), classify.latest_responses(inp.responses))
    return e.select(
        "profile", "item_id", "bib_id",
        F.when(F.col("clean_isbn").isNotNull(), F.col("id_type")).alias("id_type"), F.col("clean_isbn").alias("id"),
        F.col("r_status").alias("status"), F.col("r_fetched_at").alias("fetched_at"),
    )


def copy_verdict(spark: SparkSession, base: str) -> DataFrame:
    """Lookup outcome and member-copy verdict of every candidate, no cache."""
    _, v = _cold(spark, base)
    return v.select("profile", "item_id", "bib_id", "outcome", "guess", "pcc", "lc_copy")


def encoding_level_mix(spark: SparkSession, base: str) -> DataFrame:
    """Found candidates per profile and encoding level, with members."""
    _, v = _cold(spark, base)
    found = v.where(F.col("outcome") == "found")
    return found.groupBy("profile", F.col("r_elvi").alias("elvi")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("item_id").alias("items"),
        F.sum(F.when(F.col("guess") == classify.MEMBER, 1).otherwise(0)).cast("long").alias("members"),
    )


def member_rate_by_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per profile: candidates by outcome, members and the member rate of found records."""
    inp, v = _cold(spark, base)

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    o = F.col("outcome")
    agg = v.groupBy("profile").agg(
        F.count(F.lit(1)).alias("rows"), n(o == "found").alias("found"),
        n(o == "not_found").alias("not_found"), n(o.isin("no_isbn", "failed", "malformed")).alias("unknown"),
        n(F.col("guess") == classify.MEMBER).alias("members"),
    )
    j = inp.profiles.select("profile").join(agg, "profile", "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
         for c in ("rows", "found", "not_found", "unknown", "members")}
    return j.select("profile", *z.values()).withColumn(
        "member_rate",
        F.when(F.col("found") > 0, F.col("members").cast("double") / F.col("found").cast("double")),
    )


def pcc_lc_copy_share(spark: SparkSession, base: str) -> DataFrame:
    """Found candidates per profile that are PCC, LC copy, or both."""
    _, v = _cold(spark, base)
    found = v.where(F.col("outcome") == "found")
    pcc, lc = F.col("pcc") == "042 pcc", F.col("lc_copy") == "050 00"
    return found.groupBy("profile").agg(
        F.count(F.lit(1)).alias("found"),
        F.sum(F.when(pcc, 1).otherwise(0)).cast("long").alias("pcc"),
        F.sum(F.when(lc, 1).otherwise(0)).cast("long").alias("lc_copy"),
        F.sum(F.when(pcc & lc, 1).otherwise(0)).cast("long").alias("both"),
    )


def subject_list_change(spark: SparkSession, base: str) -> DataFrame:
    """Members each profile would gain and lose under the documented subject tags."""
    inp = Inputs(spark, base)
    return classify.subject_list_change(
        routing.candidates(inp.cat, inp.profiles), inp.profiles, classify.latest_responses(inp.responses),
        marc.DOCUMENTED_SUBJECT_TAGS,
    )


def record_match_check(spark: SparkSession, base: str) -> DataFrame:
    """Bibs whose looked-up record has another language or type."""
    inp = Inputs(spark, base)
    return classify.record_mismatches(routing.candidates(inp.cat, inp.profiles), classify.latest_responses(inp.responses))


# --- result SQL (DuckDB, with a response_facts view) --------------------

RESPONSE_ENRICHMENT_SQL = with_ctes(CANDIDATES_CTE) + """
SELECT c.profile, c.item_id, c.bib_id, CASE WHEN c.clean_isbn IS NOT NULL THEN c.id_type END AS id_type,
       c.clean_isbn AS id, r.status, r.fetched_at
FROM cand c
LEFT JOIN (SELECT DISTINCT ON (id_type, id) * FROM lookup_response ORDER BY id_type, id, fetched_at DESC) r
  ON r.id_type = c.id_type AND r.id = c.clean_isbn
"""

RECORD_MATCH_CHECK_SQL = with_ctes(COLD_VERDICT_CTE) + """,
pairs AS (
  SELECT c.bib_id, c.id_type, c.clean_isbn AS id, count(DISTINCT c.item_id) AS items, any_value(c.language) AS language,
         any_value(l.rec_lang) AS rec_lang, any_value(c.bib_format) AS bib_format,
         any_value(l.record_type) AS record_type, any_value(l.oclcnum) AS oclcnum
  FROM cand c JOIN latest l ON l.id_type = c.id_type AND l.id = c.clean_isbn AND l.outcome = 'found'
  GROUP BY c.bib_id, c.id_type, c.clean_isbn
),
compared AS (
  SELECT *, coalesce(regexp_full_match(lower(trim(language)), '[a-z]{3}') AND regexp_full_match(lower(trim(rec_lang)), '[a-z]{3}')
                     AND lower(trim(language)) NOT IN ('und', 'mul', 'zxx') AND lower(trim(rec_lang)) NOT IN ('und', 'mul', 'zxx')
                     AND lower(trim(language)) <> lower(trim(rec_lang)), FALSE) AS language_differs,
         coalesce(bib_format <> '' AND left(bib_format, 1) <> record_type, FALSE) AS type_differs
  FROM pairs
)
SELECT * FROM compared WHERE language_differs OR type_differs
"""

COPY_VERDICT_SQL = with_ctes(COLD_VERDICT_CTE) + """
SELECT profile, item_id, bib_id, outcome, guess, pcc_v AS pcc, lc_copy_v AS lc_copy FROM verdict
"""

ENCODING_LEVEL_MIX_SQL = with_ctes(COLD_VERDICT_CTE) + """
SELECT profile, r_elvi AS elvi, count(*) AS rows, count(DISTINCT item_id) AS items,
       sum(CASE WHEN guess = 'member' THEN 1 ELSE 0 END)::BIGINT AS members
FROM verdict WHERE outcome = 'found' GROUP BY profile, r_elvi
"""

MEMBER_RATE_SQL = with_ctes(COLD_VERDICT_CTE) + """,
agg AS (
  SELECT profile, count(*) AS rows,
         sum(CASE WHEN outcome = 'found' THEN 1 ELSE 0 END)::BIGINT AS found,
         sum(CASE WHEN outcome = 'not_found' THEN 1 ELSE 0 END)::BIGINT AS not_found,
         sum(CASE WHEN outcome IN ('no_isbn', 'failed', 'malformed') THEN 1 ELSE 0 END)::BIGINT AS unknown,
         sum(CASE WHEN guess = 'member' THEN 1 ELSE 0 END)::BIGINT AS members
  FROM verdict GROUP BY profile
)
SELECT p.profile, coalesce(a.rows, 0)::BIGINT, coalesce(a.found, 0)::BIGINT, coalesce(a.not_found, 0)::BIGINT,
       coalesce(a.unknown, 0)::BIGINT, coalesce(a.members, 0)::BIGINT,
       CASE WHEN coalesce(a.found, 0) > 0 THEN a.members::DOUBLE / a.found END AS member_rate
FROM hold_profile p LEFT JOIN agg a ON a.profile = p.profile
"""

PCC_LC_COPY_SHARE_SQL = with_ctes(COLD_VERDICT_CTE) + """
SELECT profile, count(*) AS found,
       sum(CASE WHEN pcc_v = '042 pcc' THEN 1 ELSE 0 END)::BIGINT AS pcc,
       sum(CASE WHEN lc_copy_v = '050 00' THEN 1 ELSE 0 END)::BIGINT AS lc_copy,
       sum(CASE WHEN pcc_v = '042 pcc' AND lc_copy_v = '050 00' THEN 1 ELSE 0 END)::BIGINT AS both
FROM verdict WHERE outcome = 'found' GROUP BY profile
"""
