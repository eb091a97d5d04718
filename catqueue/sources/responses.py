"""Landed lookup responses: scan, outcome labels and compact record facts.

A response row is one fetch of an identifier from the union catalog. The
same identifier is fetched repeatedly over time and a fetch may be
delivered twice; rows equal in (id_type, id, fetched_at) are copies.

Bodies are parsed where they are read (no shuffle of the XML), reduced to a
compact row of facts, and only then deduplicated and aggregated. The hot
identifier of a multi-volume set therefore costs one partial aggregate per
task instead of a skewed shuffle of bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catqueue import schemas
from catqueue.functions import marc
from catqueue.functions.marcxml import marcxml
from catqueue.functions.memo import once

ROW_GROUP_BYTES = 8 << 20
RESPONSE_KEY = ["id_type", "id", "fetched_at"]
LOOKUP_KEY = ["id_type", "id"]

# Record facts carried from a found record into verdicts and reports.
RECORD_FACTS = [
    "elvi", "record_type", "form_of_item", "lit_form", "rec_lang", "oclcnum",
    "callno", "cat_lang", "pcc", "lc_copy",
    "has_050", "usable_050", "has_090", "usable_090", "has_subject", "has_lcsh", "subject_fields",
]


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Scan landed responses (a Parquet table or folder) with the declared schema.

    Bodies are parsed by the tasks that read them. :func:`land_responses`
    writes files that many tasks can read.
    """
    return spark.read.schema(schemas.LOOKUP_RESPONSE).parquet(path)


def land_responses(responses: DataFrame, path: str) -> None:
    """Add fetched responses to a landing folder, in row groups small enough
    that a scan is split into many tasks, however few files there are."""
    responses.write.option("parquet.block.size", ROW_GROUP_BYTES).mode("append").parquet(path)


def parsed_responses(responses: DataFrame, tags: tuple[str, ...] | None = None) -> DataFrame:
    """Responses with ``root``, ``well_formed``, ``marc``, ``reason`` and
    ``outcome``. ``tags`` limits the data fields kept (beginnings of tags)."""
    # The body is parsed inside a one-element generator: a later filter on what
    # comes of it stays above, instead of being pushed down with a second parse.
    parsed = responses.select("*", F.explode(F.array(marcxml("body", tags))).alias("_x")).select(*responses.columns, "_x.*")
    return parsed.select("*", *once("outcome", _outcome_columns))


def _outcome_columns() -> list[Column]:
    m = F.col("marc")
    diag = F.col("well_formed") & (F.col("root") == "diagnostics")
    reason = F.when((F.col("status") == 200) & ~diag, marc.malformed_reason(F.col("well_formed"), m))
    outcome = marc.outcome(F.col("status"), F.col("root"), F.col("well_formed"), reason)
    return [reason.alias("reason"), outcome.alias("outcome")]


def _fact_columns() -> list[Column]:
    m = F.col("marc")
    found = F.col("outcome") == "found"
    facts = {
        **marc.fixed_fields(m),
        "callno": marc.call_number_list(m),
        "cat_lang": marc.cataloging_language(m),
        "pcc": marc.pcc_flag(m),
        "lc_copy": marc.lc_copy_flag(m),
        **marc.call_number_flags(m),
        **marc.subject_flags(m),
        "subject_fields": marc.subject_fields(m),
    }
    return [F.when(found, facts[name]).alias(name) for name in RECORD_FACTS]


def response_facts(responses: DataFrame, distinct: bool = True, keep_body: bool = False) -> DataFrame:
    """One compact row per distinct fetch: key, status, landed_at, outcome,
    malformed reason, body length and, for found records, the record facts
    the classifier needs (NULL otherwise).

    ``distinct=False`` keeps redelivered copies (one row per delivery) for
    callers that reduce by identifier anyway, saving a shuffle.
    ``keep_body=True`` carries the body along (for storing responses once).
    """
    cols = once("facts", _fact_columns)
    p = parsed_responses(responses, marc.FACT_TAGS)
    facts = p.select(
        *RESPONSE_KEY, "status", "landed_at", "outcome", "reason",
        F.length("body").alias("body_chars"), *cols, *(["body"] if keep_body else []),
    )
    return facts.dropDuplicates(RESPONSE_KEY) if distinct else facts


def with_members(facts: DataFrame, subject_tags: tuple[str, ...] | None = None) -> DataFrame:
    """Add the three member-copy verdicts to found-record facts (NULL otherwise).

    ``subject_tags`` replaces the tags that count as a subject heading.
    """
    if subject_tags is not None:
        tags = F.array(*[F.lit(t) for t in subject_tags])
        facts = facts.withColumn("has_subject", F.arrays_overlap("subject_fields", tags))
    return facts.select("*", *once("members", _member_columns))


def _member_columns() -> list[Column]:
    found = F.col("outcome") == "found"
    return [
        F.when(found, marc.member_standard()).alias("member_standard"),
        F.when(found, marc.member_dvd()).alias("member_dvd"),
        F.when(found, marc.member_recap()).alias("member_recap"),
    ]


def latest_by_id(facts: DataFrame) -> DataFrame:
    """The newest fetch of each (id_type, id), by fetched_at; landed_at is ignored.

    A partial (map-side) ``max_by`` aggregate: each task reduces its share of
    a hot identifier before the shuffle. Redelivered copies of a fetch are
    identical, so they need not be removed first.
    """
    value_cols = [c for c in facts.columns if c not in LOOKUP_KEY]
    latest = F.max_by(F.struct(*value_cols), F.col("fetched_at")).alias("r")
    return facts.groupBy(*LOOKUP_KEY).agg(latest).select(*LOOKUP_KEY, "r.*")


def found_records(responses: DataFrame) -> DataFrame:
    """Distinct found records with their nested MARC structure."""
    p = parsed_responses(responses)
    return (
        p.where(F.col("outcome") == "found")
        .select(*RESPONSE_KEY, "marc")
        .dropDuplicates(RESPONSE_KEY)
    )


def quarantine(responses: DataFrame) -> DataFrame:
    """Status-200 responses that are neither records nor diagnostics, with the
    first reason found and the body length."""
    return (
        parsed_responses(responses, tags=())
        .where(F.col("outcome") == "malformed")
        .select(*RESPONSE_KEY, "reason", F.length("body").alias("body_chars"))
        .dropDuplicates(RESPONSE_KEY)
    )


def ingest_responses(responses: DataFrame, out: str) -> DataFrame:
    """Store deduplicated responses, parsed once, and quarantine unusable bodies.

    ``<out>/responses`` holds one row per distinct fetch with its outcome,
    malformed reason, record facts and body, partitioned by outcome. Later
    jobs read the fact columns only (:func:`read_stored_facts`), so bodies
    are neither re-read nor re-parsed. ``<out>/quarantine`` holds the
    malformed rows with their reason. Returns the stored rows without bodies.
    """
    spark = responses.sparkSession
    facts = with_members(response_facts(responses, keep_body=True))
    facts.write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/responses")
    back = spark.read.parquet(f"{out}/responses")
    (
        back.where(F.col("outcome") == "malformed")
        .select(*RESPONSE_KEY, "reason", "body_chars", "body")
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    )
    return back.select(*RESPONSE_KEY, "status", "landed_at", "outcome")


def read_stored_facts(spark: SparkSession, out: str) -> DataFrame:
    """The fact columns of responses stored by :func:`ingest_responses`."""
    back = spark.read.parquet(f"{out}/responses")
    return back.drop("body")
