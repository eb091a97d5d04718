"""Attach lookup responses to candidates and decide member copy.

Each candidate is looked up by its profile's id type and its cleaned ISBN.
The newest landed response for that identifier decides the outcome:

* ``no_isbn``   - the candidate has no cleaned ISBN (never looked up);
* ``failed``    - no response has landed, or the newest is not HTTP 200;
* ``not_found`` - the newest is a diagnostics document;
* ``malformed`` - the newest is a 200 whose body is not a usable record;
* ``found``     - a usable MARC record.

A found record is member copy when the profile's rule holds
(``catqueue.functions.marc``); ``guess`` is 'member', 'in oclc but not
member' or 'not found in oclc', and NULL when nothing is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catqueue.sources import responses as resp
from catqueue.workspace import stored

MEMBER = "member"
NOT_MEMBER = "in oclc but not member"
NOT_FOUND = "not found in oclc"

_LATEST_COLS = ["status", "fetched_at", "outcome", *resp.RECORD_FACTS,
                "member_standard", "member_dvd", "member_recap"]


def latest_responses(responses: DataFrame, subject_tags: tuple[str, ...] | None = None) -> DataFrame:
    """Newest fetch per identifier with outcome, record facts and verdicts
    (``subject_tags`` as in :func:`catqueue.sources.responses.with_members`).

    The table is stored, so that a join on the identifier reads it through a
    plain shuffle, which adaptive execution can split at a hot identifier.
    """
    return stored(resp.latest_by_id(resp.with_members(resp.response_facts(responses, distinct=False), subject_tags)), "latest-responses")


def latest_from_facts(facts: DataFrame) -> DataFrame:
    """Newest fetch per identifier from stored response facts (no parsing)."""
    return stored(resp.latest_by_id(facts), "latest-responses")


def enrich(cands: DataFrame, latest: DataFrame, lookup: Column | None = None) -> DataFrame:
    """Left-join each candidate to the newest response of its identifier.

    Only rows where ``lookup`` holds (default: every row with a cleaned
    ISBN) are matched; the others get NULL response columns. Those rows
    join on a per-item key that matches nothing instead of a NULL key, so
    they spread over tasks by item rather than collecting in the one task
    that NULL keys hash to. One join, so the candidate plan runs once.
    """
    wanted = F.col("clean_isbn").isNotNull()
    if lookup is not None:
        wanted = wanted & lookup
    right = latest.select(
        F.col("id_type").alias("_id_type"), F.col("id").alias("_id"),
        *[F.col(c).alias(f"r_{c}") for c in _LATEST_COLS],
    )
    # U+0000 never occurs in an identifier, so these keys match no response.
    key = F.when(wanted, F.col("clean_isbn")).otherwise(
        F.concat(F.lit("\u0000"), F.col("item_id").cast("string"))
    )
    keyed = cands.withColumn("_key", key)
    joined = keyed.join(
        right, (keyed["id_type"] == right["_id_type"]) & (keyed["_key"] == right["_id"]), "left"
    )
    return joined.drop("_id_type", "_id", "_key")


def _by_rule(prefix: str) -> Column:
    rule = F.col("rule")
    return (
        F.when(rule == "standard", F.col(f"{prefix}standard"))
        .when(rule == "dvd", F.col(f"{prefix}dvd"))
        .when(rule == "recap", F.col(f"{prefix}recap"))
    )


def verdict(enriched: DataFrame) -> DataFrame:
    """Add ``outcome``, ``guess``, ``pcc`` and ``lc_copy`` under each row's rule."""
    outcome = (
        F.when(F.col("clean_isbn").isNull(), F.lit("no_isbn"))
        .when(F.col("r_outcome").isNull(), F.lit("failed"))
        .otherwise(F.col("r_outcome"))
    )
    member = _by_rule("r_member_")
    found = outcome == "found"
    guess = (
        F.when(found & F.coalesce(member, F.lit(False)), F.lit(MEMBER))
        .when(found, F.lit(NOT_MEMBER))
        .when(outcome == "not_found", F.lit(NOT_FOUND))
    )
    keep = [c for c in enriched.columns if c not in ("outcome", "guess", "pcc", "lc_copy")]
    return enriched.select(
        *keep,
        outcome.alias("outcome"),
        guess.alias("guess"),
        F.when(found, F.col("r_pcc")).otherwise(F.lit("no")).alias("pcc"),
        F.when(found, F.col("r_lc_copy")).otherwise(F.lit("no")).alias("lc_copy"),
    )


def classify(cands: DataFrame, responses: DataFrame) -> DataFrame:
    """Candidates with outcome and verdict from their newest response (no cache)."""
    return verdict(enrich(cands, latest_responses(responses)))


def subject_list_change(cands: DataFrame, profiles: DataFrame, latest: DataFrame, subject_tags: tuple[str, ...]) -> DataFrame:
    """Per profile, the candidate rows that are member copy before and after
    ``subject_tags`` replace the tags that ``latest`` was judged by, with the
    rows gained and lost. Candidates are counted per identifier before the join.
    """
    before = latest.where(F.col("outcome") == "found").withColumnsRenamed(
        {f"member_{rule}": f"before_{rule}" for rule in ("standard", "dvd", "recap")})
    both = resp.with_members(before, subject_tags)
    wanted = cands.groupBy("profile", "rule", "id_type", F.col("clean_isbn").alias("id")).agg(F.count(F.lit(1)).alias("rows"))
    was, now = [F.coalesce(_by_rule(prefix), F.lit(False)) for prefix in ("before_", "member_")]
    judged = wanted.join(both, ["id_type", "id"]).select("profile", "rows", was.alias("was"), now.alias("now"))
    counts = {"members_before": "was", "members_after": "now", "gained": "now AND NOT was", "lost": "was AND NOT now"}
    sums = judged.groupBy("profile").agg(*[F.sum(F.when(F.expr(test), F.col("rows"))).alias(name) for name, test in counts.items()])
    return profiles.select("profile").join(sums, "profile", "left").select(
        "profile", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts])


def record_mismatches(cands: DataFrame, latest: DataFrame) -> DataFrame:
    """Bibs whose newest found record has another language or record type.

    Languages are compared when both are codes of a single language, types
    when the bib has a format.
    """
    bibs = cands.where(F.col("clean_isbn").isNotNull()).groupBy(
        "bib_id", "id_type", F.col("clean_isbn").alias("id"), "language", "bib_format"
    ).agg(F.countDistinct("item_id").alias("items"))
    records = latest.where(F.col("outcome") == "found").select("id_type", "id", "rec_lang", "record_type", "oclcnum")
    ours, theirs = [F.lower(F.trim(F.col(c))) for c in ("language", "rec_lang")]
    language = ours != theirs
    for code in (ours, theirs):
        language = language & code.rlike(r"^[a-z]{3}\z") & ~code.isin("und", "mul", "zxx")
    kind = (F.col("bib_format") != "") & (F.substring("bib_format", 1, 1) != F.col("record_type"))
    return bibs.join(records, ["id_type", "id"]).select(
        "bib_id", "id_type", "id", "items", "language", "rec_lang", "bib_format", "record_type", "oclcnum",
        F.coalesce(language, F.lit(False)).alias("language_differs"), F.coalesce(kind, F.lit(False)).alias("type_differs"),
    ).where("language_differs OR type_differs")
