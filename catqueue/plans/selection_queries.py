"""Named queries that select and shape catalog rows for the profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqueue.functions.dates import days_until
from catqueue.functions.text import clean_isbn as clean_isbn_expr
from catqueue.functions.text import repair_title, spreadsheet_text as spreadsheet_expr
from catqueue.operators import holdings, local_fields, ordering, routing
from catqueue.plans import picklists
from catqueue.plans.inputs import AS_OF, Inputs
from catqueue.plans.sql_common import BACKLOG_CTE, CANDIDATES_CTE, CLEAN_ISBN, with_ctes
from catqueue.sources import catalog


def holdings_join(spark: SparkSession, base: str) -> DataFrame:
    """Every item status linked to its item, holdings record, bibs and location."""
    return holdings.holdings_join(Inputs(spark, base).cat).select(*holdings.HOLDINGS_COLUMNS[:-1])


def in_process_filter(spark: SparkSession, base: str) -> DataFrame:
    """The uncataloged backlog rows."""
    return holdings.backlog_rows(Inputs(spark, base).cat).select(
        "item_id", "bib_id", "mfhd_id", "location_id", "create_date", "language"
    )


def unsuppressed_filter(spark: SparkSession, base: str) -> DataFrame:
    """Backlog rows whose bib is visible in the public catalog."""
    rows = holdings.unsuppressed(holdings.backlog_rows(Inputs(spark, base).cat))
    return rows.select("item_id", "bib_id", "suppress_in_opac")


def _one_test(spark: SparkSession, base: str, test: str) -> DataFrame:
    inp = Inputs(spark, base)
    profiles = inp.profiles
    if test == "format":
        profiles = profiles.where(F.col("format_prefix").isNotNull())
    return routing.backlog_by_profile_test(inp.cat, profiles, test)


def language_filter(spark: SparkSession, base: str) -> DataFrame:
    """Backlog rows per profile by the language test alone."""
    return _one_test(spark, base, "language").select("profile", "item_id", "bib_id", "language")


def location_filter(spark: SparkSession, base: str) -> DataFrame:
    """Backlog rows per profile by the location test alone."""
    return _one_test(spark, base, "location").select(
        "profile", "item_id", "bib_id", "location_id", "location_name"
    )


def isbn_policy_filter(spark: SparkSession, base: str) -> DataFrame:
    """Backlog rows per profile by the ISBN requirement alone."""
    return _one_test(spark, base, "isbn").select("profile", "item_id", "bib_id", "isbn", "clean_isbn")


def format_filter(spark: SparkSession, base: str) -> DataFrame:
    """Backlog rows of profiles with a format prefix, by that test alone."""
    return _one_test(spark, base, "format").select("profile", "item_id", "bib_id", "bib_format")


def item_range_filter(spark: SparkSession, base: str) -> DataFrame:
    """Backlog rows within the item id range 5000000-5200000."""
    rows = holdings.in_item_range(holdings.backlog_rows(Inputs(spark, base).cat), 5000000, 5200000)
    return rows.select("item_id", "bib_id")


def barcode_join(spark: SparkSession, base: str) -> DataFrame:
    """Backlog rows, once per barcode of the item."""
    cat = Inputs(spark, base).cat
    return holdings.barcode_join(holdings.backlog_rows(cat), cat.item_barcode).select(
        "item_id", "bib_id", "item_barcode"
    )


def default_profiles(spark: SparkSession, base: str) -> DataFrame:
    """How the profile table departs from the default profiles."""
    return routing.profile_changes(Inputs(spark, base).profiles, catalog.default_profiles(spark))


def profile_routing(spark: SparkSession, base: str) -> DataFrame:
    """Every profile's candidate rows, all profiles in one scan."""
    inp = Inputs(spark, base)
    return routing.candidates(inp.cat, inp.profiles).select(
        "profile", "item_id", "bib_id", "item_barcode", "line_item_id"
    )


def vendor_join(spark: SparkSession, base: str) -> DataFrame:
    """Candidates of vendor profiles with their order lines."""
    inp = Inputs(spark, base)
    c = routing.candidates(inp.cat, inp.profiles).where(F.col("with_vendor"))
    return c.select("profile", "item_id", "bib_id", "item_barcode", "line_item_id", "po_id", "vendor_code")


def candidate_projection(spark: SparkSession, base: str) -> DataFrame:
    """Candidate rows with the reported catalog columns."""
    inp = Inputs(spark, base)
    return picklists.candidate_projection(routing.candidates(inp.cat, inp.profiles)).drop("title")


def candidate_order(spark: SparkSession, base: str) -> DataFrame:
    """Candidates numbered per profile in report order."""
    inp = Inputs(spark, base)
    c = routing.candidates(inp.cat, inp.profiles).select(
        "profile", "language", "item_id", "bib_id", "vendor_code"
    )
    numbered = ordering.number_rows(c, ["profile"], ordering.report_order())
    return numbered.select("profile", "row_no", "language", "item_id", "bib_id", "vendor_code")


def subfield_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each bib's first local 904$e."""
    cat = Inputs(spark, base).cat
    return local_fields.subfield_lookup(cat.bib_text, cat.bib_field, "904", "e")


def publication_place(spark: SparkSession, base: str) -> DataFrame:
    """Each bib's publication place code from its local 008."""
    cat = Inputs(spark, base).cat
    return cat.bib_text.select("bib_id").join(local_fields.publication_place(cat.bib_field), "bib_id", "left")


def isbn_clean(spark: SparkSession, base: str) -> DataFrame:
    """Each bib's raw ISBN and lookup identifier."""
    bt = Inputs(spark, base).cat.bib_text
    return bt.select("bib_id", "isbn", clean_isbn_expr(F.col("isbn")).alias("clean_isbn"))


def title_repair(spark: SparkSession, base: str) -> DataFrame:
    """Each bib's title decoded from its cut bytes."""
    bt = Inputs(spark, base).cat.bib_text
    return bt.select("bib_id", repair_title(F.col("title_brief")).alias("title"))


def spreadsheet_text(spark: SparkSession, base: str) -> DataFrame:
    """Cached ISBNs and record numbers rendered as spreadsheet text."""
    cache = Inputs(spark, base).cache
    return cache.select(
        "item_id", "rule",
        spreadsheet_expr(F.col("isbn"), "none").alias("isbn_text"),
        spreadsheet_expr(F.col("oclcnum")).alias("oclc_text"),
    )


def shared_isbn_items(spark: SparkSession, base: str) -> DataFrame:
    """Lookup identifiers shared by two or more candidate items."""
    inp = Inputs(spark, base)
    c = routing.candidates(inp.cat, inp.profiles).where(F.col("clean_isbn").isNotNull())
    agg = c.groupBy("id_type", F.col("clean_isbn").alias("id")).agg(
        F.countDistinct("item_id").alias("items"), F.countDistinct("bib_id").alias("bibs"),
        F.countDistinct("profile").alias("profiles"), F.count(F.lit(1)).alias("rows"),
    )
    return agg.where(F.col("items") >= 2)


def vendor_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Vendor profiles' backlog per vendor: rows, items, bibs, oldest piece."""
    inp = Inputs(spark, base)
    c = routing.candidates(inp.cat, inp.profiles).where(F.col("with_vendor"))
    agg = c.groupBy("profile", "vendor_code").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("item_id").alias("items"),
        F.countDistinct("bib_id").alias("bibs"), F.min("create_date").alias("oldest"),
    )
    return agg.withColumn("oldest_days", days_until(F.col("oldest"), AS_OF))


# --- result SQL (DuckDB) stating what the queries above return ----------


HOLDINGS_JOIN_SQL = """
SELECT s.item_id, s.item_status, i.mfhd_id, bm.bib_id, m.location_id, m.location_name,
       m.normalized_call_no, i.create_date, b.language, b.isbn, b.bib_format, b.suppress_in_opac
FROM item_status s
JOIN item i ON i.item_id = s.item_id
JOIN mfhd_master m ON m.mfhd_id = i.mfhd_id
JOIN bib_mfhd bm ON bm.mfhd_id = m.mfhd_id
JOIN bib_text b ON b.bib_id = bm.bib_id
"""

IN_PROCESS_SQL = with_ctes(BACKLOG_CTE) + """
SELECT item_id, bib_id, mfhd_id, location_id, create_date, language FROM backlog
"""

UNSUPPRESSED_SQL = with_ctes(BACKLOG_CTE) + """
SELECT item_id, bib_id, suppress_in_opac FROM backlog WHERE suppress_in_opac = 'N'
"""

LANGUAGE_FILTER_SQL = with_ctes(BACKLOG_CTE) + """
SELECT p.profile, b.item_id, b.bib_id, b.language
FROM backlog b, hold_profile p
WHERE b.language IS NOT NULL
  AND CASE WHEN p.negate THEN NOT list_contains(p.languages, b.language)
           ELSE list_contains(p.languages, b.language) END
"""

LOCATION_FILTER_SQL = with_ctes(BACKLOG_CTE) + """
SELECT p.profile, b.item_id, b.bib_id, b.location_id, b.location_name
FROM backlog b JOIN hold_profile p ON list_contains(p.locations, b.location_id)
"""

ISBN_POLICY_FILTER_SQL = with_ctes(BACKLOG_CTE) + """
SELECT profile, item_id, bib_id, isbn, clean_isbn FROM (
  SELECT p.profile, b.item_id, b.bib_id, b.isbn, """ + CLEAN_ISBN.format(c="b.isbn") + """ AS clean_isbn, p.isbn_policy
  FROM backlog b, hold_profile p
) WHERE CASE WHEN isbn_policy = 'clean' THEN clean_isbn IS NOT NULL
             WHEN isbn_policy = 'raw' THEN isbn IS NOT NULL AND isbn <> ''
             ELSE isbn_policy = 'any' END
"""

FORMAT_FILTER_SQL = with_ctes(BACKLOG_CTE) + """
SELECT p.profile, b.item_id, b.bib_id, b.bib_format
FROM backlog b JOIN hold_profile p ON p.format_prefix IS NOT NULL
WHERE starts_with(b.bib_format, p.format_prefix)
"""

ITEM_RANGE_SQL = with_ctes(BACKLOG_CTE) + """
SELECT item_id, bib_id FROM backlog WHERE item_id BETWEEN 5000000 AND 5200000
"""

BARCODE_JOIN_SQL = with_ctes(BACKLOG_CTE) + """
SELECT b.item_id, b.bib_id, ib.item_barcode FROM backlog b JOIN item_barcode ib ON ib.item_id = b.item_id
"""

PROFILE_ROUTING_SQL = with_ctes(CANDIDATES_CTE) + """
SELECT profile, item_id, bib_id, item_barcode, line_item_id FROM cand
"""

VENDOR_JOIN_SQL = with_ctes(CANDIDATES_CTE) + """
SELECT profile, item_id, bib_id, item_barcode, line_item_id, po_id, vendor_code FROM cand WHERE with_vendor
"""

CANDIDATE_PROJECTION_SQL = with_ctes(CANDIDATES_CTE) + """,
place AS (SELECT bib_id, substr(arg_min(value, seq), 16, 3) AS pub_place FROM bib_field
          WHERE tag = '008' AND code IS NULL GROUP BY bib_id)
SELECT c.profile, c.language, c.item_id, c.bib_id, c.clean_isbn AS isbn, c.title_brief, c.location_name,
       c.create_date, c.bib_format,
       CASE WHEN c.with_vendor THEN pl.pub_place END AS pub_place,
       CASE WHEN c.with_vendor THEN c.vendor_code END AS vendor_code
FROM cand c LEFT JOIN place pl ON pl.bib_id = c.bib_id
"""

CANDIDATE_ORDER_SQL = with_ctes(CANDIDATES_CTE) + """
SELECT profile,
       row_number() OVER (PARTITION BY profile ORDER BY language NULLS FIRST, item_id, bib_id,
                          vendor_code NULLS FIRST) AS row_no,
       language, item_id, bib_id, vendor_code
FROM cand
"""

SUBFIELD_904E_SQL = """
SELECT b.bib_id, nullif(f.v, '') AS value
FROM bib_text b LEFT JOIN (
  SELECT bib_id, arg_min(value, seq) AS v FROM bib_field WHERE tag = '904' AND code = 'e' GROUP BY bib_id
) f ON f.bib_id = b.bib_id
"""

PUBLICATION_PLACE_SQL = """
SELECT b.bib_id, substr(f.v, 16, 3) AS pub_place
FROM bib_text b LEFT JOIN (
  SELECT bib_id, arg_min(value, seq) AS v FROM bib_field WHERE tag = '008' AND code IS NULL GROUP BY bib_id
) f ON f.bib_id = b.bib_id
"""

ISBN_CLEAN_SQL = "SELECT bib_id, isbn, " + CLEAN_ISBN.format(c="isbn") + " AS clean_isbn FROM bib_text"

SPREADSHEET_TEXT_SQL = """
SELECT item_id, rule,
       '="' || CASE WHEN isbn IS NULL OR isbn = '' THEN 'none' ELSE isbn END || '"' AS isbn_text,
       '="' || coalesce(oclcnum, '') || '"' AS oclc_text
FROM verdict_cache
"""

SHARED_ISBN_ITEMS_SQL = with_ctes(CANDIDATES_CTE) + """
SELECT id_type, clean_isbn AS id, count(DISTINCT item_id) AS items, count(DISTINCT bib_id) AS bibs,
       count(DISTINCT profile) AS profiles, count(*) AS rows
FROM cand WHERE clean_isbn IS NOT NULL
GROUP BY id_type, clean_isbn HAVING count(DISTINCT item_id) >= 2
"""

VENDOR_BACKLOG_SQL = with_ctes(CANDIDATES_CTE) + """
SELECT profile, vendor_code, count(*) AS rows, count(DISTINCT item_id) AS items,
       count(DISTINCT bib_id) AS bibs, min(create_date) AS oldest,
       CAST(date_diff('day', CAST(min(create_date) AS DATE), DATE '2024-02-01') AS INTEGER) AS oldest_days
FROM cand WHERE with_vendor GROUP BY profile, vendor_code
"""


def profile_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Candidate (item, bib) pairs routed to several profiles, per set of
    profiles: how many pairs share that set and how many distinct rules the
    set spans (more than one rule means separate cached verdicts)."""
    inp = Inputs(spark, base)
    c = routing.candidates(inp.cat, inp.profiles).select("item_id", "bib_id", "profile", "rule").distinct()
    # a pair's profile set is bounded by the profile count
    sets = c.groupBy("item_id", "bib_id").agg(
        F.array_sort(F.collect_set("profile")).alias("profiles"),
        F.countDistinct("rule").alias("rules"),
    ).where(F.size("profiles") >= 2)
    return sets.groupBy(F.array_join("profiles", ",").alias("profiles"), "rules").agg(
        F.count(F.lit(1)).alias("pairs")
    )

PROFILE_OVERLAP_SQL = with_ctes(CANDIDATES_CTE) + """,
pairs AS (
  SELECT item_id, bib_id, list_sort(list(DISTINCT profile)) AS ps, count(DISTINCT rule) AS rules
  FROM cand GROUP BY item_id, bib_id HAVING count(DISTINCT profile) >= 2
)
SELECT array_to_string(ps, ',') AS profiles, rules, count(*) AS pairs FROM pairs GROUP BY ps, rules
"""
