"""Named queries about the uncataloged backlog (no lookups involved)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqueue.functions.dates import days_until
from catqueue.operators import graph, holdings, local_copy, local_fields, routing, summary
from catqueue.plans import treemap
from catqueue.plans.inputs import AS_OF, Inputs
from catqueue.sources import sinks
from catqueue.plans.sql_common import (
    BACKLOG_CTE, CANDIDATES_CTE, GROUPS_CTE, MARKED_CTE, TREEMAP_BACKLOG_CTE, with_ctes,
)
from catqueue.workspace import run_dir, stored


def backlog_by_language(spark: SparkSession, base: str) -> DataFrame:
    """Items, 904$e range and oldest item per language: the weekly snapshot."""
    return summary.backlog_by_language(Inputs(spark, base).cat, AS_OF)


def backlog_age(spark: SparkSession, base: str) -> DataFrame:
    """Oldest backlog item per language as a date, days and whole years."""
    return summary.backlog_age(Inputs(spark, base).cat, AS_OF)


def language_group_join(spark: SparkSession, base: str) -> DataFrame:
    """Treemap leaves: items, group, age in years and oldest date per language."""
    return summary.treemap_leaves(Inputs(spark, base).cat, AS_OF)


def treemap_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Treemap totals at the language and group levels."""
    return summary.treemap_rollup(summary.treemap_leaves(Inputs(spark, base).cat, AS_OF))


def backlog_treemap(spark: SparkSession, base: str) -> DataFrame:
    """The weekly backlog job: snapshot, treemap JSON, leaves."""
    return treemap.backlog_treemap(spark, Inputs(spark, base).cat, AS_OF, run_dir(spark, "treemap"))


def backlog_snapshot_write(spark: SparkSession, base: str) -> DataFrame:
    """Write the dated snapshot twice and read back that date: one copy."""
    out = run_dir(spark, "snapshot")
    summ = summary.backlog_by_language(Inputs(spark, base).cat, AS_OF)
    sinks.write_snapshot(summ, out)
    sinks.write_snapshot(summ, out)
    return sinks.read_snapshot(spark, out, AS_OF.strftime("%Y%m%d"))


def treemap_json_export(spark: SparkSession, base: str) -> DataFrame:
    """Write the treemap objects as one JSON file and read them back."""
    out = run_dir(spark, "treemap-json")
    leaves = summary.treemap_leaves(Inputs(spark, base).cat, AS_OF)
    sinks.write_treemap_json(summary.treemap_json(leaves), out)
    back = spark.read.text(out)
    return back.select(F.get_json_object("value", "$.lang").alias("lang"), F.col("value").alias("json"))


def backlog_age_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th-percentile age per language (rank error ≤ 0.1%)."""
    rows = summary.treemap_backlog(Inputs(spark, base).cat)
    age = days_until(F.col("create_date"), AS_OF)
    q = F.percentile_approx(age, [0.5, 0.9], 1000)
    return rows.groupBy(F.col("language").alias("lang")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(age).alias("max_days"), q.alias("_q")
    ).select("lang", "rows", "max_days", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"))


def unrouted_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Backlog that no profile picks up, with the test that keeps it off."""
    inp = Inputs(spark, base)
    return routing.unrouted_backlog(inp.cat, inp.profiles)


def backlog_age_by_profile(spark: SparkSession, base: str) -> DataFrame:
    """Candidate rows, distinct items and oldest/newest item per profile."""
    inp = Inputs(spark, base)
    c = routing.candidates(inp.cat, inp.profiles)
    agg = c.groupBy("profile").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("item_id").alias("items"),
        F.min("create_date").alias("oldest"), F.max("create_date").alias("newest"),
    )
    return inp.profiles.select("profile").join(agg, "profile", "left").select(
        "profile", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("items", F.lit(0)).alias("items"),
        "oldest", "newest", days_until(F.col("oldest"), AS_OF).alias("oldest_days"),
    )


def backlog_location_summary(spark: SparkSession, base: str) -> DataFrame:
    """Backlog rows, items, bibs and oldest item per holdings location."""
    rows = holdings.backlog_rows(Inputs(spark, base).cat)
    return rows.groupBy("location_id").agg(
        F.min("location_name").alias("location_name"),
        F.count(F.lit(1)).alias("rows"), F.countDistinct("item_id").alias("items"),
        F.countDistinct("bib_id").alias("bibs"), F.min("create_date").alias("oldest"),
    )


def missing_902_join(spark: SparkSession, base: str) -> DataFrame:
    """Backlog rows per language, kept and dropped by the local 902$a mark."""
    cat = Inputs(spark, base).cat
    marked = local_fields.marked_bibs(cat.bib_field).withColumn("_marked", F.lit(True))
    rows = holdings.backlog_records(cat, cat.bib_text.join(marked, "bib_id", "left"))
    is_marked = F.coalesce("_marked", F.lit(False))
    return rows.groupBy("language").agg(
        F.sum(F.when(~is_marked, F.col("rows")).otherwise(0)).alias("rows"),
        F.sum(F.when(is_marked, F.col("rows")).otherwise(0)).alias("marked_rows"),
    )


def barcode_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Backlog items with no barcode or more than one."""
    cat = Inputs(spark, base).cat
    items = holdings.backlog_rows(cat).select("item_id").distinct()
    codes = cat.item_barcode.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("barcodes"),
        F.sum(F.when(F.col("barcode_status") == 2, 1).otherwise(0)).cast("long").alias("inactive"),
    )
    j = items.join(codes, "item_id", "left").select(
        "item_id", F.coalesce("barcodes", F.lit(0)).alias("barcodes"),
        F.coalesce("inactive", F.lit(0)).cast("long").alias("inactive"),
    )
    return j.where(F.col("barcodes") != 1)


def bound_with_items(spark: SparkSession, base: str) -> DataFrame:
    """Backlog items whose holdings record is linked to two or more bibs."""
    cat = Inputs(spark, base).cat
    links = cat.bib_mfhd.groupBy("mfhd_id").agg(
        F.count(F.lit(1)).alias("bibs"), F.min("bib_id").alias("min_bib_id")
    ).where(F.col("bibs") >= 2)
    # counted per record and stored, so that the join can split a record with very many items
    records = holdings.record_bibs(cat, uncataloged=True).groupBy("mfhd_id").agg(F.count(F.lit(1)).alias("each"))
    records = stored(records.join(links, "mfhd_id"), "bound-with-records")
    items = holdings.status_items(cat, holdings.IN_PROCESS).groupBy("item_id", "mfhd_id").agg(F.count(F.lit(1)).alias("statuses"))
    return items.join(records, "mfhd_id").select("item_id", "mfhd_id", "bibs", (F.col("statuses") * F.col("each")).alias("rows"), "min_bib_id")


def local_copy_match(spark: SparkSession, base: str) -> DataFrame:
    """Backlog bibs that the library has already cataloged under some bib."""
    return local_copy.local_copies(Inputs(spark, base).cat)


def bound_with_groups(spark: SparkSession, base: str) -> DataFrame:
    """Bound-with clusters: connected bibs and holdings records."""
    return graph.bound_with_groups(Inputs(spark, base).cat.bib_mfhd)


# --- result SQL (DuckDB) stating what the queries above return ----------


_FIRST_904 = """
f904 AS (SELECT bib_id, nullif(arg_min(value, seq), '') AS v FROM bib_field
         WHERE tag = '904' AND code = 'e' GROUP BY bib_id)"""

BACKLOG_BY_LANGUAGE_SQL = with_ctes(TREEMAP_BACKLOG_CTE, _FIRST_904) + """
SELECT tb.language AS lang, count(*) AS total, max(f.v) AS max904, min(f.v) AS min904,
       strftime(min(tb.create_date), '%Y%m%d') AS mincre, '20240201' AS today,
       CAST(date_diff('day', CAST(min(tb.create_date) AS DATE), DATE '2024-02-01') AS INTEGER) AS max_age_in_days,
       CAST(min(tb.create_date) AS DATE) AS maxdate
FROM tb LEFT JOIN f904 f ON f.bib_id = tb.bib_id
GROUP BY tb.language
"""

BACKLOG_AGE_SQL = with_ctes(TREEMAP_BACKLOG_CTE) + """
SELECT lang, maxdate, strftime(maxdate, '%Y%m%d') AS mincre, age_days,
       CAST(floor(age_days / 365.0) AS INTEGER) AS age_years
FROM (SELECT language AS lang, CAST(min(create_date) AS DATE) AS maxdate,
             CAST(date_diff('day', CAST(min(create_date) AS DATE), DATE '2024-02-01') AS INTEGER) AS age_days
      FROM tb GROUP BY language)
"""

LANGUAGE_GROUP_LEAVES_SQL = with_ctes(TREEMAP_BACKLOG_CTE, GROUPS_CTE) + """
SELECT count(*) AS value, tb.language AS lang, g.grp AS "group",
       CAST(floor(date_diff('day', CAST(min(tb.create_date) AS DATE), DATE '2024-02-01') / 365.0) AS INTEGER) AS age,
       strftime(CAST(min(tb.create_date) AS DATE), '%Y-%m-%d') AS maxdate
FROM tb JOIN groups g ON g.lang = tb.language
GROUP BY tb.language, g.grp
"""

TREEMAP_ROLLUP_SQL = with_ctes(TREEMAP_BACKLOG_CTE, GROUPS_CTE) + """,
leaves AS (
  SELECT count(*) AS value, tb.language AS lang, g.grp AS grp,
         CAST(floor(date_diff('day', CAST(min(tb.create_date) AS DATE), DATE '2024-02-01') / 365.0) AS INTEGER) AS age
  FROM tb JOIN groups g ON g.lang = tb.language GROUP BY tb.language, g.grp
)
SELECT 'lang' AS level, grp AS "group", lang, value, age FROM leaves
UNION ALL
SELECT 'group', grp, NULL, sum(value)::BIGINT, max(age) FROM leaves GROUP BY grp
"""

BACKLOG_AGE_BY_PROFILE_SQL = with_ctes(CANDIDATES_CTE) + """
SELECT p.profile, count(c.item_id) AS rows, count(DISTINCT c.item_id) AS items,
       min(c.create_date) AS oldest, max(c.create_date) AS newest,
       CAST(date_diff('day', CAST(min(c.create_date) AS DATE), DATE '2024-02-01') AS INTEGER) AS oldest_days
FROM hold_profile p LEFT JOIN cand c ON c.profile = p.profile
GROUP BY p.profile
"""

BACKLOG_LOCATION_SUMMARY_SQL = with_ctes(BACKLOG_CTE) + """
SELECT location_id, min(location_name) AS location_name, count(*) AS rows,
       count(DISTINCT item_id) AS items, count(DISTINCT bib_id) AS bibs, min(create_date) AS oldest
FROM backlog GROUP BY location_id
"""

MISSING_902_SQL = with_ctes(BACKLOG_CTE, MARKED_CTE) + """
SELECT language,
       sum(CASE WHEN bib_id IN (SELECT bib_id FROM marked) THEN 0 ELSE 1 END)::BIGINT AS rows,
       sum(CASE WHEN bib_id IN (SELECT bib_id FROM marked) THEN 1 ELSE 0 END)::BIGINT AS marked_rows
FROM backlog GROUP BY language
"""

BARCODE_ANOMALIES_SQL = with_ctes(BACKLOG_CTE) + """
SELECT i.item_id, count(b.item_id) AS barcodes,
       sum(CASE WHEN b.barcode_status = 2 THEN 1 ELSE 0 END)::BIGINT AS inactive
FROM (SELECT DISTINCT item_id FROM backlog) i
LEFT JOIN item_barcode b ON b.item_id = i.item_id
GROUP BY i.item_id HAVING count(b.item_id) <> 1
"""

BOUND_WITH_ITEMS_SQL = with_ctes(BACKLOG_CTE) + """,
links AS (SELECT mfhd_id, count(*) AS bibs, min(bib_id) AS min_bib_id FROM bib_mfhd
          GROUP BY mfhd_id HAVING count(*) >= 2)
SELECT b.item_id, b.mfhd_id, l.bibs, count(*) AS rows, l.min_bib_id
FROM backlog b JOIN links l ON l.mfhd_id = b.mfhd_id
GROUP BY b.item_id, b.mfhd_id, l.bibs, l.min_bib_id
"""

UNROUTED_BACKLOG_SQL = with_ctes(CANDIDATES_CTE) + """,
rows AS (
  SELECT DISTINCT b.item_id, b.bib_id, b.language, b.location_id, b.bib_format, b.isbn, b.suppress_in_opac,
         regexp_extract(b.isbn, '^(\\S*)', 1) AS clean
  FROM backlog b ANTI JOIN cand c ON c.item_id = b.item_id AND c.bib_id = b.bib_id
),
tested AS (
  SELECT r.*, list_contains(p.locations, r.location_id) AS t1,
         t1 AND coalesce(list_contains(p.languages, r.language) <> p.negate, FALSE) AS t2,
         t2 AND (p.format_prefix IS NULL OR coalesce(starts_with(r.bib_format, p.format_prefix), FALSE)) AS t3,
         t3 AND (p.isbn_policy = 'any' OR coalesce(CASE p.isbn_policy WHEN 'raw' THEN r.isbn ELSE r.clean END, '') <> '') AS t4
  FROM rows r CROSS JOIN hold_profile p
)
SELECT item_id, bib_id, any_value(language), any_value(location_id), any_value(bib_format),
       CASE WHEN item_id NOT IN (SELECT item_id FROM item_barcode) THEN 'barcode'
            WHEN any_value(suppress_in_opac) IS DISTINCT FROM 'N' THEN 'suppressed'
            WHEN bib_id IN (SELECT bib_id FROM marked) THEN 'done'
            WHEN NOT bool_or(t1) THEN 'location' WHEN NOT bool_or(t2) THEN 'language'
            WHEN NOT bool_or(t3) THEN 'format' WHEN NOT bool_or(t4) THEN 'isbn' ELSE 'order' END AS reason
FROM tested GROUP BY item_id, bib_id
"""

LOCAL_COPY_MATCH_SQL = """
WITH bare AS (SELECT bib_id, upper(replace(replace(regexp_extract(isbn, '^[^\\s]+'), '-', ''), ':', '')) AS b FROM bib_text),
num AS (
  SELECT bib_id, CASE WHEN regexp_full_match(b, '978[0-9]{10}') THEN b[4:12] WHEN regexp_full_match(b, '[0-9]{9}[0-9X]') THEN b[1:9]
                      WHEN regexp_full_match(b, '[0-9]{13}') THEN b[1:12] END AS number FROM bare
),
own AS (
  SELECT t.bib_id, arg_min(m.normalized_call_no, m.mfhd_id) AS call_number
  FROM mfhd_master m JOIN bib_mfhd l USING (mfhd_id) JOIN bib_text t USING (bib_id) WHERE m.normalized_call_no <> '' GROUP BY t.bib_id
),
marked AS (SELECT bib_id FROM bib_field WHERE tag = '902' AND code = 'a' GROUP BY bib_id HAVING arg_min(value, seq) <> ''),
waiting AS (
  SELECT t.bib_id, count(DISTINCT s.item_id) AS items
  FROM item_status s JOIN item i USING (item_id) JOIN mfhd_master m USING (mfhd_id) JOIN bib_mfhd l USING (mfhd_id) JOIN bib_text t USING (bib_id)
  WHERE s.item_status = 22 AND coalesce(m.normalized_call_no, '') = '' AND t.bib_id NOT IN (SELECT bib_id FROM marked) GROUP BY t.bib_id
),
pairs AS (
  SELECT w.bib_id, w.items, o.bib_id AS other, o.call_number
  FROM waiting w JOIN num n ON n.bib_id = w.bib_id JOIN num k ON k.bib_id = w.bib_id OR k.number = n.number JOIN own o ON o.bib_id = k.bib_id
)
SELECT bib_id, any_value(items) AS items, count(DISTINCT other) AS cataloged_bibs,
       arg_min(other, (other <> bib_id, other)) AS match_bib_id, arg_min(call_number, (other <> bib_id, other)) AS call_number
FROM pairs GROUP BY bib_id
"""
