"""SQL building blocks (DuckDB dialect) for the result SQL of the queries.

The named queries' result SQL states each result directly over the
extract tables (registered as views under their names). The test suite uses
it to check the DataFrame plans; the jobs never run it.
"""

CLEAN_ISBN = (
    "CASE WHEN {c} IS NULL OR regexp_extract({c}, '^(\\S*)', 1) = '' THEN NULL "
    "ELSE regexp_extract({c}, '^(\\S*)', 1) END"
)

# The uncataloged backlog: In Process items whose holdings has no call number.
BACKLOG_CTE = """
backlog AS (
  SELECT s.item_id, s.item_status, i.mfhd_id, bm.bib_id, m.location_id, m.location_name,
         m.normalized_call_no, i.create_date, b.language, b.isbn, b.bib_format,
         b.suppress_in_opac, b.title_brief
  FROM item_status s
  JOIN item i ON i.item_id = s.item_id
  JOIN mfhd_master m ON m.mfhd_id = i.mfhd_id
  JOIN bib_mfhd bm ON bm.mfhd_id = m.mfhd_id
  JOIN bib_text b ON b.bib_id = bm.bib_id
  WHERE s.item_status = 22 AND (m.normalized_call_no IS NULL OR m.normalized_call_no = '')
)"""

# Bibs whose first 902$a is not empty.
MARKED_CTE = """
marked AS (
  SELECT bib_id FROM (
    SELECT bib_id, arg_min(value, seq) AS v FROM bib_field
    WHERE tag = '902' AND code = 'a' GROUP BY bib_id
  ) WHERE v <> ''
)"""

# Every profile's candidate rows: backlog, barcode, suppress flag, no 902$a,
# the profile's language, location, ISBN and format tests, order lines for
# vendor profiles.
CANDIDATES_CTE = BACKLOG_CTE + "," + MARKED_CTE + """,
routed AS (
  SELECT p.profile, p.rule, p.policy, p.with_vendor, p.id_type, bl.*, ib.item_barcode,
         """ + CLEAN_ISBN.format(c="bl.isbn") + """ AS clean_isbn
  FROM backlog bl
  JOIN item_barcode ib ON ib.item_id = bl.item_id
  JOIN hold_profile p ON list_contains(p.locations, bl.location_id)
  WHERE bl.suppress_in_opac = 'N'
    AND bl.bib_id NOT IN (SELECT bib_id FROM marked)
    AND bl.language IS NOT NULL
    AND CASE WHEN p.negate THEN NOT list_contains(p.languages, bl.language)
             ELSE list_contains(p.languages, bl.language) END
    AND (p.format_prefix IS NULL OR starts_with(bl.bib_format, p.format_prefix))
    AND CASE WHEN p.isbn_policy = 'clean' THEN (""" + CLEAN_ISBN.format(c="bl.isbn") + """) IS NOT NULL
             WHEN p.isbn_policy = 'raw' THEN bl.isbn IS NOT NULL AND bl.isbn <> ''
             WHEN p.isbn_policy = 'any' THEN TRUE ELSE FALSE END
),
cand AS (
  SELECT r.*, NULL::BIGINT AS line_item_id, NULL::BIGINT AS po_id, NULL::VARCHAR AS vendor_code
  FROM routed r WHERE NOT r.with_vendor
  UNION ALL
  SELECT r.*, o.line_item_id, o.po_id, o.vendor_code
  FROM routed r JOIN order_line o ON o.bib_id = r.bib_id WHERE r.with_vendor
)"""

# Backlog of the treemap: no 902$a, language among the treemap groups.
TREEMAP_LANGS = (
    "'spa','por','cat','rus','ukr','bul','srp','chu','chv','tat','aze','bel',"
    "'tur','ara','eng','fre','ger','ita','dut','rum','lat'"
)
TREEMAP_BACKLOG_CTE = BACKLOG_CTE + "," + MARKED_CTE + """,
tb AS (
  SELECT * FROM backlog
  WHERE language IN (""" + TREEMAP_LANGS + """)
    AND bib_id NOT IN (SELECT bib_id FROM marked)
)"""

GROUPS_CTE = """
groups(lang, grp) AS (VALUES
  ('ara','Arabic'), ('tur','Turkish'),
  ('spa','Latin American'), ('por','Latin American'), ('cat','Latin American'),
  ('rus','Cyrillic'), ('ukr','Cyrillic'), ('bul','Cyrillic'), ('srp','Cyrillic'), ('chu','Cyrillic'),
  ('chv','Cyrillic'), ('tat','Cyrillic'), ('aze','Cyrillic'), ('bel','Cyrillic'),
  ('eng','Roman'), ('fre','Roman'), ('ger','Roman'), ('ita','Roman'), ('dut','Roman'),
  ('rum','Roman'), ('lat','Roman')
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


# Verdicts need the facts of each fetch, which SQL cannot parse from XML: a
# view ``response_facts`` (id_type, id, fetched_at, outcome and the record
# facts of catqueue.sources.responses.RECORD_FACTS plus member_standard,
# member_dvd, member_recap) must be registered beside the extract tables.
COLD_VERDICT_CTE = CANDIDATES_CTE + """,
latest AS (
  SELECT DISTINCT ON (id_type, id) * FROM response_facts ORDER BY id_type, id, fetched_at DESC
),
enr AS (
  SELECT c.*, l.outcome AS r_outcome, l.elvi AS r_elvi, l.lit_form AS r_lit, l.rec_lang AS r_lang,
         l.oclcnum AS r_oclcnum, l.callno AS r_callno, l.cat_lang AS r_cat_lang, l.pcc AS r_pcc,
         l.lc_copy AS r_lc_copy,
         CASE c.rule WHEN 'standard' THEN l.member_standard WHEN 'dvd' THEN l.member_dvd
                     WHEN 'recap' THEN l.member_recap END AS r_member
  FROM cand c LEFT JOIN latest l ON l.id_type = c.id_type AND l.id = c.clean_isbn
),
cv AS (
  SELECT e.*,
         CASE WHEN e.clean_isbn IS NULL THEN 'no_isbn' WHEN e.r_outcome IS NULL THEN 'failed'
              ELSE e.r_outcome END AS outcome
  FROM enr e
),
verdict AS (
  SELECT v.*,
         CASE WHEN v.outcome = 'found' AND coalesce(v.r_member, FALSE) THEN 'member'
              WHEN v.outcome = 'found' THEN 'in oclc but not member'
              WHEN v.outcome = 'not_found' THEN 'not found in oclc' END AS guess,
         CASE WHEN v.outcome = 'found' THEN v.r_pcc ELSE 'no' END AS pcc_v,
         CASE WHEN v.outcome = 'found' THEN v.r_lc_copy ELSE 'no' END AS lc_copy_v,
         CASE WHEN v.outcome = 'found' THEN v.r_elvi END AS elvi_v
  FROM cv v
)"""

POLICY_KEEPS = """CASE policy
  WHEN 'all' THEN TRUE
  WHEN 'members' THEN coalesce({guess} = 'member', FALSE)
  WHEN 'members_by_level' THEN coalesce({guess} = 'member', FALSE) AND coalesce({elvi} IN ('I', 'L', '4', ' '), FALSE)
  WHEN 'nonfull_or_member' THEN coalesce({elvi} <> ' ', TRUE) OR coalesce({guess} = 'member', FALSE)
  ELSE FALSE END"""

# Warm cache: fresh keys answer from the cache, new and stale ones from the
# cold verdict.
WARM_VERDICT_CTE = COLD_VERDICT_CTE + """,
vc AS (SELECT DISTINCT ON (item_id, isbn, rule) * FROM verdict_cache),
warm AS (
  SELECT v.*, coalesce(v.clean_isbn, 'none') AS cache_isbn,
         CASE WHEN k.item_id IS NULL THEN 'new'
              WHEN abs(date_diff('day', k.date, DATE '2024-02-01')) >= 30 THEN 'stale'
              ELSE 'fresh' END AS state,
         k.guess AS k_guess, k.elvi AS k_elvi, k.lang AS k_lang, k.cat_lang AS k_cat_lang,
         k.oclcnum AS k_oclcnum, k.callno AS k_callno, k.pcc AS k_pcc, k.lc_copy AS k_lc_copy
  FROM verdict v LEFT JOIN vc k
    ON k.item_id = v.item_id AND k.isbn = coalesce(v.clean_isbn, 'none') AND k.rule = v.rule
),
final AS (
  SELECT w.*,
         CASE WHEN state = 'fresh' THEN 'cache' ELSE 'lookup' END AS source,
         CASE WHEN state = 'fresh' THEN nullif(k_guess, '') ELSE guess END AS w_guess,
         CASE WHEN state = 'fresh' THEN nullif(k_elvi, '') ELSE elvi_v END AS w_elvi,
         CASE WHEN state = 'fresh' THEN nullif(k_lang, '') WHEN outcome = 'found' THEN r_lang END AS w_lang,
         CASE WHEN state = 'fresh' THEN nullif(k_cat_lang, '') WHEN outcome = 'found' THEN r_cat_lang END AS w_cat_lang,
         CASE WHEN state = 'fresh' THEN nullif(k_oclcnum, '') WHEN outcome = 'found' THEN r_oclcnum END AS w_oclcnum,
         CASE WHEN state = 'fresh' THEN nullif(k_callno, '') WHEN outcome = 'found' THEN r_callno END AS w_callno,
         CASE WHEN state = 'fresh' THEN nullif(k_pcc, '') ELSE pcc_v END AS w_pcc,
         CASE WHEN state = 'fresh' THEN nullif(k_lc_copy, '') ELSE lc_copy_v END AS w_lc_copy
  FROM warm w
)"""
