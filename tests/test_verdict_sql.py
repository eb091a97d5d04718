"""Classification, cache and picklist queries against SQL over plain facts.

The facts of each fetch come from the plain-Python MARC reading in
``tests.marc_plain``; the verdict, cache and policy logic is then stated
in SQL, independently of the DataFrame plans.
"""

from __future__ import annotations

import pandas as pd
import pytest

from catqueue.plans import cache_queries as cq
from catqueue.plans import lookup_queries as lq
from catqueue.plans import picklist_queries as pq
from tests.conftest import data_dir
from tests.marc_plain import SUBJECTS, analyze
from tests.support import assert_same_rows, duck

FACT_COLUMNS = [
    "outcome", "elvi", "record_type", "lit_form", "rec_lang", "oclcnum", "callno", "cat_lang", "pcc", "lc_copy",
    "member_standard", "member_dvd", "member_recap",
]


def duck_with_facts(folder: str, subjects=SUBJECTS):
    base = data_dir(folder)
    con = duck(base)
    df = pd.read_parquet(f"{base}/lookup_response.parquet").drop_duplicates(["id_type", "id", "fetched_at"])
    facts = [analyze(s, b, subjects) for s, b in zip(df["status"], df["body"])]
    out = df[["id_type", "id", "fetched_at"]].reset_index(drop=True)
    for c in FACT_COLUMNS:
        out[c] = [f.get(c) for f in facts]
    con.register("facts_df", out)
    con.execute("CREATE VIEW response_facts AS SELECT * FROM facts_df")
    return con


CASES = [
    (lq.response_enrichment, lq.RESPONSE_ENRICHMENT_SQL),
    (lq.record_match_check, lq.RECORD_MATCH_CHECK_SQL),
    (cq.cache_rebuild, cq.CACHE_REBUILD_SQL),
    (lq.copy_verdict, lq.COPY_VERDICT_SQL),
    (lq.encoding_level_mix, lq.ENCODING_LEVEL_MIX_SQL),
    (lq.member_rate_by_profile, lq.MEMBER_RATE_SQL),
    (lq.pcc_lc_copy_share, lq.PCC_LC_COPY_SHARE_SQL),
    (pq.picklist_policy, pq.PICKLIST_POLICY_SQL),
    (pq.cold_cache_picklist_counts, pq.COLD_PICKLIST_COUNTS_SQL),
    (pq.picklist_counts, pq.WARM_PICKLIST_COUNTS_SQL),
    (cq.verdict_union, pq.VERDICT_UNION_SQL),
    (cq.cache_upsert, pq.CACHE_UPSERT_SQL),
    (cq.cache_churn, pq.CACHE_CHURN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_verdicts_match_result_sql(spark, folder, query, sql):
    assert_same_rows(query(spark, data_dir(folder)), duck_with_facts(folder), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_picklist_run_rows_match_result_sql(spark, folder):
    rows = pq.picklist_run(spark, data_dir(folder)).drop("title")
    assert_same_rows(rows, duck_with_facts(folder), pq.PICKLIST_RUN_UNTITLED_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_subject_list_change_equals_two_plain_readings(spark, folder):
    documented = {f"65{i}" for i in range(10) if i != 3} | {"600", "610", "611"}
    rows = "SELECT profile, clean_isbn, count(*) FILTER (guess = 'member') FROM verdict GROUP BY ALL"
    before, after = [
        {(p, i): n for p, i, n in duck_with_facts(folder, tags).execute(lq.with_ctes(lq.COLD_VERDICT_CTE) + rows).fetchall()}
        for tags in (SUBJECTS, documented)
    ]
    got = {r.profile: tuple(r)[1:] for r in lq.subject_list_change(spark, data_dir(folder)).collect()}
    for profile, counts in got.items():
        pairs = [(n, after[key]) for key, n in before.items() if key[0] == profile]
        assert counts == (sum(b for b, _ in pairs), sum(a for _, a in pairs),
                          sum(max(a - b, 0) for b, a in pairs), sum(max(b - a, 0) for b, a in pairs))
    assert len(got) == 14
