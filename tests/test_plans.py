"""Physical plans: no cross joins, no Python but the XML reader, pushed-down scans.

Queries are planned (not run) over the smallest data folder and their
physical plans inspected.
"""

from __future__ import annotations

import pytest

from catqueue.operators import classify
from catqueue.plans import (
    backlog_queries as bq,
    cache_queries as cq,
    lookup_queries as lq,
    picklist_queries as pq,
    selection_queries as sq,
    trend_queries as tq,
)
from catqueue.sources import responses as resp
from catqueue.workspace import stored
from tests.conftest import data_dir

LAZY = [
    bq.backlog_by_language, bq.backlog_age, bq.language_group_join, bq.treemap_rollup,
    bq.backlog_age_quantiles, bq.backlog_age_by_profile, bq.backlog_location_summary,
    bq.missing_902_join, bq.barcode_anomalies, bq.bound_with_items,
    sq.holdings_join, sq.in_process_filter, sq.unsuppressed_filter, sq.language_filter,
    sq.location_filter, sq.isbn_policy_filter, sq.format_filter, sq.item_range_filter,
    sq.barcode_join, sq.profile_routing, sq.vendor_join, sq.candidate_projection,
    sq.subfield_lookup, sq.publication_place, sq.isbn_clean, sq.title_repair,
    sq.spreadsheet_text, sq.shared_isbn_items, sq.vendor_backlog,
    lq.response_outcome, lq.marc_parse, lq.marc_fixed_fields, lq.call_number_list,
    lq.call_number_flags, lq.subject_flags, lq.cataloging_language, lq.pcc_flag, lq.lc_copy_flag,
    lq.member_standard, lq.member_dvd, lq.member_recap, lq.lookup_id_status,
    lq.lookup_demand_by_day, lq.response_enrichment, lq.copy_verdict, lq.encoding_level_mix,
    lq.member_rate_by_profile, lq.pcc_lc_copy_share,
    cq.cache_freshness, cq.cache_state_mix, cq.lookup_worklist, cq.approx_lookup_isbns,
    cq.verdict_union, cq.stale_cache_report,
    pq.picklist_policy, pq.picklist_projection, pq.cold_cache_picklist_counts, pq.picklist_counts,
    tq.trend_scale, tq.trend_latest,
]

#: Queries whose own plan reads response bodies; the others may not evaluate any Python.
PARSING = {
    lq.response_outcome, lq.marc_parse, lq.marc_fixed_fields, lq.call_number_list,
    lq.call_number_flags, lq.subject_flags, lq.cataloging_language, lq.pcc_flag, lq.lc_copy_flag,
    lq.member_standard, lq.member_dvd, lq.member_recap, lq.lookup_id_status, lq.lookup_demand_by_day,
}

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")
PARSE = "ArrowEvalPython"


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", LAZY, ids=[q.__name__ for q in LAZY])
def test_plan_has_no_cross_join_or_python(spark, query):
    plan = physical_plan(query(spark, data_dir("sf0.001")))
    for bad in FORBIDDEN:
        assert bad not in plan, f"{query.__name__}: {bad}"
    assert plan.count(PARSE) == (query in PARSING)


def test_backlog_scan_prunes_columns_and_pushes_status(spark):
    plan = physical_plan(bq.backlog_by_language(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(item_status), EqualTo(item_status,22)" in plan
    # item_status_date is never read
    assert "item_status_date" not in plan


def test_candidates_are_planned_once_for_all_profiles(spark):
    plan = physical_plan(sq.profile_routing(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "Union" not in plan
    assert plan.count("item_status.parquet") == 1


@pytest.mark.parametrize("query", [lq.marc_parse, lq.response_outcome, lq.pcc_flag], ids=lambda q: q.__name__)
def test_each_body_is_parsed_once(spark, query):
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(PARSE) == 1


@pytest.mark.parametrize("query", [lq.copy_verdict, pq.picklist_policy], ids=lambda q: q.__name__)
def test_classification_parses_each_body_once_and_reads_the_stored_facts(spark, query, monkeypatch):
    plans = []
    monkeypatch.setattr(classify, "stored", lambda df, name: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or stored(df, name))
    assert PARSE not in query(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(PARSE) for plan in plans] == [1]


def test_quarantine_parses_each_body_once(spark):
    df = resp.quarantine(resp.read_responses(spark, f"{data_dir('sf0.001')}/lookup_response.parquet"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count(PARSE) == 1
