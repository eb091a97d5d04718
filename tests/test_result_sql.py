"""Each query that SQL can state is compared with its result SQL.

The DataFrame plans and the SQL are written independently; both run over
the same extract tables, including the deliberately dirty ``odd`` copy.
"""

from __future__ import annotations

import pytest

from catqueue.plans import (
    backlog_queries as bq,
    cache_queries as cq,
    catalog_queries as kq,
    selection_queries as sq,
    trend_queries as tq,
)
from tests.conftest import data_dir
from tests.support import assert_same_rows, duck

CASES = [
    (bq.backlog_by_language, bq.BACKLOG_BY_LANGUAGE_SQL),
    (bq.backlog_age, bq.BACKLOG_AGE_SQL),
    (bq.language_group_join, bq.LANGUAGE_GROUP_LEAVES_SQL),
    (bq.backlog_treemap, bq.LANGUAGE_GROUP_LEAVES_SQL),
    (bq.treemap_rollup, bq.TREEMAP_ROLLUP_SQL),
    (bq.backlog_snapshot_write, bq.BACKLOG_BY_LANGUAGE_SQL),
    (bq.backlog_age_by_profile, bq.BACKLOG_AGE_BY_PROFILE_SQL),
    (bq.backlog_location_summary, bq.BACKLOG_LOCATION_SUMMARY_SQL),
    (bq.missing_902_join, bq.MISSING_902_SQL),
    (bq.barcode_anomalies, bq.BARCODE_ANOMALIES_SQL),
    (bq.bound_with_items, bq.BOUND_WITH_ITEMS_SQL),
    (bq.unrouted_backlog, bq.UNROUTED_BACKLOG_SQL),
    (sq.holdings_join, sq.HOLDINGS_JOIN_SQL),
    (sq.in_process_filter, sq.IN_PROCESS_SQL),
    (sq.unsuppressed_filter, sq.UNSUPPRESSED_SQL),
    (sq.language_filter, sq.LANGUAGE_FILTER_SQL),
    (sq.location_filter, sq.LOCATION_FILTER_SQL),
    (sq.isbn_policy_filter, sq.ISBN_POLICY_FILTER_SQL),
    (sq.format_filter, sq.FORMAT_FILTER_SQL),
    (sq.item_range_filter, sq.ITEM_RANGE_SQL),
    (sq.barcode_join, sq.BARCODE_JOIN_SQL),
    (sq.profile_routing, sq.PROFILE_ROUTING_SQL),
    (sq.vendor_join, sq.VENDOR_JOIN_SQL),
    (sq.candidate_projection, sq.CANDIDATE_PROJECTION_SQL),
    (sq.candidate_order, sq.CANDIDATE_ORDER_SQL),
    (sq.subfield_lookup, sq.SUBFIELD_904E_SQL),
    (sq.publication_place, sq.PUBLICATION_PLACE_SQL),
    (sq.isbn_clean, sq.ISBN_CLEAN_SQL),
    (sq.spreadsheet_text, sq.SPREADSHEET_TEXT_SQL),
    (sq.shared_isbn_items, sq.SHARED_ISBN_ITEMS_SQL),
    (sq.vendor_backlog, sq.VENDOR_BACKLOG_SQL),
    (sq.profile_overlap, sq.PROFILE_OVERLAP_SQL),
    (cq.cache_freshness, cq.CACHE_FRESHNESS_SQL),
    (cq.lookup_worklist, cq.LOOKUP_WORKLIST_SQL),
    (cq.cache_state_mix, cq.CACHE_STATE_MIX_SQL),
    (cq.stale_cache_report, cq.STALE_CACHE_REPORT_SQL),
    (cq.picklist_yield, cq.PICKLIST_YIELD_SQL),
    (tq.quarterly_trends, tq.QUARTERLY_TRENDS_SQL),
    (tq.trend_scale, tq.TREND_SCALE_SQL),
    (tq.trend_latest, tq.TREND_LATEST_SQL),
    (kq.catalog_link_check, kq.CATALOG_LINK_CHECK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_result_sql(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same_rows(query(spark, base), duck(base), sql)
