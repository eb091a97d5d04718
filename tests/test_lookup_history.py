"""Fetch histories, cache lifetimes and local copy against plain computations."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pandas as pd
import pytest

from catqueue.operators.lifetimes import LIFETIMES, replay_lifetimes
from catqueue.plans import backlog_queries, cache_queries, lookup_queries
from tests.conftest import data_dir
from tests.marc_plain import analyze
from tests.support import assert_same_rows, duck


def plain_replay(log, lifetimes):
    found = {}
    for lifetime in lifetimes:
        cache, n = {}, Counter()
        for r in sorted(log, key=lambda r: (r.verdict_date, r.log_id)):
            key = r.id_type, r.id, r.rule
            if key in cache and (r.verdict_date - cache[key][1]).days < lifetime:
                outdated = r.guess not in ("", cache[key][0])
                n.update(answered=1, outdated=outdated, missed=outdated and r.guess == "member")
            else:
                n["lookups"] += 1
                if r.guess:
                    cache[key] = r.guess, r.verdict_date
        found[lifetime] = (len(log), n["lookups"], n["answered"], n["outdated"], n["missed"])
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lifetimes_equal_a_replay_request_by_request(spark, folder):
    log = spark.read.parquet(f"{data_dir(folder)}/verdict_log.parquet").collect()
    assert {r[0]: tuple(r[1:]) for r in cache_queries.cache_lifetime_replay(spark, data_dir(folder)).collect()} == plain_replay(log, LIFETIMES)


def test_requests_of_one_day_are_taken_in_order(spark):
    guesses = ["", "member", "not found in oclc", "", "member", "", "", "not found in oclc"]   # made up for the test
    rows = [(k, 1, "isbn", "x", "standard", g, dt.date(2020, 1, 1 + k // 3)) for k, g in enumerate(guesses)]
    log = spark.createDataFrame(rows, "log_id long, bib_id long, id_type string, id string, rule string, guess string, verdict_date date")
    assert {r[0]: tuple(r[1:]) for r in replay_lifetimes(log, (0, 1, 2, 9)).collect()} == plain_replay(log.collect(), (0, 1, 2, 9))
    assert [tuple(r) for r in replay_lifetimes(log.limit(0), (7,)).collect()] == [(7, 0, 0, 0, 0, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_local_copy_equals_its_sql(spark, folder):
    assert_same_rows(backlog_queries.local_copy_match(spark, data_dir(folder)), duck(data_dir(folder)), backlog_queries.LOCAL_COPY_MATCH_SQL)


def test_fetch_histories_equal_a_plain_count(spark):
    fetches = pd.read_parquet(f"{data_dir('odd')}/lookup_response.parquet").drop_duplicates(["id_type", "id", "fetched_at"])
    by_id, by_day = defaultdict(list), defaultdict(list)
    for r in fetches.itertuples(index=False):
        fetch = (r.fetched_at.to_pydatetime(), r.landed_at.to_pydatetime(), r.status, analyze(r.status, r.body)["outcome"])
        by_id[r.id_type, r.id].append(fetch)
        by_day[fetch[0].date()].append((r.id_type, r.id, fetch[3]))
    want = {
        key: (len(f), min(f)[0], max(f)[0], max(f)[2], max(f)[3], sum(landed - fetched > dt.timedelta(days=1) for fetched, landed, _, _ in f))
        for key, f in by_id.items()}
    assert {tuple(r[:2]): tuple(r[2:]) for r in lookup_queries.lookup_id_status(spark, data_dir("odd")).collect()} == want
    for r in lookup_queries.lookup_demand_by_day(spark, data_dir("odd")).collect():
        own = by_day.pop(r.day)
        outcomes, ids = Counter(o for _, _, o in own), Counter(f[:2] for f in own)
        assert tuple(r)[1:7] == (len(own), len(ids), *(outcomes[o] for o in ("found", "not_found", "failed", "malformed")))
        assert r.top_id_share == pytest.approx(max(ids.values()) / len(own))
    assert not by_day
