"""Operators without result SQL, checked against brute-force versions."""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from catqueue.functions.text import repair_title
from catqueue.operators import cache as cache_ops
from catqueue.operators import graph, likelihood, ordering, routing
from catqueue.plans import backlog_queries as bq
from catqueue.plans import cache_queries as cq
from catqueue.plans import selection_queries as sq
from catqueue.plans.inputs import AS_OF, Inputs
from tests.conftest import data_dir
from tests.support import duck


def test_number_rows_is_gap_free_and_follows_order(spark):
    # made-up rows: one hot group, ties, NULL ordering values
    rows = [("hot", i % 7, None if i % 11 == 0 else i % 5) for i in range(5000)]
    rows += [("cold", i, i) for i in range(10)] + [("empty-ties", 1, 1)] * 3
    df = spark.createDataFrame(rows, "g string, a int, b int").repartition(8)
    out = ordering.number_rows(df, ["g"], [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()])
    got = out.toPandas()
    for g, part in got.groupby("g"):
        part = part.sort_values("row_no")
        assert list(part.row_no) == list(range(1, len(part) + 1))
        keys = list(zip(part.a, part.b.fillna(-1)))
        assert keys == sorted(keys), g


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for b, m in edges:
        ra, rb = find(("b", b)), find(("m", m))
        if ra != rb:
            parent[ra] = rb
    comps = defaultdict(set)
    for b, m in edges:
        comps[find(("b", b))].add(("b", b))
        comps[find(("b", b))].add(("m", m))
    out = {}
    for nodes in comps.values():
        bibs = sorted(n[1] for n in nodes if n[0] == "b")
        mfhds = {n[1] for n in nodes if n[0] == "m"}
        if len(bibs) >= 2:
            for b in bibs:
                out[b] = (bibs[0], len(bibs), len(mfhds))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bound_with_groups_match_union_find(spark, folder):
    edges = pd.read_parquet(f"{data_dir(folder)}/bib_mfhd.parquet")
    want = _union_find(list(zip(edges.bib_id, edges.mfhd_id)))
    got = {r.bib_id: (r.group_id, r.bibs, r.mfhds) for r in bq.bound_with_groups(spark, data_dir(folder)).collect()}
    assert got == want


def test_bound_with_chains_are_followed(spark):
    # made-up links: a chain b1-m1-b2-m2-b3, and a lone pair
    rows = [(1, 10), (2, 10), (2, 11), (3, 11), (7, 70)]
    df = spark.createDataFrame(rows, "bib_id long, mfhd_id long")
    got = {r.bib_id: (r.group_id, r.bibs, r.mfhds) for r in graph.bound_with_groups(df).collect()}
    assert got == {1: (1, 3, 2), 2: (1, 3, 2), 3: (1, 3, 2)}


def test_age_quantiles_within_one_percent_of_rank(spark):
    base = data_dir("sf0.01")
    got = {r.lang: r for r in bq.backlog_age_quantiles(spark, base).collect()}
    con = duck(base)
    ages = con.execute(bq.BACKLOG_BY_LANGUAGE_SQL.split("SELECT tb.language")[0] + """
        SELECT language, date_diff('day', CAST(create_date AS DATE), DATE '2024-02-01') FROM tb
    """).fetchall()
    by = defaultdict(list)
    for lang, a in ages:
        by[lang].append(a)
    for lang, xs in by.items():
        xs.sort()
        n = len(xs)
        r = got[lang]
        assert r.rows == n and r.max_days == xs[-1]
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (lang, q)


def test_lookup_estimate_within_five_percent(spark):
    base = data_dir("sf0.01")
    exact = {r.id_type: 0 for r in cq.lookup_worklist(spark, base).collect()}
    for r in cq.lookup_worklist(spark, base).collect():
        exact[r.id_type] += 1
    est = {r.id_type: r.estimate for r in cq.approx_lookup_isbns(spark, base).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_likelihood_matches_plain_estimate(spark):
    base = data_dir("sf0.01")
    inp = Inputs(spark, base)
    bibs = likelihood.bib_facts(inp.cat)
    ex = likelihood.cached_examples(inp.cache, inp.cat, bibs).toPandas()
    assert len(ex) == duck(base).execute(
        "SELECT count(DISTINCT (item_id, isbn, rule)) FROM verdict_cache WHERE guess <> ''").fetchone()[0]
    feats = [f"f_{f}" for f in likelihood.FEATURES]
    p0 = (ex.y.sum() + 1.0) / (len(ex) + 2.0)
    def logit(p):
        return math.log(p / (1 - p))

    weights = {}
    for f in feats:
        g = ex.dropna(subset=[f]).groupby(f).y.agg(["count", "sum"])
        weights[f] = {k: logit((s + 10.0 * p0) / (n + 10.0)) - logit(p0) for k, (n, s) in g.iterrows()}
    got = cq.member_copy_likelihood(spark, base).toPandas()
    marked = cache_ops.mark_freshness(routing.candidates(inp.cat, inp.profiles), inp.cache, AS_OF, 30)
    need = marked.where((F.col("state") == "new") & F.col("clean_isbn").isNotNull()).select(
        "profile", "item_id", "bib_id", "rule", F.col("clean_isbn").alias("id")).distinct()
    need = likelihood.with_facts(need, bibs).toPandas()
    want = {}
    for r in need.itertuples(index=False):
        z = logit(p0) + sum(weights[f].get(getattr(r, f), 0.0) for f in feats)
        want[(r.profile, r.item_id, r.bib_id, r.id)] = 1 / (1 + math.exp(-z))
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        assert abs(r.p_member - want[(r.profile, r.item_id, r.bib_id, r.id)]) < 1e-9
    for _, part in got.groupby("profile"):
        part = part.sort_values("rank")
        assert list(part["rank"]) == list(range(1, len(part) + 1))
        assert list(part.p_member) == sorted(part.p_member, reverse=True)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_title_repair_matches_python_decoding(spark, folder):
    base = data_dir(folder)
    got = {r.bib_id: r.title for r in sq.title_repair(spark, base).collect()}
    df = pd.read_parquet(f"{base}/bib_text.parquet")
    for b, t in zip(df.bib_id, df.title_brief):
        want = None if t is None else bytes(t).decode("utf-8", "ignore").replace("\ufffd", "")
        assert got[b] == want, b


def test_title_repair_on_cut_bytes(spark):
    # made-up titles: a cut euro sign, a stray continuation byte, a present U+FFFD
    cases = [b"Caf\xc3", b"Caf\xc3\xa9 \xe2\x82", b"a\x80b", "x\ufffdy".encode(), b" Plain & blank ", None]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, t binary")
    got = [r.title for r in df.select("i", repair_title(F.col("t")).alias("title")).orderBy("i").collect()]
    assert got == ["Caf", "Café ", "ab", "xy", " Plain & blank ", None]
