"""Prefix tries, document fingerprints and whitened vectors against plain versions."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from catqueue.llm import merkle, prefixes, spectrum, whitening
from tests.llm.support import CLASHING, ODD_TEXTS, documents, with_odd_rows

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(talks):
    """Every node of the trie of {id: [(role, text), ...]}, from lists of its members."""
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(own) - 1) * len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in own if len(talks[c]) == len(node))
        rows.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children[node]), leaves[node], saved[node],
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


# Conversations made up for the test; number 0 and all above 20 begin alike.
def _talks():
    talks = {c: [("user", f"q{c % 4}"), ("assistant", "é" * (c % 3)), ("user", f"more {c % 7}")][: c % 5] for c in range(20)}
    talks |= {c: [("user", "hello"), ("assistant", "hi"), *[("user", str(k)) for k in range(c % 4)]] for c in range(20, 60)}
    return talks | {60: [("user", "hello" * 9000)], 61: [("", ""), ("", "")], 62: [("user:", "x")], 63: [("user", ":x")]}


@pytest.mark.parametrize("unproven", [0, 2, 1])
def test_trie_equals_a_plain_one(spark, monkeypatch, unproven):
    """Also if the sketch cannot prove every second prefix unique, or none, and ids are hashed in many pieces."""
    if unproven:
        marked = prefixes._marked
        doubtful = lambda half: F.col(half) % unproven == 0
        monkeypatch.setattr(prefixes, "IDS", 3)
        monkeypatch.setattr(prefixes, "_marked", lambda chains: marked(chains).withColumn(
            "shared", F.col("shared") | doubtful("a") | (F.col("depth") > 1) & doubtful("before")))
    talks = _talks()
    rows = [(c, None if k == 0 else k, role or None, text or None) for c, talk in talks.items() for k, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x")], TURNS).select("*", *(F.lit(1).alias(c) for c in CLASHING))
    ids = spark.createDataFrame([(c,) for c in talks] + [(None,), (3,)], "conv_id long")
    got = [tuple(r) for r in prefixes.prefix_tree(turns, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(talks)


def test_repeated_turns_are_turns_and_nothing_gives_nothing(spark):
    turns = spark.createDataFrame([(1, 5, "user", "a")] * 3 + [(2, 5, "user", "a")], TURNS)
    assert {tuple(r) for r in prefixes.prefix_tree(turns).collect()} == plain_trie({1: [("user", "a")] * 3, 2: [("user", "a")]})
    assert prefixes.prefix_tree(turns.limit(0)).count() == 0
    turnless = prefixes.prefix_tree(turns.limit(0), spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert {tuple(r) for r in turnless} == plain_trie({2: [], 4: []})


VERSIONS = [  # text before, text after, and what only one of them has
    ("One. Two. Three.", "One. Two! Three.", ["Two. "], ["Two! "]),
    ("First.\nSecond.\n\nThird. End.", "First.\nSecond.\n\nThird. Fin.", ["End."], ["Fin."]),
    ("a\n\n\nb", "a\n\n\nc", ["b"], ["c"]),
    ("Same.", "Same.", [], []), ("", "New.", [], ["New."]), ("A. B.", "B. A.", ["A. ", "B."], ["B. ", "A."]),
    ("日本語。二つ目。", "日本語。三つ目。", ["二つ目。"], ["三つ目。"]),
]


def test_edits_are_located(spark):
    texts = spark.createDataFrame([(i, a, b) for i, (a, b, _, _) in enumerate(VERSIONS)], "doc_id long, a string, b string")
    printed = texts.select("doc_id", merkle.fingerprint("a").alias("before"), merkle.fingerprint("b").alias("after"))
    found = defaultdict(list)
    for r in merkle.edits(printed).orderBy("doc_id", "start").collect():
        found[r.doc_id, r.side].append(VERSIONS[r.doc_id][r.side == "after"][r.start : r.end])
    assert [(found[i, "before"], found[i, "after"]) for i in range(len(VERSIONS))] == [v[2:] for v in VERSIONS]


def test_equal_texts_and_no_others_have_equal_fingerprints(spark):
    docs = with_odd_rows(documents(spark, [*ODD_TEXTS, "a\n\nb", "a\nb", "a\n\n\nb", "a \nb"]))
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), merkle.fingerprint("text").alias("print")).collect()
    assert len({r.text for r in rows}) == len({r.print for r in rows}) == len({(r.text, r.print) for r in rows})


def test_likeness_is_the_share_of_common_text(spark):
    sentences = [f"This is sentence {i}. " for i in range(10, 70)]
    texts = ["".join(sentences), "".join(sentences[:45]) + "Else. " * 20, "".join(s.upper() for s in sentences), "", None]
    prints = documents(spark, texts).select("doc_id", merkle.fingerprint("text").alias("p"))
    pairs = prints.join(prints.where("doc_id = 0").select(F.col("p").alias("q")), F.lit(True))
    like = {r.doc_id: r.like for r in pairs.select("doc_id", merkle.likeness("p", "q").alias("like")).collect()}
    assert like[0] == 1 and 0.8 < like[1] < 0.9 and like[2] == like[3] == like[4] == 0
    assert prints.where("doc_id > 2").select(merkle.likeness("p", F.max("p").over(merkle.Window.partitionBy())).alias("x")).distinct().count() == 1


def test_components_equal_a_full_decomposition():
    for seed in range(40):
        rng = np.random.default_rng(seed)
        points = np.round(rng.standard_normal((rng.integers(2, 200), rng.integers(1, 60))) * 10)
        points[:, ::3] *= 100   # a spectrum of very different sizes
        a, count = np.cov(points, rowvar=False, bias=True).reshape(points.shape[1], -1), int(rng.integers(1, 9))
        values, vectors = spectrum.largest_components(a, count)
        want = np.linalg.eigvalsh(a)[::-1][:count]
        assert np.abs(values - want[: len(values)]).max(initial=0) <= 1e-12 * want[0] and (want[len(values) :] < 1e-10 * want[0]).all()
        assert np.abs(a @ vectors - vectors * values).max(initial=0) <= 1e-12 * want[0]


VECTORS = "vec_id long, embedding array<float>"


def test_whitened_vectors_equal_a_plain_computation(spark):
    rng = np.random.default_rng(5)
    good = {i: [float(x) for x in np.float32(rng.standard_normal(6) * [3, 2, 1, 1, 0.5, 0])] for i in range(50)}
    good |= {50: good[3], 51: good[3], 52: [-0.0] * 6}
    bad = [(90, None), (91, []), (92, [math.nan] * 6), (93, [None] * 6), (94, [math.inf] * 6), (95, [1.0])]
    table = spark.createDataFrame([*good.items(), *bad, (None, good[7])], VECTORS).select("*", *(F.lit(1).alias(c) for c in CLASHING))
    rows = whitening.whiten(table).collect()
    grid = {i: [math.floor(256 * x) for x in v] for i, v in good.items()}
    fit = np.array(sorted(set(map(tuple, grid.values()))))
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit, rowvar=False, bias=True))
    assert len(rows) == 4 * (len(good) + 1)
    for r in rows:
        x, k = grid[7 if r.vec_id is None else r.vec_id], -r.component
        assert abs(r.whitened) == pytest.approx(abs((x - sums / n) @ vectors[:, k]) / values[k] ** 0.5, abs=1e-9)
        assert (r.n, r.deviation) == (n, sum((n * a - int(s)) ** 2 for a, s in zip(x, sums, strict=True)))
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], VECTORS)
    assert whitening.whiten(table).count() == whitening.whiten(table.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(9)], VECTORS)
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
