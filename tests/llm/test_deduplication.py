from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from catqueue.llm import exact, lines, minhash, vectors
from tests.llm.support import ODD_TEXTS, SCHEMA, documents, with_odd_rows, words_of


def _components(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in linked:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {i: root(i) for i in ids}


def _near_copies(seed):
    """Invented texts with edited copies around the threshold."""
    rng = random.Random(seed)
    texts = []
    for _ in range(25):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 5, 30, 120, 250]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = f"E{rng.randrange(50)}"
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    return texts


def _shingles(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    texts = _near_copies(1) + ODD_TEXTS
    sets = [_shingles(t) for t in texts]
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 85 * len(a | b)]
    expected = _components(range(len(texts)), pairs)
    rows = minhash.near_duplicates(with_odd_rows(documents(spark, texts))).collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), expected[r.doc_id], expected[r.doc_id] == r.doc_id)


def test_blocks_find_the_same_near_duplicates(spark, monkeypatch):
    docs = documents(spark, _near_copies(2))
    whole = sorted(minhash.near_duplicates(docs).collect())
    monkeypatch.setattr(minhash, "BUCKET_BLOCK", 2)
    monkeypatch.setattr(minhash, "FAMILY_BLOCK", 300)
    assert sorted(minhash.near_duplicates(docs).collect()) == whole


def test_parts_of_a_large_family_meet(spark, monkeypatch):
    """A chain of edits, many copies of one text, and texts alike but not near: one family of many blocks."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(200)]
    texts = []
    for _ in range(60):
        texts.append(" ".join(words + [f"end{rng.randrange(10**6)}"]))
    for step in range(40):
        words[step * 5] = f"E{step}"
        texts.append(" ".join(words))
    for _ in range(20):
        other = list(words)
        for at in rng.sample(range(200), 7):
            other[at] = f"O{rng.randrange(10**6)}"
        texts.append(" ".join(other))
    rng.shuffle(texts)
    sets = [_shingles(t) for t in texts]
    expected = _components(range(len(texts)), [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 85 * len(a | b)])
    assert 1 < len(set(expected.values())) < 30
    for block in (600, 3000):
        monkeypatch.setattr(minhash, "FAMILY_BLOCK", block)
        assert {r.doc_id: r.component_id for r in minhash.near_duplicates(documents(spark, texts)).collect()} == expected


def test_one_document_of_each_near_group_stays(spark):
    docs = documents(spark, _near_copies(3))
    kept = {r.doc_id for r in minhash.near_duplicates(docs).where("kept").collect()}
    result = minhash.drop_near_duplicates(docs)
    assert result.columns == docs.columns and {r.doc_id for r in result.collect()} == kept


def test_exact_duplicates_equal_grouping_by_text(spark):
    texts = ODD_TEXTS + ["two  words", "two words", "two\nwords", "two words "] + ["a" * 300 + c for c in "xyx"]
    plain = [re.sub("[\x20\x09-\x0d]+", " ", t or "") for t in texts] + ["", "one", plain_3 := "one"]
    assert plain_3 == texts[3]
    ids = [*range(len(texts)), None, None, 3]
    groups = defaultdict(list)
    for i, t in zip(ids, plain, strict=True):
        groups[t].append(i)
    rows = exact.mark_duplicates(with_odd_rows(documents(spark, texts))).collect()
    expected = []
    for i, t in zip(ids, plain, strict=True):
        keep = min(j for j in groups[t] if j is not None)
        expected.append((i, keep, len(groups[t]), i == keep, hashlib.sha256(t.encode()).hexdigest()))
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_lines_on_many_sites_stay_in_one_document(spark):
    shared, rare, short = "All rights reserved by the publisher.", "This line is on three sites only, see?", "Yes."
    texts = [f"Text number {i} begins in its own way.\n{shared}\n{short}\nAnd number {i} ends in its own way." for i in range(8)]
    texts += [f"Another text {i} of other sites here.\n{rare}\nAnother end of text {i} on these sites." for i in range(3)]
    docs = with_odd_rows(documents(spark, texts + ODD_TEXTS, source=lambda i: f"site{i}"))
    result = {r.doc_id: r for r in lines.drop_boilerplate(docs).collect() if r.doc_id is not None}
    for i, text in enumerate(texts + ODD_TEXTS):
        expected = text.replace(shared + "\n", "") if text and 0 < i < 8 else text
        assert result[i].text == expected
        assert result[i].n_chars == (len(expected) if expected is not None else None)
    assert lines.drop_boilerplate(docs).count() == docs.count()


def test_lines_near_the_threshold_are_counted_exactly(spark):
    text = lambda n, i: f"Start {n} {i} of a text.\nShared by exactly {n} of the many sites.\nEnd {n} {i} of a text."
    docs = documents(spark, [text(n, i) for n in range(2, 9) for i in range(n)], source=lambda i: f"site{i}")
    left = "\n".join(r.text for r in lines.drop_boilerplate(docs, least_sites=5).collect())
    assert [left.count(f"exactly {n} of") for n in range(2, 9)] == [2, 3, 4, 1, 1, 1, 1]


def test_a_template_around_different_texts_is_boilerplate(spark):
    top, rule, bottom = "Welcome to the network of our newspapers.", "-" * 30, "All rights reserved by the publisher."
    body = lambda i: f"Text number {i} begins in its own way.\n{rule}\nIt goes on as only text {i} does.\n{rule}\nAnd number {i} ends in its own way."
    docs = documents(spark, [f"{top}\n{body(i)}\n{bottom}" for i in range(40)], source=lambda i: f"site{i % 20}")
    result = {r.doc_id: r.text for r in lines.drop_boilerplate(docs).collect()}
    assert result[0] == f"{top}\n{body(0)}\n{bottom}"
    assert all(result[i] == body(i).replace(f"{rule}\n", "") for i in range(1, 40))


def test_short_lines_need_more_sites(spark):
    page = lambda i: f"Text number {i} begins in its own way.\nRead more\n\nYes.\nAnd number {i} ends in its own way."
    for n, left in ((11, "Read more\n\nYes.\n"), (12, "\nYes.\n"), (24, "\nYes.\n"), (25, "\n")):
        result = {r.doc_id: r.text for r in lines.drop_boilerplate(documents(spark, [page(i) for i in range(n)], source=lambda i: f"site{i}")).collect()}
        assert result[0] == page(0)
        assert all(result[i] == page(i).replace("Read more\n\nYes.\n", left) for i in range(1, n))


def test_copies_of_one_page_do_not_hide_a_footer(spark):
    footer = "All rights reserved by the publisher."
    pages = [f"Text number {i} begins in its own way.\nAnd number {i} ends in its own way.\n{footer}" for i in range(10)]
    docs = documents(spark, pages + pages[:1] * 40, source=lambda i: f"site{i % 10}")
    result = {r.doc_id: r.text for r in lines.drop_boilerplate(docs).collect()}
    assert result[0] == pages[0]
    assert all(result[i] == (pages + pages[:1] * 40)[i].removesuffix("\n" + footer) for i in range(1, 50))


def test_pages_with_little_text_of_their_own_lose_their_template(spark):
    template = [[f"Entry {k} of the menu of template {t}." for k in range(10)] for t in range(6)]
    own = lambda i: f"Only page {i} has this line of text."
    docs = documents(spark, ["\n".join([*template[i % 6], own(i)]) for i in range(300)], source=lambda i: f"site{i // 6 % 20}")
    result = {r.doc_id: r.text for r in lines.drop_boilerplate(docs).collect()}
    assert all(result[i] == ("\n".join([*template[i], own(i)]) if i < 6 else own(i)) for i in range(300))


def test_copies_of_a_document_keep_their_lines(spark):
    text = "The first line of a copied document.\nThe second line of a copied document.\nThe last line of it, copied as well."
    docs = documents(spark, [text] * 12, source=lambda i: f"site{i}")
    assert {r.text for r in lines.drop_boilerplate(docs).collect()} == {text}


def test_vector_links_reach_nine_tenths_of_all_pairs_and_none_below(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 150)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(300, 32))
    points = np.concatenate([centres, centres[:60] + 0.25 * rng.normal(size=(60, 32)), centres[0] + 0.2 * rng.normal(size=(200, 32)), centres[7:8].repeat(30, 0)])
    odd = [(1000, None), (1001, []), (1002, [0.0] * 32), (1003, [float("nan")] * 32), (1004, [None] * 32), (1005, [1.0]), (1006, [float("inf")] * 32), (None, centres[0].tolist())]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<double>")
    rows = {r.vec_id: r for r in vectors.near_vectors(table).collect()}
    assert len(rows) == len(points) + len(odd)
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    degrees = near.sum(1) - 1
    found = np.array([rows[i].n_links for i in range(len(points))])
    assert (found <= degrees).all() and found.sum() >= 0.9 * degrees.sum() > 0
    true = _components(range(len(points)), np.argwhere(near).tolist())
    assert np.mean([rows[i].component_id == true[i] for i in range(len(points))]) >= 0.9
    assert all(rows[i].n_links == 0 and rows[i].component_id == i and rows[i].kept for i, _ in odd if i is not None)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert minhash.near_duplicates(docs).count() == exact.mark_duplicates(docs).count() == lines.drop_boilerplate(docs).count() == 0
    assert minhash.drop_near_duplicates(docs).columns == docs.columns
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
