from __future__ import annotations

import os
import tracemalloc

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from catqueue.llm import counting, encoding
from catqueue.llm.pieces import default_model, pieces
from tests.llm.support import ODD_TEXTS, SCHEMA, documents, with_odd_rows

SPACED = [" " * k + "if" + " " * k + "日" + " " * k for k in (1, 2, 3, 15, 16, 17, 40)]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


@given(st.text(alphabet=st.one_of(st.sampled_from("theanis  \n.,1"), st.characters(exclude_categories=["Cs"])), max_size=60))
@settings(max_examples=300, deadline=None)
def test_any_text_is_encoded_and_counted_like_the_library(text):
    expected = pieces(default_model()).model.encode(text)
    ids, cuts = encoding._encoder(default_model()).encode([text])
    assert ids.tolist() == expected and cuts.tolist() == [0, len(expected)]
    assert counting._counter(default_model()).tokens(text) == len(expected)


def test_documents_are_encoded_counted_and_restored(spark, library):
    texts = ODD_TEXTS + SPACED
    docs = with_odd_rows(documents(spark, texts))
    rows = encoding.encode_documents(docs).collect()
    assert len(rows) == len(texts) + 3 and all(r.restored for r in rows)
    counts = {r.doc_id: r.n_tokens for r in counting.count_tokens(docs).collect()}
    for r in rows:
        if r.doc_id is not None:
            assert r.pieces == library.encode(texts[r.doc_id] or "")
            assert r.n_pieces == len(r.pieces) == counts[r.doc_id]


def test_real_documents_are_encoded_like_the_library(spark, library):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = encoding.encode_documents(docs).collect()
    assert {r.doc_id: r.pieces for r in rows} == {i: library.encode(t or "") for i, t in texts.items()}


def test_a_forgetful_encoder_and_counter_stay_right(monkeypatch, library):
    monkeypatch.setattr(encoding, "REMEMBERED", 3)
    monkeypatch.setattr(counting, "REMEMBERED", 3)
    encoder, counter = encoding.Encoder(pieces(default_model())), counting.Counter(pieces(default_model()))
    for text in ["the cat sat on the mat", "a dog  and the cat", "mat the dog"]:
        assert encoder.encode([text])[0].tolist() == library.encode(text)
        assert counter.tokens(text) == len(library.encode(text))


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert encoding.encode_documents(docs).count() == counting.count_tokens(docs).count() == 0


def test_new_words_take_little_memory(library):
    text = " ".join(f"w{i * 7919:x}" for i in range(60_000))
    encoder = encoding.Encoder(pieces(default_model()))
    tracemalloc.start()
    ids, _ = encoder.encode([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids.tolist() == library.encode(text)
    assert peak < 120 * len(text)
