from __future__ import annotations

import os

import corpus_pipeline
from tests.llm.support import documents


def test_stages_hand_on_documents_and_end_in_pieces(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = raw = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == raw.columns
    result = corpus_pipeline.run(spark, folder)
    assert 0 < result.count() and result.where("NOT restored").isEmpty()


def test_near_copies_go_from_four_fifths_up(spark):
    words = [f"w{i}" for i in range(104)]
    edited = lambda *places: " ".join("other" if i in places else w for i, w in enumerate(words))
    docs = documents(spark, [edited(), edited(20, 60), edited(10, 30, 50, 70)])  # similarities to the first: 0.82 and 0.67
    assert {r.doc_id for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()} == {0, 2}
