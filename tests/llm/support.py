"""Small document tables with odd rows, shared by the tests of this folder."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that operators might use for their own columns.
CLASHING = (
    "id", "line", "component", "rate", "node", "_own", "_copy", "blocks", "label", "score", "vector", "toxic", "labelled", "_lines", "_cleaned",
    "cleaned", "removed", "first_id", "_rate", "_of", "_chances", "_dropped", "doc", "own", "copy", "tokens", "marks", "domain", "member", "_slot",
)

ODD_TEXTS = [None, "", " \n\t", "one", "ONE", "one", "x" * 60_000, "long word list " * 4000, "naïve 日本語 \U0001F600 \x00 end", "a\nb\na\nb"]


def documents(spark, texts, source=None):
    rows = [(i, t, "en", source(i) if source else f"s{i % 7}", len(t) if t is not None else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def with_odd_rows(docs):
    """Plus rows of nulls, a repeated row, and columns with clashing names."""
    nulls = docs.sparkSession.createDataFrame([(None,) * 5, (None, "one", None, None, None)], SCHEMA)
    more = docs.union(nulls).union(docs.where("doc_id = 3"))
    return more.select("*", *(F.lit(None).cast("string").alias(c) for c in CLASHING))


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x20\x09-\x0d]+", lowered)
