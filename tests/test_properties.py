"""Properties of the jobs: shared scans, warm versus cold, identifier rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catqueue.functions.text import clean_isbn
from catqueue.operators import cache as cache_ops
from catqueue.operators import classify, routing
from catqueue.plans.inputs import AS_OF, Inputs
from tests.conftest import data_dir
from tests.support import rows_of_spark

COLS = ["profile", "item_id", "bib_id", "item_barcode", "line_item_id", "clean_isbn", "pub_place"]


def test_routing_all_profiles_at_once_equals_each_alone(spark):
    inp = Inputs(spark, data_dir("odd"))
    together = routing.candidates(inp.cat, inp.profiles).select(*COLS).cache()
    for p in [r.profile for r in inp.profiles.collect()]:
        alone = routing.candidates(inp.cat, inp.profiles.where(F.col("profile") == p)).select(*COLS)
        assert rows_of_spark(alone) == rows_of_spark(together.where(F.col("profile") == p)), p
    together.unpersist()


def test_warm_cache_equals_cold_for_keys_looked_up(spark):
    inp = Inputs(spark, data_dir("odd"))
    cands = routing.candidates(inp.cat, inp.profiles)
    latest = classify.latest_responses(inp.responses)
    cols = ["profile", "item_id", "bib_id", "item_barcode", "line_item_id", "guess",
            "v_lang", "v_cat_lang", "v_elvi", "v_oclcnum", "v_callno", "v_pcc", "v_lc_copy"]
    marked = cache_ops.mark_freshness(cands, inp.cache, AS_OF, 30)
    warm = cache_ops.warm_verdicts(marked, latest).where(F.col("source") == "lookup")
    cold = cache_ops.lookup_verdicts(marked.where(F.col("state") != "fresh"), latest)
    assert warm.count() > 0
    assert rows_of_spark(warm.select(*cols)) == rows_of_spark(cold.select(*cols))


WHITE = " \t\n\r"


def _plain_clean(s):
    if s is None:
        return None
    head = re.match(r"[^ \t\n\r\x0b\x0c]*", s).group(0)
    return head or None


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="978-0X():. pbk" + WHITE, max_size=20)),
                min_size=1, max_size=50))
def test_isbn_cleaning_matches_plain_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, isbn string")
    got = [r.c for r in df.select("i", clean_isbn(F.col("isbn")).alias("c")).orderBy("i").collect()]
    assert got == [_plain_clean(v) for v in values]


def test_language_test_ignores_null_list_entries(spark):
    from catqueue.operators.routing import language_test

    # made-up profile lists, one with a NULL entry
    rows = [("eng", ["eng", None], False), ("fre", ["eng", None], True), (None, ["zzz"], True),
            ("ENG", ["eng"], False), ("spa", [], True)]
    df = spark.createDataFrame(rows, "language string, languages array<string>, negate boolean")
    got = [r.ok for r in df.select(language_test(F.col("language"), F.col("languages"), F.col("negate"))
                                    .alias("ok")).collect()]
    assert got == [True, True, False, False, True]
