"""Stored versions: writers at the same time, folding, replays and clean-up."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from catqueue.plans import picklists
from catqueue.plans.inputs import AS_OF, Inputs
from catqueue.plans.trends import HistoryStore
from catqueue.sources import sinks
from catqueue.sources.versions import ChangeStore, SnapshotStore
from catqueue.workspace import shared_dir, stored, temporary_tables
from tests.conftest import data_dir

SCHEMA = T.StructType([T.StructField("key", T.LongType()), T.StructField("value", T.StringType())])


def test_two_writers_keep_both_versions(spark, scratch):
    first, second = SnapshotStore(spark, scratch, SCHEMA), SnapshotStore(spark, scratch, SCHEMA)
    listed = second.versions()
    second.versions = lambda: listed   # the second writer looked before the first one wrote
    paths = [store.write(spark.createDataFrame([(1, name)], SCHEMA)) for store, name in ((first, "a"), (second, "b"))]
    assert [first.read(v).first().value for v in first.versions()] == ["a", "b"] and len(set(paths)) == 2


def test_runs_at_the_same_time_never_share_a_sequence_number(spark, scratch):
    inp = Inputs(spark, data_dir("sf0.001"))
    store, late = HistoryStore(spark, f"{scratch}/h"), HistoryStore(spark, f"{scratch}/h")
    store.seed(inp.history)
    seen = spark.createDataFrame(late.read().collect(), late.read().schema)
    late.read = lambda: seen
    counts = spark.createDataFrame([("roman", 5), ("latin", 0)], "profile string, count long")
    added = [r.run_seq for s, day in ((store, AS_OF), (late, AS_OF + dt.timedelta(1))) for r in s.append_counts(counts, day).collect()]
    assert len(set(added)) == 4 and min(added) > inp.history.agg(F.max("run_seq")).first()[0]


def _newest(changes):
    return changes.groupBy("key").agg(F.max_by("value", "v").alias("value")).where("value IS NOT NULL")


def test_folded_changes_read_like_all_changes(spark, scratch):
    store = ChangeStore(spark, scratch, SCHEMA, _newest, fold_every=3)
    want = {}
    for version in range(11):
        change = {version % 4: None if version == 6 else f"v{version}", 10 + version: "once"}
        for _ in range(2 if version in (3, 7, 9) else 1):   # some steps are replayed
            store.write(spark.createDataFrame(list(change.items()), SCHEMA), version)
        want = {k: v for k, v in (want | change).items() if v is not None}
        assert {r.key: r.value for r in store.read().collect()} == want
        assert len(store.folders()) <= 4
        if version == 8:   # a restart deletes nothing that the run before wrote
            kept = store.changed.versions() + store.folded.versions()
            store = ChangeStore(spark, scratch, SCHEMA, _newest, fold_every=3)
    assert set(kept) <= set(store.changed.versions() + store.folded.versions())
    assert store.changed.versions()[0] > 0


def test_temporary_tables_last_as_long_as_their_block(spark):
    before = set(os.listdir(shared_dir(spark).removeprefix("file:")))
    left = lambda: set(os.listdir(shared_dir(spark).removeprefix("file:"))) - before
    with temporary_tables():
        outer = stored(spark.range(3))
        with temporary_tables():
            stored(spark.range(4))
        assert len(left()) == 1 and outer.count() == 3
    assert not left()


def test_a_finished_run_leaves_only_its_outputs(spark, scratch):
    inp = Inputs(spark, data_dir("sf0.001"))
    shared = shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(shared))
    run = picklists.daily_picklists(spark, inp.cat, inp.profiles, inp.responses, inp.cache, AS_OF, scratch)
    assert set(os.listdir(shared)) == before
    assert set(os.listdir(scratch)) == {"verdicts", "lines", "picklists", "cache"}
    assert run.picklist.count() + inp.profiles.count() == run.lines.count()


def test_a_profile_is_one_file_with_one_heading(spark, scratch):
    """However many tasks its lines come from."""
    lines = spark.range(20_000, numPartitions=16).select(
        F.when(F.col("id") % 3 == 0, "large").otherwise(F.concat(F.lit("p"), F.col("id") % 5)).alias("profile"), F.col("id").alias("line_no"),
        F.when(F.col("id") < 15, "heading").otherwise(F.col("id").cast("string")).alias("line"))
    sinks.write_lines(lines, scratch)
    for folder in (f for f in os.listdir(scratch) if f.startswith("profile=")):
        (part,) = (f for f in os.listdir(f"{scratch}/{folder}") if f.startswith("part-"))
        with open(f"{scratch}/{folder}/{part}", newline="") as f:
            numbers = [int(x) for x in f.read().split("\r\n")[:-1] if x != "heading"]
        assert numbers == sorted(numbers) and len(numbers) > 2000
