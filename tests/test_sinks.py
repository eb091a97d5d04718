"""Files the jobs write: bytes, reruns, snapshots, stages and history."""

from __future__ import annotations

import csv
import glob
import io
import os

import pytest
from pyspark.sql import functions as F

from catqueue.operators import picklist as pick
from catqueue.operators import routing, summary, trends
from catqueue.plans import picklists
from catqueue.plans.inputs import AS_OF, Inputs
from catqueue.plans.trends import HistoryStore
from catqueue.sources import catalog as catalog_src
from catqueue.sources import responses as resp
from catqueue.sources import sinks, versions
from catqueue.workspace import run_dir
from tests.conftest import data_dir
from tests.support import duck, rows_of_spark


def profile_file(folder: str, profile: str) -> bytes:
    (part,) = glob.glob(os.path.join(folder, f"profile={profile}", "part-*"))
    with open(part, "rb") as f:
        return f.read()


def expected_csv(rows, with_vendor: bool) -> bytes:
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\r\n")
    head = ["lang", "cat_lang", "item_id", "bib_id", "isbn", "oclc num", "elvi", "title", "callno",
            "loc", "item created", "lc_copy", "pcc"] + (["place", "vendor"] if with_vendor else [])
    w.writerow(["\ufeff" + head[0]] + head[1:] + [AS_OF.strftime("%m/%d/%Y")])
    for r in rows:
        vals = [r.lang, r.cat_lang, r.item_id, r.bib_id, f'="{r.isbn}"', f'="{r.oclcnum or ""}"',
                r.elvi, r.title, r.callno, r.loc, r.item_created.strftime("%Y-%m-%d %H:%M:%S"),
                r.lc_copy, r.pcc] + ([r.place, r.vendor] if with_vendor else [])
        w.writerow(["" if v is None else v for v in vals])
    return buf.getvalue().encode("utf-8")


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("picklists"))
    inp = Inputs(spark, data_dir("odd"))
    r = picklists.daily_picklists(spark, inp.cat, inp.profiles, inp.responses, inp.cache, AS_OF, out)
    return inp, r, out


def test_picklist_files_are_spreadsheet_csv(run):
    inp, r, out = run
    counts = {row.profile: row["count"] for row in r.picklist.groupBy("profile").count().collect()}
    for p in inp.profiles.collect():
        data = profile_file(f"{out}/picklists", p.profile)
        assert data.startswith("\ufeff".encode())
        lines = data.decode("utf-8").split("\r\n")
        assert lines[-1] == ""
        assert lines[0].endswith("," + AS_OF.strftime("%m/%d/%Y"))
        assert data.count(b"\r\n") >= counts.get(p.profile, 0) + 1


def test_picklist_bytes_match_python_csv(spark, run):
    inp, r, out = run
    verdict_rows = spark.read.parquet(f"{out}/verdicts")
    proj = pick.project(pick.apply_policy(verdict_rows))
    for p in inp.profiles.collect():
        rows = proj.where(F.col("profile") == p.profile).orderBy(
            F.col("_language").asc_nulls_first(), "item_id", "bib_id", F.col("_vendor_code").asc_nulls_first()
        ).collect()
        want = expected_csv(rows, p.with_vendor)
        got = profile_file(f"{out}/picklists", p.profile)
        if len({(x._language, x.item_id, x.bib_id, x._vendor_code) for x in rows}) == len(rows):
            assert got == want, p.profile
        else:
            assert sorted(got.split(b"\r\n")) == sorted(want.split(b"\r\n")), p.profile


def test_single_profile_rerun_replaces_only_its_file(spark, run, tmp_path):
    inp, r, out = run
    before = {p.profile: profile_file(f"{out}/picklists", p.profile) for p in inp.profiles.collect()}
    stamp = {d: os.path.getmtime(d) for d in glob.glob(f"{out}/picklists/profile=*")}
    picklists.daily_picklists(spark, inp.cat, inp.profiles, inp.responses, inp.cache, AS_OF,
                              f"{tmp_path}/one", profile="recap")
    one = profile_file(f"{tmp_path}/one/picklists", "recap")
    assert one == before["recap"]
    assert [d for d in sorted(os.listdir(f"{tmp_path}/one/picklists")) if d.startswith("profile=")] == [
        "profile=recap"]
    assert stamp == {d: os.path.getmtime(d) for d in glob.glob(f"{out}/picklists/profile=*")}


def test_unknown_profile_is_an_error(spark, run, tmp_path):
    inp, _, _ = run
    with pytest.raises(ValueError):
        picklists.daily_picklists(spark, inp.cat, inp.profiles, inp.responses, inp.cache, AS_OF,
                                  str(tmp_path), profile="nonesuch")


def test_cache_snapshot_is_new_and_rerun_is_identical(spark, run, tmp_path):
    inp, r, out = run
    again = picklists.daily_picklists(spark, inp.cat, inp.profiles, inp.responses, inp.cache, AS_OF, str(tmp_path))
    a = rows_of_spark(spark.read.parquet(r.cache_path))
    b = rows_of_spark(spark.read.parquet(again.cache_path))
    assert a == b
    store = versions.CacheStore(spark, f"{tmp_path}/cache")
    assert store.versions() == [1]
    store.write(store.read())
    assert store.versions() == [1, 2]
    keys = spark.read.parquet(r.cache_path).groupBy("item_id", "isbn", "rule").count()
    assert keys.where(F.col("count") > 1).count() == 0


def test_snapshot_rerun_replaces_only_its_date(spark, tmp_path):
    cat = Inputs(spark, data_dir("sf0.001")).cat
    s = summary.backlog_by_language(cat, AS_OF)
    other = s.withColumn("today", F.lit("20240125"))
    path = str(tmp_path / "snap")
    sinks.write_snapshot(other, path)
    sinks.write_snapshot(s, path)
    sinks.write_snapshot(s, path)
    n = s.count()
    assert sinks.read_snapshot(spark, path, "20240201").count() == n
    assert sinks.read_snapshot(spark, path, "20240125").count() == n
    assert rows_of_spark(sinks.read_snapshot(spark, path, "20240201")) == rows_of_spark(
        s.select(*sinks.SNAPSHOT_COLUMNS))


def test_treemap_json_is_one_file_of_compact_objects(spark, tmp_path):
    cat = Inputs(spark, data_dir("sf0.001")).cat
    leaves = summary.treemap_leaves(cat, AS_OF)
    sinks.write_treemap_json(summary.treemap_json(leaves), str(tmp_path / "tm"))
    files = glob.glob(str(tmp_path / "tm" / "part-*"))
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert len(lines) == leaves.count()
    for line in lines:
        assert line.startswith('{"value":') and ", " not in line and '"maxdate":"' in line


def test_stage_round_trip_keeps_nulls_blanks_and_microseconds(spark, tmp_path):
    # made-up rows with the characters a CSV stage must survive
    rows = [
        ("p1", "eng", 1, 2, None, 'a "quoted", title\nwith newline', " loc ", "2020-01-02 03:04:05.123456", "am", "mx ", None),
        ("p1", "", 3, 4, "", "", "  ", "2021-05-06 07:08:09", None, "", "V1"),
    ]
    df = spark.createDataFrame(rows, "profile string, language string, item_id long, bib_id long, isbn string, "
                               "title string, location_name string, create_date string, bib_format string, "
                               "pub_place string, vendor_code string")
    df = df.withColumn("create_date", F.to_timestamp_ntz("create_date"))
    sinks.write_stage(df, ["p1", "p2"], str(tmp_path / "stage"))
    back = sinks.read_stage(spark, str(tmp_path / "stage"))
    assert rows_of_spark(back) == rows_of_spark(df.select("profile", *sinks.STAGE_COLUMNS))
    assert os.path.isdir(tmp_path / "stage" / "profile=p2")


def test_history_append_is_idempotent(spark, tmp_path):
    inp = Inputs(spark, data_dir("sf0.001"))
    store = HistoryStore(spark, str(tmp_path / "h"))
    store.seed(inp.history)
    counts = spark.createDataFrame([("roman", 5), ("latin", 0)], "profile string, count long")
    added = store.append_counts(counts, AS_OF).collect()
    top = inp.history.agg(F.max("run_seq")).first()[0]
    assert sorted((r.profile, r.run_seq) for r in added) == [("latin", top + 1), ("roman", top + 2)]
    assert store.append_counts(counts, AS_OF).count() == 0
    assert store.read().count() == inp.history.count() + 2
    latest = {r.profile: r for r in trends.trend_latest(store.read()).collect()}
    assert latest["roman"]["count"] == 5 and latest["roman"]["run_seq"] == top + 2


def test_catalog_ingest_counts_and_normalizes_empties(spark, tmp_path):
    base = data_dir("odd")
    got = {r.table: (r.rows, r.empties) for r in catalog_src.ingest_catalog(spark, base, str(tmp_path)).collect()}
    con = duck(base)
    for table, (rows, empties) in got.items():
        cols = [r[0] for r in con.execute(f"DESCRIBE {table}").fetchall() if r[1] == "VARCHAR"]
        n = con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        e = sum(con.execute(f"SELECT count(*) FROM {table} WHERE {c} = ''").fetchone()[0] for c in cols)
        assert (rows, empties) == (n, e), table
        norm = spark.read.parquet(f"{tmp_path}/{table}")
        for c in cols:
            assert norm.where(F.col(c) == "").count() == 0


def test_picklists_from_stored_facts_equal_raw(spark, tmp_path):
    inp = Inputs(spark, data_dir("odd"))
    stored = resp.ingest_responses(inp.responses, str(tmp_path / "ingest"))
    assert stored.count() == inp.responses.dropDuplicates(resp.RESPONSE_KEY).count()
    facts = resp.read_stored_facts(spark, str(tmp_path / "ingest"))
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert "body:" not in plan.split("ReadSchema:")[-1]
    raw = picklists.daily_picklists(spark, inp.cat, inp.profiles, inp.responses, inp.cache, AS_OF,
                                    str(tmp_path / "raw"))
    warm = picklists.daily_picklists(spark, inp.cat, inp.profiles, None, inp.cache, AS_OF,
                                     str(tmp_path / "facts"), facts=facts)
    assert rows_of_spark(raw.picklist) == rows_of_spark(warm.picklist)
    assert rows_of_spark(spark.read.parquet(raw.cache_path)) == rows_of_spark(spark.read.parquet(warm.cache_path))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_staged_candidates_equal_direct_projection(spark, folder):
    inp = Inputs(spark, data_dir(folder))
    direct = picklists.candidate_projection(routing.candidates(inp.cat, inp.profiles)).drop("title_brief")
    staged = picklists.extract_candidates(spark, inp.cat, inp.profiles, run_dir(spark, "stage-test"))
    assert rows_of_spark(staged) == rows_of_spark(direct.select(*staged.columns))


def test_empty_item_range_writes_header_only_file(spark, tmp_path):
    inp = Inputs(spark, data_dir("sf0.001"))
    run = picklists.daily_picklists(spark, inp.cat, inp.profiles, inp.responses, inp.cache, AS_OF,
                                    str(tmp_path), profile="recap", first=5, last=0)
    assert run.picklist.count() == 0
    data = profile_file(run.csv_path, "recap")
    assert data.decode("utf-8").split("\r\n") == [
        "\ufefflang,cat_lang,item_id,bib_id,isbn,oclc num,elvi,title,callno,loc,item created,lc_copy,pcc,02/01/2024",
        "",
    ]
