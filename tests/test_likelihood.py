"""Scheduling lookups by the likelihood of member copy."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from catqueue.operators import likelihood
from catqueue.plans import cache_queries as cq
from catqueue.plans.inputs import AS_OF, Inputs
from tests.conftest import data_dir


def test_every_wanted_identifier_is_scheduled_once(spark):
    rows = sorted(cq.lookup_priority_worklist(spark, data_dir("odd"), daily_quota=7).collect())
    wanted = {tuple(r) for r in cq.lookup_worklist(spark, data_dir("odd")).collect()}
    assert [r.priority for r in rows] == list(range(1, len(wanted) + 1))
    assert {(r.id_type, r.id) for r in rows} == wanted
    assert rows == sorted(rows, key=lambda r: (-r.likelihood, r.id_type, r.id.encode()))
    days = [(day, len(list(same))) for day, same in groupby(r.lookup_date for r in rows)]
    assert days[0][0] == AS_OF and all(n == 7 for _, n in days[:-1])
    runs = [d for d in (AS_OF + dt.timedelta(n) for n in range(400)) if d.weekday() in range(1, 6)]
    assert [day for day, _ in days] == runs[: len(days)]


@pytest.mark.parametrize("as_of,first", [("2024-02-03", "2024-02-03"), ("2024-02-04", "2024-02-06"), ("2024-02-05", "2024-02-06")])
def test_lookups_start_on_a_run_day(spark, as_of, first):
    likely = spark.createDataFrame([("isbn", "1", 0.5)], "id_type string, id string, likelihood double")
    row = likelihood.schedule_lookups(likely, dt.date.fromisoformat(as_of), 1).first()
    assert (row.priority, row.lookup_date.isoformat()) == (1, first)


def test_facts_of_bibs_predict_unseen_identifiers(spark):
    inp = Inputs(spark, data_dir("sf0.1"))
    hidden = F.crc32(F.concat("id_type", "id").cast("binary")) % 2 == 0
    past = inp.verdict_log.where(hidden & (F.col("guess") != ""))
    latest = past.groupBy("id_type", "id").agg(F.max_by("guess", "verdict_date").alias("guess"))
    wanted = past.select("bib_id", "id_type", "id", "rule")
    likely = likelihood.identifier_likelihood(wanted, inp.verdict_log.where(~hidden), likelihood.bib_facts(inp.cat), AS_OF)
    rows = likely.join(latest, ["id_type", "id"]).toPandas()
    member, rank = rows["guess"] == "member", rows["likelihood"].rank()
    auc = (rank[member].mean() - (member.sum() + 1) / 2) / (~member).sum()
    assert auc >= 0.75, auc


def test_without_a_log_all_identifiers_are_alike(spark):
    inp = Inputs(spark, data_dir("odd"))
    wanted = spark.createDataFrame(
        [(1, "isbn", "1", "standard"), (None, "sn", "2", "dvd")], "bib_id long, id_type string, id string, rule string")
    likely = likelihood.identifier_likelihood(wanted, inp.verdict_log.where("false"), likelihood.bib_facts(inp.cat), AS_OF)
    assert [r.likelihood for r in likely.collect()] == [0.5, 0.5]
