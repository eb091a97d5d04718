"""A table file that differs from its declared schema fails the read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from catqueue.operators import routing
from catqueue.operators.graph import components
from catqueue.operators.likelihood import FEATURES, fit
from catqueue.plans import selection_queries as sq
from catqueue.sources import catalog
from catqueue.sources.catalog import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("columns", ["bib_id, mfhd_id AS mfhd", "bib_id, CAST(mfhd_id AS int) AS mfhd_id"])
def test_renamed_and_retyped_columns_fail(spark, scratch, columns):
    pairs = spark.createDataFrame([(1, 2)], "bib_id long, mfhd_id long")
    pairs.selectExpr(*columns.split(", ")).write.parquet(f"{scratch}/bib_mfhd.parquet")
    with pytest.raises(ValueError, match="mfhd_id"):
        read_table(spark, scratch, "bib_mfhd")


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, None)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200}


def test_likelihood_without_cached_verdicts_is_even(spark):
    columns = ", ".join(f"f_{f} string" for f in FEATURES)
    prior, _ = fit(spark.createDataFrame([], f"{columns}, y int"))
    assert prior.first()["p0"] == 0.5


def test_default_profiles_stand_in_for_a_missing_table(spark, scratch):
    given = sq.default_profiles(spark, data_dir("sf0.001")).collect()
    assert [(r.state, r.changed) for r in given] == [("same", [])] * 14
    assert catalog.read_profiles(spark, scratch).count() == 14


def test_departures_from_the_default_profiles(spark):
    defaults = catalog.default_profiles(spark)
    local = defaults.where("profile <> 'art'").withColumns({
        "profile": F.expr("IF(profile = 'cjk', 'own', profile)"),
        "languages": F.expr("reverse(languages)"),
        "format_prefix": F.expr("IF(profile = 'dvd', NULL, format_prefix)"),
        "policy": F.expr("IF(profile = 'dvd', 'all', policy)"),
    })
    found = {r.profile: (r.state, r.changed) for r in routing.profile_changes(local, defaults).collect() if r.state != "same"}
    assert found == {"art": ("missing", []), "cjk": ("missing", []), "own": ("extra", []), "dvd": ("changed", ["format_prefix", "policy"])}
    assert {r.state for r in routing.profile_changes(defaults.where("false"), defaults).collect()} == {"missing"}
