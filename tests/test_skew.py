"""A hot join key is split across tasks by adaptive execution.

The catalog has a multi-volume set whose bib and holdings record carry a large
share of all items. Whatever joins items to facts of either must be split, so
that no single task receives the whole key.
"""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from catqueue.operators import holdings, routing, summary
from catqueue.plans import backlog_queries
from catqueue.plans.inputs import AS_OF, Inputs
from catqueue.sources.catalog import Catalog
from tests.conftest import data_dir

N = 30_000
CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.fixture
def cat(spark):
    """A made-up catalog: one holdings record and its bib hold a third of all items."""
    old = {k: spark.conf.get(k, None) for k in CONF}
    for k, v in CONF.items():
        spark.conf.set(k, v)
    moment = F.to_timestamp_ntz(F.lit("2020-01-01 00:00:00"))
    item = spark.range(N).select(
        F.col("id").alias("item_id"), F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") + 10).cast("long").alias("mfhd_id"),
        # dates that do not compress, or the hot partition would look small
        F.timestamp_seconds(F.lit(1_000_000_000) + F.pmod(F.xxhash64("id"), F.lit(500_000_000))).cast("timestamp_ntz").alias("create_date"))
    status = item.select("item_id", F.lit(22).alias("item_status"), moment.alias("item_status_date"))
    mfhd = spark.range(N + 20).select(
        F.col("id").alias("mfhd_id"), F.lit(6).alias("location_id"), F.lit("Stacks").alias("location_name"),
        F.lit(None).cast("string").alias("normalized_call_no"))
    links = mfhd.select(F.col("mfhd_id").alias("bib_id"), "mfhd_id")
    bibs = links.select(
        "bib_id", F.lit("eng").alias("language"), F.lit("978").alias("isbn"), F.lit(b"t").alias("title_brief"), F.lit("am").alias("bib_format"),
        F.lit("N").alias("suppress_in_opac"))
    fields = bibs.where("bib_id % 2 = 1").select("bib_id", F.lit(1).alias("seq"), F.lit("904").alias("tag"), F.lit("e").alias("code"), F.lit("20200101").alias("value"))
    barcodes = item.select("item_id", F.col("item_id").cast("string").alias("item_barcode"), F.lit(1).alias("barcode_status"))
    orders = bibs.select(F.col("bib_id").alias("line_item_id"), "bib_id", F.col("bib_id").alias("po_id"), F.col("bib_id").alias("vendor_id"), F.lit("V").alias("vendor_code"))
    # a second bib on every holdings record makes all of them bound-with
    links = links.union(links.select(F.col("bib_id") + 1_000_000, "mfhd_id"))
    yield Catalog(bibs, links, mfhd, item, status, barcodes, orders, fields)
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _bound_with(cat, inp):
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(backlog_queries, "Inputs", lambda spark, base: SimpleNamespace(cat=cat))
        return backlog_queries.bound_with_items(inp.spark, "")


SPLIT = [
    lambda cat, inp: holdings.backlog_rows(cat), _bound_with, lambda cat, inp: routing.unrouted_backlog(cat, inp.profiles),
]


@pytest.mark.parametrize("rows", SPLIT)
def test_hot_record_is_split(spark, cat, rows):
    result = rows(cat, Inputs(spark, data_dir("sf0.001")))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "isFinalPlan=true" in plan and "skew=true" in plan


def test_items_are_summed_up_before_they_meet_their_bibs(spark, cat):
    result = summary.backlog_by_language(cat, AS_OF, ["eng"])
    assert [r.total for r in result.collect()] == [N]
    assert holdings.backlog_records(cat).where("mfhd_id = 1").select("rows").collect() == [(N // 3,)]
