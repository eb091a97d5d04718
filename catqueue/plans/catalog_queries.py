"""Named queries that load and validate the catalog extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqueue.plans.inputs import Inputs
from catqueue.sources.catalog import ingest_catalog
from catqueue.workspace import run_dir


def catalog_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Load every extract with its schema, '' as NULL; rows and empties per table."""
    return ingest_catalog(spark, base, run_dir(spark, "catalog"))


def catalog_link_check(spark: SparkSession, base: str) -> DataFrame:
    """Counts of broken or missing links across the extracts, every check listed."""
    c = Inputs(spark, base).cat

    def missing(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        return left.join(right.select(key).distinct(), key, "left_anti")

    checks = {
        "item_without_mfhd": missing(c.item, c.mfhd_master, "mfhd_id"),
        "link_without_bib": missing(c.bib_mfhd, c.bib_text, "bib_id"),
        "link_without_mfhd": missing(c.bib_mfhd, c.mfhd_master, "mfhd_id"),
        "mfhd_without_link": missing(c.mfhd_master, c.bib_mfhd, "mfhd_id"),
        "status_without_item": missing(c.item_status, c.item, "item_id"),
        "barcode_without_item": missing(c.item_barcode, c.item, "item_id"),
        "item_without_status": missing(c.item, c.item_status, "item_id"),
        "item_without_barcode": missing(c.item, c.item_barcode, "item_id"),
        "order_without_bib": missing(c.order_line, c.bib_text, "bib_id"),
        "field_without_bib": missing(c.bib_field, c.bib_text, "bib_id"),
        "bound_with_mfhd": c.bib_mfhd.groupBy("mfhd_id").agg(F.countDistinct("bib_id").alias("n"))
        .where(F.col("n") >= 2),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("check"), "rows")
             for name, df in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- result SQL (DuckDB) stating what the query above returns -----------

CATALOG_LINK_CHECK_SQL = """
SELECT 'item_without_mfhd' AS "check", count(*) AS rows FROM item WHERE mfhd_id NOT IN (SELECT mfhd_id FROM mfhd_master)
UNION ALL SELECT 'link_without_bib', count(*) FROM bib_mfhd WHERE bib_id NOT IN (SELECT bib_id FROM bib_text)
UNION ALL SELECT 'link_without_mfhd', count(*) FROM bib_mfhd WHERE mfhd_id NOT IN (SELECT mfhd_id FROM mfhd_master)
UNION ALL SELECT 'mfhd_without_link', count(*) FROM mfhd_master WHERE mfhd_id NOT IN (SELECT mfhd_id FROM bib_mfhd)
UNION ALL SELECT 'status_without_item', count(*) FROM item_status WHERE item_id NOT IN (SELECT item_id FROM item)
UNION ALL SELECT 'barcode_without_item', count(*) FROM item_barcode WHERE item_id NOT IN (SELECT item_id FROM item)
UNION ALL SELECT 'item_without_status', count(*) FROM item WHERE item_id NOT IN (SELECT item_id FROM item_status)
UNION ALL SELECT 'item_without_barcode', count(*) FROM item WHERE item_id NOT IN (SELECT item_id FROM item_barcode)
UNION ALL SELECT 'order_without_bib', count(*) FROM order_line WHERE bib_id NOT IN (SELECT bib_id FROM bib_text)
UNION ALL SELECT 'field_without_bib', count(*) FROM bib_field WHERE bib_id NOT IN (SELECT bib_id FROM bib_text)
UNION ALL SELECT 'bound_with_mfhd', count(*) FROM (SELECT mfhd_id FROM bib_mfhd GROUP BY mfhd_id HAVING count(DISTINCT bib_id) >= 2)
"""
