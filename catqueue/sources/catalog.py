"""Catalog scans with declared schemas.

Every extract is read with its declared schema (``catqueue.schemas``); a
column whose type differs fails the read. Strings are kept raw by default:
the catalog's source database treats '' as NULL, and the operators apply
that rule where it matters. :func:`normalize_empty` applies it to a whole
table for loading into other systems.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catqueue import params, schemas


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; a declared column that the file lacks or
    has in another type is an error."""
    found = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    types = {f.name: f.dataType for f in found.schema}
    wrong = [f"{f.name}: {types[f.name].simpleString() if f.name in types else 'missing'}, not {f.dataType.simpleString()}"
             for f in schemas.ALL_TABLES[name] if types.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{name} differs from its schema: {'; '.join(wrong)}")
    return found.select(*schemas.ALL_TABLES[name].names)


@dataclass(frozen=True)
class Catalog:
    """The catalog extracts used by the backlog jobs, one DataFrame each."""

    bib_text: DataFrame
    bib_mfhd: DataFrame
    mfhd_master: DataFrame
    item: DataFrame
    item_status: DataFrame
    item_barcode: DataFrame
    order_line: DataFrame
    bib_field: DataFrame


def read_catalog(spark: SparkSession, base: str) -> Catalog:
    """Scan all catalog extracts under ``base``."""
    return Catalog(**{name: read_table(spark, base, name) for name in schemas.CATALOG_TABLES})


# Column each extract is split on when read over JDBC (its integer key).
JDBC_SPLIT_COLUMNS = {
    "bib_text": "bib_id", "bib_mfhd": "bib_id", "mfhd_master": "mfhd_id", "item": "item_id",
    "item_status": "item_id", "item_barcode": "item_id", "order_line": "line_item_id",
    "bib_field": "bib_id",
}


def read_table_jdbc(spark: SparkSession, url: str, table: str, source: str,
                    lower: int, upper: int, partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read one extract straight from the catalog database over JDBC.

    ``source`` is the database table or a parenthesized query producing the
    extract's columns; the read is split into ``partitions`` ranges of the
    table's key between ``lower`` and ``upper`` (rows outside still load,
    into the first and last ranges), so each task fetches its own range.
    The declared column types are applied with ``customSchema``.
    """
    schema = schemas.CATALOG_TABLES[table]
    custom = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
    df = spark.read.jdbc(
        url, source, column=JDBC_SPLIT_COLUMNS[table], lowerBound=lower, upperBound=upper,
        numPartitions=partitions,
        properties={**(properties or {}), "customSchema": custom},
    )
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_profiles(spark: SparkSession, base: str) -> DataFrame:
    """The folder's profile table, or the default profiles if it has none."""
    try:
        return read_table(spark, base, "hold_profile")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return default_profiles(spark)


def default_profiles(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(params.DEFAULT_PROFILES, schemas.HOLD_PROFILE)


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """Read a verdict-cache table or snapshot folder."""
    return spark.read.schema(schemas.VERDICT_CACHE).parquet(path)


def read_history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "count_history")


def _empty_to_null(c: str) -> Column:
    return F.when(F.col(c) == "", F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)


def normalize_empty(df: DataFrame) -> DataFrame:
    """Turn every '' string value into NULL; white space alone stays."""
    cols = [
        _empty_to_null(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def count_empties(df: DataFrame) -> Column:
    """Aggregate expression: number of '' string values in ``df``'s rows."""
    terms = [
        F.when(F.col(f.name) == "", 1).otherwise(0)
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    ]
    if not terms:
        return F.lit(0).cast("long")
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.sum(total).cast("long")


def ingest_catalog(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Load every extract, write it with '' turned into NULL, report counts.

    Returns one row per table with the rows read and the string values that
    were turned into NULL. Each table is scanned once: the report comes from
    the normalized copy that was written, plus a single aggregate pass.
    """
    reports = []
    for name, schema in schemas.CATALOG_TABLES.items():
        raw = read_table(spark, base, name)
        normalize_empty(raw).write.mode("overwrite").parquet(f"{out}/{name}")
        reports.append(
            raw.agg(F.count(F.lit(1)).alias("rows"), count_empties(raw).alias("empties"))
            .select(F.lit(name).alias("table"), "rows", "empties")
        )
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result
