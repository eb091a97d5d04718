"""Writers for reports and stored state, and readers for what they write.

* picklist CSVs: one folder per profile, spreadsheet-ready (byte-order
  mark, CR LF, the run date as an extra last heading);
* the dated backlog snapshot (one partition per run date, replaced on rerun);
* treemap JSON (one object per language);
* staged candidates (CSV partitioned by profile, read back with a schema).

A spreadsheet opens one file, so each profile's picklist has one writer. It
sorts the profile's lines on disk where they exceed memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catqueue import schemas
from catqueue.functions.text import csv_field, spreadsheet_text
from catqueue.workspace import stored

BOM = "\ufeff"
CRLF = "\r\n"
# Marks a quoted empty field when staged CSVs are read back, so '' and NULL
# stay distinct (an unquoted empty field is NULL).
_EMPTY_MARK = "\u0001"

PICKLIST_HEADINGS = [
    "lang", "cat_lang", "item_id", "bib_id", "isbn", "oclc num", "elvi", "title", "callno",
    "loc", "item created", "lc_copy", "pcc",
]
VENDOR_HEADINGS = ["place", "vendor"]


def picklist_header(profiles: DataFrame, as_of: dt.date) -> DataFrame:
    """Line 1 of every profile's file, including profiles with no rows."""
    base = ",".join(PICKLIST_HEADINGS)
    vend = ",".join(VENDOR_HEADINGS)
    run = as_of.strftime("%m/%d/%Y")
    line = F.when(
        F.col("with_vendor"), F.lit(f"{BOM}{base},{vend},{run}")
    ).otherwise(F.lit(f"{BOM}{base},{run}"))
    return profiles.select("profile", F.lit(1).cast("long").alias("line_no"), line.alias("line"))


def picklist_line(with_vendor) -> F.Column:
    """One data line: a field per column, none under the date heading."""
    fields = [
        csv_field(F.col("lang")), csv_field(F.col("cat_lang")),
        F.col("item_id").cast("string"), F.col("bib_id").cast("string"),
        csv_field(spreadsheet_text(F.col("isbn"), "none")),
        csv_field(spreadsheet_text(F.col("oclcnum"))),
        csv_field(F.col("elvi")), csv_field(F.col("title")), csv_field(F.col("callno")),
        csv_field(F.col("loc")),
        F.coalesce(F.date_format("item_created", "yyyy-MM-dd HH:mm:ss"), F.lit("")),
        csv_field(F.col("lc_copy")), csv_field(F.col("pcc")),
    ]
    base = F.concat_ws(",", *fields)
    extra = F.concat_ws(",", csv_field(F.col("place")), csv_field(F.col("vendor")))
    return F.when(with_vendor, F.concat_ws(",", base, extra)).otherwise(base)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write (profile, line_no, line) as text with CR LF, one file per profile.

    Only the profiles present are replaced (dynamic partition overwrite).
    """
    (
        lines.repartition("profile")
        .sortWithinPartitions("profile", "line_no")
        .select("profile", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", 0)
        .option("lineSep", CRLF)
        .partitionBy("profile")
        .text(path)
    )


# --- backlog snapshot -------------------------------------------------------

SNAPSHOT_SCHEMA = (
    "lang string, total bigint, max904 string, min904 string, mincre string, "
    "max_age_in_days int, maxdate date, today string"
)
SNAPSHOT_COLUMNS = ["lang", "total", "max904", "min904", "mincre", "today", "max_age_in_days", "maxdate"]


def write_snapshot(summary: DataFrame, path: str) -> None:
    """Store the per-language summary under its run date (``today``);
    a rerun replaces only that date."""
    (
        summary.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("today")
        .parquet(path)
    )


def read_snapshot(spark: SparkSession, path: str, run_date: str) -> DataFrame:
    return (
        spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)
        .where(F.col("today") == run_date)
        .select(*SNAPSHOT_COLUMNS)
    )


# --- treemap JSON -----------------------------------------------------------

def write_treemap_json(objects: DataFrame, path: str) -> None:
    """One JSON object per line in a single file. Leaves are one per language
    of the (bounded) group mapping, so the single writer task is small."""
    objects.select("json").coalesce(1).write.mode("overwrite").text(path)


# --- staged candidates ------------------------------------------------------

STAGE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "multiLine": "true",
    "nullValue": "",
}
STAGE_COLUMNS = [f.name for f in schemas.STAGED_CANDIDATE.fields]


def write_stage(staged: DataFrame, profiles: list[str], path: str) -> None:
    """Stage candidates as CSV partitioned by profile, with a full header.

    Profiles in ``profiles`` without rows get a header-only file, so every
    profile the run covered has a folder and its previous stage is replaced.
    """
    spark = staged.sparkSession
    staged = stored(staged.select("profile", *STAGE_COLUMNS), "stage")
    present = {r.profile for r in staged.select("profile").distinct().collect()}
    (
        staged
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**STAGE_OPTIONS)
        .partitionBy("profile")
        .csv(path)
    )
    for name in profiles:
        if name not in present:
            (
                spark.createDataFrame([], schemas.STAGED_CANDIDATE)
                .coalesce(1)
                .write.mode("overwrite")
                .options(**STAGE_OPTIONS)
                .csv(f"{path}/profile={name}")
            )


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([*schemas.STAGED_CANDIDATE.fields, T.StructField("profile", T.StringType())])
    raw = spark.read.schema(schema).options(**STAGE_OPTIONS).option("emptyValue", _EMPTY_MARK).csv(path)
    cols = [
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.typeName() == "string" else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols).select("profile", *STAGE_COLUMNS)
