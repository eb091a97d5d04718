"""Declared schemas of every table the library reads or writes.

Catalog extracts are read with these schemas, never inferred, so a type
change in an extract fails the job instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

BIB_TEXT = T.StructType([
    T.StructField("bib_id", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("title_brief", T.BinaryType()),
    T.StructField("bib_format", T.StringType()),
    T.StructField("suppress_in_opac", T.StringType()),
])

BIB_MFHD = T.StructType([
    T.StructField("bib_id", T.LongType()),
    T.StructField("mfhd_id", T.LongType()),
])

MFHD_MASTER = T.StructType([
    T.StructField("mfhd_id", T.LongType()),
    T.StructField("location_id", T.IntegerType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("normalized_call_no", T.StringType()),
])

ITEM = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("mfhd_id", T.LongType()),
    T.StructField("create_date", T.TimestampNTZType()),
])

ITEM_STATUS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("item_status", T.IntegerType()),
    T.StructField("item_status_date", T.TimestampNTZType()),
])

ITEM_BARCODE = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("item_barcode", T.StringType()),
    T.StructField("barcode_status", T.IntegerType()),
])

ORDER_LINE = T.StructType([
    T.StructField("line_item_id", T.LongType()),
    T.StructField("bib_id", T.LongType()),
    T.StructField("po_id", T.LongType()),
    T.StructField("vendor_id", T.LongType()),
    T.StructField("vendor_code", T.StringType()),
])

BIB_FIELD = T.StructType([
    T.StructField("bib_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("value", T.StringType()),
])

LOOKUP_RESPONSE = T.StructType([
    T.StructField("id_type", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

VERDICT_CACHE = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("guess", T.StringType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("elvi", T.StringType()),
    T.StructField("lit", T.StringType()),
    T.StructField("oclcnum", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("callno", T.StringType()),
    T.StructField("pcc", T.StringType()),
    T.StructField("lc_copy", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("cat_lang", T.StringType()),
])

VERDICT_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("bib_id", T.LongType()),
    T.StructField("id_type", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("guess", T.StringType()),
    T.StructField("verdict_date", T.DateType()),
])

COUNT_HISTORY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("count", T.LongType()),
    T.StructField("profile", T.StringType()),
    T.StructField("run_seq", T.LongType()),
])

HOLD_PROFILE = T.StructType([
    T.StructField("profile", T.StringType()),
    T.StructField("languages", T.ArrayType(T.StringType())),
    T.StructField("negate", T.BooleanType()),
    T.StructField("locations", T.ArrayType(T.IntegerType())),
    T.StructField("isbn_policy", T.StringType()),
    T.StructField("format_prefix", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("policy", T.StringType()),
    T.StructField("with_vendor", T.BooleanType()),
    T.StructField("id_type", T.StringType()),
])

CATALOG_TABLES = {
    "bib_text": BIB_TEXT,
    "bib_mfhd": BIB_MFHD,
    "mfhd_master": MFHD_MASTER,
    "item": ITEM,
    "item_status": ITEM_STATUS,
    "item_barcode": ITEM_BARCODE,
    "order_line": ORDER_LINE,
    "bib_field": BIB_FIELD,
}

ALL_TABLES = {
    **CATALOG_TABLES,
    "lookup_response": LOOKUP_RESPONSE,
    "verdict_cache": VERDICT_CACHE,
    "verdict_log": VERDICT_LOG,
    "count_history": COUNT_HISTORY,
    "hold_profile": HOLD_PROFILE,
}

# Staged candidates (one CSV folder per profile); `profile` is the folder key.
STAGED_CANDIDATE = T.StructType([
    T.StructField("language", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("bib_id", T.LongType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("create_date", T.TimestampNTZType()),
    T.StructField("bib_format", T.StringType()),
    T.StructField("pub_place", T.StringType()),
    T.StructField("vendor_code", T.StringType()),
])

# Legacy count-history text layout: yyyyMMdd,count,profile.
HISTORY_TEXT = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("count", T.StringType()),
    T.StructField("profile", T.StringType()),
])
