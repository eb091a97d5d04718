"""Text expressions for catalog strings.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# U+FFFD, the replacement character left by earlier lossy decoding.
REPLACEMENT_CHAR = "\ufffd"


def clean_isbn(raw: Column) -> Column:
    """The lookup identifier: raw ISBN text before its first white space.

    No checksum, hyphen or case handling. NULL for NULL, '' or a value that
    begins with white space (so a leading blank passes a raw-ISBN test but
    fails a clean-ISBN test).
    """
    head = F.regexp_extract(raw, r"^(\S*)", 1)
    return F.when(raw.isNull() | (head == ""), F.lit(None).cast("string")).otherwise(head)


def isbn_key(clean: Column) -> Column:
    """The cache's ISBN key: the cleaned ISBN, or 'none' without one."""
    return F.coalesce(clean, F.lit("none"))


def repair_title(title_bytes: Column) -> Column:
    """Decode cut UTF-8 bytes, dropping invalid bytes and U+FFFD characters."""
    return F.replace(
        F.make_valid_utf8(title_bytes.cast("string")), F.lit(REPLACEMENT_CHAR), F.lit("")
    )


def spreadsheet_text(value: Column, missing: str = "") -> Column:
    """Wrap a value as ="…" so spreadsheets keep it as text.

    NULL and '' are rendered as ``missing`` inside the quotes.
    """
    inner = F.when(value.isNull() | (value == ""), F.lit(missing)).otherwise(value)
    return F.concat(F.lit('="'), inner, F.lit('"'))


def empty_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def csv_field(c: Column) -> Column:
    """One CSV field: NULL as empty; quoted with doubled quotes when needed."""
    s = F.coalesce(c.cast("string"), F.lit(""))
    return F.when(
        s.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    ).otherwise(s)
