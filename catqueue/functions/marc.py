"""The facts that classification reads from a MARC record.

``m`` is the ``marc`` struct that ``marcxml`` makes of a response body; facts
are expressions of built-in functions over it. Positions follow MARC: 0-based,
so leader/17 is ``substring(leader, 18, 1)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subject-heading fields that count as "has a subject" (657 is deliberately
# absent and 677 present, as in the catalog's established rule).
SUBJECT_TAGS = ("600", "610", "611", "650", "651", "654", "655", "656", "658", "677")

# The subject tags as the selection policy documents them: 65x without 653.
DOCUMENTED_SUBJECT_TAGS = ("600", "610", "611", "650", "651", "652", "654", "655", "656", "657", "658", "659")

# Encoding levels the members_by_level policy reports (' ' is full level).
REPORTED_LEVELS = ("I", "L", "4", " ")

# Data fields that the facts read, by the beginning of their tags: 040, 042, 050, 090 and the subjects.
FACT_TAGS = ("040", "042", "050", "090", "6")


# --- facts of one record (``m`` is the ``marc`` struct) -------------------

def controlfield(m: Column, tag: str) -> Column:
    """Text of the first control field with ``tag`` (NULL if absent)."""
    return F.get(F.filter(m["controlfields"], lambda c: c["tag"] == tag), 0)["value"]


def subfield_values(m: Column, tag: str, code: str) -> Column:
    """Non-empty texts of subfield ``code`` of every ``tag`` field, in order."""
    return F.flatten(
        F.transform(
            F.filter(m["datafields"], lambda d: F.coalesce(d["tag"] == tag, F.lit(False))),
            lambda d: F.transform(
                F.filter(d["subfields"], lambda s: (s["code"] == code) & (s["value"] != "")),
                lambda s: s["value"],
            ),
        )
    )


def positional_values(m: Column, tag: str, pos: int) -> Column:
    """Non-empty texts of the subfield at ``pos`` of every ``tag`` field."""
    return F.flatten(
        F.transform(
            F.filter(m["datafields"], lambda d: F.coalesce(d["tag"] == tag, F.lit(False))),
            lambda d: F.filter(
                F.array(F.get(d["subfields"], pos)["value"]),
                lambda v: v.isNotNull() & (v != ""),
            ),
        )
    )


def has_field(m: Column, tag: str) -> Column:
    return F.exists(m["datafields"], lambda d: F.coalesce(d["tag"] == tag, F.lit(False)))


def _usable(has: Column, values: Column) -> Column:
    return has & ((F.size(values) == 0) | F.coalesce(F.get(values, 0).rlike("[0-9]"), F.lit(False)))


def fixed_fields(m: Column) -> dict[str, Column]:
    f008 = controlfield(m, "008")
    return {
        "elvi": F.substring(m["leader"], 18, 1),
        "record_type": F.substring(m["leader"], 7, 1),
        "form_of_item": F.substring(f008, 24, 1),
        "lit_form": F.substring(f008, 34, 1),
        "rec_lang": F.substring(f008, 36, 3),
        "oclcnum": controlfield(m, "001"),
    }


def call_number_flags(m: Column) -> dict[str, Column]:
    has_050, has_090 = has_field(m, "050"), has_field(m, "090")
    v050 = F.concat(subfield_values(m, "050", "a"), subfield_values(m, "050", "b"))
    v090 = F.concat(positional_values(m, "090", 0), positional_values(m, "090", 1))
    return {
        "has_050": has_050,
        "usable_050": _usable(has_050, v050),
        "has_090": has_090,
        "usable_090": _usable(has_090, v090),
    }


def subject_flags(m: Column, subject_tags: tuple[str, ...] = SUBJECT_TAGS) -> dict[str, Column]:
    return {
        "has_subject": F.exists(
            m["datafields"], lambda d: F.coalesce(d["tag"].isin(*subject_tags), F.lit(False))
        ),
        "has_lcsh": F.exists(
            m["datafields"],
            lambda d: F.coalesce(d["tag"].startswith("6") & (d["ind2"] == "0"), F.lit(False)),
        ),
    }


def subject_fields(m: Column) -> Column:
    """The distinct tags of the record's 6xx fields."""
    subjects = F.filter(m["datafields"], lambda d: F.coalesce(d["tag"].startswith("6"), F.lit(False)))
    return F.array_distinct(F.transform(subjects, lambda d: d["tag"]))


def call_number_list(m: Column) -> Column:
    """Every 050$a, then every 090$a, joined with '|'."""
    return F.array_join(F.concat(subfield_values(m, "050", "a"), subfield_values(m, "090", "a")), "|")


def cataloging_language(m: Column) -> Column:
    """Every 040$b joined with ', '."""
    return F.array_join(subfield_values(m, "040", "b"), ", ")


def pcc_flag(m: Column) -> Column:
    """'042 pcc' when the last 042$a, stripped and lower-cased, is 'pcc'."""
    last = F.try_element_at(subfield_values(m, "042", "a"), F.lit(-1))
    stripped = F.lower(F.regexp_replace(last, r"^\s+|\s+$", ""))
    return F.when(F.coalesce(stripped == "pcc", F.lit(False)), F.lit("042 pcc")).otherwise(F.lit("no"))


def lc_copy_flag(m: Column) -> Column:
    """'050 00' when some 050 has ind1 '0' and some 050 has ind2 '0'."""
    def any050(ind: str) -> Column:
        return F.exists(
            m["datafields"],
            lambda d: F.coalesce((d["tag"] == "050") & (d[ind] == "0"), F.lit(False)),
        )
    return F.when(any050("ind1") & any050("ind2"), F.lit("050 00")).otherwise(F.lit("no"))


# --- outcome of one response -----------------------------------------------

def malformed_reason(well_formed: Column, m: Column) -> Column:
    """First reason a status-200, non-diagnostics body is unusable, else NULL."""
    f008 = controlfield(m, "008")
    return (
        F.when(~well_formed, F.lit("not_xml"))
        .when(m["leader"].isNull(), F.lit("no_leader"))
        .when(F.length(m["leader"]) < 18, F.lit("short_leader"))
        .when(controlfield(m, "001").isNull(), F.lit("no_001"))
        .when(f008.isNull() | (F.length(f008) < 34), F.lit("bad_008"))
    )


def outcome(status: Column, root: Column, well_formed: Column, reason: Column) -> Column:
    """found, not_found (diagnostics document), malformed or failed (not 200)."""
    return (
        F.when(F.coalesce(status != 200, F.lit(True)), F.lit("failed"))
        .when(well_formed & (root == "diagnostics"), F.lit("not_found"))
        .when(reason.isNotNull(), F.lit("malformed"))
        .otherwise(F.lit("found"))
    )


# --- member-copy rules -------------------------------------------------------

def member_standard() -> Column:
    """Usable call number, subject or fiction, and not an electronic resource."""
    c = F.col
    return (
        (c("usable_050") | c("usable_090"))
        & (c("has_subject") | ~F.coalesce(c("lit_form").isin("0", " "), F.lit(False)))
        & ~F.coalesce(c("form_of_item").isin("s", "o"), F.lit(False))
    )


def member_dvd() -> Column:
    """Video: LC-indicated subject, or else the standard rule."""
    return (F.col("has_subject") & F.col("has_lcsh")) | member_standard()


def member_recap() -> Column:
    """Offsite storage: no call-number field at all, but LC-indicated subjects."""
    return ~F.col("has_050") & ~F.col("has_090") & F.col("has_subject") & F.col("has_lcsh")
