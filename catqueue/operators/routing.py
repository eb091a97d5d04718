"""Route backlog rows to the profiles whose tests they pass, in one scan.

A profile (``hold_profile`` row) names languages (or, negated, every
language but those), holdings locations, an ISBN requirement, an optional
bib-format prefix, a member rule, a report policy, whether order lines are
attached, and the lookup id type. Profiles overlap, so one row may be routed
to several profiles.

All profiles are applied at once: the profile table is exploded to one row
per (profile, location), broadcast (after a size check), and equi-joined on
``location_id``; the remaining tests are the join's residual condition.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catqueue import schemas
from catqueue.functions.text import clean_isbn, repair_title
from catqueue.operators import holdings, local_fields
from catqueue.operators.sizing import broadcast_if_small, is_small
from catqueue.sources.catalog import Catalog

PROFILE_ATTRS = ["profile", "rule", "policy", "with_vendor", "id_type"]


def language_test(language: Column, languages: Column, negate: Column) -> Column:
    """Exact membership (or non-membership when negated); NULL passes neither."""
    inside = F.array_contains(F.array_compact(languages), language)
    return F.coalesce(F.when(negate, ~inside).otherwise(inside), F.lit(False)) & language.isNotNull()


def isbn_test(policy: Column, raw: Column, clean: Column) -> Column:
    return (
        F.when(policy == "clean", clean.isNotNull())
        .when(policy == "raw", raw.isNotNull() & (raw != ""))
        .when(policy == "any", F.lit(True))
        .otherwise(F.lit(False))
    )


def format_test(prefix: Column, bib_format: Column) -> Column:
    return F.when(prefix.isNull(), F.lit(True)).otherwise(
        F.coalesce(bib_format.startswith(prefix), F.lit(False))
    )


def profile_locations(profiles: DataFrame) -> DataFrame:
    """One row per (profile, location) with the profile's tests and settings."""
    return profiles.select(
        "profile", "languages", "negate", "isbn_policy", "format_prefix",
        "rule", "policy", "with_vendor", "id_type",
        F.explode(F.array_distinct("locations")).alias("location_id"),
    )


_LITERAL_FIELDS = ["profile", "languages", "negate", "isbn_policy", "format_prefix", "rule", "policy", "with_vendor", "id_type", "locations"]


def _profile_literals(profiles: DataFrame) -> Column:
    """The profile table, which is configuration, as one literal array of structs."""
    items = []
    for r in profiles.collect():
        items.append(F.struct(
            F.lit(r["profile"]).alias("profile"),
            F.array(*[F.lit(x) for x in (r["languages"] or [])]).cast("array<string>").alias("languages"),
            F.lit(r["negate"]).alias("negate"),
            F.lit(r["isbn_policy"]).alias("isbn_policy"),
            F.lit(r["format_prefix"]).cast("string").alias("format_prefix"),
            F.lit(r["rule"]).alias("rule"),
            F.lit(r["policy"]).alias("policy"),
            F.lit(r["with_vendor"]).alias("with_vendor"),
            F.lit(r["id_type"]).alias("id_type"),
            F.array(*[F.lit(x) for x in (r["locations"] or [])]).cast("array<int>").alias("locations"),
        ))
    return F.array(*items).cast(T.ArrayType(T.StructType([schemas.HOLD_PROFILE[c] for c in _LITERAL_FIELDS])))


def _conditions(tests, language, isbn, clean, bib_format, p) -> Column:
    cond = F.lit(True)
    if "language" in tests:
        cond = cond & language_test(language, p["languages"], p["negate"])
    if "isbn" in tests:
        cond = cond & isbn_test(p["isbn_policy"], isbn, clean)
    if "format" in tests:
        cond = cond & format_test(p["format_prefix"], bib_format)
    return cond


def route(rows: DataFrame, profiles: DataFrame,
          tests: tuple[str, ...] = ("language", "location", "isbn", "format"),
          locations: DataFrame | None = None) -> DataFrame:
    """Tag rows with every profile whose ``tests`` they pass.

    ``rows`` needs location_id, language, isbn and bib_format. Adds
    ``clean_isbn`` and the profile's settings. With the location test the
    profiles are exploded per location, broadcast after a size check, and
    equi-joined on ``location_id``, the other tests being the residual
    condition. Without it, each row carries the (size-checked) profile list
    as a literal and emits the profiles it passes: a per-row generator, not
    a join.
    """
    rows = rows.withColumn("clean_isbn", clean_isbn(F.col("isbn")))
    if "location" in tests:
        side = locations if locations is not None else broadcast_if_small(profile_locations(profiles))
        joined = rows.join(side, "location_id")
        cond = _conditions(tests, F.col("language"), F.col("isbn"), F.col("clean_isbn"),
                           F.col("bib_format"), {c: F.col(c) for c in side.columns})
        return joined.where(cond).drop("languages", "negate", "isbn_policy", "format_prefix")
    passed = F.filter(
        _profile_literals(profiles),
        lambda p: _conditions(tests, F.col("language"), F.col("isbn"), F.col("clean_isbn"),
                              F.col("bib_format"), p),
    )
    out = rows.select("*", F.explode(passed).alias("_p"))
    return out.select(*rows.columns, *[F.col(f"_p.{c}").alias(c) for c in PROFILE_ATTRS])


def with_vendor_lines(routed: DataFrame, order_line: DataFrame) -> DataFrame:
    """Attach order lines (one row per line) to rows of profiles that ask for
    them; bibs without order lines drop from those profiles. Other profiles get
    NULL line columns.

    One left join whose condition includes the profile's ``with_vendor``
    flag, so the candidate plan is computed once for all profiles.
    ``line_item_id`` is never NULL in the extract, so a vendor row left
    without a line is exactly a bib without order lines.
    """
    lines = order_line.select(
        F.col("bib_id").alias("_ol_bib"), "line_item_id", "po_id", "vendor_code"
    )
    joined = routed.join(lines, (F.col("bib_id") == F.col("_ol_bib")) & F.col("with_vendor"), "left")
    return joined.where(~F.col("with_vendor") | F.col("line_item_id").isNotNull()).drop("_ol_bib")


def candidates(cat: Catalog, profiles: DataFrame) -> DataFrame:
    """Every profile's candidate rows: the catalog scanned once for all profiles.

    One row per (profile, item status, bib link, barcode[, order line]).
    """
    # one size check covers both sides: the location set is a projection
    # of the per-(profile, location) table
    per_location = profile_locations(profiles)
    locs = per_location.select("location_id").distinct()
    if is_small(per_location):
        per_location, locs = F.broadcast(per_location), F.broadcast(locs)
    # the place goes to the bibs, of which there is one row each, and not to
    # the candidates, of which one bib may hold a third
    placed = replace(cat, bib_text=cat.bib_text.join(local_fields.publication_place(cat.bib_field), "bib_id", "left"))
    base = holdings.candidate_base(placed, locations=locs).withColumn(
        "title", repair_title(F.col("title_brief"))
    )
    routed = route(base, profiles, locations=per_location)
    return with_vendor_lines(routed, cat.order_line)


def backlog_by_profile_test(cat: Catalog, profiles: DataFrame, test: str) -> DataFrame:
    """Backlog rows (status 22, no call number) passing one profile test only."""
    return route(holdings.backlog_rows(cat), profiles, tests=(test,))


def unrouted_backlog(cat: Catalog, profiles: DataFrame) -> DataFrame:
    """Backlog (item, bib) pairs that reach no picklist, with the ``reason``:
    the first test that keeps a row off every profile.

    Tests of the row itself come first (barcode, suppressed, done), then the
    profiles' tests, each applied to the profiles that passed those before.
    """
    bibs = cat.bib_text
    for name, having in (("done", local_fields.marked_bibs(cat.bib_field)), ("ordered", cat.order_line.select("bib_id").distinct())):
        bibs = bibs.join(having.withColumn(name, F.lit(True)), "bib_id", "left")
    rows = holdings.backlog_rows(cat, bibs=bibs).dropDuplicates(["item_id", "bib_id"])
    rows = rows.join(cat.item_barcode.select("item_id").distinct().withColumn("barcode", F.lit(True)), "item_id", "left")
    language, isbn, bib_format = F.col("language"), F.col("isbn"), F.col("bib_format")
    tests = {
        "location": lambda p: F.array_contains(p["locations"], F.col("location_id")),
        "language": lambda p: language_test(language, p["languages"], p["negate"]),
        "format": lambda p: format_test(p["format_prefix"], bib_format),
        "isbn": lambda p: isbn_test(p["isbn_policy"], isbn, clean_isbn(isbn)),
        "order": lambda p: ~p["with_vendor"] | F.col("ordered").isNotNull(),
    }
    reason = (
        F.when(F.col("barcode").isNull(), "barcode")
        .when(~F.col("suppress_in_opac").eqNullSafe("N"), "suppressed")
        .when(F.col("done").isNotNull(), "done")
    )
    passing = _profile_literals(profiles)
    for name, test in tests.items():
        passing = F.filter(passing, test)
        reason = reason.when(F.size(passing) == 0, name)
    return rows.select("item_id", "bib_id", "language", "location_id", "bib_format", reason.alias("reason")).where("reason IS NOT NULL")


def profile_changes(profiles: DataFrame, defaults: DataFrame) -> DataFrame:
    """Each profile of either table with its ``state`` (same, changed, extra or
    missing in ``profiles``) and the names of the columns that differ.
    Languages and locations are sets."""
    columns = sorted(set(defaults.columns) - {"profile"})
    as_set = lambda c: F.array_sort(F.array_distinct(c)) if c in ("languages", "locations") else F.col(c)
    ours, theirs = [
        t.select("profile", F.struct(*[as_set(c).alias(c) for c in columns]).alias(side))
        for t, side in ((profiles, "ours"), (defaults, "theirs"))
    ]
    differing = F.array_compact(F.array(*[F.when(~F.col(f"ours.{c}").eqNullSafe(F.col(f"theirs.{c}")), c) for c in columns]))
    state = (
        F.when(F.col("ours").isNull(), "missing").when(F.col("theirs").isNull(), "extra")
        .when(F.size(differing) > 0, "changed").otherwise("same")
    )
    names = F.when(state == "changed", differing).otherwise(F.array().cast("array<string>"))
    return ours.join(theirs, "profile", "full").select("profile", state.alias("state"), names.alias("changed"))
