"""Remove boilerplate lines that many sites share.

Each line's hash gathers a HyperLogLog sketch of the sites it was seen on.
Sketches are partial before the shuffle, so a line with very many copies costs
one sketch per task. An estimate well above or below the threshold decides;
lines near it get an exact count.

Copies of a whole document spread its lines over sites too. Finding copies is
the business of near-duplicate removal, so a line must also stand in as many
different documents as sites. Documents differ if their sets of lines do. Both
counts only grow with the corpus: no number of copies hides a line.

Short lines recur by chance ("Yes."), but menu entries are short as well. The
shorter a line, the more sites and documents it takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catqueue.workspace import stored

LEAST_SITES = 5
FULL_CHARS = 20       # a line of half the length needs twice the sites; at most 31
UNSURE = 0.3          # relative distance from the threshold within which an exact count decides
SKETCH = 8            # 2**8 registers, a standard error of about 6 %


def _key(line: Column) -> Column:
    """A line's hash, with its length up to FULL_CHARS in the lowest five bits."""
    return F.xxhash64(line).bitwiseAND(F.lit(-32)).bitwiseOR(F.least(F.length(line), F.lit(FULL_CHARS)))


def _lines(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """(id, site, page, line): each document's distinct lines, blank ones aside,
    as keys, and the hash ``page`` of them all that its copies share."""
    filled = F.filter(F.split(text_col, "\n"), lambda line: line.rlike(r"\S"))
    hashed = docs.select(
        F.col(id_col).alias("id"), F.col(site_col).alias("site"),
        F.array_distinct(F.transform(filled, _key)).alias("lines"),
    )
    return hashed.select("id", "site", F.xxhash64(F.array_sort("lines")).alias("page"), F.explode("lines").alias("line"))


def boilerplate(lines: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """(line, first_id): keys of lines on ``least_sites`` or more sites and as
    many different pages, and the least id of a document that has them. A null
    site is no site. Lines under FULL_CHARS need proportionally more of both."""
    least = least_sites * FULL_CHARS / F.col("line").bitwiseAND(F.lit(31))
    seen = stored(
        lines.groupBy("line").agg(
            F.least(*(F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH)) for c in ("site", "page"))).alias("spread"),
            F.min("id").alias("first_id"),
        ).where(F.col("spread") >= (1 - UNSURE) * least), "spread-lines",
    )
    unsure = seen.where(F.col("spread") < (1 + UNSURE) * least)
    exact = (
        lines.join(unsure.select("line"), "line", "left_semi").groupBy("line")
        .agg(F.least(F.count_distinct("site"), F.count_distinct("page")).alias("spread"))
        .where(F.col("spread") >= least)
    )
    sure = seen.where(F.col("spread") >= (1 + UNSURE) * least)
    return sure.select("line", "first_id").union(unsure.join(exact, "line", "left_semi").select("line", "first_id"))


def drop_boilerplate(
    docs: DataFrame, least_sites: int = LEAST_SITES, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
) -> DataFrame:
    """``docs`` with boilerplate lines removed from their texts; ``n_chars``
    follows if there is such a column, and all rows stay.

    The document with the least id keeps the line, so nothing is lost from the
    corpus. Null and empty texts stay as they are, as do rows without an id.
    Rows that repeat an id lose the same lines. Other columns pass through.
    """
    lines = _lines(docs, id_col, text_col, site_col)
    found = stored(boilerplate(lines, least_sites), "boilerplate")
    hits = stored(
        lines.select("id", "line").join(found, "line").where("id > first_id")
        .groupBy(F.col("id").alias("cleaned")).agg(F.collect_set("line").alias("removed")), "boilerplate-hits",
    )
    # a document travels as one column, so that none of its own can clash
    doc = F.col("doc")
    joined = docs.select(F.struct("*").alias("doc")).join(hits.hint("merge"), doc[id_col] == F.col("cleaned"), "left")
    left = F.array_join(F.filter(F.split(doc[text_col], "\n"), lambda line: ~F.array_contains("removed", _key(line))), "\n")
    columns = {c: doc[c] for c in docs.columns}
    changed = {text_col: left} | ({"n_chars": F.length(left)} if "n_chars" in columns else {})
    for name, value in changed.items():
        columns[name] = F.when(F.col("removed").isNull(), doc[name]).otherwise(value)
    return joined.select(*(value.alias(name) for name, value in columns.items()))
