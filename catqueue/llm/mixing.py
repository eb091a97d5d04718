"""Mix documents so that domains reach target shares of all tokens.

Few documents carry a domain label, so a classifier learned from those that do
gives every document a chance for each domain. A document's tokens then count
towards the domains by these chances, and non-negative rates (how often each
document is used) are fitted by projected-gradient least squares until the
expected domain totals match the targets.

The classifier sees three measures of a text, each in ``BINS`` steps. Texts
that agree in all three have the same chances and hence the same rate, so the
gradient runs over at most ``BINS ** 3`` sums, whatever the corpus' size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catqueue.workspace import stored

BINS = 20
MEASURES = ("marks", "repeats", "width")
STEPS = 60
NEAR = 1e-4  # relative distance of every domain from its target that ends the fit


def measures(text_col: str = "text") -> dict[str, Column]:
    """Number of words (``tokens``) and binned measures of a text: the share of
    characters other than small letters and spaces, the share of words that are
    repeated, and the mean length of a word."""
    text = F.coalesce(text_col, F.lit(""))
    words = F.array_remove(F.split(text, r"\s+"), "")
    tokens, some, chars = F.size(words), F.greatest(F.size(words), F.lit(1)), F.length(text)
    marks = F.length(F.regexp_replace(text, r"[\p{Ll}\s]+", "")) / F.greatest(chars, F.lit(1))
    shares = F.sqrt(marks), 1 - F.size(F.array_distinct(words)) / some, chars / some / 16
    return {"tokens": tokens.cast("long")} | {
        m: F.least(F.floor(share * BINS), F.lit(BINS - 1)).cast("int") for m, share in zip(MEASURES, shares, strict=True)
    }


def domain_chances(texts: DataFrame, labelled: DataFrame) -> dict[str, Column]:
    """Naive Bayes over the binned measures: a column for each domain's chance.

    ``labelled`` has ``doc_id`` and ``domain``. All labelled documents are
    counted; only the counts, at most BINS per measure and domain, are fetched.
    Without a labelled document there is no domain and no column.
    """
    known = labelled.where("domain IS NOT NULL").select(F.col("doc_id").alias("labelled"), F.col("domain").cast("string").alias("domain"))
    each = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("bin")) for m in MEASURES))).alias("m")
    counts = texts.join(known, F.col("id") == F.col("labelled")).select("domain", each).groupBy("domain", "m.measure", "m.bin").count().collect()
    seen = {(r["domain"], r["measure"], r["bin"]): r["count"] for r in counts}
    totals = {d: sum(n for (e, m, _), n in seen.items() if e == d and m == MEASURES[0]) for d, _, _ in seen}
    if not totals:
        return {}
    weights = {}
    for domain, total in sorted(totals.items()):
        parts = [F.lit(math.log(total))]
        for m in MEASURES:
            logs = [math.log((seen.get((domain, m, b), 0) + 0.5) / (total + 0.5 * BINS)) for b in range(BINS)]
            parts.append(F.element_at(F.array(*map(F.lit, logs)), F.col(m) + 1))
        weights[domain] = sum(parts[1:], parts[0])
    highest = F.greatest(*weights.values()) if len(weights) > 1 else next(iter(weights.values()))
    powers = {d: F.exp(w - highest) for d, w in weights.items()}
    return {d: p / sum(powers.values(), F.lit(0.0)) for d, p in powers.items()}


def fit_rates(cells: DataFrame, domains: list[str], shares: Mapping[str, float], least: float) -> tuple[Column, dict[str, float]]:
    """The rate of a row of ``cells`` (``tokens`` and an array ``chances`` in
    the order of ``domains``) as a column, and the expected tokens by domain.

    The rates' sum of tokens stays that of the corpus if they may be 0; with a
    higher ``least`` it grows until no domain has to be thinned out.
    """
    def totals(rate: Column) -> list[float]:
        row = cells.agg(*(F.sum(F.col("tokens") * rate * F.col("chances")[k]) for k in range(len(domains)))).first()
        return [x or 0.0 for x in row]

    now = totals(F.lit(1.0))
    share = [shares.get(d, 0.0) / sum(shares.get(e, 0.0) for e in domains) for d in domains]
    whole = max([sum(now), *(least * n / s for n, s in zip(now, share, strict=True) if s)])
    target = [s * whole for s in share]
    scale = [1 / max(n, 1.0) for n in now]
    steps: list[list[float]] = []
    rate = F.lit(1.0)
    for _ in range(STEPS):
        gap = [n - t for n, t in zip(now, target, strict=True)]
        if all(abs(g) <= NEAR * max(whole, 1.0) for g in gap):
            break
        # the squared gaps over the domains' sizes bend by at most 1 along these steps
        steps.append([g * s for g, s in zip(gap, scale, strict=True)])
        moves = F.array(*(F.array(*map(F.lit, step)) for step in steps))
        rate = F.aggregate(moves, F.lit(1.0), lambda r, step: F.greatest(
            F.lit(float(least)), r - sum((F.col("chances")[k] * step[k] for k in range(len(domains))), F.lit(0.0))))
        now = totals(rate)
    return rate, dict(zip(domains, now, strict=True))


def _rates(texts: DataFrame, labelled: DataFrame, shares: Mapping[str, float], least: float) -> DataFrame:
    """Chances and rate for each combination of measures, at most BINS ** 3
    rows. Without domains there is nothing to mix, and every rate is 1."""
    chances = domain_chances(texts, labelled)
    if not chances:
        alike = texts.select(F.struct(*MEASURES).alias("_of")).distinct()
        return stored(alike.select("_of", F.create_map().cast("map<string,double>").alias("_chances"), F.lit(1.0).alias("_rate")), "rates")
    cells = texts.groupBy(*MEASURES).agg(F.sum("tokens").alias("tokens")).withColumn("chances", F.array(*chances.values()))
    cells = stored(cells, "cells")
    rate, _ = fit_rates(cells, list(chances), shares, least)
    by_domain = F.map_from_arrays(F.array(*map(F.lit, chances)), "chances")
    return stored(cells.select(F.struct(*MEASURES).alias("_of"), by_domain.alias("_chances"), rate.alias("_rate")), "rates")


def document_rates(docs: DataFrame, labelled: DataFrame, shares: Mapping[str, float], least: float = 0.0) -> DataFrame:
    """``doc_id``, ``tokens``, ``chances`` (a map from domain to chance) and
    ``rate`` of every document.

    ``shares`` gives the target share of tokens by domain; a domain without
    one gets none. Null and empty texts have 0 tokens and the rate of texts
    with the same measures. Rows that repeat an id are mixed like any other.
    Without any labelled document all rates are 1. Other columns are ignored;
    an empty table gives an empty result.
    """
    texts = stored(docs.select(F.col("doc_id").alias("id"), *(c.alias(m) for m, c in measures().items())), "measured")
    if texts.isEmpty():
        return texts.select(F.col("id").alias("doc_id"), "tokens", F.create_map().cast("map<string,double>").alias("chances"), F.lit(1.0).alias("rate"))
    rates = _rates(texts, labelled, shares, least)
    return texts.join(F.broadcast(rates), F.struct(*MEASURES) == F.col("_of"), "left").select(
        F.col("id").alias("doc_id"), "tokens", F.col("_chances").alias("chances"), F.col("_rate").alias("rate"))


def mix_documents(docs: DataFrame, labelled: DataFrame, shares: Mapping[str, float], least: float = 1.0) -> DataFrame:
    """``docs`` with each row repeated as its rate says; a hash of the row
    decides on the fraction. With ``least`` 1, every document stays and small
    domains grow by repetition. Columns pass through; nulls and empty tables
    are treated as in ``document_rates``."""
    texts = stored(docs.select(F.col("doc_id").alias("id"), *(c.alias(m) for m, c in measures().items())), "measured")
    if texts.isEmpty():
        return docs
    rates = _rates(texts, labelled, shares, least)
    # a document travels as one column, so that none of its own can clash
    own = F.struct(*(c.alias(m) for m, c in measures().items() if m in MEASURES))
    rows = docs.select(F.struct("*").alias("doc"), own.alias("own")).join(F.broadcast(rates), F.col("own") == F.col("_of"))
    chance = F.pmod(F.xxhash64("doc.doc_id", "doc.text"), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(F.col("_rate") + chance).cast("int")
    return rows.select("doc", F.explode(F.array_repeat(F.lit(1), copies)).alias("copy")).select("doc.*")
