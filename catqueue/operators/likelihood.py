"""Which identifiers are most likely member copy, before looking them up.

Lookups are rate-limited, so those that are still needed are ranked by their
estimated chance of member copy. The estimate is a smoothed naive-Bayes score
learned from known verdicts, each described by its rule and by what the
catalog knows of its bib before any lookup (``bib_facts``).

For each feature value the member rate is smoothed toward the overall rate
(``alpha`` pseudo-examples) and turned into a log-odds offset; a score is the
prior log-odds plus its offsets (unseen values add nothing). Every table is a
grouped aggregate over the examples, joined back by value.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catqueue.operators import ordering
from catqueue.operators.classify import MEMBER
from catqueue.operators.sizing import broadcast_if_small
from catqueue.sources.catalog import Catalog
from catqueue.workspace import stored

FEATURES = ["rule", "language", "bib_format", "location_id", "first_year"]


def _logit(p: Column) -> Column:
    return F.log(p / (F.lit(1.0) - p))


def fit(examples: DataFrame, alpha: float = 10.0) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The prior (one row: n, members, p0) and one offset table per feature."""
    prior = examples.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("y"), F.lit(0)).alias("members")).select(
        "n", "members",
        ((F.col("members") + F.lit(1.0)) / (F.col("n") + F.lit(2.0))).alias("p0"),
    )
    p0 = prior.first()["p0"]
    tables = {}
    for f in FEATURES:
        agg = examples.where(F.col(f"f_{f}").isNotNull()).groupBy(f"f_{f}").agg(
            F.count(F.lit(1)).alias("n"), F.sum("y").alias("m")
        )
        rate = (F.col("m") + F.lit(alpha * p0)) / (F.col("n") + F.lit(alpha))
        tables[f] = agg.select(f"f_{f}", (_logit(rate) - _logit(F.lit(p0))).alias(f"w_{f}"))
    return prior, tables


def score(rows: DataFrame, prior: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Add ``p_member``: the sigmoid of prior log-odds plus feature offsets."""
    p0 = prior.first()["p0"]
    out = rows
    for f, t in tables.items():
        out = out.join(broadcast_if_small(t), f"f_{f}", "left")
    z = F.lit(math.log(p0 / (1.0 - p0)))
    for f in tables:
        z = z + F.coalesce(F.col(f"w_{f}"), F.lit(0.0))
    return out.withColumn("p_member", F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).drop(
        *[f"w_{f}" for f in tables]
    )



def bib_facts(cat: Catalog) -> DataFrame:
    """Each bib's language and format, its first holdings location and the year
    of its first item."""
    # one row per holdings record, of which one may hold a third of all items
    arrived = cat.item.groupBy("mfhd_id").agg(F.year(F.min("create_date")).alias("year"))
    held = cat.bib_mfhd.join(cat.mfhd_master, "mfhd_id").join(arrived, "mfhd_id", "left").groupBy("bib_id").agg(
        F.min("location_id").alias("location_id"), F.min("year").alias("first_year"))
    return cat.bib_text.select("bib_id", "language", "bib_format").join(held, "bib_id", "left")


def with_facts(rows: DataFrame, bibs: DataFrame) -> DataFrame:
    """Add the model's features, as strings, to rows with a bib_id and a rule."""
    rows = rows.join(bibs, "bib_id", "left")
    return rows.select("*", *[F.col(f).cast("string").alias(f"f_{f}") for f in FEATURES])


def cached_examples(cache: DataFrame, cat: Catalog, bibs: DataFrame) -> DataFrame:
    """One example per known verdict of the cache, whatever became of its item:
    the features and ``y`` (1 member copy, else 0). Of an item's bibs the first counts."""
    first = cat.bib_mfhd.groupBy("mfhd_id").agg(F.min("bib_id").alias("bib_id"))
    known = cache.where(F.col("guess") != "").select("item_id", "isbn", "rule", (F.col("guess") == MEMBER).cast("int").alias("y"))
    known = known.dropDuplicates(["item_id", "isbn", "rule"])
    placed = known.join(cat.item.select("item_id", "mfhd_id"), "item_id", "left").join(first, "mfhd_id", "left")
    return with_facts(placed, bibs)


def identifier_likelihood(wanted: DataFrame, log: DataFrame, bibs: DataFrame, as_of: dt.date) -> DataFrame:
    """(id_type, id, likelihood): the chance that a lookup finds member copy.

    ``wanted`` are candidates to look up (bib_id, id_type, id, rule), ``log``
    earlier verdicts and ``bibs`` the :func:`bib_facts`. The estimate from facts counts as much as one earlier verdict on the
    same identifier. An identifier that was looked up often is one example for
    each bib and rule, so that it does not outweigh the others.
    """
    member = (F.col("guess") == MEMBER).cast("double")
    known = log.where((F.col("guess") != "") & (F.col("verdict_date") < F.lit(as_of)))
    examples = known.groupBy("bib_id", "id_type", "id", "rule").agg(F.avg(member).alias("y"))
    scored = score(with_facts(wanted.distinct(), bibs), *fit(stored(with_facts(examples, bibs), "examples")))
    own = known.groupBy("id_type", "id").agg(F.count(F.lit(1)).alias("n"), F.sum(member).alias("members"))
    expected = scored.groupBy("id_type", "id").agg(F.avg("p_member").alias("p")).join(own, ["id_type", "id"], "left")
    likelihood = (F.col("p") + F.coalesce("members", F.lit(0.0))) / (F.coalesce("n", F.lit(0)) + 1)
    return expected.select("id_type", "id", F.round(likelihood, 9).alias("likelihood"))


def schedule_lookups(likely: DataFrame, as_of: dt.date, daily_quota: int) -> DataFrame:
    """Rank identifiers by likelihood and give each a day, ``daily_quota`` a
    day, from ``as_of`` on. Lookups run from Tuesday to Saturday."""
    since_tuesday = (as_of.weekday() - 1) % 7
    if since_tuesday > 4:   # Sunday or Monday: start on the next Tuesday
        since_tuesday -= 7
    tuesday, skipped = as_of - dt.timedelta(days=since_tuesday), max(since_tuesday, 0)
    ranked = ordering.number_rows(likely, [], [F.desc("likelihood"), F.asc("id_type"), F.asc("id")], "priority")
    day = F.floor((F.col("priority") - 1) / daily_quota) + skipped
    date = F.date_add(F.lit(tuesday), (F.floor(day / 5) * 7 + day % 5).cast("int"))
    return ranked.select("priority", "id_type", "id", "likelihood", date.alias("lookup_date"))
