"""Connected components, and the bound-with clusters of the catalog.

Components are found by alternating star steps: each node hands its least
neighbour to its larger neighbours, then to its smaller ones, until every
component is a star around its least node. The number of rounds grows with
the logarithm of the longest chain. The least neighbours are stored before
they are joined back, so that a node with very many edges is split across
tasks, and no node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catqueue.workspace import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, whose first two columns
    are the ends of an edge; the component is its least node.

    Repeated edges and loops are fine; an edge with a NULL end is ignored.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    links = edges.where(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = stored(links.distinct(), "links")
    loops = links.where("high = low").select(F.col("high").alias("node"), F.col("low").alias("component"))
    links = links.where("high > low")
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        links = _small_star(_large_star(links))
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return stars.union(roots).union(loops).groupBy("node").agg(F.min("component").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the least of its neighbourhood."""
    least = stored(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")), "least")
    # a node without smaller neighbours is the least of its own neighbourhood
    return (
        links.join(least, F.col("low") == F.col("node"), "left")
        .select("high", F.coalesce("least", "low").alias("low")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the least of them."""
    links = stored(links, "links")
    least = stored(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")), "least")
    moved = links.join(least, F.col("high") == F.col("node")).where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    kept = least.select(F.col("node").alias("high"), F.col("least").alias("low"))
    return stored(moved.union(kept).distinct(), "links")


def bib_components(bib_mfhd: DataFrame) -> DataFrame:
    """(bib_id, group_id): the least bib id of each bib's component.

    Bibs on one holdings record are linked through the least of them, so a
    record bound with very many bibs adds one edge per bib.
    """
    pairs = bib_mfhd.select("bib_id", "mfhd_id").where("bib_id IS NOT NULL AND mfhd_id IS NOT NULL")
    first = stored(pairs.groupBy("mfhd_id").agg(F.min("bib_id").alias("first_bib")), "first-bib")
    edges = pairs.join(first, "mfhd_id").select("bib_id", "first_bib")
    return components(edges).withColumnsRenamed({"node": "bib_id", "component": "group_id"})


def bound_with_groups(bib_mfhd: DataFrame) -> DataFrame:
    """Bibs of components with two or more bibs: group id, bibs and holdings."""
    labels = stored(bib_components(bib_mfhd), "bib-groups")
    members = bib_mfhd.select("bib_id", "mfhd_id").join(labels, "bib_id")
    sizes = members.groupBy("group_id").agg(
        F.countDistinct("bib_id").alias("bibs"), F.countDistinct("mfhd_id").alias("mfhds")
    ).where(F.col("bibs") >= 2)
    return labels.join(sizes, "group_id").select("bib_id", "group_id", "bibs", "mfhds")
