"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Every text becomes its set of word shingles and 125 minima of it. Five
   minima at a time form 25 band keys; of each minimum only the lowest bit is
   kept beside them, packed into two 64-bit numbers.
2. Texts with the same set are one class from here on.
3. Classes that share a band key are candidates. Two random bits agree half
   of the time, so a share ``d`` of differing bits stands for a similarity of
   ``1 - 2 d``; candidates far below the threshold go. What remains hangs
   together in families.
4. Within a family the full sets are compared and only true links are kept.
   Links make components, and the least document id of each one stays.

Large buckets are cut into blocks, and each pair of blocks is its own unit of
work. A large family is cut into blocks as well, but what is connected is not
compared again: first each block by itself, then one document for each part
found so far, until that connects little more. Only the documents outside a
family's largest part then meet all others. A million copies of a text thus
travel about once each. Tasks return one edge for each document they connect,
never all pairs. At the threshold a pair is missed by all bands with a chance
below one in a million, and less above it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catqueue.llm.prefilter import possible_matches
from catqueue.llm.runs import by_group, runs, stars
from catqueue.llm.shingles import mixed, shingle_sets, slices
from catqueue.operators.graph import components
from catqueue.workspace import stored

BANDS, ROWS = 25, 5
MINIMA = BANDS * ROWS
BUCKET_BLOCK = 1024      # classes of a bucket compared with each other at once
FAMILY_BLOCK = 1 << 16   # shingles of a family held by one block
_MULTIPLIERS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNATURE = "id long, n_shingles long, set_a long, set_b long, bits_a long, bits_b long, bands array<long>"


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85, width: int = 5) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when ``100 * |A & B| >= percent * |A | B|`` for their
    sets of ``width``-word shingles; a component holds what links connect.

    A text shorter than ``width`` words is one shingle of all its words. A
    null or wordless text has no shingles and links with nothing. A row
    without an id has no component and stays. Rows that repeat an id are one
    document in the graph. Other columns are ignored; an empty table gives an
    empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(rows.mapInArrow(_signatures(width), _SIGNATURE), "signatures")
    classes = stored(
        signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_a", "set_b")
        .agg(F.min(F.struct("id", "n_shingles", "bits_a", "bits_b", "bands")).alias("first"))
        .select("set_a", "set_b", "first.*"), "classes",
    )
    families = _families(classes, percent)
    links = _links(rows, classes, families, percent, width)
    linked = components(links)
    known = stored(
        classes.join(linked, F.col("id") == F.col("node"), "left")
        .select("set_a", "set_b", F.coalesce("component", "id").alias("component_id")), "components",
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (
        signed.select("id", "n_shingles", "set_a", "set_b").join(known, ["set_a", "set_b"], "left")
        .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """``docs`` without the documents that have a near copy with a lesser id."""
    dropped = stored(near_duplicates(docs, id_col, text_col, percent).where("NOT kept").select(F.col(id_col).alias("_dropped")), "dropped")
    return docs.join(dropped.hint("merge"), docs[id_col] == dropped["_dropped"], "left_anti")


def _signatures(width: int):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                sets = shingle_sets(batch.column(1)[a:b], width)
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], *_signature_columns(sets)], names=[c.split()[0] for c in _SIGNATURE.split(", ")])
    return sign


def _signature_columns(sets: list[np.ndarray]) -> list[pa.Array]:
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    full = np.flatnonzero(sizes)
    minima = np.zeros((MINIMA, len(sets)), dtype=np.uint64)
    whole = np.zeros((2, len(sets)), dtype=np.uint64)
    if len(full):
        joined = np.concatenate(sets)
        starts = (np.cumsum(sizes) - sizes)[full]
        for k, factor in enumerate(_MULTIPLIERS):
            minima[k, full] = np.minimum.reduceat(joined * factor, starts)
        for k in range(2):
            whole[k, full] = np.add.reduceat(mixed(joined + np.uint64(k + 1)), starts)
    bits = np.zeros((len(sets), 128), dtype=np.uint8)
    bits[:, :MINIMA] = (minima & np.uint64(1)).T
    packed = np.packbits(bits, axis=1).view(np.int64)
    keys = np.zeros((BANDS, len(sets)), dtype=np.uint64)
    for row in range(ROWS):
        keys = mixed(keys + minima[row::ROWS] + np.arange(BANDS, dtype=np.uint64)[:, None])
    bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.T.reshape(-1).view(np.int64))
    return [pa.array(sizes), *(pa.array(w.view(np.int64)) for w in whole), *(pa.array(np.ascontiguousarray(packed[:, k])) for k in range(2)), bands]


def _in_block_pairs(members: DataFrame, key: str, blocks: str) -> DataFrame:
    """Repeat each row for every pair of blocks that its own block is part of."""
    own = F.pmod(F.xxhash64("id", F.lit(1)), F.col(blocks))
    others = F.when(F.col(blocks) == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1), lambda other: other != F.col("own"))
    )
    return (
        members.withColumn("own", own).withColumn("other", F.explode(others))
        .withColumn("block_a", F.least("own", "other")).withColumn("block_b", F.greatest("own", "other"))
        .drop("own", "other", blocks)
    )


def _families(classes: DataFrame, percent: int) -> DataFrame:
    """(node, component): classes that estimated similarities connect."""
    entries = classes.select("id", "bits_a", "bits_b", F.explode("bands").alias("bucket"))
    shared = stored(
        entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        .select(F.col("bucket").alias("shared"), F.ceil(F.col("n") / BUCKET_BLOCK).alias("blocks")), "buckets",
    )
    members = entries.join(shared, F.col("bucket") == F.col("shared")).drop("shared")
    keys = ["bucket", "block_a", "block_b"]
    differing = (1 - percent / 100) / 2
    most = math.floor(MINIMA * differing + 6 * math.sqrt(MINIMA * differing * (1 - differing)))
    edges = by_group(_in_block_pairs(members, "bucket", "blocks"), keys).mapInArrow(_alike(keys, most), "a long, b long")
    return stored(components(edges), "families")


def _alike(keys: list[str], most: int):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in runs(batches, keys):
            ids = table.column("id").to_numpy()
            bits_a, bits_b = (table.column(c).to_numpy().view(np.uint64) for c in ("bits_a", "bits_b"))
            found: list[tuple[int, int]] = []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                x, y = bits_a[a:b], bits_b[a:b]
                differ = np.bitwise_count(x[:, None] ^ x).astype(np.int16) + np.bitwise_count(y[:, None] ^ y)
                found += [(ids[a + i], ids[a + j]) for i, j in stars(differ <= most)]
            yield _edges(found)
    return compare


def _edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["a", "b"])


def _links(rows: DataFrame, classes: DataFrame, families: DataFrame, percent: int, width: int) -> DataFrame:
    """Edges that connect the classes whose full sets are similar enough."""
    members = stored(
        families.join(classes.select("id", "n_shingles"), F.col("node") == F.col("id"))
        .select(F.col("id").alias("member"), F.col("component").alias("family"), "n_shingles"), "members",
    )
    members = _dealt(members)
    links = stored(_compared(_texts(rows, members), percent, width), "family-links")
    large = members.where("blocks > 1").select("member", "family", "n_shingles")
    if large.isEmpty():
        return links
    texts = stored(_texts(rows, large).select("id", "text"), "large-families")
    parts, found, before = large.withColumn("part", F.col("member")), links, large.count()
    while True:
        parts = _open_parts(parts, found)
        heads = parts.where("member = part").drop("part").distinct()
        now = heads.count()
        if not now:
            return links
        if 2 * now > before:
            return links.union(_compared(_texts(texts, _against_others(parts)), percent, width))
        before = now
        found = stored(_compared(_texts(texts, _dealt(heads)), percent, width), "family-links")
        links = links.union(found)


def _texts(rows: DataFrame, members: DataFrame) -> DataFrame:
    """The texts of ``members``. Texts are large: only possible members are
    shuffled, and in the same way at every size."""
    texts = possible_matches(rows, [F.col("id")], members.select("member"))
    return texts.join(members.hint("merge"), F.col("id") == F.col("member")).drop("member")


def _blocks(shingles: Column) -> Column:
    return F.ceil(F.sum(shingles) / FAMILY_BLOCK)


def _dealt(members: DataFrame) -> DataFrame:
    """Deal each family out to as many blocks as it needs, a member to one of them."""
    sizes = stored(members.groupBy(F.col("family").alias("of")).agg(_blocks(F.col("n_shingles")).alias("blocks")), "family-sizes")
    own = F.pmod(F.xxhash64("member", F.lit(1)), F.col("blocks"))
    return stored(
        members.join(sizes, F.col("family") == F.col("of")).drop("of")
        .withColumns({"block_a": own, "block_b": own, "asks": F.lit(True)}), "members",
    )


def _open_parts(parts: DataFrame, found: DataFrame) -> DataFrame:
    """``parts`` joined by the links just ``found`` between their least members,
    less those of families that are one part by now."""
    # edges lead to the least document of a star, so parts only move to lesser ones
    least = stored(found.where("a < b").groupBy("b").agg(F.min("a").alias("a")), "least")
    parts = stored(
        parts.join(least, F.col("part") == F.col("b"), "left")
        .select("member", "family", "n_shingles", F.coalesce("a", "part").alias("part")), "parts",
    )
    several = parts.groupBy(F.col("family").alias("of")).agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most")
    return parts.join(stored(several.select("of"), "open-families"), F.col("family") == F.col("of")).drop("of")


def _against_others(parts: DataFrame) -> DataFrame:
    """Deal members out so that all pairs of different parts meet.

    Within the largest part of a family nothing is left to find. Its blocks
    only meet those of the other parts, which also meet each other.
    """
    sizes = parts.groupBy("family", "part").agg(F.sum("n_shingles").alias("size"))
    largest = stored(sizes.groupBy(F.col("family").alias("of")).agg(F.max_by("part", F.struct("size", "part")).alias("largest")), "largest-parts")
    sides = stored(parts.join(largest, F.col("family") == F.col("of")).select("member", "family", "n_shingles", (F.col("part") != F.col("largest")).alias("asks")), "sides")
    counts = stored(
        sides.groupBy(F.col("family").alias("of")).agg(
            _blocks(F.when(F.col("asks"), F.col("n_shingles"))).alias("asking"), _blocks(F.when(~F.col("asks"), F.col("n_shingles"))).alias("asked")), "side-sizes",
    )
    asks, asking, asked, spread = F.col("asks"), F.col("asking"), F.col("asked"), F.xxhash64("member", F.lit(1))
    own = F.when(asks, F.pmod(spread, asking)).otherwise(asking + F.pmod(spread, asked))
    met = F.sequence(F.lit(0).cast("long"), F.when(asks, asking + asked).otherwise(asking) - 1)
    return stored(
        sides.join(counts, F.col("family") == F.col("of")).withColumn("own", own)
        .withColumn("other", F.explode(met)).where("own != other")
        .select("member", "family", "asks", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b")), "members",
    )


def _compared(texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Edges between the texts that meet in a unit of their family."""
    keys = ["family", "block_a", "block_b"]
    return by_group(texts, keys, "id").mapInArrow(_confirmed(keys, percent, width), "a long, b long")


def _confirmed(keys: list[str], percent: int, width: int):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in runs(batches, keys):
            ids, texts = table.column("id").to_numpy(), table.column("text")
            asks = np.asarray(table.column("asks"))
            found: list[tuple[int, int]] = []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                own = texts[a:b].combine_chunks()
                sets = [s for c, d in slices(own) for s in shingle_sets(own[c:d], width)]
                found += [(ids[a + i], ids[a + j]) for i, j in stars(_similar(sets, asks[a:b], percent))]
            yield _edges(found)
    return compare


def _similar(sets: list[np.ndarray], asks: np.ndarray, percent: int) -> np.ndarray:
    """Which sets have ``100 * |A & B| >= percent * |A | B|``, one of them
    being a set that ``asks``; empty ones never do."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    near = np.zeros((len(sets), len(sets)), dtype=bool)
    full = np.flatnonzero(sizes)
    if len(full) > 1:
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        marked = np.zeros(len(distinct), dtype=np.int32)
        for i in full[asks[full]]:
            own = codes[starts[i] : starts[i] + sizes[i]]
            marked[own] = 1
            both = np.add.reduceat(marked[codes], starts[full])
            near[i, full] = 100 * both >= percent * (sizes[i] + sizes[full] - both)
            marked[own] = 0
    return near | near.T
