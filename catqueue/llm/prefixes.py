"""The trie of conversation prefixes: what a prefix cache would share.

Conversations that begin with the same turns share a node for each common
prefix. Most prefixes belong to a single conversation, and these need no
grouping:

1. Every turn becomes a digest where it is read, so texts are not shuffled.
   A conversation's turns in order give a chain of prefix digests.
2. Tasks count their prefixes in count-min sketches whose counters stop at
   two. An estimate of one proves that a prefix is unique; such nodes are
   written where they stand.
3. Only prefixes that may be shared, and the next turn below them, are shuffled
   and grouped exactly. A node's least conversation speaks for it. The totals
   of a subtree are then plain sums over the conversations that pass through
   its top, however deep the trie is.

A first turn that a third of all conversations share is an aggregate like any
other; the conversations of a node are never gathered in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catqueue.llm.runs import by_group
from catqueue.llm.shingles import mixed
from catqueue.workspace import stored

COUNTERS = 3              # of each prefix
CELLS_EACH = 8            # cells for each prefix in a row of counters
MOST_CELLS = 1 << 28      # of a row, 32 MB; beyond them more prefixes than needed are grouped
PAGE = 1 << 15            # cells merged at once
KEYS = 1 << 20            # prefixes counted before a sketch is sent
IDS = 1 << 12             # ids joined before they are sent to be hashed
_ROOT = 0
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_CHAIN = "conv_id long, depth long, before long, a long, b long, bytes long, last boolean"


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie.

    ``turns`` has ``conv_id``, ``turn`` (its order, nulls first), ``role`` and
    ``text``. ``conversations`` may name more ids as ``conv_id``; those without
    turns are members of the root only. A node is a distinct sequence of first
    turns, the root the empty one. Columns: ``conv_id`` (its least member),
    ``depth``, ``parent_conv_id`` (the parent's; null for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in its
    subtree), ``saved_tokens`` (bytes of last turns that members after the
    first repeat, over the subtree) and ``ends_sha256`` (hash of the ascending
    ids that end here, joined by commas).

    A null role or text counts as empty. Turns of equal order are taken by
    their content; repeated rows are turns of their own. Rows without a
    ``conv_id`` and other columns are ignored. Without conversations there are
    no rows.
    """
    chains = stored(_chains(turns), "prefixes")
    marked = stored(_marked(chains), "marked-prefixes")
    shared = marked.where("shared")
    groups = stored(shared.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"), F.count_if("last").alias("ends")), "prefix-groups")

    ids = chains.where("depth = 1").select("conv_id")
    turnless = ids.limit(0)
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        turnless = stored(named.join(ids, "conv_id", "left_anti"), "turnless")
    ended = shared.where("last").select("a", "b", "conv_id").union(turnless.select(F.lit(_ROOT).cast("long"), F.lit(_ROOT).cast("long"), "conv_id"))
    ends = stored(_end_digests(ended), "prefix-ends")

    grouped = _totals(shared, groups).join(ends, ["a", "b"], "left").drop("a", "b")
    alone = F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256))
    unique = marked.where("NOT shared").select(
        "conv_id", "depth", F.when(F.col("depth") > 1, F.col("conv_id")).alias("parent_conv_id"), F.lit(1).alias("n_convs"),
        (~F.col("last")).cast("long").alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"), alone.alias("ends_sha256"))
    nodes = stored(grouped.union(unique), "prefix-nodes")

    everyone = ids.union(turnless).agg(F.min("conv_id").alias("least"), F.count(F.lit(1)).alias("n")).first()
    if not everyone["n"]:
        return nodes
    below = nodes.where("depth = 1").agg(F.count(F.lit(1)).alias("n"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")).first()
    end = ends.where(f"a = {_ROOT} AND b = {_ROOT}").first()
    root = (everyone["least"], 0, None, everyone["n"], below["n"], below["leaves"] or 1, below["saved"] or 0, end["ends_sha256"] if end else None)
    return (
        nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.lit(everyone["least"])))
        .union(turns.sparkSession.createDataFrame([root], nodes.schema))
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS)))
    )


def _chains(turns: DataFrame) -> DataFrame:
    """A row for each prefix: its digest (``a``, ``b``), the first half of the
    digest before it, and the bytes of its last text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.unhex(F.sha2(content.cast("binary"), 256)).alias("content"), F.octet_length(text).cast("long").alias("bytes"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "content")

    def chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = bytes(16)
        conv, depth, digest, held = None, 0, start, []
        for batch in batches:
            done = []
            for own, content, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                done += [(*row, own != conv) for row in held]
                if own != conv:
                    conv, depth, digest = own, 0, start
                before, depth = digest, depth + 1
                digest = hashlib.blake2b(before + content, digest_size=16).digest()
                held = [(conv, depth, before, digest, size)]
            if done:
                yield _prefix_rows(done)
        if held:
            yield _prefix_rows([(*held[0], True)])

    return rows.drop("turn").mapInArrow(chain, _CHAIN)


def _prefix_rows(rows: list[tuple]) -> pa.RecordBatch:
    conv, depth, before, digest, size, last = zip(*rows, strict=True)
    before, digest = (np.frombuffer(b"".join(d), np.int64).reshape(-1, 2) for d in (before, digest))
    halves = (pa.array(half.copy()) for half in (before[:, 0], digest[:, 0], digest[:, 1]))
    return pa.RecordBatch.from_arrays(
        [pa.array(conv, pa.int64()), pa.array(depth, pa.int64()), *halves, pa.array(size, pa.int64()), pa.array(last)],
        names=[c.split()[0] for c in _CHAIN.split(", ")])


def _cells(keys: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each key in every row of counters; rows follow each other."""
    return [(mixed(keys + np.uint64(k)) & np.uint64(cells - 1)).astype(np.int64) + k * cells for k in range(COUNTERS)]


def _sketch(chains: DataFrame, cells: int) -> np.ndarray:
    """One bit for each cell: whether it counted two prefixes or more."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(0).to_numpy().view(np.uint64))
            if sum(map(len, held)) >= KEYS:
                yield _pages(np.concatenate(held), cells)
                held = []
        if held:
            yield _pages(np.concatenate(held), cells)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page, once, twice = None, np.zeros(PAGE, bool), np.zeros(PAGE, bool)
        packed = lambda: pa.RecordBatch.from_arrays([pa.array([page], pa.int64()), pa.array([np.packbits(twice).tobytes()])], names=["page", "twice"])
        for batch in batches:
            for own, *seen in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != page:
                    if page is not None:
                        yield packed()
                    page, once, twice = own, np.zeros(PAGE, bool), np.zeros(PAGE, bool)
                single, several = (np.frombuffer(s, np.uint16) for s in seen)
                twice[single] |= once[single]
                twice[several] = once[single] = once[several] = True
        if page is not None:
            yield packed()

    pages = chains.select("a").mapInArrow(count, "page long, once binary, twice binary")
    bits = np.zeros(COUNTERS * cells // 8, np.uint8)
    for row in by_group(pages, ["page"]).mapInArrow(merge, "page long, twice binary").toLocalIterator():
        bits[row["page"] * PAGE // 8 :][: PAGE // 8] = np.frombuffer(row["twice"], np.uint8)
    return bits


def _pages(keys: np.ndarray, cells: int) -> pa.RecordBatch:
    """The cells that some keys fall on once or more often, by page."""
    cell, n = np.unique(np.concatenate(_cells(keys, cells)), return_counts=True)
    pages, starts = np.unique(cell // PAGE, return_index=True)
    at, several = (cell % PAGE).astype(np.uint16), n > 1
    parts = [(at[a:b], several[a:b]) for a, b in zip(starts, [*starts[1:], len(cell)], strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(pages), *(pa.array([p[s == kind].tobytes() for p, s in parts], pa.binary()) for kind in (False, True))], names=["page", "once", "twice"])


def _marked(chains: DataFrame) -> DataFrame:
    """Prefixes with ``shared``: whether they, or the prefix before, may have several conversations."""
    cells = min(MOST_CELLS, max(PAGE, 1 << (CELLS_EACH * chains.count()).bit_length()))
    bits = _sketch(chains, cells)

    def several(keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for cell in _cells(keys.view(np.uint64), cells):
            found &= (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
        return found

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depth, before, own = (batch.column(c).to_numpy() for c in ("depth", "before", "a"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(several(own) | several(before) & (depth > 1))], names=[*batch.schema.names, "shared"])

    return chains.mapInArrow(mark, f"{_CHAIN}, shared boolean")


def _totals(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The nodes of ``groups`` with their parents and the totals of their subtrees.

    Each conversation brings to every node on its way what it speaks for from
    there on: nodes of which it is the least member, and the leaf it ends in.
    """
    rows = shared.join(groups, ["a", "b"]).withColumn("own", F.col("first") == F.col("conv_id"))
    conv = Window.partitionBy("conv_id")
    up = conv.orderBy(F.desc("depth"))   # from the last turn to the first
    below, above = F.lag("depth").over(up) == F.col("depth") + 1, F.lead("depth").over(up) == F.col("depth") - 1
    repeated = F.when(F.col("own"), (F.col("n") - 1) * F.col("bytes")).otherwise(0)
    rows = rows.select(
        "a", "b", "conv_id", "depth", "own",
        # a next turn that is not here is unique, and so is a last one
        F.when(below, F.lag("own").over(up)).otherwise(~F.col("last")).cast("long").alias("child"),
        F.coalesce(F.max(F.when(F.col("last"), F.col("own") & (F.col("ends") == F.col("n")))).over(conv), F.lit(True)).cast("long").alias("leaf"),
        F.sum(repeated).over(up.rowsBetween(Window.unboundedPreceding, 0)).alias("saved"),
        F.when(above, F.lead("first").over(up)).when(F.col("depth") > 1, F.col("conv_id")).alias("parent"),
    )
    return rows.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.max(F.when(F.col("own"), F.col("parent"))).alias("parent_conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def _end_digests(ended: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): the ids of each node, ascending and joined by commas, hashed.

    The ids of one node may fill many sorted tasks, which join them to pieces;
    hashing then reads the pieces one after the other and holds none of them.
    """
    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (c.to_numpy() for c in batch.columns)
            new = np.flatnonzero(np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))) if len(a) else []
            starts = [s for start, end in zip(new, [*new[1:], len(a)], strict=True) for s in range(start, end, IDS)]
            pieces = [",".join(map(str, ids[s:e].tolist())) for s, e in zip(starts, [*starts[1:], len(a)], strict=True)]
            yield pa.RecordBatch.from_arrays([*(pa.array(x[starts]) for x in (a, b, ids)), pa.array(pieces, pa.string())], names=["a", "b", "from", "ids"])

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([state.hexdigest()])], names=["a", "b", "ends_sha256"])
        for batch in batches:
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    yield row()
                node, state = (a, b), hashlib.sha256(ids.encode())
        if node:
            yield row()

    pieces = ended.orderBy("a", "b", "conv_id").mapInArrow(join, 'a long, b long, `from` long, ids string')
    pieces = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "from").select("a", "b", "ids")
    return pieces.mapInArrow(digest, "a long, b long, ends_sha256 string")
