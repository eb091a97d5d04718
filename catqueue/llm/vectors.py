"""Near-duplicate embeddings by product quantization.

A coarse k-means, fitted on a bounded sample, gives inverted lists, as many as
the square root of the number of vectors. Each vector is filed in the list of its nearest centre, with its residual from
there coded in ``PARTS`` parts of a few dimensions. As a query, a vector
visits the ``PROBES`` lists nearest to it. Within a list, distances come from
tables looked up by code (the query is exact, the filed vector is coded), and
what may be near is compared again in double precision.

Lists and their visitors are split into blocks, each pair of blocks being a
unit of work. Tasks return a count for each vector and edges that connect
what they linked, never all pairs. Equal vectors are one until the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catqueue.llm.runs import by_group, runs, stars
from catqueue.operators.graph import components
from catqueue.workspace import stored

SAMPLE = 40_000      # vectors that centres and codes are fitted on, at most
DISTANCES = 1 << 22  # distances to centres held at once
PROBES = 12
PARTS, CODES = 16, 64
BLOCK = 2048         # rows of a list compared at once
SLACK = 3.0          # deviations of a coded distance that a candidate may be off


def _nearest(points: np.ndarray, centres: np.ndarray, count: int = 1) -> np.ndarray:
    """The ``count`` nearest centres of each point, nearest first."""
    norms, step = (centres**2).sum(1), max(1, DISTANCES // len(centres))
    found = []
    for at in range(0, max(len(points), 1), step):
        distances = norms - 2 * points[at : at + step] @ centres.T
        found.append(np.argmin(distances, axis=1)[:, None] if count == 1 else np.argsort(distances, axis=1, kind="stable")[:, :count])
    return np.concatenate(found)


def _centres(points: np.ndarray, number: int, rounds: int = 8) -> np.ndarray:
    """K-means with a start spread over the points; unused centres stay put."""
    centres = points[np.linspace(0, len(points) - 1, number).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(points, centres)[:, 0]
        sizes = np.bincount(own, minlength=number)
        order = np.argsort(own, kind="stable")
        used = np.flatnonzero(sizes)
        centres[used] = np.add.reduceat(points[order], (np.cumsum(sizes) - sizes)[used]) / sizes[used, None]
    return centres


class Index:
    """Coarse centres and residual codebooks for unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centres = _centres(sample, min(lists, len(sample)))
        rest = self._parts(sample - self.centres[_nearest(sample, self.centres)[:, 0]])
        self.codebooks = [_centres(rest[:, p], min(CODES, len(sample))) for p in range(rest.shape[1])]
        coded = np.stack([book[_nearest(rest[:, p], book)[:, 0]] for p, book in enumerate(self.codebooks)], axis=1)
        #: How far a coded vector is off in one direction, as a standard deviation.
        self.error = float(np.sqrt(((rest - coded) ** 2).sum((1, 2)).mean() / sample.shape[1]))

    def _parts(self, points: np.ndarray) -> np.ndarray:
        parts = min(PARTS, points.shape[1])
        width = -(-points.shape[1] // parts)
        padded = np.pad(points, ((0, 0), (0, width * parts - points.shape[1])))
        return padded.reshape(len(points), parts, width)

    def probes(self, points: np.ndarray) -> np.ndarray:
        """The nearest lists of each point, nearest first."""
        return _nearest(points, self.centres, PROBES)

    def codes(self, points: np.ndarray, own: np.ndarray) -> np.ndarray:
        rest = self._parts(points - self.centres[own])
        return np.stack([_nearest(rest[:, p], book)[:, 0] for p, book in enumerate(self.codebooks)], axis=1).astype(np.uint8)

    def cosines(self, queries: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
        """Estimated cosines of queries with the coded vectors of list ``at``."""
        total = np.repeat((queries @ self.centres[at])[:, None], len(codes), axis=1)
        parts = self._parts(queries)
        for p, book in enumerate(self.codebooks):
            total += (parts[:, p] @ book.T)[:, codes[:, p]]
        return total


def _unit(vectors: pa.Array, dims: int) -> np.ndarray:
    points = np.asarray(vectors.flatten(), dtype=np.float64).reshape(-1, dims)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors with a cosine of
    ``least`` or more that were found), ``component_id`` and ``kept``.

    A vector that is null, empty or zero, or holds a null, NaN or infinite
    number links with nothing; so do vectors of another length than most. A
    row without an id has no component and stays. Rows that repeat an id count
    as vectors of their own and share a component. Other columns are ignored;
    an empty table gives an empty result.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(vector_col, lambda x: x != 0) & F.col(id_col).isNotNull()
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(usable, F.col(vector_col).cast("array<double>")).alias("vector"))
    # 0.0 and -0.0 are one number
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + 0.0))
    sizes = rows.where("vector IS NOT NULL").groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if sizes is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    dims = sizes["dims"]
    alike = stored(
        rows.where(F.size("vector") == dims).groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    number = alike.count()
    sample = alike.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    index = Index(_unit(sample, dims), math.isqrt(number) + 1)
    found = stored(_search(alike, index, dims, least), "vector-links")
    linked = components(found.where("other IS NOT NULL").select("id", "other"))
    counts = found.groupBy(F.col("id").alias("counted")).agg(F.sum("links").alias("links"))
    known = stored(
        alike.join(counts, F.col("id") == F.col("counted"), "left").join(linked, F.col("id") == F.col("node"), "left")
        .select(F.col("vector").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")),
        "vector-components",
    )
    component = F.coalesce("component_id", "id")
    return rows.join(known, F.col("vector") == F.col("of"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def _search(alike: DataFrame, index: Index, dims: int, least: float) -> DataFrame:
    """(id, links, other): partial link counts, and edges between linked vectors."""
    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _unit(batch.column(0), dims)
            probes = index.probes(points)
            codes = index.codes(points, probes[:, 0])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, _lists(probes.astype(np.int32)), pa.array([c.tobytes() for c in codes], pa.binary())],
                names=["vector", "id", "copies", "probes", "codes"])

    filed = stored(alike.mapInArrow(file, "vector array<double>, id long, copies long, probes array<int>, codes binary"), "filed-vectors")
    sizes = filed.groupBy(F.col("probes")[0].alias("size_of")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    visits = filed.withColumn("list", F.explode("probes"))
    # there are at most SAMPLE lists; a visitor is compared with every block of a list's own vectors
    visits = visits.join(F.broadcast(stored(sizes, "list-sizes")), F.col("list") == F.col("size_of"))
    visitors = stored(visits.groupBy(F.col("list").alias("visited")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("visitor_blocks")), "visitor-sizes")
    visits = visits.join(F.broadcast(visitors), F.col("list") == F.col("visited"))
    part = lambda seed, blocks: F.pmod(F.xxhash64("id", F.lit(seed)), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    columns = ["list", "vector", "id", "copies", "probes", "codes"]
    asking = visits.withColumn("own", every("blocks")).withColumn("asking", part(2, "visitor_blocks")).withColumn("asks", F.lit(True))
    filed_here = visits.where(F.col("list") == F.col("probes")[0])
    filed_here = filed_here.withColumn("own", part(1, "blocks")).withColumn("asking", every("visitor_blocks")).withColumn("asks", F.lit(False))
    keys = ["list", "own", "asking"]
    units = asking.select(*columns, "own", "asking", "asks").union(filed_here.select(*columns, "own", "asking", "asks"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in runs(batches, keys):
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                yield _linked(table.slice(a, b - a).combine_chunks(), index, dims, least)

    return by_group(units, keys).mapInArrow(compare, "id long, links long, other long")


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())


def _linked(unit: pa.Table, index: Index, dims: int, least: float) -> pa.RecordBatch:
    asks = unit["asks"].to_numpy()
    points = _unit(unit["vector"].combine_chunks(), dims)
    ids, copies = unit["id"].to_numpy(), unit["copies"].to_numpy()
    probes = np.asarray(unit["probes"].combine_chunks().flatten()).reshape(len(ids), -1)
    q, f = np.flatnonzero(asks), np.flatnonzero(~asks)
    if not len(q) or not len(f):
        q = f = np.empty(0, np.int64)
        near = np.zeros((0, 0), dtype=bool)
    else:
        codes = np.frombuffer(b"".join(unit["codes"].take(pa.array(f)).to_pylist()), np.uint8).reshape(len(f), -1)
        near = index.cosines(points[q], unit["list"][0].as_py(), codes) >= least - SLACK * index.error
        near &= ids[q][:, None] != ids[f]
        i, j = np.nonzero(near)
        for a in range(0, len(i), 1 << 16):
            x, y = i[a : a + (1 << 16)], j[a : a + (1 << 16)]
            near[x, y] = np.einsum("ij,ij->i", points[q[x]], points[f[y]]) >= least
    # each link is seen by the query; the filed vector counts it here only if its own visits miss the query
    unseen = near & ~(probes[q][:, :1, None] == probes[f].T[None]).any(axis=1) if len(q) else near
    links = np.concatenate((near @ copies[f], copies[q] @ unseen)) if len(q) else np.empty(0, np.int64)
    both = np.concatenate((q, f))
    square = np.zeros((len(both), len(both)), dtype=bool)
    square[: len(q), len(q) :], square[len(q) :, : len(q)] = near, near.T
    edges = np.array([(ids[both[a]], ids[both[b]]) for a, b in stars(square)], dtype=np.int64).reshape(-1, 2)
    some = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate((ids[both[some]], edges[:, 0]))), pa.array(np.concatenate((links[some], np.zeros(len(edges), np.int64)))),
        pa.array([None] * len(some) + edges[:, 1].tolist(), pa.int64()),
    ], names=["id", "links", "other"])
