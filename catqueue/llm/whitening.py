"""Whiten embeddings along their largest principal components.

Entries are rounded down to a grid of ``1 / GRID``, so that equal vectors are
found and sums are exact. The statistics count every distinct vector once;
copies would pull the components towards themselves. Tasks add up partial
covariance matrices, and only the sum of these reaches Spark's driver, whose
size depends on the number of dimensions alone. The components are found there
by contour integration (see ``spectrum``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catqueue.llm.runs import by_group
from catqueue.llm.spectrum import largest_components
from catqueue.workspace import stored

GRID = 256
_RESULT = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _points(vectors: pa.Array, dims: int) -> np.ndarray:
    return np.asarray(vectors.flatten(), dtype=np.int64).reshape(-1, dims)


def _sums(fit: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and their sum by dimension."""
    each = fit.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sum"))
    rows = each.orderBy("at").collect()
    return rows[0]["n"], np.array([r["sum"] for r in rows], dtype=np.int64)


def _covariance(fit: DataFrame, dims: int, n: int, mean: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors after multiplying them by ``onto``."""
    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((onto.shape[1] + 1, onto.shape[1]))
        for batch in batches:
            points = (_points(batch.column(0), dims) - mean) @ onto
            total[:-1] += points.T @ points
            total[-1] += points.sum(axis=0)
        yield _matrix_rows(np.arange(len(total)), total)

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, values in zip(batch.column(0).to_pylist(), np.asarray(batch.column(1).flatten()).reshape(batch.num_rows, -1), strict=True):
                totals[row] = totals.get(row, 0.0) + values
        if totals:
            yield _matrix_rows(np.array(list(totals)), np.array(list(totals.values())))

    schema = "row long, total array<double>"
    rows = by_group(fit.mapInArrow(partial, schema), ["row"]).mapInArrow(added, schema).orderBy("row").collect()
    total = np.array([r["total"] for r in rows]) / n
    return total[:-1] - np.outer(total[-1], total[-1])


def _matrix_rows(numbers: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    lists = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())
    return pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int64)), lists], names=["row", "total"])


def whiten(vectors: DataFrame, count: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector's coordinate on each of the ``count`` largest components.

    One row per vector and component, largest first: the id, ``component``
    (from 1), ``n`` (distinct vectors), ``deviation`` (sum of squares of ``n``
    times the vector less the sum of all; null beyond a long), ``whitened``
    (mean 0 and variance 1 over distinct vectors), ``explained`` (the
    component's share of the variance) and ``identity_error`` (how far the
    whitened covariance is from the identity at most).

    Vectors that are null or empty or hold a null, NaN or infinite entry are
    left out, as are vectors of another length than most. Null and repeated ids
    are kept. There are fewer components where the vectors span fewer
    dimensions, none if all are equal. Other columns are ignored; an empty
    table gives an empty result.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(finite & (F.size(vector_col) > 0)).select(
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * GRID)).alias("vector"), F.col(id_col).cast("long").alias("id"))
    nothing = vectors.sparkSession.createDataFrame([], _RESULT).withColumnRenamed("id", id_col)
    most = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if most is None:
        return nothing
    dims = most["dims"]
    rows = rows.where(F.size("vector") == dims)
    fit = stored(rows.select("vector").distinct(), "distinct-vectors")
    n, sums = _sums(fit)
    mean = sums / n
    covariance = _covariance(fit, dims, n, mean, np.eye(dims))
    sizes, components = largest_components(covariance, count)
    if not len(sizes):
        return nothing
    onto = components / np.sqrt(sizes)
    error = float(np.abs(_covariance(fit, dims, n, mean, onto) - np.eye(len(sizes))).max())
    explained = sizes / np.trace(covariance)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _points(batch.column(0), dims)
            away = n * points - sums
            # whole numbers wrap around at 2**64, so a total within a long is exact
            deviation = pa.array((away**2).sum(axis=1), mask=(away.astype(float) ** 2).sum(axis=1) >= 2.0**63)
            each, k = np.repeat(np.arange(len(points)), len(sizes)), np.tile(np.arange(len(sizes)), len(points))
            yield pa.RecordBatch.from_arrays([
                batch.column(1).take(pa.array(each)), pa.array((k + 1).astype(np.int32)), pa.array(np.full(len(each), n)),
                deviation.take(pa.array(each)), pa.array(((points - mean) @ onto).ravel()), pa.array(explained[k]), pa.array(np.full(len(each), error)),
            ], names=[c.split()[0] for c in _RESULT.split(", ")])

    return rows.mapInArrow(project, _RESULT).withColumnRenamed("id", id_col)
