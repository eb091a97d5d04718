"""Whole groups out of sorted Arrow batches, inside a ``mapInArrow`` task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def by_group(df: DataFrame, keys: list[str], *order: str) -> DataFrame:
    """Deal rows out so that each task holds whole groups, one after the other, each in ``order``."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups with the row at which each group starts and, last, the row count.

    The keys are whole numbers without nulls, and equal keys are adjacent. A
    group that spans batches is held back until it is complete.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cuts = _cuts(batch, keys)
        if held and _key(held[-1], -1, keys) != _key(batch, 0, keys):
            table = pa.Table.from_batches(held)
            yield table, np.append(_cuts(table, keys), table.num_rows)
            held = []
        if len(cuts) > 1:
            done = pa.Table.from_batches([*held, batch.slice(0, cuts[-1])])
            yield done, np.append(_cuts(done, keys), done.num_rows)
            held, batch = [], batch.slice(cuts[-1])
        held.append(batch)
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.append(_cuts(table, keys), table.num_rows)


def _key(batch: pa.RecordBatch, row: int, keys: list[str]) -> tuple:
    at = row % batch.num_rows
    return tuple(batch.column(batch.schema.get_field_index(k))[at].as_py() for k in keys)


def _cuts(rows: pa.RecordBatch | pa.Table, keys: list[str]) -> np.ndarray:
    new = np.ones(rows.num_rows, dtype=bool)
    if rows.num_rows > 1:
        values = [np.asarray(rows.column(rows.schema.get_field_index(k))) for k in keys]
        new[1:] = np.any([v[1:] != v[:-1] for v in values], axis=0)
    return np.flatnonzero(new)


def stars(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, other) for every row of a symmetric boolean matrix that is
    connected with an earlier one: a star for each connected part."""
    free = np.ones(len(near), dtype=bool)
    for first in range(len(near)):
        if not free[first]:
            continue
        free[first] = False
        front = near[first] & free
        while front.any():
            free &= ~front
            for other in np.flatnonzero(front):
                yield first, int(other)
            front = near[front].any(axis=0) & free
