"""Where jobs put the tables they write between steps.

Intermediate tables and run outputs live under the shared folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without one (a laptop
or a test) gets a private temporary folder, registered as its checkpoint
folder; on a cluster a missing setting is an error, because executors could
not read what the others wrote.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if sc.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        named = tempfile.mkdtemp(prefix="catqueue-")
    sc.setCheckpointDir(named)
    return (sc.getCheckpointDir() or named).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete, when the block ends, the tables that ``stored`` wrote in it.

    What the block returns must not read them any more: write results first.
    """
    made: list[str] = []
    before = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(before)
        for path in made:
            _delete(path)


def _delete(path: str) -> None:
    sc = SparkSession.active().sparkContext
    at = sc._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(sc._jsc.hadoopConfiguration()).delete(at, True)


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute ``df`` once into the shared folder and cut its lineage, for a
    table that several later steps read: lost executors do not lose it, later
    steps read only the columns they need, and joins are planned from its real
    size. Within ``temporary_tables`` it lasts as long as the block."""
    path = run_dir(df.sparkSession, name)
    if (made := _temporary.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
