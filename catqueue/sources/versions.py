"""Tables that are kept as versions: each write is a folder of its own.

A job never overwrites what it or another job reads. ``SnapshotStore`` holds
whole tables, ``ChangeStore`` what each version changed. Folders are listed
through the session's Hadoop file system, so a root may be on any storage that
Spark writes to.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catqueue import schemas

_VERSION = re.compile(r"^v=(\d+)$")


class Folder:
    """A folder on the storage that the session writes to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, sc = spark, spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self.path = path.rstrip("/")
        self._fs = self._path(self.path).getFileSystem(sc._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        at = self._path(self.path)
        return [s.getPath().getName() for s in self._fs.listStatus(at)] if self._fs.exists(at) else []

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._path(f"{self.path}/{name}"))

    def delete(self, name: str) -> None:
        self._fs.delete(self._path(f"{self.path}/{name}"), True)

    def claim(self, least: int = 1) -> int:
        """A number from ``least`` up that no other job gets from this folder,
        as far as the storage creates files exclusively."""
        claims = Folder(self.spark, f"{self.path}/_claimed")
        number = max([least - 1, *(int(n) for n in claims.names() if n.isdigit())])
        while True:
            number += 1
            try:
                self._fs.create(self._path(f"{claims.path}/{number:012d}"), False).close()
                return number
            except Py4JJavaError:
                if not claims.holds(f"{number:012d}"):
                    raise


class SnapshotStore:
    """Versions of one table under a root: ``v=000001``, ...

    The newest complete version (one with a _SUCCESS marker) is the current
    table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None, partition_by: list[str] | None = None):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.partition_by = partition_by or []
        self.folder = Folder(spark, self.root)
        self._written: set[int] = set()

    def versions(self) -> list[int]:
        found = (_VERSION.match(name) for name in self.folder.names())
        return sorted(int(m[1]) for m in found if m and self.folder.holds(f"{m[0]}/_SUCCESS"))

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def write(self, df: DataFrame, version: int | None = None) -> str:
        """Write a version. Without a number it gets one of its own, past the
        newest, even if several jobs write at once. A given number replaces
        that version (a replayed step)."""
        if version is None:
            version = self.folder.claim(max(self.versions(), default=0) + 1)
        self._written.add(version)
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*self.partition_by).parquet(self.path(version))
        return self.path(version)

    def read(self, version: int | None = None) -> DataFrame:
        if version is None:
            if not (versions := self.versions()):
                raise FileNotFoundError(f"no snapshot under {self.root}")
            version = versions[-1]
        reader = self.spark.read.schema(self.schema) if self.schema is not None else self.spark.read
        return reader.parquet(self.path(version))

    def changes(self, below: int | None = None, above: int = -1) -> DataFrame:
        """Rows of every version between the bounds with their version as ``v``."""
        paths = [self.path(v) for v in self.versions() if v > above and (below is None or v < below)]
        schema = T.StructType([*self.schema.fields, T.StructField("v", T.LongType())])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)

    def drop_own(self, below: int) -> None:
        """Delete versions below a number that this store wrote itself."""
        for version in [v for v in self._written if v < below]:
            self.folder.delete(f"v={version:06d}")
            self._written.discard(version)


class CacheStore(SnapshotStore):
    """Verdict-cache snapshots."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, schemas.VERDICT_CACHE)


class ChangeStore:
    """A table of which every version holds only what it changed.

    ``newest`` reduces rows of several versions (with their version as ``v``)
    to those that count. Every ``fold_every`` versions they are folded into one
    table, so reading takes one folded version and a bounded number of changes,
    however long the table has been kept. The folded version before stays, so
    that the last step can be replayed; what a store wrote before that, it
    deletes.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, newest: Callable[[DataFrame], DataFrame], fold_every: int = 20):
        self.changed = SnapshotStore(spark, f"{root}/changed", schema)
        self.folded = SnapshotStore(spark, f"{root}/folded", schema)
        self.newest, self.fold_every = newest, fold_every

    def folders(self, version: int | None = None) -> list[str]:
        """The folders that make up the table at a version."""
        start = self._start(version)
        later = [v for v in self.changed.versions() if v > start and (version is None or v <= version)]
        return [*([self.folded.path(start)] if start >= 0 else []), *map(self.changed.path, later)]

    def _start(self, version: int | None) -> int:
        return max((v for v in self.folded.versions() if version is None or v <= version), default=-1)

    def write(self, df: DataFrame, version: int) -> None:
        """Add what ``version`` changes; writing it again replaces it."""
        self.changed.write(df, version)
        if version and version % self.fold_every == 0:
            before = self._start(version - 1)
            self.folded.write(self._rows(before, version), version)
            self.changed.drop_own(before + 1)
            self.folded.drop_own(before)

    def _rows(self, start: int, version: int | None) -> DataFrame:
        rows = self.changed.changes(None if version is None else version + 1, above=start)
        if start >= 0:
            rows = rows.unionByName(self.folded.read(start).withColumn("v", F.lit(start).cast("long")))
        return self.newest(rows)

    def read(self, version: int | None = None) -> DataFrame:
        """The table as the newest version left it, or an earlier ``version``."""
        return self._rows(self._start(version), version)
