"""Keep the verdict cache current while lookup responses keep landing.

Responses are read as a stream (``readStream`` over the landing folder). Each
micro-batch writes what it changes:

1. the batch's fetches are parsed and reduced to the newest one per
   identifier, which is added to the table of fetches. The newest fetch of all
   batches decides, so a late fetch with an older ``fetched_at`` never
   displaces a newer one;
2. only cache keys whose identifier received a fetch are reclassified. A key's
   state (new, stale, fresh) is always judged against the *base* cache the
   run started from, and a key whose newest fetch failed falls back to its
   base row, so after the last batch the cache equals the batch upsert over
   all responses at once;
3. the rows of those keys are added to the cache as the version named by the
   batch id, which makes a new snapshot of the cache.

Both tables are folded now and then, so a batch costs the same after a year as
on the first day. A replayed batch reads the same inputs and replaces the same
version; the stream's checkpoint records which files were consumed, so a
restart resumes without loss or repetition.

Before the stream starts, :meth:`CacheRefresh.prepare` computes the candidate
keys and writes version 0: the base cache plus today's rows for keys without
an ISBN, which need no lookup. :meth:`CacheRefresh.publish` writes the current
cache as a plain table for the next picklist run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catqueue import schemas
from catqueue.operators import cache as cache_ops
from catqueue.operators import classify
from catqueue.sources import responses as resp
from catqueue.sources import versions
from catqueue.workspace import stored, temporary_tables

LOOKUP_KEY = ["id_type", "clean_isbn"]
FILES_PER_BATCH = 1000

# A key that a version leaves without a row has ``held`` NULL.
_CHANGED = T.StructType([*schemas.VERDICT_CACHE.fields, T.StructField("held", T.BooleanType())])


def _newest(responses: DataFrame) -> DataFrame:
    """The newest fetch per identifier with its facts and verdicts."""
    return resp.latest_by_id(resp.with_members(resp.response_facts(responses, distinct=False)))


def _newest_rows(changes: DataFrame) -> DataFrame:
    """What the last version says of each cache key; keys it left empty are gone."""
    values = [c for c in _CHANGED.names if c not in cache_ops.CACHE_KEY]
    newest = changes.groupBy(*cache_ops.CACHE_KEY).agg(F.max_by(F.struct(*values), "v").alias("r"))
    return newest.where("r.held").select(*cache_ops.CACHE_KEY, "r.*").select(*_CHANGED.names)


class CacheRefresh:
    """Folders of one refresh: candidate marks, base cache, fetches and cache."""

    def __init__(self, spark: SparkSession, work: str, as_of: dt.date):
        self.spark, self.work, self.as_of = spark, work.rstrip("/"), as_of
        self.nothing = _newest(spark.createDataFrame([], schemas.LOOKUP_RESPONSE))
        self.cache = versions.ChangeStore(spark, f"{self.work}/cache", _CHANGED, _newest_rows)
        self.fetches = versions.ChangeStore(spark, f"{self.work}/fetches", self.nothing.schema, lambda rows: resp.latest_by_id(rows.drop("v")))

    @property
    def marked_path(self) -> str:
        return f"{self.work}/marked"

    @property
    def base_path(self) -> str:
        return f"{self.work}/base_cache"

    def prepare(self, cands: DataFrame, base_cache: DataFrame,
                max_age: int = cache_ops.DEFAULT_MAX_AGE) -> None:
        """Mark candidates against the base cache and write version 0."""
        base_cache.write.mode("overwrite").parquet(self.base_path)
        base = self.spark.read.schema(schemas.VERDICT_CACHE).parquet(self.base_path)
        marked = cache_ops.mark_freshness(cands, base, self.as_of, max_age)
        keep = ["item_id", "bib_id", "profile", "rule", "id_type", "clean_isbn", "cache_isbn", "state"]
        marked.where(F.col("state") != "fresh").select(*keep).write.mode("overwrite").parquet(self.marked_path)
        pending = self.spark.read.parquet(self.marked_path)
        no_isbn = classify.verdict(classify.enrich(pending.where(F.col("clean_isbn").isNull()), self.nothing))
        with temporary_tables():
            start = cache_ops.upsert(base, stored(cache_ops.upsert_rows(no_isbn, self.as_of), "no-isbn"))
            self.cache.write(start.withColumn("held", F.lit(True)).select(*_CHANGED.names), version=0)

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch body: fold one micro-batch of responses into the cache."""
        with temporary_tables():
            self._merge(batch, batch_id + 1)

    def _merge(self, batch: DataFrame, version: int) -> None:
        self.fetches.write(_newest(batch), version)
        fetches = self.fetches.read(version)
        touched = self.fetches.changed.read(version).select("id_type", F.col("id").alias("clean_isbn"))

        pending = self.spark.read.parquet(self.marked_path)
        key = ["item_id", "cache_isbn", "rule"]
        redo = stored(pending.join(pending.join(touched, LOOKUP_KEY, "left_semi").select(*key), key, "left_semi"), "redo")
        ids = redo.select("id_type", F.col("clean_isbn").alias("id")).distinct()
        latest = classify.latest_from_facts(fetches.join(ids, resp.LOOKUP_KEY, "left_semi"))
        todays = stored(cache_ops.upsert_rows(classify.verdict(classify.enrich(redo, latest)), self.as_of), "todays-rows")

        base = self.spark.read.schema(schemas.VERDICT_CACHE).parquet(self.base_path)
        keys = redo.select("item_id", F.col("cache_isbn").alias("isbn"), "rule").distinct()
        rows = cache_ops.upsert(base.join(keys, cache_ops.CACHE_KEY, "left_semi"), todays)
        changed = keys.join(rows.withColumn("held", F.lit(True)), cache_ops.CACHE_KEY, "left")
        self.cache.write(changed.select(*_CHANGED.names), version)

    def run(self, landing: str, checkpoint: str, max_files_per_trigger: int = FILES_PER_BATCH) -> None:
        """Consume every landed file not yet processed, then stop."""
        stream = (
            self.spark.readStream.schema(schemas.LOOKUP_RESPONSE)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing)
        )
        q = (
            stream.writeStream.foreachBatch(self.merge_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    def current(self, version: int | None = None) -> DataFrame:
        """The cache as the newest version left it, or an earlier ``version``."""
        return self.cache.read(version).select(*cache_ops.CACHE_COLUMNS)

    def publish(self, root: str) -> str:
        """Write the current cache as the next snapshot under ``root``; returns its path."""
        return versions.CacheStore(self.spark, root).write(self.current())
