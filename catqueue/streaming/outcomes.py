"""Running outcome counts of lookup responses as they land.

Counts distinct fetches per (id type, fetch day, outcome). A fetch may be
delivered again, or land weeks late, and must count once for its own day. So
the fetches counted so far are kept on shared storage by month, not in
executor memory, and each micro-batch is compared only with the months it
brings fetches of. A batch adds its new fetches as the version named by its id:
a replayed batch replaces the same version, and a restart from the checkpoint
neither loses nor double-counts fetches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catqueue import schemas
from catqueue.sources import responses as resp
from catqueue.sources import versions
from catqueue.workspace import stored, temporary_tables

FILES_PER_BATCH = 1000

_COUNTED = T.StructType([
    *[schemas.LOOKUP_RESPONSE[c] for c in resp.RESPONSE_KEY],
    T.StructField("outcome", T.StringType()), T.StructField("month", T.StringType()),
])


def counted_fetches(spark: SparkSession, out: str) -> versions.SnapshotStore:
    """The fetches counted so far, one version per micro-batch."""
    return versions.SnapshotStore(spark, out, _COUNTED, ["month"])


def count_batch(store: versions.SnapshotStore, batch: DataFrame, batch_id: int) -> None:
    """foreachBatch body: add the fetches of ``batch`` that were not counted before."""
    with temporary_tables():
        month = F.coalesce(F.date_format("fetched_at", "yyyy-MM"), F.lit("none"))
        landed = resp.parsed_responses(batch, tags=()).select(*resp.RESPONSE_KEY, "outcome", month.alias("month"))
        landed = stored(landed.dropDuplicates(resp.RESPONSE_KEY), "landed")
        months = [r.month for r in landed.select("month").distinct().collect()]
        counted = store.changes(below=batch_id + 1).where(F.col("month").isin(months))
        same = [landed[c].eqNullSafe(counted[c]) for c in resp.RESPONSE_KEY]
        store.write(landed.join(counted, same, "left_anti"), version=batch_id + 1)


def run_outcome_counts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Process every landed file not yet counted; return the current counts."""
    store = counted_fetches(spark, out)
    stream = (
        spark.readStream.schema(schemas.LOOKUP_RESPONSE)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )
    q = (
        stream.writeStream.foreachBatch(lambda df, batch_id: count_batch(store, df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return current_counts(spark, out)


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """Fetches per id type, day and outcome, as far as they were counted."""
    return counted_fetches(spark, out).changes().groupBy("id_type", F.to_date("fetched_at").alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("fetches"))
