"""After a run: count picklists, append new counts, rescale every series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from catqueue import schemas
from catqueue.operators import trends
from catqueue.sources.versions import Folder


class HistoryStore:
    """The count history as an append-only Parquet folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def seed(self, history: DataFrame) -> None:
        history.write.mode("errorifexists").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(schemas.COUNT_HISTORY).parquet(self.path)

    def append_counts(self, counts: DataFrame, as_of: dt.date) -> DataFrame:
        """Append today's counts not already recorded; returns the added rows.

        At most one row per profile is added, so the rows are gathered before
        writing: the store is read to decide them and then appended to. Each
        row claims its ``run_seq``, so runs at the same time never share one.
        """
        rows, folder, seq = [], Folder(self.spark, self.path), -1
        for row in trends.new_history_rows(self.read(), counts, as_of).orderBy("run_seq").collect():
            seq = folder.claim(max(row["run_seq"], seq + 1))
            rows.append((row["date"], row["count"], row["profile"], seq))
        if rows:
            self.spark.createDataFrame(rows, schemas.COUNT_HISTORY).write.mode("append").parquet(self.path)
        return self.spark.createDataFrame(rows, schemas.COUNT_HISTORY)


def refresh_trends(store: HistoryStore, counts: DataFrame, as_of: dt.date) -> DataFrame:
    """Append today's counts, then scale the whole history and mark latest points."""
    store.append_counts(counts, as_of)
    history = store.read()
    return trends.mark_latest(trends.trend_scale(history), trends.trend_latest(history))
