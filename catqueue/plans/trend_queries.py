"""Named queries over the picklist count history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catqueue.operators import trends
from catqueue.plans import picklist_queries
from catqueue.plans.inputs import AS_OF, Inputs
from catqueue.plans.trends import HistoryStore, refresh_trends
from catqueue.workspace import run_dir


def trend_scale(spark: SparkSession, base: str) -> DataFrame:
    """Sparkline coordinates of every history point."""
    return trends.trend_scale(Inputs(spark, base).history)


def trend_latest(spark: SparkSession, base: str) -> DataFrame:
    """The last point of each profile's series."""
    return trends.trend_latest(Inputs(spark, base).history)


def quarterly_trends(spark: SparkSession, base: str) -> DataFrame:
    """Counts per profile and quarter, stacked."""
    return trends.quarterly_trends(Inputs(spark, base).history)


def _store(spark: SparkSession, inp: Inputs) -> HistoryStore:
    store = HistoryStore(spark, run_dir(spark, "history"))
    store.seed(inp.history)
    return store


def history_append(spark: SparkSession, base: str) -> DataFrame:
    """Append today's counts (twice: the rerun adds nothing); the whole history."""
    inp = Inputs(spark, base)
    store = _store(spark, inp)
    counts = picklist_queries.picklist_counts(spark, base).cache()
    store.append_counts(counts, AS_OF)
    store.append_counts(counts, AS_OF)
    counts.unpersist()
    return store.read()


def trend_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Count today's picklists, append, rescale and mark the latest points."""
    inp = Inputs(spark, base)
    store = _store(spark, inp)
    counts = picklist_queries.picklist_counts(spark, base)
    return refresh_trends(store, counts, AS_OF)


# --- result SQL (DuckDB) stating what the queries above return ----------

TREND_SCALE_SQL = """
SELECT h.profile, h.date, h.count, h.run_seq,
       CASE WHEN b.d1 = b.d0 THEN 0.0
            ELSE 38.0 * date_diff('day', b.d0, h.date) / date_diff('day', b.d0, b.d1) END AS x,
       CASE WHEN b.c1 = b.c0 THEN 6.0
            ELSE 6.0 - 6.0 * (h.count - b.c0) / (b.c1 - b.c0) END AS y
FROM count_history h
JOIN (SELECT profile, min(date) AS d0, max(date) AS d1, min(count) AS c0, max(count) AS c1
      FROM count_history GROUP BY profile) b ON b.profile = h.profile
"""

TREND_LATEST_SQL = """
SELECT profile, date, count, run_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY profile ORDER BY date DESC, run_seq DESC) AS rn
  FROM count_history
) WHERE rn = 1
"""

QUARTERLY_TRENDS_SQL = """
WITH points AS (
  SELECT profile, date, arg_max(count, run_seq) AS n FROM count_history GROUP BY profile, date
),
seen AS (
  SELECT profile, date_trunc('quarter', date)::DATE AS quarter, arg_max(n, date) AS count, min(n) AS low, max(n) AS high
  FROM points GROUP BY ALL
),
quarters AS (
  SELECT unnest(generate_series(date_trunc('quarter', min(date)), date_trunc('quarter', max(date)), INTERVAL 3 MONTH))::DATE AS quarter
  FROM count_history
),
grid AS (
  SELECT q.quarter, p.profile, s.count, s.low, s.high
  FROM quarters q CROSS JOIN (SELECT DISTINCT profile FROM count_history) p
  LEFT JOIN seen s ON s.quarter = q.quarter AND s.profile = p.profile
)
SELECT quarter, profile, count, low, high,
       coalesce(sum(count) OVER (PARTITION BY quarter ORDER BY profile ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT,
       coalesce(sum(count) OVER (PARTITION BY quarter ORDER BY profile), 0)::BIGINT
FROM grid
"""
