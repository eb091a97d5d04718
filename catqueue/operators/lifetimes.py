"""How long to trust a cached verdict: earlier lookups replayed under several lifetimes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LIFETIMES = (7, 30, 90, 180, 365)
_COUNTS = ("lookups", "answered", "outdated", "missed_members")
_KEY = ["id_type", "id", "rule"]


def _days(log: DataFrame) -> DataFrame:
    """The log by key and day: requests by guess, the day's first known guess,
    and how many unknown ones came before it. A day is all that a replay needs
    to see at once, so a key with very many requests is no longer than the log."""
    known = F.col("guess") != ""
    first = F.min(F.when(known, F.col("log_id"))).over(Window.partitionBy(*_KEY, "verdict_date"))
    early = F.coalesce(F.col("log_id") < F.col("first"), F.lit(True))
    by_guess = log.withColumn("first", first).groupBy(*_KEY, "verdict_date", "guess").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(early).alias("early"), F.max(F.col("log_id") == F.col("first")).alias("leads"))
    return by_guess.groupBy(*_KEY, "verdict_date").agg(
        F.sum("n").alias("n"), F.sum("early").alias("early"), F.max(F.when(F.col("leads"), F.col("guess"))).alias("guess"),
        F.collect_list(F.when(known, F.struct("guess", "n"))).alias("known"))


def _step(state: Column, day: Column, lifetime: Column) -> Column:
    """One day of requests for one key."""
    fresh = F.coalesce(F.datediff(day["verdict_date"], state["since"]) < lifetime, F.lit(False))
    renewed = ~fresh & day["guess"].isNotNull()
    asked = F.when(lifetime <= 0, day["n"]).when(fresh, 0).otherwise(day["early"] + renewed.cast("long"))
    answer = F.when(lifetime > 0, F.when(fresh, state["cached"]).otherwise(day["guess"]))
    others = F.filter(day["known"], lambda k: k["guess"] != answer)
    total = lambda rows: F.aggregate(rows, F.lit(0).cast("long"), lambda n, k: n + k["n"])
    counts = asked, day["n"] - asked, total(others), total(F.filter(others, lambda k: k["guess"] == "member"))
    return F.struct(
        F.when(renewed, day["guess"]).otherwise(state["cached"]).alias("cached"), F.when(renewed, day["verdict_date"]).otherwise(state["since"]).alias("since"),
        *((state[name] + n).alias(name) for name, n in zip(_COUNTS, counts, strict=True)))


def replay_lifetimes(log: DataFrame, lifetimes: Iterable[int] = LIFETIMES) -> DataFrame:
    """Lookups that a cache would have spared, and what it would have hidden.

    Every row of the verdict log is a request, answered by the cache while the
    key's verdict is younger than ``lifetime`` days, else looked up; an unknown
    verdict is not cached. One row per lifetime: ``requests``, ``lookups``,
    ``answered``, ``outdated`` (answered with another verdict than a lookup
    would have found) and ``missed_members`` (those where it was member copy).
    """
    keys = _days(log).groupBy(*_KEY).agg(F.array_sort(F.collect_list(F.struct("verdict_date", "n", "early", "guess", "known"))).alias("days"))
    start = F.struct(F.lit(None).cast("string").alias("cached"), F.lit(None).cast("date").alias("since"), *(F.lit(0).cast("long").alias(c) for c in _COUNTS))
    each = keys.select("days", F.explode(F.array(*(F.lit(int(n)) for n in lifetimes))).alias("lifetime"))
    replayed = each.select("lifetime", F.aggregate("days", start, lambda state, day: _step(state, day, F.col("lifetime"))).alias("r"))
    sums = replayed.groupBy("lifetime").agg(*(F.sum(f"r.{c}").alias(c) for c in _COUNTS))
    rows = log.sparkSession.createDataFrame([(int(n),) for n in lifetimes], "lifetime int").join(sums, "lifetime", "left").fillna(0)
    return rows.select("lifetime", (F.col("lookups") + F.col("answered")).alias("requests"), *_COUNTS)
