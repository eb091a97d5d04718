"""Leave out rows that cannot match before they are shuffled.

The keys that are looked for are hashed to SLOTS numbers. That table is small
enough to broadcast whatever the size of the corpus. A row whose slot is empty
has no match; the others may have one, and an exact step has to follow. With
far more keys than slots nothing is left out, and results stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catqueue.workspace import stored

SLOTS = 1 << 20


def _slot(*key: Column | str) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(SLOTS))


def possible_matches(rows: DataFrame, key: list[Column], wanted: DataFrame) -> DataFrame:
    """``rows`` less those whose ``key`` differs from every row of ``wanted``,
    a table of key columns in the same order and of the same types."""
    slots = stored(wanted.select(_slot(*wanted.columns).alias("_slot")).distinct(), "slots")
    return rows.join(F.broadcast(slots), _slot(*key) == F.col("_slot"), "left_semi")
