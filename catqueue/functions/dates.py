"""Date arithmetic used by the age reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_until(day: Column, as_of: dt.date) -> Column:
    """Whole days from ``day`` (a date or timestamp) to the run date."""
    return F.datediff(F.lit(as_of), F.to_date(day)).cast("int")


def whole_years(days: Column) -> Column:
    """Whole 365-day years, rounding down (364 days give 0, 365 give 1)."""
    return F.floor(days / F.lit(365)).cast("int")
