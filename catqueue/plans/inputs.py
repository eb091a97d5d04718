"""Loading a folder of extracts, and the run conventions of the named queries.

``base`` is a folder holding one Parquet table per name (``bib_text.parquet``
and so on). The named queries run as of ``AS_OF`` with the standard cache
lifetime; the underlying library functions take both as arguments.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from catqueue.sources import catalog as catalog_src
from catqueue.sources import responses as responses_src

AS_OF = dt.date(2024, 2, 1)
MAX_AGE = 30


@dataclass
class Inputs:
    spark: SparkSession
    base: str

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}.parquet"

    @cached_property
    def cat(self) -> catalog_src.Catalog:
        return catalog_src.read_catalog(self.spark, self.base)

    @cached_property
    def profiles(self) -> DataFrame:
        return catalog_src.read_profiles(self.spark, self.base)

    @cached_property
    def responses(self) -> DataFrame:
        return responses_src.read_responses(self.spark, self.path("lookup_response"))

    @cached_property
    def cache(self) -> DataFrame:
        return catalog_src.read_cache(self.spark, self.path("verdict_cache"))

    @cached_property
    def verdict_log(self) -> DataFrame:
        return catalog_src.read_table(self.spark, self.base, "verdict_log")

    @cached_property
    def history(self) -> DataFrame:
        return catalog_src.read_history(self.spark, self.base)
