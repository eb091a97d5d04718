"""Build a fixed column expression once per Spark application.

Expressions such as the MARC record facts are large trees of built-in
functions; building one from Python costs a JVM round trip per node. They
refer to columns by name only, so the same unresolved expression can serve
every DataFrame of the application and is built on first use.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark import SparkContext

T = TypeVar("T")
_BUILT: dict[tuple[str, str], object] = {}


def once(name: str, build: Callable[[], T]) -> T:
    sc = SparkContext._active_spark_context
    key = (sc.applicationId if sc is not None else "", name)
    if key not in _BUILT:
        _BUILT[key] = build()
    return _BUILT[key]
