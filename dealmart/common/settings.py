"""Temporary overrides of Spark session configuration."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_lock = threading.Lock()
_previous_values: dict[tuple[SparkSession, str], list[str]] = {}


@contextmanager
def temporarily(spark: SparkSession, key: str, value: str | bool) -> Iterator[None]:
    """Override a setting and restore it on exit. Concurrent threads must use the same value."""
    with _lock:
        _previous_values.setdefault((spark, key), []).append(spark.conf.get(key))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(key, _previous_values[spark, key].pop())
            if not _previous_values[spark, key]:
                del _previous_values[spark, key]
