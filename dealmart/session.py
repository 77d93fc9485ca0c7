"""Spark session setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These affect only performance and how ad hoc SQL displays timestamps, not results.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow a shuffled hash join on the changed keys to avoid sorting the stored payloads.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM does not JIT-compile larger methods, and the full deals view would generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let a task write all module partitions concurrently instead of sorting by module first.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One merge overflows the default 100-class codegen cache, forcing recompilation every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let restarted streams reuse the cached classes. No job adds session-scoped artifacts.
    "spark.sql.artifact.isolation.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. `settings` and the cluster config override `SQL_DEFAULTS`."""
    builder = SparkSession.builder.appName("dealmart")
    spark = builder.config(map=_STARTUP_SETTINGS | (settings or {})).getOrCreate()
    for key in SQL_DEFAULTS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, SQL_DEFAULTS[key])
    return spark


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in order.

    This lets small jobs use the cores that a large job leaves idle. All actions finish before the
    first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
