"""SparkSession helpers and recommended configuration. Job results do not depend on these options."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A backfill compiles more stages than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The streaming jobs accept arbitrarily late data, so their state outgrows the heap and must be stored on disk.
STREAMING_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Number of active ``default_options`` contexts that use each (session, option) pair.
_option_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_option_lock = threading.Lock()


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session configured by ``spark-submit``, adding the recommended options."""
    return (
        SparkSession.builder.appName("lendmill")
        .config(map={**RECOMMENDED_OPTIONS, **(options or {})})
        .getOrCreate()
    )


def local_session(cores: int, options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.ui.showConsoleProgress": "false",
            # Listing a few thousand partition directories on local disk is faster than launching a listing job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            # Parquet has its own page checksums, and ``.crc`` sidecar files double the cost of small local writes.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            **(options or {}),
        }
    )


@contextmanager
def default_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``options`` that are not already set on the session.

    Contexts may overlap across threads. Options are reference-counted and unset only when the last context exits, so
    they never change while a job is running.
    """
    with _option_lock:
        managed = [
            name
            for name in options
            if _option_ref_counts[spark, name] or spark.conf.get(name, None) is None
        ]
        for name in managed:
            spark.conf.set(name, options[name])
            _option_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        with _option_lock:
            for name in managed:
                _option_ref_counts[spark, name] -= 1
                if not _option_ref_counts[spark, name]:
                    del _option_ref_counts[spark, name]
                    spark.conf.unset(name)


def run_concurrently(
    spark: SparkSession, func: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Call ``func`` for each name in a thread pool, so the Spark jobs share the cluster, and wait for all to finish.

    The jobs inherit the caller's job group and can be cancelled with it.
    """
    with ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(func), name)
            for name in names
        }
