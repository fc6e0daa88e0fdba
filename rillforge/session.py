"""Spark session configuration and helpers for caching data and running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Running aggregates keep one state entry per key indefinitely, so store the state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative fits and micro-batches repeat the same plans. These two settings let them reuse
    # generated code, which is otherwise evicted early and isolated per streaming query.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site per column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maximum output partitions per input partition, to avoid many tiny tasks on small inputs.
_MAX_PARALLELISM = 8


def build_session(
    app_name: str = "rillforge",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``settings``.

    If ``master`` is omitted, it is taken from ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` in memory or on disk for the duration of a ``with`` block.

    Lineage is preserved, so lost partitions can be recomputed.
    """
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with very few partitions to parallelize expensive per-row work.

    A scan that already uses at least a quarter of the cores is returned unchanged, to avoid
    shuffling large inputs.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores if df.isStreaming else df.rdd.getNumPartitions()
    if not 0 < num_partitions < num_cores / 4:
        return df
    return df.repartition(min(num_cores, num_partitions * _MAX_PARALLELISM))


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 5,
) -> list[Result]:
    """Run one Spark action per item, ``at_once`` at a time, and return the results in order.

    Iterative fits leave most executors idle between iterations, so running independent fits
    concurrently improves utilization.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
