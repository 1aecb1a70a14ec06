"""SparkSession setup for the CLI, and helpers that work with any session."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_TASK_CONF = "spark.wayline.taskRows"
DEFAULT_ROWS_PER_TASK = 500_000

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_ARROW_BATCH_BYTES = 2**21
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FILE_OPEN_COST_BYTES = 2**17
_MAX_OPEN_FILES = 16

# Maps each session to its original shuffle partition setting and its number of active `wide_shuffles` contexts.
_shuffle_overrides: dict[SparkSession, tuple[str | None, int]] = {}
_shuffle_overrides_lock = Lock()


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Jobs produce the same results on any session, regardless of its time zone."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Rows hold entire trips and lines, so even a small partition can be expensive to process.
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Jobs share most of their plans, and a single job generates more classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Adaptive execution renders the whole plan as text after every stage.
        "spark.sql.ui.explainMode": "simple",
        # Let streaming queries reuse the session's Python workers and generated classes.
        "spark.sql.artifact.isolation.enabled": "false",
        # Capturing call sites costs several JVM round trips per expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName("wayline").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size for Python UDFs, unless it is already configured.

    Spark's default suits flat rows. Here a row holds an entire line, and processing it takes many times its size
    in memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(_DEFAULT_ARROW_BATCH_BYTES))


@contextmanager
def temporary_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, unless it is already configured.

    Shuffle files otherwise remain until the driver runs garbage collection, so they accumulate across a chain of
    materialized steps.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def small_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily pack many small files into each listing and read task. Explicit session settings take precedence.

    By default, Spark launches one task per directory listed and assumes an open cost of 4 MB per file. For small
    files, the task overhead exceeds the cost of reading them.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_parallelism(
            spark
        ),
        "spark.sql.files.openCostInBytes": _FILE_OPEN_COST_BYTES,
    }
    return _temporary_conf_defaults(spark, settings)


def concurrent_partition_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task keep one file open per output partition. Explicit session settings take precedence.

    By default, Spark first sorts all of a task's rows by partition, uncompressed. It still falls back to sorting
    the remaining rows once a task has opened `_MAX_OPEN_FILES` files.
    """
    return _temporary_conf_defaults(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES}
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, int]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration but isolated temporary views and functions."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key) or key.startswith("spark.wayline."):
            session.conf.set(key, value)
    return session


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores.

    A cluster may still be scaling up, so outside local mode the result is at least the shuffle partition count.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, get_shuffle_partitions(spark))


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed to process `n_rows` within the limit set by `ROWS_PER_TASK_CONF`.

    The result is either 1 or a multiple of `get_parallelism`.
    """
    n_tasks = n_rows / int(
        spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK))
    )
    return (
        1
        if n_tasks <= 1
        else math.ceil(n_tasks / get_parallelism(spark)) * get_parallelism(spark)
    )


@contextmanager
def wide_shuffles(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily raise the shuffle partition count to at least `compute_task_count(spark, n_rows)`.

    Use this for aggregations that rely on map-side partial aggregation of a skewed key, which repartitioning by that
    key would prevent. Contexts may overlap under `run_concurrently`; the last to exit restores the original setting.
    """
    with _shuffle_overrides_lock:
        original_value, ref_count = _shuffle_overrides.get(
            spark, (spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None), 0)
        )
        spark.conf.set(
            _SHUFFLE_PARTITIONS_CONF,
            max(compute_task_count(spark, n_rows), get_shuffle_partitions(spark)),
        )
        _shuffle_overrides[spark] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _shuffle_overrides_lock:
            original_value, ref_count = _shuffle_overrides.pop(spark)
            if ref_count > 1:
                _shuffle_overrides[spark] = original_value, ref_count - 1
            elif original_value is None:
                spark.conf.unset(_SHUFFLE_PARTITIONS_CONF)
            else:
                spark.conf.set(_SHUFFLE_PARTITIONS_CONF, original_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that Spark broadcasts automatically."""
    return spark._jconf.autoBroadcastJoinThreshold()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
