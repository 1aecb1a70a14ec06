"""Stage intermediate tables in the cluster's shared checkpoint directory, where they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wayline.session import is_local
from wayline.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Directories created by `stage` in this process, keyed by session. Nothing else is ever deleted.
_staged_paths: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_temporary_paths: ContextVar[dict[SparkSession, list[str]]] = ContextVar(
    "temporary stages"
)
_staged_path_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a new scratch directory."""
    return f"{_shared_folder(spark).rstrip('/')}/wayline-{purpose}-{uuid.uuid4().hex}"


def stage(frame: DataFrame, **options: str) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back.

    The result is valid until `release` is called, the enclosing `temporary_stages` exits, or the application ends.
    Besides truncating the lineage, this gives the planner the DataFrame's actual size, so Spark broadcasts it
    only if it is below the broadcast threshold and shuffles it otherwise.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "stage")
    frame.write.options(**options).parquet(path)
    fs, hadoop_path = files.resolve(spark, path)
    fs.deleteOnExit(hadoop_path)
    _temporary_paths.get(_staged_paths).setdefault(spark, []).append(path)
    staged_df = spark.read.schema(frame.schema).parquet(path)
    _staged_path_by_df[staged_df] = path
    return staged_df


def delete_staged(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `stage`. Call this once they are no longer needed."""
    for df in staged_dfs:
        _delete_paths(df.sparkSession, [_staged_path_by_df[df]])


def get_staged_bytes(staged_df: DataFrame) -> int:
    """Return the on-disk size in bytes of a DataFrame returned by `stage`."""
    directories = {file.rpartition("/")[0] for file in staged_df.inputFiles()}
    return sum(
        files.size(staged_df.sparkSession, unquote(directory))[1]
        for directory in directories
    )


def release(spark: SparkSession) -> None:
    """Delete this session's staged data. DataFrames that read it can no longer be used."""
    _delete_paths(spark, _staged_paths.pop(spark, []))


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete data staged in a block or decorated function on exit. Use only if all results are written out by then."""
    paths_by_session: dict[SparkSession, list[str]] = {}
    token = _temporary_paths.set(paths_by_session)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for spark, paths in paths_by_session.items():
            _delete_paths(spark, paths)


def stage_and_clean_up(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `build_df` and delete any intermediate data staged while building it."""
    outer_context = copy_context()
    with temporary_stages():
        return outer_context.run(stage, build_df())


def _delete_paths(spark: SparkSession, paths: list[str]) -> None:
    for path in paths:
        fs, hadoop_path = files.resolve(spark, path)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
