"""Storage for a job's output tables and reports."""

import json
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wayline.operators.frames import empty_frame
from wayline.session import get_parallelism
from wayline.sources import files, scratch
from wayline.sources.partitioned import PartitionedTable

log = logging.getLogger("wayline")

BUCKETS_CONF = "spark.wayline.buckets"

_RELEASE_PREFIX = "release-"
_PUBLISHED_MARKER = "_PUBLISHED"
_CLAIMS_DIR = "_results"
_BUCKETED_MARKER = "_BUCKETED"


class Store:
    """Named outputs under one folder. Tables use the input layout, so a store can also serve as a data folder.

    If no folder is given, a new one is allocated in the cluster's shared checkpoint folder. `options` are passed to the
    Parquet writer for full-table writes.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, **options: str):
        self.spark, self._options = spark, options
        self.folder = folder or scratch.new_scratch_path(spark, "output")
        if not folder:
            log.info("Writing to %s", self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table_path(self, name: str) -> str:
        return self.path(f"{name}.parquet")

    def claim(self, name: str) -> str:
        """Mark an output path as safe to overwrite on reruns and return it. Raise `FileExistsError` if the path exists
        without an ownership marker, to protect other data such as an input table of the same name.
        """
        marker = self.path(f"{_CLAIMS_DIR}/{name}")
        if not files.exists(self.spark, marker):
            if files.exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} is not an earlier result; choose another output folder"
                )
            files.write_text(self.spark, marker)
        return self.path(name)

    def read(self, name: str) -> DataFrame:
        """Read a stored table, exposing any bucketing to the planner even if another session wrote it."""
        path = files.qualify_path(self.spark, self.table_path(name))
        df = self.spark.read.parquet(path)
        if not (
            markers := files.glob_paths(self.spark, f"{path}/{_BUCKETED_MARKER}.*")
        ):
            return df
        _, bucket_key, n_buckets = markers[0].rsplit(".", 2)
        layout = f"USING parquet CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {n_buckets} BUCKETS"
        with self._catalog_entry() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({df.schema.toDDL()}) {layout} LOCATION {json.dumps(path)}"
            )
            return self.spark.table(table)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        df.write.options(**self._options).mode("overwrite").parquet(
            self.claim(f"{name}.parquet")
        )
        return self.spark.read.schema(df.schema).parquet(self.table_path(name))

    def write_bucketed(self, name: str, df: DataFrame, bucket_key: str) -> DataFrame:
        """Like `write`, with one sorted file per bucket, so joins and aggregations on the key avoid a shuffle and a key
        lookup reads one file. Uses one bucket per core unless `BUCKETS_CONF` sets the count.
        """
        n_buckets = int(
            self.spark.conf.get(BUCKETS_CONF, None) or get_parallelism(self.spark)
        )
        path = files.qualify_path(self.spark, self.claim(f"{name}.parquet"))
        writer = (
            df.repartition(n_buckets, bucket_key)
            .write.bucketBy(n_buckets, bucket_key)
            .sortBy(bucket_key)
        )
        with self._catalog_entry() as table:
            writer.saveAsTable(
                table, format="parquet", mode="overwrite", path=path, **self._options
            )
            stored_df = self.spark.table(table)
        if not stored_df.inputFiles():
            # Empty buckets have no files, which would leave readers without a schema.
            return self.write(name, empty_frame(self.spark, df.schema))
        files.write_text(
            self.spark, f"{path}/{_BUCKETED_MARKER}.{bucket_key}.{n_buckets}"
        )
        return stored_df

    def register(
        self, name: str, df: DataFrame, database: str | None = None
    ) -> DataFrame:
        """Like `write`, but also register the table in the catalog so it can be queried by name."""
        table = f"{database}.{name}" if database else name
        # The catalog would resolve a relative path against the warehouse directory.
        path = files.qualify_path(self.spark, self.claim(f"{name}.parquet"))
        df.write.saveAsTable(
            table, format="parquet", mode="overwrite", path=path, **self._options
        )
        return self.spark.table(table)

    def expose(self, name: str, database: str | None = None) -> DataFrame:
        """Create a view over an existing table's files so it can be queried by name."""
        view = f"{database}.{name}" if database else name
        path = files.qualify_path(self.spark, self.table_path(name)).replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`"
        )
        return self.spark.table(view)

    def partitioned(
        self, name: str, schema: StructType, column: str, clustered: bool = False
    ) -> PartitionedTable:
        """Return a partitioned table that is updated in place rather than overwritten."""
        return PartitionedTable(
            self.spark, self.table_path(name), schema, column, clustered
        )

    def resume(
        self, name: str, input_version: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Reuse the stored table if a previous run completed it for the same `input_version` (see
        `InputTables.version`); otherwise build and write it."""
        marker = f"{self.table_path(name)}/_FROM_{input_version}"
        if files.exists(self.spark, marker):
            log.info("%s is already complete", name)
            return self.read(name)
        stored_df = self.write(name, build())
        files.write_text(self.spark, marker)
        return stored_df

    def report(self, name: str, **metrics) -> None:
        """Log a run's metrics and write them to `<name>.json` alongside its tables."""
        text = json.dumps(metrics, ensure_ascii=False, default=str)
        log.info("%s: %s", name, text)
        files.write_text(self.spark, self.path(f"{name}.json"), text + "\n")

    @contextmanager
    def release(self) -> Iterator["Store"]:
        """Yield a store whose tables are published atomically. `current` returns it once the block succeeds."""
        version = max(self._releases(), default=0) + 1
        release_store = self._release(version)
        yield release_store
        files.write_text(self.spark, release_store.path(_PUBLISHED_MARKER))

    def current(self) -> "Store":
        """Return the latest published release."""
        for version in sorted(self._releases(), reverse=True):
            if files.exists(self.spark, self._release(version).path(_PUBLISHED_MARKER)):
                return self._release(version)
        raise FileNotFoundError(f"No release has been published in {self.folder}")

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary external table name and drop the table on exit. Bucketing can only be declared in the
        catalog, and a DataFrame remains usable after its catalog entry is dropped."""
        table = f"wayline_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _release(self, version: int) -> "Store":
        return Store(
            self.spark, self.path(f"{_RELEASE_PREFIX}{version:06d}"), **self._options
        )

    def _releases(self) -> list[int]:
        entries = files.names(self.spark, self.folder)
        return [
            int(name.removeprefix(_RELEASE_PREFIX))
            for name in entries
            if name.startswith(_RELEASE_PREFIX)
        ]
