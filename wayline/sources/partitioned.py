"""A Parquet table with partition-level overwrites and upserts."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayline.operators.frames import empty_frame
from wayline.session import get_shuffle_partitions
from wayline.sources import files
from wayline.sources.scratch import stage


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table partitioned by a date or numeric `column` and updated by dynamic partition overwrite.
    Partitions are identified by their value as a string.

    Overwrites are not atomic: a partition is deleted just before its replacement is moved into place. To avoid data
    loss on a crash in between, updates to existing partitions go to a write-ahead journal first, and any pending
    journal is replayed on the next access. Concurrent writers are not supported.

    Set `clustered` for writes that span many partitions. It range-partitions the rows first, which produces few
    files per partition while still spreading large partitions across tasks.
    """

    spark: SparkSession
    path: str
    schema: StructType
    column: str
    clustered: bool = False

    def partitions(self, since: str = "") -> set[str]:
        """Return the existing partition values, optionally only those on or after the date `since`."""
        if (
            files.exists(self.spark, self._pending)
            and files.size(self.spark, self._pending)[1]
        ):
            self._apply_journal()
        return {value for value in self._partitions_in(self.path) if value >= since}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        existing_partitions = (
            self.partitions()
            if partitions is None
            else self.partitions().intersection(partitions)
        )
        if not existing_partitions:
            return empty_frame(self.spark, self.schema)
        paths = (
            [self.path]
            if partitions is None
            else map(self._folder, existing_partitions)
        )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)

    def overwrite(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite the given partitions with `df`, which may be read from this table."""
        existing_partitions = self.partitions().intersection(partitions)
        if not existing_partitions:
            self._write(self._arranged(df))
            return
        writer = self._arranged(df).write.option("partitionOverwriteMode", "static")
        writer.parquet(self._journal, "overwrite", self.column)
        files.write_text(
            self.spark, self._pending, "The journal is complete but not yet applied.\n"
        )
        self._apply_journal()
        for stale in existing_partitions - self._partitions_in(self._journal):
            empty_frame(self.spark, self.schema).drop(self.column).write.mode(
                "overwrite"
            ).parquet(self._folder(stale))

    def merge(
        self, updates_df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert `updates_df`, which has one row per key. `deduplicate` picks each key's row from the old and new rows.

        The merge is idempotent as long as repeated input rows do not change the result of `deduplicate`.
        """
        if not self.partitions():
            self._write(self._arranged(updates_df))
            return
        updates_df = stage(updates_df)
        affected_partitions = {
            str(row[0]) for row in updates_df.select(self.column).distinct().collect()
        }
        self.overwrite(
            deduplicate(self.read(affected_partitions).unionByName(updates_df)),
            affected_partitions,
        )

    @property
    def _journal(self) -> str:
        return f"{self.path}.journal"

    @property
    def _pending(self) -> str:
        """Path of a marker file that is non-empty only while the journal is complete but not yet fully applied."""
        return f"{self.path}.pending"

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.column}={partition}"

    def _partitions_in(self, path: str) -> set[str]:
        partition_specs = (
            name.partition("=") for name in files.names(self.spark, path)
        )
        return {value for column, _, value in partition_specs if column == self.column}

    def _apply_journal(self) -> None:
        self._write(self.spark.read.schema(self.schema).parquet(self._journal))
        files.write_text(self.spark, self._pending)

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = df.select(self.schema.names)
        if not self.clustered:
            return df
        return df.repartitionByRange(
            get_shuffle_partitions(self.spark), self.column, F.xxhash64(*df.columns)
        )

    def _write(self, df: DataFrame) -> None:
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", self.column
        )
