"""Helpers for running streaming queries and maintaining their output tables."""

import threading
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wayline.operators.frames import min_row_per_key
from wayline.sources import files, scratch
from wayline.sources.partitioned import PartitionedTable
from wayline.sources.store import Store

# Changes are compacted into the base table after this many batches: half an hour of 20-second polls.
FOLD_BATCHES = 90

# Keep state on disk rather than on the heap, and checkpoint only what each batch changed.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# No-data batches would keep an `availableNow` run from terminating. State expires on the next non-empty batch instead.
_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"

_FOLDED = "_FOLDED"


def run(
    writer: DataStreamWriter,
    store: Store,
    name: str,
    every_s: int | None,
    duration_s: int | None,
) -> None:
    """Process all available data and return or, if `every_s` is set, trigger at that interval until interrupted.
    In either mode, stop after `duration_s`.

    The checkpoint is kept in the store, so a run on the same folder resumes from it. Defaults for state store settings
    that are unset in the session apply to this query only.
    """
    trigger = (
        {"processingTime": f"{every_s} seconds"} if every_s else {"availableNow": True}
    )
    writer = writer.option(
        "checkpointLocation", store.path(f"{name}.checkpoint")
    ).trigger(**trigger)
    conf = store.spark.conf
    original_conf = {
        key: conf.get(key, None) for key in (*_STATE_SETTINGS, _NO_DATA_BATCHES_CONF)
    }
    try:
        for key, value in _STATE_SETTINGS.items():
            conf.set(key, original_conf[key] or value)
        conf.set(_NO_DATA_BATCHES_CONF, "false")
        query = writer.start()
    finally:
        for key, value in original_conf.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)
    try:
        query.awaitTermination(duration_s)
    except KeyboardInterrupt:
        if not every_s:
            raise
    finally:
        query.stop()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and the output store bound to its Spark session."""

    rows: DataFrame
    number: int
    store: Store

    def rows_and_tallies(self) -> tuple[DataFrame, DataFrame]:
        """Split a batch from `with_running_aggregates` into its input rows and aggregates."""
        staged_df = scratch.stage(self.rows)
        return staged_df.filter("row IS NOT NULL").select("row.*"), staged_df.filter(
            "tally IS NOT NULL"
        ).select("tally.*")

    def log(self, name: str, df: DataFrame) -> None:
        """Write rows to an append-only table. A replayed batch overwrites its own partition."""
        df.write.parquet(
            f"{self.store.table_path(name)}/batch={self.number}", "overwrite"
        )


def with_running_aggregates(
    stream_df: DataFrame, aggregates_df: DataFrame
) -> DataFrame:
    """Union a stream with its running aggregates, so each batch includes the accumulated state for its keys."""
    rows_df = stream_df.selectExpr("struct(*) AS row")
    return rows_df.unionByName(
        aggregates_df.selectExpr("struct(*) AS tally"), allowMissingColumns=True
    )


def run_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    store: Store,
    name: str,
    every_s: int | None,
    duration_s: int | None = None,
    tables: Sequence["LiveTable"] = (),
) -> None:
    """`run` the stream with a `foreachBatch` sink. An interrupted batch is replayed with the same ID, so
    `process_batch` must be idempotent. `tables` are compacted when the run ends, even on failure.
    """
    # Stopping a query does not wait for its Python callback, which may still be writing.
    write_lock = threading.Lock()

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with write_lock, scratch.temporary_stages():
            process_batch(
                MicroBatch(
                    batch_df, batch_id, Store(batch_df.sparkSession, store.folder)
                )
            )

    try:
        run(
            stream_df.writeStream.outputMode("update").foreachBatch(on_batch),
            store,
            name,
            every_s,
            duration_s,
        )
    finally:
        with write_lock:
            for table in tables:
                table.fold(store)


@dataclass(frozen=True)
class LiveTable:
    """A keyed merge-on-read table maintained by a stream; see `PartitionedTable` for `column` and `clustered`.

    The first batch writes the base table. Later batches write only change files, so their cost scales with batch size.
    Changes are compacted every `FOLD_BATCHES` batches and whenever a run ends, after which the base table's Parquet
    files contain all the data. `resolve` reduces the versions of each key to one row. Duplicate versions must not
    affect its result, which makes batch replays and compactions idempotent.

    Streams with expiring state provide `settle`, which reconciles changes with the stored rows before they are used.
    """

    name: str
    schema: str
    column: str
    resolve: Callable[[DataFrame], DataFrame]
    clustered: bool = False
    settle: Callable[[DataFrame, DataFrame], DataFrame] | None = None

    def follow(
        self,
        stream_df: DataFrame,
        store: Store,
        every_s: int | None,
        changes: Callable[[MicroBatch], DataFrame] = lambda batch: batch.rows,
        side_tables: Sequence["LiveTable"] = (),
    ) -> DataFrame:
        """Append each batch's changes using `run_foreach_batch`, and return the resulting table. `changes` may also
        write to `side_tables`, which are compacted with this table when the run ends.
        """
        tables = [self, *side_tables]
        run_foreach_batch(
            stream_df,
            lambda batch: self.append(batch, changes(batch)),
            store,
            self.name,
            every_s,
            tables=tables,
        )
        return self.read(store)

    def append(self, batch: MicroBatch, changes: DataFrame) -> None:
        """Write a batch's changes, which must contain one row per key."""
        base_table = self._folded(batch.store)
        batch_id = batch.number
        df = changes.withColumn("batch", F.lit(batch_id).cast("long")).select(
            base_table.schema.names
        )
        if not batch_id:
            base_table.merge(
                (
                    self.settle(scratch.stage(df), base_table.read())
                    if self.settle
                    else df
                ),
                self.resolve,
            )
            return
        if (batch_id - 1) % FOLD_BATCHES == 0:
            self.fold(batch.store)
        options = {
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        df.write.options(**options).parquet(
            self._slot(batch.store, batch_id), "overwrite", self.column
        )

    @scratch.temporary_stages()
    def fold(self, store: Store) -> None:
        """Compact all pending changes into the base table."""
        if pending_slots := self._waiting(store):
            self._folded(store).merge(
                self.resolve(self._changes(store, pending_slots)), self.resolve
            )
            for slot in pending_slots:
                files.write_text(store.spark, f"{slot}/{_FOLDED}")

    def read(
        self, store: Store, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or the given partitions, with pending changes applied."""
        df = self._folded(store).read(partitions)
        if pending_slots := self._waiting(store):
            df = self.resolve(
                df.unionByName(self._changes(store, pending_slots))
            ).select(df.columns)
        return (
            df
            if partitions is None
            else df.filter(F.col(self.column).isin(*partitions))
        )

    def _folded(self, store: Store) -> PartitionedTable:
        return store.partitioned(
            self.name, StructType.fromDDL(self.schema), self.column, self.clustered
        )

    def _slots(self, store: Store) -> str:
        return store.path(f"{self.name}.changes")

    def _slot(self, store: Store, batch_id: int) -> str:
        """Return a batch's ring buffer folder. Slots are reused only long after compaction, bounding their count."""
        return f"{self._slots(store)}/ring_slot={batch_id % (2 * FOLD_BATCHES)}"

    def _waiting(self, store: Store) -> list[str]:
        """Return the folders of batches that are committed but not yet compacted."""
        committed, compacted = (
            {
                marker.rpartition("/")[0]
                for marker in files.glob_paths(
                    store.spark, f"{self._slots(store)}/*/{name}"
                )
            }
            for name in ("_SUCCESS", _FOLDED)
        )
        return sorted(committed - compacted)

    def _changes(self, store: Store, slots: list[str]) -> DataFrame:
        reader = store.spark.read.schema(self.schema).option(
            "basePath", self._slots(store)
        )
        changes = reader.parquet(*slots).select(StructType.fromDDL(self.schema).names)
        return (
            self.settle(changes, self._folded(store).read()) if self.settle else changes
        )


def make_latest_resolver(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a resolver that keeps the row from the latest `batch` for each key."""
    return lambda df: min_row_per_key(df, keys, ["-batch"])


def make_aggregate_resolver(**aggregates: str) -> Callable[[DataFrame], DataFrame]:
    """Return a resolver that takes the 'min' or 'max' of the named columns, grouping by all other columns."""

    def resolve(df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in aggregates.items()
        )
        return df.groupBy(*df.drop(*aggregates).columns).agg(*agg_exprs)

    return resolve
