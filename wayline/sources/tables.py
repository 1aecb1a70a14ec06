"""Input tables, each stored as a Parquet file or folder `<name>.parquet` and read with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wayline.operators.frames import empty_frame
from wayline.session import (
    limit_arrow_batch_size,
    get_parallelism,
    create_isolated_session,
    compute_task_count,
)
from wayline.sources import files

_SMALL_BYTES_PER_TASK = 16 * 2**20
_BATCH_BYTES_PER_TASK = 128 * 2**20
_SORTS_PER_SCAN = 2

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

SCHEMAS = {
    "routes": "route_id string, route_short_name string, route_long_name string, route_desc string, route_type string",
    "trips": """trip_id string, route_id string, service_id string, shape_id string, direction_id int,
        trip_headsign string""",
    "stop_times": """trip_id string, stop_sequence int, stop_id string, arrival_time string, departure_time string,
        pickup_type int""",
    "shapes": "shape_id string, shape_pt_sequence int, shape_pt_lat double, shape_pt_lon double",
    "stops": "stop_id string, stop_name string, stop_lat double, stop_lon double, zone_id string",
    "service_calendar": f"""service_id string, {", ".join(f"{day} int" for day in WEEKDAYS)},
        start_date string, end_date string,
        calendar_dates array<struct<exception_date: string, exception_type: int>>""",
    "map_layers": "feature_id bigint, layer string, feature_name string, oneway boolean, geom string",
    "population_tiles": """tile_id bigint, upper_left_lon double, upper_left_lat double, scale_lon double,
        scale_lat double, width int, height int, nodata double, band array<double>""",
    "vehicle_positions": """vehicle_id string, trip_id string, route_id string, fetch_time timestamp,
        longitude double, latitude double""",
    "position_polls": "poll_id bigint, capture_id bigint, fetch_time timestamp, status_code int, payload string",
    "feed_entities": """entity_id string, fetch_time timestamp, is_deleted boolean, vehicle struct<
        trip: struct<
            trip_id: string, route_id: string, start_date: string, start_time: string, schedule_relationship: string>,
        vehicle: struct<id: string, label: string>,
        position: struct<latitude: double, longitude: double, bearing: double, speed: double>,
        current_stop_sequence: int,
        timestamp: string>""",
    "matcher_replies": """request_id bigint, vehicle_id string, trip_id string, route_id string,
        points array<struct<lon: double, lat: double, fetch_time: timestamp>>, status_code int, reply string""",
}


@dataclass(frozen=True)
class InputTables:
    """A folder of input tables, accessed by name: `tables["trips"]`."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        limit_arrow_batch_size(self.spark)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def read(self, name: str, path: str | None = None) -> DataFrame:
        """Read the named table, or Parquet files with the same schema at `path`."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(path or self._path(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning it if it is too small to give each core a split."""
        parallelism = get_parallelism(self.spark)
        n_files, n_bytes = files.size(self.spark, self._path(name))
        is_small = (
            2 * n_files <= parallelism
            and n_bytes <= parallelism * _SMALL_BYTES_PER_TASK
        )
        return self[name].repartition(parallelism) if is_small else self[name]

    def by_rows(self, name: str) -> DataFrame:
        """Read a table for a full shuffle, in splits of about twice the target rows per task, if row groups allow.

        Spark sizes splits by bytes on disk, only a few per position, but a wide shuffle holds the rows uncompressed.
        """
        df = self[name]
        n_splits = compute_task_count(self.spark, df.count() // _SORTS_PER_SCAN)
        if n_splits <= self.spark.sparkContext.defaultParallelism:
            return df
        # A scan uses the split settings of the session that created it. The union keeps later steps in this session.
        scan_session = create_isolated_session(self.spark)
        scan_session.conf.set("spark.sql.files.minPartitionNum", n_splits)
        return empty_frame(self.spark, df.schema).unionByName(
            InputTables(scan_session, self.folder)[name]
        )

    def version(self, *names: str) -> str:
        """Return a hash of the tables' file paths, sizes and modification times, for change detection."""
        files_df = self.spark.read.load(
            [self._path(name) for name in names], "binaryFile", recursiveFileLookup=True
        )
        return files_df.selectExpr(
            "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
        ).first()[0]

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream; see `stream_files`."""
        return stream_files(self.spark, self._path(name), SCHEMAS[name])

    def batch_rows(self, name: str) -> int:
        """Estimate the row count of the largest micro-batch of `stream` from the existing files."""
        if not files.exists(self.spark, self._path(name)):
            return 0
        max_bytes = get_parallelism(self.spark) * _BATCH_BYTES_PER_TASK
        return (
            self[name].count()
            * max_bytes
            // max(files.size(self.spark, self._path(name))[1], max_bytes)
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def stream_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream existing and newly arriving Parquet files at a path.
    Micro-batch size is capped so that progress is checkpointed while processing a backlog.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", get_parallelism(spark) * _BATCH_BYTES_PER_TASK
    )
    # A file source requires a folder or a glob pattern; the glob also matches a single-file table.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")
