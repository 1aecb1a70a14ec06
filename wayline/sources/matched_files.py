"""Read and write map matching output files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayline.functions import wkt
from wayline.functions.projection import WGS84_SRID
from wayline.operators.frames import empty_frame
from wayline.sources import files, geojson
from wayline.sources.delimited import read_csv, write_csv
from wayline.sources.store import Store

POSITIONS_FILE = "matched_positions.csv"
SHAPES_FILE = "matched_shapes.csv"
TRIP_FEATURES_FILE = "matched_trips.geojsonl"
SHAPE_FEATURES_FILE = "matched_shapes.geojsonl"
ERRORS_FILE = "matching_errors.geojsonl"

_TRACK_KEY_SCHEMA = "vehicle_id string, trip_id string, route_id string"
_POSITION_SCHEMA = f"""request_id bigint, point_no int, {_TRACK_KEY_SCHEMA}, longitude double, latitude double,
    fetch_time timestamp, startdate date"""
_SHAPE_SCHEMA = f"request_id bigint, {_TRACK_KEY_SCHEMA}, geometry string"
_ERROR_PROPERTIES = f"request_id bigint, point_no int, {_TRACK_KEY_SCHEMA}, error_code string, error_msg string"


@dataclass(frozen=True)
class MatchedFiles:
    """Map matching output in one store: positions and shapes as CSV, and tracks, shapes and failed points as GeoJSON.

    The CSV files and failed points are partitioned into `<column>=<value>` directories by the `apart_by` columns.
    `n_positions` is the approximate number of source positions, passed to `files.get_text_write_options`.
    """

    store: Store
    apart_by: Sequence[str] = ()
    n_positions: int = 0

    def write_positions(self, points: DataFrame) -> None:
        write_csv(
            self._by_folder(points),
            self.store.claim(POSITIONS_FILE),
            self.apart_by,
            **self._options,
        )

    def read_positions(self, capture: int | None = None) -> DataFrame:
        """Read all positions, or those of one capture. Files from other tools may name the time column `timestamp`."""
        df = self._read_csv(
            POSITIONS_FILE, f"{_POSITION_SCHEMA}, timestamp timestamp", capture
        )
        return df.withColumn("fetch_time", F.coalesce("fetch_time", "timestamp")).drop(
            "timestamp"
        )

    def write_shapes(self, lines_df: DataFrame) -> None:
        """Write all columns, replacing `line` with a trailing WKT `geometry` column."""
        wkt_df = (
            self._by_folder(lines_df)
            .withColumn("geometry", wkt.linestring("line", WGS84_SRID))
            .drop("line")
        )
        write_csv(wkt_df, self.store.claim(SHAPES_FILE), self.apart_by, **self._options)

    def read_shapes(self, capture: int | None = None) -> DataFrame:
        parsed_df = self._read_csv(SHAPES_FILE, _SHAPE_SCHEMA, capture).withColumn(
            "geometry", wkt.parse("geometry")
        )
        line = F.expr(
            "transform(geometry.parts[0][0], v -> struct(v.x AS lon, v.y AS lat))"
        )
        return parsed_df.withColumn("line", line).drop("geometry")

    def write_line_features(self, name: str, lines_df: DataFrame) -> None:
        """Write each row's `line` as a GeoJSON feature, with the other columns as properties."""
        geojson.write_lines(
            lines_df,
            "line",
            lines_df.drop("line").columns,
            self.store.claim(name),
            **self._options,
        )

    def read_line_features(self, name: str) -> DataFrame:
        return geojson.read_features(
            self.store.spark, self.store.path(name), geojson.LINE, _TRACK_KEY_SCHEMA
        )

    def write_errors(self, points: DataFrame) -> None:
        """Write the failed points. If there are none, clear any previous output but do not create a new file."""
        if (
            files.exists(self.store.spark, self.store.path(ERRORS_FILE))
            or not points.isEmpty()
        ):
            write_error_file(
                self._by_folder(points),
                self.store.claim(ERRORS_FILE),
                self.apart_by,
                **self._options,
            )

    @property
    def _options(self) -> dict[str, str]:
        return files.get_text_write_options(self.store.spark, self.n_positions)

    def _by_folder(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid a file per task in each partition. Large ones are still split."""
        return df.hint("rebalance", *map(F.col, self.apart_by)) if self.apart_by else df

    def _read_csv(self, name: str, schema: str, capture: int | None) -> DataFrame:
        """Read a CSV output, deriving missing request IDs from the vehicle, trip and route."""
        request_id_sql = "coalesce(request_id, xxhash64(to_json(struct(vehicle_id, trip_id, route_id))))"
        spark = self.store.spark
        path = self.store.path(name)
        if capture is not None and files.exists(spark, path):
            path = f"{path}/capture_id={capture}"
            if not files.exists(spark, path):
                return empty_frame(spark, StructType.fromDDL(schema))
        return read_csv(spark, path, schema).withColumn(
            "request_id", F.expr(request_id_sql)
        )


def write_error_file(
    points: DataFrame, path: str, apart_by: Sequence[str] = (), **options: str
) -> None:
    """Write failed points as GeoJSON, with their IDs and errors as properties."""
    geojson.write_points(
        points, points.drop("longitude", "latitude").columns, path, apart_by, **options
    )


def read_error_file(
    spark: SparkSession, path: str, collection: bool = False
) -> DataFrame:
    """Read the failed points from an error file."""
    features_df = geojson.read_features(
        spark, path, geojson.POINT, _ERROR_PROPERTIES, collection
    )
    return features_df.selectExpr(
        "* EXCEPT (coordinates, feature, error_code, error_msg)",
        "get(coordinates, 0) AS longitude",
        "get(coordinates, 1) AS latitude",
        "error_code",
        "error_msg",
    )
