"""Deduplicate, aggregate and format individual vehicle position records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.clock import (
    format_clock_time,
    local_date,
    local_seconds,
    utc_date,
)
from wayline.functions.projection import to_plane, is_valid_lon_lat
from wayline.operators.frames import union_all
from wayline.operators.grid import CELL_KEYS, with_point_cells
from wayline.operators.runs import split_by_group_size

TRACK_KEY = ["vehicle_id", "trip_id", "route_id"]
POSITION_KEY = [*TRACK_KEY, "longitude", "latitude"]

# 2^13 HyperLogLog registers give a standard error of about 1% and near-exact counts at low cardinality.
_SKETCH_BITS = 13


def deduplicate_positions(positions: DataFrame) -> DataFrame:
    """Deduplicate positions, keeping the earliest fetch time and the source record count.

    Duplicates are rare, so map-side aggregation mostly wastes memory. It is used only for very long tracks.
    """
    regular, oversized, _ = split_by_group_size(positions, TRACK_KEY)
    aggregations = F.expr("min(fetch_time) AS fetch_time"), F.expr(
        "count(*) AS n_records"
    )
    deduplicated = union_all(
        df.groupBy(*POSITION_KEY).agg(*aggregations)
        for df in (regular, oversized)
        if df is not None
    )
    return deduplicated.select(
        *TRACK_KEY, "fetch_time", "longitude", "latitude", "n_records"
    )


def aggregate_grid_activity(positions: DataFrame, cell_m: float) -> DataFrame:
    """Compute exact position counts and approximate distinct vehicle and trip counts per local date and cell."""

    def approx_distinct(column: str, alias: str):
        # Hash the values first because HLL sketches ignore empty strings.
        hash_sql = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return F.expr(
            f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {_SKETCH_BITS})) AS {alias}"
        )

    cells = with_point_cells(to_plane(positions.filter(is_valid_lon_lat())), cell_m)
    return cells.groupBy(local_date("fetch_time").alias("local_date"), *CELL_KEYS).agg(
        F.expr("count(*) AS n_positions"),
        approx_distinct("vehicle_id", "approx_vehicles"),
        approx_distinct("trip_id", "approx_trips"),
    )


def build_map_markers(positions: DataFrame) -> DataFrame:
    """Return valid positions with a deterministic per-trip `colour` and a map `label`."""
    return positions.filter(is_valid_lon_lat()).select(
        "*",
        F.expr("concat('#', substr(md5(coalesce(trip_id, '')), 1, 6)) AS colour"),
        F.concat_ws(
            ", ",
            "vehicle_id",
            "trip_id",
            format_clock_time(local_seconds("fetch_time")),
        ).alias("label"),
    )


def build_archive_records(
    positions: DataFrame, origin: str, time_col: str = "fetch_time"
) -> DataFrame:
    """Convert a capture to the archive schema, dropping null times or coordinates and deduplicating per UTC date."""
    complete_positions = positions.filter(
        f"{time_col} IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL"
    )
    deduplicated = complete_positions.groupBy(
        utc_date(time_col).alias("position_date"), *POSITION_KEY
    ).agg(F.min(time_col).alias("first_seen"))
    return deduplicated.withColumn("origin", F.lit(origin))
