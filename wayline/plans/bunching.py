"""Detect bunching: vehicles running close together on the same route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.clock import time_bucket_start
from wayline.functions.planar import distance_sql
from wayline.functions.projection import to_plane, is_valid_lon_lat
from wayline.operators.frames import repartition_by_key, min_row_per_key, union_all
from wayline.operators.grid import CELL_KEYS, explode_edge_cells, points_to_edges
from wayline.operators.runs import split_by_group_size

_SNAPSHOT_KEYS = ["route_id", "direction_id", "fetch_time"]
_CELL_SIZE_FACTOR = 20


def compute_bunching_rates(
    positions: DataFrame, trips: DataFrame, threshold_m: float
) -> DataFrame:
    """Compute the share of reports within `threshold_m` of another vehicle on another trip, per route, direction and hour.

    Reports are compared only within the same route, direction, timestamp and grid cell, and the search short-circuits
    on the first match. A report near a cell boundary is replicated to adjacent cells but counted only in its own.
    """
    valid_positions = (
        positions.drop("route_id")
        .filter("vehicle_id IS NOT NULL AND trip_id IS NOT NULL")
        .filter(is_valid_lon_lat())
    )
    trip_directions = trips.select("trip_id", "route_id", "direction_id").filter(
        "direction_id IS NOT NULL"
    )
    small_groups, large_groups, _ = split_by_group_size(valid_positions, ["trip_id"])
    deduplicated = union_all(
        min_row_per_key(
            df, ["vehicle_id", "trip_id", "fetch_time"], ["longitude", "latitude"]
        ).join(trip_directions, "trip_id")
        for df in (small_groups, large_groups)
        if df is not None
    )
    reports = to_plane(deduplicated).drop("longitude", "latitude")

    cell_size_m = _CELL_SIZE_FACTOR * max(threshold_m, 1.0)
    cell_reports = repartition_by_key(
        explode_edge_cells(
            points_to_edges(reports), cell_size_m, max(threshold_m, 0.0)
        ),
        positions.count(),
        *_SNAPSHOT_KEYS,
        *CELL_KEYS,
    )
    cells = cell_reports.groupBy(*_SNAPSHOT_KEYS, *CELL_KEYS).agg(
        F.expr("collect_list(struct(vehicle_id, trip_id, x1, y1)) AS near")
    )
    in_cell_sql = f"filter(near, a -> floor(a.x1 / {cell_size_m}D) = cell_x AND floor(a.y1 / {cell_size_m}D) = cell_y) AS own"
    is_bunched_sql = f"""{distance_sql("a.x1", "a.y1", "b.x1", "b.y1")} <= {threshold_m}D
        AND a.vehicle_id != b.vehicle_id AND a.trip_id != b.trip_id"""
    bunched_count_sql = f"if(size(near) = 1, 0, size(filter(own, a -> exists(near, b -> {is_bunched_sql}))))"
    cell_counts = cells.selectExpr("*", in_cell_sql).selectExpr(
        *_SNAPSHOT_KEYS, "size(own) AS n_own", f"{bunched_count_sql} AS n_close"
    )
    by_hour = cell_counts.groupBy(
        "route_id",
        "direction_id",
        time_bucket_start("fetch_time", 3600).alias("hour_start"),
    )
    hourly_counts = by_hour.agg(
        F.expr("sum(n_own) AS n_reports"), F.expr("sum(n_close) AS n_bunched")
    ).filter("n_reports > 0")
    return hourly_counts.withColumn("bunched_share", F.expr("n_bunched / n_reports"))
