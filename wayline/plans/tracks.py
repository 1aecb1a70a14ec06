"""Tracks: the time-ordered positions of one vehicle, trip and route.

Track length is unbounded: a parked vehicle can report for months, and all rows with null IDs form a single track.
This module therefore processes tracks in the bounded-size pieces produced by `collect_sorted_groups`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.arrays import map_adjacent_pairs_sql
from wayline.functions.clock import day_part, local_seconds, speed_kmh
from wayline.functions.geodesy import geodesic_steps
from wayline.functions.locate import locate
from wayline.functions.projection import to_plane, is_valid_lon_lat
from wayline.operators.frames import let
from wayline.operators.jump_filter import reject_jumps
from wayline.operators.runs import SortedGroups, collect_sorted_groups
from wayline.plans.positions import TRACK_KEY

JUMP_THRESHOLD_M = 2000.0
POINT = ["fetch_time", "longitude", "latitude"]
VALID_COORDINATES_SQL = (
    "longitude >= -180 AND longitude <= 180 AND latitude >= -90 AND latitude <= 90"
)

_POINTS_PER_LOOKUP = 4096
_QUANTILE_ACCURACY = 1000


def build_runs(positions: DataFrame) -> SortedGroups:
    """Group the distinct points with valid coordinates by track, sorted by time, longitude and latitude."""
    return collect_sorted_groups(
        positions.filter(VALID_COORDINATES_SQL), TRACK_KEY, POINT
    )


def compute_legs(positions: DataFrame) -> DataFrame:
    """Compute the geodesic distance, duration and speed between consecutive track points, including jumps."""
    pieces = build_runs(positions).pieces()
    with_previous = let(
        pieces.withColumn("first_leg", F.expr("greatest(offset, 1)")),
        points="if(previous IS NULL, items, array_prepend(items, previous))",
        times="points.fetch_time",
    )
    with_distances = let(
        with_previous, metres=geodesic_steps("points.longitude", "points.latitude")
    )
    leg_sql = "struct(int(first_leg + i) AS leg_no, times[i] AS start_time, b AS end_time, metres[i + 1] AS distance_m)"
    return (
        with_distances.selectExpr(
            *TRACK_KEY, f"inline({map_adjacent_pairs_sql('times', leg_sql)})"
        )
        .withColumn(
            "duration_s",
            F.expr("(unix_micros(end_time) - unix_micros(start_time)) / 1e6"),
        )
        .withColumn("speed_kmh", speed_kmh("distance_m", "duration_s"))
    )


def estimate_speed_quantiles(
    track_legs: DataFrame, jump_m: float = JUMP_THRESHOLD_M
) -> DataFrame:
    """Estimate the 10th, 50th and 90th speed percentiles per route and time-of-day bucket.

    Only legs with a positive duration and a distance below `jump_m` are included.
    """
    quantiles = F.expr(
        f"approx_percentile(speed_kmh, array(0.1, 0.5, 0.9), {_QUANTILE_ACCURACY}) AS q"
    )
    return (
        track_legs.filter(f"duration_s > 0 AND distance_m < {jump_m}D")
        .groupBy("route_id", day_part(local_seconds("start_time")).alias("hour_from"))
        .agg(F.expr("count(*) AS n_legs"), quantiles)
        .selectExpr(
            "* EXCEPT (q)", "q[0] AS p10_kmh", "q[1] AS p50_kmh", "q[2] AS p90_kmh"
        )
    )


def screened(positions: DataFrame, jump_m: float = JUMP_THRESHOLD_M) -> DataFrame:
    """Return track pieces with their `kept` points, rejecting any point `jump_m` or more from the last kept one."""
    return reject_jumps(build_runs(positions), jump_m)


def kept_points(pieces: DataFrame) -> DataFrame:
    """Return one row per point kept by `screened`, with a 1-based `point_no` within its track and a `copies` count."""
    points = pieces.selectExpr(
        *TRACK_KEY, "kept_before", "posexplode(kept) AS (i, point)"
    )
    return points.selectExpr(
        *TRACK_KEY, "int(kept_before + i + 1) AS point_no", "point.*"
    )


def count_discarded(positions: DataFrame, kept: DataFrame) -> int:
    """Count the rows of `positions` rejected by the jump filter, given the stored output of `kept_points`."""
    signed_counts = (
        positions.filter(VALID_COORDINATES_SQL)
        .selectExpr("1L AS n")
        .unionByName(kept.selectExpr("-copies AS n"))
    )
    return signed_counts.selectExpr("coalesce(sum(n), 0)").first()[0]


def explode_filter_results(pieces: DataFrame) -> DataFrame:
    """Explode the output of `screened` into one row per distinct point, with a boolean `kept` flag."""
    points = pieces.selectExpr(
        *TRACK_KEY, "inline(arrays_zip(items, keep)) AS (point, kept)"
    )
    return points.select(*TRACK_KEY, "point.*", "kept").drop("copies")


def accounts(positions: DataFrame, jump_m: float = JUMP_THRESHOLD_M) -> DataFrame:
    """Count each track's rows by outcome: invalid coordinates, kept, duplicate of a kept point, or discarded."""
    previous_time_sql = "if(i = 0, last_kept.fetch_time, kept[i - 1].fetch_time)"
    valid_counts = screened(positions, jump_m).selectExpr(
        *TRACK_KEY,
        "aggregate(kept.copies, 0L, (n, c) -> n + c - 1) AS n_repeats",
        "size(kept) AS n_kept",
        "aggregate(items.copies, 0L, (n, c) -> n + c) - n_kept - n_repeats AS n_discarded",
        f"size(filter(kept, (p, i) -> p.fetch_time = {previous_time_sql})) AS n_inconsistent",
    )
    invalid_counts = positions.filter(
        f"({VALID_COORDINATES_SQL}) IS NOT TRUE"
    ).selectExpr(*TRACK_KEY, "1 AS n_unplaced")
    partial_counts = invalid_counts.unionByName(valid_counts, allowMissingColumns=True)
    count_columns = partial_counts.drop(*TRACK_KEY).columns
    totals = partial_counts.groupBy(*TRACK_KEY).agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns)
    )
    return totals.selectExpr(
        *TRACK_KEY,
        "n_unplaced + n_repeats + n_kept + n_discarded AS n_rows",
        *count_columns,
    )


def compute_route_deviation(
    points: DataFrame, trips: DataFrame, lines: DataFrame, threshold_m: float
) -> DataFrame:
    """Summarize the distances from each track's `kept_points` to the planned line of its trip."""
    batch_id = F.expr(f"point_no DIV {_POINTS_PER_LOOKUP} AS block")
    batches = (
        to_plane(points.filter(is_valid_lon_lat()))
        .groupBy(*TRACK_KEY, batch_id)
        .agg(
            F.expr("collect_list(struct(struct(x, y) AS place, fetch_time)) AS points")
        )
        .join(trips.select("trip_id", "shape_id"), "trip_id")
        .join(lines.select("shape_id", "line"), "shape_id")
    )
    offsets = let(batches, nearest=locate("line", "points.place")).selectExpr(
        *TRACK_KEY,
        "shape_id",
        "inline(arrays_zip(nearest.distance, points.fetch_time)) AS (offset_m, fetch_time)",
    )
    is_off_route_sql = f"offset_m > {threshold_m}D"
    return offsets.groupBy(*TRACK_KEY, "shape_id").agg(
        F.expr("count(*) AS n_points"),
        F.expr(f"count_if({is_off_route_sql}) AS n_off_route"),
        F.expr("avg(offset_m) AS mean_offset_m"),
        F.expr("max(offset_m) AS max_offset_m"),
        F.expr(f"min(if({is_off_route_sql}, fetch_time, NULL)) AS first_off_time"),
    )
