"""Reports on the stop-to-stop segments of `Schedule.segments`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.arrays import map_adjacent_pairs_sql
from wayline.functions.clock import speed_kmh
from wayline.functions.planar import distance_sql, nearest_edge_fraction_sql
from wayline.operators.frames import let
from wayline.plans import timetable


def compute_segment_speeds(segments: DataFrame) -> DataFrame:
    """Add `duration_s` and `speed_kmh`, dropping segments with a zero or null duration. Negative durations are kept."""
    timed_segments = segments.withColumn(
        "duration_s", F.expr("stop2_arrival_s - stop1_arrival_s")
    ).filter("duration_s != 0")
    return timed_segments.withColumn("speed_kmh", speed_kmh("length_m", "duration_s"))


def first_segment() -> Column:
    """Return the aggregate `first`: the representative of segments sharing a path, the lowest by trip and sequence."""
    return F.expr(
        "min(struct(trip_id AS path_trip_id, stop1_sequence AS path_sequence, length_m, path)) AS first"
    )


def compute_route_speeds(segments: DataFrame) -> DataFrame:
    """Compute the unweighted mean scheduled speed per route, stop sequence pair and path."""
    segment_keys = ["route_id", "stop1_sequence", "stop2_sequence"]
    mean_speeds = (
        compute_segment_speeds(segments)
        .groupBy("path_key", *segment_keys)
        .agg(
            first_segment(),
            F.expr("count(*) AS n_segments"),
            F.expr("avg(speed_kmh) AS speed_kmh"),
        )
    )
    return mean_speeds.select(
        *segment_keys,
        "first.path_trip_id",
        "first.length_m",
        "n_segments",
        "speed_kmh",
        "first.path",
    )


def compute_slow_segment_share(segments: DataFrame, threshold_kmh: float) -> DataFrame:
    """Return one row with the count of timed segments, and the count and share of those below `threshold_kmh`."""
    counts = compute_segment_speeds(segments).selectExpr(
        "count(*) AS n_segments", f"count_if(speed_kmh < {threshold_kmh}D) AS n_slow"
    )
    return counts.withColumn("slow_share", F.expr("try_divide(n_slow, n_segments)"))


def filter_bus_routes(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Keep the rows whose `route_id` is a bus route."""
    return df.join(
        routes.filter(F.col("route_type") == timetable.BUS_ROUTE_TYPE),
        "route_id",
        "semi",
    ).select(df.columns)


def find_fast_bus_segments(
    segments: DataFrame, routes: DataFrame, threshold_kmh: float
) -> DataFrame:
    """Return the `compute_route_speeds` rows of bus segments whose mean speed exceeds `threshold_kmh`."""
    return compute_route_speeds(filter_bus_routes(segments, routes)).filter(
        f"speed_kmh > {threshold_kmh}D"
    )


def filter_within_radius(
    df: DataFrame, x: float, y: float, radius_m: float
) -> DataFrame:
    """Keep the rows whose `path` passes within `radius_m` of the projected point (x, y), adding `distance_m`."""
    vectors_sql = f"struct({x}D - path[i].x AS x, {y}D - path[i].y AS y, b.x - path[i].x AS dx, b.y - path[i].y AS dy)"
    fraction_sql = nearest_edge_fraction_sql("e.x", "e.y", "e.dx", "e.dy")
    edge_distances_sql = f"transform({map_adjacent_pairs_sql('path', vectors_sql)}, e -> hypot(e.x - {fraction_sql} * e.dx, e.y - {fraction_sql} * e.dy))"
    start_distance_sql = distance_sql(f"{x}D", f"{y}D", "path[0].x", "path[0].y")
    return let(
        df, distance_m=f"least({start_distance_sql}, array_min({edge_distances_sql}))"
    ).filter(f"distance_m <= {radius_m}D")


def routes_per_segment(
    segments: DataFrame, bus_trips: DataFrame, from_s: int, to_s: int
) -> DataFrame:
    """Count the distinct routes per stop pair and path, for segments that start between `from_s` and `to_s`.

    Segments are joined to the hops of `bus_trips` (rows of `timetable.collect_trip_calls`) on route, direction and
    stop sequences. Both sides are deduplicated first to avoid a many-to-many join between the trips of a route.
    """
    join_keys = ["route_id", "direction_id", "stop1_sequence", "stop2_sequence"]
    segments_in_range = segments.filter(f"stop1_arrival_s BETWEEN {from_s} AND {to_s}")
    paths = segments_in_range.groupBy("path_key", *join_keys).agg(first_segment())
    renames = {
        "from_stop_sequence": "stop1_sequence",
        "to_stop_sequence": "stop2_sequence",
    }
    hops = (
        timetable.explode_hops(bus_trips)
        .withColumnsRenamed(renames)
        .select(*join_keys, "from_stop_id", "to_stop_id")
        .distinct()
    )
    route_counts = (
        paths.join(hops, join_keys)
        .groupBy("path_key", "from_stop_id", "to_stop_id")
        .agg(
            F.expr("min(first) AS first"),
            F.expr("count(DISTINCT route_id) AS num_routes"),
        )
    )
    return route_counts.selectExpr(
        "from_stop_id",
        "to_stop_id",
        "first.path_trip_id",
        "first.path_sequence",
        "from_stop_id || to_stop_id AS id",
        "first.length_m",
        "num_routes",
        "first.path",
    )
