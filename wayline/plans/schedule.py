"""Schedule geometry: locate stops on shape lines, split the lines into segments and build timed trajectories.

Many trips share a pattern, i.e. the same stops along the same shape. Geometry is computed once per pattern, and
each trip contributes only its arrival times. Stop times are shuffled once, to group them by trip; stops, segments,
points and trajectories are then derived from a single join of trips with patterns, with no further shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.arrays import (
    count_leading_sql,
    fingerprint_sql,
    map_adjacent_pairs_sql,
    select_fields_sql,
    drop_consecutive_duplicates_sql,
)
from wayline.functions.clock import service_time_to_timestamp, round_to_microseconds_sql
from wayline.functions.locate import locate
from wayline.functions.planar import length_sql, sub_line_sql, interpolate_field_sql
from wayline.operators.frames import let
from wayline.plans import shapes, timetable
from wayline.session import get_parallelism, run_concurrently
from wayline.sources.scratch import stage

TRIPS_PER_PATTERN = 1000

_TRIP_COLUMNS = ["route_id", "service_id", "shape_id"]

# One flag per pair of consecutive stops: true if they are out of order or either has no position on the line.
_INVALID_STOP_PAIRS_SQL = map_adjacent_pairs_sql(
    "stops", "coalesce(stops[i].perc > b.perc, true)"
)

# Interpolated time at which a trip passes pattern point `p`. A point at a stop has a null share and needs only
# that stop's arrival time.
_POINT_TIME_SQL = """
    arrivals[p.call_no] + if(p.share IS NULL, 0D, (arrivals[p.call_no + 1] - arrivals[p.call_no]) * p.share)"""


@dataclass(frozen=True)
class Schedule:
    """Scheduled trips and the geometry of their stop patterns.

    `trips` has each trip's `calls`, `pattern_id` and `arrivals`. `patterns` has each pattern's located `stops` and
    the `paths` between them; `paths` is null if any segment of the pattern cannot be located.
    """

    trips: DataFrame
    patterns: DataFrame

    @classmethod
    def of(
        cls,
        trip_calls: DataFrame,
        stops: DataFrame,
        shape_points: DataFrame,
        stage_patterns: bool = False,
    ) -> "Schedule":
        """Build a schedule from the output of `timetable.collect_trip_calls`.

        Set `stage_patterns` if the schedule will be used to compute more than one result.
        """
        pattern_id_sql = fingerprint_sql(
            "shape_id IS NULL, shape_id, calls.stop_sequence, calls.stop_id"
        )
        trips, projected_stops, lines = run_concurrently(
            trip_calls.sparkSession,
            lambda: _salt_skewed_patterns(
                stage(trip_calls.withColumn("pattern_id", F.expr(pattern_id_sql)))
            ),
            lambda: stage(timetable.project_stops(stops).drop("stop_name")),
            lambda: stage(shapes.lines(shape_points).drop("degrees")),
        )
        patterns = _split_lines_at_stops(
            _locate_stops_on_lines(trips, projected_stops, lines)
        )
        return cls(
            trips.withColumn("arrivals", F.col("calls.arrival_s")),
            stage(patterns) if stage_patterns else patterns,
        )

    def stops(self) -> DataFrame:
        """Return one row per stop time, with the stop's fractional position `perc` along the trip's line."""
        pattern_stops = self.patterns.selectExpr(
            "pattern_id", "num_stops", "posexplode(stops) AS (call_no, stop)"
        )
        return self.trips.join(pattern_stops, "pattern_id").selectExpr(
            "trip_id",
            "stop.stop_sequence",
            "num_stops",
            *_TRIP_COLUMNS,
            "stop.stop_id",
            "arrivals[call_no] AS arrival_s",
            "stop.perc",
        )

    def segments(self) -> DataFrame:
        """Return the stop-to-stop segments, with `path` and `direction_id`, of trips whose segments are all valid.

        Paths that are equal when rounded to the centimetre share a `path_key`.
        """
        path_cm_sql = "transform(path, v -> struct(floor(v.x * 100 + 0.5D), floor(v.y * 100 + 0.5D)))"
        segment_sql = (
            "struct(i AS call_no, stops[i] AS stop1, stops[i + 1] AS stop2, path)"
        )
        pattern_segments = self.patterns.selectExpr(
            "pattern_id",
            "num_stops",
            f"inline(transform(paths, (path, i) -> {segment_sql}))",
        ).selectExpr(
            "* EXCEPT (path)",
            "element_at(path, -1).along_m - path[0].along_m AS length_m",
            f"{fingerprint_sql(path_cm_sql)} AS path_key",
            f"{select_fields_sql('path', 'x', 'y')} AS path",
        )
        return self.trips.join(pattern_segments, "pattern_id").selectExpr(
            "trip_id",
            "stop1.stop_sequence AS stop1_sequence",
            "stop2.stop_sequence AS stop2_sequence",
            "num_stops",
            *_TRIP_COLUMNS,
            "stop1.stop_id AS stop1_id",
            "stop2.stop_id AS stop2_id",
            "arrivals[call_no] AS stop1_arrival_s",
            "arrivals[call_no + 1] AS stop2_arrival_s",
            "stop1.perc AS perc1",
            "stop2.perc AS perc2",
            "length_m",
            "nullif(size(path), 1) AS n_points",
            "direction_id",
            "path_key",
            "path",
        )

    def dropped_trips(self) -> DataFrame:
        """Return the trips excluded from `segments`, with the reason and the first invalid segment's stop sequence."""
        invalid_patterns = let(self.patterns, bad=_INVALID_STOP_PAIRS_SQL).filter(
            "array_contains(bad, true)"
        )
        drop_reasons = invalid_patterns.selectExpr(
            "pattern_id",
            """CASE WHEN NOT has_line THEN 'no_shape'
                    WHEN exists(stops, s -> s.perc IS NULL) THEN 'no_stop'
                    ELSE 'backwards' END AS reason""",
            "size(bad) AS n_segments",
            "size(filter(bad, b -> b)) AS n_bad_segments",
            "element_at(stops, int(array_position(bad, true))).stop_sequence AS first_bad_sequence",
        )
        trips = self.trips.select("pattern_id", "trip_id", "route_id", "shape_id")
        return trips.join(drop_reasons, "pattern_id").drop("pattern_id")

    def points(self) -> DataFrame:
        """Return every segment vertex with its time `t_s`. A vertex shared by two segments appears once."""
        points = self._pattern_points().selectExpr("pattern_id", "explode(points) AS p")
        return self.trips.join(points, "pattern_id").selectExpr(
            "trip_id",
            "p.stop1_sequence",
            "p.point_sequence",
            "route_id",
            "service_id",
            "p.x",
            "p.y",
            f"{_POINT_TIME_SQL} AS t_s",
        )

    def trajectories(self, service_dates: DataFrame) -> DataFrame:
        """Return the `trajectory`, `line` and `start_time` for each trip and service date.

        A trajectory is an array of (x, y, t_s) with strictly increasing times. Points in the same microsecond are
        deduplicated, keeping the first along the trip.
        """
        patterns = self._pattern_points().selectExpr(
            "pattern_id",
            f"{select_fields_sql('points', 'call_no', 'share')} AS points",
            f"{select_fields_sql('points', 'x', 'y')} AS line",
        )
        dated_trips = self.trips.join(service_dates, "service_id").join(
            patterns, "pattern_id"
        )
        # Most trips already have strictly increasing times and can reuse their pattern's line unchanged.
        is_increasing_sql = (
            "times = sort_array(array_distinct(times)) AND times[0] IS NOT NULL"
        )
        sorted_times_sql = "sort_array(filter(transform(times, (t_s, i) -> struct(t_s, i)), p -> p.t_s IS NOT NULL))"
        dated_trips = let(
            dated_trips,
            times=f"transform(points, p -> {round_to_microseconds_sql(_POINT_TIME_SQL)})",
            kept=f"if({is_increasing_sql}, NULL, transform(array({sorted_times_sql}), timed -> {drop_consecutive_duplicates_sql('timed', 't_s')})[0])",
        )
        deduplicated = dated_trips.filter("kept IS NULL OR size(kept) > 0").withColumns(
            {
                "t_s": F.expr("coalesce(kept.t_s, times)"),
                "line": F.expr("coalesce(transform(kept.i, i -> line[i]), line)"),
            }
        )
        return deduplicated.select(
            "trip_id",
            "service_date",
            "route_id",
            service_time_to_timestamp("service_date", "t_s[0]").alias("start_time"),
            F.expr("arrays_zip(line.x, line.y, t_s) AS trajectory"),
            "line",
        )

    def _pattern_points(self) -> DataFrame:
        point_sql = """struct(
            stops[k].stop_sequence AS stop1_sequence, i + 1 AS point_sequence, v.x, v.y,
            if(i > 0 AND i + 1 = size(path), k + 1, k) AS call_no,
            CASE WHEN i > 0 AND i + 1 < size(path)
                THEN try_divide(v.along_m - path[0].along_m, element_at(path, -1).along_m - path[0].along_m)
            END AS share)"""
        trimmed_path_sql = "slice(path, 1, size(path) - if(k + 1 = size(paths), 0, 1))"
        points_sql = f"flatten(transform(paths, (path, k) -> transform({trimmed_path_sql}, (v, i) -> {point_sql})))"
        return let(self.patterns.filter("size(paths) > 0"), points=points_sql)


def _salt_skewed_patterns(trips: DataFrame) -> DataFrame:
    """Salt the `pattern_id` join key of patterns with more than `TRIPS_PER_PATTERN` trips.

    Each trip is a small row that explodes into many, so adaptive execution, which detects skew by size in bytes,
    would split the partition too late.
    """
    skewed_patterns = (
        trips.groupBy("pattern_id").count().filter(f"count > {TRIPS_PER_PATTERN}")
    )
    if skewed_patterns.isEmpty():
        return trips
    salt_sql = (
        f"coalesce(pmod(xxhash64(trip_id), ceil(count / {TRIPS_PER_PATTERN})), 0)"
    )
    salted_key = F.expr(f"concat(pattern_id, unhex(hex({salt_sql})))")
    return (
        trips.join(stage(skewed_patterns), "pattern_id", "left")
        .withColumn("pattern_id", salted_key)
        .drop("count")
    )


def _locate_stops_on_lines(
    trips: DataFrame, stops: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each pattern's `line` and `stops`, with each stop's `position` and fraction `perc` along the line."""
    distinct_patterns = trips.selectExpr(
        "pattern_id",
        "shape_id",
        "calls.stop_sequence AS numbers",
        "calls.stop_id AS ids",
    )
    distinct_patterns = distinct_patterns.distinct().repartition(
        get_parallelism(trips.sparkSession), "pattern_id"
    )
    patterns = (
        distinct_patterns.selectExpr(
            "pattern_id",
            "shape_id",
            "inline(arrays_zip(numbers, ids)) AS (stop_sequence, stop_id)",
        )
        .join(stops, "stop_id", "left")
        .groupBy("pattern_id", "shape_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(stop_sequence, stop_id, struct(x, y) AS place))) AS stops"
            )
        )
        .join(lines, "shape_id", "left")
    )
    # Snap the stop with sequence 1 and the last stop to the line's endpoints to disambiguate the ends of a loop.
    snapped_sql = """transform(nearest, (n, i) -> CASE
        WHEN n IS NULL THEN n
        WHEN stops[i].stop_sequence = 1 THEN struct(0D AS position, 0D AS fraction, n.distance)
        WHEN i + 1 = size(stops) THEN struct(size(line) - 1D AS position, 1D AS fraction, n.distance)
        ELSE n END)"""
    located_stop_sql = (
        "struct(s.stop_sequence, s.stop_id, n.position, n.fraction AS perc)"
    )
    return let(
        patterns,
        nearest=locate("line", "stops.place"),
        stops=f"zip_with(stops, {snapped_sql}, (s, n) -> {located_stop_sql})",
    )


def _split_lines_at_stops(patterns: DataFrame) -> DataFrame:
    paths_sql = map_adjacent_pairs_sql(
        "stops",
        sub_line_sql("line", "stops[i].position", "b.position", ("x", "y", "along_m")),
    )
    with_paths = let(
        patterns,
        paths=f"if(array_contains({_INVALID_STOP_PAIRS_SQL}, true), NULL, {paths_sql})",
    )
    num_stops_sql = "element_at(stops, -1).stop_sequence AS num_stops"
    return with_paths.selectExpr(
        "pattern_id", "line IS NOT NULL AS has_line", num_stops_sql, "stops", "paths"
    )


def dated_points(points: DataFrame, service_dates: DataFrame) -> DataFrame:
    """Expand the rows of `Schedule.points` with a non-null time to one per service date, adding the timestamp `t`."""
    dated_points = points.filter("t_s IS NOT NULL").join(service_dates, "service_id")
    return dated_points.withColumn(
        "t", service_time_to_timestamp("service_date", "t_s")
    )


def explode_instants(trajectories: DataFrame) -> DataFrame:
    """Explode each `trajectory` into one row per instant, with a 1-based `instant_no`."""
    exploded = trajectories.selectExpr("*", "posexplode(trajectory) AS (i, instant)")
    return exploded.selectExpr(
        "* EXCEPT (trajectory, i, instant)", "i + 1 AS instant_no", "instant.*"
    )


def summarize_trajectories(trajectories: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns with each trajectory's instant count, start and end times, and planar length."""
    return trajectories.selectExpr(
        *columns,
        "size(trajectory) AS n_instants",
        "trajectory[0].t_s AS start_s",
        "element_at(trajectory, -1).t_s AS end_s",
        f"{length_sql('trajectory')} AS length_m",
    )


def sample_trajectories(trajectories: DataFrame, interval_s: int) -> DataFrame:
    """Interpolate each trip's position at every multiple of `interval_s` seconds between its start and end."""
    with_bounds = trajectories.selectExpr(
        "*",
        f"int(ceil(trajectory[0].t_s / {interval_s})) * {interval_s} AS first_s",
        f"int(floor(element_at(trajectory, -1).t_s / {interval_s})) * {interval_s} AS last_s",
    )
    n_elapsed_sql = count_leading_sql("trajectory", "t_s", "<= t")
    fraction_sql = "try_divide(k.t - trajectory[k.i].t_s, get(trajectory, k.i + 1).t_s - trajectory[k.i].t_s)"
    indices_sql = f"transform(sequence(first_s, last_s, {interval_s}), t -> struct(t, {n_elapsed_sql} - 1 AS i))"
    positions_sql = f"transform({indices_sql}, k -> struct(k.t, k.i + coalesce({fraction_sql}, 0) AS position))"
    x, y = (interpolate_field_sql("trajectory", "s.position", axis) for axis in "xy")
    samples_sql = f"if(first_s <= last_s, transform({positions_sql}, s -> struct(s.t AS snapshot_s, {x} AS x, {y} AS y)), NULL)"
    return with_bounds.selectExpr("*", f"inline({samples_sql})").select(
        "trip_id", "snapshot_s", "route_id", "x", "y"
    )
