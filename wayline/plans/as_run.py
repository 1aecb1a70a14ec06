"""Compare a day's observed service with the schedule and build an as-run GTFS feed."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.clock import format_clock_time
from wayline.functions.planar import length_sql, interpolate_position_sql
from wayline.functions.projection import is_valid_lon_lat
from wayline.operators.frames import let, min_row_per_key
from wayline.plans import timetable
from wayline.sources.tables import WEEKDAYS

# 99:59:59, the latest time representable as HH:MM:SS.
_MAX_GTFS_TIME_S = 359_999
_CALL_KEYS = ["trip_id", "stop_sequence"]


def compute_schedule_adherence(observed: DataFrame, scheduled: DataFrame) -> DataFrame:
    """Compare observed and scheduled trajectories for one date. Return the start and end delays, both lengths,
    and the mean and maximum distance between the observed and scheduled positions at each observation time.
    """
    paired = observed.join(
        scheduled.selectExpr("trip_id", "trajectory AS planned"), "trip_id"
    )
    deviation_sql = f"transform(array({interpolate_position_sql('planned', 'p.t_s')}), meant -> hypot(p.x - meant.x, p.y - meant.y))[0]"
    return let(paired, gaps=f"transform(trajectory, p -> {deviation_sql})").selectExpr(
        "trip_id",
        "route_id",
        "trajectory[0].t_s - planned[0].t_s AS start_delay_s",
        "element_at(trajectory, -1).t_s - element_at(planned, -1).t_s AS end_delay_s",
        f"{length_sql('trajectory')} AS observed_m",
        f"{length_sql('planned')} AS planned_m",
        "aggregate(gaps, 0D, (total, gap) -> total + gap) / size(gaps) AS mean_gap_m",
        "array_max(gaps) AS max_gap_m",
    )


def stop_times(
    delays: DataFrame, trips: DataFrame, scheduled: DataFrame, stops: DataFrame
) -> DataFrame:
    """Apply `delays` to the `scheduled` stop times of observed `trips`, keeping only stops with valid coordinates.

    Delays at unobserved stops are linearly interpolated by stop sequence, or taken from the nearest observation at
    either end of the trip. Times are non-decreasing whole seconds, and stay null where there is no scheduled time.
    """
    observed_delays = min_row_per_key(
        delays.filter("delay_s IS NOT NULL").select(*_CALL_KEYS, "route_id", "delay_s"),
        _CALL_KEYS,
        ["route_id"],
    )
    stop_times = (
        timetable.parse_stop_times(scheduled)
        .join(
            observed_delays.join(trips, "trip_id", "semi").select("trip_id").distinct(),
            "trip_id",
            "semi",
        )
        .join(stops.filter(is_valid_lon_lat("stop_lon", "stop_lat")), "stop_id", "semi")
        .distinct()
        .join(
            observed_delays.selectExpr(
                *_CALL_KEYS, "struct(double(stop_sequence) AS at, delay_s) AS anchor"
            ),
            _CALL_KEYS,
            "left",
        )
    )
    trip_window = "PARTITION BY trip_id ORDER BY stop_sequence"
    interpolated_delay = "a.delay_s + (b.delay_s - a.delay_s) * try_divide(stop_sequence - a.at, b.at - a.at)"
    # Delays have microsecond precision, so the inner rounding only corrects floating-point error at exact half seconds.
    adjusted_time = f"floor(round(arrival_s + coalesce({interpolated_delay}, a.delay_s, b.delay_s), 9) + 0.5D)"
    monotonic_time = F.expr(
        f"least(greatest(max({adjusted_time}) OVER ({trip_window}), 0), {_MAX_GTFS_TIME_S})"
    )
    return (
        stop_times.selectExpr(
            "*",
            f"last(anchor, true) OVER ({trip_window} DESC) AS b",
            f"last(anchor, true) OVER ({trip_window}) AS a",
        )
        .withColumn("time_s", monotonic_time)
        .withColumn(
            "arrival_time",
            F.when(F.col("arrival_s").isNotNull(), format_clock_time(F.col("time_s"))),
        )
        .selectExpr(
            *_CALL_KEYS, "stop_id", "anchor IS NOT NULL AS observed", "arrival_time"
        )
    )


def build_gtfs_feed(
    stop_times: DataFrame,
    date: str,
    routes: DataFrame,
    trips: DataFrame,
    stops: DataFrame,
    shapes: DataFrame,
) -> dict[str, DataFrame]:
    """Build GTFS tables, keyed by name, for `stop_times` and the records they reference, as one service on one date.

    `timepoint` is 1 for observed times. `shape_id` is null if the shape has fewer than two distinct valid points.
    """
    service_date = datetime.date.fromisoformat(date)
    service_id_sql = f"'observed-{service_date:%Y%m%d}' AS service_id"
    observed_trips = trips.join(stop_times, "trip_id", "semi")
    shape_points = (
        shapes.filter(is_valid_lon_lat("shape_pt_lon", "shape_pt_lat"))
        .join(observed_trips, "shape_id", "semi")
        .distinct()
    )
    coords_sql = "struct(shape_pt_lon, shape_pt_lat)"
    valid_shapes = (
        shape_points.groupBy("shape_id")
        .agg(F.expr(f"min({coords_sql}) != max({coords_sql}) AS drawn"))
        .filter("drawn")
    )
    return {
        "stop_times": stop_times.selectExpr(
            *_CALL_KEYS,
            "stop_id",
            "arrival_time",
            "arrival_time AS departure_time",
            "int(observed) AS timepoint",
        ),
        "trips": observed_trips.join(valid_shapes, "shape_id", "left").selectExpr(
            "trip_id",
            "route_id",
            service_id_sql,
            "if(drawn, shape_id, NULL) AS shape_id",
            "direction_id",
            "trip_headsign",
        ),
        "routes": routes.join(observed_trips, "route_id", "semi"),
        "stops": stops.join(stop_times, "stop_id", "semi"),
        "shapes": shape_points.join(valid_shapes, "shape_id", "semi"),
        "calendar": stop_times.sparkSession.range(0, 1, 1, 1).selectExpr(
            service_id_sql,
            *(
                f"{int(weekday == service_date.weekday())} AS {name}"
                for weekday, name in enumerate(WEEKDAYS)
            ),
            *(f"'{service_date:%Y%m%d}' AS {bound}_date" for bound in ("start", "end")),
        ),
    }
