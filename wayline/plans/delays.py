"""Compare observed trips with the timetable: stop delays and segment speeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.clock import round_to_microseconds_sql
from wayline.functions.locate import locate
from wayline.functions.planar import interpolate_field_sql
from wayline.functions.projection import to_degrees
from wayline.operators.frames import let
from wayline.operators.quantiles import exact_quantiles
from wayline.plans import speeds, timetable

AT_STOP_M = 10.0
LATE_S = 600


def compute_stop_delays(
    trajectories: DataFrame,
    trip_calls: DataFrame,
    service_dates: DataFrame,
    stops: DataFrame,
    at_stop_m: float = AT_STOP_M,
) -> DataFrame:
    """Compute the delay at each trajectory's closest approach to each stop of its trip, if closer than `at_stop_m`.

    Only trajectories whose `startdate` is one of their trip's `service_dates` are included.
    """
    call_sql = "struct(stop_sequence, stop_id, stop_name, arrival_s AS schedule_s, struct(x, y) AS place)"
    schedules = (
        trip_calls.selectExpr("trip_id", "service_id", "shape_id", "inline(calls)")
        .join(timetable.project_stops(stops), "stop_id")
        .repartition("trip_id")
        .groupBy("trip_id", "service_id", "shape_id")
        .agg(F.expr(f"collect_list({call_sql}) AS calls"))
        .join(
            service_dates.groupBy("service_id").agg(
                F.expr("collect_list(service_date) AS days")
            ),
            "service_id",
        )
    )
    # Join a trip's calls to its trajectories once, rather than once per service date.
    matching_date = F.expr("explode(filter(days, day -> day = startdate))")
    joined = trajectories.join(schedules, "trip_id").withColumn(
        "startdate", matching_date
    )
    x, y, t = (
        interpolate_field_sql("trajectory", "n.position", field)
        for field in ("x", "y", "t_s")
    )
    approach_sql = f"struct(call, {round_to_microseconds_sql(t)} AS actual_s, n.distance AS distance_m, {x} AS x, {y} AS y)"
    closest_approaches = let(
        joined, nearest=locate("trajectory", "calls.place")
    ).selectExpr(
        "startdate",
        "trip_id",
        "route_id",
        "shape_id",
        f"inline(zip_with(calls, nearest, (call, n) -> {approach_sql}))",
    )
    return to_degrees(
        closest_approaches.filter(f"distance_m < {at_stop_m}D")
    ).selectExpr(
        "startdate",
        "trip_id",
        "route_id",
        "call.stop_sequence",
        "call.stop_id",
        "call.stop_name",
        "shape_id",
        "call.schedule_s",
        "actual_s",
        "actual_s - call.schedule_s AS delay_s",
        "distance_m",
        "longitude",
        "latitude",
    )


def build_stop_segments(delays: DataFrame) -> DataFrame:
    """Build a segment ending at each `compute_stop_delays` row and starting at the trip's previous observed stop."""
    endpoint_columns = {
        "sequence": "stop_sequence",
        "stop_id": "stop_id",
        "schedule_s": "schedule_s",
        "actual_s": "actual_s",
    }
    trip_window = (
        "OVER (PARTITION BY trip_id, startdate ORDER BY stop_sequence, route_id)"
    )
    end_exprs = [f"{column} AS end_{name}" for name, column in endpoint_columns.items()]
    start_exprs = [
        f"lag({column}) {trip_window} AS start_{name}"
        for name, column in endpoint_columns.items()
    ]
    return delays.selectExpr(
        "startdate",
        "trip_id",
        "route_id",
        end_exprs[0],
        "shape_id",
        *end_exprs[1:],
        *start_exprs,
    )


def count_delayed_buses(
    delays: DataFrame,
    trajectories: DataFrame,
    routes: DataFrame,
    threshold_s: int = LATE_S,
) -> DataFrame:
    """Return one row counting the bus stop visits more than `threshold_s` early or late, and the trips affected.

    A visit counts once per combination of a trajectory of its trip (on any date) and a bus route with that
    trajectory's route short name. The three counts are multiplied to avoid materialising every combination.
    """
    visit_counts = (
        delays.filter(f"abs(delay_s) > {threshold_s}")
        .groupBy("trip_id")
        .agg(F.expr("count(*) AS n_visits"))
    )
    bus_route_counts = (
        routes.filter(F.col("route_type") == timetable.BUS_ROUTE_TYPE)
        .groupBy(F.expr("route_short_name AS route_id"))
        .count()
    )
    weights = (
        trajectories.join(bus_route_counts, "route_id")
        .groupBy("trip_id")
        .agg(F.expr("sum(count) AS weight"))
    )
    return visit_counts.join(weights, "trip_id").selectExpr(
        "coalesce(sum(n_visits * weight), 0) AS n_delayed", "count(*) AS n_trips"
    )


def summarise_punctuality(delays: DataFrame, threshold_s: int = LATE_S) -> DataFrame:
    """Summarise the delay distribution per route and scheduled hour, with exact quantiles."""
    group_keys = ["route_id", "service_hour"]
    visits = delays.filter("delay_s IS NOT NULL").withColumn(
        "service_hour", F.expr("int(schedule_s DIV 3600)")
    )
    stats = visits.groupBy(*group_keys).agg(
        F.expr("count(*) AS n_visits"),
        F.expr("count(DISTINCT trip_id) AS n_trips"),
        F.expr("avg(delay_s) AS mean_delay_s"),
        F.expr(f"count_if(delay_s > {threshold_s}) AS n_late"),
        F.expr(f"count_if(delay_s < -{threshold_s}) AS n_early"),
    )
    quantiles = exact_quantiles(
        visits,
        group_keys,
        "delay_s",
        ["startdate", "trip_id", "stop_sequence"],
        median_delay_s=0.5,
        p90_delay_s=0.9,
    )
    return stats.join(quantiles, group_keys).selectExpr(
        "* EXCEPT (n_late, n_early)", "n_late", "n_early"
    )


def compare_segment_speeds(observed: DataFrame, scheduled: DataFrame) -> DataFrame:
    """Compare mean scheduled and observed speeds per stop pair and path.

    The means cover every pair of a `build_stop_segments` row and a scheduled segment with the same shape and stops.
    A sum over these pairs factors into two sums, so each side is pre-aggregated to avoid a many-to-many join.
    """
    join_keys = ["shape_id", "start_stop_id", "end_stop_id"]
    observed_totals = (
        observed.filter("end_actual_s > start_actual_s")
        .groupBy(*join_keys)
        .agg(
            F.expr("count(*) AS n_seen"),
            F.expr("sum(3.6D / (end_actual_s - start_actual_s)) AS kmh_per_metre"),
        )
    )
    scheduled_totals = (
        speeds.compute_segment_speeds(scheduled)
        .filter("duration_s > 0")
        .withColumnsRenamed({"stop1_id": "start_stop_id", "stop2_id": "end_stop_id"})
        .groupBy("path_key", *join_keys)
        .agg(
            speeds.first_segment(),
            F.expr("count(*) AS n_planned"),
            F.expr("sum(speed_kmh) AS planned_kmh"),
            F.expr("sum(length_m) AS metres"),
        )
    )
    totals = (
        scheduled_totals.join(observed_totals, join_keys)
        .groupBy("path_key", "start_stop_id", "end_stop_id")
        .agg(
            F.expr("min(first) AS first"),
            F.expr("sum(n_seen * n_planned) AS n_pairs"),
            F.expr("sum(n_seen * planned_kmh) AS planned_kmh"),
            F.expr("sum(kmh_per_metre * metres) AS actual_kmh"),
        )
    )
    return totals.selectExpr(
        "start_stop_id",
        "end_stop_id",
        "first.path_trip_id",
        "first.path_sequence",
        "first.length_m",
        "n_pairs",
        "planned_kmh / n_pairs AS speed_kmh",
        "actual_kmh / n_pairs AS speed_kmh_actual",
        "speed_kmh_actual - speed_kmh AS diff",
        "first.path",
    )
