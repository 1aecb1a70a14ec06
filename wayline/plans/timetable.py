"""Timetable transformations: service dates and scheduled stop times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.arrays import map_adjacent_pairs_sql
from wayline.functions.clock import (
    parse_clock_time,
    compact_date_sql,
    date_literal,
    service_time_to_timestamp,
)
from wayline.functions.planar import distance_sql
from wayline.functions.projection import to_plane, is_valid_lon_lat
from wayline.sources.tables import WEEKDAYS

# GTFS `exception_type` values for calendar dates.
ADDED, REMOVED = 1, 2

BUS_ROUTE_TYPE = "3"

# Route type codes and their short names, spelled exactly as they appear in reports.
ROUTE_TYPE_NAMES = {
    "0": "streetcar",
    "1": "subway",
    "2": "rail",
    "3": "bus",
    "4": "ferry",
    "5": "cable tram",
    "6": "aerial",
    "7": "funicular",
    "11": "trolley",
    "12": "monorrail",
}


def get_service_dates(
    calendar: DataFrame, service_date: str | None = None
) -> DataFrame:
    """Return the active (service_id, service_date) pairs, optionally filtered to a single `service_date`.

    If a date is both added and removed by calendar exceptions, the removal takes precedence.
    """

    def exception_dates_sql(exception_type: int) -> str:
        exceptions_sql = f"filter(coalesce(calendar_dates, array()), e -> e.exception_type = {exception_type})"
        return (
            f"transform({exceptions_sql}, e -> {compact_date_sql('e.exception_date')})"
        )

    date_range_sql = (
        "transform(sequence(0, datediff(last, first)), n -> date_add(first, n))"
    )
    weekly_dates_sql = f"if(first <= last, filter({date_range_sql}, day -> array({', '.join(WEEKDAYS)})[weekday(day)] = 1), array())"
    with_bounds = calendar.selectExpr(
        "*",
        f"{compact_date_sql('start_date')} AS first",
        f"{compact_date_sql('end_date')} AS last",
    )
    active_dates_sql = f"array_except(concat({weekly_dates_sql}, {exception_dates_sql(ADDED)}), {exception_dates_sql(REMOVED)})"
    service_dates = with_bounds.selectExpr(
        "service_id", f"explode({active_dates_sql}) AS service_date"
    ).filter("service_date IS NOT NULL")
    return (
        service_dates.filter(F.col("service_date") == date_literal(service_date))
        if service_date
        else service_dates
    )


def parse_stop_times(stop_times: DataFrame) -> DataFrame:
    """Parse stop times into `arrival_s` and `departure_s`, in seconds of the service day. Duplicates are kept."""
    return stop_times.select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        parse_clock_time("arrival_time").alias("arrival_s"),
        parse_clock_time("departure_time").alias("departure_s"),
    )


def collect_trip_calls(
    trips: DataFrame, stop_times: DataFrame, include_departures: bool = False
) -> DataFrame:
    """Collect each trip's stop times into a `calls` array sorted by `stop_sequence`, dropping trips that have none.

    Rows are deduplicated before the shuffle, so an array is never longer than one trip's list of stops.
    Most jobs need only arrival times, so departure times are read only if `include_departures` is set.
    """
    time_fields_sql = "arrival_s, departure_s" if include_departures else "arrival_s"
    sorted_calls = F.expr(
        f"sort_array(collect_set(struct(stop_sequence, stop_id, {time_fields_sql}))) AS calls"
    )
    return (
        parse_stop_times(stop_times)
        .groupBy("trip_id")
        .agg(sorted_calls)
        .join(trips.drop("trip_headsign"), "trip_id")
    )


def project_stops(stops: DataFrame) -> DataFrame:
    """Project stops to planar `x` and `y`, dropping those with invalid coordinates."""
    valid_stops = stops.filter(is_valid_lon_lat("stop_lon", "stop_lat"))
    return to_plane(valid_stops, "stop_lon", "stop_lat").select(
        "stop_id", "stop_name", "x", "y"
    )


def with_distance_from(
    projected_stops: DataFrame, longitude: float, latitude: float
) -> DataFrame:
    """Add the planar `distance_m` from the given longitude and latitude to the output of `project_stops`."""
    with_origin = projected_stops.selectExpr(
        "struct(*) AS stop", f"{longitude}D AS longitude", f"{latitude}D AS latitude"
    )
    return to_plane(with_origin).selectExpr(
        "stop.*", f"{distance_sql('x', 'y', 'stop.x', 'stop.y')} AS distance_m"
    )


def build_arrivals_departures(
    trips: DataFrame, stop_times: DataFrame, service_dates: DataFrame
) -> DataFrame:
    """Return arrival and departure timestamps for each stop time and service date.

    Times of 24:00 or later roll over to the next day.
    """
    dated_stop_times = (
        parse_stop_times(stop_times)
        .distinct()
        .join(trips, "trip_id")
        .join(service_dates, "service_id")
    )
    return dated_stop_times.select(
        "trip_id",
        "service_date",
        "stop_sequence",
        "stop_id",
        "route_id",
        "shape_id",
        service_time_to_timestamp("service_date", "arrival_s").alias("t_arrival"),
        service_time_to_timestamp("service_date", "departure_s").alias("t_departure"),
    )


def explode_hops(trips: DataFrame) -> DataFrame:
    """Explode the output of `collect_trip_calls` into one row per hop, i.e. per pair of consecutive calls.

    Each row has `from_call`, `to_call` and the trip's other columns.
    """
    pairs_sql = map_adjacent_pairs_sql(
        "calls", "struct(calls[i] AS from_call, b AS to_call)"
    )
    stop_columns = (
        f"{prefix}_call.{name} AS {prefix}_{name}"
        for name in ("stop_sequence", "stop_id")
        for prefix in ("from", "to")
    )
    return trips.selectExpr("* EXCEPT (calls)", f"inline({pairs_sql})").selectExpr(
        "*", *stop_columns
    )


def build_stop_connections(
    trips: DataFrame, service_dates: DataFrame, stops: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return one row per hop and service date. `trips` must come from `collect_trip_calls` with departures included.

    Stop names are looked up before the join with service dates fans out the rows.
    """
    hops = explode_hops(
        trips.join(routes.select("route_id", "route_type"), "route_id", "left")
    )
    for prefix in ("from", "to"):
        stop_names = stops.selectExpr(
            f"stop_id AS {prefix}_stop_id", f"stop_name AS {prefix}_stop_name"
        )
        hops = hops.join(stop_names, f"{prefix}_stop_id", "left")
    return hops.join(service_dates, "service_id").select(
        "trip_id",
        "service_date",
        "from_stop_sequence",
        "to_stop_sequence",
        "from_stop_id",
        "from_stop_name",
        "to_stop_id",
        "to_stop_name",
        "route_id",
        "route_type",
        "direction_id",
        service_time_to_timestamp("service_date", "from_call.departure_s").alias(
            "t_departure"
        ),
        service_time_to_timestamp("service_date", "to_call.arrival_s").alias(
            "t_arrival"
        ),
    )


def stop_headways(
    trips: DataFrame, stop_times: DataFrame, service_dates: DataFrame
) -> DataFrame:
    """Compute scheduled headways per route, stop and service date.

    Headways are derived from sets of distinct arrival seconds instead of a window over all arrivals. Even at a busy
    stop, each service's set is bounded by the 360,000 possible clock times. Rows are exploded by date only at the end.
    """
    dates_by_service = service_dates.groupBy("service_id").agg(
        F.expr("collect_list(service_date) AS dates")
    )
    services = (
        parse_stop_times(stop_times)
        .drop("departure_s")
        .distinct()
        .join(trips, "trip_id")
        .groupBy("service_id", "stop_id", "route_id")
        .agg(F.expr("count(arrival_s) AS n"), F.expr("collect_set(arrival_s) AS times"))
        .filter("n > 0")
        .join(dates_by_service, "service_id")
        .groupBy("stop_id", "route_id")
        .agg(F.expr("collect_list(struct(dates, n, times)) AS services"))
    )
    active_services_sql = (
        "transform(days, day -> filter(services, s -> array_contains(s.dates, day)))"
    )
    merged_arrivals_sql = """struct(
        day AS service_date, aggregate(running.n, 0L, (total, n) -> total + n) AS n_arrivals,
        sort_array(array_distinct(flatten(running.times))) AS times)"""
    daily_arrivals = (
        services.withColumn("days", F.expr("array_distinct(flatten(services.dates))"))
        .selectExpr(
            "stop_id",
            "route_id",
            f"inline(zip_with(days, {active_services_sql}, (day, running) -> {merged_arrivals_sql}))",
        )
        .withColumn("gaps", F.expr(map_adjacent_pairs_sql("times", "b - times[i]")))
    )
    return daily_arrivals.select(
        "service_date",
        "stop_id",
        "route_id",
        "n_arrivals",
        service_time_to_timestamp("service_date", "times[0]").alias("first_arrival"),
        service_time_to_timestamp("service_date", "element_at(times, -1)").alias(
            "last_arrival"
        ),
        F.expr("if(n_arrivals > size(times), 0, array_min(gaps)) AS min_gap_s"),
        F.expr(
            "try_divide(element_at(times, -1) - times[0], n_arrivals - 1) AS mean_gap_s"
        ),
        F.expr("if(n_arrivals > 1, coalesce(array_max(gaps), 0), NULL) AS max_gap_s"),
    )


def trip_coverage(
    trips: DataFrame,
    stop_times: DataFrame,
    service_dates: DataFrame,
    positions: DataFrame,
    tolerance_s: int = 3600,
) -> DataFrame:
    """Count scheduled and observed trips per route and service date.

    A trip is observed if it has a position within its scheduled time window, padded by `tolerance_s` on both sides.
    Positions are pre-aggregated to the first and last timestamp per trip and time bucket before the join. A trip's
    window is longer than a bucket, so it cannot fall entirely between those two timestamps.
    """
    trip_windows = (
        parse_stop_times(stop_times)
        .groupBy("trip_id")
        .agg(F.expr("min(arrival_s) AS first_s"), F.expr("max(arrival_s) AS last_s"))
        .filter("first_s IS NOT NULL")
        .join(trips, "trip_id")
        .join(service_dates, "service_id")
        .select(
            "trip_id",
            "route_id",
            "service_date",
            service_time_to_timestamp(
                "service_date", f"(first_s - {tolerance_s})"
            ).alias("opens"),
            service_time_to_timestamp(
                "service_date", f"(last_s + {tolerance_s})"
            ).alias("closes"),
        )
    )

    def time_bucket_sql(timestamp_column: str) -> str:
        return f"floor(unix_seconds({timestamp_column}) / {2 * tolerance_s})"

    position_buckets = positions.groupBy(
        F.expr("trip_id AS seen_trip"),
        F.expr(f"{time_bucket_sql('fetch_time')} AS seen_slot"),
    ).agg(
        F.expr("min(fetch_time) AS first_seen"), F.expr("max(fetch_time) AS last_seen")
    )
    join_condition_sql = "trip_id = seen_trip AND slot = seen_slot AND first_seen <= closes AND last_seen >= opens"
    flagged_trips = (
        trip_windows.withColumn(
            "slot",
            F.expr(
                f"explode(sequence({time_bucket_sql('opens')}, {time_bucket_sql('closes')}))"
            ),
        )
        .join(position_buckets, F.expr(join_condition_sql), "left")
        .groupBy("route_id", "service_date", "trip_id")
        .agg(F.expr("count(seen_slot) > 0 AS observed"))
    )
    return flagged_trips.groupBy("route_id", "service_date").agg(
        F.expr("count(*) AS n_scheduled"),
        F.expr("count_if(observed) AS n_observed"),
        F.expr("count_if(observed) / count(*) AS coverage"),
    )


def route_type_share(routes: DataFrame) -> DataFrame:
    """Return the count and percentage of routes per type. The total includes types not in `ROUTE_TYPE_NAMES`."""
    counts_sql = ", ".join(
        f"struct('{name}' AS name, count_if(route_type = '{code}') AS qty)"
        for code, name in ROUTE_TYPE_NAMES.items()
    )
    type_counts = routes.selectExpr(
        "count(*) AS total", f"array({counts_sql}) AS kinds"
    ).selectExpr("inline(kinds)", "total")
    # Use integer arithmetic in hundredths of a percent for exact half-up rounding.
    shares = type_counts.filter("qty > 0").selectExpr(
        "name", "qty", "((20000 * qty + total) DIV (2 * total)) / 100 AS perc"
    )
    return shares.orderBy(F.desc("perc"), "name")
