"""Jobs for ingesting the timetable and analysing its scheduled times."""

from pyspark.sql import DataFrame, SparkSession

from wayline.jobs import inputs
from wayline.operators.frames import union_all
from wayline.plans import feed_checks, journeys, quality, timetable
from wayline.region import CENTRE, SERVICE_DATE
from wayline.session import run_concurrently
from wayline.sources.scratch import stage
from wayline.sources.store import Store
from wayline.sources.tables import InputTables
from wayline.sources.timetable_files import read_feed


def timetable_import(
    spark: SparkSession, feed_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load GTFS text files into the typed tables that all other jobs read, and return a validation summary.

    Exact duplicates are loaded once. Rows with invalid coordinates, a malformed time, an unparseable number or a broken
    foreign key go to `<table>_rejected` with the reason and the raw text of any unparseable number. Rejections cascade:
    the stop times of a rejected trip are rejected too. Routes and services are always loaded.
    """
    feed = read_feed(spark, feed_dir)
    store = Store(spark, output)
    validated = {}

    def stage_and_filter_valid(name: str, df: DataFrame) -> DataFrame:
        validated[name] = stage(df)
        return validated[name].filter("reason IS NULL")

    def write_valid_and_rejected(name: str) -> None:
        store.write(
            name,
            validated[name]
            .filter("reason IS NULL")
            .drop("reason", "copies", "unreadable"),
        )
        store.write(f"{name}_rejected", validated[name].filter("reason IS NOT NULL"))

    routes, services, stops, shapes = run_concurrently(
        spark,
        lambda: stage_and_filter_valid(
            "routes", feed_checks.validate_routes(feed["routes"])
        ),
        lambda: stage_and_filter_valid(
            "service_calendar",
            feed_checks.validate_services(feed["calendar"], feed["calendar_dates"]),
        ),
        lambda: stage_and_filter_valid("stops", feed_checks.stops(feed["stops"])),
        lambda: stage_and_filter_valid(
            "shapes", feed_checks.validate_shapes(feed["shapes"])
        ),
    )
    trips = stage_and_filter_valid(
        "trips", feed_checks.trips(feed["trips"], routes, services, shapes)
    )
    stage_and_filter_valid(
        "stop_times", feed_checks.stop_times(feed["stop_times"], trips, stops)
    )
    run_concurrently(
        spark, *(lambda name=name: write_valid_and_rejected(name) for name in validated)
    )
    return union_all(
        feed_checks.summarise_validation(validated[name]).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in sorted(validated)
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and conflicting keys in the tables that the builds and joins depend on."""
    tables = InputTables(spark, data_dir)
    return union_all(
        quality.key_violations(tables[name], key).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, key in quality.EXPECTED_KEYS.items()
    )


def service_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the weekly calendars and their exceptions into the dates on which each service runs."""
    return inputs.load_service_dates(InputTables(spark, data_dir))


def arrivals_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival and departure timestamps for each stop visit and service date."""
    tables = InputTables(spark, data_dir)
    return timetable.build_arrivals_departures(
        tables["trips"], tables["stop_times"], inputs.load_service_dates(tables)
    )


def stop_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the connections between consecutive stops for each service date."""
    tables = InputTables(spark, data_dir)
    trips = inputs.load_trip_stop_times(tables, departures=True)
    dates = inputs.load_service_dates(tables)
    return timetable.build_stop_connections(
        trips, dates, tables["stops"], tables["routes"]
    )


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways (the time between consecutive vehicles) per route, stop and day."""
    tables = InputTables(spark, data_dir)
    return timetable.stop_headways(
        tables["trips"], tables["stop_times"], inputs.load_service_dates(tables)
    )


def trip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips per route and day that appear in the position feed within an hour of their scheduled times."""
    tables = InputTables(spark, data_dir)
    dates = inputs.load_service_dates(tables)
    return timetable.trip_coverage(
        tables["trips"], tables["stop_times"], dates, tables["vehicle_positions"]
    )


def route_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of routes for each transport mode."""
    return timetable.route_type_share(InputTables(spark, data_dir)["routes"])


def earliest_arrivals(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = SERVICE_DATE,
    start_s: int = 8 * 3600,
    longitude: float = CENTRE[0],
    latitude: float = CENTRE[1],
    radius_m: float = 500.0,
) -> DataFrame:
    """Compute the earliest arrival at each stop from the stops near a location, with unlimited transfers and walks."""
    tables = InputTables(spark, data_dir)
    stops = timetable.project_stops(tables["stops"])
    origins = timetable.with_distance_from(stops, longitude, latitude).filter(
        f"distance_m <= {radius_m}D"
    )
    return journeys.earliest_arrivals(
        inputs.load_trip_stop_times(tables, date, departures=True),
        stops,
        origins,
        start_s,
    )
