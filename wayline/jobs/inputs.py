"""Shared loaders for the datasets that several jobs derive from the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.clock import date_literal
from wayline.plans import delays, observed, polls, replies, timetable, tracks
from wayline.plans.schedule import Schedule
from wayline.sources import capture_files
from wayline.sources.store import Store
from wayline.sources.tables import InputTables

# Tables written by the schedule and realtime builds and read by the reports.
SEGMENTS_TABLE = "trip_segs"
TRAJECTORIES_TABLE = "scheduled_trips"
OBSERVED_TRIPS_TABLE = "observed_trips"


def load_trip_stop_times(
    tables: InputTables,
    date: str | None = None,
    among: DataFrame | None = None,
    departures: bool = False,
) -> DataFrame:
    """Load trips with their stop times, optionally filtered by service date and by the trip IDs in `among`."""
    trips_df = tables["trips"]
    stop_times_df = tables["stop_times"]
    if date:
        trips_df = trips_df.join(load_service_dates(tables, date), "service_id", "semi")
        stop_times_df = stop_times_df.join(
            trips_df.select("trip_id"), "trip_id", "semi"
        )
    if among is not None:
        stop_times_df = stop_times_df.join(among.select("trip_id"), "trip_id", "semi")
    return timetable.collect_trip_calls(trips_df, stop_times_df, departures)


def load_service_dates(tables: InputTables, date: str | None = None) -> DataFrame:
    return timetable.get_service_dates(tables["service_calendar"], date)


def schedule(tables: InputTables, reused: bool = False) -> Schedule:
    return Schedule.of(
        load_trip_stop_times(tables), tables["stops"], tables["shapes"], reused
    )


def segments(tables: InputTables, build: str | None = None) -> DataFrame:
    """Read scheduled segments from a `schedule_trips_build` output directory, or derive them from the timetable."""
    return (
        Store(tables.spark, build).read(SEGMENTS_TABLE)
        if build
        else schedule(tables).segments()
    )


def scheduled_trips(
    tables: InputTables, date: str, build: str | None = None
) -> DataFrame:
    """Return the scheduled trajectories for `date`. If given, `build` must have been built for the same date."""
    if build:
        trajectories_df = Store(tables.spark, build).read(TRAJECTORIES_TABLE)
        first_row = trajectories_df.select("service_date").first()
        if first_row and first_row.service_date.isoformat() != date:
            raise ValueError(
                f"{build} was built for {first_row.service_date}, not {date}"
            )
        return trajectories_df
    trip_schedule = Schedule.of(
        load_trip_stop_times(tables, date), tables["stops"], tables["shapes"]
    )
    return trip_schedule.trajectories(load_service_dates(tables, date))


def load_recorded_table(tables: InputTables, name: str, path: str | None) -> DataFrame:
    """Load positions or feed entities from the capture files at `path` if given, otherwise from the data directory."""
    return capture_files.read(tables.spark, path, name) if path else tables[name]


def load_positions_for_sort(tables: InputTables, path: str | None) -> DataFrame:
    """Load positions like `load_recorded_table`, for jobs that sort them into tracks; see `InputTables.by_rows`."""
    return (
        load_recorded_table(tables, "vehicle_positions", path)
        if path
        else tables.by_rows("vehicle_positions")
    )


def load_parsed_polls(tables: InputTables) -> DataFrame:
    return polls.parse_polls(tables.spread("position_polls"))


def kept_points(tables: InputTables) -> DataFrame:
    """Return the recorded points that pass the GPS jump filter."""
    return tracks.kept_points(tracks.screened(tables.by_rows("vehicle_positions")))


def load_matcher_requests(tables: InputTables) -> DataFrame:
    return replies.parse_replies(tables.spread("matcher_replies"))


def matched_tracks(tables: InputTables) -> DataFrame:
    return replies.build_matched_tracks(load_matcher_requests(tables))


def judged_trips(tables: InputTables, date: str | None = None) -> DataFrame:
    """Validate the observed trips in the matcher replies, optionally for one date. Invalid trips are included."""
    replies_df = tables.spread("matcher_replies")
    requests_df = replies.parse_replies(
        replies.filter_replies_by_date(replies_df, date) if date else replies_df
    )
    points_df = observed.build_valid_points(replies.build_encoded_tracks(requests_df))
    trip_sizes = replies.estimate_points_per_trip(tables["matcher_replies"])
    return observed.validate_trips(
        filter_by_start_date(points_df, date) if date else points_df, trip_sizes
    )


def observed_trips(tables: InputTables, date: str | None = None) -> DataFrame:
    return observed.trajectories(judged_trips(tables, date))


def load_observed_trips(spark: SparkSession, build: str) -> DataFrame:
    """Read the observed trajectories from a `realtime_trips_build` output directory."""
    return Store(spark, build).current().read(OBSERVED_TRIPS_TABLE)


def stop_delays(
    tables: InputTables, date: str, trajectories_df: DataFrame | None = None
) -> DataFrame:
    """Compute the stop delays for `date` from `trajectories_df` if given, otherwise from `observed_trips`."""
    trip_filter_df = (
        tables["matcher_replies"] if trajectories_df is None else trajectories_df
    )
    daily_trips_df = (
        observed_trips(tables, date)
        if trajectories_df is None
        else filter_by_start_date(trajectories_df, date)
    )
    return delays.compute_stop_delays(
        daily_trips_df,
        load_trip_stop_times(tables, among=trip_filter_df),
        load_service_dates(tables, date),
        tables["stops"],
    )


def filter_by_start_date(df: DataFrame, date: str) -> DataFrame:
    return df.filter(F.col("startdate") == date_literal(date))
