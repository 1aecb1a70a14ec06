"""Jobs for each stage of building scheduled trajectories from the timetable."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wayline.jobs import inputs
from wayline.jobs.inputs import SEGMENTS_TABLE, TRAJECTORIES_TABLE
from wayline.plans import quality, schedule, shapes
from wayline.region import OBSERVED_DATE, SERVICE_DATE
from wayline.session import run_concurrently
from wayline.sources.files import ZSTD_OPTIONS
from wayline.sources.scratch import temporary_stages
from wayline.sources.store import Store
from wayline.sources.tables import InputTables


def shape_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble shape points into projected lines, with the cumulative distance in metres at each vertex."""
    return shapes.shape_vertices(InputTables(spark, data_dir)["shapes"])


def shape_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each shape's line and length, flagging closed and self-intersecting lines, where stops are ambiguous."""
    lines = shapes.describe_lines(InputTables(spark, data_dir)["shapes"])
    return Store(spark, output).write("shape_lines", lines).drop("line", "degrees")


def trip_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each stop along its trip's shape, as a fraction of the shape's length."""
    return inputs.schedule(InputTables(spark, data_dir)).stops()


@temporary_stages()
def trip_segs(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Split each trip's shape into stop-to-stop segments with times and lengths, and write them with their geometry."""
    segments = inputs.schedule(InputTables(spark, data_dir)).segments()
    return (
        Store(spark, output)
        .write(SEGMENTS_TABLE, segments)
        .drop("direction_id", "path_key", "path")
    )


def dropped_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips that cannot be segmented, with the reason: missing shape, missing stop or out-of-order stops."""
    return inputs.schedule(InputTables(spark, data_dir)).dropped_trips()


def trip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate a time of day for each trip vertex, linearly by distance between the surrounding stops."""
    return inputs.schedule(InputTables(spark, data_dir)).points()


def dated_trip_points(
    spark: SparkSession, data_dir: str, *, date: str = SERVICE_DATE
) -> DataFrame:
    """Return the timestamped vertices of the trips that run on `date`, before deduplication by timestamp."""
    tables = InputTables(spark, data_dir)
    return schedule.dated_points(
        inputs.schedule(tables).points(), inputs.load_service_dates(tables, date)
    )


@temporary_stages()
def schedule_trips_build(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = SERVICE_DATE,
    output: str | None = None,
) -> DataFrame:
    """Build one trajectory per trip scheduled on `date`, write every stage and return one row per instant."""
    tables = InputTables(spark, data_dir)
    store = Store(spark, output, **ZSTD_OPTIONS)
    plan = inputs.schedule(tables, reused=True)
    dates = inputs.load_service_dates(tables, date)

    def write_trajectories() -> DataFrame:
        stored_df = store.write_bucketed(
            TRAJECTORIES_TABLE, plan.trajectories(dates), "trip_id"
        )
        quality.require_unique(stored_df, ["trip_id", "service_date"])
        return stored_df

    trajectories, n_dropped, *_ = run_concurrently(
        spark,
        write_trajectories,
        lambda: store.write("dropped_trips", plan.dropped_trips()).count(),
        lambda: store.write("trip_stops", plan.stops()),
        lambda: store.write_bucketed(SEGMENTS_TABLE, plan.segments(), "trip_id"),
        lambda: store.write(
            "dated_points",
            schedule.dated_points(store.write("trip_points", plan.points()), dates),
        ),
    )
    store.report("schedule_trips_build", date=date, dropped_trips=n_dropped)
    return schedule.explode_instants(trajectories).select(
        "trip_id", "service_date", "instant_no", "route_id", "x", "y", "t_s"
    )


@temporary_stages()
def schedule_trips_by_date(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: Sequence[str] = (SERVICE_DATE, OBSERVED_DATE),
    output: str | None = None,
) -> DataFrame:
    """Load `dates` sequentially into a date-partitioned trajectory table and return a summary of the whole table.

    An existing partition is overwritten even if its date no longer has any trips. Other partitions are unchanged.
    """
    tables = InputTables(spark, data_dir)
    plan = inputs.schedule(tables, reused=True)
    trips_by_date = {
        date: plan.trajectories(inputs.load_service_dates(tables, date))
        for date in set(dates)
    }
    table = Store(spark, output).partitioned(
        "scheduled_trips_by_date", trips_by_date[dates[0]].schema, "service_date"
    )
    for date in dates:
        table.overwrite(
            trips_by_date[date], [datetime.date.fromisoformat(date).isoformat()]
        )
    return schedule.summarize_trajectories(
        table.read(), "trip_id", "service_date", "route_id"
    )


def fleet_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = SERVICE_DATE,
    every_s: int = 300,
    build: str | None = None,
) -> DataFrame:
    """Sample the scheduled position of each active vehicle every `every_s` seconds, for example to animate a map."""
    return schedule.sample_trajectories(
        inputs.scheduled_trips(InputTables(spark, data_dir), date, build), every_s
    )
