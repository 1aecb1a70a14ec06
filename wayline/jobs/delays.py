"""Jobs that compare observed trips with the timetable.

`build` is the output directory of `realtime_trips_build`, and `schedule_build` is that of `schedule_trips_build`. If
omitted, trajectories are derived from the map matcher's responses and segments from the timetable.
"""

from pyspark.sql import DataFrame, SparkSession

from wayline.jobs import inputs
from wayline.jobs.observed import realtime_trips_build
from wayline.jobs.schedule import schedule_trips_build
from wayline.operators.frames import union_all
from wayline.operators.histograms import fixed_buckets
from wayline.plans import as_run, delays
from wayline.plans.districts import Districts
from wayline.region import OBSERVED_DATE
from wayline.session import run_concurrently
from wayline.sources.delimited import read_csv, write_csv_file
from wayline.sources.files import ZSTD_OPTIONS
from wayline.sources.scratch import stage, temporary_stages
from wayline.sources.store import Store
from wayline.sources.tables import InputTables

BUCKET_KMH = 5


@temporary_stages()
def stop_delays(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = OBSERVED_DATE,
    build: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute and write the actual time and delay of each observed trip at each of its stops."""
    return (
        Store(spark, output)
        .write(
            "stop_delays", _load_stop_delays(InputTables(spark, data_dir), date, build)
        )
        .drop("startdate")
    )


def rt_stop_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = OBSERVED_DATE,
    build: str | None = None,
) -> DataFrame:
    """Pair consecutive observed stops of each trip, with scheduled and actual times at both ends."""
    return delays.build_stop_segments(
        _load_stop_delays(InputTables(spark, data_dir), date, build)
    ).drop("startdate")


def delayed_bus_count(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = OBSERVED_DATE,
    late_s: int = delays.LATE_S,
    build: str | None = None,
) -> DataFrame:
    """Count the bus stop visits, and their trips, that are off schedule according to the `late_s` threshold."""
    tables = InputTables(spark, data_dir)
    trips = (
        inputs.load_observed_trips(spark, build)
        if build
        else stage(inputs.observed_trips(tables).drop("line"))
    )
    return delays.count_delayed_buses(
        inputs.stop_delays(tables, date, trips), trips, tables["routes"], late_s
    )


def route_punctuality(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = OBSERVED_DATE,
    build: str | None = None,
) -> DataFrame:
    """Summarise delays by route and scheduled hour."""
    return delays.summarise_punctuality(
        stage(_load_stop_delays(InputTables(spark, data_dir), date, build))
    )


@temporary_stages()
def speed_diffs(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = OBSERVED_DATE,
    build: str | None = None,
    schedule_build: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compare observed and scheduled speed on every stop-to-stop path, writing the intermediate and final tables."""
    tables = InputTables(spark, data_dir)
    store = Store(spark, output)

    def write_observed_segments() -> DataFrame:
        visits = store.write("stop_delays", _load_stop_delays(tables, date, build))
        return store.write("rt_stop_segments", delays.build_stop_segments(visits))

    observed, scheduled = run_concurrently(
        spark, write_observed_segments, lambda: inputs.segments(tables, schedule_build)
    )
    return store.write(
        "speed_diffs", delays.compare_segment_speeds(observed, scheduled)
    ).drop("path")


def speed_diff_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = OBSERVED_DATE,
    width_kmh: int = BUCKET_KMH,
    build: str | None = None,
    schedule_build: str | None = None,
) -> DataFrame:
    """Build a histogram of paths by the difference between observed and scheduled speed."""
    observed, scheduled = run_concurrently(
        spark,
        lambda: stage(rt_stop_segments(spark, data_dir, date=date, build=build)),
        lambda: inputs.segments(InputTables(spark, data_dir), schedule_build),
    )
    return _speed_diff_histogram(
        delays.compare_segment_speeds(observed, scheduled), width_kmh
    )


def district_speed_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = OBSERVED_DATE,
    build: str | None = None,
    schedule_build: str | None = None,
) -> DataFrame:
    """Report where vehicles run slower than scheduled, by district and time of day."""
    tables = InputTables(spark, data_dir)
    districts, observed, scheduled = run_concurrently(
        spark,
        lambda: Districts.of(tables["map_layers"]),
        lambda: stage(rt_stop_segments(spark, data_dir, date=date, build=build)),
        lambda: inputs.segments(tables, schedule_build),
    )
    return districts.speed_gaps(scheduled, observed)


def trip_adherence(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = OBSERVED_DATE,
    build: str | None = None,
    schedule_build: str | None = None,
) -> DataFrame:
    """Compute each observed trip's start delay, end delay and deviation from its scheduled trajectory.

    Both builds are bucketed by trip, so their trajectories are joined without a shuffle.
    """
    tables = InputTables(spark, data_dir)
    observed, scheduled = run_concurrently(
        spark,
        lambda: (
            inputs.load_observed_trips(spark, build)
            if build
            else inputs.observed_trips(tables, date)
        ),
        lambda: inputs.scheduled_trips(tables, date, schedule_build),
    )
    return as_run.compute_schedule_adherence(
        inputs.filter_by_start_date(observed, date), scheduled
    )


@temporary_stages()
def observed_timetable_export(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = OBSERVED_DATE,
    build: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export a day's observed service as GTFS text files, and return the stop times read back from the export.

    Every trip with an observed stop is exported, with its other stop times shifted by the neighbouring delays. The
    output is a standalone feed that `timetable_import` loads with no rejected rows. A rerun overwrites it.
    """
    tables = InputTables(spark, data_dir)
    store = Store(spark, output)
    routes, stops = tables["routes"], tables["stops"]
    trips = tables["trips"].join(routes, "route_id", "semi")
    stop_times = stage(
        as_run.stop_times(
            stage(_load_stop_delays(tables, date, build)),
            trips,
            tables["stop_times"],
            stops,
        )
    )
    feed = as_run.build_gtfs_feed(
        stop_times, date, routes, trips, stops, tables["shapes"]
    )
    paths = {name: store.claim(f"{name}.txt") for name in feed}
    run_concurrently(
        spark,
        *(lambda name=name: write_csv_file(feed[name], paths[name]) for name in feed),
    )
    schema = "trip_id string, stop_sequence int, stop_id string, timepoint int, arrival_time string"
    exported = read_csv(spark, paths["stop_times"], schema).withColumnRenamed(
        "timepoint", "observed"
    )
    return store.write(
        "exported_stop_times", exported.withColumn("observed", exported.observed == 1)
    )


@temporary_stages()
def realtime_reports_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = OBSERVED_DATE,
    build: str | None = None,
    schedule_build: str | None = None,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the catalog tables of all delay and speed reports, and return the row count of each.

    Any build not provided is first created under the output directory. The trajectories are also exposed to SQL as
    `observed_trips`. Every run writes every report, so rerunning after an interruption completes the set.
    """
    tables = InputTables(spark, data_dir)
    store = Store(spark, output, **ZSTD_OPTIONS)
    realtime_dir = build or store.path("realtime_build")
    schedule_dir = schedule_build or store.path("schedule_build")
    districts, *_ = run_concurrently(
        spark,
        lambda: Districts.of(tables["map_layers"]),
        lambda: build or realtime_trips_build(spark, data_dir, output=realtime_dir),
        lambda: schedule_build
        or schedule_trips_build(spark, data_dir, date=date, output=schedule_dir),
    )
    trips = (
        Store(spark, realtime_dir)
        .current()
        .expose(inputs.OBSERVED_TRIPS_TABLE, database)
    )
    scheduled = inputs.segments(tables, schedule_dir)
    reports = {}

    def refresh(name: str, df: DataFrame) -> DataFrame:
        reports[name] = store.register(name, df, database)
        return reports[name]

    visits = stage(inputs.stop_delays(tables, date, trips))
    observed = refresh(
        "rt_stop_segments", delays.build_stop_segments(visits).drop("startdate")
    )
    differences, *_ = run_concurrently(
        spark,
        lambda: refresh(
            "speed_diffs", delays.compare_segment_speeds(observed, scheduled)
        ),
        lambda: refresh("stop_delays", visits.drop("startdate")),
        lambda: refresh(
            "delayed_bus_count",
            delays.count_delayed_buses(visits, trips, tables["routes"]),
        ),
        lambda: refresh("route_punctuality", delays.summarise_punctuality(visits)),
        lambda: refresh(
            "district_speed_gaps", districts.speed_gaps(scheduled, observed)
        ),
    )
    refresh("speed_diff_histogram", _speed_diff_histogram(differences, BUCKET_KMH))
    return union_all(
        reports[name].selectExpr(f"'{name}' AS report", "count(*) AS row_count")
        for name in sorted(reports)
    )


def _load_stop_delays(tables: InputTables, date: str, build: str | None) -> DataFrame:
    return inputs.stop_delays(
        tables, date, inputs.load_observed_trips(tables.spark, build) if build else None
    )


def _speed_diff_histogram(differences: DataFrame, width_kmh: int) -> DataFrame:
    return fixed_buckets(differences, "diff", width_kmh).toDF(
        "bucket_start", "speed_diff_range", "segment_count"
    )
