"""Jobs that flatten, archive and clean recorded vehicle positions."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.projection import to_plane_if_valid
from wayline.jobs import inputs
from wayline.operators.frames import collect_aggregates, min_row_per_key
from wayline.operators.ordering import sort_globally, with_row_numbers
from wayline.plans import assignment, bunching, polls, positions, shapes, tracks
from wayline.plans.positions import TRACK_KEY
from wayline.plans.province import GRID_CELL_SIZE_M
from wayline.plans.schedule import Schedule
from wayline.session import run_concurrently, wide_shuffles
from wayline.sources import capture_files, feed_messages, files, geojson
from wayline.sources.scratch import stage, temporary_stages
from wayline.sources.store import Store
from wayline.sources.tables import InputTables


def poll_positions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Flatten the position service's JSON responses into one row per vehicle, and log failed or truncated polls."""
    store = Store(spark, output)
    parsed_df = stage(inputs.load_parsed_polls(InputTables(spark, data_dir)))
    errors_df = store.write(
        "poll_problems", polls.log(parsed_df).filter("problem IS NOT NULL")
    )
    store.report(
        "poll_positions",
        **collect_aggregates(
            errors_df, failed="count_if(NOT good)", cut_short="count_if(good)"
        ),
    )
    return polls.extract_positions(parsed_df.dropDuplicates(["poll_id"]))


def capture_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the polls, failures, raw records and unique records for each recorder run."""
    parsed_df = stage(inputs.load_parsed_polls(InputTables(spark, data_dir)))
    return polls.summarize_captures(
        polls.log(parsed_df),
        polls.unique_per_capture(polls.extract_positions(parsed_df)),
    )


def capture_files_import(
    spark: SparkSession, capture_dir: str, *, output: str | None = None
) -> DataFrame:
    """Import legacy recorders' Parquet files into `vehicle_positions` and `feed_entities`, and return their rows.

    The directory may mix flat position files with string timestamps and nested camelCase feed files. If a file matches
    neither schema or lacks its timestamp, the job fails before writing anything.
    """
    store = Store(spark, output)
    capture_tables = capture_files.read_capture_files(spark, capture_dir)
    positions_df, entities_df = run_concurrently(
        spark,
        *(
            lambda name=name: store.write(name, capture_tables[name])
            for name in capture_tables
        ),
    )
    tagged_positions_df = positions_df.selectExpr(
        "'positions' AS layout",
        "fetch_time",
        *positions.POSITION_KEY,
        "NULL AS position_time",
    )
    return tagged_positions_df.unionByName(
        polls.flatten_entities(entities_df).selectExpr("'feed' AS layout", "*"),
        allowMissingColumns=True,
    )


def vehicle_feed_flatten(spark: SparkSession, message_dir: str) -> DataFrame:
    """Flatten an archive of raw feed messages into one row per entity, in a single pass with no writes.

    `message_dir` holds Parquet files with `fetch_time` and a JSON `message` column. Malformed messages are skipped.
    """
    messages_df = spark.read.schema(feed_messages.RAW_SCHEMA).parquet(message_dir)
    return polls.flatten_entities(
        feed_messages.explode_entities(feed_messages.parse_messages(messages_df))
    )


def feed_convert(
    spark: SparkSession,
    data_dir: str,
    *,
    capture: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Flatten the nested feed into a positions table, reading from the `capture` path if given."""
    entities_df = inputs.load_recorded_table(
        InputTables(spark, data_dir), "feed_entities", capture
    )
    return Store(spark, output).write(
        "feed_positions", polls.extract_feed_positions(entities_df)
    )


def positions_dedup(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate positions that differ only in time, keeping the earliest. The table name includes the run time."""
    store = Store(spark, output)
    table_name = f"unique_positions_{datetime.datetime.now(datetime.UTC):%Y%m%d_%H%M%S}"
    deduplicated_df = store.write(
        table_name,
        positions.deduplicate_positions(
            InputTables(spark, data_dir)["vehicle_positions"]
        ),
    )
    store.report(
        table_name,
        **collect_aggregates(
            deduplicated_df,
            original_records="coalesce(sum(n_records), 0)",
            unique_records="count(*)",
        ),
    )
    return deduplicated_df


def positions_time_ordered(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export all positions for replay and return them with row numbers. File name order matches time order."""
    sorted_df = sort_globally(
        InputTables(spark, data_dir)["vehicle_positions"], ["fetch_time"]
    )
    return with_row_numbers(
        Store(spark, output).write("positions_time_ordered", sorted_df)
    )


def position_markers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the valid positions as GeoJSON points, coloured by trip and labelled, to inspect a capture on a map."""
    positions_df = InputTables(spark, data_dir)["vehicle_positions"]
    markers_df = positions.build_map_markers(positions_df)
    write_options = files.get_text_write_options(spark, positions_df.count())
    property_cols = markers_df.drop("longitude", "latitude").columns
    geojson.write_points(
        markers_df,
        property_cols,
        Store(spark, output).claim("position_markers.geojsonl"),
        **write_options,
    )
    return markers_df


def positions_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add projected coordinates in metres to every position with a valid longitude and latitude."""
    return to_plane_if_valid(InputTables(spark, data_dir)["vehicle_positions"])


@temporary_stages()
def positions_archive_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: Sequence[str] = ("positions", "polls", "feed"),
    output: str | None = None,
) -> DataFrame:
    """Merge the position sources sequentially into a date-partitioned archive, and return the archive.

    Positions are deduplicated per date, keeping the record from the source that saw it first. Loads are idempotent and
    order-independent, and each overwrites only the date partitions present in its source.
    """
    tables = InputTables(spark, data_dir)
    sources = {
        "positions": positions.build_archive_records(
            tables["vehicle_positions"], "positions"
        ),
        "polls": positions.build_archive_records(
            polls.extract_positions(inputs.load_parsed_polls(tables)), "polls"
        ),
        "feed": positions.build_archive_records(
            polls.extract_feed_positions(tables["feed_entities"]),
            "feed",
            "position_time",
        ),
    }
    archive = Store(spark, output).partitioned(
        "positions_archive", sources["positions"].schema, "position_date"
    )
    for source_name in loads:
        archive.merge(
            sources[source_name],
            lambda df: min_row_per_key(
                df, ["position_date", *positions.POSITION_KEY], ["first_seen", "origin"]
            ),
        )
    return archive.read()


def position_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, duration and speed between consecutive raw positions for each vehicle and trip."""
    return tracks.compute_legs(
        InputTables(spark, data_dir).by_rows("vehicle_positions")
    )


@temporary_stages()
def match_prepare(
    spark: SparkSession,
    data_dir: str,
    *,
    jump_m: float = tracks.JUMP_THRESHOLD_M,
    output: str | None = None,
) -> DataFrame:
    """Clean tracks for map matching by dropping GPS jumps from the last accepted point, and report the drop count."""
    store = Store(spark, output)
    raw_df = InputTables(spark, data_dir).by_rows("vehicle_positions")
    cleaned_df = store.write(
        "kept_points", tracks.kept_points(tracks.screened(raw_df, jump_m))
    )
    store.report(
        "match_prepare", discarded_points=tracks.count_discarded(raw_df, cleaned_df)
    )
    return cleaned_df.drop("copies")


def discarded_points(
    spark: SparkSession, data_dir: str, *, jump_m: float = tracks.JUMP_THRESHOLD_M
) -> DataFrame:
    """Count the raw positions that cleaning keeps and drops for each track."""
    return tracks.accounts(
        InputTables(spark, data_dir).by_rows("vehicle_positions"), jump_m
    )


def route_deviation(
    spark: SparkSession, data_dir: str, *, off_route_m: float = 100.0
) -> DataFrame:
    """Compute each vehicle's deviation from its trip's planned shape to detect diversions."""
    tables = InputTables(spark, data_dir)
    return tracks.compute_route_deviation(
        inputs.kept_points(tables),
        tables["trips"],
        shapes.lines(tables["shapes"]),
        off_route_m,
    )


def vehicle_bunching(
    spark: SparkSession, data_dir: str, *, limit_m: float = 200.0
) -> DataFrame:
    """Compute bunching rates between vehicles on different trips, by route and hour."""
    tables = InputTables(spark, data_dir)
    return bunching.compute_bunching_rates(
        tables["vehicle_positions"], tables["trips"], limit_m
    )


def approx_grid_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of vehicles and trips per 1 km grid cell and day."""
    return positions.aggregate_grid_activity(
        InputTables(spark, data_dir)["vehicle_positions"], GRID_CELL_SIZE_M
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of observed speed by route and time of day."""
    legs_df = position_legs(spark, data_dir)
    # Each task sees only a few legs for most routes, so its partial sketches still hold nearly every speed value when
    # they are shuffled and merged.
    with wide_shuffles(
        spark, InputTables(spark, data_dir)["vehicle_positions"].count()
    ):
        return stage(tracks.estimate_speed_quantiles(legs_df))


@temporary_stages()
def feature_collection_import(
    spark: SparkSession, path: str, *, output: str | None = None
) -> DataFrame:
    """Import a GeoJSON FeatureCollection of vehicle points, such as map-matching errors, into the `features` table.

    The file is read in parallel regardless of its size and formatting. Properties other than the IDs and `fetch_time`
    become additional columns. The job fails if the file is truncated or is not a FeatureCollection.
    """
    points_df = geojson.read_point_collection(spark, path, TRACK_KEY, ["fetch_time"])
    return Store(spark, output, **files.ZSTD_OPTIONS).write("features", points_df)


def unknown_trip_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the most likely scheduled trip for vehicles whose trip ID is missing or not in the timetable.

    A run is a cleaned track on one local date. Among the trips on its route that overlap it in time, each run is
    assigned the one with the smallest mean time-synchronized distance.
    """
    tables = InputTables(spark, data_dir)
    unmatched_df = assignment.filter_unmatched_positions(
        tables["vehicle_positions"], tables["trips"]
    )
    run_blocks_df = stage(
        assignment.build_run_blocks(
            tracks.kept_points(tracks.screened(stage(unmatched_df)))
        )
    )
    candidates_df = stage(
        assignment.find_candidate_trips(
            run_blocks_df,
            tables["trips"],
            tables["routes"],
            inputs.load_service_dates(tables),
        )
    )
    trip_schedule = Schedule.of(
        inputs.load_trip_stop_times(tables, among=candidates_df),
        tables["stops"],
        tables["shapes"],
    )
    # A trajectory is identical on every service date, so build it for one date only.
    first_dates_df = candidates_df.groupBy("service_id").agg(
        F.min("service_date").alias("service_date")
    )
    return assignment.find_nearest_trips(
        run_blocks_df,
        candidates_df,
        trip_schedule.trajectories(first_dates_df).select("trip_id", "trajectory"),
    )
