"""Jobs for road network analysis and map matching without an external service."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions import wkt
from wayline.functions.projection import WGS84_SRID
from wayline.jobs import inputs
from wayline.operators.chains import BLOCK_STEPS
from wayline.operators.frames import collect_aggregates
from wayline.plans import delays, driven, matching, observed, roads, tracks
from wayline.plans.driven import Drives
from wayline.plans.matching import Matching
from wayline.plans.positions import TRACK_KEY
from wayline.plans.replies import MATCHED
from wayline.plans.roads import RoadFinder, RoadNetwork
from wayline.session import temporary_shuffles, run_concurrently
from wayline.sources.files import ZSTD_OPTIONS
from wayline.sources.matched_files import (
    SHAPE_FEATURES_FILE,
    TRIP_FEATURES_FILE,
    MatchedFiles,
)
from wayline.sources.scratch import (
    delete_staged,
    stage,
    stage_and_clean_up,
    temporary_stages,
)
from wayline.sources.store import Store
from wayline.sources.tables import InputTables


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the road network. No route exists between different components."""
    return RoadNetwork.of(InputTables(spark, data_dir)["map_layers"]).components()


def road_candidates(
    spark: SparkSession, data_dir: str, *, radius_m: float = roads.SEARCH_RADIUS_M
) -> DataFrame:
    """Find all candidate roads within the search radius of each recorded location."""
    tables = InputTables(spark, data_dir)
    return roads.place_candidates(
        tables["vehicle_positions"], _build_road_finder(tables, radius_m)
    )


def leg_road_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest legal driving distance between consecutive track points, snapped to their nearest roads."""
    tables = InputTables(spark, data_dir)
    points, finder = run_concurrently(
        spark, lambda: inputs.kept_points(tables), lambda: _build_road_finder(tables)
    )
    return roads.leg_distances(points, finder, tables["vehicle_positions"].count())


@temporary_stages()
def map_match(
    spark: SparkSession,
    data_dir: str,
    *,
    positions: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Map-match the tracks in `data_dir`, or in a separate `positions` file, and log those that fail.

    Writes the matched locations as CSV, and the matched tracks and the points of failed tracks as GeoJSON.
    """
    tables = InputTables(spark, data_dir)
    store = Store(spark, output, **ZSTD_OPTIONS)
    raw_positions = inputs.load_positions_for_sort(tables, positions)
    result = clean_and_match_positions(tables, raw_positions)
    exports = MatchedFiles(store, n_positions=result.n_points)
    snapped = store.write(
        "snapped_points", matching.snapped_points(result.points).drop("snap")
    )
    n_discarded, totals, *_ = run_concurrently(
        spark,
        lambda: tracks.count_discarded(raw_positions, snapped),
        lambda: collect_aggregates(
            result.tracks,
            matched_trips=f"count(DISTINCT if(status = '{MATCHED}', trip_id, NULL))",
            failed_tracks=f"count_if(status != '{MATCHED}')",
        ),
        lambda: exports.write_positions(matching.unique_places(snapped)),
        lambda: exports.write_line_features(
            TRIP_FEATURES_FILE, matching.track_lines(snapped)
        ),
        lambda: exports.write_errors(matching.failed_points(snapped)),
    )
    store.report("map_match", **totals, discarded_points=n_discarded)
    return snapped.select(
        *TRACK_KEY,
        "point_no",
        "fetch_time",
        "status",
        "road_id",
        "matched_lon",
        "matched_lat",
        "offset_m",
    )


def map_match_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    positions: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Reconstruct the full road geometry of each matched track and write it as CSV and GeoJSON.

    Returns one row per contiguous part of a track, with its first and last point, length and WKT geometry. Also writes
    the timestamped positions along each part and the failed points, as input for `realtime_trips_build`.
    """
    tables = InputTables(spark, data_dir)
    result = clean_and_match_positions(
        tables, inputs.load_positions_for_sort(tables, positions)
    ).staged()
    drives = Drives.of(result)
    exports = MatchedFiles(Store(spark, output), n_positions=result.n_points)
    lines = stage(drives.lines(), **ZSTD_OPTIONS)
    run_concurrently(
        spark,
        lambda: exports.write_shapes(lines),
        lambda: exports.write_line_features(SHAPE_FEATURES_FILE, lines),
        lambda: exports.write_positions(drives.fixes()),
        lambda: exports.write_errors(matching.failed_points(result.points)),
    )
    wkt_lines = lines.withColumns(
        {"n_vertices": F.size("line"), "geometry": wkt.linestring("line", WGS84_SRID)}
    )
    return wkt_lines.drop("line", "request_id")


def road_speeds(
    spark: SparkSession, data_dir: str, *, longest_s: float = driven.LONGEST_LEG_S
) -> DataFrame:
    """Compute the speed of matched vehicles per road and time-of-day period to find congested streets."""
    tables = InputTables(spark, data_dir)

    def compute_speeds() -> DataFrame:
        return _materialize_drives(
            clean_and_match_positions(tables, tables.by_rows("vehicle_positions"))
        ).road_speeds(longest_s)

    road_names = tables["map_layers"].selectExpr(
        "feature_id AS road_id", "feature_name AS road_name"
    )
    with temporary_shuffles(spark):
        speeds_df = stage_and_clean_up(compute_speeds).join(road_names, "road_id")
    return speeds_df.select(
        "road_id", "hour_from", "road_name", "distance_m", "duration_s", "speed_kmh"
    )


@temporary_stages()
def positions_to_delays(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute stop delays and speed differences from raw positions with the built-in matcher, and return the delays.

    Processes all recorded days, and the report accounts for every track and matched fix. Every stage is checkpointed:
    a rerun with the same output directory recomputes only the stages that are incomplete or whose input files changed.
    """
    tables = InputTables(spark, data_dir)
    store = Store(spark, output, **ZSTD_OPTIONS)
    positions_version = tables.version("vehicle_positions")
    matching_version = tables.version("vehicle_positions", "map_layers")
    delays_version = matching_version + tables.version(
        "trips", "stop_times", "stops", "shapes", "service_calendar"
    )
    get_schedule = cache(lambda: inputs.schedule(tables))

    @cache
    def get_matching() -> Matching:
        checkpoint_points = partial(store.resume, "kept_points", positions_version)
        return clean_and_match_positions(
            tables, tables.by_rows("vehicle_positions"), checkpoint_points
        )

    def build_validated_trips() -> DataFrame:
        points = observed.assign_service_days(fixes, lines, get_schedule().trips)
        return observed.validate_trips(
            points, observed.estimate_trip_sizes(fixes, lines)
        )

    def build_stop_delays() -> DataFrame:
        dates = inputs.load_service_dates(tables)
        return delays.compute_stop_delays(
            observed.trajectories(validated_trips),
            get_schedule().trips,
            dates,
            tables["stops"],
        )

    def build_speed_diffs() -> DataFrame:
        return delays.compare_segment_speeds(
            delays.build_stop_segments(stop_delays), get_schedule().segments()
        )

    get_drives = cache(lambda: _materialize_drives(get_matching()))
    with temporary_shuffles(spark):
        with temporary_stages():
            track_statuses = store.resume(
                "matched_tracks", matching_version, lambda: get_matching().tracks
            )
            lines = store.resume(
                "driven_lines", matching_version, lambda: get_drives().lines()
            )
            fixes = store.resume(
                "driven_fixes", matching_version, lambda: get_drives().fixes()
            )
        validated_trips, match_metrics = run_concurrently(
            spark,
            lambda: store.resume("judged_trips", delays_version, build_validated_trips),
            lambda: driven.accounts(track_statuses, fixes, lines),
        )
        stop_delays = store.resume("stop_delays", delays_version, build_stop_delays)
        store.resume("speed_diffs", delays_version, build_speed_diffs)
    store.report(
        "positions_to_delays",
        **match_metrics,
        **collect_aggregates(
            validated_trips, trips="count(*)", rejected_trips="count(reason)"
        ),
    )
    return stop_delays.withColumnRenamed("startdate", "service_date")


def _materialize_drives(result: Matching) -> Drives:
    """Build drives when matched points are not needed. Each intermediate table is deleted once the next is staged."""
    staged_legs = result.only_legs().staged()
    drives = Drives.of(staged_legs)
    delete_staged(*staged_legs.workings)
    return drives


def _build_road_finder(
    tables: InputTables, radius_m: float = roads.SEARCH_RADIUS_M
) -> RoadFinder:
    return RoadFinder.of(tables.spread("map_layers"), radius_m)


def clean_and_match_positions(
    tables: InputTables,
    positions: DataFrame,
    keep: Callable[[Callable[[], DataFrame]], DataFrame] = lambda clean: clean(),
) -> Matching:
    """Clean the positions and index the roads concurrently, then run map matching. `keep` wraps the cleaning
    function, so it can checkpoint the cleaned points or load them from an existing checkpoint.
    """
    get_clean_points = partial(
        keep, lambda: tracks.kept_points(tracks.screened(positions))
    )
    points, finder, n_rows = run_concurrently(
        tables.spark,
        get_clean_points,
        lambda: _build_road_finder(tables),
        positions.count,
    )
    return matching.match(points, finder, BLOCK_STEPS, n_rows)
