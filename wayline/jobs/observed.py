"""Jobs for each step of building observed trajectories from map-matched tracks."""

from pyspark.sql import DataFrame, SparkSession

from wayline.jobs import inputs
from wayline.jobs.replies import write_tracks
from wayline.operators.frames import collect_aggregates
from wayline.plans import observed, quality, replies
from wayline.session import run_concurrently
from wayline.sources.files import ZSTD_OPTIONS
from wayline.sources.matched_files import MatchedFiles
from wayline.sources.scratch import stage, temporary_stages
from wayline.sources.store import Store
from wayline.sources.tables import InputTables


def rt_point_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each matched position's fractional distance along its matched line."""
    return observed.compute_point_fractions(
        inputs.matched_tracks(InputTables(spark, data_dir))
    )


def rt_vertex_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's fractional distance along its matched line."""
    return observed.compute_vertex_fractions(
        inputs.matched_tracks(InputTables(spark, data_dir))
    )


def rt_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair consecutive matched positions into timed legs along the matched line."""
    return observed.build_legs(inputs.matched_tracks(InputTables(spark, data_dir)))


def rt_vertex_times(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Interpolate and write the time at which the vehicle passed each vertex of its matched line."""
    vertex_times_df = observed.interpolate_vertex_times(
        inputs.matched_tracks(InputTables(spark, data_dir))
    )
    return Store(spark, output).write("rt_vertex_times", vertex_times_df)


def rt_valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge measured positions and interpolated vertices into clean sequences with strictly increasing timestamps."""
    return observed.build_valid_points(
        inputs.matched_tracks(InputTables(spark, data_dir))
    )


def rt_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed trips that produce no trajectory because they are stationary or self-intersecting."""
    return observed.get_rejected_trips(
        inputs.judged_trips(InputTables(spark, data_dir))
    )


@temporary_stages()
def realtime_trips_build(
    spark: SparkSession,
    data_dir: str,
    *,
    matched: str | None = None,
    capture: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load matched positions and lines, write one trajectory per observed trip and date, and return their instants.

    `matched` is the output directory of `match_export`, `map_match_lines` or `capture_to_match`, and `capture`
    optionally selects one capture from it. If `matched` is omitted, the CSV files are first generated from the matcher
    replies. The tables are published atomically as one release (see `Store.current`), so readers never see a mix of
    old and new tables.
    """
    store, matched_files = Store(spark, output, **ZSTD_OPTIONS), MatchedFiles(
        Store(spark, matched)
    )
    if not matched:
        requests_df = stage(
            inputs.load_matcher_requests(InputTables(spark, data_dir)), **ZSTD_OPTIONS
        )
        matched_files = MatchedFiles(
            matched_files.store,
            **collect_aggregates(
                requests_df, n_positions="coalesce(sum(size(points.lon)), 0)"
            ),
        )
        write_tracks(matched_files, replies.build_matched_tracks(requests_df))
    with store.release() as release:
        points_df, lines_df = run_concurrently(
            spark,
            lambda: release.write(
                "matched_positions", matched_files.read_positions(capture)
            ),
            lambda: release.write("matched_shapes", matched_files.read_shapes(capture)),
        )
        trip_sizes = observed.estimate_trip_sizes(points_df, lines_df)
        validated_df = observed.validate_trips(
            observed.build_valid_points(observed.assemble_tracks(points_df, lines_df)),
            trip_sizes,
        )
        trips_df = release.write_bucketed(
            inputs.OBSERVED_TRIPS_TABLE, observed.trajectories(validated_df), "trip_id"
        )
        duplicate_keys_df = release.write(
            "trips_on_two_routes",
            quality.repeated_keys(trips_df, ["trip_id", "startdate"]),
        )
        release.report(
            "realtime_trips_build", trips_on_two_routes=duplicate_keys_df.count()
        )
    return observed.explode_instants(trips_df)


def simplified_trajectories(
    spark: SparkSession, data_dir: str, *, tolerance_m: float = 10.0
) -> DataFrame:
    """Simplify the observed trajectories, keeping each within `tolerance_m` of the original at all times."""
    return observed.simplify_trajectories(
        inputs.observed_trips(InputTables(spark, data_dir)), tolerance_m
    )
