"""Observed trajectories, updated incrementally from the stream of matcher replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.clock import DAY_S, utc_date
from wayline.plans import observed, replies, schedule
from wayline.plans.observed import TRIP_DAY_KEYS
from wayline.session import get_parallelism, run_concurrently
from wayline.sources import files
from wayline.sources.scratch import stage
from wayline.sources.store import Store
from wayline.sources.tables import InputTables
from wayline.streaming.runner import (
    MicroBatch,
    LiveTable,
    make_latest_resolver,
    with_running_aggregates,
)

# An invalid trip gets a tombstone row with a null trajectory, which supersedes its earlier versions.
OBSERVED_TRIPS = LiveTable(
    "observed_trips",
    """trip_id string, route_id string, startdate date, start_time timestamp, batch bigint,
    trajectory array<struct<x: double, y: double, t_s: double>>, line array<struct<lon: double, lat: double>>""",
    "startdate",
    make_latest_resolver(*TRIP_DAY_KEYS),
)


def stream_realtime_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every_s: int | None = None,
    memory_s: int = DAY_S,
) -> DataFrame:
    """Upsert one trajectory per observed trip and date as replies arrive, and return a summary of each.

    Each batch rebuilds its trips from all their replies so far, so a second vehicle can extend a trajectory or make it
    self-intersect, which removes it. The state store tracks which batches contained each trip's replies, so only their
    points are reread. A date's state expires `memory_s` seconds after the date ends; later replies are merged with all
    stored points for that date, giving the same result. Replies that failed to match are logged in
    `failed_replies`.
    """
    stream_df = InputTables(spark, data_dir).stream("matcher_replies")
    stream_df = stream_df.withColumn(
        "batch_ms", F.expr("unix_millis(current_timestamp())")
    )
    combined_df = with_running_aggregates(
        stream_df, collect_trip_batches(stream_df, memory_s)
    )
    trips_df = OBSERVED_TRIPS.follow(
        combined_df, Store(spark, output), every_s, changes=_rebuild_trajectories
    )
    return schedule.summarize_trajectories(
        trips_df.filter("trajectory IS NOT NULL"), *TRIP_DAY_KEYS
    )


def collect_trip_batches(stream_df: DataFrame, memory_s: int) -> DataFrame:
    """Return each trip's `startdate` and the `batches` containing its points. State expires one date at a time."""
    times_df = stream_df.selectExpr(
        "trip_id", "route_id", "batch_ms", "explode(points.fetch_time) AS time"
    ).dropna()
    by_trip_day = times_df.withWatermark("time", f"{memory_s} seconds").groupBy(
        "trip_id", "route_id", F.window("time", "1 day")
    )
    trip_batches_df = by_trip_day.agg(
        F.expr("collect_set(batch_ms) AS batches")
    ).selectExpr("window.start AS midnight", "batches")
    return trip_batches_df.select(utc_date("midnight").alias("startdate"), "batches")


def _rebuild_trajectories(batch: MicroBatch) -> DataFrame:
    store, spark, (replies_df, trip_batches_df) = (
        batch.store,
        batch.store.spark,
        batch.rows_and_tallies(),
    )

    def get_points_path(batch_ms: int) -> str:
        return f"{store.table_path('valid_points')}/batch_ms={batch_ms}"

    def get_marker_dir(date: str) -> str:
        """Return the folder with an empty marker file for each batch that contained points for the date."""
        return store.path(f"valid_points.dates/{date}")

    current_batch_ms = replies_df.selectExpr("coalesce(max(batch_ms), 0)").first()[0]
    requests_df = stage(
        replies.parse_replies(replies_df.repartition(get_parallelism(spark)))
    )
    failed_df = (
        replies.get_request_outcomes(requests_df)
        .filter(f"outcome != '{replies.MATCHED}'")
        .drop("n_positions", "n_vertices")
    )
    points_df = observed.build_valid_points(replies.build_matched_tracks(requests_df))
    batches_in_state, *_ = run_concurrently(
        spark,
        lambda: trip_batches_df.selectExpr("string(startdate)", "explode(batches)")
        .distinct()
        .collect(),
        lambda: points_df.write.parquet(get_points_path(current_batch_ms), "overwrite"),
        lambda: batch.log("failed_replies", failed_df),
    )
    read_points = spark.read.schema(points_df.schema).parquet
    changed_trips_df = (
        read_points(get_points_path(current_batch_ms)).select(TRIP_DAY_KEYS).distinct()
    )
    dates = {
        row[0]
        for row in read_points(get_points_path(current_batch_ms))
        .selectExpr("string(startdate)")
        .distinct()
        .collect()
    }
    for date in dates:
        files.write_text(spark, f"{get_marker_dir(date)}/{current_batch_ms}")

    batches_to_read = {
        current_batch_ms,
        *(batch_ms for _, batch_ms in batches_in_state),
    }
    for expired_date in dates - {date for date, _ in batches_in_state}:
        batches_to_read.update(
            map(int, files.names(spark, get_marker_dir(expired_date)))
        )
    affected_points_df = read_points(*map(get_points_path, batches_to_read)).join(
        changed_trips_df, TRIP_DAY_KEYS, "semi"
    )
    validated_df = stage(observed.validate_trips(affected_points_df))
    invalid_df = observed.get_rejected_trips(validated_df).select(TRIP_DAY_KEYS)
    return observed.trajectories(validated_df).unionByName(
        invalid_df, allowMissingColumns=True
    )
