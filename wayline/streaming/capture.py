"""Streaming ingestion of the two live feeds from files that a poller writes to the data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayline.functions.clock import utc_date
from wayline.jobs.roads import clean_and_match_positions
from wayline.operators.frames import collect_aggregates, empty_frame
from wayline.plans import matching, polls
from wayline.plans.driven import Drives
from wayline.session import small_file_packing, run_concurrently
from wayline.sources import feed_messages, files
from wayline.sources.matched_files import MatchedFiles
from wayline.sources.scratch import stage, temporary_stages
from wayline.sources.store import Store
from wayline.sources.tables import SCHEMAS, InputTables, stream_files
from wayline.streaming.runner import MicroBatch, LiveTable, run_foreach_batch, run

MAX_SAVE_INTERVAL_S = 300

CAPTURED_POSITIONS = LiveTable(
    "captured_positions",
    """capture_id bigint, vehicle_id string, trip_id string, route_id string, longitude double, latitude double,
    fetch_time timestamp""",
    "capture_id",
    polls.unique_per_capture,
    clustered=True,
)
POLL_LOG = LiveTable(
    "poll_log",
    "poll_id bigint, capture_id bigint, fetch_time timestamp, good boolean, problem string, n_records int, date date",
    "date",
    lambda df: df.distinct(),
)


def position_capture(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every_s: int | None = None,
    duration_s: int | None = None,
) -> DataFrame:
    """Ingest polled positions into one Parquet partition per capture, deduplicated to their earliest fetch time.

    Every poll is logged in `poll_log`, with the error for failed or malformed ones. Both tables end up the same
    regardless of late or duplicate delivery.
    """
    store = Store(spark, output)
    stream_df = InputTables(spark, data_dir).stream("position_polls")
    run_foreach_batch(
        stream_df,
        _write_capture_batch,
        store,
        CAPTURED_POSITIONS.name,
        every_s,
        duration_s,
        [CAPTURED_POSITIONS, POLL_LOG],
    )
    with small_file_packing(spark):
        captured_df = CAPTURED_POSITIONS.read(store)
        log_df = POLL_LOG.read(store)
        metrics = collect_aggregates(
            log_df,
            problem_polls="count(problem)",
            original_records="coalesce(sum(n_records), 0)",
        )
        store.report("position_capture", **metrics, unique_records=captured_df.count())
    return captured_df


def _write_capture_batch(batch: MicroBatch) -> None:
    parsed_df = stage(polls.parse_polls(batch.rows))
    positions_df = polls.unique_per_capture(polls.extract_positions(parsed_df))
    log_df = polls.log(parsed_df).withColumn("date", utc_date("fetch_time"))
    spark = batch.store.spark
    run_concurrently(
        spark,
        lambda: CAPTURED_POSITIONS.append(batch, positions_df),
        lambda: POLL_LOG.append(batch, log_df),
    )


@temporary_stages()
def capture_to_match(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every_s: int | None = None,
    duration_s: int | None = None,
) -> DataFrame:
    """Ingest polls until the stream stops, map-match each stored capture independently, and summarize each track.

    Matched positions, driven lines and failed points are written partitioned by capture, for
    `realtime_trips_build` and `match_error_report`.
    """
    store = Store(spark, output)
    captured_df = position_capture(
        spark, data_dir, output=store.folder, every_s=every_s, duration_s=duration_s
    )
    # Prefix the vehicle ID with the capture ID so that no track spans captures and one matcher run handles them all.
    prefixed_vehicle_id = F.expr("concat(capture_id, coalesce(':' || vehicle_id, ''))")
    # Stage the positions to avoid reopening the many per-capture files on every pass.
    with small_file_packing(spark):
        positions_df = stage(captured_df.withColumn("vehicle_id", prefixed_vehicle_id))
    result = clean_and_match_positions(
        InputTables(spark, data_dir), positions_df
    ).staged()
    drives = Drives.of(result)
    exports = MatchedFiles(store, apart_by=["capture_id"])
    track_summary_df, *_ = run_concurrently(
        spark,
        lambda: store.write(
            "matched_tracks",
            _split_capture_id_prefix(matching.accounts(positions_df, result.points)),
        ),
        lambda: exports.write_shapes(_split_capture_id_prefix(drives.lines())),
        lambda: exports.write_positions(_split_capture_id_prefix(drives.fixes())),
        lambda: exports.write_errors(
            _split_capture_id_prefix(matching.failed_points(result.points))
        ),
    )
    return track_summary_df


def _split_capture_id_prefix(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "bigint(substring_index(vehicle_id, ':', 1)) AS capture_id",
        "get(split(vehicle_id, ':', 2), 1) AS vehicle_id",
        "* EXCEPT (vehicle_id)",
    )


def feed_capture(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_name: str = "vehicle_feed",
    output: str | None = None,
    every_s: int | None = None,
    duration_s: int | None = None,
) -> DataFrame:
    """Ingest the nested feed unchanged into `feed_name`, and return its activity per five-minute window.

    Writes are append-only and the sink's metadata log commits files exactly once, so partial output needs no cleanup.
    """
    _validate_save_interval(every_s)
    tables = InputTables(spark, data_dir)
    store = Store(spark, output)
    entities_df = tables.stream("feed_entities")
    path = store.table_path(feed_name)
    writer = (
        entities_df.withColumn("date", utc_date("fetch_time"))
        .writeStream.format("parquet")
        .partitionBy("date")
    )
    run(writer.option("path", path), store, feed_name, every_s, duration_s)
    return polls.aggregate_feed_activity(
        tables.read("feed_entities", path), MAX_SAVE_INTERVAL_S
    )


def feed_message_capture(
    spark: SparkSession,
    message_dir: str,
    *,
    feed_name: str = "vehicle_feed",
    output: str | None = None,
    every_s: int | None = None,
    duration_s: int | None = None,
) -> DataFrame:
    """Parse raw feed messages into an entity table for `feed_convert`, and return the flattened entities.

    `message_dir` contains Parquet files with `fetch_time` and a JSON `message`. Malformed messages are quarantined
    unchanged in `<feed name>_unreadable` and returned with the `outcome` 'unreadable'.
    """
    _validate_save_interval(every_s)
    store = Store(spark, output)
    quarantine_table = f"{feed_name}_unreadable"

    def write_batch(batch: MicroBatch) -> None:
        parsed_df = stage(feed_messages.parse_messages(batch.rows))
        batch.log(feed_name, feed_messages.explode_entities(parsed_df))
        batch.log(quarantine_table, feed_messages.get_malformed_messages(parsed_df))

    def read_or_empty(name: str, schema: str) -> DataFrame:
        if not files.exists(spark, store.table_path(name)):
            return empty_frame(spark, StructType.fromDDL(schema))
        return spark.read.schema(schema).parquet(store.table_path(name))

    messages_df = stream_files(spark, message_dir, feed_messages.RAW_SCHEMA)
    run_foreach_batch(messages_df, write_batch, store, feed_name, every_s, duration_s)
    entities_df = polls.flatten_entities(
        read_or_empty(feed_name, SCHEMAS["feed_entities"])
    ).selectExpr("'stored' AS outcome", "*")
    malformed_df = read_or_empty(quarantine_table, feed_messages.RAW_SCHEMA).selectExpr(
        "'unreadable' AS outcome", "fetch_time"
    )
    return entities_df.unionByName(malformed_df, allowMissingColumns=True)


def _validate_save_interval(every_s: int | None) -> None:
    if every_s and every_s > MAX_SAVE_INTERVAL_S:
        raise ValueError(
            f"The feed must be saved at least every {MAX_SAVE_INTERVAL_S} s"
        )
