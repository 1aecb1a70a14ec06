"""Parse and summarize raw position service responses and realtime feed entities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.clock import time_bucket_start
from wayline.functions.documents import parse_json_object, number_sql
from wayline.operators.frames import let
from wayline.plans.positions import POSITION_KEY

POLL_PAYLOAD_SCHEMA = """features: array<struct<
    geometry: struct<coordinates: array<variant>>,
    properties: struct<gtfs_route_short_name: string, gtfs_trip_id: string, vehicle_id: string>>>"""

MIN_HTTP_ERROR_STATUS = 400
_POLL_COLUMNS = ["poll_id", "capture_id", "fetch_time"]
_POSITION_TIME_SQL = r"""timestamp_seconds(try_cast(regexp_extract(vehicle.timestamp, r'\A[0-9]{1,10}\z', 0) AS BIGINT))
    AS position_time"""


def parse_polls(polls: DataFrame) -> DataFrame:
    """Parse each delivery of a poll into a success flag (`good`), valid `features` and an optional `problem`.

    The feature list is truncated at the first feature that lacks properties or two numeric coordinates.
    """
    lon_sql, lat_sql = (number_sql(f"get(f.geometry.coordinates, {i})") for i in (0, 1))
    feature_sql = f"""struct(
        i + 1 AS feature_no, {lon_sql} AS longitude, {lat_sql} AS latitude, f.properties.gtfs_route_short_name AS route_id,
        f.properties.gtfs_trip_id AS trip_id, f.properties.vehicle_id, f.properties IS NULL AS bare)"""
    invalid_features_sql = (
        "filter(listed, f -> f.bare OR f.longitude IS NULL OR f.latitude IS NULL)"
    )
    parsed = let(
        polls,
        body=F.when(
            F.expr(f"status_code < {MIN_HTTP_ERROR_STATUS}"),
            parse_json_object("payload", POLL_PAYLOAD_SCHEMA),
        ),
    ).drop("payload")
    parsed = let(
        parsed.selectExpr("*", "body IS NOT NULL AS good"),
        listed=f"coalesce(transform(body.features, (f, i) -> {feature_sql}), array())",
        features=f"slice(listed, 1, coalesce(get({invalid_features_sql}, 0).feature_no - 1, size(listed)))",
    )
    problem_sql = f"""CASE
        WHEN status_code IS NULL THEN 'no answer'
        WHEN status_code >= {MIN_HTTP_ERROR_STATUS} THEN concat('status ', status_code)
        WHEN NOT good THEN 'unreadable'
        WHEN size(features) < size(listed) THEN concat('cut short at feature ', size(features) + 1) END"""
    return parsed.selectExpr(
        *_POLL_COLUMNS, "good", f"{problem_sql} AS problem", "features"
    )


def extract_positions(parsed_polls: DataFrame) -> DataFrame:
    """Explode parsed polls into one row per valid feature."""
    features = parsed_polls.selectExpr(*_POLL_COLUMNS, "inline(features)")
    return features.selectExpr(
        "poll_id", "feature_no", "* EXCEPT (poll_id, feature_no, bare)"
    )


def log(parsed_polls: DataFrame) -> DataFrame:
    """Return one row per poll with its parse status and record count."""
    return parsed_polls.selectExpr(
        *_POLL_COLUMNS, "good", "problem", "size(features) AS n_records"
    ).distinct()


def summarize_captures(poll_log: DataFrame, unique_positions: DataFrame) -> DataFrame:
    """Count polls, failures, and records before and after deduplication for each capture."""
    capture_stats = poll_log.groupBy("capture_id").agg(
        F.expr("count(*) AS n_polls"),
        F.expr("count_if(NOT good) AS n_failed_polls"),
        F.expr("sum(n_records) AS n_records"),
        F.expr("min(fetch_time) AS first_fetch"),
        F.expr("max(fetch_time) AS last_fetch"),
    )
    return capture_stats.join(
        unique_positions.groupBy("capture_id").count(), "capture_id", "left"
    ).selectExpr(
        "* EXCEPT (count, first_fetch, last_fetch)",
        "coalesce(count, 0) AS n_unique_records",
        "first_fetch",
        "last_fetch",
    )


def unique_per_capture(polled_positions: DataFrame) -> DataFrame:
    """Deduplicate positions within each capture, keeping the earliest fetch time."""
    return polled_positions.groupBy("capture_id", *POSITION_KEY).agg(
        F.expr("min(fetch_time) AS fetch_time")
    )


def extract_feed_positions(entities: DataFrame) -> DataFrame:
    """Flatten the feed's vehicle records that have no stop sequence."""
    return entities.filter(
        "vehicle IS NOT NULL AND vehicle.current_stop_sequence IS NULL"
    ).selectExpr(
        "vehicle.vehicle.id AS vehicle_id",
        "vehicle.trip.trip_id",
        "vehicle.trip.route_id",
        "vehicle.position.latitude",
        "vehicle.position.longitude",
        "vehicle.position.bearing",
        "vehicle.current_stop_sequence",
        "vehicle.trip.start_date",
        "vehicle.trip.start_time",
        _POSITION_TIME_SQL,
    )


def flatten_entities(entities: DataFrame) -> DataFrame:
    """Select the IDs, coordinates and timestamps of all entities, including those deleted or without a vehicle."""
    return entities.selectExpr(
        "fetch_time",
        "entity_id",
        "is_deleted",
        "vehicle.vehicle.id AS vehicle_id",
        "vehicle.trip.trip_id",
        "vehicle.trip.route_id",
        "vehicle.position.longitude",
        "vehicle.position.latitude",
        "vehicle.current_stop_sequence",
        _POSITION_TIME_SQL,
    )


def aggregate_feed_activity(entities: DataFrame, bucket_s: int) -> DataFrame:
    """Count the feed's polls, entities, positions and vehicles per time bucket."""
    return entities.groupBy(
        time_bucket_start("fetch_time", bucket_s).alias("slot_start")
    ).agg(
        F.expr("count(DISTINCT fetch_time) AS n_polls"),
        F.expr("count(*) AS n_entities"),
        F.expr("count(vehicle.position) AS n_with_position"),
        F.expr("count(DISTINCT vehicle.vehicle.id) AS n_vehicles"),
    )
