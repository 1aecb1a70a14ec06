"""Parse GTFS Realtime messages in the JSON format produced by protobuf libraries."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wayline.functions.documents import parse_json_object
from wayline.operators.frames import let
from wayline.sources.tables import SCHEMAS

RAW_SCHEMA = "fetch_time timestamp, message string"
MESSAGE_SCHEMA = """entity: array<struct<
    id: string,
    isDeleted: boolean,
    vehicle: struct<
        trip: struct<
            tripId: string, routeId: string, startDate: string, startTime: string, scheduleRelationship: string>,
        vehicle: struct<id: string, label: string>,
        position: struct<latitude: double, longitude: double, bearing: double, speed: double>,
        currentStopSequence: int,
        timestamp: string>,
    tripUpdate: string,
    alert: string,
    shape: string>>"""


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Return each message's `fetch_time` and parsed `body`, keeping the raw text if it is not a valid JSON object."""
    parsed_df = let(messages_df, body=parse_json_object("message", MESSAGE_SCHEMA))
    return parsed_df.selectExpr(
        "fetch_time", "body", "if(body IS NULL, message, NULL) AS message"
    )


def get_malformed_messages(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("body IS NULL").drop("body")


def explode_entities(parsed_df: DataFrame) -> DataFrame:
    """Explode messages into one row per entity, using the `feed_entities` schema.

    Trip updates, alerts and shapes are passed through as JSON strings because no job inspects them.
    """
    vehicle_type = StructType.fromDDL(SCHEMAS["feed_entities"])["vehicle"].dataType
    return parsed_df.selectExpr("fetch_time", "inline(body.entity)").selectExpr(
        "id AS entity_id",
        "fetch_time",
        "isDeleted AS is_deleted",
        f"CAST(vehicle AS {vehicle_type.simpleString()}) AS vehicle",
        "tripUpdate AS trip_update",
        "alert",
        "shape",
    )
