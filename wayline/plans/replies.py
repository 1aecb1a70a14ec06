"""Parse and summarize replies from an external map-matching service."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions import polyline
from wayline.functions.arrays import drop_consecutive_duplicates_sql
from wayline.functions.clock import DAY_S, utc_date
from wayline.functions.documents import parse_json_object, number_sql
from wayline.operators.frames import let
from wayline.plans.polls import MIN_HTTP_ERROR_STATUS
from wayline.plans.positions import TRACK_KEY

REPLY_SCHEMA = "matchings: array<struct<geometry: string>>, tracepoints: array<struct<location: array<variant>>>"
REQUEST_KEY = ["request_id", *TRACK_KEY]

# Possible map-matching outcomes for a track.
MATCHED = "Matched"
INSUFFICIENT_POINTS = "InsufficientPoints"
HTTP_ERROR = "HTTPError"
UNREADABLE = "Unreadable"
UNMATCHED_TRACEPOINT = "TracepointNone"


def filter_replies_by_date(replies: DataFrame, date: str) -> DataFrame:
    """Keep replies with at least one point on the given UTC date, without parsing their payloads."""
    epoch_day = (datetime.date.fromisoformat(date) - datetime.date(1970, 1, 1)).days
    return replies.filter(
        f"exists(points.fetch_time, t -> floor(unix_seconds(t) / {DAY_S}) = {epoch_day})"
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each reply into an `outcome`, the snapped `locations` of its `points` and the `encoded` matched line."""
    lon_sql, lat_sql = (number_sql(f"get(t.location, {i})") for i in (0, 1))
    parsed = let(replies, reply=parse_json_object("reply", REPLY_SCHEMA))
    parsed = let(
        parsed.selectExpr("*", "get(reply.matchings, 0).geometry AS encoded"),
        locations=f"transform(reply.tracepoints, t -> struct({lon_sql} AS lon, {lat_sql} AS lat))",
    ).drop("reply")
    parsed = parsed.withColumns(
        {
            "n_vertices": polyline.vertex_count("encoded"),
            "gap": F.expr(
                "int(array_position(transform(locations, p -> p.lon IS NULL OR p.lat IS NULL), true))"
            ),
        }
    )
    classified = let(
        parsed,
        outcome=f"""CASE
            WHEN size(points) < 2 THEN '{INSUFFICIENT_POINTS}'
            WHEN status_code >= {MIN_HTTP_ERROR_STATUS} THEN '{HTTP_ERROR}'
            WHEN status_code IS NULL OR (size(locations) = size(points) AND n_vertices >= 2) IS NOT TRUE
                THEN '{UNREADABLE}'
            WHEN gap > 0 THEN '{UNMATCHED_TRACEPOINT}'
            ELSE '{MATCHED}' END""",
    )
    return classified.selectExpr(
        "* EXCEPT (gap)",
        f"if(outcome = '{UNMATCHED_TRACEPOINT}', gap - 1, NULL) AS first_unmatched",
    )


def _with_fixes(requests: DataFrame) -> DataFrame:
    fixes_sql = "transform(locations, (p, i) -> struct(p.lon, p.lat, i + 1 AS point_no, points[i].fetch_time))"
    sorted_fixes_sql = f"if(outcome = '{MATCHED}', sort_array(filter({fixes_sql}, p -> p.fetch_time IS NOT NULL)), array())"
    return let(
        let(requests, fixes=sorted_fixes_sql),
        fixes=drop_consecutive_duplicates_sql("fixes", "lon", "lat"),
    )


def build_matched_tracks(requests: DataFrame) -> DataFrame:
    """Return matched requests with their decoded `line` (lon, lat) and `fixes` (lon, lat, point_no, fetch_time).
    Fixes are the timestamped locations, deduplicated by coordinates to keep the first occurrence.
    """
    return let(build_encoded_tracks(requests), line=polyline.decode("encoded")).drop(
        "encoded"
    )


def build_encoded_tracks(requests: DataFrame) -> DataFrame:
    """Return the same tracks as `build_matched_tracks`, leaving the line `encoded` for downstream decoding."""
    return _with_fixes(requests.filter(f"outcome = '{MATCHED}'")).select(
        *REQUEST_KEY, "locations", "fixes", "encoded"
    )


def explode_matched_points(tracks: DataFrame) -> DataFrame:
    """Explode `build_matched_tracks` output into one row per fix, with that fix's UTC date."""
    fixes = tracks.selectExpr(*REQUEST_KEY, "inline(fixes)")
    points = fixes.selectExpr(
        "request_id",
        "point_no",
        *TRACK_KEY,
        "lon AS longitude",
        "lat AS latitude",
        "fetch_time",
    )
    return points.withColumn("startdate", utc_date("fetch_time"))


def explode_line_vertices(tracks: DataFrame) -> DataFrame:
    """Explode each request's `line` into one row per vertex."""
    vertices = tracks.selectExpr(*REQUEST_KEY, "posexplode(line) AS (i, v)")
    return vertices.selectExpr(
        "request_id",
        "i + 1 AS vertex_no",
        *TRACK_KEY,
        "v.lon AS longitude",
        "v.lat AS latitude",
    )


def get_request_outcomes(requests: DataFrame) -> DataFrame:
    """Return one row per request with its outcome and its position and vertex counts."""
    return _with_fixes(requests).selectExpr(
        *REQUEST_KEY,
        "size(points) AS n_points",
        "outcome",
        "first_unmatched",
        "size(fixes) AS n_positions",
        f"if(outcome = '{MATCHED}', n_vertices, 0) AS n_vertices",
    )


def summarize_outcomes(requests: DataFrame) -> DataFrame:
    """Count tracks, trips, vehicles and points per outcome."""
    counts = requests.groupBy("outcome").agg(
        F.expr("count(*) AS n_tracks"),
        F.expr("count(DISTINCT trip_id) AS n_trips"),
        F.expr("count(DISTINCT vehicle_id) AS n_vehicles"),
        F.expr("sum(size(points)) AS n_points"),
    )
    counts_with_total = counts.selectExpr(
        "collect_list(struct(*)) AS outcomes", "sum(n_tracks) AS total"
    )
    shares = counts_with_total.selectExpr("inline(outcomes)", "total").withColumn(
        "track_share", F.expr("n_tracks / total")
    )
    return shares.drop("total")


def error_message_sql(outcome: str, status: str = "NULL") -> str:
    """Build SQL for a failed track's error message (null for other outcomes). Requires a `first_unmatched` column."""
    return f"""CASE {outcome}
        WHEN '{INSUFFICIENT_POINTS}' THEN 'Less than 2 points for map matching'
        WHEN '{HTTP_ERROR}' THEN string({status})
        WHEN '{UNMATCHED_TRACEPOINT}' THEN concat('Tracepoint ', first_unmatched, ' is None') END"""


def failed_points(requests: DataFrame) -> DataFrame:
    """Return all points of requests that were rejected or could not be matched, excluding unparseable replies."""
    failed_requests = requests.filter(
        f"outcome IN ('{INSUFFICIENT_POINTS}', '{HTTP_ERROR}', '{UNMATCHED_TRACEPOINT}')"
    )
    return failed_requests.selectExpr("*", "posexplode(points) AS (i, p)").selectExpr(
        "request_id",
        "i + 1 AS point_no",
        *TRACK_KEY,
        "p.lon AS longitude",
        "p.lat AS latitude",
        "outcome AS error_code",
        f"{error_message_sql('outcome', 'status_code')} AS error_msg",
    )


def estimate_points_per_trip(replies: DataFrame) -> DataFrame:
    """Estimate the number of instants (`count`) per trip and route without parsing the replies."""
    # Each tracepoint takes roughly 200 bytes of the payload, and each line vertex about 4.
    estimated_size_sql = "greatest(2 * size(points.lon), (octet_length(reply) - 200 * size(points.lon)) DIV 4)"
    return replies.groupBy("trip_id", "route_id").agg(
        F.expr(f"sum({estimated_size_sql}) AS count")
    )
