"""Expressions for clock times, service days and timestamps, all independent of the session time zone.

Local time uses the region's fixed UTC offset unless `TIME_ZONE_CONF` is set to a time zone such as Europe/Prague.
"""

import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wayline.region import UTC_OFFSET_S

TIME_ZONE_CONF = "spark.wayline.zone"

DAY_S = 86_400
SECOND_US = 1_000_000
DAY_US = DAY_S * SECOND_US
DAY_PART_HOURS = 6

# H:MM:SS or HH:MM:SS; service-day hours may exceed 23.
CLOCK_PATTERN = r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"


def parse_clock_time(text: str) -> Column:
    """Parse a clock time into seconds since the start of the service day, or null if malformed."""
    return F.expr(f"""
        CASE WHEN {text} RLIKE r'{CLOCK_PATTERN}' THEN
            try_cast(substring_index({text}, ':', 1) AS INT) * 3600
            + try_cast(substr({text}, -5, 2) AS INT) * 60
            + try_cast(substr({text}, -2) AS INT)
        END""")


def format_clock_time(seconds: Column) -> Column:
    """Format seconds since midnight as HH:MM:SS."""
    parts = (F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60)
    return F.concat_ws(":", *(F.lpad(part.cast("string"), 2, "0") for part in parts))


def compact_date_sql(text: str) -> str:
    """Return SQL that parses a YYYYMMDD string into a date, or null if malformed."""
    iso_date = (
        f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7))"
    )
    return rf"if({text} RLIKE r'\A[0-9]{{8}}\z', try_cast({iso_date} AS DATE), NULL)"


def date_literal(iso_date: str) -> Column:
    """Build a date literal from a string such as '2025-07-08'. Malformed input fails fast on the driver."""
    return F.lit(datetime.date.fromisoformat(iso_date).isoformat()).cast("date")


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a timestamp string, assuming UTC unless it includes an offset."""
    has_offset = text.rlike(r":\d\d(\.\d+)?(Z|[+-][\d:]+)$")
    return (
        F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z"))).cast("timestamp")
    )


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {DAY_S})))"
    )


def local_date(timestamp: str) -> Column:
    """Return the local date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int(floor({_local_epoch_s_sql(timestamp)} / {DAY_S})))"
    )


def local_seconds(timestamp: str) -> Column:
    """Return the local time of day as whole seconds since midnight."""
    return F.expr(f"pmod({_local_epoch_s_sql(timestamp)}, {DAY_S})")


def time_bucket_start(timestamp: str, width_s: int) -> Column:
    """Round a timestamp down to a multiple of `width_s` seconds since the epoch."""
    return F.expr(
        f"timestamp_seconds(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), {width_s}))"
    )


def day_part(seconds: Column) -> Column:
    """Return the start hour (0, 6, 12, 18, ...) of the six-hour bucket containing a time of day."""
    return (F.floor(seconds / (DAY_PART_HOURS * 3600)) * DAY_PART_HOURS).cast("int")


def midnight_us_sql(date: str) -> str:
    """Return SQL for local midnight of a date, in epoch microseconds. Following GTFS, midnight is defined as noon
    minus twelve hours, even on daylight saving transition days."""
    if time_zone := _get_time_zone():
        noon = f"make_timestamp_ltz(year({date}), month({date}), day({date}), 12, 0, 0, '{time_zone}')"
        return f"(unix_micros({noon}) - {DAY_US // 2}L)"
    return f"(unix_date({date}) * {DAY_US}L - {UTC_OFFSET_S * SECOND_US}L)"


def service_time_to_timestamp(date: str, seconds: str) -> Column:
    """Return the timestamp `seconds` after local midnight of `date`."""
    return F.expr(
        f"timestamp_micros({midnight_us_sql(date)} + bigint(rint({seconds} * 1e6)))"
    )


def seconds_since_midnight(date: str, epoch_us: str) -> Column:
    """Convert epoch microseconds to seconds since local midnight of `date`."""
    return F.expr(f"({epoch_us} - {midnight_us_sql(date)}) / 1e6")


def round_to_microseconds_sql(seconds: str) -> str:
    """Return SQL that rounds seconds to microsecond precision."""
    return f"(rint(({seconds}) * 1e6) / 1e6)"


def speed_kmh(distance_m: str, duration_s: str) -> Column:
    """Return the speed in km/h, or null if the duration is zero."""
    return F.expr(f"try_divide(3.6D * {distance_m}, {duration_s})")


def _get_time_zone() -> str | None:
    return SparkSession.active().conf.get(TIME_ZONE_CONF, None)


def _local_epoch_s_sql(timestamp: str) -> str:
    """Return SQL for a timestamp's local wall-clock time, in seconds since 1970-01-01 00:00:00."""
    if not (time_zone := _get_time_zone()):
        return f"(unix_seconds({timestamp}) + {UTC_OFFSET_S})"
    epoch = "TIMESTAMP_NTZ '1970-01-01'"
    local_time = f"convert_timezone('UTC', '{time_zone}', {epoch} + unix_seconds({timestamp}) * INTERVAL 1 SECOND)"
    return f"bigint({local_time} - {epoch})"
