"""Validate timetable rows at load time.

Each validator returns a file's deduplicated rows with their number of `copies` and the rejection `reason`, if any.
Input rows include `unreadable`, the raw text of any numeric values that failed to parse.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.clock import CLOCK_PATTERN
from wayline.functions.projection import is_valid_lon_lat

_UNREADABLE_REASON = "unreadable number"


def validate_routes(df: DataFrame) -> DataFrame:
    return _deduplicate_with_counts(df).withColumn("reason", F.lit(None).cast("string"))


def validate_services(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Join the weekly calendar to an array of its exceptions. A service may appear in either file or both."""
    exceptions = calendar_dates.groupBy("service_id").agg(
        F.expr(
            "sort_array(collect_set(struct(date AS exception_date, exception_type))) AS calendar_dates"
        )
    )
    return (
        validate_routes(calendar)
        .join(exceptions, "service_id", "full")
        .fillna({"copies": 1})
    )


def stops(df: DataFrame) -> DataFrame:
    return _deduplicate_with_counts(df).withColumn(
        "reason", _invalid_location_reason("stop_lon", "stop_lat")
    )


def validate_shapes(df: DataFrame) -> DataFrame:
    return _deduplicate_with_counts(df).withColumn(
        "reason", _invalid_location_reason("shape_pt_lon", "shape_pt_lat")
    )


def trips(
    df: DataFrame,
    known_routes: DataFrame,
    known_services: DataFrame,
    known_shapes: DataFrame,
) -> DataFrame:
    return _check_foreign_keys(
        _deduplicate_with_counts(df),
        {
            "route_id": known_routes,
            "service_id": known_services,
            "shape_id": known_shapes,
        },
        """CASE WHEN known_route_id IS NULL THEN 'unknown route'
                WHEN known_service_id IS NULL THEN 'unknown service'
                WHEN shape_id != '' AND known_shape_id IS NULL THEN 'unknown shape' END""",
    )


def stop_times(
    df: DataFrame, known_trips: DataFrame, known_stops: DataFrame
) -> DataFrame:
    time_columns = ("arrival_time", "departure_time")
    is_malformed_sql = " OR ".join(
        f"{column} != '' AND {column} NOT RLIKE r'{CLOCK_PATTERN}'"
        for column in time_columns
    )
    return _check_foreign_keys(
        _deduplicate_with_counts(df),
        {"trip_id": known_trips, "stop_id": known_stops},
        f"""CASE WHEN known_trip_id IS NULL THEN 'unknown trip'
                 WHEN known_stop_id IS NULL THEN 'unknown stop'
                 WHEN {is_malformed_sql} THEN 'malformed time' END""",
    )


def summarise_validation(validated: DataFrame) -> DataFrame:
    """Return one row with the counts of read, duplicate, rejected and loaded rows."""
    return validated.selectExpr(
        "coalesce(sum(copies), 0) AS rows_read",
        "coalesce(sum(copies - 1), 0) AS rows_repeated",
        "count(reason) AS rows_rejected",
        "count_if(reason IS NULL) AS rows_loaded",
    )


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.expr("count(*) AS copies"))


def _invalid_location_reason(lon: str, lat: str) -> Column:
    return F.when(F.col("unreadable").isNotNull(), _UNREADABLE_REASON).when(
        ~is_valid_lon_lat(lon, lat), "invalid place"
    )


def _check_foreign_keys(
    df: DataFrame, parent_tables: dict[str, DataFrame], reason_sql: str
) -> DataFrame:
    """Add a rejection `reason`. `reason_sql` can use `known_<id>`, which is null if the key is not in its parent table."""
    joined = df
    for column, parent_df in parent_tables.items():
        parent_keys = parent_df.selectExpr(f"{column} AS known_{column}").distinct()
        joined = joined.join(parent_keys, F.expr(f"{column} = known_{column}"), "left")
    return joined.selectExpr(
        *df.columns,
        f"if(unreadable IS NULL, {reason_sql}, '{_UNREADABLE_REASON}') AS reason",
    )
