"""Break down map-matching failures by route type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.frames import min_row_per_key

# Display names by route type code.
ROUTE_TYPE_TITLES = {
    "0": "Tram/Streetcar/Light Rail",
    "1": "Subway/Metro",
    "2": "Rail",
    "3": "Bus",
    "4": "Ferry",
    "5": "Cable Tram",
    "6": "Aerial Lift",
    "7": "Funicular",
    "11": "Trolleybus",
    "12": "Monorail",
}

# Vehicle id prefixes used to infer the route type of trips missing from the timetable.
VEHICLE_PREFIX_TYPES = {"train": "2", "metro": "1"}

UNKNOWN = "Unknown"


def get_failed_trips(
    failed_points: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return the first failed point of each trip, with the trip's `route_type` and `type_name`.

    Types inferred from the vehicle id have a null `type_name`, so they are counted separately.
    """
    first_failures = min_row_per_key(
        failed_points,
        ["trip_id"],
        ["request_id", "point_no", "vehicle_id", "longitude", "latitude"],
    )
    route_types = (
        trips.select("trip_id", "route_id")
        .join(routes, "route_id")
        .selectExpr("trip_id", "route_type AS listed")
    )
    inferred_type_cases = " ".join(
        f"WHEN startswith(vehicle_id, '{prefix}') THEN '{code}'"
        for prefix, code in VEHICLE_PREFIX_TYPES.items()
    )
    type_name_cases = " ".join(
        f"WHEN '{code}' THEN '{name}'" for code, name in ROUTE_TYPE_TITLES.items()
    )
    return first_failures.join(route_types, "trip_id", "left").selectExpr(
        "* EXCEPT (listed)",
        f"coalesce(listed, CASE {inferred_type_cases} END) AS route_type",
        f"if(route_type IS NULL, '{UNKNOWN}', CASE listed {type_name_cases} END) AS type_name",
    )


def count_by_type(failed_trips: DataFrame) -> DataFrame:
    """Count the trips from `get_failed_trips` by route type."""
    return failed_trips.groupBy("route_type", "type_name").agg(
        F.expr("count(*) AS n_trips")
    )


def filter_unknown_type(failed_trips: DataFrame) -> DataFrame:
    """Return the failed trips whose route type is neither in the timetable nor inferred, with their errors."""
    unknown = failed_trips.filter("route_type IS NULL")
    return unknown.select(
        "trip_id", "vehicle_id", "error_code", "error_msg", "longitude", "latitude"
    )
