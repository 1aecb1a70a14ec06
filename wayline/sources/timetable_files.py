"""Reader for GTFS timetable files. Each `<name>.txt` may be one file or a folder of parts with identical headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wayline.operators.frames import empty_frame
from wayline.session import run_concurrently
from wayline.sources import files
from wayline.sources.delimited import read_csv, cast_to_schema
from wayline.sources.tables import SCHEMAS, WEEKDAYS

FILE_SCHEMAS = {
    **{
        name: SCHEMAS[name]
        for name in ("routes", "stops", "shapes", "trips", "stop_times")
    },
    "calendar": f"service_id string, {', '.join(f'{day} int' for day in WEEKDAYS)}, start_date string, end_date string",
    "calendar_dates": "service_id string, date string, exception_type int",
}

# The files that each file references. At least one file from each group must be present.
_DEPENDENCIES = {
    "trips": [("routes",), ("calendar", "calendar_dates")],
    "stop_times": [("trips",), ("stops",)],
}


def read_feed(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the files in `FILE_SCHEMAS` and apply `cast_to_schema`, ignoring all other files and columns.

    A missing file yields an empty DataFrame, or raises `FileNotFoundError` if an existing file depends on it.
    """
    file_names = files.names(spark, folder)
    present_tables = [name for name in FILE_SCHEMAS if f"{name}.txt" in file_names]
    if not present_tables:
        raise FileNotFoundError(f"{folder} holds no timetable files")
    for name in present_tables:
        for group in _DEPENDENCIES.get(name, []):
            if not set(group) & set(present_tables):
                raise FileNotFoundError(
                    f"{name}.txt depends on {' or '.join(f'{dep}.txt' for dep in group)}"
                )

    def read_table(name: str) -> DataFrame:
        raw_schema = ", ".join(
            f"{column} string"
            for column in StructType.fromDDL(FILE_SCHEMAS[name]).names
        )
        if name not in present_tables:
            return cast_to_schema(
                empty_frame(spark, StructType.fromDDL(raw_schema)), FILE_SCHEMAS[name]
            )
        return cast_to_schema(
            read_csv(spark, f"{folder}/{name}.txt", raw_schema), FILE_SCHEMAS[name]
        )

    feed = dict(
        zip(
            FILE_SCHEMAS,
            run_concurrently(
                spark, *(lambda name=name: read_table(name) for name in FILE_SCHEMAS)
            ),
        )
    )
    if (
        "shapes" not in present_tables
        and not feed["trips"].filter("shape_id != ''").isEmpty()
    ):
        raise FileNotFoundError("trips.txt depends on shapes.txt")
    return feed
