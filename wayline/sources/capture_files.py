"""Read Parquet captures of vehicle positions or feed entities written by this library or a legacy recorder.

Legacy recorders store timestamps as ISO strings, name the position time column `timestamp`, and keep the feed's
camelCase field names.
"""

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wayline.functions.clock import parse_utc_timestamp
from wayline.operators.frames import empty_frame, union_all
from wayline.sources.footers import group_files_by_schema
from wayline.sources.tables import SCHEMAS

POSITIONS = "vehicle_positions"
FEED = "feed_entities"

_COLUMN_ALIASES = {POSITIONS: {"timestamp": "fetch_time"}, FEED: {"id": "entity_id"}}


def read_capture_files(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the files at or under `path` into the typed position and feed entity tables, keyed by table name.

    Each file's table is inferred from its columns. Missing fields are filled with null and extra fields are ignored.
    Raises `ValueError` if a file matches neither schema or has no usable time column.
    """
    dfs_by_table = _read_grouped_by_table(spark, path)
    return {
        table: union_all(
            [
                empty_frame(spark, StructType.fromDDL(SCHEMAS[table])),
                *dfs_by_table[table],
            ]
        )
        for table in (POSITIONS, FEED)
    }


def read(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a single table as in `read_capture_files`, raising `ValueError` if any file belongs to another table."""
    dfs_by_table = _read_grouped_by_table(spark, path)
    if dfs_by_table.keys() - {table}:
        raise ValueError(f"{path} holds files that are not {table}")
    return union_all(
        [empty_frame(spark, StructType.fromDDL(SCHEMAS[table])), *dfs_by_table[table]]
    )


def _read_grouped_by_table(
    spark: SparkSession, path: str
) -> dict[str, list[DataFrame]]:
    dfs_by_table = defaultdict(list)
    for file_paths in group_files_by_schema(spark, path):
        df = spark.read.parquet(*file_paths)
        table = _infer_table_name(df.schema, file_paths[0])
        renames = {
            old: new
            for old, new in _COLUMN_ALIASES[table].items()
            if new not in df.columns
        }
        df = df.withColumnsRenamed(renames)
        time_type = (
            df.schema["fetch_time"].dataType if "fetch_time" in df.columns else None
        )
        if not isinstance(time_type, StringType | TimestampType | TimestampNTZType):
            raise ValueError(f"{file_paths[0]} lacks its time column")
        dfs_by_table[table].append(
            df.select(_fields(df, df.schema, StructType.fromDDL(SCHEMAS[table])))
        )
    return dfs_by_table


def _infer_table_name(schema: StructType, path: str) -> str:
    if {"longitude", "latitude"} <= set(schema.names):
        return POSITIONS
    if "vehicle" in schema.names or (
        "fetch_time" in schema.names and {"id", "entity_id"} & set(schema.names)
    ):
        return FEED
    raise ValueError(f"{path} holds neither positions nor feed entities")


def _fields(
    source: DataFrame | Column, source_schema: StructType, target_schema: StructType
) -> list[Column]:
    def resolve_field(field: StructField) -> Column:
        camel_name = re.sub("_(.)", lambda match: match[1].upper(), field.name)
        source_name = next(
            (name for name in (field.name, camel_name) if name in source_schema.names),
            None,
        )
        return (
            _cast_column(
                source[source_name], source_schema[source_name].dataType, field.dataType
            )
            if source_name
            else F.lit(None)
        )

    return [
        resolve_field(field).cast(field.dataType).alias(field.name)
        for field in target_schema
    ]


def _cast_column(
    column: Column, source_type: DataType, target_type: DataType
) -> Column:
    if source_type == target_type:
        return column
    if isinstance(source_type, StructType) != isinstance(target_type, StructType):
        # If a struct was never populated, the recorder wrote an all-null column without the struct type.
        return F.lit(None)
    if isinstance(target_type, StructType):
        return F.when(
            column.isNotNull(), F.struct(*_fields(column, source_type, target_type))
        )
    if isinstance(target_type, TimestampType):
        return parse_utc_timestamp(column.cast("string"))
    return column.try_cast(target_type)
