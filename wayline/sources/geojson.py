"""Read and write newline-delimited GeoJSON and FeatureCollections. Both formats can be split across tasks."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.clock import parse_utc_timestamp
from wayline.functions.documents import STRICT_JSON_OPTIONS, parse_json_object
from wayline.operators.frames import collect_aggregates, let
from wayline.operators.ordering import sort_globally
from wayline.sources import files
from wayline.sources.scratch import stage
from wayline.sources.splits import SplitSyntax, find_odd_length_runs, read_pieces

POINT, LINE = "Point", "LineString"

_COORDINATE_TYPES = {POINT: "array<double>", LINE: "array<array<double>>"}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Change in nesting depth for each JSON structural character, with lookup tables indexed by byte value.
_DEPTH_DELTA_BY_CHAR = {"{": 1, "[": 1, ",": 0, "]": -1, "}": -1}
_IS_STRUCTURAL = np.array([chr(byte) in _DEPTH_DELTA_BY_CHAR for byte in range(256)])
_DEPTH_DELTA_BY_BYTE = np.array(
    [_DEPTH_DELTA_BY_CHAR.get(chr(byte), 0) for byte in range(256)]
)


def write_points(
    df: DataFrame,
    properties: Sequence[str],
    path: str,
    apart_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write one Point feature per row from `longitude` and `latitude`, partitioned by the `apart_by` columns."""
    _write(df, _serialize_point_feature(properties), path, apart_by, options)


def write_lines(
    df: DataFrame, line: str, properties: Sequence[str], path: str, **options: str
) -> None:
    """Write one LineString feature per row from an array of (lon, lat) structs."""
    geometry_sql = f"struct('{LINE}' AS type, transform({line}, v -> array(v.lon, v.lat)) AS coordinates)"
    _write(df, _serialize_feature(properties, geometry_sql), path, (), options)


def write_point_collection(df: DataFrame, properties: Sequence[str], path: str) -> None:
    """Write points to a new file as one FeatureCollection, sorted by properties and coordinates, nulls last."""
    sort_keys = [
        F.asc_nulls_last(name) for name in (*properties, "longitude", "latitude")
    ]
    # The first range partition is never empty, so exactly one row gets ID 0.
    comma = F.when(F.monotonically_increasing_id() > 0, ",").otherwise("")
    lines_df = sort_globally(df, sort_keys).select(
        F.concat(comma, _serialize_point_feature(properties))
    )
    writer = lines_df.write.option("compression", "snappy")
    files.write_single_file(
        df.sparkSession,
        path,
        writer.text,
        '{"type":"FeatureCollection","features":[\n',
        "]}\n",
    )


def read_features(
    spark: SparkSession,
    path: str,
    geom_type: str,
    properties: str,
    collection: bool = False,
) -> DataFrame:
    """Read features into one column per declared property, plus `coordinates` and the raw JSON in `feature`.

    Set `collection` if each file contains a single FeatureCollection.
    """
    if collection:
        raw_df = read_collection_features(spark, path)
    else:
        raw_df = spark.read.text(path).toDF("feature").filter("trim(feature) != ''")
    parsed_df = let(raw_df, parsed=_parse_feature(f"struct<{properties}>", geom_type))
    return parsed_df.select(
        "parsed.properties.*", "parsed.geometry.coordinates", "feature"
    )


def read_point_collection(
    spark: SparkSession, path: str, str_cols: Sequence[str], ts_cols: Sequence[str]
) -> DataFrame:
    """Read a FeatureCollection of points, inferring the types of undeclared properties.

    The columns are `feature_no`, the properties in `str_cols` and `ts_cols`, `longitude`, `latitude`, and then any
    extra properties sorted by name. Timestamps without an offset are read as UTC.

    An extra property becomes boolean, bigint or double if all its values fit that type, and string otherwise, with
    nested values as JSON. If its name collides with another column (case-insensitive), it gets the prefix `property_`.
    """
    declared = F.lit([*str_cols, *ts_cols])
    features_df = let(
        read_collection_features(spark, path),
        parsed=_parse_feature("map<string, string>", POINT),
    )
    features_df = let(
        features_df,
        more=F.map_filter(
            "parsed.properties", lambda k, _: ~F.array_contains(declared, k)
        ),
    )
    variants = F.from_json(
        "feature", "properties map<string, variant>", STRICT_JSON_OPTIONS
    )["properties"]
    points_df = stage(
        features_df.select(
            "feature_no",
            *(F.col("parsed.properties")[c].alias(c) for c in str_cols),
            *(
                parse_utc_timestamp(
                    F.nullif(F.col("parsed.properties")[c], F.lit(""))
                ).alias(c)
                for c in ts_cols
            ),
            F.get("parsed.geometry.coordinates", 0).alias("longitude"),
            F.get("parsed.geometry.coordinates", 1).alias("latitude"),
            "more",
            F.when(
                F.size("more") > 0,
                F.transform_values(variants, lambda _, v: F.schema_of_variant(v)),
            ).alias("kinds"),
        ),
        **files.ZSTD_OPTIONS,
    )
    by_property = points_df.selectExpr(
        "explode(more) AS (name, value)", "kinds"
    ).groupBy("name")
    types_agg = F.expr(
        "collect_set(if(value IS NULL, NULL, substring_index(coalesce(kinds[name], 'STRING'), '(', 1)))"
    )
    columns = {name: F.col(name) for name in points_df.drop("more", "kinds").columns}
    for name, value_types in sorted(by_property.agg(types_agg).collect()):
        col_name = name
        while not col_name or col_name.lower() in columns:
            col_name = f"property_{col_name}"
        columns[col_name.lower()] = (
            F.col("more")[name]
            .cast(_infer_common_type(set(value_types)))
            .alias(col_name)
        )
    return points_df.select(*columns.values())


def read_collection_features(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's FeatureCollection as one row per feature: the raw JSON `feature` and a 1-based `feature_no`.

    Files are split at the brackets and commas of the two outermost nesting levels. The top-level structure is
    validated eagerly: a file that is truncated or is not a FeatureCollection raises an error.
    """
    pieces_df = read_pieces(spark, path, SplitSyntax("{", _scan_chunk, deepest=2))
    top_level_df = stage(pieces_df.filter("depth < 2"))
    is_single_object_sql = "count_if(depth <= 0) = 2 AND any(piece_no = 1 AND startswith(text, '{')) AS valid"
    _require_valid_collections(
        top_level_df.groupBy("file").agg(F.expr(is_single_object_sql)), path
    )

    # Replace each array's elements with the numbers of the pieces just before and after them.
    prefix_sql = """CASE if(depth = 1, left(text, 1), '')
        WHEN ']' THEN concat('[', lag(piece_no) OVER (PARTITION BY file ORDER BY piece_no), ',', piece_no)
        WHEN '}' THEN '{' ELSE '' END"""
    roots = top_level_df.selectExpr(
        "file", "piece_no", f"concat({prefix_sql}, text) AS text"
    ).groupBy("file")
    roots = roots.agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(piece_no, text))).text, '') AS text"
        )
    )
    bounds_df = let(
        roots, root=parse_json_object("text", "type: string, features: array<bigint>")
    ).selectExpr(
        "file",
        "root.features AS between",
        "root.type = 'FeatureCollection' AND size(root.features) = 2 AS valid",
    )
    _require_valid_collections(bounds_df := stage(bounds_df), path)

    items_df = (
        pieces_df.filter("depth = 2")
        .join(bounds_df, "file")
        .filter("piece_no > between[0] AND piece_no < between[1]")
    )
    non_empty_df = items_df.filter(
        r"between[1] - between[0] > 2 OR text NOT RLIKE r'\A\[\s*\z'"
    )
    return non_empty_df.selectExpr(
        "piece_no - between[0] AS feature_no", "substr(text, 2) AS feature"
    )


def _scan_chunk(data: np.ndarray, quoted: bool) -> tuple[bool, np.ndarray, np.ndarray]:
    quotes = np.setdiff1d(
        np.flatnonzero(data == ord('"')),
        find_odd_length_runs(data, "\\")[1],
        assume_unique=True,
    )
    token_offsets = np.flatnonzero(_IS_STRUCTURAL[data])
    token_offsets = token_offsets[
        (quotes.searchsorted(token_offsets) + quoted) % 2 == 0
    ]
    return (
        (len(quotes) + quoted) % 2 == 1,
        token_offsets,
        _DEPTH_DELTA_BY_BYTE[data[token_offsets]],
    )


def _require_valid_collections(validation_df: DataFrame, path: str) -> None:
    if not collect_aggregates(validation_df, valid="every(valid IS TRUE)")["valid"]:
        raise ValueError(f"{path} is cut off or is no FeatureCollection")


def _parse_feature(properties: str, geom_type: str) -> Column:
    """Parse `feature` into a struct. Fail unless it is exactly one object with a `geom_type` geometry or none."""
    schema = f"array<struct<properties: {properties}, geometry: struct<coordinates: {_COORDINATE_TYPES[geom_type]}>>>"
    parsed = F.from_json(
        F.concat(F.lit("["), "feature", F.lit("]")),
        schema,
        STRICT_JSON_OPTIONS | {"mode": "FAILFAST"},
    )
    parse_error = F.raise_error(
        F.concat(F.lit("Not one GeoJSON feature: "), F.substring("feature", 1, 200))
    )
    return F.transform(
        F.array(parsed), lambda v: F.coalesce(F.when(F.size(v) == 1, v[0]), parse_error)
    )[0]


def _infer_common_type(value_types: set[str]) -> str:
    if value_types in ({"BOOLEAN"}, {"BIGINT"}):
        return value_types.pop()
    return (
        "double"
        if value_types and value_types <= {"BIGINT", "DECIMAL", "DOUBLE"}
        else "string"
    )


def _serialize_point_feature(properties: Sequence[str]) -> Column:
    is_finite_sql = (
        "abs(longitude) < double('infinity') AND abs(latitude) < double('infinity')"
    )
    point_sql = f"struct('{POINT}' AS type, array(longitude, latitude) AS coordinates)"
    return _serialize_feature(properties, f"if({is_finite_sql}, {point_sql}, NULL)")


def _serialize_feature(properties: Sequence[str], geometry_sql: str) -> Column:
    feature_sql = f"struct('Feature' AS type, struct({', '.join(properties)}) AS properties, {geometry_sql} AS geometry)"
    return F.to_json(F.expr(feature_sql), _WRITE_OPTIONS)


def _write(
    df: DataFrame,
    feature: Column,
    path: str,
    apart_by: Sequence[str],
    options: dict[str, str],
) -> None:
    writer = df.select(feature, *apart_by).write.options(
        partitionOverwriteMode="static", **options
    )
    writer.partitionBy(*apart_by).mode("overwrite").text(path)
