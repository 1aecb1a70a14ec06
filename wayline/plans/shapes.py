"""Build the polylines of planned trips from GTFS shape points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.arrays import select_fields_sql
from wayline.functions.planar import distance_sql
from wayline.functions.projection import to_plane, is_valid_lon_lat
from wayline.functions.simplicity import is_simple

_SHAPE_WINDOW_SQL = "OVER (PARTITION BY shape_id ORDER BY shape_pt_sequence)"


def measure_vertices(shapes: DataFrame) -> DataFrame:
    """Return the valid shape points with geographic and projected coordinates and cumulative distance `along_m`.

    Duplicate rows and consecutive points with the same coordinates are dropped.
    """
    points = shapes.selectExpr(
        "shape_id", "shape_pt_sequence", "shape_pt_lon AS lon", "shape_pt_lat AS lat"
    )
    points = to_plane(
        points.filter(is_valid_lon_lat("lon", "lat")).distinct(), "lon", "lat"
    )
    deduplicated = points.selectExpr(
        "*", f"lag(struct(lon, lat, x, y)) {_SHAPE_WINDOW_SQL} AS before"
    ).filter("before IS NULL OR lon != before.lon OR lat != before.lat")
    return deduplicated.selectExpr(
        "shape_id",
        f"row_number() {_SHAPE_WINDOW_SQL} AS vertex_no",
        "x",
        "y",
        f"sum(coalesce({distance_sql('before.x', 'before.y', 'x', 'y')}, 0)) {_SHAPE_WINDOW_SQL} AS along_m",
        "lon",
        "lat",
    )


def shape_vertices(shapes: DataFrame) -> DataFrame:
    """Return each vertex with its cumulative `fraction` of the shape's length, for shapes with two or more vertices."""
    window_sql = "OVER (PARTITION BY shape_id)"
    vertices = measure_vertices(shapes).selectExpr(
        "* EXCEPT (lon, lat)",
        f"try_divide(along_m, max(along_m) {window_sql}) AS fraction",
        f"count(*) {window_sql} AS n",
    )
    return vertices.filter("n >= 2").drop("n")


def lines(shapes: DataFrame) -> DataFrame:
    """Return one row per shape, with a `line` of (x, y, along_m) and the same vertices as (lon, lat) in `degrees`."""
    sorted_vertices = F.expr(
        "sort_array(collect_list(struct(vertex_no, x, y, along_m, lon, lat))) AS vertices"
    )
    vertices_by_shape = (
        measure_vertices(shapes)
        .groupBy("shape_id")
        .agg(sorted_vertices)
        .filter("size(vertices) >= 2")
    )
    return vertices_by_shape.selectExpr(
        "shape_id",
        f"{select_fields_sql('vertices', 'x', 'y', 'along_m')} AS line",
        f"{select_fields_sql('vertices', 'lon', 'lat')} AS degrees",
    )


def describe_lines(shapes: DataFrame) -> DataFrame:
    """Return `lines` with point count, length, and whether each line is closed and simple (no self-intersections)."""
    return lines(shapes).select(
        "shape_id",
        F.expr("size(line) AS n_points"),
        F.expr("element_at(line, -1).along_m AS length_m"),
        F.expr("degrees[0] = element_at(degrees, -1) AS is_closed"),
        F.coalesce(is_simple("degrees"), F.lit(True)).alias("is_simple"),
        "line",
        "degrees",
    )
