"""Functions exposed to Spark SQL. `DESCRIBE FUNCTION EXTENDED` shows the documentation of the SQL UDFs.

Spark inlines SQL UDFs, so they run in the JVM. Spatial relations and clipping are implemented as Arrow UDFs.
"""

from collections.abc import Collection

from pyspark.sql import SparkSession

from wayline.functions import referencing, relations, wkt
from wayline.functions.arrays import select_fields_sql
from wayline.functions.clock import midnight_us_sql
from wayline.functions.geodesy import great_circle_sql
from wayline.functions.geometry import GEOMETRY, LINES, POINTS, POLYGONS
from wayline.functions.planar import length_sql, interpolate_position_sql
from wayline.functions.projection import PLANE_SRID, WGS84_SRID
from wayline.functions.visits import visits

_GEOMETRY_DDL = GEOMETRY.simpleString()
_TRAJECTORY_DDL = "array<struct<x: double, y: double, t_s: double>>"
_SRID_PARAM = f"srid int DEFAULT {PLANE_SRID}"
_EDGES_PER_BOX = 8
_CIRCLE_SIDES = 32
# Substituted when a function is registered, since it depends on the configured time zone.
_MIDNIGHT_PLACEHOLDER = "<midnight_us>"


def geometry_sql(dimension: int | str, parts: str, srid: int | str = PLANE_SRID) -> str:
    """Return SQL that builds a geometry struct from the given parts."""
    return f"CAST(struct({srid}, {dimension}, {parts}) AS {_GEOMETRY_DDL})"


def point_sql(x: str, y: str, srid: int | str = PLANE_SRID) -> str:
    return f"if({x} + {y} IS NULL, NULL, {geometry_sql(POINTS, f'array(array(array(struct({x}, {y}))))', srid)})"


def line_sql(line: str, srid: int | str = PLANE_SRID) -> str:
    return f"if({line} IS NULL, NULL, {geometry_sql(LINES, f'array(array({line}))', srid)})"


def dimension_sql(geometry_type: str) -> str:
    """Return SQL that maps a WKT geometry type to its dimension."""
    return f"CASE {geometry_type} WHEN 'POINT' THEN {POINTS} WHEN 'LINESTRING' THEN {LINES} ELSE {POLYGONS} END"


def _array_sum_sql(array: str, lambda_params: str, term: str) -> str:
    return f"aggregate(transform({array}, {lambda_params} -> {term}), 0D, (total, term) -> total + term)"


def _wkt_list_sql(array: str, lambda_param: str, element_wkt: str) -> str:
    return f"concat('(', array_join(transform({array}, {lambda_param} -> {element_wkt}), ', '), ')')"


def _require_srid_sql(srid: int, value: str, *geometries: str) -> str:
    srid_mismatch = " OR ".join(f"{geometry}.srid != {srid}" for geometry in geometries)
    return f"if({srid_mismatch}, raise_error('This function needs geo_transform(geometry, {srid})'), {value})"


def _wkt_sql() -> str:
    ring = _wkt_list_sql("ring", "v", "concat(v.x, ' ', v.y)")
    part = f"if(g.dimension = {POLYGONS}, {_wkt_list_sql('part', 'ring', ring)}, transform(part, ring -> {ring})[0])"
    geometry_type = "elt(g.dimension + 1, 'POINT ', 'LINESTRING ', 'POLYGON ')"
    return f"""CASE size(g.parts)
        WHEN 0 THEN concat({geometry_type}, 'EMPTY')
        WHEN 1 THEN concat({geometry_type}, transform(g.parts, part -> {part})[0])
        ELSE concat('MULTI', {geometry_type}, {_wkt_list_sql("g.parts", "part", part)}) END"""


def _area_sql() -> str:
    twice_signed_area = _array_sum_sql(
        "ring",
        "(v, i)",
        "if(i = 0, 0, (v.x - ring[i - 1].x) * (v.y + ring[i - 1].y - 2 * ring[0].y))",
    )
    part_area = _array_sum_sql(
        "part", "(ring, ring_no)", f"abs({twice_signed_area}) / if(ring_no = 0, 2, -2)"
    )
    return _array_sum_sql(
        "g.parts", "part", f"if(g.dimension = {POLYGONS}, {part_area}, 0)"
    )


def _grid_cells_sql() -> str:
    def cell_range_sql(axis: str) -> str:
        low = f"array_min(box.{axis}) - margin_m"
        high = f"array_max(box.{axis}) + margin_m"
        return f"sequence(int(floor(({low}) / size_m)), int(floor(({high}) / size_m)))"

    line_chunks = f"transform(sequence(1, size(part[0]), {_EDGES_PER_BOX}), i -> slice(part[0], i, {_EDGES_PER_BOX + 1}))"
    boxes = f"flatten(transform(g.parts, part -> if(g.dimension = {LINES}, {line_chunks}, slice(part, 1, 1))))"
    box_cells = f"flatten(transform({cell_range_sql('x')}, i -> transform({cell_range_sql('y')}, j -> struct(i AS cell_x, j AS cell_y))))"
    return f"array_distinct(flatten(transform({boxes}, box -> {box_cells})))"


def _square_sql() -> str:
    corners = ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))
    ring = ", ".join(
        f"struct((cell_x + {dx}) * size_m, (cell_y + {dy}) * size_m)"
        for dx, dy in corners
    )
    square = geometry_sql(POLYGONS, f"array(array(array({ring})))")
    return (
        f"if(cell_x IS NOT NULL AND cell_y IS NOT NULL AND size_m > 0, {square}, NULL)"
    )


def _circle_sql() -> str:
    x = _FIRST_VERTEX_TEMPLATE.format("g", "x")
    y = _FIRST_VERTEX_TEMPLATE.format("g", "y")
    angle = f"i % {_CIRCLE_SIDES} * 2 * pi() / {_CIRCLE_SIDES}"
    vertex = f"struct({x} + radius_m * cos({angle}), {y} + radius_m * sin({angle}))"
    circle = geometry_sql(
        POLYGONS,
        f"array(array(transform(sequence(0, {_CIRCLE_SIDES}), i -> {vertex})))",
    )
    return f"if(g.dimension = {POINTS} AND size(g.parts) = 1 AND radius_m > 0, {circle}, NULL)"


def _sort_by_time_sql() -> str:
    finite = "filter(instants, p -> abs(p.x + p.y + p.t_s) < double('infinity'))"
    sorted_by_time = f"sort_array({select_fields_sql(finite, 't_s', 'x', 'y')})"
    deduplicated = select_fields_sql(
        "filter(timed, (p, i) -> i = 0 OR p.t_s > timed[i - 1].t_s)", "x", "y", "t_s"
    )
    return f"transform(array({sorted_by_time}), timed -> if(size(timed) > 0, {deduplicated}, NULL))[0]"


def _time_slice_sql() -> str:
    start = "greatest(from_s, array_min(trajectory.t_s))"
    end = "least(to_s, array_max(trajectory.t_s))"
    instant = f"transform(array({interpolate_position_sql('trajectory', '_t')}), p -> struct(p.x AS x, p.y AS y, _t AS t_s))[0]"
    endpoints = f"transform(array_distinct(array({start}, {end})), _t -> {instant})"
    interior = f"filter(trajectory, p -> p.t_s > {start} AND p.t_s < {end})"
    sliced = f"transform(array({endpoints}), ends -> concat(slice(ends, 1, 1), {interior}, slice(ends, 2, 1)))[0]"
    return f"if(size(trajectory) > 0 AND from_s <= to_s AND {start} <= {end}, {sliced}, NULL)"


_FIRST_VERTEX_TEMPLATE = "get(get(get({}.parts, 0), 0), 0).{}"

# Function name -> (parameters, return type, description, body).
_SQL_UDFS = {
    "geo_point": (
        f"x double, y double, {_SRID_PARAM}",
        _GEOMETRY_DDL,
        "A point",
        point_sql("x", "y", "srid"),
    ),
    "geo_line": (
        f"line array<struct<x: double, y: double>>, {_SRID_PARAM}",
        _GEOMETRY_DDL,
        "A line",
        line_sql("line", "srid"),
    ),
    "geo_square": (
        "cell_x int, cell_y int, size_m double",
        _GEOMETRY_DDL,
        "One of the geo_cells as a polygon",
        _square_sql(),
    ),
    "geo_circle": (
        f"g {_GEOMETRY_DDL}, radius_m double",
        _GEOMETRY_DDL,
        f"A polygon with {_CIRCLE_SIDES} corners at a positive radius around a single point, else null",
        _require_srid_sql(PLANE_SRID, _circle_sql(), "g"),
    ),
    "geo_from_text": (
        "text string",
        _GEOMETRY_DDL,
        "A point, line, polygon or multipolygon from SRID=n; and well-known text, else null",
        f"""transform(array({wkt.parse_sql("text")}),
            p -> if(p IS NULL, NULL, {geometry_sql(dimension_sql("p.kind"), "p.parts", "p.srid")}))[0]""",
    ),
    "geo_as_text": (
        f"g {_GEOMETRY_DDL}",
        "string",
        "Well-known text",
        f"'SRID=' || g.srid || ';' || {_wkt_sql()}",
    ),
    "geo_type": (
        f"g {_GEOMETRY_DDL}",
        "string",
        "POINT, LINESTRING or POLYGON, after MULTI if there are several parts",
        "if(size(g.parts) > 1, 'MULTI', '') || elt(g.dimension + 1, 'POINT', 'LINESTRING', 'POLYGON')",
    ),
    "geo_is_empty": (
        f"g {_GEOMETRY_DDL}",
        "boolean",
        "Whether there is no vertex, as in the intersection of geometries that lie apart",
        "array_size(flatten(flatten(g.parts))) = 0",
    ),
    "geo_x": (
        f"g {_GEOMETRY_DDL}",
        "double",
        "The x or longitude of the first vertex",
        _FIRST_VERTEX_TEMPLATE.format("g", "x"),
    ),
    "geo_y": (
        f"g {_GEOMETRY_DDL}",
        "double",
        "The y or latitude of the first vertex",
        _FIRST_VERTEX_TEMPLATE.format("g", "y"),
    ),
    "geo_vertices": (
        f"g {_GEOMETRY_DDL}",
        "array<struct<x: double, y: double>>",
        "The vertices of all parts and rings in order. Count them with size, or list them with posexplode",
        "flatten(flatten(g.parts))",
    ),
    "geo_length": (
        f"g {_GEOMETRY_DDL}",
        "double",
        "The metres of all lines or rings",
        _require_srid_sql(
            PLANE_SRID,
            _array_sum_sql("flatten(g.parts)", "ring", length_sql("ring")),
            "g",
        ),
    ),
    "geo_area": (
        f"g {_GEOMETRY_DDL}",
        "double",
        "Square metres, without holes",
        _require_srid_sql(PLANE_SRID, _area_sql(), "g"),
    ),
    "geo_sphere_distance": (
        f"a {_GEOMETRY_DDL}, b {_GEOMETRY_DDL}",
        "double",
        "The metres on the mean sphere between two points in degrees",
        _require_srid_sql(
            WGS84_SRID,
            great_circle_sql(
                *(_FIRST_VERTEX_TEMPLATE.format(g, axis) for g in "ab" for axis in "xy")
            ),
            "a",
            "b",
        ),
    ),
    "geo_cells": (
        f"g {_GEOMETRY_DDL}, size_m double, margin_m double DEFAULT 0",
        "array<struct<cell_x: int, cell_y: int>>",
        "Square cells that cover all within a margin of the geometry. Explode them and join on them",
        _require_srid_sql(PLANE_SRID, _grid_cells_sql(), "g"),
    ),
    "trajectory_of": (
        f"instants {_TRAJECTORY_DDL}",
        _TRAJECTORY_DDL,
        "The finite instants in order of time, of simultaneous ones the lowest place, or null if there are none",
        _sort_by_time_sql(),
    ),
    "trajectory_line": (
        f"trajectory {_TRAJECTORY_DDL}",
        _GEOMETRY_DDL,
        "The line along which a trajectory runs",
        line_sql(select_fields_sql("trajectory", "x", "y")),
    ),
    "place_at": (
        f"trajectory {_TRAJECTORY_DDL}, at_s double",
        _GEOMETRY_DDL,
        "Where a trajectory is at a time, or at which end it stands outside its span",
        f"transform(array({interpolate_position_sql('trajectory', 'at_s')}), p -> {point_sql('p.x', 'p.y')})[0]",
    ),
    "trajectory_during": (
        f"trajectory {_TRAJECTORY_DDL}, from_s double, to_s double",
        _TRAJECTORY_DDL,
        "The part of a trajectory within a period, both ends included, or null if it has none",
        _time_slice_sql(),
    ),
    "seconds_into": (
        "service_date date, instant timestamp",
        "double",
        "The seconds from local midnight of a date to an instant",
        f"(unix_micros(instant) - {_MIDNIGHT_PLACEHOLDER}) / 1e6",
    ),
    "instant_of": (
        "service_date date, at_s double",
        "timestamp",
        "The instant that many seconds after local midnight of a date",
        f"timestamp_micros({_MIDNIGHT_PLACEHOLDER} + bigint(rint(at_s * 1e6)))",
    ),
}
_ARROW_UDFS = {
    "geo_transform": relations.projected,
    "geo_distance": relations.distance,
    "geo_intersects": relations.intersects,
    "geo_within_distance": relations.within_distance,
    "geo_intersection": relations.intersection,
    "geo_difference": relations.difference,
    "geo_locate": referencing.fraction_of,
    "geo_interpolate": referencing.point_at,
    "geo_substring": referencing.substring,
    "geo_is_simple": referencing.is_simple,
    "nearest_approach": relations.nearest_approach,
    "trajectory_visits": visits,
}
FUNCTIONS = frozenset(_SQL_UDFS | _ARROW_UDFS)


def register_functions(spark: SparkSession, names: Collection[str] = FUNCTIONS) -> None:
    """Register the named functions (all by default) as temporary functions in the session."""
    for name in names:
        if name in _ARROW_UDFS:
            spark.udf.register(name, _ARROW_UDFS[name])
        else:
            parameters, return_type, description, body = _SQL_UDFS[name]
            signature = (
                f"{name}({parameters}) RETURNS {return_type} COMMENT '{description}'"
            )
            body = body.replace(_MIDNIGHT_PLACEHOLDER, midnight_us_sql("service_date"))
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
