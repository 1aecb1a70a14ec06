"""Map layers: the province, its districts, malls and roads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions import wkt
from wayline.functions.planar import distance_sql
from wayline.functions.projection import PLANE_SRID, WGS84_SRID, to_degrees, to_plane
from wayline.operators.frames import let, collect_sorted

_MIN_RING_VERTICES = 4
_RING_WINDOW = "OVER (PARTITION BY feature_id ORDER BY part, ring, vertex_no)"

_VALIDATION_ERROR_SQL = f"""CASE
    WHEN geom IS NULL THEN 'no geometry'
    WHEN geometry IS NULL THEN 'empty or malformed text'
    WHEN NOT coalesce(geometry.srid IN ({WGS84_SRID}, {PLANE_SRID}), false) THEN 'unknown SRID'
    WHEN layer = 'mall' AND geometry.kind = 'POINT' THEN NULL
    WHEN layer = 'road' AND geometry.kind = 'LINESTRING' THEN if(size(geometry.parts[0][0]) < 2, 'one vertex', NULL)
    WHEN layer IN ('province', 'district') AND geometry.kind IN ('POLYGON', 'MULTIPOLYGON') THEN if(
        exists(flatten(geometry.parts), r -> size(r) < {_MIN_RING_VERTICES} OR r[0] != element_at(r, -1)),
        'open ring', NULL)
    ELSE 'wrong type for the layer' END"""


def validate_features(map_layers: DataFrame) -> DataFrame:
    """Add each feature's parsed `geometry` and its validation error, if any, as `problem`."""
    return let(map_layers, geometry=wkt.parse("geom"), problem=_VALIDATION_ERROR_SQL)


def get_valid_features(map_layers: DataFrame, layer: str) -> DataFrame:
    """Return the valid features of one layer."""
    return (
        validate_features(map_layers.filter(F.col("layer") == layer))
        .filter("problem IS NULL")
        .drop("geom", "problem")
    )


def get_province(map_layers: DataFrame) -> DataFrame:
    """Return the valid province feature with the lowest id, if any."""
    return get_valid_features(map_layers, "province").orderBy("feature_id").limit(1)


def vertices(features: DataFrame, srid: int = PLANE_SRID) -> DataFrame:
    """Explode features into one row per vertex, with zero-based `part`, `ring` and `vertex_no`. `x` and `y` are in the
    target `srid`; `given_srid`, `given_x` and `given_y` keep the source values."""
    source_vertices = (
        features.selectExpr(
            "* EXCEPT (geometry)",
            "geometry.srid AS given_srid",
            "geometry.kind AS geometry_type",
            "posexplode(geometry.parts) AS (part, rings)",
        )
        .selectExpr("* EXCEPT (rings)", "posexplode(rings) AS (ring, places)")
        .selectExpr("* EXCEPT (places)", "posexplode(places) AS (vertex_no, place)")
        .selectExpr("* EXCEPT (place)", "place.x AS given_x", "place.y AS given_y")
    )
    if srid == PLANE_SRID:
        reprojected = to_plane(source_vertices, "given_x", "given_y")
    else:
        reprojected = to_degrees(
            source_vertices, "given_x", "given_y", names=("x", "y")
        )
    return reprojected.withColumns(
        {
            axis: F.expr(f"if(given_srid = {srid}, given_{axis}, {axis})")
            for axis in "xy"
        }
    )


def _with_next_vertex(vertex_rows: DataFrame) -> DataFrame:
    """Add `next`, the following vertex of the same ring or line."""
    with_next = vertex_rows.withColumn(
        "next", F.expr(f"lead(struct(vertex_no, x, y)) {_RING_WINDOW}")
    )
    return with_next.withColumn("next", F.expr("if(next.vertex_no > 0, next, NULL)"))


def extract_ring_edges(polygons: DataFrame, srid: int = PLANE_SRID) -> DataFrame:
    """Return the edges of all rings, with the feature id as `area_id`."""
    edges = _with_next_vertex(
        vertices(polygons.select("feature_id", "geometry"), srid)
    ).filter("next IS NOT NULL")
    return edges.selectExpr(
        "feature_id AS area_id",
        "part",
        "ring",
        "vertex_no AS edge_no",
        "x AS x1",
        "y AS y1",
        "next.x AS x2",
        "next.y AS y2",
    )


def project_features(features: DataFrame) -> DataFrame:
    """Compute the measurements, bounds and projected `geometry` of valid features, nested as parts, rings and (x, y)."""
    feature_keys = ["feature_id", "layer", "feature_name", "oneway", "geometry_type"]
    bounds = [(func, axis) for func in ("min", "max") for axis in "xy"]
    rollup_aggs = [
        "int(sum(n_points)) AS n_points",
        "sum(length_m) AS length_m",
        "sum(area_m2) AS area_m2",
        *(f"{func}({func}_{axis}) AS {func}_{axis}" for func, axis in bounds),
    ]

    def aggregate_geometry(
        df: DataFrame,
        keys: list[str],
        order_by: str,
        element: str,
        aggregates: list[str],
    ) -> DataFrame:
        return df.groupBy(*feature_keys, *keys).agg(
            *map(F.expr, aggregates),
            collect_sorted(element, order_by).alias("geometry"),
        )

    ring_area_sql = "abs(sum((next.x - x) * (next.y + y))) / 2 * if(ring = 0, 1, -1)"
    ring_aggs = [
        "count(*) AS n_points",
        f"coalesce(sum({distance_sql('x', 'y', 'next.x', 'next.y')}), 0) AS length_m",
        f"if(endswith(geometry_type, 'POLYGON'), {ring_area_sql}, 0) AS area_m2",
        *(f"{func}({axis}) AS {func}_{axis}" for func, axis in bounds),
    ]
    rings = aggregate_geometry(
        _with_next_vertex(vertices(features)),
        ["part", "ring"],
        "vertex_no",
        "struct(x, y)",
        ring_aggs,
    )
    return aggregate_geometry(
        aggregate_geometry(rings, ["part"], "ring", "geometry", rollup_aggs),
        [],
        "part",
        "geometry",
        rollup_aggs,
    )


def build_inventory(features: DataFrame, invalid_features: DataFrame) -> DataFrame:
    """Return one row per feature with its `project_features` measurements, which are null for invalid features."""
    id_columns = ["feature_id", "layer", "feature_name"]
    valid_features = features.selectExpr(
        *id_columns,
        "true AS usable",
        f"* EXCEPT ({', '.join(id_columns)}, oneway, geometry)",
    )
    return valid_features.unionByName(
        invalid_features.selectExpr(*id_columns, "false AS usable"),
        allowMissingColumns=True,
    )
