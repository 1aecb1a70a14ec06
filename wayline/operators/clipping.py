"""Clip polygons to grid cells and compute the area and outline of each intersection."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.frames import PRECEDING_ROWS_FRAME, collect_sorted
from wayline.operators.grid import CELL_KEYS, explode_edge_cells

_OUTLINE_TYPE = "array<array<struct<x: double, y: double>>>"
_CORNERS = ((0, 0), (1, 0), (1, 1), (0, 1))


def clip_to_cells(ring_edges: DataFrame, cell_size: float) -> DataFrame:
    """Return one row per `area_id` and cell in its bounding box, with whether they intersect (`touched`) and the
    intersection's `area` and `outline`. Outline rings are closed: anticlockwise for exteriors, clockwise for holes.
    """
    edges = _orient_rings(ring_edges)
    cell_ranges = [
        f"sequence(int(floor(min({axis}1) / {cell_size}D)), int(floor(max({axis}1) / {cell_size}D))) AS cell_{axis}"
        for axis in "xy"
    ]
    cells = edges.groupBy("area_id").agg(*map(F.expr, cell_ranges))
    for axis in CELL_KEYS:
        cells = cells.withColumn(axis, F.explode(axis))

    join_keys = ["area_id", *CELL_KEYS]
    cells = cells.join(_clip_edges(edges, cell_size), join_keys, "left")
    # Green's theorem: the clipped area is the signed area swept by the cell's boundary segments, plus the cell width
    # times the total rise of all boundary segments farther east in the same row.
    east_window = f"OVER (PARTITION BY area_id, cell_y ORDER BY cell_x DESC {PRECEDING_ROWS_FRAME})"
    cell_areas = cells.selectExpr(
        *join_keys,
        "pieces",
        f"coalesce(sum(rise) {east_window}, 0) / {cell_size}D AS filled",
        f"if(pieces IS NULL, rint(filled) * {cell_size * cell_size}D, filled * {cell_size * cell_size}D + swept) AS area",
    )

    @F.arrow_udf(_OUTLINE_TYPE)
    def build_outlines(segments: pa.Array, areas: pa.Array) -> pa.Array:
        rings = [
            _assemble_rings(cell_segments or [], area / cell_size**2)
            for cell_segments, area in zip(segments.to_pylist(), areas.to_pylist())
        ]
        return pa.array(
            rings,
            pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))),
        )

    global_coords = f"struct((cell_x + v.x) * {cell_size}D AS x, (cell_y + v.y) * {cell_size}D AS y)"
    return cell_areas.withColumn(
        "outline", build_outlines("pieces", "area")
    ).selectExpr(
        *join_keys,
        "pieces IS NOT NULL OR area > 0 AS touched",
        "abs(area) AS area",
        f"transform(outline, ring -> transform(ring, v -> {global_coords})) AS outline",
    )


def _orient_rings(ring_edges: DataFrame) -> DataFrame:
    is_clockwise = (
        "sum((x2 - x1) * (y2 + y1)) OVER (PARTITION BY area_id, part, ring) > 0"
    )
    flagged = ring_edges.withColumn("flip", F.expr(f"({is_clockwise}) = (ring = 0)"))
    reversed_exprs = {
        "x1": "x2",
        "y1": "y2",
        "x2": "x1",
        "y2": "y1",
        "edge_no": "-edge_no",
    }
    return flagged.withColumns(
        {
            name: F.expr(f"if(flip, {expr}, {name})")
            for name, expr in reversed_exprs.items()
        }
    )


def _clip_edges(edges: DataFrame, cell_size: float) -> DataFrame:
    """Return each intersected cell's boundary `pieces` (unit-square coordinates, ring order), `rise` and `swept` area."""
    endpoints = [
        f"least(1D, greatest(0D, ({axis}1 - cell_{axis} * {cell_size}D + {t} * ({axis}2 - {axis}1)) / {cell_size}D)) AS {name}"
        for name, axis, t in (
            ("u1", "x", "t_from"),
            ("v1", "y", "t_from"),
            ("u2", "x", "t_to"),
            ("v2", "y", "t_to"),
        )
    ]
    # A segment on the east side is also on the next cell's west side, and is counted there.
    rise = "if(least(u1, u2) = 1, 0, v2 - v1)"
    return (
        explode_edge_cells(edges, cell_size)
        .selectExpr("*", *endpoints)
        .groupBy("area_id", *CELL_KEYS)
        .agg(
            F.expr(f"sum({rise}) * {cell_size}D AS rise"),
            F.expr(f"sum({rise} * (u1 + u2) / 2) * {cell_size * cell_size}D AS swept"),
            collect_sorted("array(u1, v1, u2, v2)", "part, ring, edge_no").alias(
                "pieces"
            ),
        )
    )


def _assemble_rings(segments: list[list[float]], area: float) -> list[list[tuple]]:
    """Join boundary segments in the unit square into closed rings, following the square's perimeter anticlockwise
    from each exit point to the next entry point (Weiler and Atherton 1977)."""
    successors = {}
    for segment in segments:
        u1, v1, u2, v2 = (round(value, 11) for value in segment)
        if (u1, v1) != (u2, v2) and not (u1 == u2 in (0, 1) or v1 == v2 in (0, 1)):
            successors.setdefault((u1, v1), []).append((u2, v2))

    rings = []
    while successors:
        ring = [next(iter(successors))]
        while len(ring) == 1 or ring[-1] != ring[0]:
            current = ring[-1]
            if current in successors:
                ring.append(successors[current].pop())
                if not successors[current]:
                    del successors[current]
                continue
            exit_pos = _perimeter_position(current)
            entries = [
                point for point in (*successors, ring[0]) if 0 in point or 1 in point
            ] or [ring[0]]
            distance, entry = min(
                ((_perimeter_position(point) - exit_pos) % 4, point)
                for point in entries
            )
            ring += [
                _CORNERS[corner % 4]
                for corner in range(int(exit_pos) + 1, 9)
                if corner < exit_pos + distance
            ]
            ring.append(entry)
        rings.append(ring)

    signed_area = (
        sum(a[0] * b[1] - a[1] * b[0] for ring in rings for a, b in zip(ring, ring[1:]))
        / 2
    )
    return [[*_CORNERS, _CORNERS[0]], *rings] if area - signed_area > 0.5 else rings


def _perimeter_position(point: tuple) -> float:
    """Return a point's anticlockwise distance from the origin along the unit square's perimeter, from 0 to 4."""
    u, v = point
    return u + v if u >= v else 4 - u - v
