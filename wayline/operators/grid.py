"""Square grid indexing for expressing spatial joins as equi-joins.

An edge is a row with endpoints `x1`, `y1` and `x2`, `y2`. Cell (cell_x, cell_y) is the closed square whose
lower-left corner is (cell_x * size, cell_y * size).
"""

from pyspark.sql import DataFrame

CELL_KEYS = ["cell_x", "cell_y"]

# Allows for floating-point error, which can make an edge through a corner appear to exit a cell before entering it.
_FRACTION_TOLERANCE = 1e-12


def with_point_cells(
    points: DataFrame, size: float, x: str = "x", y: str = "y"
) -> DataFrame:
    """Add the grid cell (`cell_x`, `cell_y`) containing each point."""
    return points.selectExpr(
        "*",
        f"int(floor({x} / {size}D)) AS cell_x",
        f"int(floor({y} / {size}D)) AS cell_y",
    )


def points_to_edges(points: DataFrame) -> DataFrame:
    """Convert points (`x`, `y`) to zero-length edges."""
    return points.selectExpr(
        "* EXCEPT (x, y)", "x AS x1", "y AS y1", "x AS x2", "y AS y2"
    )


def explode_line_edges(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Explode lines into one row per edge, with a zero-based `edge_no`. A single point yields one zero-length edge."""
    n_edges = f"greatest(size({line_col}) - 1, 1)"
    endpoints = f"arrays_zip(slice({line_col}, 1, {n_edges}), slice({line_col}, least(size({line_col}), 2), {n_edges}))"
    return lines.selectExpr(
        f"* EXCEPT ({line_col})", f"posexplode({endpoints}) AS (edge_no, ends)"
    ).selectExpr(
        "* EXCEPT (ends)",
        "ends.`0`.x AS x1",
        "ends.`0`.y AS y1",
        "ends.`1`.x AS x2",
        "ends.`1`.y AS y2",
    )


def explode_edge_strips(
    edges: DataFrame, size: float, margin: float = 0.0
) -> DataFrame:
    """Return one row per edge and grid row (`cell_y`) within `margin` of it. `west` and `east` are the first and last
    cells in range; `t_from` and `t_to` are the edge fractions bounding the part near that grid row.
    """
    y_range = _cell_range_sql("y1", "y2", size, margin)
    strips = edges.selectExpr(
        "*", f"explode(sequence({y_range[0]}, {y_range[1]})) AS cell_y"
    )
    t_from, t_to = _clip_fractions_sql("y", "0D", "1D", size, margin)
    west, east = _cell_range_sql(
        "x1 + t_from * (x2 - x1)", "x1 + t_to * (x2 - x1)", size, margin
    )
    return strips.selectExpr(
        "*",
        f"{t_from} AS t_from",
        f"{t_to} AS t_to",
        f"{west} AS west",
        f"{east} AS east",
    )


def explode_edge_cells(edges: DataFrame, size: float, margin: float = 0.0) -> DataFrame:
    """Return one row per edge and cell within `margin` of it, with the edge fractions `t_from`, `t_to` bounding
    the part in range. The row count scales with edge length rather than bounding box area.
    """
    strips = explode_edge_strips(edges, size, margin)
    cells = strips.selectExpr(
        "* EXCEPT (west, east)", "explode(sequence(west, east)) AS cell_x"
    )
    t_from, t_to = _clip_fractions_sql("x", "t_from", "t_to", size, margin)
    return cells.selectExpr(
        "* EXCEPT (t_from, t_to)", f"{t_from} AS t_from", f"{t_to} AS t_to"
    )


def points_within(points: DataFrame, size: float) -> DataFrame:
    """Filter to points that lie in their assigned cell."""
    return points.filter(f"cell_x = floor(x / {size}D) AND cell_y = floor(y / {size}D)")


def edges_within(edges: DataFrame, size: float, margin: float = 0.0) -> DataFrame:
    """Filter to edges within `margin` of their assigned cell, clipping `t_from` and `t_to` to the part in range."""
    candidates = edges.filter(box_meets_cell_sql("", size, margin))
    for axis in "xy":
        t_from, t_to = _clip_fractions_sql(axis, "t_from", "t_to", size, margin)
        candidates = candidates.selectExpr(
            "* EXCEPT (t_from, t_to)", f"{t_from} AS t_from", f"{t_to} AS t_to"
        )
    return candidates.filter(f"t_from <= t_to + {_FRACTION_TOLERANCE}D")


def box_meets_cell_sql(prefix: str, size: float, margin: float = 0.0) -> str:
    """Build SQL testing whether an edge's bounding box is within `margin` of the cell. `prefix` qualifies its fields."""
    ranges = {
        axis: _cell_range_sql(f"{prefix}{axis}1", f"{prefix}{axis}2", size, margin)
        for axis in "xy"
    }
    return " AND ".join(
        f"cell_{axis} >= {low} AND cell_{axis} <= {high}"
        for axis, (low, high) in ranges.items()
    )


def _cell_range_sql(
    start: str, end: str, size: float, margin: float
) -> tuple[str, str]:
    return (
        f"int(ceil((least({start}, {end}) - {margin}D) / {size}D)) - 1",
        f"int(floor((greatest({start}, {end}) + {margin}D) / {size}D))",
    )


def _clip_fractions_sql(
    axis: str, t_from: str, t_to: str, size: float, margin: float
) -> tuple[str, str]:
    """Build SQL clipping edge fractions to the cell's extent on one axis. Edges perpendicular to it are not clipped."""
    low, high = (
        f"try_divide({bound} - {axis}1, {axis}2 - {axis}1)"
        for bound in (
            f"cell_{axis} * {size}D - {margin}D",
            f"(cell_{axis} + 1) * {size}D + {margin}D",
        )
    )
    return (
        f"greatest({t_from}, least({low}, {high}))",
        f"least({t_to}, greatest({low}, {high}))",
    )
