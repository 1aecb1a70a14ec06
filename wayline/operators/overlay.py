"""Overlay points and lines on polygons using grid cell equi-joins. Boundaries count as inside and holes as outside."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.arrays import map_adjacent_pairs_sql
from wayline.functions.planar import distance_sql
from wayline.operators.frames import let
from wayline.operators.grid import (
    CELL_KEYS,
    box_meets_cell_sql,
    explode_edge_cells,
    explode_edge_strips,
    edges_within,
    explode_line_edges,
    with_point_cells,
)
from wayline.operators.quadtree import cell_join
from wayline.sources.scratch import stage

# Maximum distance, as a fraction of the cell size, at which a point counts as on a boundary.
_BORDER_TOLERANCE = 1e-10
# Edge fractions within this tolerance are treated as equal.
FRACTION_TOLERANCE = 1e-9
# Maximum quadtree depth for subdividing skewed cells.
_LEVELS = 5


@dataclass(frozen=True)
class Areas:
    """Grid index of polygons, with one row per `area_id` and intersecting cell.

    `border` holds the polygon edges that touch the cell. Most cells have none, so they are fully inside and need no
    containment test. Boundary cells also store `eastwards`: every edge an eastward ray from the cell could cross.
    """

    cells: DataFrame
    cell_size: float

    @classmethod
    def of(cls, ring_edges: DataFrame, cell_size: float) -> "Areas":
        """Build the index from the edges of closed rings, identified by `area_id`, `part`, `ring` and `edge_no`."""
        strips = (
            explode_edge_strips(ring_edges, cell_size)
            .groupBy("area_id", "cell_y")
            .agg(
                F.expr(
                    "collect_list(struct(part, x1, y1, x2, y2, west, east)) AS edges"
                ),
                F.expr("sequence(min(west), max(east)) AS columns"),
            )
        )
        cell_sql = """struct(
            c AS cell_x,
            filter(edges, e -> e.west <= c AND e.east >= c) AS border,
            filter(edges, e -> e.east >= c) AS eastwards)"""
        cells = strips.selectExpr(
            "area_id", "cell_y", f"inline(transform(columns, c -> {cell_sql}))"
        )
        cells = cells.filter(f"size(border) > 0 OR {_contains_centre_sql(cell_size)}")
        return cls(
            stage(
                cells.withColumn(
                    "eastwards", F.expr("if(size(border) > 0, eastwards, border)")
                )
            ),
            cell_size,
        )

    def containing(self, points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
        """Return one row per point and containing `area_id`."""
        candidates = with_point_cells(points, self.cell_size, x, y).join(
            self.cells, CELL_KEYS
        )
        return candidates.filter(self._covers(x, y)).select(*points.columns, "area_id")

    def touching(self, lines: DataFrame) -> DataFrame:
        """Return at least one row per edge of `line`, `area_id` and cell where the edge intersects the area."""
        candidates = self._meeting(explode_line_edges(lines))
        intersecting = candidates.filter(
            f"size(border) = 0 OR exists({_SPLIT_FRACTIONS_SQL}, t -> {self._covers_share('t')})"
        )
        root_cell_exprs = (f"shiftright({name}, level) AS {name}" for name in CELL_KEYS)
        return intersecting.selectExpr(
            *lines.drop("line").columns, "area_id", *root_cell_exprs
        )

    def inside_spans(self, lines: DataFrame) -> DataFrame:
        """Clip `line` to each `area_id`, returning non-overlapping spans of at most one edge each. Every span has
        `start` and `end` positions along the line and a positive `length`."""
        size = f"({self.cell_size}D / shiftleft(1, level))"
        # An edge along a cell boundary belongs to two cells. Use the higher one to avoid double counting.
        edges = self._meeting(
            explode_line_edges(lines).filter("x1 != x2 OR y1 != y2")
        ).filter(
            f"least(x1, x2) < (cell_x + 1) * {size} AND least(y1, y2) < (cell_y + 1) * {size} AND t_from < t_to"
        )
        intervals_sql = map_adjacent_pairs_sql("cuts", "struct(cuts[i] AS t1, b AS t2)")
        is_inside_sql = f"s.t2 - s.t1 > {FRACTION_TOLERANCE}D AND {self._covers_share('(s.t1 + s.t2) / 2')}"
        candidates = let(
            edges,
            cuts=f"if(size(border) = 0, NULL, sort_array({_SPLIT_FRACTIONS_SQL}))",
        )
        spans = candidates.selectExpr(
            "*",
            f"inline(if(cuts IS NULL, array(struct(t_from AS t1, t_to AS t2)), filter({intervals_sql}, s -> {is_inside_sql})))",
        )
        return spans.selectExpr(
            *lines.drop("line").columns,
            "area_id",
            "edge_no + t1 AS start",
            "edge_no + t2 AS end",
            f"(t2 - t1) * {distance_sql('x1', 'y1', 'x2', 'y2')} AS length",
        )

    def _meeting(self, edges: DataFrame) -> DataFrame:
        size = self.cell_size
        return cell_join(
            explode_edge_cells(edges, size),
            edges_within,
            self.cells,
            _prune_areas_to_quadrants,
            size,
            _LEVELS,
        )

    def _covers_share(self, fraction: str) -> str:
        return self._covers(
            f"(x1 + {fraction} * (x2 - x1))", f"(y1 + {fraction} * (y2 - y1))"
        )

    def _covers(self, x: str, y: str) -> str:
        tolerance = f"{self.cell_size * _BORDER_TOLERANCE}D"
        on_boundary_sql = f"""exists(border, e ->
            abs(({x} - e.x1) * (e.y2 - e.y1) - ({y} - e.y1) * (e.x2 - e.x1))
                <= {tolerance} * (abs(e.x2 - e.x1) + abs(e.y2 - e.y1))
            AND abs(2 * {x} - e.x1 - e.x2) <= abs(e.x2 - e.x1) + {tolerance}
            AND abs(2 * {y} - e.y1 - e.y2) <= abs(e.y2 - e.y1) + {tolerance})"""
        return f"(size(border) = 0 OR {_contains_point_sql(x, y)} OR {on_boundary_sql})"


def _prune_areas_to_quadrants(quarters: DataFrame, size: float) -> DataFrame:
    """Prune `border` to the edges near each quadrant. Most quadrants are then fully inside, or outside and dropped."""
    nearby_edges_sql = f"filter(border, e -> {box_meets_cell_sql('e.', size)})"
    candidates = quarters.filter(
        f"size(border) = 0 OR size({nearby_edges_sql}) > 0 OR {_contains_centre_sql(size)}"
    )
    return candidates.withColumn("border", F.expr(nearby_edges_sql))


def _contains_centre_sql(size: float) -> str:
    return _contains_point_sql(
        f"(cell_x + 0.5D) * {size}D", f"(cell_y + 0.5D) * {size}D"
    )


def _contains_point_sql(x: str, y: str) -> str:
    """Build a ray-casting SQL predicate: true if an eastward ray crosses any part's rings an odd number of times."""
    crosses_ray = f"(e.y1 > {y}) != (e.y2 > {y}) AND {x} < e.x1 + try_divide({y} - e.y1, e.y2 - e.y1) * (e.x2 - e.x1)"
    n_crossings = f"size(filter(eastwards, e -> e.part = p AND {crosses_ray}))"
    return f"exists(array_distinct(eastwards.part), p -> {n_crossings} % 2 = 1)"


_CROSS_PRODUCT_SQL = "((x2 - x1) * (c.y2 - c.y1) - (y2 - y1) * (c.x2 - c.x1))"

# Fractions along an edge where it enters the cell, exits it, or intersects the polygon boundary within it.
_SPLIT_FRACTIONS_SQL = f"""concat(array(t_from, t_to), filter(
    transform(border, c -> if(
        abs(try_divide((c.x1 - x1) * (y2 - y1) - (c.y1 - y1) * (x2 - x1), {_CROSS_PRODUCT_SQL}) - 0.5D) <= {0.5 + FRACTION_TOLERANCE}D,
        try_divide((c.x1 - x1) * (c.y2 - c.y1) - (c.y1 - y1) * (c.x2 - c.x1), {_CROSS_PRODUCT_SQL}),
        NULL)),
    share -> share > t_from AND share < t_to))"""
