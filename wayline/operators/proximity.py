"""Distance joins between points and edges."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from wayline.functions.planar import distance_sql, nearest_edge_fraction_sql
from wayline.operators.grid import (
    CELL_KEYS,
    explode_edge_cells,
    edges_within,
    with_point_cells,
    points_within,
)
from wayline.operators.quadtree import cell_join
from wayline.sources.scratch import stage


@dataclass(frozen=True)
class Neighbourhood:
    """Edges listed under every cell from which they may be within `radius`.

    A point then needs only its own cell, so the join finds each pair once and does not multiply the points.
    """

    cells: DataFrame
    radius: float
    cell_size: float

    @classmethod
    def around(
        cls, edges: DataFrame, radius: float, cell_size: float
    ) -> "Neighbourhood":
        return cls(
            explode_edge_cells(edges, cell_size, radius).drop("t_from", "t_to"),
            radius,
            cell_size,
        )

    def staged(self) -> "Neighbourhood":
        """Store the cells, so that the points need no shuffle for as long as they are small enough to broadcast."""
        return Neighbourhood(stage(self.cells), self.radius, self.cell_size)

    def join(self, points: DataFrame) -> DataFrame:
        """One row per point (`x`, `y`) and edge at most the radius away, with the `distance`, the edge's
        nearest place `near_x`, `near_y` and the `share` of the edge up to there."""
        return self._within_radius(
            with_point_cells(points, self.cell_size).join(self.cells, CELL_KEYS)
        )

    def join_places(self, places: DataFrame) -> DataFrame:
        """Like `join`, for when the edges are the many and may crowd into few cells. Those are divided down to the size
        of the radius, below which a quarter would have most of its cell's edges."""
        index = stage(with_point_cells(places, self.cell_size))
        levels = int(math.log2(self.cell_size / self.radius))
        narrow = partial(edges_within, margin=self.radius)
        edges = self.cells.selectExpr("*", "0D AS t_from", "1D AS t_to")
        pairs = cell_join(edges, narrow, index, points_within, self.cell_size, levels)
        return self._within_radius(pairs.drop("level", "t_from", "t_to"))

    def _within_radius(self, pairs: DataFrame) -> DataFrame:
        measured = pairs.selectExpr(
            "* EXCEPT (cell_x, cell_y, x1, y1, x2, y2)",
            f"{nearest_edge_fraction_sql('x - x1', 'y - y1', 'x2 - x1', 'y2 - y1')} AS share",
            "x1 + share * (x2 - x1) AS near_x",
            "y1 + share * (y2 - y1) AS near_y",
            f"{distance_sql('x', 'y', 'near_x', 'near_y')} AS distance",
        )
        return measured.filter(f"distance <= {self.radius}D")
