"""Detect self-intersections (crossings, touches and overlaps) in lines too long to fit in one row.

Intersecting edges share a grid cell, so each line's edges are grouped by cell across all of its pieces. Dense cells
are subdivided with a quadtree, and each leaf is checked with the exact sweep-line algorithm used by `is_simple`.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.arrays import drop_consecutive_duplicates_sql
from wayline.functions.simplicity import edges_clash
from wayline.operators.frames import PRECEDING_ROWS_FRAME, null_safe_join, let
from wayline.operators.grid import explode_edge_cells, edges_within, explode_line_edges
from wayline.operators.quadtree import LEAF_KEYS, Quadtree
from wayline.sources.scratch import stage

# Units are microdegrees: cells are about 400 m wide and can be subdivided down to a single unit.
_LEVELS = 12
_CELL_SIZE = 2.0**_LEVELS
_ROUNDING_TOLERANCE = 0.01


def check_line_simplicity(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of each non-empty line and whether it is `simple`, as defined by `is_simple`.

    Each input row has a `piece` sequence number and a `line` of (lon, lat) vertices that continues the previous piece.
    """
    microdegrees_sql = (
        "transform(line, v -> struct(rint(v.lon * 1e6) AS x, rint(v.lat * 1e6) AS y))"
    )
    rounded = let(
        pieces.select(*keys, "piece", "line").filter("size(line) > 0"),
        line=microdegrees_sql,
    )
    rounded = stage(
        let(rounded, line=drop_consecutive_duplicates_sql("line", "x", "y"))
    )

    line_window = f"PARTITION BY {', '.join(keys)}"
    endpoints = rounded.selectExpr(
        *keys,
        "piece",
        "size(line) AS size",
        "line[0] AS first",
        "element_at(line, -1) AS last",
    )
    links = stage(
        endpoints.selectExpr(
            "*",
            f"nullif(lag(last) OVER ({line_window} ORDER BY piece), first) AS entry",
        )
        .selectExpr("*", "size - int(entry IS NULL) AS own_edges")
        .selectExpr(
            *keys,
            "piece",
            "entry",
            f"coalesce(sum(own_edges) OVER ({line_window} ORDER BY piece {PRECEDING_ROWS_FRAME}), 0) AS edges_before",
            f"sum(own_edges) OVER ({line_window}) AS n_edges",
        )
    )
    joined = let(
        null_safe_join(rounded, links, [*keys, "piece"]),
        line="if(entry IS NULL, line, array(entry) || line)",
    )
    edges = explode_line_edges(joined.filter("size(line) > 1")).selectExpr(
        *keys, "edges_before + edge_no AS edge_no", "n_edges", "x1", "y1", "x2", "y2"
    )
    cells = explode_edge_cells(edges, _CELL_SIZE, _ROUNDING_TOLERANCE)
    filter_edges = partial(edges_within, margin=_ROUNDING_TOLERANCE)
    leaves = Quadtree.fit(
        cells, filter_edges, _CELL_SIZE, _LEVELS, keys
    ).leaves.groupBy(*keys, *LEAF_KEYS)
    leaf_edges = leaves.agg(
        F.expr("collect_list(struct(edge_no, n_edges, x1, y1, x2, y2)) AS edges")
    )
    results = leaf_edges.select(*keys, (~edges_clash("edges")).alias("simple")).union(
        links.selectExpr(*keys, "NULL")
    )
    return results.groupBy(*keys).agg(F.expr("every(simple) AS simple"))
