"""Detect lines that cross, touch or overlap themselves, using exact arithmetic on integer microdegrees."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from wayline.functions import ragged


@F.arrow_udf(BooleanType())
@ragged.in_portions
def is_simple(lines: pa.Array) -> pa.Array:
    """Return whether edges meet only at the vertex between consecutive edges or at the start of a closed line.

    Vertices have the fields `lon` and `lat`. Consecutive duplicate vertices are ignored, and a line with fewer
    than two distinct vertices returns null. Edges are swept along the line's dominant axis, so each is compared
    only with those that overlap it on that axis. Checking a line stops at its first self-intersection.
    """
    coords = np.rint(np.stack(ragged.fields(lines, "lon", "lat")) * 1e6).astype(
        np.int64
    )
    row = ragged.parent_indices(ragged.list_offsets(lines))
    edge = np.flatnonzero(
        (row[1:] == row[:-1]) & (coords[:, 1:] != coords[:, :-1]).any(axis=0)
    )
    row = row[edge]
    tail = coords[:, edge]
    head = coords[:, edge + 1]
    n_edges = np.bincount(row, minlength=len(lines))
    return pa.array(
        _sweep_is_simple(
            len(lines), row, np.arange(len(row)), n_edges[row], tail, head
        ),
        mask=n_edges == 0,
    )


@F.arrow_udf(BooleanType())
@ragged.in_portions
def edges_clash(groups: pa.Array) -> pa.Array:
    """Return whether a subset of a line's edges contains a self-intersection. Each edge has its index `edge_no`, the
    line's total `n_edges`, and distinct integer endpoints (`x1`, `y1`) and (`x2`, `y2`).
    """
    fields = ragged.fields(groups, "edge_no", "n_edges", "x1", "y1", "x2", "y2")
    edge_no, n_edges, *endpoints = np.stack(fields).astype(np.int64)
    row = ragged.parent_indices(ragged.list_offsets(groups))
    return pa.array(
        ~_sweep_is_simple(
            len(groups),
            row,
            edge_no,
            n_edges,
            np.stack(endpoints[:2]),
            np.stack(endpoints[2:]),
        )
    )


def _sweep_is_simple(n_rows: int, row, edge_no, n_edges, tail, head) -> np.ndarray:
    """Return whether each row is free of self-intersections, using sweep and prune."""
    total_dx, total_dy = (
        np.bincount(row, np.abs(delta), n_rows) for delta in head - tail
    )
    sweep_along_x = (total_dx >= total_dy)[row]
    low, high = (
        np.where(sweep_along_x, *bound_fn(tail, head))
        for bound_fn in (np.minimum, np.maximum)
    )
    order = np.lexsort((low, row))

    simple = np.ones(n_rows, bool)
    active, offset = np.arange(len(order)), 0
    while len(active):
        offset += 1
        active = active[active + offset < len(order)]
        left = order[active]
        right = order[active + offset]
        overlap = (
            (row[left] == row[right]) & (low[right] <= high[left]) & simple[row[left]]
        )
        active = active[overlap]
        left = left[overlap]
        right = right[overlap]
        earlier, later = np.where(
            edge_no[left] < edge_no[right], (left, right), (right, left)
        )
        index_gap = edge_no[later] - edge_no[earlier]
        closes_ring = (index_gap == n_edges[earlier] - 1) & (
            tail[:, earlier] == head[:, later]
        ).all(axis=0)
        intersecting = _edges_intersect(
            tail[:, earlier],
            head[:, earlier],
            tail[:, later],
            head[:, later],
            (index_gap == 1) | closes_ring,
        )
        simple[row[earlier[intersecting]]] = False
    return simple


def _edges_intersect(a, b, c, d, adjacent):
    """Return whether edges a-b and c-d intersect, ignoring the common vertex of `adjacent` edges."""

    def orientation(u, v):
        return np.sign(u[0] * v[1] - u[1] * v[0])

    backtracks = (orientation(b - a, d - c) == 0) & (
        ((b - a) * (d - c)).sum(axis=0) < 0
    )
    bboxes_overlap = (
        (np.minimum(a, b) <= np.maximum(c, d)) & (np.minimum(c, d) <= np.maximum(a, b))
    ).all(axis=0)
    straddle = (orientation(b - a, c - a) * orientation(b - a, d - a) <= 0) & (
        orientation(d - c, a - c) * orientation(d - c, b - c) <= 0
    )
    return np.where(adjacent, backtracks, bboxes_overlap & straddle)
