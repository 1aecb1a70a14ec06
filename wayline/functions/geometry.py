"""A geometry column type for points, lines and polygons, with flat edge arrays for vectorised Arrow batch processing.

A geometry has an `srid`, a `dimension` (0 for points, 1 for lines, 2 for polygons) and `parts`. A part is a list of
rings, and a ring is a list of (x, y). A point or a line is a part with one ring. A polygon's first ring is its exterior
and the others are holes, all closed. In NumPy arrays, points are represented as complex numbers.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.types import ArrayType, StructType

from wayline.functions import ragged
from wayline.functions.planar import TIE_TOLERANCE_M
from wayline.functions.projection import PLANE_SRID

POINTS, LINES, POLYGONS = 0, 1, 2

_RING = ArrayType(StructType().add("x", "double").add("y", "double"))
GEOMETRY = (
    StructType()
    .add("srid", "integer")
    .add("dimension", "integer")
    .add("parts", ArrayType(ArrayType(_RING)))
)


class Edges(NamedTuple):
    """The ordered edges of a batch of geometries. A point is stored as a zero-length edge.

    Ring and part indices are global to the batch. `reached` is the cumulative length at each edge's head, including
    gaps between rings of the same row. Row i has a `dimension` and the edges in `bounds[i]:bounds[i + 1]`.
    """

    tail: np.ndarray
    head: np.ndarray
    ring: np.ndarray
    part: np.ndarray
    row: np.ndarray
    reached: np.ndarray
    bounds: np.ndarray
    dimension: np.ndarray

    @classmethod
    def of(cls, geometries: pa.Array) -> "Edges":
        srid, dimension, parts = geometries.flatten()
        if set(srid.drop_null().unique().to_pylist()) - {PLANE_SRID}:
            raise ValueError(
                f"Geometries are measured in the plane: use geo_transform(geometry, {PLANE_SRID})"
            )
        row_of_part, part_of_ring = (
            ragged.parent_indices(ragged.list_offsets(lists))
            for lists in (parts, parts.flatten())
        )
        return cls._of_rings(
            parts.flatten().flatten(),
            part_of_ring,
            row_of_part,
            dimension.fill_null(0).to_numpy(),
        )

    @classmethod
    def of_lines(cls, lines: pa.Array) -> "Edges":
        """Build edges from arrays of structs with `x` and `y` fields, such as trajectories."""
        return cls._of_rings(
            lines,
            np.arange(len(lines)),
            np.arange(len(lines)),
            np.full(len(lines), LINES),
        )

    @classmethod
    def of_places(cls, points: np.ndarray) -> "Edges":
        idx = np.arange(len(points))
        return cls(
            points,
            points,
            idx,
            idx,
            idx,
            0.0 * idx,
            np.arange(len(points) + 1),
            POINTS * idx,
        )

    @classmethod
    def _of_rings(
        cls, rings: pa.Array, part_of_ring, row_of_part, dimension
    ) -> "Edges":
        x, y = ragged.fields(rings, "x", "y")
        ring_offsets = ragged.list_offsets(rings)
        vertex = x + 1j * y
        ring = ragged.parent_indices(ring_offsets)
        row = row_of_part[part_of_ring[ring]]
        last = ring_offsets[ring + 1] - 1
        is_valid = ~np.isin(row, row[~np.isfinite(vertex)])
        idx = np.flatnonzero(
            is_valid & ((np.arange(len(ring)) < last) | (last == ring_offsets[ring]))
        )
        tail = vertex[idx]
        head = vertex[np.minimum(idx + 1, last[idx])]
        ring = ring[idx]
        row = row[idx]
        gaps = np.where(run_start_mask(row), 0, np.abs(tail - np.roll(head, 1)))
        cum_length = np.cumsum(gaps + np.abs(head - tail))
        row_offsets = row.searchsorted(np.arange(len(dimension) + 1))
        return cls(
            tail,
            head,
            ring,
            part_of_ring[ring],
            row,
            cum_length,
            row_offsets,
            dimension,
        )

    def place(self, edge: np.ndarray, fraction: np.ndarray) -> np.ndarray:
        return np.where(
            fraction == 1,
            self.head[edge],
            self.tail[edge] + fraction * (self.head[edge] - self.tail[edge]),
        )

    def circle(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the centre and radius of a bounding circle for each edge range.

        Every point in a range lies within half the range's length of the midpoint of its endpoints.
        """
        length = (
            self.reached[last]
            - self.reached[first]
            + np.abs(self.head[first] - self.tail[first])
        )
        return (self.tail[first] + self.head[last]) / 2, length / 2 + (
            last - first
        ) * np.spacing(self.reached[last])

    def covers(
        self, points: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each point is in or on its row's geometry, and the index of an edge it lies on (or -1)."""

        def may_intersect_ray(_, centre_delta, radii, __) -> np.ndarray:
            return (np.abs(centre_delta.imag) <= radii + TIE_TOLERANCE_M) & (
                centre_delta.real <= radii + TIE_TOLERANCE_M
            )

        point_idx, edge = find_edge_pairs(
            Edges.of_places(points), self, may_intersect_ray, rows
        )
        tail = self.tail[edge] - points[point_idx]
        head = self.head[edge] - points[point_idx]
        is_on_edge = (
            np.abs(tail + nearest_edge_fraction(0, tail, head) * (head - tail))
            <= TIE_TOLERANCE_M
        )
        boundary_edge = np.full(len(points), -1)
        boundary_edge[point_idx[is_on_edge]] = edge[is_on_edge]

        crosses_ray = ((tail.imag > 0) != (head.imag > 0)) & (
            cross(tail, head) * (head.imag - tail.imag) > 0
        )
        point_part_keys, n_crossings = np.unique_counts(
            (point_idx << 32 | self.part[edge])[crosses_ray]
        )
        is_inside = np.isin(
            np.arange(len(points)), point_part_keys[n_crossings % 2 == 1] >> 32
        )
        return (boundary_edge >= 0) | (
            is_inside & (self.dimension[rows] == POLYGONS)
        ), boundary_edge


def find_edge_pairs(
    left: Edges, right: Edges, predicate: Callable, right_rows: np.ndarray | None = None
) -> tuple:
    """Return the indices of the `left` and `right` edge pairs that satisfy `predicate`.

    Rows are matched by position unless `right_rows` is given. Edge ranges are bisected only while they satisfy the
    predicate, so distant edges are never compared. For each pair of ranges, `predicate` receives the left row index,
    the vector between their bounding circle centres, the sum of the radii, and the vector between their first vertices.
    """
    left_rows = np.arange(len(left.dimension))
    right_rows = left_rows if right_rows is None else right_rows
    pairs = np.stack(
        [
            left_rows,
            left.bounds[left_rows],
            left.bounds[left_rows + 1] - 1,
            right.bounds[right_rows],
            right.bounds[right_rows + 1] - 1,
        ]
    )
    pairs = pairs[:, (pairs[1] <= pairs[2]) & (pairs[3] <= pairs[4])]
    matches = [np.empty((5, 0), np.int64)]
    while pairs.size:
        left_rows, left_first, left_last, right_first, right_last = pairs
        (left_centre, left_radius), (right_centre, right_radius) = left.circle(
            left_first, left_last
        ), right.circle(right_first, right_last)
        is_match = predicate(
            left_rows,
            left_centre - right_centre,
            left_radius + right_radius,
            left.tail[left_first] - right.tail[right_first],
        )
        is_leaf = (left_first == left_last) & (right_first == right_last)
        matches.append(pairs[:, is_match & is_leaf])
        split_left = (left_first < left_last) & (
            (left_radius >= right_radius) | (right_first == right_last)
        )
        lower_half = pairs[:, is_match & ~is_leaf]
        side = np.where(split_left, 1, 3)[is_match & ~is_leaf]
        upper_half = lower_half.copy()
        pair_idx = np.arange(len(side))
        middle = (lower_half[side, pair_idx] + lower_half[side + 1, pair_idx]) // 2
        lower_half[side + 1, pair_idx], upper_half[side, pair_idx] = middle, middle + 1
        pairs = np.hstack([lower_half, upper_half])
    return tuple(np.hstack(matches)[[1, 3]])


def closest_approach_candidates(
    left: Edges, left_edge: np.ndarray, right: Edges, right_edge: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return five candidate fractions along each left edge and their distances to the right edge.

    The candidates are the left edge's endpoints, the projections of the right edge's endpoints, and the intersection
    of the two lines. One of them is the point of closest approach.
    """
    a = left.tail[left_edge]
    b = left.head[left_edge]
    c = right.tail[right_edge]
    d = right.head[right_edge]
    det = cross(b - a, d - c)
    intersection = np.clip(cross(c - a, d - c) / np.where(det == 0, np.inf, det), 0, 1)
    fractions = np.stack(
        [
            0 * det,
            0 * det + 1,
            nearest_edge_fraction(c, a, b),
            nearest_edge_fraction(d, a, b),
            intersection,
        ]
    )
    deltas = a - c + fractions * (b - a)
    return fractions, np.abs(deltas - nearest_edge_fraction(deltas, 0, d - c) * (d - c))


def nearest_edge_fraction(point, tail, head) -> np.ndarray:
    length_sq = np.abs(head - tail) ** 2
    return np.clip(
        ((point - tail) * np.conj(head - tail)).real
        / np.where(length_sq > 0, length_sq, 1),
        0,
        1,
    )


def cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.real * b.imag - a.imag * b.real


def run_start_mask(groups: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values. Values must be non-negative."""
    return np.diff(groups, prepend=-1) != 0


def either_null(left: pa.Array, right: pa.Array) -> np.ndarray:
    return left.is_null().to_numpy(zero_copy_only=False) | right.is_null().to_numpy(
        zero_copy_only=False
    )


def interpolate_times(
    trajectories: pa.Array, edges: Edges, edge: np.ndarray, fraction: np.ndarray
) -> np.ndarray:
    """Interpolate the time at `fraction` along each given edge. `edges` must be built from `trajectories`."""
    (times,), offsets, row = (
        ragged.fields(trajectories, "t_s"),
        ragged.list_offsets(trajectories),
        edges.row[edge],
    )
    tail_idx = offsets[row] + edge - edges.bounds[row]
    head_idx = np.minimum(tail_idx + 1, offsets[row + 1] - 1)
    return times[tail_idx] + fraction * (times[head_idx] - times[tail_idx])


def pack_geometries(
    rows: list[list[list[np.ndarray]]], dimension: np.ndarray, null_mask: np.ndarray
) -> pa.Array:
    """Build an Arrow array of planar geometries from each row's parts."""
    parts = [part for row in rows for part in row]
    rings = [ring for part in parts for ring in part]
    points = np.concatenate([np.empty(0, complex), *rings])
    row_offsets, part_offsets, ring_offsets = (
        np.cumsum([0, *map(len, lists)]) for lists in (rows, parts, rings)
    )
    packed_rings = ragged.pack_structs(
        ring_offsets, x=points.real.copy(), y=points.imag.copy()
    )
    columns = [np.full(len(rows), PLANE_SRID, np.int32), dimension.astype(np.int32)]
    columns.append(
        ragged.pack_lists(row_offsets, ragged.pack_lists(part_offsets, packed_rings))
    )
    return pa.StructArray.from_arrays(columns, GEOMETRY.names, mask=pa.array(null_mask))
