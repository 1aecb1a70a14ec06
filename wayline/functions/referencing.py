"""Linear referencing on geometries: convert between points and fractions of a line's length.

Fractions are measured along all parts of a line in order, excluding the gaps between parts. Functions return null for
a non-line geometry where a line is expected, for null or empty geometries, and for fractions outside [0, 1].
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from wayline.functions import ragged, simplicity
from wayline.functions.geometry import (
    GEOMETRY,
    LINES,
    POINTS,
    Edges,
    run_start_mask,
    nearest_edge_fraction,
    pack_geometries,
)
from wayline.functions.planar import TIE_TOLERANCE_M

# Use the underlying Python function: once called, the UDF holds a JVM object that cannot be serialised to executors.
_is_simple_arrow = simplicity.is_simple.func


class _Measured(NamedTuple):
    """A batch of lines, with each edge's start and end measure (metres along the line) and each row's `length`."""

    edges: Edges
    begin: np.ndarray
    end: np.ndarray
    length: np.ndarray
    is_line: np.ndarray

    @classmethod
    def of(cls, lines: pa.Array) -> "_Measured":
        edges = Edges.of(lines)
        # Accumulate per row so that floating-point rounding does not depend on the other lines in the batch.
        end = np.concatenate(
            [
                np.cumsum(row)
                for row in np.split(np.abs(edges.head - edges.tail), edges.bounds[1:-1])
            ]
        )
        begin = np.where(run_start_mask(edges.row), 0, np.roll(end, 1))
        is_line = (np.diff(edges.bounds) > 0) & (edges.dimension == LINES)
        return cls(edges, begin, end, np.append(0, end)[edges.bounds[1:]], is_line)

    def first_edges(self, mask: np.ndarray) -> np.ndarray:
        """Return the index of the first edge selected by `mask` in each row, skipping rows with no match."""
        edge = np.flatnonzero(mask)
        return edge[run_start_mask(self.edges.row[edge])]

    def place(self, edge: np.ndarray, measure: np.ndarray) -> np.ndarray:
        """Interpolate the point `measure` metres along each line, clamped to the given edge."""
        length = self.end[edge] - self.begin[edge]
        return self.edges.place(
            edge,
            np.clip(
                (measure - self.begin[edge]) / np.where(length > 0, length, 1), 0, 1
            ),
        )


@F.arrow_udf(DoubleType())
def fraction_of(lines: pa.Array, points: pa.Array) -> pa.Array:
    """Return the fraction along each line that is nearest to a single point. Ties resolve to the first edge, and a
    zero-length line returns 0."""
    line = _Measured.of(lines)
    point = Edges.of(points)
    edges, row = line.edges, line.edges.row
    coords = np.append(point.tail, 0)[point.bounds[row]]
    edge_fraction = nearest_edge_fraction(coords, edges.tail, edges.head)
    distance = np.abs(coords - edges.tail - edge_fraction * (edges.head - edges.tail))
    min_distance = np.full(len(lines), np.inf)
    measure = np.zeros(len(lines))
    np.minimum.at(min_distance, row, distance)
    nearest_edge = line.first_edges(distance <= min_distance[row] + TIE_TOLERANCE_M)
    measure[row[nearest_edge]] = np.minimum(
        line.begin + edge_fraction * (line.end - line.begin), line.end
    )[nearest_edge]
    is_valid = line.is_line & (np.diff(point.bounds) == 1) & (point.dimension == POINTS)
    return pa.array(measure / np.where(line.length > 0, line.length, 1), mask=~is_valid)


@F.arrow_udf(GEOMETRY)
def point_at(lines: pa.Array, fractions: pa.Array) -> pa.Array:
    """Return the point at a fraction along each line. At a gap between parts, return the end of the earlier part."""
    return _line_substrings(lines, fractions, fractions)


@F.arrow_udf(GEOMETRY)
def substring(lines: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Return the subline between two fractions: a point if it has zero length, or null if start exceeds end."""
    return _line_substrings(lines, starts, ends)


@F.arrow_udf(BooleanType())
def is_simple(lines: pa.Array) -> pa.Array:
    """Return whether each line, rounded to millimetres, does not cross, touch or overlap itself. Closed lines are
    allowed. Multipart and zero-length lines return null."""
    edges = Edges.of(lines)
    n_parts = np.bincount(edges.row[run_start_mask(edges.ring)], minlength=len(lines))
    is_single_line = ((n_parts == 1) & (edges.dimension == LINES))[edges.row]
    coords_km = (
        np.column_stack(
            [edges.tail[is_single_line], edges.head[is_single_line]]
        ).ravel()
        / 1000
    )
    offsets = 2 * edges.row[is_single_line].searchsorted(np.arange(len(lines) + 1))
    vertices = ragged.pack_structs(
        offsets, lon=coords_km.real.copy(), lat=coords_km.imag.copy()
    )
    return _is_simple_arrow(vertices)


def _line_substrings(lines: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    line = _Measured.of(lines)
    row = line.edges.row
    parts = [[] for _ in range(len(lines))]
    start, end = (
        column.cast(pa.float64()).to_numpy(zero_copy_only=False)
        for column in (starts, ends)
    )
    is_valid = line.is_line & (0 <= start) & (start <= end) & (end <= 1)
    start, end = (
        np.where(is_valid, fraction, 0) * line.length for fraction in (start, end)
    )

    containing_edges = line.first_edges(
        (is_valid & (start == end))[row] & (line.end >= start[row])
    )
    for row_idx, point in zip(
        row[containing_edges],
        line.place(containing_edges, start[row[containing_edges]]),
    ):
        parts[row_idx].append([np.array([point])])

    edges_in_range = np.flatnonzero(
        (start < end)[row] & (line.end > start[row]) & (line.begin < end[row])
    )
    tails, heads = (
        line.place(edges_in_range, measure[row[edges_in_range]])
        for measure in (start, end)
    )
    part_starts = np.flatnonzero(run_start_mask(line.edges.ring[edges_in_range]))
    for first, part_heads in zip(part_starts, np.split(heads, part_starts[1:])):
        parts[row[edges_in_range[first]]].append([np.append(tails[first], part_heads)])
    return pack_geometries(parts, np.where(start < end, LINES, POINTS), ~is_valid)
