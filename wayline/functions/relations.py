"""Column functions on geometries of any type: projection, distance, nearest approach, intersection and difference.

All except projection take planar geometries. Polygons include their boundaries and exclude their holes, and points
within `TIE_TOLERANCE_M` count as touching. The result is null if any argument is null; a geometry without finite
coordinates is empty and has a null distance.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructType

from wayline.functions import ragged
from wayline.functions.geometry import (
    GEOMETRY,
    LINES,
    POINTS,
    POLYGONS,
    Edges,
    closest_approach_candidates,
    cross,
    find_edge_pairs,
    either_null,
    run_start_mask,
    pack_geometries,
    interpolate_times,
)
from wayline.functions.planar import TIE_TOLERANCE_M
from wayline.functions.projection import PLANE_SRID, WGS84_SRID, degrees_of, plane_of

_APPROACH_SCHEMA = (
    StructType().add("distance_m", "double").add("t_s", "double").add("place", GEOMETRY)
)
_PROJECTIONS = {
    (WGS84_SRID, PLANE_SRID): plane_of,
    (PLANE_SRID, WGS84_SRID): degrees_of,
}


@F.arrow_udf(GEOMETRY)
def projected(geometries: pa.Array, targets: pa.Array) -> pa.Array:
    """Reproject each geometry to its target SRID."""
    sources, dimension, parts = geometries.flatten()
    rings = parts.flatten().flatten()
    part_offsets, ring_offsets, vertex_offsets = (
        ragged.list_offsets(lists) for lists in (parts, parts.flatten(), rings)
    )
    row, (x, y) = ragged.parent_indices(
        vertex_offsets[ring_offsets[part_offsets]]
    ), map(np.copy, ragged.fields(rings, 0, 1))
    srid_pairs = np.column_stack(
        [srids.fill_null(0).to_numpy() for srids in (sources, targets)]
    )
    null_mask = either_null(geometries, targets)
    for source, target in np.unique(
        srid_pairs[~null_mask & (srid_pairs[:, 0] != srid_pairs[:, 1])], axis=0
    ).tolist():
        if (source, target) not in _PROJECTIONS:
            raise ValueError(f"There is no projection from SRID {source} to {target}")
        selected = (srid_pairs == (source, target)).all(axis=1)[row]
        x[selected], y[selected] = _PROJECTIONS[source, target](
            x[selected], y[selected]
        )
    projected_parts = ragged.pack_lists(
        part_offsets,
        ragged.pack_lists(ring_offsets, ragged.pack_structs(vertex_offsets, x=x, y=y)),
    )
    columns = [targets.cast(pa.int32()), dimension, projected_parts]
    return pa.StructArray.from_arrays(columns, GEOMETRY.names, mask=pa.array(null_mask))


@F.arrow_udf(DoubleType())
def distance(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Return the minimum distance in metres between two geometries, or 0 if one contains the other."""
    left, right = Edges.of(ones), Edges.of(others)
    distance_m = _find_closest_approach(left, right, np.inf)[0]
    distance_m[right.row[_covered_rings(right, left)]] = 0
    return pa.array(distance_m, mask=np.isinf(distance_m))


@F.arrow_udf(BooleanType())
def intersects(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Return whether two geometries have at least one point in common."""
    left, right = Edges.of(ones), Edges.of(others)
    intersecting = _find_closest_approach(left, right, 0)[0] <= TIE_TOLERANCE_M
    intersecting[right.row[_covered_rings(right, left)]] = True
    return pa.array(intersecting, mask=either_null(ones, others))


@F.arrow_udf(BooleanType())
def within_distance(ones: pa.Array, others: pa.Array, limits: pa.Array) -> pa.Array:
    """Return whether two geometries are within the limit in metres, inclusive. More distant edge pairs are pruned."""
    left, right = Edges.of(ones), Edges.of(others)
    limit = limits.cast(pa.float64()).to_numpy(zero_copy_only=False)
    distance_m = _find_closest_approach(left, right, np.nan_to_num(limit))[0]
    distance_m[right.row[_covered_rings(right, left)]] = 0
    return pa.array(
        np.isfinite(distance_m) & (distance_m <= limit + TIE_TOLERANCE_M),
        mask=either_null(ones, others) | np.isnan(limit),
    )


@F.arrow_udf(_APPROACH_SCHEMA)
def nearest_approach(trajectories: pa.Array, targets: pa.Array) -> pa.Array:
    """Return the distance, time (to the microsecond) and `place` of each trajectory's closest approach to a geometry,
    interpolating between instants. Ties go to the earliest edge, so entering a polygon gives the first entry point.
    """
    path = Edges.of_lines(trajectories)
    distance_m, edge, fraction = _find_closest_approach(path, Edges.of(targets), np.inf)
    null_mask = np.isinf(distance_m)
    rows = np.flatnonzero(~null_mask)
    edge = edge[~null_mask]
    fraction = fraction[~null_mask]
    times = np.zeros(len(distance_m))
    positions = np.zeros(len(distance_m), complex)
    times[rows], positions[rows] = interpolate_times(
        trajectories, path, edge, fraction
    ), path.place(edge, fraction)
    points = pack_geometries(
        [[[point]] for point in positions[:, None]],
        np.full(len(positions), POINTS),
        null_mask,
    )
    return pa.StructArray.from_arrays(
        [distance_m, times.round(6), points],
        _APPROACH_SCHEMA.names,
        mask=pa.array(null_mask),
    )


@F.arrow_udf(GEOMETRY)
def intersection(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Return the intersection of two geometries in the lower of their dimensions, omitting lower-dimensional contact
    with a polygon. Two lines with no overlapping segment return their intersection points.
    """
    dimensions = [
        geometries.flatten()[1].fill_null(0).to_numpy() for geometries in (ones, others)
    ]
    combined = pa.concat_arrays([ones, others.cast(ones.type)])
    swap = dimensions[0] > dimensions[1]
    left, right = (
        Edges.of(combined.take(np.arange(len(ones)) + len(ones) * use_second))
        for use_second in (swap, ~swap)
    )
    rows = _overlay(left, right, inside=True)
    dimension = left.dimension.copy()
    needs_points = (
        (dimension == LINES)
        & (right.dimension == LINES)
        & (np.fromiter(map(len, rows), int) == 0)
    )
    if needs_points.any():
        edge, fraction = _find_edge_intersections(left, right)
        for row, point in zip(left.row[edge], left.place(edge, fraction)):
            if needs_points[row] and not (
                rows[row] and abs(rows[row][-1][0][0] - point) <= TIE_TOLERANCE_M
            ):
                rows[row].append([np.array([point])])
        dimension[needs_points] = POINTS
    return pack_geometries(rows, dimension, either_null(ones, others))


@F.arrow_udf(GEOMETRY)
def difference(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Subtract the second geometry from the first."""
    left = Edges.of(ones)
    return pack_geometries(
        _overlay(left, Edges.of(others), inside=False),
        left.dimension,
        either_null(ones, others),
    )


def _covered_rings(left: Edges, right: Edges) -> np.ndarray:
    """Return the first edge of each ring in `left` whose start point is covered by a polygon in `right`."""
    edge = np.flatnonzero(
        run_start_mask(left.ring) & (right.dimension[left.row] == POLYGONS)
    )
    return edge[right.covers(left.tail[edge], left.row[edge])[0]]


def _find_closest_approach(
    left: Edges, right: Edges, max_distance: float | np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per row, the minimum distance to `right` and the edge and fraction of `left` where it first occurs.
    Distances above `max_distance` may be reported as infinite."""
    min_distance = np.full(len(left.dimension), max_distance, float)

    def may_be_nearest(row, centre_offset, radii, first_vertex_offset) -> np.ndarray:
        np.minimum.at(min_distance, row, np.abs(first_vertex_offset))
        return np.abs(centre_offset) - radii <= min_distance[row] + TIE_TOLERANCE_M

    edge, right_edge = find_edge_pairs(left, right, may_be_nearest)
    (fractions, distances), covered_edges = closest_approach_candidates(
        left, edge, right, right_edge
    ), _covered_rings(left, right)
    edge = np.append(np.broadcast_to(edge, fractions.shape), covered_edges)
    fraction = np.append(fractions, 0 * covered_edges)
    distance_m = np.append(distances, 0 * covered_edges)
    np.minimum.at(min_distance, left.row[edge], distance_m)
    tied = np.flatnonzero(distance_m <= min_distance[left.row[edge]] + TIE_TOLERANCE_M)
    tied = tied[
        np.lexsort(
            (fraction[tied], np.maximum(distance_m[tied], TIE_TOLERANCE_M), edge[tied])
        )
    ]
    best = tied[run_start_mask(left.row[edge[tied]])]
    result = (
        np.full(len(min_distance), np.inf),
        np.zeros(len(min_distance), np.int64),
        np.zeros(len(min_distance)),
    )
    for column, values in zip(result, (distance_m, edge, fraction)):
        column[left.row[edge[best]]] = values[best]
    return result


def _find_edge_intersections(
    left: Edges, right: Edges
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted edge indices and fractions at which `left` intersects an edge of `right`."""
    edge, right_edge = find_edge_pairs(
        left,
        right,
        lambda _, centre_offset, radii, __: np.abs(centre_offset) - radii
        <= TIE_TOLERANCE_M,
    )
    fractions, distances = closest_approach_candidates(left, edge, right, right_edge)
    edge = np.broadcast_to(edge, fractions.shape)[distances <= TIE_TOLERANCE_M]
    fraction = fractions[distances <= TIE_TOLERANCE_M]
    order = np.lexsort((fraction, edge))
    return edge[order], fraction[order]


def _overlay(left: Edges, right: Edges, inside: bool) -> list[list[list[np.ndarray]]]:
    """Return, per row, the parts of `left` inside `right`, or outside it if `inside` is false.

    A result polygon's boundary consists of segments from both input boundaries. A shared segment belongs to the
    intersection if both polygons lie on the same side of it, and to the difference if they lie on opposite sides.
    """
    both_polygons = (left.dimension == POLYGONS) & (right.dimension == POLYGONS)

    def keep_left(row, covered, on_boundary, same_side) -> np.ndarray:
        shared = (
            np.where(both_polygons[row] & on_boundary, same_side, covered)
            & (left.dimension <= right.dimension)[row]
        )
        return shared == inside

    def keep_right(row, covered, on_boundary, _) -> np.ndarray:
        return both_polygons[row] & covered & ~on_boundary

    linework = _clip_linework(left, right, keep_left)
    right_linework = (
        _clip_linework(right, left, keep_right) if both_polygons.any() else []
    )
    for row in np.flatnonzero(both_polygons):
        linework[row] += [
            line if inside else line[::-1] for line in right_linework[row]
        ]
    return [
        _polygonize(row) if dimension == POLYGONS else [[line] for line in row]
        for row, dimension in zip(linework, left.dimension)
    ]


def _clip_linework(left: Edges, right: Edges, predicate) -> list[list[np.ndarray]]:
    """Split `left` at its intersections with `right` and merge the segments that satisfy `predicate`. Polygon
    boundaries are oriented with the interior on their left-hand side."""
    rows = [[] for _ in left.dimension]
    all_edges = np.arange(len(left.row))
    split_edge, split_fraction = _find_edge_intersections(left, right)
    edge = np.append(all_edges, split_edge)
    start = np.append(0.0 * all_edges, split_fraction)
    order = np.lexsort((start, edge))
    edge = edge[order]
    start = start[order]
    run_id = np.cumsum(np.append(run_start_mask(left.ring), split_edge >= 0)[order])
    end = np.where(np.roll(run_start_mask(edge), -1), 1, np.roll(start, -1))
    length = (end - start) * np.abs(left.head - left.tail)[edge]
    is_point = left.dimension[left.row[edge]] == POINTS
    segments = np.flatnonzero(
        np.where(is_point, run_start_mask(edge), length > TIE_TOLERANCE_M)
    )

    # All segments between two intersections have the same classification, so test only the midpoint of the longest.
    probe = segments[np.lexsort((-length[segments], run_id[segments]))][
        run_start_mask(run_id[segments])
    ]
    covered, boundary_edge = right.covers(
        left.place(edge[probe], (start + end)[probe] / 2), left.row[edge[probe]]
    )
    orientation = _edge_orientations(left)
    left_direction = orientation * (left.head - left.tail)
    right_direction = np.append(
        _edge_orientations(right) * (right.head - right.tail), 0
    )
    same_side = (
        left_direction[edge[probe]] * right_direction[boundary_edge].conj()
    ).real > 0
    selected_probes = probe[
        predicate(left.row[edge[probe]], covered, boundary_edge >= 0, same_side)
    ]
    selected = np.flatnonzero(np.isin(run_id[segments], run_id[selected_probes]))

    breaks = np.flatnonzero(
        run_start_mask(selected - np.arange(len(selected)))
        | run_start_mask(left.ring[edge[segments[selected]]])
    )
    for chain in np.split(segments[selected], breaks)[1:]:
        first_edge = edge[chain[0]]
        last_segment = chain[-1:]
        vertices = np.append(
            left.place(edge[chain], start[chain]),
            left.place(edge[last_segment], end[last_segment]),
        )
        rows[left.row[first_edge]].append(
            vertices[:1] if is_point[chain[0]] else vertices[:: orientation[first_edge]]
        )
    return rows


def _edge_orientations(edges: Edges) -> np.ndarray:
    """Return -1 for each edge with its polygon's interior on the right-hand side, otherwise 1."""
    origin = edges.tail[edges.bounds[edges.row]]
    clockwise = (
        np.bincount(edges.ring, cross(edges.tail - origin, edges.head - origin))[
            edges.ring
        ]
        < 0
    )
    is_exterior = edges.ring == edges.ring[edges.part.searchsorted(edges.part)]
    return np.where(
        (edges.dimension[edges.row] == POLYGONS) & (clockwise == is_exterior), -1, 1
    )


def _polygonize(lines: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Merge lines into closed rings and assign each hole (clockwise ring) to the smallest exterior ring containing it."""

    def signed_area(ring: np.ndarray) -> float:
        return cross(ring[:-1] - ring[0], ring[1:] - ring[0]).sum() / 2

    def contains(ring: np.ndarray, point: complex) -> bool:
        return (
            abs(np.angle((ring[1:] - point) * np.conj(ring[:-1] - point)).sum()) > np.pi
        )

    rings = []
    while lines:
        chain = [lines.pop()]
        while nearest := np.argmin(
            [abs(line[0] - chain[-1][-1]) for line in [chain[0], *lines]]
        ):
            chain.append(lines.pop(nearest - 1))
        rings.append(np.concatenate([*(line[:-1] for line in chain), chain[0][:1]]))
    parts = [[ring] for ring in sorted(rings, key=signed_area) if signed_area(ring) > 0]
    for hole in (ring for ring in rings if signed_area(ring) < 0):
        next((part for part in parts if contains(part[0], hole[:2].mean())), []).append(
            hole
        )
    return parts
