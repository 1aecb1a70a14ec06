"""Find the exact time intervals a trajectory spends in or near a geometry, interpolating between instants.

Buffering an edge by a radius gives a convex capsule, so a trajectory edge intersects it in at most one interval. The
interval endpoints split the trajectory into segments. Segments outside all capsules can still be in a polygon's interior.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wayline.functions import ragged
from wayline.functions.geometry import (
    POLYGONS,
    Edges,
    cross,
    find_edge_pairs,
    either_null,
    run_start_mask,
    nearest_edge_fraction,
    interpolate_times,
)
from wayline.functions.planar import TIE_TOLERANCE_M

_VISIT_SCHEMA = (
    StructType().add("from_s", "double").add("to_s", "double").add("length_m", "double")
)


@F.arrow_udf(ArrayType(_VISIT_SCHEMA))
@ragged.in_portions
def visits(trajectories: pa.Array, targets: pa.Array, radii: pa.Array) -> pa.Array:
    """Return each continuous interval spent within the radius of a geometry, in time order, with the metres travelled.

    The radius is inclusive, so touching it counts as a zero-duration visit. Polygons exclude their holes. An empty
    trajectory or geometry has no visits. The result is null if any argument is null or the radius is negative or not finite.
    """
    path = Edges.of_lines(trajectories)
    target = Edges.of(targets)
    radius = radii.cast(pa.float64()).to_numpy(zero_copy_only=False)
    null_mask = either_null(trajectories, targets) | ~np.isfinite(radius) | (radius < 0)
    edge, start, end, in_capsule = _split_path_at_capsules(
        path, target, np.where(null_mask, 0, radius)
    )
    row = path.row[edge]
    length_m = (end - start) * np.abs(path.head - path.tail)[edge]

    # Segments between two capsules are all inside or all outside, so test only the midpoint of the longest.
    run_id = np.cumsum(run_start_mask(row) | run_start_mask(in_capsule))
    candidates = np.flatnonzero(~in_capsule & (target.dimension[row] == POLYGONS))
    probe = candidates[np.lexsort((-length_m[candidates], run_id[candidates]))][
        run_start_mask(run_id[candidates])
    ]
    covered, _ = target.covers(
        path.place(edge[probe], (start + end)[probe] / 2), row[probe]
    )
    inside = (in_capsule | np.isin(run_id, run_id[probe[covered]])) & ~null_mask[row]

    is_run_start = run_start_mask(row) | run_start_mask(inside)
    first = np.flatnonzero(inside & is_run_start)
    last = np.flatnonzero(inside & np.roll(is_run_start, -1))
    columns = (
        interpolate_times(trajectories, path, edge[first], start[first]),
        interpolate_times(trajectories, path, edge[last], end[last]),
        np.add.reduceat(length_m, np.flatnonzero(is_run_start))[inside[is_run_start]],
    )
    offsets = pa.array(row[first].searchsorted(np.arange(len(radius) + 1)), pa.int32())
    return pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays(columns, _VISIT_SCHEMA.names),
        mask=pa.array(null_mask),
    )


def _split_path_at_capsules(
    path: Edges, target: Edges, radius: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split the path at capsule boundaries. Return each segment's edge, start and end fractions, and whether it lies
    in a capsule, in path order."""
    hit_edges, entry_fractions, exit_fractions = _find_capsule_intersections(
        path, target, radius
    )
    all_edges = np.arange(len(path.row))
    edge, start = np.concatenate([hit_edges, all_edges, hit_edges]), np.concatenate(
        [entry_fractions, 0.0 * all_edges, exit_fractions]
    )
    depth_delta = np.repeat(
        [1, 0, -1], [len(hit_edges), len(all_edges), len(hit_edges)]
    )
    order = np.lexsort((-depth_delta, start, edge))
    edge, start, in_capsule = (
        edge[order],
        start[order],
        np.cumsum(depth_delta[order]) > 0,
    )
    end = np.where(np.roll(run_start_mask(edge), -1), 1, np.roll(start, -1))
    return tuple(
        column[in_capsule | (start < end)] for column in (edge, start, end, in_capsule)
    )


def _find_capsule_intersections(
    path: Edges, target: Edges, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the path edge and its entry and exit fractions for every intersecting edge-capsule pair."""
    edge, target_edge = find_edge_pairs(
        path,
        target,
        lambda row, centre_offset, radii, _: np.abs(centre_offset) - radii
        <= radius[row] + TIE_TOLERANCE_M,
    )
    capsule_radius = radius[path.row[edge]]
    origin = path.tail[edge] - target.tail[target_edge]
    direction = (path.head - path.tail)[edge]
    axis = (target.head - target.tail)[target_edge]

    # Each interval bound lies at an edge endpoint, on one of the capsule's circular end caps, or on one of its sides.
    candidates = [0 * capsule_radius, 0 * capsule_radius + 1]
    safe_direction = np.where(direction == 0, 1, direction)
    determinant = cross(direction, axis)
    for centre in (-origin / safe_direction, (axis - origin) / safe_direction):
        half_chord = np.sqrt(
            np.maximum(
                (capsule_radius / np.abs(safe_direction)) ** 2 - centre.imag**2, 0
            )
        )
        candidates += [centre.real - half_chord, centre.real + half_chord]
    for side_offset in (-capsule_radius, capsule_radius):
        candidates.append(
            (cross(axis, origin) + side_offset * np.abs(axis))
            / np.where(determinant == 0, np.inf, determinant)
        )
    fractions = np.clip(candidates, 0, 1)
    points = origin + fractions * direction
    in_capsule = (
        np.abs(points - nearest_edge_fraction(points, 0, axis) * axis)
        <= capsule_radius + TIE_TOLERANCE_M
    )
    hit = in_capsule.any(axis=0)
    return (
        edge[hit],
        np.where(in_capsule, fractions, 1).min(axis=0)[hit],
        np.where(in_capsule, fractions, 0).max(axis=0)[hit],
    )
