"""Simplify a trajectory to the fewest instants that keep it within a distance tolerance at all times."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wayline.functions import ragged

# Unit normals of a regular octagon's sides, and its apothem (rounded down) when inscribed in a unit circle.
_SIDES = np.exp(2j * np.pi * np.arange(8) / 8)
_INSCRIBED = 0.92

_SHORTCUTS_PER_CHUNK = 2**15
_INSTANTS_PER_CHUNK = 2**20


def simplified_trajectory_indices(trajectory: str, tolerance_m: float) -> Column:
    """Return the indices to keep from an array of (x, y, t_s), always including the first and last.

    A shortcut between two instants is valid if a vehicle following it at constant speed is within the tolerance at
    every skipped instant. The result is a shortest path over valid shortcuts (Imai and Iri 1988). Breadth-first
    search stores one predecessor per instant, so memory is linear in the number of instants.
    """

    @F.arrow_udf("array<int>")
    def find_shortest_paths(trajectories: pa.Array) -> pa.Array:
        offsets = ragged.list_offsets(trajectories)
        x, y, t = ragged.fields(trajectories, "x", "y", "t_s")
        positions = x + 1j * y
        first = offsets[ragged.parent_indices(offsets)]
        last = offsets[ragged.parent_indices(offsets) + 1] - 1
        predecessor = np.full(len(t), -1)
        frontier = np.unique(first)
        predecessor[frontier] = frontier
        visited = predecessor >= 0
        while len(frontier := frontier[~visited[last[frontier]]]):
            chunks = np.array_split(
                frontier[::-1], len(frontier) // _SHORTCUTS_PER_CHUNK + 1
            )
            frontier = np.concatenate(
                [
                    _expand_frontier(
                        positions, t, last, chunk, tolerance_m, predecessor, visited
                    )
                    for chunk in chunks
                ]
            )
            visited[frontier] = True

        on_path = np.zeros(len(t), bool)
        current = np.unique(last)
        while len(current := current[~on_path[current]]):
            on_path[current], current = True, predecessor[current]
        indices = np.flatnonzero(on_path)
        return ragged.pack_lists(
            np.searchsorted(indices, offsets),
            (indices - first[indices]).astype(np.int32),
        )

    return find_shortest_paths(trajectory)


def _expand_frontier(
    positions, t, last, start, tolerance, predecessor, visited
) -> np.ndarray:
    """Return the instants newly reached by a shortcut from `start`. Update `predecessor` in place with the latest
    start that reaches each unvisited instant.

    Each skipped instant constrains a shortcut's velocity to a disc. Inscribed and circumscribed octagons accept or
    reject most velocities without rescanning the instants. A start is pruned once the intersection of its outer
    octagons is empty.
    """
    inner = outer = np.full((len(start), 1, len(_SIDES)), np.inf)
    discovered, last_span = [], 0
    while len(start):
        spans = (
            last_span
            + 1
            + np.arange(min(last_span + 4, _SHORTCUTS_PER_CHUNK // len(start) + 1))
        )
        origin, unclamped_end = np.broadcast_arrays(
            start[:, None], start[:, None] + spans
        )
        end = np.minimum(unclamped_end, last[origin])
        duration_s = (t[end] - t[origin])[..., None]
        projected_velocity = (
            (positions[end] - positions[origin])[..., None] / duration_s * _SIDES
        ).real
        outer = np.minimum.accumulate(
            np.hstack([outer, projected_velocity + tolerance / duration_s]), axis=1
        )
        inner = np.minimum.accumulate(
            np.hstack(
                [inner, projected_velocity + _INSCRIBED * tolerance / duration_s]
            ),
            axis=1,
        )

        is_candidate = (
            (end == unclamped_end) & ~visited[end] & (origin > predecessor[end])
        )
        valid = is_candidate & (projected_velocity <= outer[:, :-1]).all(axis=2)
        needs_exact_check = valid & (projected_velocity > inner[:, :-1]).any(axis=2)
        valid[needs_exact_check] = _is_within_tolerance(
            positions, t, origin[needs_exact_check], end[needs_exact_check], tolerance
        )
        valid |= is_candidate & (spans == 1)
        discovered.append(np.unique(end[valid & (predecessor[end] < 0)]))
        np.maximum.at(predecessor, end[valid], origin[valid])

        active = (end[:, -1] < last[start]) & (
            sum(np.hsplit(outer[:, -1], 2)) >= 0
        ).all(axis=1)
        start = start[active]
        inner = inner[active, -1:]
        outer = outer[active, -1:]
        last_span = spans[-1]
    return np.concatenate(discovered)


def _is_within_tolerance(positions, t, origin, end, tolerance) -> np.ndarray:
    """Return whether each shortcut is within the tolerance at every instant it skips."""
    valid = np.ones(len(origin), bool)
    chunk_size = _INSTANTS_PER_CHUNK // (end - origin).max(initial=1) + 1
    for offset in range(0, len(origin), chunk_size):
        tail = origin[offset : offset + chunk_size, None]
        head = end[offset : offset + chunk_size, None]
        skipped = np.minimum(tail + np.arange((head - tail).max()), head)
        velocity = (positions[head] - positions[tail]) / (t[head] - t[tail])
        error = np.abs(
            positions[tail] + velocity * (t[skipped] - t[tail]) - positions[skipped]
        )
        valid[offset : offset + chunk_size] = (error <= tolerance).all(axis=1)
    return valid
