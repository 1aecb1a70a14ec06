"""Test trajectory visits to geometries against brute-force distances at sampled times."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_type

from tests.test_relations import (
    box,
    geometry,
    brute_force_distance,
    random_shape,
    rings,
)
from wayline.functions import relations
from wayline.functions.geometry import GEOMETRY, LINES, POINTS, POLYGONS
from wayline.functions.visits import visits

YARD = geometry(POLYGONS, [box(0, 0, 10, 10), box(4, 4, 6, 6)])


def make_geometry_array(geometries):
    return pa.array(geometries, to_arrow_type(GEOMETRY))


def compute_visits(cases):
    """Return the visits as tuples for each (trajectory, geometry, radius) case."""
    trajectories, targets, radii = zip(*cases)
    trajectory_type = pa.list_(
        pa.struct(dict.fromkeys(("x", "y", "t_s"), pa.float64()))
    )
    results = visits.func(
        pa.array(trajectories, trajectory_type),
        make_geometry_array(targets),
        pa.array(radii, pa.float64()),
    )
    return [
        row and [tuple(visit.values()) for visit in row] for row in results.to_pylist()
    ]


def interpolate_position(trajectory, t_s):
    x, y, times = zip(*trajectory)
    return np.interp(t_s, times, x), np.interp(t_s, times, y)


def distance_at(trajectory, t_s, target):
    return brute_force_distance(
        geometry(POINTS, [[interpolate_position(trajectory, t_s)]]), target
    )


@pytest.fixture
def wanderings():
    rng = random.Random(1)

    def random_trajectory(n_points):
        return [
            (rng.uniform(0, 70), rng.uniform(0, 70), t)
            for t in sorted(rng.sample(range(99), n_points))
        ]

    return [
        (random_trajectory(n % 7 + 1), random_shape(rng, n % 3), rng.choice([0, 3, 15]))
        for n in range(180)
    ]


def test_visits_cover_exactly_the_times_within_radius(wanderings):
    results = compute_visits(wanderings)
    for (trajectory, target, radius), intervals in zip(wanderings, results):
        for t_s in np.linspace(trajectory[0][2], trajectory[-1][2], 60):
            in_visit = any(from_s <= t_s <= to_s for from_s, to_s, _ in intervals)
            assert in_visit == (distance_at(trajectory, t_s, target) <= radius)
    assert sum(len(intervals) > 1 for intervals in results) > 20


def test_visits_are_disjoint_end_at_radius_and_match_path_length(wanderings):
    for (trajectory, target, radius), intervals in zip(
        wanderings, compute_visits(wanderings)
    ):
        boundary, times = geometry(LINES, *([ring] for ring in rings(target))), [
            t_s for *_, t_s in trajectory
        ]
        assert all(
            earlier[1] < later[0] for earlier, later in zip(intervals, intervals[1:])
        )
        for from_s, to_s, length_m in intervals:
            path = [
                interpolate_position(trajectory, t_s)
                for t_s in np.clip(times, from_s, to_s)
            ]
            assert length_m == pytest.approx(
                sum(map(math.dist, path, path[1:])), abs=1e-9
            )
            for t_s in {from_s, to_s} - {times[0], times[-1]}:
                assert distance_at(trajectory, t_s, boundary) == pytest.approx(
                    radius, abs=1e-6
                )


def test_results_are_independent_of_batching(wanderings):
    assert [compute_visits([case])[0] for case in wanderings] == compute_visits(
        wanderings
    )


def test_handles_boundaries_holes_stationary_periods_and_invalid_inputs():
    crossing = [(-6, 5, 0), (10, 5, 16), (26, 5, 32)]
    cases = [
        (crossing, YARD, 0, [(6, 10, 4), (12, 16, 4)]),
        (crossing, YARD, 1, [(5, 17, 12)]),
        (crossing, geometry(POINTS, [[(10, 8)]]), 5, [(12, 20, 8)]),
        (crossing, geometry(POINTS, [[(2, 8)]]), 3, [(8, 8, 0)]),
        ([(-6, 0, 0), (10, 0, 16), (10, 16, 32)], YARD, 0, [(6, 26, 20)]),
        ([(-2, 2, 0), (2, -2, 8)], YARD, 0, [(4, 4, 0)]),
        (
            [(-2, 2, 0), (2, 2, 4), (2, 2, 60), (-2, 2, 64), (-2, 2, 99)],
            YARD,
            0,
            [(2, 62, 4)],
        ),
        ([(1, 1, 7)], YARD, 0, [(7, 7, 0)]),
        ([(5, 5, 7)], YARD, 0, []),
        ([], YARD, 0, []),
        ([(1, 1, 0), (math.nan, 1, 1)], YARD, 0, []),
        (crossing, geometry(POLYGONS), 9, []),
        (None, YARD, 0, None),
        (crossing, None, 0, None),
        *((crossing, YARD, radius, None) for radius in (None, -1, math.nan, math.inf)),
    ]
    assert compute_visits([case[:3] for case in cases]) == [case[3] for case in cases]
    assert [compute_visits([case[:3]])[0] for case in cases] == [
        case[3] for case in cases
    ]


def test_within_distance_matches_brute_force():
    rng = random.Random(2)
    cases = [
        (random_shape(rng, n % 3), random_shape(rng, n // 3 % 3), n % 25)
        for n in range(270)
    ]
    expected = [
        brute_force_distance(left, right) <= limit for left, right, limit in cases
    ]
    near_corner = geometry(POINTS, [[(13, 14)]])
    cases += [
        (near_corner, YARD, 5),
        (near_corner, YARD, 4.99),
        (YARD, YARD, -1),
        (YARD, geometry(LINES), math.inf),
    ]
    left_geoms, right_geoms, limits = zip(*cases, (None, YARD, 1), (YARD, YARD, None))
    actual = relations.within_distance.func(
        make_geometry_array(left_geoms),
        make_geometry_array(right_geoms),
        pa.array(limits),
    ).to_pylist()
    assert (
        actual == [*expected, True, False, False, False, None, None]
        and 50 < sum(expected) < 220
    )
