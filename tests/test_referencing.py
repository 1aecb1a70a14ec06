"""Test linear referencing against a brute-force, edge-by-edge reference implementation."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.samples import nearest_on_edge, collect_sorted_rows
from tests.test_dense_places import is_simple
from wayline.functions import referencing
from wayline.functions.geometry import LINES, POINTS, POLYGONS, pack_geometries
from wayline.jobs import observed
from wayline.jobs.questions import served_stretches, spatial_sql


def make_geometry_array(rows, dimension=LINES):
    """Build an array with one geometry per list of parts, mapping None to null."""
    parts = [
        [[np.array([complex(*vertex) for vertex in part])] for part in row or []]
        for row in rows
    ]
    return pack_geometries(
        parts,
        np.full(len(rows), dimension),
        np.array([row is None for row in rows], bool),
    )


def parts_of(geometry):
    return geometry and [
        [(vertex["x"], vertex["y"]) for vertex in part[0]] for part in geometry["parts"]
    ]


def get_edges(parts):
    return [edge for part in parts for edge in itertools.pairwise(part)]


def total_length(parts):
    return sum(math.dist(*edge) for edge in get_edges(parts))


def nearest_measures_m(parts, point):
    """Return the measure (metres along the line) of the closest point on each edge tied for minimum distance."""
    candidates, cumulative_m = [], 0
    for edge in get_edges(parts):
        distance, fraction = nearest_on_edge(point, *edge)
        candidates.append((distance, cumulative_m + fraction * math.dist(*edge)))
        cumulative_m += math.dist(*edge)
    min_distance = min(candidates)[0]
    return [
        measure_m
        for distance, measure_m in candidates
        if distance <= min_distance + 1e-6
    ]


def line_substring_from(line, start_m):
    """Return the substring of a line from `start_m` metres to its end."""
    for end_index, (start, end) in enumerate(itertools.pairwise(line), 1):
        if 0 < math.dist(start, end) >= start_m:
            return [
                tuple(
                    a + start_m / math.dist(start, end) * (b - a)
                    for a, b in zip(start, end)
                ),
                *line[end_index:],
            ]
        start_m -= math.dist(start, end)
    return line[-1:] * 2


@pytest.fixture
def lines():
    """Generate random lines on a small integer grid, so repeated vertices, overlapping edges and ties are common."""
    rng = random.Random(1)
    return [
        [(rng.randrange(5), rng.randrange(5)) for _ in range(n % 7 + 2)]
        for n in range(600)
    ]


def test_fraction_of_matches_brute_force(lines):
    points = [(n % 7 - 1, n % 11 / 2) for n in range(len(lines))]
    inputs = make_geometry_array([[line] for line in lines]), make_geometry_array(
        [[[point]] for point in points], POINTS
    )
    expected = [
        nearest_measures_m([line], point)[0] / (total_length([line]) or 1)
        for line, point in zip(lines, points)
    ]
    assert referencing.fraction_of.func(*inputs).to_pylist() == pytest.approx(expected)


def test_substring_endpoints_and_length_match_fractions(lines):
    rng = random.Random(2)
    fraction_ranges = [
        sorted(rng.choice([0.0, 0.5, 1.0, rng.random()]) for _ in "ab") for _ in lines
    ]
    actual = referencing.substring.func(
        make_geometry_array([[line] for line in lines]),
        *map(pa.array, zip(*fraction_ranges)),
    )
    for line, (start, end), substring in zip(
        lines, fraction_ranges, actual.to_pylist(), strict=True
    ):
        (part,), length = parts_of(substring), total_length([line])
        assert total_length([part]) == pytest.approx((end - start) * length)
        assert part[0] == pytest.approx(line_substring_from(line, start * length)[0])
        assert part[-1] == pytest.approx(line_substring_from(line, end * length)[0])
        assert substring["dimension"] == (LINES if length and start < end else POINTS)


def test_gaps_between_parts_have_no_length():
    multiline = make_geometry_array([[[(0, 0), (4, 0)], [(10, 0), (10, 4)]]])
    substring = referencing.substring.func(
        multiline, pa.array([0.25]), pa.array([0.75])
    )
    assert parts_of(substring[0].as_py()) == [[(2, 0), (4, 0)], [(10, 0), (10, 2)]]
    assert parts_of(
        referencing.point_at.func(multiline, pa.array([0.5]))[0].as_py()
    ) == [[(4, 0)]]
    assert referencing.fraction_of.func(
        multiline, make_geometry_array([[[(9, 2)]]], POINTS)
    ).to_pylist() == [0.75]
    assert referencing.is_simple.func(multiline).to_pylist() == [None]


def test_invalid_geometry_or_fraction_returns_null():
    line = [[(0, 0), (4, 0), (4, 4), (0, 0)]]
    geometries = make_geometry_array([None, [], [[(0, 0), (math.nan, 1)]], *[line] * 5])
    starts = pa.array([0, 0, 0, None, -0.1, 0.6, math.nan, 0])
    ends = pa.array([1, 1, 1, 1, 1, 0.5, 1, 1])
    assert list(
        map(parts_of, referencing.substring.func(geometries, starts, ends).to_pylist())
    ) == [None] * 7 + [line]
    points = make_geometry_array(
        [[[(0, 0)]]] * 3 + [None, [], [[(0, 0)], [(1, 1)]], [[(0, 0)]], None], POINTS
    )
    assert referencing.fraction_of.func(geometries, points).to_pylist() == [
        None
    ] * 6 + [0, None]
    for non_line in (
        make_geometry_array([line], POLYGONS),
        make_geometry_array([None]),
    ):
        assert referencing.point_at.func(non_line, pa.array([0.5])).to_pylist() == [
            None
        ]
        assert referencing.fraction_of.func(non_line, non_line).to_pylist() == [None]
        assert referencing.is_simple.func(non_line).to_pylist() == [None]


def test_is_simple_matches_brute_force(lines):
    translated_lines = make_geometry_array(
        [[[(50 * x - 742_846, 50 * y - 1_043_067) for x, y in line]] for line in lines]
    )
    assert referencing.is_simple.func(translated_lines).to_pylist() == list(
        map(is_simple, lines)
    )


def test_served_stretches_match_brute_force(spark, town, tmp_path):
    observed.realtime_trips_build(spark, town, output=str(tmp_path))
    query = """SELECT trip_id, o.route_id, startdate, trajectory, geo_vertices(p.geom) AS planned
        FROM observed_trips o JOIN trips USING (trip_id) JOIN planned_lines p USING (shape_id)"""
    expected = {}
    for *trip_key, trajectory, planned_line in spatial_sql(
        spark, town, sql=query, build=str(tmp_path)
    ).collect():
        if length_m := total_length([planned_line]):
            start_m = nearest_measures_m([planned_line], trajectory[0][:2])[0]
            served_m = nearest_measures_m(
                [line_substring_from(planned_line, start_m)], trajectory[-1][:2]
            )[-1]
            expected[tuple(trip_key)] = pytest.approx(
                (length_m, start_m, start_m + served_m, served_m / length_m), abs=1e-4
            )
    actual = collect_sorted_rows(served_stretches(spark, town, build=str(tmp_path)))
    assert {row[:3]: row[4:] for row in actual} == expected and len(actual) == len(
        expected
    ) > 20
