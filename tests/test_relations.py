"""Test geometry functions on Arrow batches against unit-square counts and brute-force edge comparisons."""

import cmath
import itertools
import math
import random

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_type

from tests.samples import nearest_on_edge
from wayline.functions import relations
from wayline.functions.geometry import GEOMETRY


def geometry(dimension, *parts):
    rings = [[[{"x": x, "y": y} for x, y in ring] for ring in part] for part in parts]
    return {"srid": 5514, "dimension": dimension, "parts": rings}


def box(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def apply(udf, pairs):
    return udf.func(
        *(pa.array(column, to_arrow_type(GEOMETRY)) for column in zip(*pairs))
    ).to_pylist()


def rings(shape):
    return [
        [(v["x"], v["y"]) for v in ring] for part in shape["parts"] for ring in part
    ]


def edges(shape):
    return [
        edge
        for ring in rings(shape)
        for edge in itertools.pairwise(ring * 2 if len(ring) == 1 else ring)
    ]


def contains_point(shape, x, y):
    crossings = (
        (b > y) != (d > y) and x < a + (y - b) / (d - b) * (c - a)
        for (a, b), (c, d) in edges(shape)
    )
    return shape["dimension"] == 2 and sum(crossings) % 2 == 1


def length(shape):
    return sum(math.dist(*edge) for edge in edges(shape))


def area(shape):
    def ring_area(ring):
        return (
            abs(
                sum(
                    a["x"] * b["y"] - a["y"] * b["x"]
                    for a, b in itertools.pairwise(ring)
                )
            )
            / 2
        )

    return sum(
        ring_area(part[0]) - sum(map(ring_area, part[1:])) for part in shape["parts"]
    )


def brute_force_distance(left, right):
    def orientation(a, b, c):
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    def edge_distance(a, b, c, d):
        if (
            orientation(a, b, c) * orientation(a, b, d) < 0
            and orientation(c, d, a) * orientation(c, d, b) < 0
        ):
            return 0
        return min(
            nearest_on_edge(*case)[0]
            for case in ((a, c, d), (b, c, d), (c, a, b), (d, a, b))
        )

    if any(
        contains_point(outer, *ring[0])
        for inner, outer in ((left, right), (right, left))
        for ring in rings(inner)
    ):
        return 0
    return min(
        edge_distance(*left_edge, *right_edge)
        for left_edge in edges(left)
        for right_edge in edges(right)
    )


def random_shape(rng, dimension):
    x, y = rng.uniform(0, 60), rng.uniform(0, 60)
    if dimension == 0:
        return geometry(
            0, *([[(x + rng.gauss(0, 9), y)]] for _ in range(rng.randint(1, 3)))
        )
    if dimension == 1:
        steps = [
            complex(rng.gauss(0, 6), rng.gauss(0, 6)) for _ in range(rng.randint(2, 25))
        ]
        return geometry(
            1,
            [
                [
                    (x + offset.real, y + offset.imag)
                    for offset in itertools.accumulate(steps)
                ]
            ],
        )

    def make_star_ring(n, min_radius, max_radius):
        vertices = [
            cmath.rect(rng.uniform(min_radius, max_radius), 2 * math.pi * i / n)
            for i in range(n)
        ]
        return [
            (x + vertex.real, y + vertex.imag) for vertex in [*vertices, vertices[0]]
        ][:: rng.choice([1, -1])]

    scale = rng.choice([0.2, 1, 1])
    return geometry(
        2,
        [
            make_star_ring(14, 15 * scale, 40 * scale),
            make_star_ring(5, 4 * scale, 10 * scale),
        ],
        [box(110, y, 120, y + 30)],
    )


def test_distance_matches_brute_force():
    rng = random.Random(1)
    pairs = [
        (random_shape(rng, a), random_shape(rng, b))
        for a in range(3)
        for b in range(3)
        for _ in range(40)
    ]
    expected = [brute_force_distance(*pair) for pair in pairs]
    assert apply(relations.distance, pairs) == pytest.approx(expected, abs=1e-9)
    assert apply(relations.intersects, pairs) == [
        distance_m == 0 for distance_m in expected
    ]


def test_intersection_and_difference_partition_a_line():
    rng = random.Random(2)
    pairs = [(random_shape(rng, 1), random_shape(rng, 2)) for _ in range(150)]
    swapped = [pair[::-1] for pair in pairs]
    for (line, polygon), inside, outside in zip(
        pairs,
        apply(relations.intersection, swapped),
        apply(relations.difference, pairs),
    ):
        assert length(inside) + length(outside) == pytest.approx(length(line))
        for result, expected in ((inside, True), (outside, False)):
            assert all(
                contains_point(polygon, (a + c) / 2, (b + d) / 2) == expected
                for (a, b), (c, d) in edges(result)
            )


def test_polygon_overlay_matches_point_in_polygon_checks():
    rng = random.Random(3)
    pairs = [(random_shape(rng, 2), random_shape(rng, 2)) for _ in range(60)]
    results = apply(relations.intersection, pairs), apply(relations.difference, pairs)
    for (left, right), intersection, difference in zip(pairs, *results):
        assert area(intersection) + area(difference) == pytest.approx(area(left))
        for point in ((rng.uniform(-20, 120), rng.uniform(-20, 90)) for _ in range(80)):
            assert contains_point(intersection, *point) == (
                contains_point(left, *point) and contains_point(right, *point)
            )
            assert contains_point(difference, *point) == (
                contains_point(left, *point) and not contains_point(right, *point)
            )


def test_overlay_areas_with_shared_boundaries_match_unit_square_counts():
    spans = list(itertools.combinations(range(4), 2))
    shapes = [geometry(2, [box(w, s, e, n)]) for w, e in spans for s, n in spans]
    shapes.append(geometry(2, [box(0, 0, 3, 3)[::-1], box(1, 1, 2, 2)]))
    pairs = list(itertools.product(shapes, repeat=2))
    centres = list(itertools.product([0.5, 1.5, 2.5], repeat=2))
    overlap_areas = [
        sum(contains_point(left, *p) and contains_point(right, *p) for p in centres)
        for left, right in pairs
    ]
    assert [
        area(result) for result in apply(relations.intersection, pairs)
    ] == pytest.approx(overlap_areas)
    difference_areas = [
        area(left) - overlap for (left, _), overlap in zip(pairs, overlap_areas)
    ]
    assert [
        area(result) for result in apply(relations.difference, pairs)
    ] == pytest.approx(difference_areas)


def test_intersection_includes_boundaries_and_returns_points_or_segments_for_lines():
    line = geometry(1, [[(-5, 0), (2, 0), (2, 0), (9, 0)]])
    square = geometry(2, [box(0, 0, 4, 4)])
    crossing = geometry(1, [[(0, -1), (4, 1), (6, -1)]])
    overlapping = geometry(1, [[(7, 5), (7, 0), (12, 0)]])
    points = geometry(0, [[(4, 2)]], [[(5, 2)]], [[(1, 1)]])
    actual = apply(
        relations.intersection,
        [(line, square), (line, crossing), (line, overlapping), (square, points)],
    )
    assert actual == [
        geometry(1, [[(0, 0), (2, 0), (4, 0)]]),
        geometry(0, [[(2, 0)]], [[(5, 0)]]),
        geometry(1, [[(7, 0), (9, 0)]]),
        geometry(0, [[(4, 2)]], [[(1, 1)]]),
    ]


def test_null_and_empty_geometries():
    square = geometry(2, [box(0, 0, 4, 4)])
    pairs = [
        (None, square),
        (square, None),
        (geometry(1), square),
        (square, geometry(0, [[(math.nan, 1)]])),
    ]
    for batch in (pairs, pairs[:1], [(None, None)]):
        assert apply(relations.distance, batch) == [None] * len(batch)
        assert (
            apply(relations.intersects, batch)
            == [None, None, False, False][: len(batch)]
        )
        assert (
            apply(relations.intersection, batch)
            == [None, None, geometry(1), geometry(0)][: len(batch)]
        )
        assert (
            apply(relations.difference, batch)
            == [None, None, geometry(1), square][: len(batch)]
        )
    with pytest.raises(ValueError, match="geo_transform"):
        apply(relations.distance, [(square | {"srid": 4326}, square)])


def test_nearest_approach_breaks_ties_by_earliest_time():
    round_trip = [
        {"x": x, "y": 0.0, "t_s": t}
        for x, t in ((0.0, 100.0), (10.0, 200.0), (0.0, 300.0))
    ]
    targets = [
        geometry(0, [[(2, 3)]]),
        geometry(2, [box(5, -1, 7, 1)]),
        geometry(2, [box(-1, -1, 1, 1)]),
        None,
    ]
    paths = pa.array([None, round_trip[1:2], *[round_trip] * 4])
    actual = relations.nearest_approach.func(
        paths, pa.array(targets[1:2] * 2 + targets, to_arrow_type(GEOMETRY))
    )
    assert [
        row and (row["distance_m"], row["t_s"], *rings(row["place"])[0])
        for row in actual.to_pylist()
    ] == [
        None,
        (3, 200, (10, 0)),
        (3, 120, (2, 0)),
        (0, 150, (5, 0)),
        (0, 100, (0, 0)),
        None,
    ]
