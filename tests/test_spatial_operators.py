"""Test spatial operators against exact arithmetic on a coarse lattice where lines often touch or overlap boundaries."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.samples import nearest_on_edge, collect_sorted_rows
from tests.test_functions import LINE_SCHEMA, exact_edge_intersection
from wayline.operators.clipping import clip_to_cells
from wayline.operators.overlay import Areas
from wayline.operators.proximity import Neighbourhood

# Multipolygons by area ID. Each is a list of parts, and each part is a list of rings without the closing vertex.
AREAS = {
    1: [
        [
            [(-6, -6), (6, -6), (6, 0), (0, 0), (0, 6), (-6, 6)],
            [(-4, -4), (-2, -4), (-2, -1), (-4, -1)],
        ]
    ],
    2: [[[(0, -7), (-7, 0), (0, 7), (1, 1), (7, 0)]], [[(5, 5), (7, 5), (6, 7)]]],
    3: [
        [
            [(-8, -8), (8, -8), (8, 8), (-8, 8)],
            [(1, 1), (3, 1), (2, 3)],
            [(-4, -2), (-2, -3), (-2, -1)],
        ]
    ],
    4: [[[(-1, -3), (7, -3), (7, 3), (-1, 3), (-1, 2), (5, 2), (5, 1), (-1, 1)]]],
}


def edges_of(ring):
    return list(itertools.pairwise([*ring, ring[0]]))


def boundary_edges(area):
    return [edge for part in area for ring in part for edge in edges_of(ring)]


def covers(area, p):
    crossings = sum(
        (a[1] > p[1]) != (b[1] > p[1])
        and p[0] < a[0] + Fraction(p[1] - a[1]) / (b[1] - a[1]) * (b[0] - a[0])
        for a, b in boundary_edges(area)
    )
    return crossings % 2 == 1 or any(
        exact_edge_intersection(p, p, *edge) for edge in boundary_edges(area)
    )


def signed_area(ring):
    return sum(a[0] * b[1] - a[1] * b[0] for a, b in edges_of(ring)) / 2 if ring else 0


def clipped_area(ring, corner, size):
    for axis, side in itertools.product((0, 1), (1, -1)):
        bound = corner[axis] + (0 if side == 1 else size)
        clipped_ring = []
        for a, b in edges_of(ring) if ring else []:
            if (a[axis] - bound) * side >= 0:
                clipped_ring.append(a)
            if (a[axis] - bound) * (b[axis] - bound) < 0:
                fraction = (bound - a[axis]) / (b[axis] - a[axis])
                clipped_ring.append(
                    (a[0] + fraction * (b[0] - a[0]), a[1] + fraction * (b[1] - a[1]))
                )
        ring = clipped_ring
    return abs(signed_area(ring))


@pytest.fixture(scope="module")
def ring_edges(spark):
    rows = [
        (area_id, part_no, ring_no, edge_no, *map(float, (*a, *b)))
        for area_id, area in AREAS.items()
        for part_no, part in enumerate(area)
        for ring_no, ring in enumerate(part)
        for edge_no, (a, b) in enumerate(edges_of(ring))
    ]
    return spark.createDataFrame(
        rows, ["area_id", "part", "ring", "edge_no", "x1", "y1", "x2", "y2"]
    )


@pytest.mark.parametrize("cell_size", [2.0, 4.0, 5.5])
def test_overlay_matches_exact_geometry(spark, ring_edges, cell_size):
    rng = random.Random(5)
    areas = Areas.of(ring_edges, cell_size)
    lattice = list(itertools.product(range(-9, 10), repeat=2))
    points_df = spark.createDataFrame(
        [(float(x), float(y)) for x, y in lattice], "x double, y double"
    )
    assert collect_sorted_rows(areas.containing(points_df)) == [
        (*p, k) for p in lattice for k in AREAS if covers(AREAS[k], p)
    ]

    lines = [rng.choices(lattice, k=rng.randint(1, 3)) for _ in range(400)]
    lines += [list(edge) for area in AREAS.values() for edge in boundary_edges(area)]
    lines += [
        line for k in range(-9, 10) for line in ([(-9, k), (9, k)], [(k, 9), (k, -9)])
    ]
    expected_pairs = set()
    expected_lengths = Counter()
    for (line_id, line), (area_id, area) in itertools.product(
        enumerate(lines), AREAS.items()
    ):
        for a, b in itertools.pairwise([line[0], *line]):
            split_points = sorted(
                {a, b}.union(
                    *(
                        exact_edge_intersection(a, b, *edge)
                        for edge in boundary_edges(area)
                    )
                )
            )
            if any(covers(area, point) for point in split_points):
                expected_pairs.add((line_id, area_id))
            for p, q in itertools.pairwise(split_points):
                if covers(area, (Fraction(p[0] + q[0], 2), Fraction(p[1] + q[1], 2))):
                    expected_lengths[line_id, area_id] += math.dist(p, q)

    rows = [
        (i, [(float(x), float(y)) for x, y in line]) for i, line in enumerate(lines)
    ]
    lines_df = spark.createDataFrame(rows, f"line_id int, line {LINE_SCHEMA}")
    assert (
        set(collect_sorted_rows(areas.touching(lines_df), "line_id", "area_id"))
        == expected_pairs
    )
    actual = collect_sorted_rows(
        areas.inside_spans(lines_df).groupBy("line_id", "area_id").sum("length")
    )
    assert {
        (line_id, area_id): length for line_id, area_id, length in actual
    } == pytest.approx(dict(expected_lengths))


@pytest.mark.parametrize("size", [2.0, 4.0, 5.0, 32.0])
def test_clipped_cells_have_expected_area_and_outline(spark, ring_edges, size):
    cells = clip_to_cells(ring_edges, size).collect()
    for cell in cells:
        area, (x, y) = AREAS[cell.area_id], (
            cell.cell_x * int(size),
            cell.cell_y * int(size),
        )
        ring_areas = [
            [clipped_area(ring, (x, y), size) for ring in part] for part in area
        ]
        expected = sum(shell - sum(holes) for shell, *holes in ring_areas)
        assert cell.area == pytest.approx(expected, abs=1e-9)
        assert sum(signed_area(ring) for ring in cell.outline) == pytest.approx(
            expected, abs=1e-6
        )
        assert all(ring[0] == ring[-1] for ring in cell.outline)

        square = [
            (x, y),
            (x + int(size), y),
            (x + int(size), y + int(size)),
            (x, y + int(size)),
        ]
        intersects = any(
            exact_edge_intersection(*side, *edge)
            for side in edges_of(square)
            for edge in boundary_edges(area)
        )
        assert cell.touched == (expected > 1e-9 or intersects)


def test_clipped_cell_with_two_disjoint_parts_has_two_rings(spark, ring_edges):
    cell = (
        clip_to_cells(ring_edges, 4.0)
        .filter("area_id = 4 AND cell_x = 0 AND cell_y = 0")
        .first()
    )
    assert [signed_area(ring) for ring in cell.outline] == pytest.approx([4, 4])


@pytest.mark.parametrize("cell_size", [3.0, 20.0])
def test_distance_join_returns_each_pair_within_radius_once(spark, cell_size):
    rng = random.Random(6)
    points = [(i, rng.uniform(-50, 50), rng.uniform(-50, 50)) for i in range(300)] + [
        (300, 5.0, 9.0)
    ]
    edges = [(i, *(rng.uniform(-50, 50) for _ in range(4))) for i in range(40)]
    edges += [(40, 0.0, 0.0, 0.0, 30.0), (41, 8.0, 13.0, 8.0, 13.0)]
    edge_index = Neighbourhood.around(
        spark.createDataFrame(edges, ["e", "x1", "y1", "x2", "y2"]), 5.0, cell_size
    )
    actual = collect_sorted_rows(
        edge_index.join(spark.createDataFrame(points, "p int, x double, y double")),
        "p",
        "e",
    )
    assert actual == [
        (p[0], e[0])
        for p in points
        for e in edges
        if nearest_on_edge(p[1:], e[1:3], e[3:])[0] <= 5
    ]
    assert {(300, 40), (300, 41)} <= set(actual)
