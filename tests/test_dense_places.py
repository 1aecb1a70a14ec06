"""Tests for spatial operators on skewed data: a third of all edges in one cell, or a line too long for one row."""

import itertools
import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.samples import place, collect_sorted_rows
from wayline.operators.crossings import check_line_simplicity
from wayline.operators.grid import (
    CELL_KEYS,
    explode_edge_cells,
    edges_within,
    explode_line_edges,
)
from wayline.operators.overlay import Areas
from wayline.operators.proximity import Neighbourhood
from wayline.operators.quadtree import LEAF_KEYS, Quadtree
from wayline.operators.runs import CHUNK_ROWS_CONF
from wayline.operators.skew import salted_cogroup, staged_join
from wayline.sources.scratch import stage

BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set(CHUNK_ROWS_CONF, "200")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def make_skewed_streets_df(session):
    """Build short lines, a third in one cell. Whole-metre coordinates put many on cell and quadrant boundaries."""
    x, y, dx, dy = (
        f"pmod(xxhash64(id, {n}), {modulus})"
        for n, modulus in enumerate(["if(id % 3 = 0, 60, 900)"] * 2 + [4, 4])
    )
    endpoints_sql = f"array(struct({x}, {y}), struct({x} + {dx}, {y} + {dy}))"
    return session.range(0, 6000, 1, 8).selectExpr(
        "id", f"CAST({endpoints_sql} AS array<struct<x: double, y: double>>) AS line"
    )


def skew_ratio(df):
    partition_sizes = [
        n
        for (n,) in collect_sorted_rows(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
            "count",
        )
    ]
    return max(partition_sizes) * 8 / sum(partition_sizes)


def test_quadtree_splits_only_dense_cells_and_balances_partitions(session):
    cells_df = explode_edge_cells(
        explode_line_edges(make_skewed_streets_df(session)), 64
    )
    leaves_df = Quadtree.fit(cells_df, edges_within, 64, 5).leaves
    assert leaves_df.groupBy(LEAF_KEYS).count().agg(F.max("count")).first()[0] <= 200
    split_cells_df = leaves_df.filter("level > 0").selectExpr(
        *(f"shiftright({name}, level) AS {name}" for name in CELL_KEYS)
    )
    assert collect_sorted_rows(split_cells_df.distinct()) == [(0, 0)]
    assert (
        skew_ratio(leaves_df.repartition(*LEAF_KEYS)) < 1.5
        and skew_ratio(cells_df.repartition(*CELL_KEYS)) > 2.5
    )


def test_quadtree_overlay_and_distance_joins_match_broadcast_joins(session):
    rings = [
        [(8, -5), (800, 16), (32, 700), (32, 32), (5, 32)],
        [(40, 10), (48, 10), (48, 24)],
    ]
    ring_edges = [
        (1, 0, *map(float, (*a, *b)))
        for ring in rings
        for a, b in itertools.pairwise([*ring, ring[0]])
    ]
    schema = "area_id int, part int, x1 double, y1 double, x2 double, y2 double"
    areas = Areas.of(session.createDataFrame(ring_edges, schema), 64)
    lines_df = make_skewed_streets_df(session)
    points_df = session.range(40).selectExpr(
        "id AS place", "double(id * id / 2) AS x", "double(id * 4) AS y"
    )

    def run_joins():
        touching_df = areas.touching(lines_df)
        spans_df = areas.inside_spans(lines_df).groupBy("id").sum("length")
        nearby_df = (
            Neighbourhood.around(explode_line_edges(lines_df), 8, 64)
            .join_places(points_df)
            .select("id", "place", "distance")
        )
        return touching_df, [
            df.toArrow() for df in (touching_df.distinct(), spans_df, nearby_df)
        ]

    _, broadcast_results = run_joins()
    session.conf.set(BROADCAST_THRESHOLD_CONF, "-1")
    touching_df, shuffle_results = run_joins()
    for actual, expected in zip(shuffle_results, broadcast_results):
        assert_same_rows(actual, expected)
    assert min(map(len, broadcast_results)) > 500 and skew_ratio(touching_df) < 1.7


def test_hot_key_with_identical_rows_is_split_across_calls_and_partitions(session):
    def count_rows(left, right):
        missing_keys = set(left["key"].to_pylist()) - set(right["key"].to_pylist())
        return pa.table(
            {
                "n_rows": [len(left)],
                "n_sent": [len(right)],
                "n_lacking": [len(missing_keys)],
            }
        )

    skewed_df = stage(
        session.range(0, 6000, 1, 8).selectExpr("if(id % 3 = 0, NULL, id % 500) AS key")
    )
    lookup_df = stage(session.range(501).selectExpr("nullif(id, 500) AS key"))
    call_stats = collect_sorted_rows(
        salted_cogroup(
            skewed_df,
            lookup_df,
            ["key"],
            count_rows,
            "n_rows long, n_sent long, n_lacking long",
        )
    )
    n_rows, n_sent, n_missing = zip(*call_stats)
    assert (sum(n_rows), sum(n_sent), sum(n_missing)) == (6000, 510, 0) and max(
        n_rows
    ) < 1000
    session.conf.set(BROADCAST_THRESHOLD_CONF, "-1")
    assert (
        skew_ratio(staged_join(skewed_df, lookup_df, ["key"]))
        < 2
        < skew_ratio(skewed_df.repartition("key"))
    )


def is_simple(line):
    """Check that a line has no self-intersections by testing all edge pairs with integer arithmetic."""

    def cross(a, b, c):
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    def is_on_edge(a, b, c):
        return cross(a, b, c) == 0 and min(a, b) <= c <= max(a, b)

    edges = [(a, b) for a, b in itertools.pairwise(line) if a != b]
    for (i, (a, b)), (j, (c, d)) in itertools.combinations(enumerate(edges), 2):
        allowed = {b} if j == i + 1 else {a} & {d} if j - i == len(edges) - 1 else set()
        shared = {
            p for p in (a, b, c, d) if is_on_edge(a, b, p) and is_on_edge(c, d, p)
        }
        if shared - allowed or (
            cross(a, b, c) * cross(a, b, d) < 0 and cross(c, d, a) * cross(c, d, b) < 0
        ):
            return False
    return True if edges else None


def test_self_intersections_across_chunks_match_brute_force(session):
    session.conf.set(CHUNK_ROWS_CONF, "40")
    rng = random.Random(1)
    spiral = [
        (round(2000 + 6 * n * math.cos(n / 5)), round(2000 + 6 * n * math.sin(n / 5)))
        for n in range(5, 300)
    ]
    lines = [
        spiral,
        [*spiral, spiral[20]],
        [*spiral, spiral[-32]],
        [*spiral[-25:], spiral[-25]],
        [(3, 3)] * 9,
    ]
    lines += [
        [(2048 * rng.randrange(5), 2048 * rng.randrange(5)) for _ in range(n % 6 + 2)]
        for n in range(300)
    ]
    rows = [
        (line_id, chunk_no, [(14.336 + x / 1e6, 49.152 + y / 1e6) for x, y in vertices])
        for line_id, line in enumerate(lines)
        for chunk_no, vertices in enumerate(
            [(), *itertools.batched(line, rng.choice([1, 2, 3]))]
        )
    ]
    chunks_df = session.createDataFrame(
        rows, "id int, piece int, line array<struct<lon: double, lat: double>>"
    )
    expected = [is_simple(line) for line in lines]
    assert (
        expected[:5] == [True, False, False, True, None]
        and 50 < expected.count(False) < 250
    )
    assert collect_sorted_rows(check_line_simplicity(chunks_df, ["id"])) == list(
        enumerate(expected)
    )
