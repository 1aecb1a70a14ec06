"""Test that operators that split large groups exactly match a single pass over each group."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.samples import timestamp_after, make_input_df, place, collect_sorted_rows
from wayline.operators.frames import min_row_per_key
from wayline.operators.graph import connected_components, shortest_paths
from wayline.operators.ordering import sort_and_number_rows
from wayline.operators.runs import CHUNK_ROWS_CONF, collect_sorted_groups
from wayline.plans import tracks


def test_skewed_group_is_split_into_bounded_chunks(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, NULL, id % 1000) AS key", "if(id < 15000, 0, id) AS value"
    )
    spark.conf.set(CHUNK_ROWS_CONF, "500")
    try:
        chunks = (
            collect_sorted_groups(df, ["key"], ["value"])
            .pieces()
            .filter("key IS NULL")
            .orderBy("piece")
            .collect()
        )
    finally:
        spark.conf.unset(CHUNK_ROWS_CONF)
    assert max(len(chunk["items"]) for chunk in chunks) <= 500
    items = [item for chunk in chunks for item in chunk["items"]]
    assert items == [(0, 5000), *((value, 1) for value in range(15_000, 30_000, 3))]
    for chunk in chunks[1:]:
        assert items[chunk.offset - 1 : chunk.offset + 1] == [
            chunk.previous,
            chunk["items"][0],
        ]
        assert chunk.total == len(items)


def eastings_by_vehicle():
    """Return metres east of the centre per vehicle, in 700 m steps so no distance is near the jump threshold."""
    rng = random.Random(7)
    return {
        "steady": [700 * (i // 10) for i in range(120)],
        "bad start": [-70_000] + [0] * 150 + [-70_700, 0],
        "two in one": [700 * (i // 20) + 28_000 * (i % 2) for i in range(161)],
        None: [700 * rng.randrange(30) for _ in range(300)],
        "short": [0, 2100, 1400, 2800],
    }


def test_jump_filter_compares_against_last_accepted_point(spark, any_group_size):
    rows = []
    expected_points = []
    expected_counts = []
    for vehicle, eastings in eastings_by_vehicle().items():
        accepted = []
        for i, east in enumerate(eastings):
            rows += [(vehicle, None, "1", timestamp_after(20 * i), *place(east))] * 2
            if not accepted or abs(east - eastings[accepted[-1]]) < 2000:
                accepted.append(i)
        rows += [
            (vehicle, None, "1", timestamp_after(5), None, 50.0),
            (vehicle, None, "1", timestamp_after(5), 181.0, 50.0),
        ]
        expected_points += [
            (vehicle, point_no, timestamp_after(20 * i))
            for point_no, i in enumerate(accepted, 1)
        ]
        expected_counts.append(
            (
                vehicle,
                2 * len(eastings) + 2,
                2,
                len(accepted),
                len(accepted),
                2 * (len(eastings) - len(accepted)),
            )
        )
    random.Random(8).shuffle(rows)
    positions_df = make_input_df(spark, "vehicle_positions", rows)

    points_df = tracks.kept_points(tracks.screened(positions_df))
    assert Counter(
        collect_sorted_rows(points_df, "vehicle_id", "point_no", "fetch_time")
    ) == Counter(expected_points)
    columns = [
        "vehicle_id",
        "n_rows",
        "n_unplaced",
        "n_repeats",
        "n_kept",
        "n_discarded",
    ]
    assert set(collect_sorted_rows(tracks.accounts(positions_df), *columns)) == set(
        expected_counts
    )


def test_legs_and_duplicate_timestamps_span_chunk_boundaries(spark, any_group_size):
    rows = [
        (None, None, None, timestamp_after(i // 50), *place(10 * i)) for i in range(100)
    ]
    positions_df = make_input_df(spark, "vehicle_positions", rows)
    legs = collect_sorted_rows(
        tracks.compute_legs(positions_df),
        "leg_no",
        "round(distance_m)",
        "duration_s",
        "round(speed_kmh)",
    )
    assert legs == [
        (i, 10, 1, 36) if i == 50 else (i, 10, 0, None) for i in range(1, 100)
    ]
    assert collect_sorted_rows(
        tracks.accounts(positions_df), "n_kept", "n_inconsistent"
    ) == [(100, 98)]


def test_connected_components_merge_across_tiles(spark):
    rng = random.Random(11)
    nodes = rng.sample(range(10**12), 600)
    edges = [
        (nodes[i], nodes[i + 1], 10.0 * i - 3000, 0.0)
        for i in range(599)
        if i % 200 != 199
    ]
    edges.append((nodes[0], nodes[599], -3000.0, 0.0))
    result_df = connected_components(
        spark.createDataFrame(
            edges * 2, "source long, target long, x double, y double"
        ),
        25.0,
    )
    components = [nodes[:200] + nodes[400:], nodes[200:400]]
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(component)) for component in components for node in component
    )


@pytest.mark.parametrize("requests_per_task", [10**6, 1000])
def test_bounded_shortest_paths_match_floyd_warshall(
    spark, monkeypatch, requests_per_task
):
    monkeypatch.setattr("wayline.operators.graph._REQUESTS_PER_TASK", requests_per_task)
    monkeypatch.setattr(
        "wayline.operators.graph._DISTANCES_AT_ONCE", requests_per_task // 4
    )
    rng = random.Random(12)
    coords = [(rng.uniform(-40, 40), rng.uniform(-40, 40)) for _ in range(120)]
    pairs = list(itertools.product(range(120), repeat=2))
    endpoints = [
        (a, b)
        for a, b in pairs * 2
        if math.dist(coords[a], coords[b]) < 10 and rng.random() < 0.5
    ]
    lengths = [
        math.dist(coords[a], coords[b]) * rng.uniform(1, 1.5) for a, b in endpoints
    ]
    arcs = [(a, b, lengths[i], i, *coords[a]) for i, (a, b) in enumerate(endpoints)]
    distances = np.where(np.eye(120), 0, np.inf)
    for a, b, length, *_ in arcs:
        distances[a, b] = min(distances[a, b], length)
    for k in range(120):
        distances = np.minimum(distances, distances[:, [k]] + distances[[k]])

    paths = shortest_paths(
        spark.createDataFrame(
            [(a, b, *coords[a]) for a, b in pairs],
            "source long, target long, x double, y double",
        ),
        spark.createDataFrame(
            arcs, "source long, target long, length double, arc int, x double, y double"
        ),
        20.0,
    ).collect()
    expected = {pair: distances[pair] for pair in pairs if distances[pair] <= 20}
    assert {(path.source, path.target): path.length for path in paths} == pytest.approx(
        expected
    )
    for path in paths:
        assert [path.source, *(endpoints[arc][1] for arc in path.via)] == [
            *(endpoints[arc][0] for arc in path.via),
            path.target,
        ]


def test_rows_are_numbered_without_gaps(spark):
    shuffled_df = spark.range(5000).selectExpr("id * 7919 % 5000 AS value")
    assert collect_sorted_rows(sort_and_number_rows(shuffled_df, ["value"])) == [
        (i + 1, i) for i in range(5000)
    ]


def test_min_row_per_key_orders_nulls_last(spark):
    df = spark.createDataFrame(
        [(None, None, 1), (None, "b", 2), (None, "b", None), (1, None, 3)],
        ["k", "a", "b"],
    )
    assert collect_sorted_rows(min_row_per_key(df, ["k"], ["a", "b"])) == [
        (1, None, 3),
        (None, "b", 2),
    ]
