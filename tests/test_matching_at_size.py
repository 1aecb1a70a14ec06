"""Tests for the shuffle and write behaviour of map matching."""

import gzip
import random

import pytest

from tests.samples import (
    timestamp_after,
    make_data_dir,
    place,
    make_road,
    collect_sorted_rows,
)
from wayline.jobs import observed, roads
from wayline.sources.files import MAX_UNCOMPRESSED_ROWS_CONF
from wayline.sources.tables import InputTables


@pytest.fixture(scope="module")
def quarter(tmp_path_factory):
    """Build random-walk vehicle tracks with waits on a grid where a third of the streets are one-way."""
    rng = random.Random(5)
    junctions = [
        (east, north) for east in range(0, 600, 150) for north in range(0, 600, 150)
    ]
    edges = [
        ((x, y), end) for x, y in junctions for end in ((x + 150, y), (x, y + 150))
    ]
    positions = []
    for vehicle_id in "abcd":
        point = (300, 300)
        for n in range(25):
            max_step_m = rng.choice([3, 3, 120])
            point = tuple(
                min(max(coord + rng.uniform(-max_step_m, max_step_m), 5), 500)
                for coord in point
            )
            positions.append(
                (vehicle_id, vehicle_id, "1", timestamp_after(20 * n), *place(*point))
            )
    positions += [
        ("e", "e", "1", timestamp_after(20 * n), *place(20 + 30 * n, 2))
        for n in range(4)
    ]
    streets = [make_road(n, *edge, oneway=n % 3 == 0) for n, edge in enumerate(edges)]
    return make_data_dir(
        tmp_path_factory.mktemp("quarter"),
        vehicle_positions=positions,
        map_layers=streets,
    )


def run_map_matching(spark, data_dir):
    tables = InputTables(spark, data_dir)
    return roads.clean_and_match_positions(tables, tables["vehicle_positions"])


def test_large_exports_are_compressed_and_readable_by_trajectory_build(
    spark, quarter, tmp_path
):
    session = spark.newSession()
    session.conf.set(MAX_UNCOMPRESSED_ROWS_CONF, "50")
    lines = roads.map_match_lines(session, quarter, output=str(tmp_path))
    assert {part.suffix for part in tmp_path.glob("matched_*/part-*")} == {".gz"}
    part_files = tmp_path.glob("matched_shapes.geojsonl/part-*")
    assert (
        sum(len(gzip.decompress(part.read_bytes()).splitlines()) for part in part_files)
        == lines.count()
    )
    assert ("e",) in collect_sorted_rows(
        observed.realtime_trips_build(session, quarter, matched=str(tmp_path)),
        "trip_id",
    )
