import json
import random
import shutil

import pytest

from tests import compare
from tests.samples import (
    DAILY_SERVICE,
    timestamp_after,
    make_data_dir,
    append_input_file,
    place,
    report,
    make_road,
    collect_sorted_rows,
    shape,
    stop,
)
from wayline.jobs import observed, roads
from wayline.statements import get_statement


def make_track(vehicle_id, *offsets, start_s=0):
    return [
        (
            vehicle_id,
            vehicle_id,
            "1",
            timestamp_after(start_s + 20 * i),
            *place(*offset),
        )
        for i, offset in enumerate(offsets)
    ]


@pytest.fixture(scope="module")
def avenue(spark, tmp_path_factory):
    """Build a dataset with two one-way lanes 20 m apart, a connected winding street, and a disconnected road."""
    positions = [
        *make_track("eastbound", (100, 2), (300, 12), (500, 13), (700, 1), (900, 0)),
        *make_track(
            "winding", (900, 1), (950, -2), (945, 2), (948, 0), (1202, 500), (1198, 800)
        ),
        *make_track("leaps", (1200, 700), (1200, 900), (1200, 1400), (1200, 1600)),
        *make_track("afloat", (100, 0), (100, 400), (100, 0)),
        *make_track("glimpsed", (100, 0)),
    ]
    random.Random(13).shuffle(positions)
    return make_data_dir(
        tmp_path_factory.mktemp("avenue"),
        vehicle_positions=positions
        + [("eastbound", "eastbound", "1", timestamp_after(30), 0.0, 0.0)],
        map_layers=[
            make_road(1, (0, 0), (1000, 0), oneway=True),
            make_road(2, (1000, 0), (990, 20), (10, 20), (0, 0), oneway=True),
            make_road(3, (1200, 200), (1200, 0), (1000, 0)),
            make_road(4, (1200, 200), (1200, 1000)),
            make_road(5, (1200, 200), (1200, 1000)),
            make_road(6, (1200, 1300), (1200, 2000), oneway=False),
        ],
        service_calendar=[DAILY_SERVICE],
        trips=[("winding", "r", "daily", "s")],
        shapes=shape("s", (900, 0), (1200, 0), (1200, 800)),
        stops=[stop("A", 900, -4), stop("B", 1204, 800)],
        stop_times=[("winding", 1, "A", "08:00:00"), ("winding", 2, "B", "08:01:00")],
    )


def test_map_match_prefers_legal_routes_over_nearest_roads(spark, avenue, tmp_path):
    matched = roads.map_match(spark, avenue, output=str(tmp_path))
    rows = collect_sorted_rows(
        matched, "vehicle_id", "point_no", "status", "road_id", "round(offset_m)"
    )
    assert [row[2:] for row in rows] == [
        *[("TracepointNone", None, None)] * 3,
        *(("Matched", 1, offset_m) for offset_m in (2, 12, 13, 1, 0)),
        ("InsufficientPoints", None, None),
        *(("Matched", road_id, 0) for road_id in (4, 4, 6, 6)),
        *(
            ("Matched", *road_match)
            for road_match in ((1, 1), (1, 2), (1, 2), (1, 0), (4, 2), (4, 2))
        ),
    ]
    point = matched.filter("vehicle_id = 'eastbound' AND point_no = 2").first()
    assert (point.matched_lon, point.matched_lat) == pytest.approx(
        place(300, 0), abs=1e-6
    )

    assert report(tmp_path, "map_match") == {
        "matched_trips": 3,
        "failed_tracks": 2,
        "discarded_points": 1,
    }
    assert (
        spark.read.csv(str(tmp_path / "matched_positions.csv"), header=True).count()
        == 15
    )
    assert spark.read.text(str(tmp_path / "matched_trips.geojsonl")).count() == 3
    errors = [
        json.loads(row.value)
        for row in spark.read.text(str(tmp_path / "matching_errors.geojsonl")).collect()
    ]
    messages = {error["properties"]["error_msg"] for error in errors}
    assert messages == {"Tracepoint 1 is None", "Less than 2 points for map matching"}


def test_matched_lines_include_intermediate_roads_ignore_jitter_and_split_at_gaps(
    spark, avenue
):
    lines = roads.map_match_lines(spark, avenue)
    assert collect_sorted_rows(
        lines,
        "vehicle_id",
        "first_point_no",
        "last_point_no",
        "round(length_m)",
        "n_vertices",
    ) == [
        ("eastbound", 1, 5, 800, 2),
        ("leaps", 1, 2, 200, 2),
        ("leaps", 3, 4, 200, 2),
        ("winding", 1, 6, 1100, 5),
    ]


def test_road_distances_respect_one_way_roads(spark, avenue):
    legs = roads.leg_road_distances(spark, avenue)
    compare.assert_matches_sql(legs, "leg_road_distances", avenue)
    assert collect_sorted_rows(
        legs.filter("vehicle_id = 'winding'"), "point_no", "round(road_m)"
    ) == [
        (1, 50),
        (2, None),
        (3, 3),
        (4, 752),
        (5, 300),
    ]


def test_map_match_selects_valid_candidates_and_beats_nearest_road_baseline(
    spark, town
):
    conn = compare.connect_duckdb(town)
    conn.register("matched", roads.map_match(spark, town).toArrow())
    for name in ("match_prepare", "road_places", "shape_edges"):
        conn.sql(f"CREATE TABLE {name} AS {get_statement(name)}")
    conn.sql("""
        CREATE TABLE points AS
        SELECT m.*, p.longitude, p.latitude, c.distance_m, if(c.x IS NULL, NULL, [c.x, c.y]) AS chosen, nearest,
            count(*) OVER track AS n_points, bool_and(nearest IS NOT NULL) OVER track AS on_roads
        FROM match_prepare p
        FULL JOIN matched m ON p.point_no = m.point_no
            AND [p.vehicle_id, p.trip_id, p.route_id] IS NOT DISTINCT FROM [m.vehicle_id, m.trip_id, m.route_id]
        LEFT JOIN road_places c USING (longitude, latitude, road_id)
        LEFT JOIN (
            SELECT longitude, latitude, arg_min([x, y], distance_m) AS nearest FROM road_places GROUP BY ALL
        ) USING (longitude, latitude)
        WINDOW track AS (PARTITION BY p.vehicle_id, p.trip_id, p.route_id)""")
    invalid_points = conn.sql("""
        SELECT * FROM points
        WHERE status IS DISTINCT FROM if(n_points < 2, 'InsufficientPoints', if(on_roads, 'Matched', 'TracepointNone'))
            OR (status = 'Matched') != coalesce(abs(offset_m - distance_m) < 1e-5, false)
            OR longitude IS NULL""")
    assert invalid_points.fetchall() == []

    def count_on_shape_sql(point_col):
        return f"""count(*) FILTER (EXISTS (
            SELECT 1 FROM shape_edges e WHERE e.shape_id = trips.shape_id AND list_distance({point_col}, [x1, y1])
                + list_distance({point_col}, [x2, y2]) < list_distance([x1, y1], [x2, y2]) + 0.001))"""

    counts_sql = f"SELECT {count_on_shape_sql('chosen')}, {count_on_shape_sql('nearest')} FROM points JOIN trips USING (trip_id)"
    [(matched_count, nearest_road_count)] = conn.sql(
        f"{counts_sql} WHERE status = 'Matched'"
    ).fetchall()
    assert matched_count > nearest_road_count


@pytest.fixture
def jam(spark, tmp_path):
    """Build a dataset where a bus waits ten minutes 100 m before a stop and passes it 650 s after departure."""
    stationary_offsets = [(900 - i % 3, 0) for i in range(31)]
    return make_data_dir(
        tmp_path / "in",
        vehicle_positions=[
            *make_track(
                "bus", (500, 0), (700, 0), *stationary_offsets, (1100, 0), (1300, 0)
            ),
            *make_track("parked", *[(100, 0)] * 4),
            *make_track("afloat", (100, 400), (100, 500)),
            *make_track(None, (100, 0), (200, 0)),
        ],
        map_layers=[
            make_road(1, (0, 0), (1250, 0)),
            make_road(2, (1250, 0), (2000, 0)),
        ],
        service_calendar=[DAILY_SERVICE],
        trips=[("bus", "r", "daily", "s"), ("next", "r", "daily", "s")],
        stops=[stop("A", 1000)],
        stop_times=[("bus", 1, "A", "08:00:00"), ("next", 1, "A", "09:00:00")],
    )


def test_wait_delays_next_stop_and_rerun_picks_up_new_input(spark, jam, tmp_path):
    assert collect_sorted_rows(
        roads.positions_to_delays(spark, jam, output=str(tmp_path)), "round(delay_s)"
    ) == [(650,)]
    assert report(tmp_path, "positions_to_delays") == {
        **{
            "failed_tracks": 1,
            "parked_tracks": 1,
            "driven_tracks": 2,
            "trips": 1,
            "rejected_trips": 0,
        },
        **{
            "matched_fixes": 41,
            "parked_fixes": 4,
            "fixes_without_ids": 2,
            "fixes_within_waits": 29,
            "timed_fixes": 6,
        },
    }
    append_input_file(
        tmp_path / "in",
        "vehicle_positions",
        make_track("next", (900, 0), (1100, 0), start_s=3600),
    )
    assert collect_sorted_rows(
        roads.positions_to_delays(spark, jam, output=str(tmp_path)), "round(delay_s)"
    ) == [(10,), (650,)]


def test_road_speeds_prorate_legs_by_length_and_include_wait_time(spark, jam):
    speeds = collect_sorted_rows(
        roads.road_speeds(spark, jam),
        "road_id",
        "hour_from",
        "round(distance_m)",
        "round(duration_s)",
    )
    # The first road's duration is 675 s from the bus plus 60 s from the parked vehicle.
    assert speeds == [(1, 6, 750, 735), (2, 6, 50, 5)]
