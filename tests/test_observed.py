import json
import shutil

import pytest
from tests.samples import (
    DAILY_SERVICE,
    make_data_dir,
    append_input_file,
    make_matcher_reply,
    report,
    collect_sorted_rows,
    shape,
    stop,
)
from wayline.jobs import delays, observed

EASTBOUND_LINE = [(100 * i, 3 * (i % 2)) for i in range(31)]
TO_MIDNIGHT_S = 18 * 3600


def make_fixes(start_s, *eastings):
    return [(start_s + east / 10, east, 1) for east in eastings]


@pytest.fixture(scope="module")
def street(spark, tmp_path_factory):
    """Build a dataset of matcher replies for a single street, with one trip per track edge case."""
    eastings = range(25, 3000, 50)
    tracks = [
        (("bus-1", "plain", "1"), EASTBOUND_LINE, make_fixes(700, *eastings)),
        (("bus-1", "relay", "1"), EASTBOUND_LINE[:16], make_fixes(0, *eastings[:30])),
        (("bus-2", "relay", "1"), EASTBOUND_LINE[15:], make_fixes(0, *eastings[30:])),
        (("bus-1", "coupled", "1"), EASTBOUND_LINE, make_fixes(0, *eastings)),
        (("bus-2", "coupled", "1"), EASTBOUND_LINE, make_fixes(0, *eastings)),
        (("bus-1", "chased", "1"), EASTBOUND_LINE, make_fixes(0, *eastings)),
        (("bus-2", "chased", "1"), EASTBOUND_LINE, make_fixes(61, *eastings)),
        (
            ("bus-1", "loop", "1"),
            [*EASTBOUND_LINE, (3000, 300), (60, 300), (60, -90)],
            [*make_fixes(0, *eastings), (900, 60, -80)],
        ),
        (("bus-1", "parked", "1"), [(5, 0), (5, 0)], [(0, 5, 0), (20, 5, 0)]),
        (
            ("bus-1", "reverses", "1"),
            EASTBOUND_LINE,
            [(0, 50, 1), (20, 450, 1), (40, 250, 1), (40, 260, 1), (60, 450, 1)],
        ),
        (
            ("bus-1", "night", "1"),
            EASTBOUND_LINE,
            make_fixes(TO_MIDNIGHT_S - 100, 25, 600, 1500, 2900),
        ),
        (("bus-3", "plain", "2"), EASTBOUND_LINE, make_fixes(-700, 25, 1500, 2900)),
        ((None, "plain", "1"), EASTBOUND_LINE, make_fixes(0, 25, 2900)),
        (("", ' a,"b"\nc ', "1"), EASTBOUND_LINE, make_fixes(0, 25, 2900)),
    ]
    replies = [make_matcher_reply(i, *track) for i, track in enumerate(tracks)]
    points = replies[-1][4]
    body = json.loads(replies[-1][6])
    # Deliberately corrupted replies.
    invalid_replies = [
        (points[:1], 400, None),
        ([], None, None),
        (points, 400, json.dumps(body)),
        (points, None, json.dumps(body)),
        (points, 200, json.dumps(body)[:-1]),
        (points, 200, json.dumps(body | {"matchings": [{"geometry": "??"}]})),
        (points, 200, json.dumps(body | {"tracepoints": [None]})),
        (
            points,
            200,
            json.dumps(
                body
                | {"tracepoints": [{"location": [14, 50]}, {"location": [14, "50"]}]}
            ),
        ),
    ]
    vehicle_ids = ("train-1", "metro-1", "Train-1")
    replies += [
        (100 + i, vehicle_ids[i % 3], f"t{i}", "1", *reply)
        for i, reply in enumerate(invalid_replies)
    ]
    stop_times = [
        (1, "A", "08:00:10"),
        (2, "B", None),
        (3, "far", "08:03:00"),
        (4, "C", "08:04:00"),
        (5, "D", "08:05:00"),
    ]
    return make_data_dir(
        tmp_path_factory.mktemp("street"),
        matcher_replies=replies,
        routes=[("r", "1", None, None, "3"), ("twin", "1", None, None, "3")],
        service_calendar=[DAILY_SERVICE],
        trips=[(trip_id, "r", "daily", "s") for trip_id in ("plain", "relay", "night")],
        shapes=shape("s", *EASTBOUND_LINE),
        stops=[
            stop("A", 150, 6),
            stop("B", 950, -4),
            stop("far", 1700, 15),
            stop("C", 2450, 5),
            stop("D", 2850),
        ],
        stop_times=[
            (trip_id, *stop_time)
            for trip_id in ("plain", "relay", "night")
            for stop_time in stop_times
        ],
    )


def test_delays_are_interpolated_only_for_stops_near_trajectory(spark, street):
    stop_delays = delays.stop_delays(spark, street).filter(
        "trip_id = 'plain' AND route_id = '1'"
    )
    assert collect_sorted_rows(stop_delays, "stop_id", "round(delay_s)") == [
        ("A", 705),
        ("B", None),
        ("C", 705),
        ("D", 685),
    ]


def test_builds_trajectories_from_external_matcher_files(spark, street, tmp_path):
    (tmp_path / "matched_positions.csv").write_text(
        "vehicle_id,trip_id,route_id,latitude,longitude,startdate,timestamp\n"
        "v,t,1,50.0,14.0,2025-07-11,2025-07-11T06:00:00.5\n"
        "v,t,1,50.001,14.001,2025-07-11,2025-07-11 06:00:20.5\n"
    )
    (tmp_path / "matched_shapes.csv").write_text(
        'vehicle_id,trip_id,route_id,geometry\nv,t,1,"SRID=4326;LINESTRING (14 50, 14.001 50, 14.001 50.001)"\n'
    )
    trajectory_points = observed.realtime_trips_build(
        spark, street, matched=str(tmp_path)
    )
    assert collect_sorted_rows(trajectory_points, "t_s", "longitude") == [
        (28800.5, 14),
        (28810.5, 14.001),
        (28820.5, 14.001),
    ]


def test_invalid_coordinates_in_one_reply_do_not_affect_others(spark, street, tmp_path):
    data_dir = shutil.copytree(street, tmp_path / "in")
    *request, _ = make_matcher_reply(
        200, ("bus-9", "plain", "9"), EASTBOUND_LINE, make_fixes(0, 25, 900, 2900)
    )
    # A deliberately corrupted reply: an overlong number in the encoded polyline, and out-of-range coordinates.
    body_template = '{"matchings": [{"geometry": "??%s??"}], "tracepoints": [%s]}'
    tracepoints = ", ".join(
        f'{{"location": [{longitude}, 50]}}' for longitude in ("0", "1e300", "1e999")
    )
    append_input_file(
        data_dir,
        "matcher_replies",
        [(*request, body_template % ("~" * 30, tracepoints))],
    )
    for job in (delays.stop_delays, observed.simplified_trajectories):
        other_rows = [
            row
            for row in collect_sorted_rows(job(spark, str(data_dir)))
            if row[1] != "9"
        ]
        assert other_rows == collect_sorted_rows(job(spark, street))


def test_straight_constant_speed_trajectory_simplifies_to_endpoints(spark, street):
    trip_filter = "trip_id = 'plain' AND route_id = '1'"
    trajectory_points = collect_sorted_rows(
        observed.realtime_trips_build(spark, street)
        .filter(trip_filter)
        .drop("longitude", "latitude")
    )
    assert collect_sorted_rows(
        observed.simplified_trajectories(spark, street).filter(trip_filter)
    ) == [trajectory_points[0], trajectory_points[-1]]
