"""Test reports against hand-calculated values for a synthetic street with stops A, B and C spaced 1 km apart."""

import math

import pytest

from tests.samples import (
    DAILY_SERVICE,
    timestamp_after,
    make_data_dir,
    place,
    make_matcher_reply,
    ring_wkt,
    collect_sorted_rows,
    shape,
    stop,
)
from wayline.cli import jobs

LINE = [(0, 0), (1000, 0), (2000, 0)]
DAY_S = 86_400


def area(west_m, east_m):
    corners = [(west_m, -50), (east_m, -50), (east_m, 50), (west_m, 50), (west_m, -50)]
    return f"SRID=4326;POLYGON ({ring_wkt([place(*corner) for corner in corners])})"


def make_stop_times(trip_id, *times):
    return [
        (trip_id, index + 1, "ABC"[index], time) for index, time in enumerate(times)
    ]


@pytest.fixture(scope="module")
def street(spark, tmp_path_factory):
    def make_position(vehicle_id, trip_id, seconds, *offset):
        return vehicle_id, trip_id, "1", timestamp_after(seconds), *place(*offset)

    def make_single_pixel_tile(tile_id, east_m, residents):
        return tile_id, *place(east_m, 5), 0.0001, -0.0001, 1, 1, -1.0, [residents]

    return make_data_dir(
        tmp_path_factory.mktemp("street"),
        routes=[
            ("r", "1", None, None, "3"),
            ("twin", "1", None, None, "3"),
            ("lift", None, None, None, "715"),
        ],
        service_calendar=[DAILY_SERVICE],
        trips=[
            *(
                (trip_id, "r", "daily", "s", 0)
                for trip_id in ("morning", "peak", "owl")
            ),
            *((trip_id, "twin", "daily", "s", 0) for trip_id in ("edge", "night")),
        ],
        stop_times=[
            *make_stop_times("morning", "08:00:00", "08:02:00", "08:03:00") * 2,
            *make_stop_times("peak", "16:00:00", "16:04:00", "16:08:00"),
            *make_stop_times("edge", "17:00:00", "17:01:00", "17:02:00"),
            *make_stop_times("owl", "23:58:00", "24:00:00", "24:10:00"),
            *make_stop_times("night", "17:00:00"),
        ],
        stops=[stop("A", 0), stop("B", 1000), stop("C", 2000)],
        shapes=shape("s", *LINE),
        map_layers=[
            (1, "province", None, None, area(-100, 9000)),
            (2, "district", "West", None, area(100, 900)),
            (3, "district", "East", None, area(1100, 1900)),
            (
                4,
                "mall",
                "Arcade",
                None,
                "SRID=4326;POINT ({} {})".format(*place(0, 190)),
            ),
            (
                5,
                "mall",
                "Outlet",
                None,
                "SRID=4326;POINT ({} {})".format(*place(0, 210)),
            ),
        ],
        population_tiles=[
            make_single_pixel_tile(1, 1000, 500.0),
            make_single_pixel_tile(2, 8000, 30.0),
            make_single_pixel_tile(3, 6000, -1.0),
        ],
        matcher_replies=[
            make_matcher_reply(
                1, ("bus-1", "morning", "1"), LINE, [(600, 0, 0), (1000, 2000, 0)]
            ),
            make_matcher_reply(
                2,
                ("bus-1", "morning", "1"),
                LINE,
                [(DAY_S, 1500, 0), (DAY_S + 100, 250, 0)],
            ),
        ],
        vehicle_positions=[
            *[make_position("bus-1", "morning", 150, 1000, 4)] * 2,
            make_position("bus-0", "morning", 150, 1000, -4),
            make_position("bus-1", "morning", 299, 1500, 150),
            make_position("bus-1", "morning", 300, 1700, 50),
            make_position("bus-1", None, 300, 1600, 50),
            make_position("bus-2", "peak", 7 * 3600, 5000, 0),
            make_position("bus-2", "edge", 8 * 3600 - 1, 5000, 0),
            make_position("bus-3", "owl", 16 * 3600 + 30 - DAY_S, 1000, 0),
            ("bus-3", "owl", "1", timestamp_after(0), 0.0, 0.0),
        ],
        feed_entities=[
            (
                "e",
                timestamp_after(0),
                True,
                {"trip": {"trip_id": "t"}, "timestamp": "60"},
            ),
            ("f", timestamp_after(0), None, {"timestamp": "-60"}),
            (
                "g",
                timestamp_after(0),
                None,
                {"trip": {"trip_id": "u"}, "current_stop_sequence": 1},
            ),
            ("h", timestamp_after(0), None, None),
        ],
    )


@pytest.fixture(scope="module")
def builds(spark, street, tmp_path_factory):
    """Run both builds and return the job options that point schedule, delay and combined reports at their output."""
    schedule_dir, realtime_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("planned", "seen")
    )
    jobs()["schedule_trips_build"](spark, street, output=schedule_dir)
    jobs()["realtime_trips_build"](spark, street, output=realtime_dir)
    combined_options = {"build": realtime_dir, "schedule_build": schedule_dir}
    return {
        "schedule": {"build": schedule_dir},
        "delays": {"build": realtime_dir},
        "both": combined_options,
    }


@pytest.fixture
def run(spark, street, builds):
    return lambda name, build=None: jobs()[name](spark, street, **builds.get(build, {}))


def test_key_violations_distinguish_duplicates_from_conflicts(run):
    checks = {
        name: tuple(counts)
        for name, *counts in collect_sorted_rows(run("key_violations"))
    }
    assert checks["routes"] == (3, 1, 1, 1, 1)
    assert checks["stop_times"] == (16, 0, 13, 3, 0)
    assert checks["vehicle_positions"] == (10, 0, 8, 2, 1)


def test_trip_coverage_window_starts_exactly_one_hour_before_trip(run):
    coverage_df = run("trip_coverage").filter("service_date = '2025-07-11'")
    assert collect_sorted_rows(
        coverage_df, "route_id", "n_scheduled", "n_observed"
    ) == [("r", 3, 2), ("twin", 2, 0)]


def test_headway_is_zero_for_simultaneous_arrivals_and_null_for_single_arrival(run):
    headways_df = run("stop_headways").filter(
        "service_date = '2025-07-11' AND stop_id != 'C'"
    )
    assert collect_sorted_rows(
        headways_df,
        "stop_id",
        "route_id",
        "n_arrivals",
        "min_gap_s",
        "mean_gap_s",
        "max_gap_s",
    ) == [
        ("A", "r", 3, 28_680, 28_740, 28_800),
        ("A", "twin", 2, 0, 0, 0),
        ("B", "r", 3, 28_560, 28_740, 28_920),
        ("B", "twin", 1, None, None, None),
    ]


def test_unlisted_route_types_count_toward_total(run):
    assert collect_sorted_rows(run("route_type_share")) == [("bus", 2, 66.67)]


def test_peak_window_ends_at_5pm_inclusive(run):
    assert collect_sorted_rows(
        run("routes_per_segment", "schedule"), "id", "num_routes"
    ) == [("AB", 2), ("BC", 1)]


def test_day_parts_exclude_segments_starting_after_midnight(run):
    speeds_df = run("district_speeds", "schedule")
    assert collect_sorted_rows(
        speeds_df, "district", "hour_from", "segment_count", "round(avg_speed_kmh, 1)"
    ) == [
        ("East", 6, 1, 60),
        ("East", 12, 2, 37.5),
        ("West", 6, 1, 30),
        ("West", 12, 2, 37.5),
        ("West", 18, 1, 30),
    ]


def test_trip_spanning_midnight_counts_in_both_mall_intervals(run):
    assert collect_sorted_rows(
        run("mall_trip_intervals", "schedule"),
        "shopping_name",
        "interv",
        "trips_nearby",
    ) == [
        ("Arcade", "00:00–01:59", 1),
        ("Arcade", "08:00–09:59", 1),
        ("Arcade", "16:00–17:59", 2),
        ("Arcade", "22:00–23:59", 1),
    ]


def test_cells_with_residents_and_no_trips_are_unserved(run):
    cells = set(
        collect_sorted_rows(
            run("grid_population_service", "schedule"),
            "residents",
            "trips_per_1000",
            "unserved",
        )
    )
    assert cells == {(0, None, False), (30, 0, True), (500, 8, False)}


def test_snapshots_interpolate_and_continue_past_midnight(run):
    snapshots = collect_sorted_rows(
        run("fleet_snapshots", "schedule"), "trip_id", "snapshot_s", "x", "y"
    )
    distances_from_stop_a = [
        (trip_id, seconds, round(math.dist(position, snapshots[0][2:]), -1))
        for trip_id, seconds, *position in snapshots
    ]
    assert distances_from_stop_a == [
        ("edge", 61_200, 0),
        ("morning", 28_800, 0),
        *(("owl", DAY_S + 300 * i, 1000 + 500 * i) for i in range(3)),
        ("peak", 57_600, 0),
        ("peak", 57_900, 1250),
    ]


def test_only_vehicles_without_stop_sequence_are_converted(run):
    assert collect_sorted_rows(
        run("feed_convert"), "trip_id", "unix_seconds(position_time)"
    ) == [("t", 60), (None, None)]


def test_deviation_is_measured_between_vertices_and_once_per_point(run):
    deviation_df = run("route_deviation").filter("vehicle_id = 'bus-1'")
    columns = (
        "n_points",
        "n_off_route",
        "round(mean_offset_m)",
        "round(max_offset_m)",
        "first_off_time",
    )
    assert collect_sorted_rows(deviation_df, *columns) == [
        (3, 1, 68, 150, timestamp_after(299))
    ]


def test_vertex_times_are_interpolated_in_both_directions(run):
    vertex_times = collect_sorted_rows(
        run("rt_vertex_times"), "request_id", "vertex_no", "round(t_s) - 8 * 3600"
    )
    assert vertex_times == [(1, 1, 600), (1, 2, 800), (1, 3, 1000), (2, 2, 40)]


def test_late_visit_counts_once_per_trajectory_and_route_with_same_number(run):
    # The delays are 600, 680 and 820 s. Expected count: 2 late visits x 2 dates x 2 routes named "1".
    assert collect_sorted_rows(run("delayed_bus_count", "delays")) == [(8, 1)]


def test_punctuality_quantiles_are_interpolated(run):
    delay_stats = (f"round({name}_delay_s)" for name in ("mean", "median", "p90"))
    assert collect_sorted_rows(
        run("route_punctuality", "delays"), "service_hour", *delay_stats, "n_late"
    ) == [(8, 700, 680, 792, 2)]


def test_lost_time_is_attributed_to_segment_district(run):
    columns = (
        "district",
        "round(speed_kmh)",
        "round(speed_kmh_actual)",
        "round(lost_s)",
    )
    assert collect_sorted_rows(run("district_speed_gaps", "both"), *columns) == [
        ("East", 60, 18, 140),
        ("West", 30, 18, 80),
    ]


def test_bunching_requires_different_vehicle_and_trip_in_same_direction(
    spark, tmp_path
):
    reports = [
        ("a", "t1", 0),
        ("a", "t1", 0),
        ("a", "t1", 3000),
        ("b", "t2", 199),
        ("c", "t3", 400),
        ("d", "back", 0),
    ]
    reports += [
        ("e", "t1", 5000),
        ("f", "t1", 5000),
        ("g", "t2", 7000),
        ("g", "t3", 7000),
    ]
    data_dir = make_data_dir(
        tmp_path,
        trips=[
            *((trip_id, "r", "daily", None, 0) for trip_id in ("t1", "t2", "t3")),
            ("back", "r", "daily", None, 1),
        ],
        vehicle_positions=[
            (vehicle_id, trip_id, None, timestamp_after(70), *place(east))
            for vehicle_id, trip_id, east in reports
        ],
    )
    bunching_df = jobs()["vehicle_bunching"](spark, data_dir)
    assert collect_sorted_rows(bunching_df) == [
        ("r", 0, timestamp_after(0), 7, 2, 2 / 7),
        ("r", 1, timestamp_after(0), 1, 0, 0),
    ]


def test_delay_reports_refresh_from_builds_and_are_queryable_by_name(
    spark, street, builds, tmp_path
):
    for name in (
        "routes",
        "trips",
        "stop_times",
        "stops",
        "service_calendar",
        "map_layers",
    ):
        (tmp_path / f"{name}.parquet").symlink_to(f"{street}/{name}.parquet")
    for _ in range(2):
        counts_df = jobs()["realtime_reports_refresh"](
            spark, str(tmp_path), output=f"{tmp_path}/out", **builds["both"]
        )
        assert [count for _, count in collect_sorted_rows(counts_df)] == [
            1,
            2,
            1,
            3,
            1,
            2,
            3,
        ]
    # The observed speed is 18 km/h, versus means of 33.75 and 35.25 km/h over the four scheduled trips.
    assert collect_sorted_rows(spark.table("speed_diff_histogram")) == [
        (-20, "-20 to -15", 2)
    ]
    assert collect_sorted_rows(
        spark.sql("SELECT stop_id, round(delay_s) FROM stop_delays")
    ) == [("A", 600), ("B", 680), ("C", 820)]
    assert collect_sorted_rows(
        spark.sql("SELECT string(startdate) FROM observed_trips")
    ) == [("2025-07-11",), ("2025-07-12",)]


def test_vertices_and_fixes_have_expected_line_fractions(run):
    vertices = collect_sorted_rows(
        run("shape_vertices"), "vertex_no", "round(along_m, -1)", "round(fraction, 3)"
    )
    assert vertices == [(1, 0, 0), (2, 1000, 0.5), (3, 2000, 1)]
    fixes = collect_sorted_rows(
        run("rt_point_fractions"), "request_id", "point_no", "round(fraction, 3)"
    )
    assert fixes == [(1, 1, 0), (1, 2, 1), (2, 1, 0.75), (2, 2, 0.125)]


def test_only_first_segment_of_fast_route_is_near_first_stop(spark, street, builds):
    nearby_df = jobs()["fast_segments_near_point"](
        spark, street, x=-742851.681, y=-1043067.644, **builds["schedule"]
    )
    assert collect_sorted_rows(
        nearby_df, "route_id", "stop1_sequence", "round(speed_kmh)", "round(distance_m)"
    ) == [("twin", 1, 60, 5)]


def test_busiest_segment_falls_in_last_bin(run):
    bins = collect_sorted_rows(
        run("routes_per_segment_histogram", "schedule"), "bin_no", "segment_count"
    )
    assert bins == [(bin_no, int(bin_no in (0, 29))) for bin_no in range(30)]


def test_trips_are_counted_in_each_grid_cell_crossed(run):
    crossed_cells_df = run("grid_trip_counts", "schedule").filter("trips_count > 0")
    assert collect_sorted_rows(crossed_cells_df, "cell_x", "cell_y", "trips_count") == [
        (x, -1044, 4) for x in (-743, -742, -741)
    ]


def test_mall_and_pixel_locations_match_input(run):
    malls = collect_sorted_rows(
        run("mall_center_distances"), "name", "round(distance_km, 3)"
    )
    assert malls == [("Arcade", 0.19), ("Outlet", 0.21)]
    pixels = collect_sorted_rows(
        run("population_pixels"), "tile_id", "population", "longitude"
    )
    expected = [(1, 500, 1000), (2, 30, 8000), (3, None, 6000)]
    assert pixels == [
        (tile_id, residents, pytest.approx(place(east)[0] + 0.00005))
        for tile_id, residents, east in expected
    ]


def test_markers_are_labelled_in_local_time(run):
    markers_df = run("position_markers").filter("vehicle_id > 'bus-1'")
    labels = ["bus-2, edge, 15:59:59", "bus-2, peak, 15:00:00", "bus-3, owl, 00:00:30"]
    assert collect_sorted_rows(markers_df, "label") == [(label,) for label in labels]
