import random

from tests import compare
from tests.samples import DAILY_SERVICE, make_data_dir, collect_sorted_rows, stop
from wayline.jobs.timetable import earliest_arrivals


def make_timetable_dir(folder, stops, trips):
    """Build a data directory from trips given as lists of (stop, arrival, departure), in minutes after 08:00."""

    def format_time(minutes):
        return None if minutes is None else f"{8 + minutes // 60}:{minutes % 60:02d}:00"

    stop_time_rows = [
        (str(trip_id), i, stop_id, format_time(arrival), format_time(departure))
        for trip_id, visits in enumerate(trips)
        for i, (stop_id, arrival, departure) in enumerate(visits)
    ]
    trip_rows = [(str(trip_id), "r", "daily") for trip_id in range(len(trips))]
    return make_data_dir(
        folder,
        stops=stops,
        service_calendar=[DAILY_SERVICE],
        trips=trip_rows,
        stop_times=stop_time_rows,
    )


def test_chains_rides_and_walks_but_skips_missed_and_untimed_connections(
    spark, tmp_path
):
    stops = [
        stop("centre", 490),
        stop("A", 2000),
        stop("twin", 2000),
        stop("B", 2190),
        stop("C", 2380),
    ]
    trips = [
        [("centre", -1, -1), ("missed", 1, 1)],
        [("centre", 0, 0), ("A", 5, 4), ("left early", 9, 9)],
        [
            ("C", 11, 11),
            ("unplaced", 15, None),
            ("untimed", 20, 20),
            ("beyond", 25, 25),
        ],
    ]
    travel_times = collect_sorted_rows(
        earliest_arrivals(spark, make_timetable_dir(tmp_path, stops, trips)),
        "stop_id",
        "travel_s / 60",
    )
    assert dict(travel_times) == {
        "centre": 0,
        "A": 5,
        "twin": 8,
        "B": 8,
        "C": 11,
        "unplaced": 15,
    }


def test_earliest_arrivals_match_reference_sql_on_random_timetable(spark, tmp_path):
    rng = random.Random(15)
    stops = [
        stop(f"s{i}", rng.uniform(0, 2500), rng.uniform(0, 1500)) for i in range(80)
    ]
    trips = []
    for _ in range(40):
        start = rng.randrange(-10, 90)
        times = [start + 3 * i + rng.randint(-2, 2) for i in range(6)]
        trips.append(
            [(rng.choice(stops)[0], time, time + rng.randint(-1, 2)) for time in times]
        )
    data_dir = make_timetable_dir(tmp_path, stops, trips)
    compare.assert_matches_sql(
        earliest_arrivals(spark, data_dir), "earliest_arrivals", data_dir
    )
