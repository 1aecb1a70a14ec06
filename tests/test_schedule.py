import datetime
import os

import pytest
from tests.samples import (
    DAILY_SERVICE,
    make_data_dir,
    make_input_df,
    report,
    collect_sorted_rows,
    shape,
    stop,
)
from wayline.jobs import reports, schedule
from wayline.plans import timetable


def make_stop_times(trip_id, *visits, first=1):
    return [
        (trip_id, first + 2 * i, stop_id, time, time)
        for i, (stop_id, time) in enumerate(visits)
    ]


@pytest.fixture(scope="module")
def corner(spark, tmp_path_factory):
    """Create a data directory with an L-shaped route and one trip per edge case."""
    visits = {
        "plain": [("A", "08:00:00"), ("B", "08:01:00"), ("D", "08:04:00")],
        "standing": [
            ("A", "8:00:00"),
            ("B", "8:00:00"),
            ("B", "8:01:00"),
            ("C", "8:02:00"),
            ("D", "8:01:30"),
        ],
        "untimed": [("A", "23:59:00"), ("B", "soon"), ("D", "24:06:00")],
        "one place": [("A", "15:00:00"), ("D", "15:00:00"), ("D", "15:00:00")],
        "backwards": [
            ("A", "08:00:00"),
            ("C", "08:01:00"),
            ("B", "08:02:00"),
            ("D", "08:03:00"),
        ],
        "lost stop": [("A", "08:00:00"), ("nowhere", "08:01:00"), ("D", "08:02:00")],
        "no line": [("A", "08:00:00"), ("D", "08:02:00")],
        "one call": [("A", "08:00:00")],
    }
    return make_data_dir(
        tmp_path_factory.mktemp("corner"),
        routes=[("r", "1", None, None, "3")],
        service_calendar=[DAILY_SERVICE],
        shapes=shape("L", (0, 0), (1000, 0), (1000, 0), (1000, 1000)) * 2
        + shape("dot", (0, 0))
        + [("L", 5, 0.0, 0.0)],
        stops=[
            stop("A", 40, 5),
            stop("B", 500, -5),
            stop("C", 1010, -10),
            stop("D", 1000, 1050),
            ("nowhere",),
        ],
        trips=[
            (trip, "r", "daily", "dot" if trip == "no line" else "L", 0)
            for trip in [*visits, "late start"]
        ],
        stop_times=[
            row for trip in visits for row in make_stop_times(trip, *visits[trip])
        ]
        * 2
        + make_stop_times("late start", *visits["plain"], first=10)
        + make_stop_times("unknown", *visits["plain"]),
    )


def test_only_stop_sequence_one_snaps_to_shape_start(spark, corner):
    first_stops_df = schedule.trip_stops(spark, corner).where(
        "stop_id = 'A' AND trip_id IN ('plain', 'late start', 'no line')"
    )
    assert collect_sorted_rows(first_stops_df, "trip_id", "round(perc, 3)") == [
        ("late start", 0.02),
        ("no line", None),
        ("plain", 0),
    ]


def test_dropped_trips_include_reason(spark, corner):
    assert collect_sorted_rows(
        schedule.dropped_trips(spark, corner).drop("route_id", "shape_id")
    ) == [
        ("backwards", "backwards", 3, 1, 3),
        ("lost stop", "no_stop", 2, 2, 1),
        ("no line", "no_shape", 1, 1, 1),
    ]


def test_dated_points_roll_over_midnight(spark, corner):
    points_df = schedule.dated_trip_points(spark, corner).where("trip_id = 'untimed'")
    times = [
        datetime.datetime(2025, 7, 8, hour, minute, tzinfo=datetime.UTC)
        for hour, minute in ((21, 59), (22, 6))
    ]
    assert collect_sorted_rows(points_df, "t") == [(time,) for time in times]


def test_service_removal_overrides_addition_and_invalid_dates_are_ignored(spark):
    def make_exceptions(*pairs):
        return {
            "calendar_dates": [
                {"exception_date": date, "exception_type": kind} for date, kind in pairs
            ]
        }

    services = [
        DAILY_SERVICE
        | {"end_date": "20250707", "sunday": None}
        | make_exceptions(("20250707", 1), ("20250707", 2)),
        {"service_id": "extra"}
        | make_exceptions(("20250101", 1), ("20251301", 1), (None, 2), ("20250102", 3)),
        DAILY_SERVICE | {"service_id": "reversed", "start_date": "20250801"},
    ]
    dates_df = timetable.get_service_dates(
        make_input_df(spark, "service_calendar", services)
    )
    assert collect_sorted_rows(dates_df, "service_id", "string(service_date)") == [
        ("daily", "2025-07-05"),
        ("extra", "2025-01-01"),
    ]


def test_build_writes_stage_tables_and_overwrites_on_rerun(spark, corner, tmp_path):
    schedule.schedule_trips_build(
        spark, corner, date="2025-07-09", output=str(tmp_path)
    )
    schedule.schedule_trips_build(spark, corner, output=str(tmp_path))
    stages = {
        "trip_stops",
        "trip_segs",
        "trip_points",
        "dated_points",
        "dropped_trips",
        "scheduled_trips",
    }
    assert {table.stem for table in tmp_path.glob("*.parquet")} == stages
    stored_df = spark.read.parquet(str(tmp_path / "scheduled_trips.parquet"))
    assert (
        collect_sorted_rows(stored_df, "string(service_date)") == [("2025-07-08",)] * 5
    )
    assert report(tmp_path, "schedule_trips_build")["dropped_trips"] == 3
    with pytest.raises(ValueError, match="was built for 2025-07-08"):
        reports.schedule_reports_refresh(
            spark, corner, date="2025-07-09", build=str(tmp_path)
        )


def test_rebuilding_a_date_without_service_empties_only_that_date(
    spark, corner, tmp_path
):
    output = str(tmp_path / "out")
    schedule.schedule_trips_by_date(
        spark, corner, dates=["2025-07-08", "2025-07-09"], output=output
    )
    stored_df = schedule.schedule_trips_by_date(
        spark, make_data_dir(tmp_path / "empty"), dates=["2025-07-08"], output=output
    )
    assert (
        collect_sorted_rows(stored_df, "string(service_date)") == [("2025-07-09",)] * 5
    )


def test_stored_reports_have_numbered_segments_and_pivoted_malls(spark, town, tmp_path):
    fast_segments_df = reports.fast_bus_segments(spark, town, output=str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "fast_bus_segments.parquet"))
    assert collect_sorted_rows(stored_df, "row_no") == [
        (i + 1,) for i in range(fast_segments_df.count())
    ]

    long_pdf = reports.mall_trips_report(spark, town, output=str(tmp_path)).toPandas()
    wide_pdf = (
        spark.read.parquet(str(tmp_path / "mall_trips_wide.parquet"))
        .toPandas()
        .set_index("interv")
        .sort_index()
    )
    pivoted_pdf = long_pdf.pivot(
        index="interv", columns="distance_rank", values="trips_nearby"
    )
    assert wide_pdf.values.tolist() == pivoted_pdf.values.tolist()
