"""Test that persisted job outputs are read correctly by downstream jobs."""

import csv
import json

import pytest
from tests.samples import (
    DAILY_SERVICE,
    timestamp_after,
    make_data_dir,
    place,
    make_matcher_reply,
    collect_sorted_rows,
    shape,
    stop,
)
from wayline.jobs import delays, observed, positions, schedule, timetable
from wayline.region import OBSERVED_DATE
from wayline.sources.store import BUCKETS_CONF, Store


def capture_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_bucketed_table_supports_overwrite_and_pruning_and_leaves_no_catalog_entry(
    spark, tmp_path, capsys
):
    session = spark.newSession()
    store = Store(session, str(tmp_path / "it's a földer"))
    tables_before = session.catalog.listTables()
    for n_buckets in (3, 5):
        session.conf.set(BUCKETS_CONF, n_buckets)
        store.write_bucketed("numbers", session.range(20 * n_buckets), "id")
    assert (
        store.read("numbers").count()
        == session.read.parquet(store.table_path("numbers")).count()
        == 100
    )
    single_key_df = store.read("numbers").filter("id = 7").groupBy("id").count()
    assert "SelectedBucketsCount: 1 out of 5" in capture_plan(
        single_key_df, capsys
    ) and collect_sorted_rows(single_key_df) == [(7, 1)]
    store.write_bucketed("numbers", session.range(0), "id")
    assert (
        store.read("numbers").dtypes == [("id", "bigint")]
        and store.read("numbers").isEmpty()
    )
    assert session.catalog.listTables() == tables_before


def test_observed_timetable_imputes_missing_times_and_reimports_without_rejects(
    spark, tmp_path
):
    scheduled = [
        "7:59:00",
        "08:00:00",
        "08:01:00",
        None,
        "08:03:00",
        "08:02:00",
        "08:05:00",
    ]
    stops = [
        stop("0", -500),
        stop("1", 0),
        stop("2", 300, 50),
        stop("3", 600, 50),
        stop("4", 1000),
        stop("5", 1500),
    ]
    data_dir = make_data_dir(
        tmp_path / "in",
        routes=[("r", "1", 'The "long",\nway', None, "3")],
        trips=[
            ("t", "r", "daily", "dot"),
            ("unseen", "r", "daily", "dot"),
            ("lost", "nowhere", "daily", "dot"),
        ],
        stop_times=[
            (trip, n, str(n), time)
            for trip in ("t", "t", "unseen", "lost")
            for n, time in enumerate(scheduled)
        ],
        stops=[*stops, ("6", "At sea", 0.0, 0.0)],
        shapes=shape("dot", (0,), (0,)),
        service_calendar=[DAILY_SERVICE],
        matcher_replies=[
            make_matcher_reply(
                i, ("v", t, "1"), [(0,), (1000,)], [(10.5, 0), (250, 1000)]
            )
            for i, t in enumerate(["t", "lost"])
        ],
    )
    delays.observed_timetable_export(
        spark, data_dir, date="2025-07-12", output=str(tmp_path / "feed")
    )
    exported_df = delays.observed_timetable_export(
        spark, data_dir, output=str(tmp_path / "feed")
    )
    times = ["07:59:11", "08:00:11", "08:01:30", None, "08:04:10", "08:04:10"]
    assert collect_sorted_rows(exported_df) == [
        ("t", n, str(n), n in (1, 4), time) for n, time in enumerate(times)
    ]
    with open(tmp_path / "feed" / "trips.txt") as file:
        assert [
            (trip["trip_id"], trip["shape_id"]) for trip in csv.DictReader(file)
        ] == [("t", "")]

    summary_df = timetable.timetable_import(
        spark, str(tmp_path / "feed"), output=str(tmp_path / "tables")
    )
    assert collect_sorted_rows(
        summary_df.groupBy().sum("rows_rejected", "rows_loaded")
    ) == [(0, 15)]
    dates_df = timetable.service_dates(spark, str(tmp_path / "tables"))
    assert collect_sorted_rows(dates_df, "string(service_date)") == [(OBSERVED_DATE,)]


def test_unknown_run_is_assigned_nearest_scheduled_trip_at_observed_times(
    spark, tmp_path
):
    starts = {
        "early": "07:55:00",
        "twin": "08:00:00",
        "due": "08:00:00",
        "night": "33:00:00",
    }
    ends = {
        "early": "08:05:00",
        "twin": "08:10:00",
        "due": "08:10:00",
        "night": "33:10:00",
    }
    observations = [
        ("a", None, "1", 60, 100),
        ("a", None, "1", 900, 1000),
        ("b", "gone", "1", 3900, 500),
    ]
    observations += [
        ("c", None, "2", 60, 100),
        ("d", "due", "1", 60, 100),
        ("e", None, None, 60, 100),
    ]
    data_dir = make_data_dir(
        tmp_path,
        routes=[("r", "1", None, None, "3")],
        trips=[(trip, "r", "daily", "s") for trip in starts],
        stop_times=[
            row
            for trip in starts
            for row in ((trip, 1, "A", starts[trip]), (trip, 2, "B", ends[trip]))
        ],
        stops=[stop("A", 0), stop("B", 1000)],
        shapes=shape("s", (0,), (1000,)),
        service_calendar=[DAILY_SERVICE],
        vehicle_positions=[
            (*ids, timestamp_after(seconds), *place(east, 30))
            for *ids, seconds, east in observations * 2
        ],
    )
    assignments_df = positions.unknown_trip_assignment(spark, data_dir)
    columns = (
        "vehicle_id",
        "n_points",
        "scheduled_trip_id",
        "day(service_date)",
        "round(mean_distance_m)",
    )
    assert collect_sorted_rows(assignments_df, *columns) == [
        ("a", 2, "due", 11, 30),
        ("b", 1, "night", 10, 30),
        ("c", 1, None, None, None),
    ]
