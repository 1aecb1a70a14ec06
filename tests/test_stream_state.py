"""Test that streams evict state without data loss and write tables that plain Parquet readers can use."""

import os
from functools import partial

import pytest
from pyspark.sql.streaming import StreamingQuery
from tests.samples import (
    timestamp_after,
    make_data_dir,
    append_input_file,
    place,
    make_matcher_reply,
    collect_sorted_rows,
)
from tests.test_observed import EASTBOUND_LINE, make_fixes
from tests.test_streaming import make_poll_batch
from wayline.plans import tracks
from wayline.session import run_concurrently
from wayline.sources import capture_files
from wayline.sources.store import Store
from wayline.sources.tables import InputTables
from wayline.streaming import capture, jumps, runner, trips

DAY_S = 86_400


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session that processes one input file per micro-batch."""
    monkeypatch.setattr("wayline.sources.tables._BATCH_BYTES_PER_TASK", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def write_ordered_batches(data_dir, source, batches):
    for batch in batches:
        append_input_file(data_dir, source, batch)
    for part_file in (data_dir / f"{source}.parquet").iterdir():
        os.utime(part_file, (int(part_file.stem.removeprefix("part-")) + 1,) * 2)


def measure_state_sizes(session, data_dir, monkeypatch, n_batches, *plans):
    """Return each plan's state store row count after every batch, adding one new vehicle per batch."""
    settings = runner._STATE_SETTINGS | {
        runner._NO_DATA_BATCHES_CONF: "false",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
        "spark.sql.streaming.numRecentProgressUpdates": str(2 * n_batches),
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    polls = (
        [(f"v{n}", f"t{n}", "1", timestamp_after(300 * n), *place(n))]
        for n in range(n_batches)
    )
    write_ordered_batches(data_dir, "vehicle_positions", polls)
    stream_df = InputTables(session, str(data_dir)).stream("vehicle_positions")
    sizes = []
    original_stop = StreamingQuery.stop

    def record_sizes_and_stop(query):
        sizes.append(
            [
                sum(state.numRowsTotal for state in batch.stateOperators)
                for batch in query.recentProgress
            ]
        )
        original_stop(query)

    def run_plan(index):
        writer = plans[index](stream_df).writeStream.outputMode("update").format("noop")
        runner.run(writer, Store(session, str(data_dir)), f"plan{index}", None, None)

    monkeypatch.setattr(StreamingQuery, "stop", record_sizes_and_stop)
    run_concurrently(
        session, *(partial(run_plan, index) for index in range(len(plans)))
    )
    assert list(map(len, sizes)) == [n_batches] * len(plans)
    return sizes


def test_inactive_tracks_are_evicted_from_state(session, tmp_path, monkeypatch):
    (sizes,) = measure_state_sizes(
        session, tmp_path, monkeypatch, 30, partial(jumps.judged_points, memory_s=1)
    )
    # Tracks expire on processing time, so the state size depends on batch duration.
    assert 0 < max(sizes) < 12


def test_past_dates_are_evicted_from_trajectory_state(session, tmp_path, monkeypatch):
    def build_daily_trips(stream_df):
        days_expr = f"(unix_seconds(fetch_time) - {int(timestamp_after(0).timestamp())}) DIV 300"
        points_expr = f"array(struct(timestamp_seconds((20000 + {days_expr}) * {DAY_S}) AS fetch_time)) AS points"
        return trips.collect_trip_batches(
            stream_df.selectExpr("trip_id", "route_id", "0L AS batch_ms", points_expr),
            DAY_S,
        )

    (sizes,) = measure_state_sizes(
        session, tmp_path, monkeypatch, 20, build_daily_trips
    )
    assert len(set(sizes[5:])) == 1 and 0 < sizes[-1] < 6


def test_late_reply_extends_trajectory_after_state_eviction(session, tmp_path):
    legs = [
        ("t", 0, (25, 900)),
        ("u", 5 * DAY_S, (25, 900)),
        ("u", 6 * DAY_S, (25, 900)),
        ("t", 0, (1025, 1900)),
    ]
    batches = (
        [
            make_matcher_reply(
                i,
                (f"bus-{i}", trip, "1"),
                EASTBOUND_LINE,
                make_fixes(start_s, *eastings),
            )
        ]
        for i, (trip, start_s, eastings) in enumerate(legs)
    )
    write_ordered_batches(tmp_path, "matcher_replies", batches)
    result_df = trips.stream_realtime_trips(
        session, str(tmp_path), output=str(tmp_path / "out")
    )
    assert collect_sorted_rows(result_df, "trip_id", "round(length_m, -1)") == [
        ("t", 1880),
        ("u", 880),
        ("u", 880),
    ]


@pytest.mark.parametrize("ending", ["backlog", "interrupt"])
def test_parquet_output_is_complete_when_capture_stops(
    session, tmp_path, monkeypatch, ending
):
    def interrupt(query, _):
        query.processAllAvailable()
        raise KeyboardInterrupt

    monkeypatch.setattr(runner, "FOLD_BATCHES", 4)
    if ending == "interrupt":
        monkeypatch.setattr(StreamingQuery, "awaitTermination", interrupt)
    table_path = str(tmp_path / "captured_positions.parquet")
    for polls in (range(3), range(3, 7)):
        write_ordered_batches(
            tmp_path,
            "position_polls",
            (make_poll_batch(n)["position_polls"] for n in polls),
        )
        trigger_interval_s = 1 if ending == "interrupt" else None
        captured_df = capture.position_capture(
            session, str(tmp_path), output=str(tmp_path), every_s=trigger_interval_s
        )
        assert collect_sorted_rows(
            session.read.parquet(table_path), *captured_df.columns
        ) == collect_sorted_rows(captured_df)
        assert (
            capture_files.read(session, table_path, "vehicle_positions").count()
            == 2 * polls.stop
        )


def test_capture_retains_all_rows_across_periodic_compaction(session, tmp_path):
    n_batches = runner.FOLD_BATCHES + 5
    write_ordered_batches(
        tmp_path,
        "position_polls",
        (make_poll_batch(n)["position_polls"] for n in range(n_batches)),
    )
    captured = collect_sorted_rows(
        capture.position_capture(session, str(tmp_path), output=str(tmp_path)),
        "trip_id",
        "fetch_time",
    )
    assert (
        len(list(tmp_path.glob("captured_positions.checkpoint/commits/[0-9]*")))
        == n_batches
    )
    stored_df = session.read.parquet(str(tmp_path / "captured_positions.parquet"))
    assert (
        collect_sorted_rows(stored_df, "trip_id", "fetch_time") == captured
        and len(captured) == 2 * n_batches
    )
