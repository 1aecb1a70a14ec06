"""Tests for the temporary disk usage of multi-step pipelines."""

import time
from pathlib import Path

import pytest

from tests.samples import (
    DAILY_SERVICE,
    timestamp_after,
    make_data_dir,
    place,
    make_road,
    collect_sorted_rows,
    shape,
    stop,
)
from wayline.jobs import inputs, roads
from wayline.plans import delays
from wayline.session import temporary_shuffles
from wayline.sources.scratch import delete_staged, stage
from wayline.sources.tables import InputTables

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@pytest.fixture(scope="module")
def street(tmp_path_factory):
    """Input data for one bus running on schedule along a straight street at 18 km/h."""
    return make_data_dir(
        tmp_path_factory.mktemp("street"),
        vehicle_positions=[
            ("bus", "t", "1", timestamp_after(20 * n), *place(100 + 100 * n))
            for n in range(4)
        ],
        map_layers=[make_road(1, (0, 0), (500, 0))],
        trips=[("t", "r", "daily", "s")],
        stop_times=[("t", 1, "A", "08:00:00"), ("t", 2, "B", "08:01:00")],
        stops=[stop("A", 100), stop("B", 400)],
        shapes=shape("s", (0, 0), (500, 0)),
        service_calendar=[DAILY_SERVICE],
    )


@pytest.fixture
def session(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "wayline.sources.scratch._shared_folder", lambda _: str(tmp_path)
    )
    return spark.newSession()


def shuffled_columns(df, capsys) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the physical plan."""
    df.explain("formatted")
    nodes = [node.splitlines() for node in capsys.readouterr().out.split("\n\n")]
    exchange_inputs = [
        node[1].partition(": [")[2]
        for node in nodes
        if node and node[0].endswith(") Exchange")
    ]
    return [
        {column.partition("#")[0] for column in columns.split(", ")}
        for columns in exchange_inputs
    ]


def test_map_matching_deletes_staged_files_before_downstream_steps(
    session, street, tmp_path, monkeypatch
):
    original_schedule, snapshots = inputs.schedule, []

    def schedule_spy(*args):
        snapshots.append(
            (
                list(tmp_path.glob("wayline-stage-*")),
                session.conf.get(SHUFFLE_CLEANUP_CONF),
            )
        )
        return original_schedule(*args)

    monkeypatch.setattr(inputs, "schedule", schedule_spy)
    assert collect_sorted_rows(
        roads.positions_to_delays(session, street), "stop_id", "round(delay_s)"
    ) == [("A", 0), ("B", 0)]
    assert snapshots == [([], "true")]
    assert session.conf.get(SHUFFLE_CLEANUP_CONF, None) is None


def test_shuffle_files_are_deleted_after_action(session):
    local_dirs = (
        session._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    with temporary_shuffles(session):
        staged_df = stage(session.range(100).repartition(3, "id"))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - initial_files
    assert staged_df.count() == 100


def test_delete_staged_rejects_unstaged_dataframe(session, street):
    with pytest.raises(KeyError):
        delete_staged(InputTables(session, street)["trips"])


def test_projected_coordinates_and_dates_are_added_after_shuffles(
    session, street, capsys
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = InputTables(session, street)
    trips_df = inputs.observed_trips(tables)
    (point_columns,) = [
        columns for columns in shuffled_columns(trips_df, capsys) if "t_s" in columns
    ]
    assert not point_columns & {"x", "y"}

    stop_delays_df = delays.compute_stop_delays(
        trips_df,
        stage(inputs.load_trip_stop_times(tables)),
        inputs.load_service_dates(tables),
        tables["stops"],
    )
    assert not [
        columns
        for columns in shuffled_columns(stop_delays_df, capsys)
        if {"calls", "startdate"} <= columns
    ]
