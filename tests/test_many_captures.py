"""Many small captures need no more Spark tasks than a few large ones."""

import json
import uuid

import pytest

from tests.samples import (
    timestamp_after,
    make_data_dir,
    place,
    report,
    make_road,
    collect_sorted_rows,
)
from wayline.session import small_file_packing
from wayline.streaming import capture

LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST_CONF = "spark.sql.files.openCostInBytes"


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.unset(LISTING_PARALLELISM_CONF)
    session.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    return session


def make_poll(capture_id, step):
    """Build a synthetic poll response with an eastbound vehicle and a parked vehicle that has no IDs."""
    vehicles = [({"vehicle_id": "v"}, place(100 + 100 * step, 5)), ({}, place(700, 5))]
    features = [
        {"geometry": {"coordinates": coords}, "properties": ids}
        for ids, coords in vehicles
    ]
    return (
        2 * capture_id + step,
        capture_id,
        timestamp_after(20 * step),
        200,
        json.dumps({"features": features}),
    )


def test_small_captures_share_listing_and_read_tasks(session, tmp_path):
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    capture_ids = range(20 * max(sc.defaultParallelism, 8))
    polls = [
        make_poll(capture_id, step) for capture_id in capture_ids for step in (0, 1, 1)
    ]
    polls += [
        (-1, -1, timestamp_after(0), None, None),
        (-2, -2, timestamp_after(0), 200, ""),
    ]
    data_dir = make_data_dir(
        tmp_path / "in", position_polls=polls, map_layers=[make_road(1, (0,), (1000,))]
    )

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        tracks = capture.capture_to_match(session, data_dir, output=str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    expected_tracks = [("v", 2, "Matched"), (None, 1, "InsufficientPoints")]
    actual = collect_sorted_rows(
        tracks, "capture_id", "vehicle_id", "n_positions", "status"
    )
    assert actual == [
        (capture_id, *track) for capture_id in capture_ids for track in expected_tracks
    ]
    assert report(tmp_path, "position_capture")["unique_records"] == 3 * len(
        capture_ids
    )

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)
        <= len(capture_ids) // 4
    )


def test_small_file_packing_respects_and_restores_session_config(session):
    session.conf.set(OPEN_COST_CONF, "7")
    with small_file_packing(session):
        assert session.conf.get(OPEN_COST_CONF) == "7" and session.conf.get(
            LISTING_PARALLELISM_CONF, None
        )
    assert (
        session.conf.get(OPEN_COST_CONF) == "7"
        and session.conf.get(LISTING_PARALLELISM_CONF, None) is None
    )
