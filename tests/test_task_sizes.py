"""Task count must scale with row count so that task size stays bounded."""

import uuid

import pytest

from tests import compare
from tests.samples import (
    timestamp_after,
    make_data_dir,
    append_input_file,
    place,
    collect_sorted_rows,
)
from wayline.cli import jobs
from wayline.operators import runs
from wayline.operators.runs import CHUNK_ROWS_CONF
from wayline.plans import tracks
from wayline.session import ROWS_PER_TASK_CONF, wide_shuffles
from wayline.sources.tables import InputTables


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set(ROWS_PER_TASK_CONF, "50")
    return session


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    """Create 300 position reports, 60 of them from a single parked vehicle."""
    reports = [
        (
            f"v{n % 120}",
            f"t{n % 40}",
            "1",
            timestamp_after(n // 40 * 20),
            *place(n % 120 * 9),
        )
        for n in range(240)
    ]
    reports += [
        ("parked", None, None, timestamp_after(20 * n), *place(0)) for n in range(60)
    ]
    return make_data_dir(tmp_path_factory.mktemp("fleet"), vehicle_positions=reports)


def count_tasks(df):
    return len(
        {
            row.task
            for row in df.selectExpr("*", "spark_partition_id() AS task").collect()
        }
    )


def test_track_sort_parallelism_scales_with_row_count(session, fleet):
    assert (
        count_tasks(
            tracks.build_runs(InputTables(session, fleet)["vehicle_positions"]).whole
        )
        >= 6
    )


def test_deduplication_parallelism_scales_with_row_count(session, fleet, tmp_path):
    session.conf.set(CHUNK_ROWS_CONF, "20")
    deduplicated_df = jobs()["positions_dedup"](session, fleet, output=str(tmp_path))
    compare.assert_matches_sql(deduplicated_df, "positions_dedup", fleet)
    assert len(deduplicated_df.inputFiles()) >= 6


def get_stage_task_counts(session, action):
    """Run an action and return its result and the task counts of its last Spark job, in stage order."""
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = sorted(
        tracker.getJobInfo(max(tracker.getJobIdsForGroup(job_group))).stageIds
    )
    return result, [tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids]


def test_speed_sketch_merge_parallelism_scales_with_row_count(session, fleet):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    quantiles_df, task_counts = get_stage_task_counts(
        session, lambda: jobs()["approx_speed_quantiles"](session, fleet)
    )
    assert task_counts[-1] >= 6
    assert collect_sorted_rows(quantiles_df, "route_id", "n_legs", "p90_kmh") == [
        ("1", 120, 0),
        (None, 59, 0),
    ]
    assert session.conf.get("spark.sql.shuffle.partitions") == "1"


@pytest.fixture
def archive(session, tmp_path):
    """Create three 100-report files per core, in which each vehicle moves twice and then jumps. The file open cost
    is made negligible to mimic large files."""
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    n_files = 3 * session.sparkContext.defaultParallelism
    offsets = list(enumerate([0, 100, 200, 9000]))
    for file_no in range(n_files):
        reports = [
            (f"v{file_no}-{v}", "t", "1", timestamp_after(20 * n), *place(east))
            for v in range(25)
            for n, east in offsets
        ]
        append_input_file(tmp_path, "vehicle_positions", reports)
    return str(tmp_path), n_files


def test_track_cleaning_input_splits_scale_with_row_count(
    session, archive, monkeypatch
):
    (data_dir, n_files), original_screened, split_counts = archive, tracks.screened, []

    def screened_spy(positions, jump_m):
        split_counts.append(positions.rdd.getNumPartitions())
        return original_screened(positions, jump_m)

    monkeypatch.setattr(tracks, "screened", screened_spy)
    points_df = jobs()["match_prepare"](session, data_dir)
    assert split_counts[0] >= n_files
    assert collect_sorted_rows(points_df.groupBy("point_no").count()) == [
        (n, 25 * n_files) for n in (1, 2, 3)
    ]
    assert session.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_legs_keep_small_input_splits_when_collected_by_caller(session, archive):
    data_dir, n_files = archive
    legs_df = jobs()["position_legs"](session, data_dir)
    rows, task_counts = get_stage_task_counts(session, legs_df.collect)
    assert task_counts[0] >= n_files and len(rows) == 75 * n_files
    assert legs_df.sparkSession is session


@pytest.fixture
def nameless(session, tmp_path):
    """Create an oversized 300-point track with null IDs and some duplicate points, plus a short track."""
    session.conf.set(CHUNK_ROWS_CONF, "20")
    reports = [
        (None, None, None, timestamp_after(20 * n), *place(9 * n))
        for n in [*range(300), *range(0, 300, 7)]
    ]
    reports += [
        ("v", "t", "1", timestamp_after(20 * n), *place(9 * n)) for n in range(3)
    ]
    return make_data_dir(tmp_path, vehicle_positions=reports)


def test_oversized_track_chunking_parallelism_scales_with_row_count(
    session, nameless, monkeypatch
):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    original_stage, task_counts = runs.stage, {}

    def stage_spy(df):
        staged_df, task_counts[df.columns[-1]] = get_stage_task_counts(
            session, lambda: original_stage(df)
        )
        return staged_df

    monkeypatch.setattr(runs, "stage", stage_spy)
    compare.assert_matches_sql(
        jobs()["position_legs"](session, nameless), "position_legs", nameless
    )
    assert min(task_counts["items"][1:]) >= 6
    assert session.conf.get("spark.sql.shuffle.partitions") == "1"


def test_oversized_tracks_avoid_sort_merge_join(session, nameless):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    legs_df = jobs()["position_legs"](session, nameless)
    assert (
        "SortMergeJoin" not in legs_df._jdf.queryExecution().executedPlan().toString()
    )
    compare.assert_matches_sql(legs_df, "position_legs", nameless)


def test_avoids_sort_merge_join_when_chunks_exceed_broadcast_limit(
    session, nameless, monkeypatch
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(runs, "_BROADCAST_BYTES", 0)
    legs_df = jobs()["position_legs"](session, nameless)
    plan = legs_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "Broadcast" not in plan
    compare.assert_matches_sql(legs_df, "position_legs", nameless)


def test_overlapping_wide_shuffles_restore_session_config(session):
    first = wide_shuffles(session, 300)
    second = wide_shuffles(session, 3000)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert int(session.conf.get("spark.sql.shuffle.partitions")) >= 60
    assert session.conf.get("spark.sql.shuffle.partitions") == "1"
