"""Test that streaming tasks avoid a full sort of their input positions."""

import pytest
from tests.samples import (
    timestamp_after,
    make_data_dir,
    make_input_df,
    place,
    collect_sorted_rows,
)
from wayline.streaming import jumps

DAY_S = 86_400
MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_classified_points_df(session, batch_id, *points):
    """Build `judged_points` output for a track with null IDs from (timestamp, metres east, kept) tuples."""
    df = make_input_df(
        session,
        "vehicle_positions",
        [(None, None, None, time, *place(east)) for time, east, _ in points],
    )
    kept_expr = (
        " OR ".join(
            f"longitude = {place(east)[0]}D" for _, east, is_kept in points if is_kept
        )
        or "false"
    )
    extra_columns = (
        f"{kept_expr} AS kept",
        "CAST(NULL AS array<double>) AS entry",
        f"{batch_id}L AS batch",
        "date(fetch_time) AS date",
    )
    return df.selectExpr("*", *extra_columns)


def test_tracks_are_hash_aggregated_without_sorting(session, monkeypatch):
    original_stage, plans = jumps.stage, []

    def stage_spy(df):
        plans.append(get_executed_plan(df))
        return original_stage(df)

    monkeypatch.setattr(jumps, "stage", stage_spy)
    changes_df = make_classified_points_df(
        session, 0, (timestamp_after(0), 0, True), (timestamp_after(20), 5000, False)
    )
    assert collect_sorted_rows(
        jumps.reconcile_filter_results(changes_df, changes_df.limit(0)), "kept"
    ) == [(False,), (True,)]
    assert "HashAggregate" in plans[0] and "Sort" not in plans[0]


def test_null_timestamp_sorts_before_all_stored_points(session):
    stored_df = make_classified_points_df(
        session, 0, (timestamp_after(0), 0, True), (timestamp_after(20), 5000, False)
    )
    changes_df = make_classified_points_df(
        session, 1, (None, 4000, True), (timestamp_after(40), 5100, True)
    )
    assert collect_sorted_rows(
        jumps.reconcile_filter_results(changes_df, stored_df), "fetch_time", "kept"
    ) == [
        (timestamp_after(0), False),
        (timestamp_after(20), True),
        (timestamp_after(40), True),
        (None, True),
    ]
