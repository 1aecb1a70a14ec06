"""Streaming results must match batch results, regardless of arrival order or where the stream was interrupted."""

import json
import os
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests import compare
from tests.samples import (
    timestamp_after,
    make_data_dir,
    append_input_file,
    place,
    make_matcher_reply,
    report,
    collect_sorted_rows,
    stop,
)
from tests.test_observed import EASTBOUND_LINE, make_fixes
from wayline.cli import jobs
from wayline.sources.partitioned import PartitionedTable
from wayline.sources.store import Store
from wayline.streaming import trips


def make_poll_batch(poll_no):
    """Build one poll's rows, keyed by source: one vehicle continues its trip and another reports once on a new trip."""
    positions = [
        ("through", "t", "1", timestamp_after(20 * poll_no), *place(100 * poll_no))
    ]
    positions.append(
        ("brief", f"t{poll_no}", "1", timestamp_after(20 * poll_no), *place(0))
    )
    features = [
        {"geometry": {"coordinates": row[4:]}, "properties": {"gtfs_trip_id": row[1]}}
        for row in positions
    ]
    return {
        "vehicle_positions": positions,
        "position_polls": [
            (
                poll_no,
                1,
                timestamp_after(20 * poll_no),
                200,
                json.dumps({"features": features}),
            )
        ],
        "matcher_replies": [
            make_matcher_reply(
                poll_no,
                ("v", f"t{poll_no}", "1"),
                EASTBOUND_LINE[:3],
                make_fixes(20 * poll_no, 25, 150),
            )
        ],
    }


@pytest.mark.parametrize("name", ["position_capture", "feed_capture"])
def test_timed_out_capture_completes_on_next_run(spark, town, tmp_path, name):
    jobs()[name](spark, town, output=str(tmp_path), every_s=1, duration_s=1).collect()
    assert not spark.streams.active
    compare.assert_matches_sql(
        jobs()[name](spark, town, output=str(tmp_path)), name, town
    )


def run_batches(job, spark, tmp_path, source, *batches):
    """Append the batches to the source one at a time and yield the job's result after each."""
    data_dir = make_data_dir(tmp_path / "in")
    for batch in batches:
        append_input_file(tmp_path / "in", source, batch)
        yield job(spark, data_dir, output=str(tmp_path))


def test_second_vehicle_extends_trajectory_and_third_removes_it(spark, tmp_path):
    legs = [(0, (25, 900)), (0, (1025, 1900)), (61, (25, 1900))]
    batches = [
        [
            make_matcher_reply(
                i, (f"bus-{i}", "t", "1"), EASTBOUND_LINE, make_fixes(start, *offsets)
            )
        ]
        for i, (start, offsets) in enumerate(legs)
    ]
    batches[0].append((9, "bus-9", "t", "1", [], None, None))
    results = run_batches(
        trips.stream_realtime_trips, spark, tmp_path, "matcher_replies", *batches
    )
    assert [
        collect_sorted_rows(result, "round(length_m, -1)") for result in results
    ] == [[(880,)], [(1880,)], []]
    failed_df = spark.read.parquet(str(tmp_path / "failed_replies.parquet"))
    assert collect_sorted_rows(failed_df, "request_id", "outcome") == [
        (9, "InsufficientPoints")
    ]


def test_recovers_partition_lost_during_interrupted_merge(spark, tmp_path, monkeypatch):
    table = Store(spark, str(tmp_path)).partitioned(
        "numbers", StructType.fromDDL("id long, part long"), "part"
    )
    table.merge(
        spark.range(4).selectExpr("id", "id % 2 AS part"), lambda df: df.distinct()
    )

    def drop_partition_and_fail(*_):
        shutil.rmtree(tmp_path / "numbers.parquet" / "part=0")
        raise RuntimeError(
            "stopped between dropping a partition and moving its successor in"
        )

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(PartitionedTable, "_write", drop_partition_and_fail)
        table.merge(
            spark.range(2, 6, 2).selectExpr("id", "0L AS part"),
            lambda df: df.distinct(),
        )
    assert collect_sorted_rows(table.read(), "id") == [(i,) for i in range(5)]
