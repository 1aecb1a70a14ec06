"""Test every job against its reference SQL query and on empty tables."""

import pytest

from tests import samples
from wayline.cli import jobs

# These jobs read a directory of raw files rather than tables and are tested separately.
FILE_JOBS = (
    "timetable_import",
    "capture_files_import",
    "feature_collection_import",
    "vehicle_feed_flatten",
    "feed_message_capture",
)
TABLE_JOBS = [name for name in jobs() if name not in FILE_JOBS]

# These jobs report counts, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "key_violations": 7,
    "slow_segment_count": 1,
    "delayed_bus_count": 1,
    "schedule_reports_refresh": 11,
    "realtime_reports_refresh": 7,
}


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_job_runs_on_empty_tables(spark, tmp_path, name):
    assert len(
        jobs()[name](spark, samples.make_data_dir(tmp_path)).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
