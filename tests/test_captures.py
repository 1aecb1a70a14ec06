"""Tests for legacy capture files, raw feed messages and JSON edge cases. All data is synthetic."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import compare
from tests.samples import (
    timestamp_after,
    make_data_dir,
    append_input_file,
    place,
    make_road,
    collect_sorted_rows,
)
from wayline.cli import jobs
from wayline.jobs import positions, roads
from wayline.sources import files, footers
from wayline.streaming.capture import feed_message_capture

TIMES = [
    "2025-07-11T06:00:00",
    "2025-07-11T06:00:20.500000",
    "2025-07-11T08:01:00+02:00",
]
WESTBOUND = [
    {
        "vehicle_id": "v",
        "timestamp": time,
        **dict(zip(("longitude", "latitude"), place(east))),
    }
    for time, east in zip(TIMES, (900, 500, 100))
]
VEHICLE = {
    "trip": {"tripId": "t", "directionId": 1},
    "position": {"longitude": 14.5},
    "timestamp": "60",
}
ENTITY = {"id": "e", "vehicle": VEHICLE}


def write(folder, name, rows):
    folder.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows), folder / name)
    return str(folder / name)


def test_imports_both_layouts_from_one_directory(spark, tmp_path):
    write(tmp_path / "in", "rest run.parquet", WESTBOUND)
    feed_path = write(
        tmp_path / "in",
        "feed.parquet",
        [{**ENTITY, "fetch_time": "2025-07-11T06:00:00", "extra": 1}],
    )
    write(
        tmp_path / "in",
        "alerts.parquet",
        [{"id": "a", "isDeleted": True, "fetch_time": "2025-07-11T06:00:01"}],
    )
    loaded_df = positions.capture_files_import(
        spark, str(tmp_path / "in"), output=str(tmp_path)
    )
    assert collect_sorted_rows(
        loaded_df,
        "layout",
        "fetch_time",
        "trip_id",
        "unix_seconds(position_time)",
        "is_deleted",
    ) == [
        ("feed", timestamp_after(0), "t", 60, None),
        ("feed", timestamp_after(1), None, None, True),
        *(
            ("positions", timestamp_after(seconds), None, None, None)
            for seconds in (0, 20.5, 60)
        ),
    ]
    for capture_path in (None, feed_path):
        converted_df = positions.feed_convert(
            spark, str(tmp_path), capture=capture_path
        )
        assert collect_sorted_rows(converted_df, "trip_id", "longitude") == [
            ("t", 14.5)
        ]


@pytest.mark.parametrize(
    ("row", "error"),
    [
        ({"longitude": 14.0, "latitude": 50.0}, "time column"),
        (ENTITY, "time column"),
        ({"a": 1}, "neither"),
    ],
)
def test_one_invalid_file_fails_the_load(spark, tmp_path, row, error):
    write(tmp_path / "in", "good.parquet", WESTBOUND)
    invalid_path = write(tmp_path / "in", "unfit.parquet", [row])
    with pytest.raises(ValueError, match=error):
        positions.capture_files_import(
            spark, str(tmp_path / "in"), output=str(tmp_path / "out")
        )
    with pytest.raises(ValueError, match=error):
        roads.map_match(
            spark, str(tmp_path), positions=invalid_path, output=str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_small_file_schemas_are_read_on_executors(spark, tmp_path, monkeypatch):
    poll_paths = [
        write(tmp_path, f"poll {n} 50%.parquet", WESTBOUND[: n % 3 + 1])
        for n in range(40)
    ]
    feed_path = write(tmp_path, "feed.parquet", [ENTITY])
    large_path = write(
        tmp_path / "merged", "day.parquet", [{"longitude": n / 7} for n in range(5000)]
    )
    driver_reads = []
    read_schema = files.parquet_schema
    monkeypatch.setattr(footers, "SMALL_FILE_BYTES", 10_000)
    monkeypatch.setattr(
        files,
        "parquet_schema",
        lambda spark, path: driver_reads.append(path) or read_schema(spark, path),
    )
    groups = [
        [path.removeprefix("file:") for path in group]
        for group in footers.group_files_by_schema(spark, str(tmp_path))
    ]
    assert groups == [
        [feed_path],
        [large_path],
        sorted(poll_paths),
    ] and driver_reads == [f"file:{large_path}"]

    (tmp_path / "cut off.parquet").write_bytes(b"PAR1")
    with pytest.raises(ValueError, match="cut off.parquet is no Parquet file"):
        footers.group_files_by_schema(spark, str(tmp_path))


def test_capture_file_is_map_matched_in_time_order(spark, tmp_path):
    data_dir = make_data_dir(tmp_path, map_layers=[make_road(1, (0, 0), (1000, 0))])
    matched_df = roads.map_match(
        spark, data_dir, positions=write(tmp_path, "run.parquet", WESTBOUND)
    )
    expected = [
        (timestamp_after(seconds), place(east)[0])
        for seconds, east in [(0, 900), (20.5, 500), (60, 100)]
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            matched_df, "point_no", "fetch_time", "round(matched_lon, 6)"
        )
    ] == expected


def test_messages_are_captured_once_and_malformed_ones_quarantined(spark, tmp_path):
    payload = json.dumps(
        {
            "header": {},
            "entity": [ENTITY, ENTITY, {"id": "a", "alert": {"cause": "STRIKE"}}],
        }
    )
    for batch_no, messages in enumerate([[payload, payload[:-1]], ["{}", payload]]):
        polls = [
            {"fetch_time": timestamp_after(2 * batch_no + i), "message": message}
            for i, message in enumerate(messages)
        ]
        write(tmp_path / "in", f"{batch_no}.parquet", polls)
        captured_df = feed_message_capture(
            spark, str(tmp_path / "in"), feed_name="town", output=str(tmp_path)
        )
    expected_stored = [
        ("stored", timestamp_after(seconds), entity_id)
        for seconds in (0, 3)
        for entity_id in "aee"
    ]
    assert collect_sorted_rows(captured_df, "outcome", "fetch_time", "entity_id") == [
        *expected_stored,
        ("unreadable", timestamp_after(1), None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "town_unreadable.parquet")), "message"
    ) == [(payload[:-1],)]
    capture_path = str(tmp_path / "town.parquet")
    assert (
        collect_sorted_rows(
            spark.read.parquet(capture_path).dropna(subset="alert"), "alert"
        )
        == [('{"cause":"STRIKE"}',)] * 2
    )
    assert (
        collect_sorted_rows(
            positions.feed_convert(spark, str(tmp_path), capture=capture_path),
            "trip_id",
        )
        == [("t",)] * 4
    )


@pytest.mark.parametrize(
    ("name", "source", "column"),
    [
        ("poll_positions", "position_polls", "payload"),
        ("position_capture", "position_polls", "payload"),
    ],
)
def test_large_or_duplicate_unused_json_fields_do_not_affect_output(
    spark, tiny_town, tmp_path, name, source, column
):
    table = pq.read_table(f"{tiny_town}/{source}.parquet")
    payloads = [
        payload and payload.replace('{"', '{"note":1,"note":2,"')
        for payload in table[column].to_pylist()
    ]
    success_index = table["status_code"].to_pylist().index(200)
    payloads[success_index] = (
        table[column][success_index]
        .as_py()
        .replace('{"', f'{{"note":"{"x" * 25_000_000}","', 1)
    )
    append_input_file(
        tmp_path,
        source,
        table.drop_columns(column).append_column(column, pa.array(payloads)),
    )
    compare.assert_matches_sql(jobs()[name](spark, str(tmp_path)), name, tiny_town)
