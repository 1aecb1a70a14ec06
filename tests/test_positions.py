import json
import math

import pyarrow.parquet as pq

from tests import compare
from tests.samples import timestamp_after, make_data_dir, report, collect_sorted_rows
from wayline.jobs import positions
from wayline.sources import feed_messages
from wayline.statements import get_statement


def make_feature(coordinates, **properties):
    return {"geometry": {"coordinates": coordinates}, "properties": properties}


def test_poll_parsing_stops_at_first_invalid_feature(spark, tmp_path):
    valid = make_feature([14, 50.5, "high"], vehicle_id=7, gtfs_trip_id=None)
    invalid_features = [
        make_feature(["14.1", 50]),
        make_feature([14]),
        {"geometry": None},
        {**valid, "properties": []},
        None,
    ]
    # Synthetic responses, most of them deliberately corrupted.
    responses = [
        *(
            (200, json.dumps({"features": [valid, invalid, valid]}))
            for invalid in invalid_features
        ),
        (200, json.dumps({"features": [make_feature([1e-3, -2])]})),
        (200, '{"features": null}'),
        (200, json.dumps({"features": [valid]})[:-1]),
        (503, json.dumps({"features": [valid]})),
        (None, None),
    ]
    data_dir = make_data_dir(
        tmp_path,
        position_polls=[
            (i, 1, timestamp_after(i), *response)
            for i, response in enumerate(responses)
        ]
        * 2,
    )
    parsed = positions.poll_positions(spark, data_dir, output=str(tmp_path))
    assert collect_sorted_rows(
        parsed,
        "poll_id",
        "feature_no",
        "longitude",
        "latitude",
        "vehicle_id",
        "trip_id",
    ) == [
        *((i, 1, 14, 50.5, "7", None) for i in range(5)),
        (5, 1, 0.001, -2, None, None),
    ]
    assert report(tmp_path, "poll_positions") == {"failed": 3, "cut_short": 5}
    assert collect_sorted_rows(positions.capture_counts(spark, data_dir)) == [
        (1, 10, 3, 6, 2, timestamp_after(0), timestamp_after(9))
    ]


def test_parses_feed_messages_into_entities(spark):
    vehicle = {
        "trip": {"tripId": "t"},
        "position": {"latitude": 50, "longitude": 14.5},
        "timestamp": "1752533997",
    }
    payload = json.dumps(
        {
            "entity": [
                {"id": "a", "vehicle": vehicle},
                {"id": "b", "alert": {"cause": "STRIKE"}},
            ]
        }
    )
    # The second message is deliberately truncated.
    messages = spark.createDataFrame(
        [(timestamp_after(0), payload), (timestamp_after(20), payload[:-2])],
        ["fetch_time", "message"],
    )
    entities = feed_messages.explode_entities(feed_messages.parse_messages(messages))
    assert collect_sorted_rows(
        entities,
        "entity_id",
        "vehicle.trip.trip_id",
        "vehicle.position.latitude",
        "alert",
    ) == [
        ("a", "t", 50, None),
        ("b", None, None, '{"cause":"STRIKE"}'),
    ]


def test_replay_files_are_time_ordered_with_skewed_timestamps(spark, tmp_path):
    rows = [
        (
            "v",
            None,
            None,
            timestamp_after(500 if i % 3 == 0 else i * 7919 % 1000),
            float(i % 5),
            None,
        )
        for i in range(3000)
    ]
    data_dir = make_data_dir(tmp_path, vehicle_positions=rows)
    ordered = positions.positions_time_ordered(spark, data_dir, output=str(tmp_path))
    times = sorted(row[3] for row in rows)
    assert collect_sorted_rows(ordered, "row_no", "fetch_time") == list(
        enumerate(times, 1)
    )
    assert collect_sorted_rows(ordered, "fetch_time", "longitude") == sorted(
        row[3:5] for row in rows
    )
    files = sorted((tmp_path / "positions_time_ordered.parquet").glob("part-*"))
    assert len(files) > 1
    assert [
        time for file in files for time in pq.read_table(file)["fetch_time"].to_pylist()
    ] == times


def test_archive_merge_is_order_independent_and_preserves_other_partitions(
    spark, tiny_town, tmp_path
):
    def list_first_partition_files():
        return set(
            (
                tmp_path / "positions_archive.parquet" / "position_date=2025-07-07"
            ).iterdir()
        )

    positions.positions_archive_merge(
        spark, tiny_town, loads=["feed", "positions"], output=str(tmp_path)
    )
    files_before = list_first_partition_files()
    archive = positions.positions_archive_merge(
        spark, tiny_town, loads=["polls", "feed"], output=str(tmp_path)
    )
    assert list_first_partition_files() == files_before
    compare.assert_matches_sql(archive, "positions_archive_merge", tiny_town)


def test_cleaning_jobs_report_row_counts(spark, tiny_town, tmp_path):
    deduplicated = positions.positions_dedup(spark, tiny_town, output=str(tmp_path))
    (report_path,) = tmp_path.glob("unique_positions_2*.json")
    n_rows, n_discarded = (
        positions.discarded_points(spark, tiny_town)
        .groupBy()
        .sum("n_rows", "n_discarded")
        .first()
    )
    assert report(tmp_path, report_path.stem) == {
        "original_records": n_rows,
        "unique_records": deduplicated.count(),
    }
    positions.match_prepare(spark, tiny_town, output=str(tmp_path))
    assert report(tmp_path, "match_prepare") == {"discarded_points": n_discarded}


def test_approx_distinct_counts_are_within_tolerance(spark, large_town):
    exact = compare.connect_duckdb(large_town).sql(
        f"""
        SELECT (fetch_time + INTERVAL 2 HOUR)::DATE, floor(x / 1000), floor(y / 1000), count(*),
            count(DISTINCT vehicle_id), count(DISTINCT trip_id)
        FROM ({get_statement("positions_projected")}) WHERE x IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    )
    estimates = collect_sorted_rows(positions.approx_grid_vehicles(spark, large_town))
    for approx_row, exact_row in zip(estimates, exact.fetchall(), strict=True):
        assert approx_row[:4] == exact_row[:4]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(approx_row[4:], exact_row[4:])
        )


def test_speed_quantile_rank_error_is_within_one_percent(spark, town):
    exact = compare.connect_duckdb(town).sql(
        f"""
        SELECT route_id, hour(start_time + INTERVAL 2 HOUR) // 6 * 6, list(speed_kmh ORDER BY speed_kmh)
        FROM ({get_statement("position_legs")}) WHERE duration_s > 0 AND distance_m < 2000 GROUP BY ALL ORDER BY 1, 2"""
    )
    estimates = collect_sorted_rows(positions.approx_speed_quantiles(spark, town))
    for row, (*key, speeds) in zip(estimates, exact.fetchall(), strict=True):
        n = len(speeds)
        assert list(row[:3]) == [*key, n]
        for quantile, value in zip((0.1, 0.5, 0.9), row[3:]):
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = min(math.ceil((quantile + 0.01) * n) + 1, n)
            assert speeds[min_rank - 1] - 1e-6 <= value <= speeds[max_rank - 1] + 1e-6
