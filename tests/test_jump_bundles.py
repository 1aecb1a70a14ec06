import pyarrow as pa

from wayline.streaming import jumps


def test_pack_points_emits_one_row_per_track():
    columns = [
        "vehicle_id",
        "trip_id",
        "route_id",
        "lane",
        "t_us",
        "longitude",
        "latitude",
    ]
    batch = pa.record_batch(
        [
            ["v", None],
            ["t", None],
            ["1", None],
            [0, 0],
            [5, None],
            [14.0, 15.0],
            [50.0] * 2,
        ],
        columns,
    )
    packed_table = pa.Table.from_batches(jumps._pack_points(iter([batch] * 3))).sort_by(
        "vehicle_id"
    )
    assert [tuple(row.values()) for row in packed_table.to_pylist()] == [
        ("v", "t", "1", 0, [5] * 3, [14.0] * 3, [50.0] * 3),
        (None, None, None, 0, [None] * 3, [15.0] * 3, [50.0] * 3),
    ]
