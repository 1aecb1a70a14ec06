"""Tests for CSV and GeoJSON files split across tasks. The edge-case strings and corrupt inputs are synthetic."""

import csv
import io
import json
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.samples import timestamp_after, collect_sorted_rows
from wayline.sources import delimited, geojson, splits

EDGE_CASE_TOKENS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\\",
    '\\"',
    "{",
    "}",
    "],[",
    '{"features":[',
    *" é😀a",
    "\n\n",
]


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session that splits even small files into many byte ranges and chunks."""
    monkeypatch.setattr(splits, "CHUNK_BYTES", 150)
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.files.minPartitionNum", "7")
    return session


@pytest.fixture
def ranges_read(monkeypatch):
    """Record how many tasks produced each file's chunks."""
    task_counts, original_stage = [], splits.stage

    def stage_spy(df, **options):
        if options:
            task_counts.append(df.selectExpr("spark_partition_id()").distinct().count())
        return original_stage(df, **options)

    monkeypatch.setattr(splits, "stage", stage_spy)
    return task_counts


def random_edge_case_text(rng):
    return "".join(
        rng.choices(
            EDGE_CASE_TOKENS, k=rng.choice([0, 1, 2, 5, 5, 200 * (rng.random() < 0.1)])
        )
    )


@given(st.text('"",,\n\ra', max_size=30), st.data())
def test_record_boundaries_match_csv_parser_for_any_chunk_start(text, data):
    offset = data.draw(
        st.sampled_from(
            [0, *(i for i, character in enumerate(text) if character == "\n")]
        )
    )
    in_quotes, head_boundaries, _ = delimited._scan_chunk(
        np.frombuffer(text[:offset].encode(), np.uint8), False
    )
    _, tail_boundaries, _ = delimited._scan_chunk(
        np.frombuffer(text[offset:].encode(), np.uint8), in_quotes
    )
    boundaries = [*head_boundaries, *(tail_boundaries + offset)]
    records = [
        text[start + 1 : end]
        for start, end in zip([-1, *boundaries], [*boundaries, len(text)])
    ]
    expected = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    assert [next(csv.reader([record])) for record in records if record] == expected


def test_reads_multiline_csv_in_parallel(session, tmp_path, ranges_read):
    rng = random.Random(1)
    rows = [
        (i, random_edge_case_text(rng), rng.choice([None, '5" pipe', "plain"]))
        for i in range(400)
    ]
    rows.append((400, "line\n" * 3000, None))
    lines = ["\ufeffid,name,note"] + [
        f'{i},"{name.replace('"', '""')}",{note or ""}' for i, name, note in rows
    ]
    text = "".join(line + rng.choice(["\n", "\r\n", "\r", "\n\n"]) for line in lines)
    (tmp_path / "rows.txt").write_bytes(text.rstrip().encode())
    assert (
        collect_sorted_rows(
            delimited.read_csv(
                session, str(tmp_path / "rows.txt"), "id int, name string, note string"
            )
        )
        == rows
    )
    assert ranges_read[0] >= 7


@pytest.mark.parametrize("n_rows", [1000, 300_000])
def test_reads_mixed_line_endings_at_any_file_size(spark, tmp_path, n_rows):
    for name, header_eol, row_eol in (("a", "\r\n", "\n"), ("b", "\n", "\r\n")):
        (tmp_path / name).write_bytes(
            f"id,name{header_eol}{row_eol.join(['123456789,Mlýn'] * n_rows)}{row_eol}".encode()
        )
    df = delimited.read_csv(spark, str(tmp_path), "id int, name string")
    assert collect_sorted_rows(df.groupBy("id", "name").count()) == [
        (123456789, "Mlýn", 2 * n_rows)
    ]


@pytest.mark.parametrize(
    "layout", [{"separators": (",", ":"), "ensure_ascii": False}, {"indent": 2}]
)
def test_reads_feature_collection_in_parallel(session, tmp_path, ranges_read, layout):
    rng = random.Random(2)
    rows = [
        (
            i + 1,
            random_edge_case_text(rng),
            *rng.choice([(None, None), (rng.random(), 50.0)]),
        )
        for i in range(200)
    ]
    features = [
        {
            "geometry": lon and {"coordinates": [lon, lat, 3], "type": "Point"},
            "properties": {"id": name},
            "bbox": [],
        }
        for _, name, lon, lat in rows
    ]
    nested_features = {"features": features[:2], "type": "Feature"}
    collection = {
        "links": features[:3],
        "features": features,
        "crs": nested_features,
        "name": '"}',
        "type": "FeatureCollection",
    }
    (tmp_path / "all.geojson").write_text(json.dumps(collection, **layout), "utf-8-sig")
    assert (
        collect_sorted_rows(
            geojson.read_point_collection(
                session, str(tmp_path / "all.geojson"), ["id"], []
            )
        )
        == rows
    )
    assert ranges_read[0] >= 7


def test_extra_properties_become_typed_columns(spark, tmp_path):
    properties = [
        {
            "id": 7,
            "time": "2025-07-11T06:00:01.5",
            "code": "007",
            "n": 1,
            "ok": True,
            "ID": "x",
            "a.b": {"c": [1]},
        },
        {
            "time": "2025-07-11T08:00:00+02:00",
            "code": "8",
            "n": None,
            "Latitude": 1.5,
            "error msg": "",
        },
        None,
    ]
    features = [{"properties": props} for props in properties]
    (tmp_path / "f").write_text(
        json.dumps(
            {"type": "FeatureCollection", "features": features}, separators=(",", ":")
        )
    )
    loaded_df = geojson.read_point_collection(
        spark, str(tmp_path / "f"), ["id"], ["time"]
    ).drop("longitude", "latitude")
    assert loaded_df.columns[3:] == [
        "property_ID",
        "property_Latitude",
        "a.b",
        "code",
        "error msg",
        "n",
        "ok",
    ]
    assert collect_sorted_rows(loaded_df) == [
        (1, "7", timestamp_after(1.5), "x", None, '{"c":[1]}', "007", None, 1, True),
        (2, None, timestamp_after(0), None, 1.5, None, "8", "", None, None),
        (3, *[None] * 9),
    ]


@pytest.mark.parametrize(
    "text",
    [
        '{"type": "FeatureCollection", "features": [{}, {"properties": {"id": "a]}',
        '{"type": "FeatureCollection", "features": [{}]',
        '{"type": "FeatureCollection", "features": []} []',
        '{"type": "Feature", "features": []}',
        "",
    ],
)
def test_rejects_corrupt_file_or_wrong_geojson_type(spark, tmp_path, text):
    (tmp_path / "f").write_text(text)
    with pytest.raises(ValueError, match="cut off or is no FeatureCollection"):
        geojson.read_collection_features(spark, str(tmp_path / "f"))


def test_missing_comma_between_features_raises(spark, tmp_path):
    (tmp_path / "f").write_text('{"type": "FeatureCollection", "features": [{} {}]}')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        geojson.read_point_collection(spark, str(tmp_path / "f"), ["id"], [])


@pytest.mark.parametrize("n_rows", [0, 500])
def test_point_collection_round_trips_through_single_valid_file(
    spark, tmp_path, n_rows
):
    points_df = spark.range(n_rows).selectExpr(
        "string(999 - id) AS name",
        "timestamp_micros(id) AS time",
        "id / 7 AS longitude",
        "ln(id % 5) AS latitude",
    )
    geojson.write_point_collection(points_df, ["name", "time"], str(tmp_path / "f"))
    assert len(json.loads((tmp_path / "f").read_text())["features"]) == n_rows
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["f"]
    expected = collect_sorted_rows(
        points_df, "name", "time", "if(latitude IS NULL, NULL, longitude)", "latitude"
    )
    loaded_df = geojson.read_point_collection(
        spark, str(tmp_path / "f"), ["name"], ["time"]
    )
    assert collect_sorted_rows(loaded_df) == [
        (i + 1, *row) for i, row in enumerate(expected)
    ]
