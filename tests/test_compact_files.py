"""Tests that large outputs and their intermediate files are compressed."""

import gzip
import json

import pyarrow.parquet as pq

from tests.samples import timestamp_after, make_data_dir, place
from wayline.cli import jobs
from wayline.sources import files, geojson


def read_compression_codecs(folder):
    footers = (pq.read_metadata(part) for part in folder.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }


def test_refresh_compresses_both_builds_and_reports_with_zstd(
    spark, tiny_town, tmp_path
):
    jobs()["realtime_reports_refresh"](spark, tiny_town, output=str(tmp_path))
    assert (
        read_compression_codecs(tmp_path)
        == read_compression_codecs(tmp_path / "schedule_build")
        == read_compression_codecs(tmp_path / "realtime_build")
        == {"ZSTD"}
    )


def test_geojson_collection_is_plain_text_but_part_files_are_compressed(
    spark, tmp_path, monkeypatch
):
    sizes, list_names = [], files.names
    monkeypatch.setattr(
        files,
        "names",
        lambda *args: sizes.append(files.size(*args)[1]) or list_names(*args),
    )
    points_df = spark.range(5000).selectExpr(
        "id", "14D AS longitude", "50D AS latitude"
    )
    geojson.write_point_collection(points_df, ["id"], str(tmp_path / "points"))
    text = (tmp_path / "points").read_text()
    assert [
        feature["properties"]["id"] for feature in json.loads(text)["features"]
    ] == list(range(5000))
    assert sizes[0] < len(text) / 4


def test_markers_above_row_limit_are_gzipped_with_same_content(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path / "in",
        vehicle_positions=[
            ("v", "t", "1", timestamp_after(n), *place(n)) for n in range(9)
        ],
    )
    session = spark.newSession()
    for limit in ("9", "8"):
        session.conf.set(files.MAX_UNCOMPRESSED_ROWS_CONF, limit)
        jobs()["position_markers"](session, data_dir, output=str(tmp_path / limit))
    (plain_file,), (gzip_file,) = (
        tmp_path.glob(f"{limit}/position_markers.geojsonl/part-*") for limit in "98"
    )
    assert (
        gzip.decompress(gzip_file.read_bytes()) == plain_file.read_bytes()
        and len(plain_file.read_bytes().splitlines()) == 9
    )
