from wayline.sources.matched_files import (
    ERRORS_FILE,
    POSITIONS_FILE,
    SHAPES_FILE,
    MatchedFiles,
)
from wayline.sources.store import Store


def test_small_capture_writes_one_file_per_export_regardless_of_input_partitions(
    spark, tmp_path
):
    points = spark.range(0, 120, 1, 6).selectExpr(
        "id % 4 AS capture_id", "14D AS longitude", "50D AS latitude"
    )
    exports = MatchedFiles(Store(spark, str(tmp_path)), apart_by=["capture_id"])
    exports.write_positions(points)
    exports.write_errors(points.selectExpr("*", "'TracepointNone' AS error_code"))
    exports.write_shapes(
        points.selectExpr(
            "capture_id", "array(struct(longitude AS lon, latitude AS lat)) AS line"
        )
    )
    assert [
        len(list(tmp_path.glob(f"{name}/*/part-*")))
        for name in (POSITIONS_FILE, ERRORS_FILE, SHAPES_FILE)
    ] == [4, 4, 4]
    assert exports.read_positions(capture=3).count() == 30
