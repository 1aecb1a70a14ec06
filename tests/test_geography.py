import itertools
import math

import pytest

from tests.samples import make_data_dir, make_input_df, ring_wkt, collect_sorted_rows
from wayline.jobs import geography
from wayline.plans import population, province


def box_wkt(west, south, east, north):
    return ring_wkt(
        [(west, south), (east, south), (east, north), (west, north), (west, south)]
    )


def trajectories(spark, **lines):
    rows = [
        (trip_id, "r", [(float(x), float(y)) for x, y in line])
        for trip_id, line in lines.items()
    ]
    return spark.createDataFrame(
        rows,
        "trip_id string, route_id string, line array<struct<x: double, y: double>>",
    )


@pytest.fixture(scope="module")
def layers(spark):
    """A 3 km by 1.5 km province with a hole (a lake), and an identical district. The other two provinces are ignored."""
    boundary_wkt = f"SRID=5514;POLYGON ({box_wkt(0, 0, 3000, 1500)}, {box_wkt(1200, 200, 1800, 800)})"
    features = [
        (1, "province", None, None, "SRID=5514;POLYGON EMPTY"),
        (2, "province", None, None, boundary_wkt),
        (3, "province", None, None, f"SRID=5514;POLYGON ({box_wkt(0, 0, 9000, 9000)})"),
        (4, "district", "Lakeside", None, boundary_wkt),
    ]
    return make_input_df(spark, "map_layers", features)


def test_features_are_measured_or_quarantined(spark, tmp_path):
    parts = f"({box_wkt(0, 0, 4, 4)}, {box_wkt(1, 1, 2, 2)}), ({box_wkt(5, 5, 6, 6)})"
    features = [
        (1, "district", None, None, f"SRID=5514;MULTIPOLYGON ({parts})"),
        (2, "road", None, None, f"SRID=5514;LINESTRING {box_wkt(0, 0, 3, 4)}"),
        (3, "mall", None, None, "SRID=5514;POINT (1 2)"),
        (4, "mall", None, None, "SRID=3857;POINT (1 2)"),
        (5, "road", None, None, "SRID=5514;POINT (1 2)"),
        (6, "road", None, None, "SRID=5514;LINESTRING (1 2)"),
        (7, "district", None, None, "SRID=5514;POLYGON ((0 0, 1 0, 1 1, 0 1))"),
        (8, "mall"),
    ]
    loaded_df = geography.map_layers_load(
        spark, make_data_dir(tmp_path, map_layers=features), output=str(tmp_path)
    )
    assert collect_sorted_rows(
        loaded_df, "feature_id", "usable", "n_points", "length_m", "area_m2"
    ) == [
        (1, True, 15, 24, 16),
        (2, True, 5, 14, 0),
        (3, True, 1, 0, 0),
        *((feature_id, False, None, None, None) for feature_id in range(4, 9)),
    ]
    rejected_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "map_features_rejected.parquet")),
        "feature_id",
        "problem",
    )
    assert [reason for _, reason in rejected_rows] == [
        "unknown SRID",
        "wrong type for the layer",
        "one vertex",
        "open ring",
        "no geometry",
    ]


def test_stored_cell_areas_match_outlines_and_sum_to_province_area(
    spark, tiny_town, tmp_path
):
    geography.province_grid(spark, tiny_town, output=str(tmp_path))
    cells = spark.read.parquet(str(tmp_path / "province_cells.parquet")).collect()
    for cell in cells:
        edges = [edge for ring in cell.outline for edge in itertools.pairwise(ring)]
        assert sum((b.y - a.y) * (a.x + b.x) / 2 for a, b in edges) == pytest.approx(
            cell.area_m2, abs=1e-3
        )
    province_row = (
        geography.map_layers_load(spark, tiny_town).filter("layer = 'province'").first()
    )
    assert sum(cell.area_m2 for cell in cells) == pytest.approx(
        province_row.area_m2, abs=1e-3
    )


def test_cell_trip_counts_include_boundary_touches_and_exclude_holes(spark, layers):
    trips_df = trajectories(
        spark,
        lake=[(1300, 300), (1700, 700)],
        outside=[(100, 1600), (900, 1900)],
        corner=[(1000, 1000)],
        across=[(-500, 100), (2500, 100)],
        twin=[(-500, 100), (2500, 100)],
    )
    counts_df = province.count_trips_per_cell(
        trips_df, province.area(layers), province.build_grid(layers)
    )
    assert collect_sorted_rows(counts_df, "cell_y", "cell_x", "trips_count") == [
        *((0, x, n) for x, n in enumerate([3, 3, 2, 0])),
        *((1, x, n) for x, n in enumerate([1, 1, 0, 0])),
    ]


def test_clipped_tiles_keep_inside_pixels_and_fill_the_rest_with_nodata(
    spark, tmp_path
):
    band = [*map(float, range(10)), math.nan, -1.0, None, *map(float, range(13, 16))]
    triangle = ring_wkt(
        [(14.01, 49.99), (14.041, 49.99), (14.01, 49.959), (14.01, 49.99)]
    )
    data_dir = make_data_dir(
        tmp_path,
        population_tiles=[
            (size, 14.0, 50.0, 0.01, -0.01, size, size, -1.0, band) for size in (3, 4)
        ],
        map_layers=[(1, "province", None, None, f"SRID=4326;POLYGON ({triangle})")],
    )
    clipped_df = geography.population_clip(spark, data_dir, output=str(tmp_path))
    pixels = collect_sorted_rows(clipped_df, "crop_row", "crop_col", "population")
    assert pixels == [
        (0, 0, 5),
        (0, 1, 6),
        (0, 2, 7),
        (1, 0, 9),
        (1, 1, None),
        (2, 0, 13),
    ]
    tiles_df = spark.read.parquet(str(tmp_path / "province_population.parquet"))
    assert collect_sorted_rows(tiles_df, "width", "height", "band") == [
        (3, 3, [5, 6, 7, 9, -1, -1, 13, -1, -1])
    ]
    pixel_exprs = ["round(longitude, 9)", "round(latitude, 9)", "population"]
    assert set(collect_sorted_rows(clipped_df, *pixel_exprs)) <= set(
        collect_sorted_rows(population.explode_pixels(tiles_df), *pixel_exprs)
    )
