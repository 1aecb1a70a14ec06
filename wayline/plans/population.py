"""Explode the population raster into pixels and crop it to the province."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.projection import WGS84_SRID
from wayline.operators.overlay import Areas
from wayline.plans import layers

_INDEX_CELL_DEGREES = 1 / 256


def explode_pixels(tiles: DataFrame) -> DataFrame:
    """Return one row per pixel with its centre and `population` (null for nodata), skipping tiles of invalid size."""
    valid_tiles = tiles.filter("width > 0 AND size(band) = bigint(width) * height")
    return valid_tiles.selectExpr(
        "* EXCEPT (band)", "posexplode(band) AS (k, value)"
    ).selectExpr(
        "tile_id",
        "int(k DIV width) AS pixel_row",
        "k % width AS pixel_col",
        "upper_left_lon + (pixel_col + 0.5D) * scale_lon AS longitude",
        "upper_left_lat + (pixel_row + 0.5D) * scale_lat AS latitude",
        "if(isnan(value) OR value <=> nodata, NULL, value) AS population",
    )


def in_province(tiles: DataFrame, map_layers: DataFrame) -> DataFrame:
    """Return pixels whose centre is in the province, treating degrees as planar coordinates to match the raster."""
    boundary_edges = layers.extract_ring_edges(
        layers.get_province(map_layers), WGS84_SRID
    )
    return (
        Areas.of(boundary_edges, _INDEX_CELL_DEGREES)
        .containing(explode_pixels(tiles), "longitude", "latitude")
        .drop("area_id")
    )


def with_crop_indices(pixels: DataFrame) -> DataFrame:
    """Add row and column indices relative to the bounding box of the given pixels in each tile."""
    return pixels.selectExpr(
        "*",
        "pixel_row - min(pixel_row) OVER (PARTITION BY tile_id) AS crop_row",
        "pixel_col - min(pixel_col) OVER (PARTITION BY tile_id) AS crop_col",
    )


def build_cropped_tiles(cropped_pixels: DataFrame, tiles: DataFrame) -> DataFrame:
    """Rebuild tiles in the input schema from `with_crop_indices` output, filling missing pixels with nodata."""
    pixels_by_tile = cropped_pixels.groupBy("tile_id").agg(
        F.expr("min(pixel_row) AS top"),
        F.expr("min(pixel_col) AS left"),
        F.expr("max(crop_col) + 1 AS width"),
        F.expr("max(crop_row) + 1 AS height"),
        F.expr(
            "sort_array(collect_list(struct(crop_row, crop_col, population))) AS kept"
        ),
    )

    def offset_sql(pixel: str) -> str:
        return f"({pixel}.crop_row * width + {pixel}.crop_col)"

    gap_size_sql = f"{offset_sql('p')} - if(i = 0, 0, {offset_sql('kept[i - 1]')} + 1)"
    padded_values_sql = f"transform(kept, (p, i) -> array_append(array_repeat(nodata, {gap_size_sql}), coalesce(p.population, nodata)))"
    trailing_padding_sql = f"array_repeat(nodata, width * height - {offset_sql('element_at(kept, -1)')} - 1)"
    return pixels_by_tile.join(
        tiles.drop("width", "height", "band"), "tile_id"
    ).selectExpr(
        "tile_id",
        "upper_left_lon + left * scale_lon AS upper_left_lon",
        "upper_left_lat + top * scale_lat AS upper_left_lat",
        "scale_lon",
        "scale_lat",
        "width",
        "height",
        "nodata",
        f"concat(flatten({padded_values_sql}), {trailing_padding_sql}) AS band",
    )
