"""Jobs that process the map layers and the population raster."""

from pyspark.sql import DataFrame, SparkSession

from wayline.plans import layers, malls, population, province
from wayline.session import run_concurrently
from wayline.sources.scratch import stage
from wayline.sources.store import Store
from wayline.sources.tables import InputTables


def map_layers_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate and measure the map features, write the valid ones projected to metres and quarantine the rest."""
    store = Store(spark, output)
    features_df = layers.validate_features(InputTables(spark, data_dir)["map_layers"])
    valid_df = layers.project_features(
        features_df.filter("problem IS NULL").drop("geom", "problem")
    )
    valid_df, rejected_df = run_concurrently(
        spark,
        lambda: store.write("map_features", valid_df),
        lambda: store.write(
            "map_features_rejected",
            features_df.filter("problem IS NOT NULL").drop("geometry"),
        ),
    )
    return layers.build_inventory(valid_df, rejected_df)


def mall_center_distances(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute each mall's distance from the town centre and write it with the connecting line."""
    distances_df = malls.compute_centre_distances(
        InputTables(spark, data_dir)["map_layers"]
    )
    return (
        Store(spark, output).write("mall_center_distances", distances_df).drop("line")
    )


def population_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the raster tiles into one row per pixel, with its centre coordinates and population."""
    return population.explode_pixels(InputTables(spark, data_dir)["population_tiles"])


def population_clip(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Clip the raster to the province and write it as cropped tiles, with nodata outside the boundary."""
    tables = InputTables(spark, data_dir)
    province_pixels_df = population.in_province(
        tables.spread("population_tiles"), tables["map_layers"]
    )
    cropped_df = stage(population.with_crop_indices(province_pixels_df))
    Store(spark, output).write(
        "province_population",
        population.build_cropped_tiles(cropped_df, tables["population_tiles"]),
    )
    return cropped_df


def province_grid(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build a 1 km grid over the province, and write both the full grid and the cells clipped to its boundary."""
    store = Store(spark, output)
    cells_df = stage(province.build_grid(InputTables(spark, data_dir)["map_layers"]))
    grid_df, _ = run_concurrently(
        spark,
        lambda: store.write(
            "province_grid", province.with_cell_squares(cells_df.drop("outline"))
        ),
        lambda: store.write(
            "province_cells", cells_df.filter("in_province").drop("in_province")
        ),
    )
    return grid_df.drop("square")
