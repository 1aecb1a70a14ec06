"""Overlay scheduled trips on the province's kilometre grid, population and boundary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.arrays import (
    fingerprint_sql,
    map_adjacent_pairs_sql,
    drop_consecutive_duplicates_sql,
)
from wayline.functions.planar import TIE_TOLERANCE_M, length_sql, sub_line_sql
from wayline.functions.projection import to_plane
from wayline.operators.clipping import clip_to_cells
from wayline.operators.frames import let
from wayline.operators.grid import CELL_KEYS, with_point_cells
from wayline.operators.overlay import FRACTION_TOLERANCE, Areas
from wayline.plans import layers
from wayline.plans.lines import deduplicate_lines

GRID_CELL_SIZE_M = 1000.0


def build_grid(map_layers: DataFrame, cell_m: float = GRID_CELL_SIZE_M) -> DataFrame:
    """Build a grid over the province's bounding box, with each cell's area and `outline` clipped to the province."""
    cells = clip_to_cells(
        layers.extract_ring_edges(layers.get_province(map_layers)), cell_m
    )
    return cells.selectExpr(
        *CELL_KEYS, "touched AS in_province", "area AS area_m2", "outline"
    )


def with_cell_squares(cells: DataFrame, cell_m: float = GRID_CELL_SIZE_M) -> DataFrame:
    """Add each cell's unclipped `square` as a closed ring."""
    corners = ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))
    ring_sql = ", ".join(
        f"struct((cell_x + {i}) * {cell_m}D AS x, (cell_y + {j}) * {cell_m}D AS y)"
        for i, j in corners
    )
    return cells.withColumn("square", F.expr(f"array({ring_sql})"))


def area(map_layers: DataFrame, cell_m: float = GRID_CELL_SIZE_M) -> Areas:
    """Build a spatial index of the province using the same cells as `build_grid`."""
    return Areas.of(layers.extract_ring_edges(layers.get_province(map_layers)), cell_m)


def count_trips_per_cell(
    trajectories: DataFrame, province: Areas, cells: DataFrame
) -> DataFrame:
    """Count the trips that intersect the clipped geometry of each `build_grid` cell in the province."""
    lines = deduplicate_lines(trajectories, n_trips="count(*)")
    line_cells = (
        province.touching(lines).select("line_id", "n_trips", *CELL_KEYS).distinct()
    )
    trip_counts = line_cells.groupBy(*CELL_KEYS).agg(
        F.expr("sum(n_trips) AS trips_count")
    )
    cells_with_counts = cells.filter("in_province").join(trip_counts, CELL_KEYS, "left")
    return cells_with_counts.selectExpr(
        *CELL_KEYS, "coalesce(trips_count, 0) AS trips_count", "outline"
    )


def sum_population_per_cell(
    pixels: DataFrame, cell_m: float = GRID_CELL_SIZE_M
) -> DataFrame:
    """Sum `population` per cell, assigning each pixel entirely to the cell that contains its centre."""
    return (
        with_point_cells(to_plane(pixels), cell_m)
        .groupBy(*CELL_KEYS)
        .agg(F.expr("sum(population) AS population"))
    )


def compute_service_levels(
    trip_counts: DataFrame, cell_population: DataFrame
) -> DataFrame:
    """Join `count_trips_per_cell` with `sum_population_per_cell` to compute trips per 1,000 residents."""
    return trip_counts.join(cell_population, CELL_KEYS, "left").selectExpr(
        *CELL_KEYS,
        "trips_count",
        "coalesce(population, 0) AS residents",
        "try_divide(1000 * trips_count, residents) AS trips_per_1000",
        "residents > 0 AND trips_count = 0 AS unserved",
    )


def find_border_crossings(trajectories: DataFrame, province: Areas) -> DataFrame:
    """Find trips that leave and re-enter the province, along with their sub-lines `outside` it."""
    lines = let(
        deduplicate_lines(trajectories),
        line=drop_consecutive_duplicates_sql("line", "x", "y"),
    )
    spans = (
        province.inside_spans(lines)
        .groupBy("line_id")
        .agg(
            F.expr("sort_array(collect_list(struct(start, end))) AS spans"),
            F.expr("sum(length) AS inside_m"),
        )
    )
    gaps_sql = map_adjacent_pairs_sql(
        "spans", "struct(spans[i].end AS start, b.start AS end)"
    )
    spans_with_gaps = let(
        spans,
        gaps=f"filter({gaps_sql}, g -> g.end - g.start > {4 * FRACTION_TOLERANCE}D)",
    ).filter("size(gaps) > 0")

    def extract_sub_lines_sql(ranges_sql: str) -> str:
        sub_lines_sql = (
            f"transform({ranges_sql}, g -> {sub_line_sql('line', 'g.start', 'g.end')})"
        )
        return f"filter({sub_lines_sql}, stretch -> {length_sql('stretch')} > {TIE_TOLERANCE_M}D)"

    leading_sql = extract_sub_lines_sql(
        "array(struct(0D AS start, spans[0].start AS end))"
    )
    trailing_sql = extract_sub_lines_sql(
        "array(struct(element_at(spans, -1).end AS start, size(line) - 1D AS end))"
    )
    crossings = let(
        spans_with_gaps.join(lines, "line_id"), excursions=extract_sub_lines_sql("gaps")
    ).filter("size(excursions) > 0")
    crossings = let(
        crossings, outside=f"concat({leading_sql}, excursions, {trailing_sql})"
    ).selectExpr(
        "line_id",
        "size(excursions) + 1 AS n_inside",
        "size(outside) AS n_outside",
        "inside_m",
        f"{length_sql('line')} - inside_m AS outside_m",
        "outside",
    )
    trips = let(trajectories, line_id=fingerprint_sql("line")).select(
        "trip_id", "route_id", "line_id"
    )
    return trips.join(crossings, "line_id").drop("line_id")
