"""Measure transit service levels near shopping malls."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.clock import DAY_S
from wayline.functions.geodesy import great_circle_m
from wayline.functions.projection import WGS84_SRID
from wayline.operators.frames import collect_aggregates
from wayline.operators.grid import explode_line_edges
from wayline.operators.ordering import sort_and_number_rows
from wayline.operators.proximity import Neighbourhood
from wayline.plans import layers
from wayline.plans.lines import deduplicate_lines
from wayline.region import CENTRE

SLOT_HOURS = 2
MALLS_PER_SHEET = 1000
_CELL_SIZE_FACTOR = 8


def compute_centre_distances(map_layers: DataFrame) -> DataFrame:
    """Return each mall's WGS84 coordinates, its great-circle distance from the centre and the `line` connecting them."""
    lon, lat = (f"{degrees}D" for degrees in CENTRE)
    return layers.vertices(
        layers.get_valid_features(map_layers, "mall"), WGS84_SRID
    ).select(
        F.expr("feature_id AS mall_id"),
        F.expr("feature_name AS name"),
        F.expr("x AS longitude"),
        F.expr("y AS latitude"),
        (great_circle_m(lon, lat, "x", "y") / 1000).alias("distance_km"),
        F.expr(
            f"array(struct({lon} AS lon, {lat} AS lat), struct(x AS lon, y AS lat)) AS line"
        ),
    )


def count_nearby_trips(
    trajectories: DataFrame, map_layers: DataFrame, radius_m: float
) -> DataFrame:
    """Count trips per mall name and two-hour slot. A trip passing within `radius_m` counts in every slot it runs in."""
    slot_sql = f"int(floor(pmod(t, {DAY_S}) / {SLOT_HOURS * 3600})) * {SLOT_HOURS}"
    trip_slots = trajectories.selectExpr(
        "line", f"array_distinct(transform(trajectory.t_s, t -> {slot_sql})) AS slots"
    )
    slot_aggs = (
        f"struct({hour} AS range_start, count_if(array_contains(slots, {hour})) AS n_trips)"
        for hour in range(0, 24, SLOT_HOURS)
    )
    lines = deduplicate_lines(trip_slots, slots=f"array({', '.join(slot_aggs)})")

    malls = layers.vertices(layers.get_valid_features(map_layers, "mall")).selectExpr(
        "feature_name AS shopping_name", "x", "y"
    )
    neighbourhood = Neighbourhood.around(
        explode_line_edges(lines), radius_m, _CELL_SIZE_FACTOR * radius_m
    )
    nearby_lines = (
        neighbourhood.join_places(malls)
        .select("line_id", "slots", "shopping_name")
        .distinct()
    )
    counts = (
        nearby_lines.selectExpr("shopping_name", "inline(slots)")
        .filter("n_trips > 0")
        .groupBy("shopping_name", "range_start")
        .agg(F.expr("sum(n_trips) AS trips_nearby"))
    )
    label_sql = f"format_string('%02d:00–%02d:59', range_start, range_start + {SLOT_HOURS - 1}) AS interv"
    return counts.selectExpr("shopping_name", "range_start", label_sql, "trips_nearby")


def build_ranked_report(trip_counts: DataFrame, distances: DataFrame) -> DataFrame:
    """Rank the named malls from `count_nearby_trips` by distance, zero-filling slots that occur only for other malls."""
    named_malls = trip_counts.filter("shopping_name IS NOT NULL")
    slots = [row.interv for row in named_malls.select("interv").distinct().collect()]
    counts = named_malls.groupBy("shopping_name").agg(
        F.expr("map_from_entries(collect_list(struct(interv, trips_nearby))) AS counts")
    )
    mean_distances = distances.groupBy(F.expr("name AS shopping_name")).agg(
        F.expr("avg(distance_km) AS distance_km")
    )
    ranked = sort_and_number_rows(
        counts.join(mean_distances, "shopping_name"), ["distance_km", "shopping_name"]
    )
    return ranked.withColumn(
        "interv", F.explode(F.lit(sorted(slots)).cast("array<string>"))
    ).selectExpr(
        "shopping_name",
        "interv",
        "coalesce(counts[interv], 0) AS trips_nearby",
        "distance_km",
        "int(row_no) AS distance_rank",
    )


def pivot_report(report: DataFrame) -> Iterator[DataFrame]:
    """Pivot `build_ranked_report` output to one row per slot and one column per mall, labelled by rank and name.
    Tables have a column limit, so the result is yielded in sheets of at most `MALLS_PER_SHEET` malls.
    """
    labelled = report.withColumn(
        "mall", F.expr("format_string('%03d %s', distance_rank, shopping_name)")
    )
    for offset in range(
        0, collect_aggregates(report, n="max(distance_rank)")["n"] or 1, MALLS_PER_SHEET
    ):
        sheet = labelled.filter(
            F.col("distance_rank").between(offset + 1, offset + MALLS_PER_SHEET)
        )
        pivot_values = [
            mall
            for _, mall in sorted(
                sheet.select("distance_rank", "mall").distinct().collect()
            )
        ]
        yield sheet.groupBy("interv").pivot("mall", pivot_values).sum(
            "trips_nearby"
        ).orderBy("interv")
