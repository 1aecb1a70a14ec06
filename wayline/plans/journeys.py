"""Earliest-arrival routing over the timetable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.frames import union_all
from wayline.operators.grid import points_to_edges
from wayline.operators.proximity import Neighbourhood
from wayline.plans import timetable
from wayline.session import get_parallelism, run_concurrently
from wayline.sources.scratch import stage

WALK_M = 200.0
WALK_S = 180

_LOCATION_KEY_SQL = "concat(x, ' ', y)"


def earliest_arrivals(
    trip_calls: DataFrame, projected_stops: DataFrame, origins: DataFrame, start_s: int
) -> DataFrame:
    """Compute the earliest arrival at each reachable stop, starting from any of the `origins` at `start_s`.

    `trip_calls` holds the day's calls with departure times, and `origins` is a subset of `projected_stops`. As in
    RAPTOR (Delling et al. 2012), each round scans every trip that can be boarded at a stop improved in the previous
    round, then applies walking transfers. The number of rounds therefore depends on the transfers in the longest
    journey, not its stops, and only per-stop times are shuffled. Walks start from distinct locations to avoid
    generating pairs of co-located stops.
    """
    stop_locations = projected_stops.selectExpr(
        "stop_id", "x", "y", f"{_LOCATION_KEY_SQL} AS place"
    )
    initial_arrivals = origins.selectExpr(
        "stop_id", f"{_LOCATION_KEY_SQL} AS place", f"{start_s} AS arrival_s"
    )
    ride_edges, walk_edges, arrivals = run_concurrently(
        trip_calls.sparkSession,
        lambda: stage(
            _build_ride_edges(trip_calls).join(
                stop_locations.drop("x", "y"), "stop_id", "left"
            )
        ),
        lambda: stage(_build_walk_edges(stop_locations)),
        lambda: stage(_add_location_arrivals(initial_arrivals).distinct()),
    )
    ride_edges = ride_edges.repartition(
        get_parallelism(ride_edges.sparkSession), "trip_id"
    )
    ride_edges = ride_edges.sortWithinPartitions(
        "trip_id", "ride_no", "from_stop_sequence"
    ).persist()
    try:
        while not arrivals.filter("improved").isEmpty():
            arrivals = stage(_relax_arrivals(arrivals, ride_edges, walk_edges))
    finally:
        ride_edges.unpersist()
    return arrivals.filter("is_stop").selectExpr(
        "node AS stop_id", "arrival_s", f"arrival_s - {start_s} AS travel_s"
    )


def _relax_arrivals(
    arrivals: DataFrame, ride_edges: DataFrame, walk_edges: DataFrame
) -> DataFrame:
    boarding_stops = arrivals.filter("improved AND is_stop").selectExpr(
        "node AS origin", "arrival_s AS ready_s"
    )
    ride_window = "OVER (PARTITION BY trip_id, ride_no ORDER BY from_stop_sequence ROWS UNBOUNDED PRECEDING)"
    ride_arrivals = (
        ride_edges.join(boarding_stops, "origin", "left")
        .selectExpr(
            "stop_id",
            "place",
            "arrival_s",
            f"max(ready_s <= departure_s) {ride_window} AS on_board",
        )
        .filter("on_board")
        .groupBy("stop_id", "place")
        .agg(F.expr("min(arrival_s) AS arrival_s"))
    )
    walk_origins = arrivals.filter("improved AND NOT is_stop").selectExpr(
        "node AS origin", "arrival_s"
    )
    walk_origins = walk_origins.unionByName(
        ride_arrivals.selectExpr("place AS origin", "arrival_s")
    )
    walk_arrivals = walk_origins.join(walk_edges, "origin").withColumn(
        "arrival_s", F.expr(f"arrival_s + {WALK_S}")
    )
    candidates = union_all(
        [
            _add_location_arrivals(ride_arrivals),
            _add_location_arrivals(walk_arrivals),
            arrivals.withColumn("improved", F.lit(False)),
        ]
    )
    improved_sql = (
        "min(arrival_s) IS DISTINCT FROM min(if(improved, NULL, arrival_s)) AS improved"
    )
    return candidates.groupBy("node", "is_stop").agg(
        F.expr("min(arrival_s) AS arrival_s"), F.expr(improved_sql)
    )


def _add_location_arrivals(arrivals: DataFrame) -> DataFrame:
    """Emit each arrival for both its stop node and its location node."""
    nodes_sql = "stack(2, stop_id, true, place, false) AS (node, is_stop)"
    return arrivals.selectExpr(nodes_sql, "arrival_s", "true AS improved").filter(
        "node IS NOT NULL"
    )


def _build_ride_edges(trip_calls: DataFrame) -> DataFrame:
    """Return the hops with valid times. Consecutive hops share a `ride_no` if a passenger can stay on board."""
    trip_window = "OVER (PARTITION BY trip_id ORDER BY from_stop_sequence)"
    is_contiguous_sql = f"lag(to_stop_sequence) {trip_window} = from_stop_sequence AND lag(arrival_s) {trip_window} <= departure_s"
    hops = timetable.explode_hops(trip_calls).select(
        "*", "from_call.departure_s", "to_call.arrival_s"
    )
    hops = hops.filter("arrival_s >= departure_s").withColumn(
        "stays_on", F.expr(is_contiguous_sql)
    )
    return hops.selectExpr(
        "trip_id",
        f"count_if(stays_on IS NOT TRUE) {trip_window} AS ride_no",
        "from_stop_sequence",
        "from_stop_id AS origin",
        "to_stop_id AS stop_id",
        "departure_s",
        "arrival_s",
    )


def _build_walk_edges(stop_locations: DataFrame) -> DataFrame:
    origins = stop_locations.selectExpr("place AS origin", "x", "y").distinct()
    targets = Neighbourhood.around(points_to_edges(stop_locations), WALK_M, 2 * WALK_M)
    return targets.join(origins).select("origin", "stop_id", "place")
