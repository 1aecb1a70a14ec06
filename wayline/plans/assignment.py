"""Assign vehicle runs to scheduled trips by position and time."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wayline.functions import ragged
from wayline.functions.clock import SECOND_US, local_date, midnight_us_sql
from wayline.functions.planar import TIE_TOLERANCE_M
from wayline.functions.projection import to_plane, is_valid_lon_lat
from wayline.operators.frames import (
    repartition_by_key,
    collect_aggregates,
    null_safe_join,
    min_row_per_key,
)
from wayline.operators.skew import staged_join
from wayline.plans.positions import TRACK_KEY
from wayline.sources.scratch import stage

RUN_KEYS = [*TRACK_KEY, "run_date"]

_CANDIDATE_KEYS = ["scheduled_trip_id", "service_date"]
_BLOCK_POINTS = 4096
# The maximum clock time is 99:59:59, so a trip ends within this many days of its service date.
_MAX_TRIP_DAYS = 4

_SHARD_KEYS = ["route_id", "run_share", "trip_share"]
_POINTS_PER_SHARD = 250_000
_TRIPS_PER_SHARD = 4000
_TYPICAL_TRIP_INSTANTS = 50
_PROBE_STRIDE = 8
_DISTANCES_AT_ONCE = 2**16
_DISTANCE_SUMS_SCHEMA = pa.schema(
    {
        "run_no": pa.int64(),
        "scheduled_trip_id": pa.string(),
        "service_date": pa.date32(),
        "metres": pa.float64(),
        "n_points": pa.int64(),
    }
)


def build_run_blocks(points: DataFrame) -> DataFrame:
    """Group points with valid coordinates into blocks of bounded size per track and local `run_date`."""
    projected = to_plane(points.where(is_valid_lon_lat())).withColumn(
        "t_us", F.unix_micros("fetch_time")
    )
    block = F.expr(f"point_no DIV {_BLOCK_POINTS} AS block")
    aggregates = (
        "count(*) AS n_points",
        "min(t_us) AS first_us",
        "max(t_us) AS last_us",
    )
    blocks = projected.groupBy(
        *TRACK_KEY, local_date("fetch_time").alias("run_date"), block
    )
    return blocks.agg(
        F.expr("sort_array(collect_list(struct(t_us, x, y))) AS points"),
        *map(F.expr, aggregates),
    )


def find_candidate_trips(
    blocks: DataFrame, trips: DataFrame, routes: DataFrame, service_dates: DataFrame
) -> DataFrame:
    """Return the trips and service dates that could overlap a run, with `route_short_name` as `route_id`."""
    candidate_dates = blocks.selectExpr(
        "route_id",
        f"explode(sequence(run_date - {_MAX_TRIP_DAYS}, run_date)) AS service_date",
    )
    route_trips = trips.join(routes, "route_id").selectExpr(
        "trip_id", "service_id", "route_short_name AS route_id"
    )
    return route_trips.join(service_dates, "service_id").join(
        candidate_dates.distinct(), ["route_id", "service_date"], "semi"
    )


def filter_unmatched_positions(positions: DataFrame, trips: DataFrame) -> DataFrame:
    """Return positions that have a route but whose trip is null or not in `trips`. Only distinct ids are anti-joined."""
    with_route = positions.where("route_id IS NOT NULL")
    unmatched_ids = stage(
        with_route.select("trip_id").distinct().join(trips, "trip_id", "anti")
    )
    return staged_join(with_route, unmatched_ids, ["trip_id"], "semi")


def find_nearest_trips(
    blocks: DataFrame, candidates: DataFrame, trajectories: DataFrame
) -> DataFrame:
    """For each run, find the candidate trip that overlaps it in time and has the lowest mean distance to its points.

    `trajectories` has one row per trip, regardless of service date. Each route's runs and trips are split into buckets
    of bounded size, and each pair of run and trip buckets forms a shard processed by one UDF call. Run-trip pairs are
    generated only inside the UDF, which prunes them to the nearest trips when the shard holds the whole run.
    """
    run_aggs = (
        "sum(n_points) AS run_points",
        "min(first_us) AS first_us",
        "max(last_us) AS last_us",
    )
    runs = stage(
        blocks.groupBy(*RUN_KEYS)
        .agg(*map(F.expr, run_aggs))
        .withColumn("run_no", F.monotonically_increasing_id())
    )
    service_day_sql = (
        f"struct(service_date, {midnight_us_sql('service_date')} AS midnight_us)"
    )
    trips = candidates.groupBy("route_id", "trip_id").agg(
        F.expr(f"collect_set({service_day_sql}) AS days")
    )
    run_bucket_counts = runs.groupBy("route_id").agg(
        F.expr(f"ceil(sum(run_points) / {_POINTS_PER_SHARD}) AS run_shares")
    )
    trip_aggs = F.expr("count(*) AS n_trips"), F.expr(
        f"ceil(count(*) / {_TRIPS_PER_SHARD}) AS trip_shares"
    )
    route_stats = stage(
        trips.groupBy("route_id").agg(*trip_aggs).join(run_bucket_counts, "route_id")
    )
    estimated_rows = collect_aggregates(
        route_stats,
        n=f"coalesce(sum(n_trips * run_shares), 0) * {_TYPICAL_TRIP_INSTANTS}",
    )["n"]

    run_blocks = null_safe_join(
        blocks.select(*RUN_KEYS, "block", "points"), runs, RUN_KEYS
    )
    sharded_runs = staged_join(run_blocks, route_stats, ["route_id"]).selectExpr(
        "route_id",
        f"pmod(xxhash64(run_no, if(run_points > {_POINTS_PER_SHARD}, block, 0)), run_shares) AS run_share",
        "explode(sequence(0L, trip_shares - 1)) AS trip_share",
        *("run_no", "run_points", "first_us", "last_us", "block", "points"),
    )
    sharded_trips = (
        trips.join(route_stats, "route_id")
        .join(trajectories, "trip_id")
        .selectExpr(
            "route_id",
            "explode(sequence(0L, run_shares - 1)) AS run_share",
            "pmod(xxhash64(trip_id), trip_shares) AS trip_share",
            *("trip_id", "days", "trajectory"),
        )
    )
    grouped = [
        repartition_by_key(df, estimated_rows, *_SHARD_KEYS).groupBy(*_SHARD_KEYS)
        for df in (sharded_runs, sharded_trips)
    ]
    distance_sums = (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(_find_nearest_in_shard, from_arrow_schema(_DISTANCE_SUMS_SCHEMA))
    )
    mean_distances = stage(
        distance_sums.groupBy("run_no", *_CANDIDATE_KEYS).agg(
            F.expr("sum(metres) / sum(n_points) AS mean_distance_m")
        )
    )
    min_distances = mean_distances.groupBy("run_no").agg(
        F.expr("min(mean_distance_m) AS least_m")
    )
    nearest = mean_distances.join(min_distances, "run_no").where(
        f"mean_distance_m <= least_m + {TIE_TOLERANCE_M}D"
    )
    assigned = runs.join(
        min_row_per_key(nearest, ["run_no"], _CANDIDATE_KEYS), "run_no", "left"
    )
    return assigned.selectExpr(
        *RUN_KEYS, "run_points AS n_points", *_CANDIDATE_KEYS, "mean_distance_m"
    )


def _find_nearest_in_shard(blocks: pa.Table, trips: pa.Table) -> pa.Table:
    """Sum the distances from each run to its nearest trips, or to all overlapping trips if the run is split across shards.

    The sum over a sample of points is a lower bound on the full sum. The trip with the lowest bound is evaluated
    first, and trips whose bound exceeds its total by more than the tolerance are pruned.
    """
    if not len(blocks) or not len(trips):
        return _DISTANCE_SUMS_SCHEMA.empty_table()
    index = _TrajectoryIndex(trips["trajectory"].combine_chunks())
    days = trips["days"].combine_chunks()
    trip_idx, (dates, midnights) = (
        ragged.parent_indices(ragged.list_offsets(days)),
        days.flatten().flatten(),
    )
    midnights_us = midnights.to_numpy()
    departures_us = midnights_us + index.first_us[trip_idx]
    arrivals_us = midnights_us + index.last_us[trip_idx]

    blocks = blocks.sort_by([("run_no", "ascending"), ("block", "ascending")])
    points = blocks["points"].combine_chunks()
    t_us, x, y = ragged.fields(points, "t_us", "x", "y")
    _, run_starts = np.unique(blocks["run_no"].to_numpy(), return_index=True)
    runs = (
        blocks.select(["run_no", "run_points", "first_us", "last_us"])
        .take(run_starts)
        .to_pylist()
    )
    split_offsets = ragged.list_offsets(points)[run_starts[1:]]
    matches = []
    for run, times, coords in zip(
        runs, np.split(t_us, split_offsets), np.split(x + 1j * y, split_offsets)
    ):
        candidates = np.flatnonzero(
            (departures_us <= run["last_us"]) & (arrivals_us >= run["first_us"])
        )
        can_prune = len(times) == run["run_points"] and len(candidates) > 1
        if can_prune:
            lower_bounds = index.metres(
                trip_idx[candidates],
                midnights_us[candidates],
                times[::_PROBE_STRIDE],
                coords[::_PROBE_STRIDE],
            )
            best = candidates[[lower_bounds.argmin()]]
            tolerance = 10 * TIE_TOLERANCE_M * len(times)
            candidates = candidates[
                lower_bounds
                <= index.metres(trip_idx[best], midnights_us[best], times, coords)
                + tolerance
            ]
        distance_sums = index.metres(
            trip_idx[candidates], midnights_us[candidates], times, coords
        )
        keep_mask = distance_sums <= (
            distance_sums.min() + tolerance if can_prune else np.inf
        )
        matches += [
            (run["run_no"], candidate_idx, total, len(times))
            for candidate_idx, total in zip(
                candidates[keep_mask], distance_sums[keep_mask]
            )
        ]
    if not matches:
        return _DISTANCE_SUMS_SCHEMA.empty_table()
    run_no, candidate_idx, distance_sums, n_points = map(np.array, zip(*matches))
    return pa.table(
        [
            run_no,
            trips["trip_id"].take(trip_idx[candidate_idx]),
            dates.take(candidate_idx),
            distance_sums,
            n_points,
        ],
        schema=_DISTANCE_SUMS_SCHEMA,
    )


class _TrajectoryIndex:
    """Trajectories concatenated on one time axis, so a single vectorised search can look up positions on many of them."""

    def __init__(self, trajectories: pa.Array):
        offsets, (t_s, x, y) = ragged.list_offsets(trajectories), ragged.fields(
            trajectories, "t_s", "x", "y"
        )
        t_us = np.rint(t_s * SECOND_US).astype(np.int64)
        self.first_us = t_us[offsets[:-1]]
        self.last_us = t_us[offsets[1:] - 1]
        self._shift = np.cumsum(self.last_us - self.first_us + 1) - self.last_us
        self._clock = t_us + self._shift[ragged.parent_indices(offsets)]
        self._places = x + 1j * y
        self._speeds = np.append(np.diff(self._places) / np.diff(self._clock), 0)

    def metres(
        self,
        trips: np.ndarray,
        midnights_us: np.ndarray,
        times: np.ndarray,
        coords: np.ndarray,
    ) -> np.ndarray:
        """For each trip and service date, sum the distances from `coords` to its interpolated positions at `times`."""
        sums = np.empty(len(trips))
        batch_size = _DISTANCES_AT_ONCE // len(times) + 1
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(trips), batch_size)
        ):
            trip_idx = trips[batch, None]
            since_midnight_us = times - midnights_us[batch, None]
            shifted_us = (
                np.clip(
                    since_midnight_us, self.first_us[trip_idx], self.last_us[trip_idx]
                )
                + self._shift[trip_idx]
            )
            segment_idx = self._clock.searchsorted(shifted_us, "right") - 1
            interpolated = self._places[segment_idx] + self._speeds[segment_idx] * (
                shifted_us - self._clock[segment_idx]
            )
            sums[batch] = np.abs(interpolated - coords).sum(axis=1)
        return sums
