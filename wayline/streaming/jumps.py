"""Streaming jump filter, implemented as keyed state with a TTL.

A track's state is its last seen point and last kept point, which is enough to evaluate its next points. Late points
and points of skewed tracks that would overload a task pass through unevaluated, with a null `kept` flag.
Before changes are merged into the table, `reconcile_filter_results` checks each track's anchor against the stored
points. Only tracks that had unevaluated points, or that resumed after their state expired, are reprocessed.
"""

from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from wayline.functions.clock import utc_date
from wayline.functions.geodesy import geocentric
from wayline.operators.frames import null_safe_join
from wayline.operators.jump_filter import kept_flags
from wayline.operators.runs import get_max_chunk_rows
from wayline.operators.skew import lookup_join
from wayline.plans import tracks
from wayline.plans.positions import TRACK_KEY
from wayline.session import get_shuffle_partitions
from wayline.sources.scratch import stage

_POINT_STRUCT_SQL = f"struct({', '.join(tracks.POINT)})"
_RUN_SCHEMA = """vehicle_id string, trip_id string, route_id string, entry array<double>, times array<bigint>,
    longitudes array<double>, latitudes array<double>, keep array<boolean>"""

# A track that exceeds one chunk of rows within this many Arrow batches is a hot key, too large for one task.
_BATCHES_PER_PIECE = 25

_SALTED_TRACK_KEY = [*TRACK_KEY, "lane"]
_PACKED_POINTS_SCHEMA = """vehicle_id string, trip_id string, route_id string, lane bigint, t_us_list array<bigint>,
    longitude_list array<double>, latitude_list array<double>"""


def judged_points(
    positions: DataFrame, memory_s: int, jump_m: float = tracks.JUMP_THRESHOLD_M
) -> DataFrame:
    """Apply the jump filter to a stream of positions, dropping those with invalid coordinates.

    Adds the `kept` flag (null if unevaluated) and `entry`, the anchor coordinates the track was evaluated from in that
    batch (null without prior state). A track's state expires after `memory_s` seconds without a point.
    """
    spark = positions.sparkSession
    max_rows = get_max_chunk_rows(spark)

    @F.arrow_udf("boolean")
    def is_hot_key(keys: pa.Array) -> pa.Array:
        _, key_indices, counts = np.unique(
            keys.to_numpy(), return_inverse=True, return_counts=True
        )
        return pa.array(counts[key_indices] > max(max_rows // _BATCHES_PER_PIECE, 1))

    salt = F.expr(
        f"1 + pmod(xxhash64({_POINT_STRUCT_SQL}), {get_shuffle_partitions(spark)})"
    )
    points_df = positions.filter(tracks.VALID_COORDINATES_SQL).select(
        *TRACK_KEY,
        F.when(is_hot_key(F.xxhash64(*TRACK_KEY)), salt).otherwise(0).alias("lane"),
        F.unix_micros("fetch_time").alias("t_us"),
        "longitude",
        "latitude",
    )
    processor = _JumpFilter(jump_m, memory_s, max_rows)
    packed_df = points_df.mapInArrow(_pack_points, _PACKED_POINTS_SCHEMA)
    runs_df = packed_df.groupBy(*_SALTED_TRACK_KEY).transformWithState(
        processor, _RUN_SCHEMA, "Update", "ProcessingTime"
    )
    explode_sql = "inline(arrays_zip(times, longitudes, latitudes, keep)) AS (t_us, longitude, latitude, kept)"
    return runs_df.selectExpr(
        *TRACK_KEY, "nullif(entry, array()) AS entry", explode_sql
    ).selectExpr(
        *TRACK_KEY,
        "timestamp_micros(t_us) AS fetch_time",
        "longitude",
        "latitude",
        "kept",
        "entry",
    )


def _pack_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack several Arrow batches into one row per salted key, since Spark feeds stateful processors row by row."""
    for batch_group in batched(batches, _BATCHES_PER_PIECE):
        grouped = pa.Table.from_batches(batch_group).group_by(
            _SALTED_TRACK_KEY, use_threads=False
        )
        yield from grouped.aggregate(
            [(name, "list") for name in ("t_us", "longitude", "latitude")]
        ).to_batches()


def reconcile_filter_results(changes: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return batches of `judged_points` output with final `kept` flags, plus stored points whose flags changed."""
    restarted_sql = "max(if(entry IS NULL, batch, -1)) > min(batch)"
    # Aggregate only primitive values: a struct or array would force each task to sort all its points.
    changed_tracks_df = changes.groupBy(*TRACK_KEY).agg(
        F.expr(f"min({_epoch_micros_sql('fetch_time')}) AS since"),
        F.expr("min_by(entry[0], batch) AS entry_lon"),
        F.expr("min_by(entry[1], batch) AS entry_lat"),
        F.expr("max(batch) AS last_batch"),
        F.expr(f"any(kept IS NULL) OR {restarted_sql} AS doubtful"),
    )
    changed_tracks_df = stage(changed_tracks_df)
    history_df = null_safe_join(stored_df, changed_tracks_df, TRACK_KEY).selectExpr(
        *TRACK_KEY, f"{_POINT_STRUCT_SQL} AS point", "kept", "since"
    )
    # Of the stored points preceding the new ones, only the last kept point is needed.
    is_later_sql = f"{_epoch_micros_sql('point.fetch_time')} >= since"
    relevant_df = history_df.filter(f"kept OR {is_later_sql}").withColumn(
        "later", F.expr(f"if({is_later_sql}, point, NULL)")
    )
    existing_df = stage(
        relevant_df.groupBy(*TRACK_KEY, "kept", "later").agg(
            F.expr("max(point) AS point")
        )
    )

    last_points_df = existing_df.groupBy(*TRACK_KEY).agg(F.expr("max(point) AS last"))
    overlaps_sql = (
        f"last IS NOT NULL AND {_epoch_micros_sql('last.fetch_time')} >= since"
    )
    anchor_matches_sql = "entry_lon <=> last.longitude AND entry_lat <=> last.latitude"
    replay_tracks_df = null_safe_join(
        changed_tracks_df, last_points_df, TRACK_KEY, "left"
    ).filter(f"doubtful OR {overlaps_sql} OR NOT ({anchor_matches_sql})")
    replay_tracks_df = stage(
        replay_tracks_df.selectExpr(*TRACK_KEY, "last_batch AS batch")
    )
    result_df = changes.drop("entry")
    if not replay_tracks_df.isEmpty():
        existing_df = existing_df.select(*TRACK_KEY, "point.*", "kept")
        points_df = existing_df.drop("kept").unionByName(
            changes.select(*TRACK_KEY, *tracks.POINT)
        )
        replayed_df = tracks.explode_filter_results(
            tracks.screened(
                stage(lookup_join(points_df, replay_tracks_df, TRACK_KEY, "semi"))
            )
        )
        corrections_df = null_safe_join(
            null_safe_join(replayed_df, existing_df, existing_df.columns, "anti"),
            replay_tracks_df,
            TRACK_KEY,
        )
        result_df = lookup_join(
            result_df, replay_tracks_df, TRACK_KEY, "anti"
        ).unionByName(corrections_df.withColumn("date", utc_date("fetch_time")))
    return result_df.withColumn("entry", F.lit(None).cast("array<double>"))


def _epoch_micros_sql(time: str) -> str:
    """Return SQL converting a timestamp to epoch microseconds, with nulls sorting first to match track ordering."""
    return f"coalesce(unix_micros({time}), {-(2**63)}L)"


class _JumpFilter(StatefulProcessor):
    """Evaluates a track's new points against its last kept point. A nonzero `lane` is the salt of a skewed track."""

    def __init__(self, jump_m: float, memory_s: int, max_rows: int):
        self._jump_m = jump_m
        self._memory_s = memory_s
        self._most_rows = max_rows

    def init(self, handle: StatefulProcessorHandle) -> None:
        state_schema = StructType().add("seen_us", "long")
        for name in ("seen_lon", "seen_lat", "anchor_lon", "anchor_lat"):
            state_schema.add(name, "double")
        self._head = handle.getValueState("head", state_schema, self._memory_s * 1000)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        *track_key, salt = key
        chunks = batched(
            (point for row in rows for point in zip(*row[-3:])), self._most_rows
        )
        points = next(chunks)
        if salt or len(points) == self._most_rows:
            yield from (
                _build_run_row(track_key, set(chunk))
                for chunk in chain([points], chunks)
            )
            return

        state = tuple(self._head.get() or ())
        last_seen, entry = state[:3], state[3:]
        if late_points := {
            point for point in points if point[0] is None or point < last_seen
        }:
            yield _build_run_row(track_key, late_points)
        if new_points := sorted(set(points) - late_points - {last_seen}):
            coords = geocentric(
                *np.array(
                    [entry or (np.nan, np.nan), *(point[1:] for point in new_points)]
                ).T
            )
            keep = kept_flags(
                coords[1:], np.array([0, len(new_points)]), coords[:1], self._jump_m
            )
            self._head.update(
                (
                    *new_points[-1],
                    *(
                        new_points[np.flatnonzero(keep)[-1]][1:]
                        if keep.any()
                        else entry
                    ),
                )
            )
            yield _build_run_row(track_key, new_points, entry, keep.tolist())


def _build_run_row(track_key: list, points, entry: tuple = (), keep: list = ()) -> Row:
    times, longitudes, latitudes = map(list, zip(*points))
    ids = dict(zip(TRACK_KEY, track_key))
    return Row(
        **ids,
        entry=list(entry),
        times=times,
        longitudes=longitudes,
        latitudes=latitudes,
        keep=list(keep),
    )
