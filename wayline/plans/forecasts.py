"""Models trained on observed trips to predict running times between stops and end-of-trip delays.

Both are Spark ML ridge regressions. Their normal equations are accumulated in a single pass over the training data,
and scoring is a simple projection.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.clock import DAY_S
from wayline.functions.planar import distance_sql
from wayline.plans import timetable
from wayline.region import CENTRE

# Hold out 20% of trips, hashing on id so that the split stays stable as new data arrives.
HOLDOUT_PREDICATE = "crc32(trip_id) % 5 = 0"

_HARMONICS = 6
_CENTRALITY_SCALE_M = 3000.0
_L2_PENALTY = 0.005


@dataclass(frozen=True)
class RegressionSpec:
    """A regression defined by SQL expressions for its `features`, `label` and `weight`. The `output` column holds
    `estimate` (an expression over the regression's `prediction`), or `fallback` if there is no training data.
    """

    features: Mapping[str, str]
    label: str
    weight: str
    output: str
    estimate: str
    fallback: str

    def fit(self, train_df: DataFrame) -> PipelineModel:
        """Fit a self-contained pipeline that adds the `output` column. Scoring does not require a label."""
        if train_df.isEmpty():
            return PipelineModel(
                [_select_transformer(f"*, double({self.fallback}) AS {self.output}")]
            )
        stages = [
            _select_transformer(
                "*, "
                + ", ".join(
                    f"double({sql}) AS {name}" for name, sql in self.features.items()
                )
            ),
            VectorAssembler(inputCols=list(self.features), outputCol="features"),
            LinearRegression(solver="normal", regParam=_L2_PENALTY, weightCol="weight"),
            _select_transformer(
                f"* EXCEPT ({', '.join(self.features)}, features, prediction), {self.estimate} AS {self.output}"
            ),
        ]
        return Pipeline(stages=stages).fit(
            train_df.selectExpr(
                "*", f"{self.label} AS label", f"{self.weight} AS weight"
            )
        )


def _select_transformer(columns: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT {columns} FROM __THIS__")


def _time_of_day_features(seconds: str) -> dict[str, str]:
    """Return Fourier features for the time of day, with enough harmonics to capture both daily peaks."""
    return {
        f"{func}_{k}": f"{func}(({seconds}) * {2 * math.pi * k / DAY_S}D)"
        for k in range(1, _HARMONICS + 1)
        for func in ("sin", "cos")
    }


def _clamp(value: str, limit: float) -> str:
    return f"least(greatest({value}, -{limit}D), {limit}D)"


RUNNING_TIME = RegressionSpec(
    features={
        "log_scheduled": "ln(greatest(scheduled_s, 30))",
        "log_metres": "ln(metres + 100)",
        "log_calls": "ln(n_calls + 1)",
        "log_pace": "ln(pace)",
        "inner_town": "centrality",
        **_time_of_day_features("start_schedule_s"),
    },
    label="ln(actual_s)",
    weight="1D",
    output="predicted_s",
    estimate=f"exp(least(greatest(prediction, 0), ln({DAY_S})))",
    fallback="greatest(scheduled_s, 1)",
)

# The label is the added delay per second of remaining running time, clamped so that outliers do not dominate the fit.
_HORIZON = "(greatest(remaining_s, 0) + 300)"
FINAL_DELAY = RegressionSpec(
    features={
        "trend": _clamp("gained_s / (greatest(elapsed_s, 0) + 600)", 0.3),
        "lateness": _clamp("delay_s / 600", 1),
        "slack": _clamp(f"(remaining_s - remaining_m * pace) / {_HORIZON}", 0.5),
        "nearly_there": f"300 / {_HORIZON}",
        "inner_town": "centrality_ahead",
        "inner_town_behind": "centrality_behind",
        **_time_of_day_features("schedule_s + remaining_s / 2"),
    },
    label=_clamp(f"(final_delay_s - delay_s) / {_HORIZON}", 0.25),
    weight=_HORIZON,
    output="predicted_delay_s",
    estimate=f"delay_s + {_clamp('prediction', 0.25)} * {_HORIZON}",
    fallback="delay_s",
)


def build_call_profile(trip_calls: DataFrame, stops: DataFrame) -> DataFrame:
    """Build timetable features for each call at a stop with coordinates: `call_no`, cumulative stop-to-stop `metres`,
    cumulative `centrality` (per stop, 1 at the centre and decaying to 0), and the trip's `pace` in seconds per metre.
    """
    sequence_window = "OVER (PARTITION BY trip_id ORDER BY stop_sequence)"
    trip_window = "OVER (PARTITION BY trip_id)"
    projected_stops = timetable.with_distance_from(
        timetable.project_stops(stops), *CENTRE
    )
    calls = trip_calls.selectExpr("trip_id", "inline(calls)").join(
        projected_stops, "stop_id"
    )
    calls = calls.withColumn("before", F.expr(f"lag(struct(x, y)) {sequence_window}"))
    hop_distance_sql = f"coalesce({distance_sql('before.x', 'before.y', 'x', 'y')}, 0)"
    return calls.withColumn(
        "centrality", F.expr(f"exp(-distance_m / {_CENTRALITY_SCALE_M}D)")
    ).selectExpr(
        "trip_id",
        "stop_sequence",
        f"row_number() {sequence_window} AS call_no",
        f"sum({hop_distance_sql}) {sequence_window} AS metres",
        f"sum(centrality) {sequence_window} AS centrality",
        f"(coalesce(max(arrival_s) {trip_window} - min(arrival_s) {trip_window}, 0) + 60) / (sum({hop_distance_sql}) {trip_window} + 400) AS pace",
    )


def build_segment_features(segments: DataFrame, profile: DataFrame) -> DataFrame:
    """Build `RUNNING_TIME` inputs for segments with a `trip_id` and a sequence number and scheduled time at both ends."""
    return _join_call_profiles(
        segments, profile, "start_sequence", "end_sequence"
    ).selectExpr(
        *segments.columns,
        "end_schedule_s - start_schedule_s AS scheduled_s",
        "b.metres - a.metres AS metres",
        "b.call_no - a.call_no AS n_calls",
        "(b.centrality - a.centrality) / greatest(n_calls, 1) AS centrality",
        "a.pace",
    )


def build_observed_segment_features(
    stop_segments: DataFrame, profile: DataFrame
) -> DataFrame:
    """Build features for observed segments with both actual and scheduled durations, adding `actual_s` and `held_out`."""
    labelled = stop_segments.selectExpr(
        "*",
        "end_actual_s - start_actual_s AS actual_s",
        f"{HOLDOUT_PREDICATE} AS held_out",
    )
    return build_segment_features(labelled, profile).filter(
        "actual_s > 0 AND scheduled_s IS NOT NULL"
    )


def build_timetable_segment_features(
    trip_calls: DataFrame, stops: DataFrame
) -> DataFrame:
    """Build features for every hop with scheduled times and stop coordinates, so a saved model can score any timetable."""
    hops = timetable.explode_hops(trip_calls).selectExpr(
        "trip_id",
        "from_stop_sequence AS start_sequence",
        "to_stop_sequence AS end_sequence",
        "from_call.arrival_s AS start_schedule_s",
        "to_call.arrival_s AS end_schedule_s",
    )
    return build_segment_features(hops, build_call_profile(trip_calls, stops)).filter(
        "scheduled_s IS NOT NULL"
    )


def build_running_trip_features(visits: DataFrame, profile: DataFrame) -> DataFrame:
    """Build `FINAL_DELAY` inputs for stop visits with a `target_sequence` and `target_schedule_s`.
    To avoid leakage, each row uses only the timetable and its trip's current and earlier visits.
    """
    history_window = "OVER (PARTITION BY trip_id, route_id ORDER BY stop_sequence)"
    history = visits.selectExpr(
        "*",
        f"delay_s - first(delay_s) {history_window} AS gained_s",
        f"schedule_s - first(schedule_s) {history_window} AS elapsed_s",
    )
    return _join_call_profiles(
        history, profile, "stop_sequence", "target_sequence"
    ).selectExpr(
        *history.columns,
        "target_schedule_s - schedule_s AS remaining_s",
        "b.metres - a.metres AS remaining_m",
        "(b.centrality - a.centrality) / greatest(b.call_no - a.call_no, 1) AS centrality_ahead",
        "a.centrality / a.call_no AS centrality_behind",
        "a.pace",
    )


def build_finished_trip_features(delays: DataFrame, profile: DataFrame) -> DataFrame:
    """Build `FINAL_DELAY` inputs targeting each trip's last observed stop, adding `final_delay_s` and `held_out`."""
    descending_window = (
        "OVER (PARTITION BY trip_id, route_id ORDER BY stop_sequence DESC)"
    )
    visits = delays.filter("delay_s IS NOT NULL").selectExpr(
        "trip_id",
        "route_id",
        "stop_sequence",
        "schedule_s",
        "delay_s",
        f"first(stop_sequence) {descending_window} AS target_sequence",
        f"first(schedule_s) {descending_window} AS target_schedule_s",
        f"first(delay_s) {descending_window} AS final_delay_s",
        f"{HOLDOUT_PREDICATE} AS held_out",
    )
    return build_running_trip_features(visits, profile).filter(
        "stop_sequence < target_sequence"
    )


def _join_call_profiles(
    df: DataFrame, profile: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    """Join the profiles of each row's start and end calls as structs `a` and `b`."""
    for alias, sequence_column in (("a", start_column), ("b", end_column)):
        call_profile = profile.selectExpr(
            "trip_id",
            f"stop_sequence AS {sequence_column}",
            f"struct(call_no, metres, centrality, pace) AS {alias}",
        )
        df = df.join(call_profile, ["trip_id", sequence_column])
    return df
