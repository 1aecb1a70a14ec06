"""Jobs that train regression models on one day of observed trips.

Load a saved model with `pyspark.ml.PipelineModel.load`. `segment_time.model` scores the output of
`forecasts.build_timetable_segment_features`, and `final_delay.model` scores the output of
`forecasts.build_running_trip_features`.
"""

from pyspark.sql import DataFrame, SparkSession

from wayline.jobs import inputs
from wayline.operators.frames import collect_aggregates
from wayline.plans import delays, forecasts
from wayline.region import OBSERVED_DATE
from wayline.session import run_concurrently
from wayline.sources.scratch import stage
from wayline.sources.store import Store
from wayline.sources.tables import InputTables


def segment_time_model(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = OBSERVED_DATE,
    output: str | None = None,
) -> DataFrame:
    """Train a stop-to-stop running time model and evaluate it on held-out trips against the timetable baseline."""
    delays_df, profile_df = _stage_delays_and_profile(
        InputTables(spark, data_dir), date
    )
    features_df = forecasts.build_observed_segment_features(
        delays.build_stop_segments(delays_df), profile_df
    )
    predictions_df = _train_and_evaluate(
        Store(spark, output),
        "segment_time",
        forecasts.RUNNING_TIME,
        features_df,
        "actual_s",
        "scheduled_s",
    )
    return predictions_df.select(
        "trip_id",
        "route_id",
        "end_sequence",
        "held_out",
        "scheduled_s",
        "actual_s",
        "predicted_s",
    )


def final_delay_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = OBSERVED_DATE,
    output: str | None = None,
) -> DataFrame:
    """Train a model that predicts a trip's final delay at each stop, and evaluate it on held-out trips against a
    baseline that carries the current delay forward."""
    features_df = forecasts.build_finished_trip_features(
        *_stage_delays_and_profile(InputTables(spark, data_dir), date)
    )
    predictions_df = _train_and_evaluate(
        Store(spark, output),
        "final_delay",
        forecasts.FINAL_DELAY,
        features_df,
        "final_delay_s",
        "delay_s",
    )
    return predictions_df.select(
        "trip_id",
        "route_id",
        "stop_sequence",
        "held_out",
        "delay_s",
        "final_delay_s",
        "predicted_delay_s",
    )


def _stage_delays_and_profile(tables: InputTables, date: str) -> list[DataFrame]:
    active_trips_df = inputs.load_trip_stop_times(
        tables, date, among=tables["matcher_replies"]
    )
    return run_concurrently(
        tables.spark,
        lambda: stage(inputs.stop_delays(tables, date)),
        lambda: stage(forecasts.build_call_profile(active_trips_df, tables["stops"])),
    )


def _train_and_evaluate(
    store: Store,
    name: str,
    spec: forecasts.RegressionSpec,
    features_df: DataFrame,
    label_col: str,
    baseline_col: str,
) -> DataFrame:
    """Fit on the training split, save the model and the predictions for all rows, and report the holdout MAE."""
    features_df = stage(features_df)
    model = spec.fit(features_df.filter("NOT held_out"))
    predictions_df, _ = run_concurrently(
        store.spark,
        lambda: store.write(f"{name}_scores", model.transform(features_df)),
        lambda: model.write().overwrite().save(store.claim(f"{name}.model")),
    )
    metrics = collect_aggregates(
        predictions_df.filter("held_out"),
        held_out_rows="count(*)",
        model_error_s=f"avg(abs({label_col} - {spec.output}))",
        baseline_error_s=f"avg(abs({label_col} - {baseline_col}))",
    )
    store.report(name, **metrics)
    return predictions_df
