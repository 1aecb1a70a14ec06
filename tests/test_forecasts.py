import pytest
from pyspark.ml import PipelineModel

from tests.samples import report, collect_sorted_rows
from wayline.jobs import forecasts as jobs
from wayline.jobs import inputs
from wayline.plans import forecasts
from wayline.sources.tables import InputTables


@pytest.mark.parametrize(
    ("job", "name", "truth", "estimate"),
    [
        (jobs.segment_time_model, "segment_time", "actual_s", "predicted_s"),
        (
            jobs.final_delay_forecast,
            "final_delay",
            "final_delay_s",
            "predicted_delay_s",
        ),
    ],
)
def test_saved_models_beat_the_baseline_on_held_out_trips(
    spark, large_town, tmp_path, job, name, truth, estimate
):
    scored_df = job(spark, large_town, output=str(tmp_path))
    metrics = report(tmp_path, name)
    assert metrics["held_out_rows"] > 1000
    assert metrics["model_error_s"] < 0.85 * metrics["baseline_error_s"]

    unlabelled_df = spark.read.parquet(str(tmp_path / f"{name}_scores.parquet")).drop(
        truth, estimate
    )
    rescored_df = PipelineModel.load(str(tmp_path / f"{name}.model")).transform(
        unlabelled_df
    )
    assert collect_sorted_rows(rescored_df, "trip_id", estimate) == collect_sorted_rows(
        scored_df, "trip_id", estimate
    )


def test_saved_model_scores_unseen_timetable(spark, town, tiny_town, tmp_path):
    jobs.segment_time_model(spark, town, output=str(tmp_path))
    unseen_tables = InputTables(spark, tiny_town)
    segments_df = forecasts.build_timetable_segment_features(
        inputs.load_trip_stop_times(unseen_tables), unseen_tables["stops"]
    )
    scored_df = PipelineModel.load(str(tmp_path / "segment_time.model")).transform(
        segments_df
    )
    assert (
        scored_df.filter("predicted_s BETWEEN 1 AND 3600").count()
        == segments_df.count()
        > 1000
    )
    assert scored_df.selectExpr("sum(predicted_s) / sum(scheduled_s)").first()[
        0
    ] == pytest.approx(1, abs=0.2)


def make_finished_trips_df(spark, delays):
    visits = [("t", "1", i, 60 * i, delay) for i, delay in enumerate(delays)]
    profile = [("t", i, i + 1, 400.0 * i, 0.5 * i, 0.15) for i in range(len(delays))]
    return forecasts.build_finished_trip_features(
        spark.createDataFrame(
            visits, ["trip_id", "route_id", "stop_sequence", "schedule_s", "delay_s"]
        ),
        spark.createDataFrame(
            profile,
            ["trip_id", "stop_sequence", "call_no", "metres", "centrality", "pace"],
        ),
    )


def test_forecast_does_not_leak_future_observations(spark):
    normal_df, disrupted_df = (
        make_finished_trips_df(spark, [10.0, 20.0, *future_delays])
        for future_delays in ([30.0, 40.0], [900.0, 2000.0])
    )
    model = forecasts.FINAL_DELAY.fit(normal_df)
    normal_scored_df, disrupted_scored_df = (
        model.transform(df).filter("stop_sequence < 2")
        for df in (normal_df, disrupted_df)
    )
    assert collect_sorted_rows(
        normal_scored_df, "predicted_delay_s"
    ) == collect_sorted_rows(disrupted_scored_df, "predicted_delay_s")


def test_forecast_handles_empty_or_minimal_training_data(spark):
    features_df = make_finished_trips_df(spark, [10.0, 20.0])
    assert collect_sorted_rows(
        forecasts.FINAL_DELAY.fit(features_df.limit(0)).transform(features_df),
        "predicted_delay_s",
    ) == [(10,)]
    assert collect_sorted_rows(
        forecasts.FINAL_DELAY.fit(features_df).transform(features_df),
        "round(predicted_delay_s)",
    ) == [(20,)]
