"""Tests for scoring with a saved model and for the reports built on its predictions."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from tests.comparing import assert_rows_equal, assert_tables_equal, to_sorted_rows
from tests.samples import (
    INFINITY,
    NAN,
    SMALL_MODEL,
    create_input_df,
    make_score_request,
)
from tripflow.model.features import FEATURES, LABEL, PREDICTION
from tripflow.model.predictor import MODEL_PATH_CONFIG_KEY, DemandPredictor
from tripflow.model.ranges import with_prediction_intervals
from tripflow.model.training import fit_model
from tripflow.operators.demand import OTHER_MONTHS, split_demand
from tripflow.plans import modelling
from tripflow.schemas import ZONE_HOUR


def create_requests_df(spark, *rows):
    return create_input_df(spark, "score_requests", list(rows))


@pytest.fixture
def other_session(spark):
    """Yield a factory for sessions with isolated config, and reactivate the shared session on teardown."""
    yield spark.newSession
    SparkSession(spark.sparkContext, spark._jsparkSession)


def test_scoring_fails_without_model_then_loads_model_trained_in_another_session(
    other_session, awkward, tmp_path
):
    scoring_session = other_session()
    training_session = other_session()
    for session in (scoring_session, training_session):
        session.conf.set(MODEL_PATH_CONFIG_KEY, str(tmp_path))
    with pytest.raises(FileNotFoundError, match=f"no demand model at {tmp_path}"):
        modelling.predict_demand(scoring_session, awkward.folder)

    modelling.train_demand_model(training_session, awkward.folder, settings=SMALL_MODEL)
    loaded_predictor = DemandPredictor.load(scoring_session)
    assert loaded_predictor.settings == SMALL_MODEL
    assert_tables_equal(
        modelling.predict_demand(scoring_session, awkward.folder),
        loaded_predictor.answer(awkward.feature_rows("score_requests")),
    )


def test_predict_rejects_non_dataframe_input(predictor):
    with pytest.raises(ValueError, match="must be a Spark DataFrame"):
        predictor.predict([make_score_request(1)])


def test_predict_reports_all_missing_features(spark, predictor):
    with pytest.raises(KeyError, match="location_id, precipitation, day_of_week"):
        predictor.predict(
            create_requests_df(spark, make_score_request(1)).drop(
                "location_id", "precipitation", "pickup_date"
            )
        )


def test_day_of_week_is_derived_from_date_only_when_missing(spark, predictor):
    monday_df = create_requests_df(spark, make_score_request(1, "2025-01-06"))
    assert predictor.predict(monday_df).first().day_of_week == 0
    assert (
        predictor.predict(monday_df.withColumn("pickup_date", lit(date(2025, 1, 12))))
        .first()
        .day_of_week
        == 6
    )
    assert (
        predictor.predict(monday_df.withColumn("day_of_week", lit(4)))
        .first()
        .day_of_week
        == 4
    )


def test_scoring_ignores_column_order_and_extra_columns(city, predictor):
    requests_df = city.feature_rows("score_requests")
    reordered_df = requests_df.select(
        lit(5).alias("caller.note"), *reversed(requests_df.columns)
    )
    assert_tables_equal(predictor.answer(reordered_df), predictor.answer(requests_df))


def test_scoring_handles_edge_case_features_and_treats_null_as_nan(spark, predictor):
    requests_df = create_requests_df(
        spark,
        make_score_request(1, temperature=None),
        make_score_request(2, temperature=NAN),
        make_score_request(
            3,
            pickup_hour=24,
            location_id=2**62,
            temperature=INFINITY,
            precipitation=-INFINITY,
        ),
        {"request_id": 4},
    )
    predictions = dict(
        predictor.answer(requests_df).select("request_id", PREDICTION).collect()
    )
    assert len(predictions) == 4 and all(map(math.isfinite, predictions.values()))
    assert predictions[1] == predictions[2]


def test_each_request_is_scored_or_quarantined(spark, awkward, model_path, tmp_path):
    weekday_by_date = {"2025-01-06": 0, "2024-02-29": 3, None: None}
    requests = to_sorted_rows(awkward.feature_rows("score_requests"))
    predictions_df = modelling.predict_demand(
        spark, awkward.folder, str(tmp_path), model_path
    )
    assert_rows_equal(
        predictions_df.drop(PREDICTION),
        [
            (row[0], weekday_by_date[row[1]])
            for row in requests
            if row[1] in weekday_by_date
        ],
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine/score_requests"))
    assert_rows_equal(
        quarantined_df, [row for row in requests if row[1] not in weekday_by_date]
    )


def test_each_scenario_is_scored_with_its_own_day_of_week(
    spark, dataset, model_path, predictor
):
    scored_df = predictor.predict(
        dataset.feature_rows("score_scenarios").select("scenario_id", *FEATURES)
    )
    expected = [
        (*row, int(row[-1]))
        for row in to_sorted_rows(
            scored_df.select("scenario_id", "day_of_week", PREDICTION)
        )
    ]
    assert_rows_equal(
        modelling.predict_scenarios(spark, dataset.folder, model_path), expected
    )


def test_negative_prediction_is_not_clipped_and_truncates_toward_zero(awkward):
    training_df = awkward.demand().withColumn(LABEL, lit(-0.7))
    scored_df = fit_model(training_df, SMALL_MODEL).predict(
        training_df.limit(1), whole=True
    )
    assert_rows_equal(scored_df.select(PREDICTION, "whole_trips"), [(-0.7, 0)])


def test_export_contains_prediction_for_every_demand_row(
    spark, dataset, model_path, predictor
):
    exported_df = modelling.export_predicted_demand(
        spark, dataset.folder, model_path=model_path
    ).drop("predicted_text")
    assert_tables_equal(
        exported_df,
        predictor.predict(dataset.demand()).select(*ZONE_HOUR, LABEL, PREDICTION),
    )


def test_what_if_overrides_only_precipitation_and_weather_code(
    spark, dataset, model_path, predictor
):
    result = modelling.weather_what_if(spark, dataset.folder, model_path).toArrow()
    scenarios = {
        PREDICTION: {},
        "predicted_dry": {"precipitation": lit(0), "weathercode": lit(0)},
        "predicted_rain": {"precipitation": lit(2), "weathercode": lit(61)},
    }
    for column, overrides in scenarios.items():
        expected_df = predictor.predict(dataset.demand().withColumns(overrides)).select(
            *ZONE_HOUR, LABEL, PREDICTION
        )
        assert_rows_equal(
            result.select([*ZONE_HOUR, LABEL, column]), to_sorted_rows(expected_df)
        )


def test_forecast_covers_all_known_zones_and_future_hours(
    spark, awkward, model_path, predictor
):
    zones = {row.location_id for row in awkward.demand().collect()}
    hours = [
        row.asDict()
        for row in awkward.pickup_weather().collect()
        if row.pickup_date[5:7] > "03"
    ]
    grid_df = create_requests_df(
        spark, *(hour | {"location_id": zone} for hour in hours for zone in zones)
    )
    assert_tables_equal(
        modelling.forecast_all_zones(spark, awkward.folder, model_path=model_path),
        predictor.predict(grid_df).select(*ZONE_HOUR, "day_of_week", PREDICTION),
    )


def test_backtest_computes_error_metrics_per_month(
    spark, dataset, model_path, predictor
):
    result_df = modelling.backtest_other_months(spark, dataset.folder, model_path)
    expected_df = predictor.predict(dataset.demand(OTHER_MONTHS))
    assert_tables_equal(
        result_df.drop("mae", "r2_pct"),
        expected_df.select(*ZONE_HOUR, LABEL, PREDICTION),
    )
    result_pdf = result_df.toPandas()
    for _, month_pdf in result_pdf.groupby(result_pdf.pickup_date.str[:7]):
        residuals = month_pdf[LABEL] - month_pdf[PREDICTION]
        np.testing.assert_allclose(month_pdf.mae, residuals.abs().mean())
        np.testing.assert_allclose(
            month_pdf.r2_pct,
            100 * (1 - (residuals**2).mean() / (month_pdf[LABEL].var(ddof=0) or NAN)),
        )


def test_error_by_zone_aggregates_row_level_predictions(
    spark, dataset, model_path, predictor
):
    scored_pdf = predictor.predict(dataset.demand()).toPandas()
    category_by_hour = ["Malam"] * 5 + ["Pagi"] * 7 + ["Siang"] * 6 + ["Malam"] * 6
    expected = []
    for key, group in scored_pdf.groupby(
        ["location_id", scored_pdf.pickup_hour.map(category_by_hour.__getitem__)]
    ):
        residuals = group[LABEL] - group[PREDICTION]
        error_metrics = residuals.abs().mean(), math.sqrt((residuals**2).mean())
        expected.append(
            (
                *key,
                len(group),
                group[LABEL].sum(),
                group[PREDICTION].sum(),
                *error_metrics,
            )
        )
    assert_rows_equal(
        modelling.prediction_error_by_zone(spark, dataset.folder, model_path), expected
    )


def test_model_and_baseline_are_evaluated_on_same_rows(spark, dataset, model_path):
    comparison = modelling.model_versus_baseline(
        spark, dataset.folder, model_path
    ).toArrow()
    baseline_errors_df = modelling.baseline_demand_error(spark, dataset.folder).drop(
        "r2_pct"
    )
    model_errors_df = modelling.backtest_other_months(
        spark, dataset.folder, model_path
    ).selectExpr("left(pickup_date, 7)", "mae")
    assert_rows_equal(
        comparison.select(["pickup_month", "demand_rows", "baseline_mae"]),
        to_sorted_rows(baseline_errors_df),
    )
    assert_rows_equal(
        comparison.select(["pickup_month", "model_mae"]),
        to_sorted_rows(model_errors_df.distinct()),
    )
    for model_rmse, baseline_rmse, skill in to_sorted_rows(
        comparison.select(["model_rmse", "baseline_rmse", "skill"])
    ):
        assert skill == (
            pytest.approx(1 - (model_rmse / baseline_rmse) ** 2)
            if baseline_rmse
            else None
        )


def test_prediction_intervals_use_5th_and_95th_percentiles_of_holdout_residuals(
    spark, awkward, model_path, predictor
):
    holdout_df = (
        split_demand(awkward.demand())
        .where("held_out")
        .drop("held_out")
        .union(awkward.demand(OTHER_MONTHS))
    )
    scored_pdf = predictor.predict(holdout_df).toPandas()
    scaled_residuals = (scored_pdf[LABEL] - scored_pdf[PREDICTION]) / np.sqrt(
        scored_pdf[PREDICTION].clip(lower=1)
    )
    quantiles = np.quantile(scaled_residuals, [0.05, 0.95], method="inverted_cdf")
    expected = [
        (*row, *np.maximum(row[-1] + quantiles * math.sqrt(max(row[-1], 1)), 0))
        for row in to_sorted_rows(
            predictor.answer(awkward.feature_rows("score_requests"))
        )
    ]
    assert_rows_equal(
        modelling.predict_demand_ranges(spark, awkward.folder, model_path), expected
    )


def test_prediction_intervals_are_null_without_holdout_rows(spark, empty, predictor):
    intervals_df = with_prediction_intervals(
        predictor.answer(create_requests_df(spark, make_score_request(1))),
        predictor.predict(empty.demand()),
    )
    assert_rows_equal(intervals_df.select("low_demand", "high_demand"), [(None, None)])
