"""Tests comparing the full-size model, trained once on 400,000 trips, against a zone-mean baseline."""

import numpy as np
import pytest

from tripflow.model.features import LABEL, PREDICTION
from tripflow.model.ranges import with_prediction_intervals
from tripflow.plans import modelling
from tripflow.plans.dataset import Dataset


@pytest.fixture(scope="module")
def large(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module")
def trained(spark, large):
    """Train the model and return all demand rows with predictions. The scoring jobs below load the saved model."""
    return modelling.train_demand_model(spark, large.folder).toPandas()


def predict_zone_means(train_pdf, eval_pdf):
    return eval_pdf.location_id.map(train_pdf.groupby("location_id")[LABEL].mean())


def error_ratio_to_baseline(train_pdf, eval_pdf) -> float:
    baseline = predict_zone_means(train_pdf, eval_pdf).fillna(train_pdf[LABEL].mean())
    return ((eval_pdf[LABEL] - eval_pdf[PREDICTION]) ** 2).sum() / (
        (eval_pdf[LABEL] - baseline) ** 2
    ).sum()


def test_default_model_has_expected_hyperparameters(large, trained):
    predictor = modelling.load_predictor(large)
    gbt_model = predictor.model.stages[-1]
    assert (gbt_model.getNumTrees, gbt_model.getMaxDepth(), gbt_model.getSeed()) == (
        100,
        6,
        42,
    )
    assert predictor.settings.learning_rate == 2 * gbt_model.getStepSize() == 0.1


def test_model_beats_baseline_on_training_and_holdout_sets(trained):
    train_pdf = trained[~trained.held_out]
    assert error_ratio_to_baseline(train_pdf, train_pdf) < 0.7
    assert error_ratio_to_baseline(train_pdf, trained[trained.held_out]) < 0.7
    assert trained[PREDICTION].sum() == pytest.approx(trained[LABEL].sum(), rel=0.01)


def test_model_beats_baseline_on_unseen_months(spark, large, trained):
    assert (
        error_ratio_to_baseline(
            trained, modelling.backtest_other_months(spark, large.folder).toPandas()
        )
        < 0.9
    )


@pytest.mark.parametrize(
    "job, table, key",
    [
        (modelling.predict_demand, "score_requests", "request_id"),
        (modelling.predict_scenarios, "score_scenarios", "scenario_id"),
    ],
)
def test_predictions_correlate_with_zone_means(spark, large, trained, job, table, key):
    predictions_pdf = (
        job(spark, large.folder)
        .join(large.feature_rows(table).select(key, "location_id"), key)
        .toPandas()
    )
    assert np.isfinite(predictions_pdf[PREDICTION]).all()
    assert (
        predictions_pdf[PREDICTION].corr(predict_zone_means(trained, predictions_pdf))
        > 0.5
    )


def test_forecasts_correlate_with_zone_means(spark, large, trained):
    forecasts_pdf = (
        modelling.forecast_all_zones(spark, large.folder).toArrow().to_pandas()
    )
    assert np.isfinite(forecasts_pdf[PREDICTION]).all()
    assert (
        forecasts_pdf[PREDICTION].corr(predict_zone_means(trained, forecasts_pdf)) > 0.4
    )


def test_prediction_interval_coverage_is_near_90_percent_in_month_after_calibration(
    large, trained
):
    predictor = modelling.load_predictor(large)
    june_pdf = with_prediction_intervals(
        predictor.predict(large.demand([6])), predictor.predict(large.demand([4, 5]))
    ).toPandas()
    assert june_pdf[LABEL].between(
        june_pdf.low_demand, june_pdf.high_demand
    ).mean() == pytest.approx(0.9, abs=0.05)


def test_each_scored_request_has_interval_containing_its_prediction(
    spark, large, trained
):
    intervals_pdf = modelling.predict_demand_ranges(spark, large.folder).toPandas()
    assert len(intervals_pdf) == modelling.predict_demand(spark, large.folder).count()
    assert (
        intervals_pdf[PREDICTION]
        .clip(lower=0)
        .between(intervals_pdf.low_demand, intervals_pdf.high_demand)
        .all()
    )
