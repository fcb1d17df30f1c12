"""Demand model jobs: feature preparation, training, scoring and evaluation.

Training and promotion save the model where scoring loads it: at ``model_path``, or else in the first of ``out_dir``,
``data_dir`` and the session's default path that contains a model. If none does, it is saved under ``out_dir`` when
given, and otherwise to the default path. Scoring fails without a saved model.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tripflow.concurrency import map_concurrently, repartition_across_cores
from tripflow.model import (
    diagnostics,
    evaluation,
    factors,
    features,
    importance,
    ranges,
    training,
    tuning,
)
from tripflow.model.features import LABEL, PREDICTION
from tripflow.model.predictor import (
    WEATHER_SCENARIOS,
    DemandPredictor,
    resolve_model_path,
    saved_versions,
    invalid_date_requests,
)
from tripflow.model.registry import ModelRegistry
from tripflow.model.settings import DEFAULT_SETTINGS, ModelSettings
from tripflow.operators import demand
from tripflow.operators.demand import ALL_MONTHS, OTHER_MONTHS, TRAINING_MONTHS
from tripflow.plans.dataset import Dataset
from tripflow.plans.warehouse import Warehouse
from tripflow.schemas import ZONE_HOUR
from tripflow.storage.parquet import write_stage
from tripflow.storage.scratch import checkpoint


def _find_model_path(
    data: Dataset, model_path: str | None, out_dir: str | None = None
) -> str:
    if model_path:
        return model_path
    default = resolve_model_path(data.spark)
    candidates = [
        *(
            Warehouse(data.spark, root).path("model")
            for root in (out_dir, data.folder)
            if root
        ),
        default,
    ]
    return next(
        (path for path in candidates if saved_versions(data.spark, path)),
        candidates[0] if out_dir else default,
    )


def load_predictor(
    data: Dataset, model_path: str | None = None, out_dir: str | None = None
) -> DemandPredictor:
    """Load the model that the scoring jobs use."""
    return DemandPredictor.load(data.spark, _find_model_path(data, model_path, out_dir))


def _demand_to_score(
    data: Dataset, months: Collection[int] = TRAINING_MONTHS
) -> DataFrame:
    return repartition_across_cores(data.demand(months), *ZONE_HOUR)


# Model inputs


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup zone and hour from January to March, with weather and weekday features."""
    return Dataset(spark, data_dir).demand()


def dense_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand table with missing zone-hours filled with zero demand."""
    data = Dataset(spark, data_dir)
    return demand.dense_hourly_demand(data.trips(), data.pickup_weather())


def demand_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a reproducible random 20% of the demand rows as the holdout set."""
    return demand.split_demand(
        demand.zone_hour_counts(Dataset(spark, data_dir).trips(), TRAINING_MONTHS)
    )


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the six model features from each scoring request and list any that are missing."""
    return features.scoring_features(
        Dataset(spark, data_dir).feature_rows("score_requests")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the model's features and label."""
    return diagnostics.feature_correlations(Dataset(spark, data_dir).demand())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and demand drift between the training months and the other months."""
    return diagnostics.feature_drift(Dataset(spark, data_dir).demand(ALL_MONTHS))


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training months and the scoring requests."""
    data = Dataset(spark, data_dir)
    return diagnostics.request_drift(data.demand(), data.feature_rows("score_requests"))


# Baseline models


def baseline_demand_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly error of the historical-mean baseline used to benchmark the model."""
    return evaluation.baseline_errors(
        demand.zone_hour_counts(Dataset(spark, data_dir).trips())
    )


def demand_factor_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit demand as the product of zone, hour-of-week and weather factors, and write the three factor tables."""
    demand_df = checkpoint(Dataset(spark, data_dir).demand())
    warehouse = Warehouse.at(spark, out_dir)
    factor_dfs = factors.fit_factors(demand_df)._asdict()
    saved_dfs = map_concurrently(
        spark,
        lambda name: write_stage(factor_dfs[name], warehouse.path(name)),
        factor_dfs,
    )
    return factors.expected_demand(demand_df, factors.Factors(*saved_dfs))


# Training


def train_demand_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train, evaluate and save the model, and return every demand row with its prediction and the test metrics."""
    data = Dataset(spark, data_dir)
    scored_df = training.train_and_save(
        data.demand(), _find_model_path(data, model_path), settings
    )
    return scored_df.select(*ZONE_HOUR, LABEL, "held_out", PREDICTION, "mae", "r2_pct")


def tune_demand_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare tree depths 4, 6 and 8 on the same holdout set, and save the best model as ``tuned_model``."""
    trials = tuning.tune_max_depth(Dataset(spark, data_dir).demand(), settings=settings)
    trials[0].predictor.save(spark, Warehouse.at(spark, out_dir).path("tuned_model"))
    return tuning.trial_report(trials)


def demand_feature_importance(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report feature importance and whether the weather features improve the model."""
    return importance.feature_importance(Dataset(spark, data_dir).demand(), settings)


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Retrain for each new month of data, and promote a model only if it outperforms the production model."""
    data = Dataset(spark, data_dir)
    registry = ModelRegistry(spark, _find_model_path(data, model_path, out_dir))
    registry.catch_up(data.trips(), data.pickup_weather(), settings)
    return registry.decisions()


# Scoring


def export_predicted_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Export actual and predicted historical demand as semicolon-delimited CSV with decimal commas."""
    data = Dataset(spark, data_dir)
    predictor = load_predictor(data, model_path, out_dir)
    return Warehouse.at(spark, out_dir).export_predictions(
        _demand_to_score(data), predictor
    )


def predict_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score the requests, deriving the weekday from each date, and quarantine those with an unparseable date."""
    data = Dataset(spark, data_dir)
    requests_df = data.feature_rows("score_requests")
    scored_df = load_predictor(data, model_path, out_dir).answer(requests_df)
    Warehouse.at(spark, out_dir).quarantine(
        invalid_date_requests(requests_df), "score_requests"
    )
    return scored_df


def predict_demand_ranges(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score the requests with 90% prediction intervals, for planning with a safety margin."""
    data = Dataset(spark, data_dir)
    predictor = load_predictor(data, model_path)
    split_df = demand.split_demand(
        _demand_to_score(data, ALL_MONTHS), seed=predictor.settings.seed
    )
    calibration_df = split_df.filter(
        split_df.held_out | demand.in_months("pickup_date", OTHER_MONTHS)
    )
    return ranges.with_prediction_intervals(
        predictor.answer(data.feature_rows("score_requests")),
        predictor.predict(calibration_df),
    )


def predict_scenarios(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score the scenarios using their explicit weekday, also returning predictions as integer trips per hour."""
    data = Dataset(spark, data_dir)
    scored_df = load_predictor(data, model_path).predict(
        data.feature_rows("score_scenarios"), whole=True
    )
    return scored_df.select("scenario_id", "day_of_week", PREDICTION, "whole_trips")


def forecast_all_zones(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Write a forecast for every zone in the training months and every later hour with weather data."""
    data = Dataset(spark, data_dir)
    grid_df = demand.forecast_grid(
        demand.zone_hour_counts(data.trips(), TRAINING_MONTHS), data.pickup_weather()
    )
    forecast_df = (
        load_predictor(data, model_path, out_dir)
        .predict(grid_df)
        .select(*ZONE_HOUR, "day_of_week", PREDICTION)
    )
    return write_stage(
        forecast_df, Warehouse.at(spark, out_dir).path("demand_forecast")
    )


def weather_what_if(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score every zone-hour under observed, dry and rainy weather to show the model's sensitivity to rain."""
    data = Dataset(spark, data_dir)
    scored_df = load_predictor(data, model_path).what_if(_demand_to_score(data))
    return scored_df.select(*ZONE_HOUR, LABEL, PREDICTION, *WEATHER_SCENARIOS)


def backtest_other_months(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Backtest the model outside the training months, since a random split overestimates its accuracy."""
    data = Dataset(spark, data_dir)
    scored_df = load_predictor(data, model_path).predict(
        _demand_to_score(data, OTHER_MONTHS)
    )
    return evaluation.with_monthly_errors(scored_df)


def model_versus_baseline(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compare the model with the historical-mean baseline for each out-of-sample month."""
    data = Dataset(spark, data_dir)
    baseline_df = evaluation.baseline_forecast(data.demand(ALL_MONTHS))
    return evaluation.skill_over_baseline(
        load_predictor(data, model_path).predict(baseline_df)
    )


def prediction_error_by_zone(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Report over- and under-prediction by zone and time of day."""
    data = Dataset(spark, data_dir)
    return evaluation.errors_by_zone(
        load_predictor(data, model_path).predict(_demand_to_score(data))
    )
