"""Tests for splitting, fitting, saving, tuning and promoting demand models. Small models keep these tests fast."""

import json
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.comparing import assert_rows_equal, assert_tables_equal
from tests.samples import (
    SMALL_MODEL,
    at,
    cleaned,
    make_score_request,
    make_trip,
    write_dataset,
)
from tests.stopping import inject_failure
from tripflow.model.evaluation import evaluate
from tripflow.model.features import FEATURES, LABEL, PREDICTION
from tripflow.model.importance import feature_importance
from tripflow.model.predictor import MODEL_PATH_CONFIG_KEY, DemandPredictor
from tripflow.model.registry import ModelRegistry
from tripflow.model.settings import ModelSettings
from tripflow.model.training import (
    FIT_TASKS_CONFIG_KEY,
    fit_model,
    get_fit_parallelism,
    train_and_save,
)
from tripflow.operators.demand import split_demand
from tripflow.plans import modelling
from tripflow.schemas import ZONE_HOUR
from tripflow.sources.local import create_local_dataframe
from tripflow.storage.files import Journal


def test_split_holds_out_20_percent_per_date_hour_zone_and_label(spark, city):
    split = (
        modelling.demand_split(spark, city.folder)
        .withColumn("everything", lit(0))
        .toPandas()
    )
    for column in ("everything", *ZONE_HOUR, LABEL):
        groups = split.groupby(column).held_out.agg(["sum", "size"])
        assert (
            (groups["sum"] - groups["size"] / 5).abs()
            <= 1 + 2 * np.sqrt(groups["size"])
        ).all()


def test_split_depends_on_seed_but_not_partitioning(city):
    demand = city.demand()
    assert_tables_equal(split_demand(demand.repartition(5)), split_demand(demand))
    assert not split_demand(demand, seed=1).exceptAll(split_demand(demand)).isEmpty()


def test_training_reports_holdout_metrics(spark, awkward, tmp_path):
    scored = modelling.train_demand_model(
        spark, awkward.folder, str(tmp_path), SMALL_MODEL
    ).toPandas()
    holdout = scored[scored.held_out]
    residuals = holdout[LABEL] - holdout[PREDICTION]
    assert (
        len(scored) == awkward.demand().count()
        and np.isfinite(scored[PREDICTION]).all()
    )
    np.testing.assert_allclose(scored.mae, residuals.abs().mean())
    np.testing.assert_allclose(
        scored.r2_pct, 100 * (1 - (residuals**2).mean() / holdout[LABEL].var(ddof=0))
    )
    (metrics_file,) = tmp_path.glob("*/held_out_errors.json")
    assert json.loads(metrics_file.read_text()) == {
        "demand_rows": len(holdout),
        "mae": scored.mae[0],
        "r2_pct": scored.r2_pct[0],
    }


def test_model_is_independent_of_holdout_labels_and_partitioning(
    city, predictor, tmp_path
):
    corrupted = split_demand(city.demand()).withColumn(
        LABEL, when(col("held_out"), 10**6).otherwise(col(LABEL))
    )
    scored = train_and_save(
        corrupted.drop("held_out").repartition(5), str(tmp_path), SMALL_MODEL
    )
    assert_tables_equal(
        scored.select(*ZONE_HOUR, PREDICTION),
        predictor.predict(city.demand()).select(*ZONE_HOUR, PREDICTION),
    )


def test_second_tree_corrects_residuals_scaled_by_learning_rate(spark):
    df = create_local_dataframe(
        spark,
        [(0, 0, 0), (0, 1, 2), (1, 0, 20), (1, 1, 22)],
        f"strong INT, weak INT, {LABEL} INT",
    )
    stump_settings = ModelSettings(
        trees=2, max_depth=1, learning_rate=0.1, features=("strong", "weak")
    )
    # The first stump predicts 1 and 21, leaving an absolute residual of 1 on every row.
    expected = [(0, 0.9), (2, 1.1), (20, 20.9), (22, 21.1)]
    assert_rows_equal(
        fit_model(df, stump_settings).predict(df).select(LABEL, PREDICTION), expected
    )


def test_r_squared_is_null_for_constant_label(spark):
    scored = create_local_dataframe(
        spark, [(3, 2.0), (3, 5.0)], f"{LABEL} BIGINT, {PREDICTION} DOUBLE"
    )
    assert_rows_equal(evaluate(scored), [(2, 1.5, None)])


def test_model_predicts_zero_when_training_set_is_empty(empty, awkward):
    scored = fit_model(empty.demand(), SMALL_MODEL).predict(awkward.demand())
    assert_rows_equal(scored.select(PREDICTION).distinct(), [(0.0,)])


def test_save_replaces_existing_model_atomically(spark, awkward, predictor, tmp_path):
    path, demand = str(tmp_path), awkward.demand()
    (tmp_path / "notes.txt").write_text("kept")
    predictor.save(spark, path)
    new_model = fit_model(demand, replace(SMALL_MODEL, trees=2))

    with inject_failure(Journal, "append"):
        new_model.save(spark, path)
    assert_tables_equal(
        DemandPredictor.load(spark, path).predict(demand), predictor.predict(demand)
    )

    new_model.save(spark, path)
    reloaded = DemandPredictor.load(spark, path)
    assert reloaded.settings == new_model.settings
    assert_tables_equal(reloaded.predict(demand), new_model.predict(demand))
    assert (tmp_path / "notes.txt").read_text() == "kept"


@pytest.mark.parametrize("dataset", ["city", "awkward"], indirect=True)
def test_tuning_saves_model_with_lowest_mae(spark, dataset, tmp_path):
    report = modelling.tune_demand_model(
        spark, dataset.folder, str(tmp_path), SMALL_MODEL
    )
    report_pdf = report.toPandas()
    holdout = split_demand(dataset.demand()).where("held_out")
    mae_by_depth = (
        (report_pdf[LABEL] - report_pdf[PREDICTION])
        .abs()
        .groupby(report_pdf.max_depth)
        .mean()
    )
    assert report_pdf.max_depth.value_counts().to_dict() == dict.fromkeys(
        [4, 6, 8], holdout.count()
    )
    np.testing.assert_allclose(report_pdf.mae, mae_by_depth[report_pdf.max_depth])
    assert (report_pdf.chosen == (report_pdf.max_depth == mae_by_depth.idxmin())).all()

    saved_model = DemandPredictor.load(spark, str(tmp_path / "tuned_model"))
    assert saved_model.settings == replace(SMALL_MODEL, max_depth=mae_by_depth.idxmin())
    columns = [*ZONE_HOUR, PREDICTION]
    assert_tables_equal(
        saved_model.predict(holdout).select(*columns),
        report.where("chosen").select(*columns),
    )


@pytest.mark.parametrize("trips_per_millimetre", [0, 6])
def test_feature_importance_identifies_informative_features(
    spark, trips_per_millimetre
):
    rng, rows = np.random.default_rng(3), []
    for hour_offset in range(24 * 28):
        time = at("2025-01-06") + timedelta(hours=hour_offset)
        rain = int(rng.integers(3))
        for zone in range(1, 6):
            trip_count = 5 * zone + trips_per_millimetre * rain + int(rng.integers(2))
            rows.append(
                (
                    time.date().isoformat(),
                    time.hour,
                    zone,
                    4.0,
                    rain,
                    0.0,
                    time.weekday(),
                    trip_count,
                )
            )
    schema = ", ".join(
        [
            "pickup_date STRING",
            *(f"{name} DOUBLE" for name in FEATURES),
            f"{LABEL} BIGINT",
        ]
    )

    report = (
        feature_importance(create_local_dataframe(spark, rows, schema), SMALL_MODEL)
        .toPandas()
        .set_index("feature")
    )
    weather_features = (
        {"precipitation", "all_weather"} if trips_per_millimetre else set()
    )
    assert set(report.index[report.pays_off]) == {"location_id"} | weather_features
    assert report.index[0] == "location_id"
    assert report.gain_share[list(FEATURES)].sum() == pytest.approx(1)


def test_weather_importance_equals_mae_increase_without_weather_features(
    spark, awkward, tmp_path
):
    def compute_holdout_mae(features) -> float:
        return (
            train_and_save(
                awkward.demand(), str(tmp_path), replace(SMALL_MODEL, features=features)
            )
            .first()
            .mae
        )

    report = modelling.demand_feature_importance(spark, awkward.folder, SMALL_MODEL)
    baseline_mae = compute_holdout_mae(FEATURES)
    ablated_mae = compute_holdout_mae(("pickup_hour", "location_id", "day_of_week"))
    assert_rows_equal(
        report.select("feature", "mae_with"),
        [(name, baseline_mae) for name in (*FEATURES, "all_weather")],
    )
    assert_rows_equal(
        report.where("feature = 'all_weather'").select("mae_increase"),
        [(ablated_mae - baseline_mae,)],
    )


def make_monthly_trips(month: str, per_day: int, last_week_per_day: int) -> list[dict]:
    daily_counts = {
        day: per_day if day <= 14 else last_week_per_day for day in range(1, 22)
    }
    return [
        make_trip(f"{month}-{day:02d} 08:10", month=month)
        for day, count in daily_counts.items()
        for _ in range(count)
    ]


def test_candidate_is_promoted_only_if_it_outperforms_champion(spark, tmp_path):
    model_path = str(tmp_path / "model")

    def retrain(raw_trips: list[dict]):
        data_dir = write_dataset(
            tmp_path / "in", raw_trips=raw_trips, score_requests=[make_score_request(1)]
        )
        return modelling.retrain_and_promote(
            spark, data_dir, model_path=model_path, settings=SMALL_MODEL
        )

    def get_served_prediction() -> float:
        return modelling.predict_demand(
            spark, str(tmp_path / "in"), str(tmp_path)
        ).first()[PREDICTION]

    # A temporary demand spike biases February's model. In March the increase is sustained.
    raw_trips = make_monthly_trips("2025-01", 2, 2) + make_monthly_trips(
        "2025-02", 9, 2
    )
    retrain(raw_trips)
    raw_trips += make_monthly_trips("2025-03", 9, 9)
    with inject_failure(Journal, "append"):
        retrain(raw_trips)
    assert get_served_prediction() == pytest.approx(2)

    with inject_failure(Journal, "append", call=2):
        retrain(raw_trips)
    assert_rows_equal(
        retrain(raw_trips).select(
            "landed_month", "training_rows", "unseen_from", "promoted", "serving_month"
        ),
        [
            ("2025-01", 14, "2025-01-15", True, "2025-01"),
            ("2025-02", 35, "2025-02-15", False, "2025-01"),
            ("2025-03", 56, "2025-03-15", True, "2025-03"),
        ],
    )
    assert get_served_prediction() == pytest.approx(5.5)


def test_late_arriving_month_triggers_retraining(spark, empty, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    march_trips = make_monthly_trips("2025-03", 2, 9)
    for trips in (march_trips, march_trips + make_monthly_trips("2025-02", 9, 9)):
        registry.catch_up(cleaned(spark, trips), empty.pickup_weather(), SMALL_MODEL)
    decisions = registry.decisions().select(
        "landed_month", "training_rows", "unseen_from", "promoted"
    )
    assert_rows_equal(
        decisions,
        [("2025-03", 14, "2025-03-15", True), ("2025-02", 35, "2025-03-15", True)],
    )


def test_existing_model_is_champion_and_is_not_evaluated_on_its_training_data(
    spark, spark_settings, tmp_path
):
    spark_settings({MODEL_PATH_CONFIG_KEY: str(tmp_path / "model")})
    data_dir = write_dataset(
        tmp_path / "in",
        raw_trips=make_monthly_trips("2025-03", 2, 2)
        + make_monthly_trips("2025-04", 9, 2),
    )
    holdout = modelling.train_demand_model(spark, data_dir, settings=SMALL_MODEL).where(
        "held_out"
    )
    march_holdout_count = holdout.where("pickup_date >= '2025-03-15'").count()
    decisions = modelling.retrain_and_promote(spark, data_dir, settings=SMALL_MODEL)
    assert_rows_equal(
        decisions.select("landed_month", "unseen_rows", "promoted", "serving_month"),
        [("2025-03", march_holdout_count, False, None), ("2025-04", 7, False, None)],
    )


def test_fit_parallelism_is_configurable(spark, spark_settings):
    spark_settings({FIT_TASKS_CONFIG_KEY: "11"})
    assert get_fit_parallelism(spark) == 11


def test_promotion_decisions_match_recorded_rmse(spark, dataset, tmp_path):
    serving_month = None
    for row in sorted(
        modelling.retrain_and_promote(
            spark, dataset.folder, None, str(tmp_path), SMALL_MODEL
        ).collect()
    ):
        assert row.champion_month == serving_month and row.unseen_rows > 0
        assert row.promoted == (
            row.training_rows > 0
            and (serving_month is None or row.candidate_rmse < row.champion_rmse)
        )
        serving_month = row.landed_month if row.promoted else serving_month
        assert row.serving_month == serving_month
    assert (serving_month is None) == dataset.trips().isEmpty()
