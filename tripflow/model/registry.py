"""Monthly champion/challenger retraining, evaluated on holdout days that neither model was trained on."""

import datetime
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, sqrt

from tripflow.concurrency import map_concurrently
from tripflow.functions import clock
from tripflow.functions.numbers import mean_squared_error
from tripflow.model.features import FEATURES, LABEL, PREDICTION
from tripflow.model.predictor import DemandPredictor, resolve_model_path, saved_versions
from tripflow.model.settings import DEFAULT_SETTINGS, ModelSettings
from tripflow.model.training import fit_model
from tripflow.operators.demand import with_weather_and_weekday, zone_hour_counts_by
from tripflow.sources.local import create_local_dataframe
from tripflow.storage.files import Journal
from tripflow.storage.scratch import checkpoint

log = logging.getLogger(__name__)

HOLDOUT_DAYS = 7
# Fixed so that a candidate is identical whether it is fitted alone or as part of a backfill.
_TASK_SHARE = 1 / 4

_DECISION_SCHEMA = """
    landed_month STRING, training_rows BIGINT, unseen_from STRING, unseen_to STRING, unseen_rows BIGINT,
    candidate_rmse DOUBLE, champion_month STRING, champion_rmse DOUBLE, promoted BOOLEAN, serving_month STRING
"""


class _Candidate(NamedTuple):
    month: str
    predictor: DemandPredictor
    training_rows: int
    unseen: DataFrame
    unseen_from: datetime.date
    unseen_to: datetime.date


class ModelRegistry:
    """Tracks the serving model at a model path and its promotion history.

    The champion is the model that ``DemandPredictor.load`` finds at that path, regardless of how it was saved.
    Promotion saves the candidate to the same path, so every scoring job picks it up.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        self._spark = spark
        self._path = resolve_model_path(spark, model_path)
        self._decisions = Journal(spark, f"{self._path}/decisions")

    @property
    def serving_month(self) -> str | None:
        """The serving candidate's month, or None if there is no model or it was trained outside the registry."""
        promotion = self._last_promotion()
        return promotion and promotion["landed_month"]

    def decisions(self) -> DataFrame:
        """Return one row per landed month with both models' RMSE and the resulting serving month."""
        rows = [tuple(decision.values()) for decision in self._decisions]
        return create_local_dataframe(self._spark, rows, _DECISION_SCHEMA)

    def catch_up(
        self,
        cleaned_df: DataFrame,
        weather_df: DataFrame,
        settings: ModelSettings = DEFAULT_SETTINGS,
    ) -> None:
        """Evaluate a candidate for each unprocessed file month in ``cleaned_df``, in order, including late arrivals.

        Each candidate is trained on its own month and all previously processed months, holding out the last seven
        days of the latest one. The comparison excludes holdout days that the champion was trained on; if none remain,
        the champion is retained. Candidates are independent and are fitted concurrently.
        """
        processed_months = {entry["landed_month"] for entry in self._decisions}
        # If a run stopped between saving a model and logging its decision, recover it from the model's metadata.
        if (promotion := self._last_promotion()) and promotion[
            "landed_month"
        ] not in processed_months:
            self._decisions.append(promotion)
            processed_months.add(promotion["landed_month"])

        demand_df = checkpoint(
            with_weather_and_weekday(
                zone_hour_counts_by(cleaned_df, "month"), weather_df
            )
        )
        in_month_df = demand_df.filter(
            col("month") == clock.format_month("pickup_date")
        )
        last_days = dict(
            in_month_df.groupBy("month")
            .agg(F.max(clock.day_of("pickup_date")))
            .collect()
        )
        pending = sorted(last_days.keys() - processed_months)

        def fit_month(month: str) -> _Candidate:
            available = [
                other
                for other in last_days
                if other in processed_months or other <= month
            ]
            return _fit_candidate(
                demand_df,
                month,
                pending[pending.index(month) + 1 :],
                last_days[max(available)],
                settings,
            )

        champion = (
            DemandPredictor.load(self._spark, self._path)
            if saved_versions(self._spark, self._path)
            else None
        )
        for candidate in map_concurrently(self._spark, fit_month, pending):
            if self._decide(candidate, champion):
                champion = candidate.predictor

    def _last_promotion(self) -> dict | None:
        versions = saved_versions(self._spark, self._path)
        return versions[-1].get("decision") if versions else None

    def _decide(self, candidate: _Candidate, champion: DemandPredictor | None) -> bool:
        holdout_df = candidate.unseen
        if champion is not None:
            holdout_df = holdout_df.filter(
                ~col("pickup_date").isin(sorted(champion.training_days))
            )
        candidate_rmse = _rmse(candidate.predictor, holdout_df)
        champion_rmse = champion and _rmse(champion, holdout_df)
        is_better = champion is None or (
            candidate_rmse is not None and candidate_rmse < champion_rmse
        )
        promoted = candidate.training_rows > 0 and is_better
        decision = {
            "landed_month": candidate.month,
            "training_rows": candidate.training_rows,
            "unseen_from": candidate.unseen_from.isoformat(),
            "unseen_to": candidate.unseen_to.isoformat(),
            "unseen_rows": holdout_df.count(),
            "candidate_rmse": candidate_rmse,
            "champion_month": self.serving_month,
            "champion_rmse": champion_rmse,
            "promoted": promoted,
            "serving_month": candidate.month if promoted else self.serving_month,
        }
        if promoted:
            candidate.predictor.save(self._spark, self._path, decision=decision)
        self._decisions.append(decision)
        log.info("Retrained: %s", decision)
        return promoted


def _rmse(predictor: DemandPredictor, df: DataFrame) -> float | None:
    # Most zone-hours have one trip, so MAE would favour a model that always predicts one.
    return (
        predictor.predict(df)
        .agg(sqrt(mean_squared_error(LABEL, PREDICTION)))
        .first()[0]
    )


def _fit_candidate(
    demand_df: DataFrame,
    month: str,
    excluded_months: list[str],
    last_day: datetime.date,
    settings: ModelSettings,
) -> _Candidate:
    # Supplemental files have no file month, so fall back to the pickup month.
    is_available = ~coalesce("month", clock.format_month("pickup_date")).isin(
        excluded_months
    )
    available_df = checkpoint(
        demand_df.filter(is_available)
        .groupBy("pickup_date", *FEATURES)
        .agg(F.sum(LABEL).alias(LABEL))
    )
    day = clock.day_of("pickup_date")
    holdout_start = last_day - datetime.timedelta(days=HOLDOUT_DAYS - 1)
    train_df = available_df.filter(day < holdout_start)
    holdout_df = available_df.filter(day.between(holdout_start, last_day))
    predictor = fit_model(train_df, settings, _TASK_SHARE)
    return _Candidate(
        month, predictor, train_df.count(), holdout_df, holdout_start, last_day
    )
