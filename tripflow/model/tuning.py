"""Hyperparameter tuning of tree depth by holdout error."""

import math
from collections.abc import Collection
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tripflow.concurrency import map_concurrently
from tripflow.model.evaluation import evaluate
from tripflow.model.features import LABEL, PREDICTION
from tripflow.model.predictor import DemandPredictor
from tripflow.model.settings import DEFAULT_SETTINGS, ModelSettings
from tripflow.model.training import fit_model
from tripflow.operators.demand import split_demand
from tripflow.schemas import ZONE_HOUR
from tripflow.storage.scratch import checkpoint

DEPTHS = (4, 6, 8)


class Trial(NamedTuple):
    """A fitted candidate with its holdout predictions and MAE, which is None if the holdout set is empty."""

    predictor: DemandPredictor
    held_out: DataFrame
    mae: float | None


def tune_max_depth(
    demand_df: DataFrame,
    depths: Collection[int] = DEPTHS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> list[Trial]:
    """Fit one model per depth concurrently on the same training set. Return trials by ascending MAE, then depth."""
    split_df = checkpoint(split_demand(demand_df, seed=settings.seed))

    def run_trial(depth: int) -> Trial:
        predictor = fit_model(
            split_df.filter(~col("held_out")), replace(settings, max_depth=depth)
        )
        scored_df = checkpoint(predictor.predict(split_df.filter("held_out")))
        return Trial(predictor, scored_df, evaluate(scored_df).first().mae)

    trials = map_concurrently(split_df.sparkSession, run_trial, sorted(depths))
    return sorted(
        trials, key=lambda trial: math.inf if trial.mae is None else trial.mae
    )


def trial_report(trials: list[Trial]) -> DataFrame:
    """Return each trial's holdout predictions with its depth and MAE; ``chosen`` flags the first trial's rows."""
    reports = (
        trial.held_out.select(
            lit(trial.predictor.settings.max_depth).cast("long").alias("max_depth"),
            *ZONE_HOUR,
            LABEL,
            PREDICTION,
            lit(trial.mae).cast("double").alias("mae"),
            lit(trial is trials[0]).alias("chosen"),
        )
        for trial in trials
    )
    return reduce(DataFrame.unionByName, reports)
