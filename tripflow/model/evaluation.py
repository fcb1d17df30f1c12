"""Evaluation metrics for predictions. ``scored_df`` must contain ``total_demand`` and ``predicted_demand``."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit, sqrt, try_divide

from tripflow.functions import ColumnOrName, clock
from tripflow.functions.categories import time_category
from tripflow.functions.numbers import (
    mean_absolute_error,
    mean_squared_error,
    r2_percent,
)
from tripflow.model.features import LABEL, PREDICTION
from tripflow.operators.demand import TRAINING_MONTHS, in_months
from tripflow.operators.joins import broadcast_if_small
from tripflow.schemas import ZONE_HOUR
from tripflow.storage.scratch import checkpoint

BASELINE = "baseline_demand"


def evaluate(scored_df: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Compute ``demand_rows``, ``mae`` and ``r2_pct``, per group or over all rows."""
    return scored_df.groupBy(*group_cols).agg(
        count("*").alias("demand_rows"),
        mean_absolute_error(LABEL, PREDICTION).alias("mae"),
        r2_percent(LABEL, PREDICTION).alias("r2_pct"),
    )


def with_monthly_errors(scored_df: DataFrame) -> DataFrame:
    """Return each scored zone-hour with the ``mae`` and ``r2_pct`` of its pickup month."""
    with_month_df = checkpoint(
        scored_df.select(*ZONE_HOUR, LABEL, PREDICTION, _pickup_month())
    )
    return with_month_df.join(
        broadcast_if_small(evaluate(with_month_df, "pickup_month")), "pickup_month"
    ).drop("pickup_month", "demand_rows")


def errors_by_zone(scored_df: DataFrame) -> DataFrame:
    """Compute actual and predicted totals, ``mae`` and ``rmse`` per zone and time of day."""
    return scored_df.groupBy(
        "location_id", time_category("pickup_hour").alias("time_category")
    ).agg(
        count("*").alias("demand_rows"),
        F.sum(LABEL).alias("actual_total"),
        F.sum(PREDICTION).alias("predicted_total"),
        mean_absolute_error(LABEL, PREDICTION).alias("mae"),
        sqrt(mean_squared_error(LABEL, PREDICTION)).alias("rmse"),
    )


def baseline_forecast(
    demand: DataFrame, history_months: Collection[int] = TRAINING_MONTHS
) -> DataFrame:
    """Return the zone-hours outside ``history_months`` with a ``baseline_demand`` based on historical means.

    The baseline is the mean for the same zone, weekday and hour. It falls back to the zone mean, then the
    overall mean, then zero if there is no history.
    """
    slot_keys = ["location_id", "day_of_week", "pickup_hour"]
    df = checkpoint(demand).withColumn("day_of_week", clock.day_of_week("pickup_date"))
    is_history = in_months("pickup_date", history_months)
    history = df.filter(is_history)

    overall_mean = history.agg(avg(LABEL)).scalar()
    return (
        df.filter(~is_history)
        .join(
            history.groupBy(*slot_keys).agg(avg(LABEL).alias("slot_mean")),
            slot_keys,
            "left",
        )
        .join(
            history.groupBy("location_id").agg(avg(LABEL).alias("zone_mean")),
            "location_id",
            "left",
        )
        .withColumn(
            BASELINE, coalesce("slot_mean", "zone_mean", overall_mean, lit(0.0))
        )
        .drop("slot_mean", "zone_mean")
    )


def baseline_errors(
    demand: DataFrame, history_months: Collection[int] = TRAINING_MONTHS
) -> DataFrame:
    """Evaluate ``baseline_forecast`` per pickup month."""
    return evaluate(
        baseline_forecast(demand, history_months).withColumnRenamed(
            BASELINE, PREDICTION
        ),
        _pickup_month(),
    )


def skill_over_baseline(scored_df: DataFrame) -> DataFrame:
    """Compare model and baseline errors per pickup month. Input rows must have both predictions.

    ``skill`` is the relative reduction in MSE from the baseline; a negative value means the model is worse.
    """
    model_mse = mean_squared_error(LABEL, PREDICTION)
    baseline_mse = mean_squared_error(LABEL, BASELINE)
    return scored_df.groupBy(_pickup_month()).agg(
        count("*").alias("demand_rows"),
        mean_absolute_error(LABEL, PREDICTION).alias("model_mae"),
        mean_absolute_error(LABEL, BASELINE).alias("baseline_mae"),
        sqrt(model_mse).alias("model_rmse"),
        sqrt(baseline_mse).alias("baseline_rmse"),
        (1 - try_divide(model_mse, baseline_mse)).alias("skill"),
    )


def _pickup_month() -> Column:
    return clock.format_month("pickup_date").alias("pickup_month")
