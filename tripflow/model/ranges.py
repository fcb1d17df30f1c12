"""Prediction intervals calibrated on the model's held-out residuals.

This is split conformal prediction. The standard deviation of a count is roughly the square root of its mean,
so residuals are normalized by that scale and busier zones get wider intervals. Like the model, the intervals
apply only to zone-hours with at least one trip.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, sqrt, when

from tripflow.model.features import LABEL, PREDICTION

_QUANTILE_RELATIVE_ERROR = 0.001


def with_prediction_intervals(
    scored_df: DataFrame, calibration_df: DataFrame, coverage: float = 0.9
) -> DataFrame:
    """Add ``low_demand`` and ``high_demand``, the bounds of a prediction interval with the target ``coverage``.

    ``calibration_df`` holds labeled rows that the same model scored but was not trained on. It should include
    later months, since residuals from a random split alone give intervals that are too narrow for future data.
    If it is empty, both bounds are null.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"coverage must lie between 0 and 1, not at {coverage}")
    residuals = calibration_df.select(
        ((col(LABEL) - col(PREDICTION)) / _residual_scale()).alias("error")
    )
    tail_prob = (1 - coverage) / 2
    low, high = residuals.approxQuantile(
        "error", [tail_prob, 1 - tail_prob], _QUANTILE_RELATIVE_ERROR
    ) or (None, None)

    def compute_bound(residual: float | None) -> Column:
        demand = col(PREDICTION) + lit(residual) * _residual_scale()
        return when(demand < 0, 0.0).otherwise(demand)

    return scored_df.withColumns(
        {"low_demand": compute_bound(low), "high_demand": compute_bound(high)}
    )


def _residual_scale() -> Column:
    return sqrt(greatest(PREDICTION, lit(1.0)))
