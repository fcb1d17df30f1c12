"""Fare percentiles and outlier detection."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    element_at,
    explode,
    length,
    lit,
    log2,
    percentile_approx,
    sequence,
    size,
    transform,
    try_divide,
    var_pop,
    zeroifnull,
)

from tripflow.functions import nested_literal
from tripflow.functions.numbers import is_finite
from tripflow.schemas import TRIP_COLUMNS
from tripflow.storage.scratch import checkpoint

_FARE_PERCENTILES = {"fare_p50": 0.5, "fare_p90": 0.9, "fare_p99": 0.99}
# Prevents rounding error from removing a value that lies exactly on the threshold.
_ROUNDING_TOLERANCE = 1 + 1e-12
# Base-2 exponent step between scale factors. Values are scaled so that squaring an extreme fare cannot overflow.
_UNIT_STEP = 100


def zone_fare_percentiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of finite fares per pickup zone and distance category.

    Each result is an observed fare with a rank error of at most the group size divided by ``accuracy``. Each task
    shuffles one sketch per group, in a single aggregation.
    """
    percentiles = percentile_approx(
        "fare_amount", list(_FARE_PERCENTILES.values()), accuracy
    )
    return (
        trips.where(is_finite("fare_amount"))
        .groupBy(col("pulocationid").alias("location_id"), "trip_category")
        .agg(
            F.count("*").alias("trips"),
            *(percentiles[i].alias(name) for i, name in enumerate(_FARE_PERCENTILES)),
        )
    )


class _InlierBounds(NamedTuple):
    """Inclusive fare-per-mile bounds for a category after one iteration of sigma clipping."""

    low: float
    high: float


def flag_fare_outliers(trips: DataFrame, num_stddevs: float = 4.0) -> DataFrame:
    """Return trips whose fare per mile is an outlier for their distance category, using iterative sigma clipping.

    Each iteration removes values more than ``num_stddevs`` standard deviations from the mean of the remaining values,
    until none are removed; ``removed_in_round`` is the 1-based iteration. Each iteration scans a fare-per-mile
    histogram once, so the trips are scanned twice regardless of the number of iterations.
    """
    fares_df = trips.select(
        *TRIP_COLUMNS,
        "trip_category",
        try_divide("fare_amount", "trip_distance").alias("fare_per_mile"),
    ).where(
        is_finite("fare_amount")
        & is_finite("trip_distance")
        & is_finite("fare_per_mile")
    )
    histogram_df = checkpoint(_weighted_histogram(fares_df))

    bounds_by_category: dict[str, list[_InlierBounds]] = {}
    while next_bounds := _compute_next_bounds(
        histogram_df.where(~_is_outlier(bounds_by_category)), num_stddevs
    ):
        for category, bounds in next_bounds.items():
            bounds_by_category.setdefault(category, []).append(bounds)

    # The intervals are nested, so the number that contain a value equals the number of iterations it passed.
    iterations_passed = size(
        F.filter(_lookup_category_bounds(bounds_by_category), _is_within_bounds)
    )
    return fares_df.where(_is_outlier(bounds_by_category)).withColumn(
        "removed_in_round", (iterations_passed + 1).cast("long")
    )


def _weighted_histogram(fares_df: DataFrame) -> DataFrame:
    """Build a fare-per-mile histogram per category, with a scale factor (``unit``) and a trip count (``weight``).

    Spark has no weighted variance, so counts are decomposed into powers of two, giving a few equal-weight groups.
    """
    count = col("count")
    exponent = zeroifnull(log2("fare_per_mile"))
    powers = transform(
        sequence(lit(0), length(F.bin(count)) - 1),
        lambda bit: F.pow(2, bit).cast("long"),
    )
    return (
        fares_df.groupBy("trip_category", "fare_per_mile")
        .count()
        .withColumn("unit", F.pow(2, (exponent / _UNIT_STEP).cast("int") * _UNIT_STEP))
        .withColumn(
            "weight",
            explode(F.filter(powers, lambda power: count.bitwiseAND(power) > 0)),
        )
        .drop("count")
    )


def _compute_next_bounds(
    histogram_df: DataFrame, num_stddevs: float
) -> dict[str, _InlierBounds]:
    """Compute tighter bounds for each of the three categories that still contains outliers.

    Each category's group moments, at most 21 scale factors times 63 weights, are pooled on the driver.
    """
    value = col("fare_per_mile")
    scaled_value = col("fare_per_mile") / col("unit")
    moments_df = histogram_df.groupBy("trip_category", "unit", "weight").agg(
        F.sum("weight").alias("trips"),
        avg(scaled_value).alias("mean"),
        var_pop(scaled_value).alias("variance"),
        F.min(value).alias("least"),
        F.max(value).alias("most"),
    )
    next_bounds = {}
    for category, groups in moments_df.toPandas().groupby("trip_category"):
        min_value = float(groups["least"].min())
        max_value = float(groups["most"].max())
        unit = float(groups["unit"].max())
        scale = groups["unit"] / unit
        scaled_mean = np.average(groups["mean"] * scale, weights=groups["trips"])
        squared_deviations = (
            groups["variance"] * scale**2 + (groups["mean"] * scale - scaled_mean) ** 2
        )
        scaled_stddev = np.sqrt(np.average(squared_deviations, weights=groups["trips"]))
        mean = float(scaled_mean) * unit
        margin = num_stddevs * float(scaled_stddev) * _ROUNDING_TOLERANCE * unit
        bounds = _InlierBounds(
            max(min_value, mean - margin), min(max_value, mean + margin)
        )
        if min_value < max_value and bounds != (min_value, max_value):
            next_bounds[category] = bounds
    return next_bounds


def _lookup_category_bounds(
    bounds_by_category: dict[str, list[_InlierBounds]],
) -> Column:
    as_structs = {
        category: [bounds._asdict() for bounds in history]
        for category, history in bounds_by_category.items()
    }
    return nested_literal(
        as_structs, "MAP<STRING, ARRAY<STRUCT<low: DOUBLE, high: DOUBLE>>>"
    )[col("trip_category")]


def _is_within_bounds(band: Column) -> Column:
    return col("fare_per_mile").between(band["low"], band["high"])


def _is_outlier(bounds_by_category: dict[str, list[_InlierBounds]]) -> Column:
    return _is_within_bounds(
        element_at(_lookup_category_bounds(bounds_by_category), -1)
    ).eqNullSafe(False)
