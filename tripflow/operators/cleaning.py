"""Trip validation rules and derived columns. None of these transformations shuffle."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnan, split

from tripflow.functions import ColumnOrName, as_column, clock
from tripflow.functions.categories import time_category, trip_category
from tripflow.functions.file_names import DEFAULT_YEAR, file_month, is_file_for_year
from tripflow.functions.text import join_matching_names
from tripflow.schemas import DROPOFF, PICKUP, TRIP_COLUMNS

# Longer trips are assumed to come from a meter that was left running.
MAX_TRIP_MINUTES = 300


def with_file_month(
    raw_trips: DataFrame, *extra_cols: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Select the six trip columns, ``extra_cols``, and ``month``, derived from the file name, not the pickup time."""
    return raw_trips.select(
        *TRIP_COLUMNS, file_month("source_file", year).alias("month"), *extra_cols
    )


def ingested_trips(raw_trips: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return all rows from the year's files, including invalid ones, with their file month."""
    return with_file_month(
        raw_trips.filter(is_file_for_year("source_file", year)), year=year
    )


def trip_seconds() -> Column:
    """Return the trip duration in whole wall-clock seconds."""
    return clock.seconds_between(PICKUP, DROPOFF)


def is_complete() -> Column:
    """Check that all six trip columns are non-null. NaN does not count as null."""
    return reduce(and_, (col(name).isNotNull() for name in TRIP_COLUMNS))


def _is_positive(column: ColumnOrName) -> Column:
    # Spark already orders NaN above zero, but Parquet statistics exclude NaN: a plain comparison would be
    # pushed down and could skip a row group whose only matching values are NaN.
    return (as_column(column) > 0) | isnan(column)


def _validation_rules(max_minutes: int) -> dict[str, Column]:
    return {
        "missing": is_complete(),
        "distance": _is_positive("trip_distance"),
        "fare": _is_positive("fare_amount"),
        "duration": trip_seconds().between(1, max_minutes * 60),
        "zone": (col("pulocationid") > 0) & (col("dolocationid") > 0),
    }


def is_valid(max_minutes: int = MAX_TRIP_MINUTES) -> Column:
    """Check that a trip is complete, has positive zone ids, distance and fare, and has a plausible duration."""
    return reduce(and_, _validation_rules(max_minutes).values())


def clean_trips(
    ingested_df: DataFrame, *extra_cols: str, max_minutes: int = MAX_TRIP_MINUTES
) -> DataFrame:
    """Return valid trips with duration in minutes, pickup hour and categories. Keeps duplicates and outlier dates."""
    pickup_hour = clock.hour_of(PICKUP)
    return ingested_df.filter(is_valid(max_minutes)).select(
        *TRIP_COLUMNS,
        "month",
        (trip_seconds() / 60).alias("trip_duration"),
        pickup_hour.alias("pickup_hour"),
        time_category(pickup_hour).alias("time_category"),
        trip_category("trip_distance").alias("trip_category"),
        *extra_cols,
    )


def valid_trips(raw_trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Apply ``clean_trips`` directly to raw rows, skipping the ingestion stage."""
    return clean_trips(with_file_month(raw_trips, *extra_cols), *extra_cols)


def rejected_trips(
    raw_trips: DataFrame, max_minutes: int = MAX_TRIP_MINUTES
) -> DataFrame:
    """Return invalid rows with every rule they violate. A null value violates only ``missing``."""
    violations = {
        name: ~condition for name, condition in _validation_rules(max_minutes).items()
    }
    return raw_trips.filter(~is_valid(max_minutes)).select(
        "source_file", *TRIP_COLUMNS, join_matching_names(violations).alias("reasons")
    )


def rejections_per_rule(rejected_df: DataFrame) -> DataFrame:
    """Count the rejected rows that violate each rule."""
    return (
        rejected_df.select(explode(split("reasons", ",")).alias("rule"))
        .groupBy("rule")
        .count()
    )
