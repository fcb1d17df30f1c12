"""Trip totals for exports and dashboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    desc,
    grouping,
    zeroifnull,
)

from tripflow.functions import clock
from tripflow.functions.categories import time_category
from tripflow.functions.numbers import finite_or_null
from tripflow.operators.star import location_match_counts
from tripflow.schemas import PICKUP


def time_category_counts(trips: DataFrame) -> DataFrame:
    """Count trips per time-of-day category."""
    return trips.groupBy(time_category("pickup_hour").alias("time_category")).count()


def trips_per_zone(trips: DataFrame, count_col: str | None = None) -> DataFrame:
    """Count trips per pickup zone, ordered by zone id, including zones missing from the lookup.

    For pre-aggregated input, ``count_col`` names the column holding each row's trip count.
    """
    return (
        trips.groupBy("pulocationid")
        .agg(_trip_count(count_col).alias("total_trip"))
        .orderBy("pulocationid")
    )


def trips_per_borough(
    trips: DataFrame, locations: DataFrame, count_col: str | None = None
) -> DataFrame:
    """Count trips per pickup borough, busiest first. Unmatched zones are dropped; null boroughs form one group."""
    per_zone = trips.groupBy(col("pulocationid").alias("location_id")).agg(
        _trip_count(count_col).alias("count")
    )
    return _sum_by_borough(per_zone, locations).orderBy(
        desc("total_trip"), asc_nulls_last("borough")
    )


def daily_trips_per_borough(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the ``trips_per_borough`` counts for each ``pickup_date``."""
    per_zone = trips.groupBy(
        clock.day_of(PICKUP).alias("day"), col("pulocationid").alias("location_id")
    )
    daily_counts = per_zone.count().withColumn("pickup_date", clock.date_text("day"))
    return _sum_by_borough(daily_counts, locations, "pickup_date")


def _trip_count(count_col: str | None) -> Column:
    return F.sum(count_col) if count_col else count("*")


def _sum_by_borough(
    per_zone: DataFrame, locations: DataFrame, *extra_keys: str
) -> DataFrame:
    return (
        per_zone.join(location_match_counts(locations, "borough"), "location_id")
        .groupBy(*extra_keys, "borough")
        .agg(F.sum(col("count") * col("lookup_rows")).alias("total_trip"))
    )


def trip_totals_by_all_levels(trips: DataFrame) -> DataFrame:
    """Compute totals for all 16 grouping sets of month, pickup zone, time of day and distance category.

    ``grouped_by`` has a 1 for each dimension that a row is grouped by. Trips are pre-aggregated to the finest
    grain first, because the cube would otherwise expand every trip into 16 rows.
    """
    dimensions = ["pickup_month", "pulocationid", "time_category", "trip_category"]
    base_totals = trips.groupBy(
        clock.month_start(PICKUP).alias("pickup_month"),
        "pulocationid",
        time_category("pickup_hour").alias("time_category"),
        "trip_category",
    ).agg(
        count("*").alias("trips"),
        F.sum(finite_or_null("fare_amount")).alias("fare"),
        F.sum(finite_or_null("trip_distance")).alias("distance"),
        F.sum("trip_duration").alias("minutes"),
    )
    cube = base_totals.withColumn(
        "pickup_month", clock.format_month("pickup_month")
    ).cube(*dimensions)
    return cube.agg(
        concat(*((1 - grouping(name)).cast("string") for name in dimensions)).alias(
            "grouped_by"
        ),
        F.sum("trips").alias("trips"),
        zeroifnull(F.sum("fare")).alias("total_fare"),
        zeroifnull(F.sum("distance")).alias("total_distance"),
        (F.sum("minutes") / F.sum("trips")).alias("mean_duration"),
    ).select(
        "grouped_by",
        *dimensions,
        "trips",
        "total_fare",
        "total_distance",
        "mean_duration"
    )
