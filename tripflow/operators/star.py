"""Dimension and fact tables of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tripflow.functions import clock
from tripflow.functions.categories import time_category
from tripflow.functions.text import missing_to_null
from tripflow.operators.ordering import with_hour_index
from tripflow.schemas import HOUR, MEASURES, PICKUP, STAR
from tripflow.storage.scratch import checkpoint


def trips_per_hour(trips: DataFrame, *extra_keys: str) -> DataFrame:
    """Count trips by ``pickup_date``, ``pickup_hour`` and any ``extra_keys``."""
    # Format an aggregate, not the grouping key, or Spark would push later date filters and joins down to each trip.
    pickup_date = clock.date_text(F.min(PICKUP)).alias("pickup_date")
    return (
        trips.groupBy(clock.day_of(PICKUP), "pickup_hour", *extra_keys)
        .agg(pickup_date, count("*").alias("trips"))
        .select(*HOUR, *extra_keys, "trips")
    )


def dim_time(hours: DataFrame, *leading_cols: str, after_id: int = 0) -> DataFrame:
    """Build the time dimension from distinct hours, numbered from ``after_id + 1`` by ``leading_cols``, then time."""
    return with_hour_index(
        hours.select(*HOUR, *leading_cols), "number", *leading_cols
    ).select(
        (col("number") + after_id).alias("time_id"),
        *HOUR,
        time_category("pickup_hour").alias("time_category"),
        *leading_cols,
    )


def dim_location(zones: DataFrame) -> DataFrame:
    """Build the location dimension from the zone lookup, preserving duplicate rows, duplicate ids and null ids."""
    return zones.select(
        col("locationid").cast("long").alias("location_id"),
        missing_to_null("borough").alias("borough"),
        missing_to_null("zone").alias("zone_name"),
        missing_to_null("service_zone").alias("service_zone"),
    )


def fact_weather(enriched: DataFrame) -> DataFrame:
    """Build the weather fact for every hour that has a trip. Hours without a reading have null measures."""
    hours = trips_per_hour(enriched, *MEASURES).withColumnRenamed(
        "temperature_2m", "temperature"
    )
    return hours.select(*STAR["fact_weather"].names)


def fact_taxi_trip(
    trips: DataFrame, *extra_cols: str, dated_in: str | None = None
) -> DataFrame:
    """Build the trip fact from valid trips, with date and hour keys, duration, distance category and ``extra_cols``.

    ``dated_in`` optionally names a column that already holds the formatted pickup date.
    """
    with_date = trips.withColumn(
        "pickup_date", col(dated_in) if dated_in else clock.date_text(PICKUP)
    )
    return with_date.select(*STAR["fact_taxi_trip"].names, *extra_cols)


def zone_hours(enriched: DataFrame) -> DataFrame:
    """Count trips by file month, hour and zone, with hourly weather. Downstream stages need no other trip data."""
    return trips_per_hour(enriched, "month", "pulocationid", *MEASURES)


def hourly_tables(counts: DataFrame) -> dict[str, DataFrame]:
    """Build the time dimension and weather fact, keyed by table name, in one pass over the ``zone_hours`` counts."""
    readings = checkpoint(counts.select(*HOUR, *MEASURES).distinct())
    return {
        "dim_time": dim_time(readings.select(*HOUR).distinct()),
        "fact_weather": readings.toDF(*STAR["fact_weather"].names),
    }


def location_match_counts(locations: DataFrame, *attributes: str) -> DataFrame:
    """Count ``lookup_rows`` by zone and ``attributes`` in a dimension keyed by ``location_id`` or ``pulocationid``.

    A trip counts once per matching lookup row. Multiplying by ``lookup_rows`` gives the same totals as joining
    the dimension directly, without the join fan-out.
    """
    key = (
        "location_id"
        if "location_id" in map(str.lower, locations.columns)
        else "pulocationid"
    )
    return locations.groupBy(col(key).alias("location_id"), *attributes).agg(
        count("*").alias("lookup_rows")
    )
