"""Deduplicate hourly weather readings from overlapping payloads and join them to trips."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from tripflow.functions import clock
from tripflow.operators.joins import MAX_BROADCAST_BYTES, broadcast_if_small
from tripflow.schemas import MEASURES, PICKUP, WEATHER_HOUR

# Sort key that orders readings for the same hour from oldest to newest.
RECENCY_ORDER = ("fetched_at", "file_name", "payload_id", "position")


def newest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each hour. Nulls are not filled from older readings."""
    return _deduplicate_by_hour(readings, F.max)


def earliest_readings(readings: DataFrame) -> DataFrame:
    """Return the earliest reported reading for each hour."""
    return _deduplicate_by_hour(readings, F.min)


def _deduplicate_by_hour(
    readings: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    value_cols = [
        name for name in readings.columns if name not in (*WEATHER_HOUR, *RECENCY_ORDER)
    ]
    deduplicated = readings.groupBy(*WEATHER_HOUR).agg(
        agg_func(struct(*RECENCY_ORDER, *value_cols)).alias("reading")
    )
    return deduplicated.select(*WEATHER_HOUR, "reading.*")


def hourly_weather(readings: DataFrame) -> DataFrame:
    """Build the hourly weather table. It has one row per hour, so joining it never duplicates trips."""
    return newest_readings(readings).select("datetime", *MEASURES, *WEATHER_HOUR)


def to_weather_fact_schema(weather: DataFrame) -> DataFrame:
    """Select and rename hourly weather columns to match the weather fact schema."""
    return weather.select(
        col("weather_date").alias("pickup_date"),
        col("weather_hour").alias("pickup_hour"),
        col("temperature_2m").alias("temperature"),
        "precipitation",
        "weathercode",
    )


def enrich_with_weather(
    cleaned_trips: DataFrame,
    weather: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``taxi_date``, ``taxi_hour`` and the weather for the exact pickup hour, or nulls if there is no match.

    Trips are not shuffled unless the weather table exceeds ``max_broadcast_bytes``; the default fits about
    sixty years of hourly data. ``cleaned_trips`` may be a streaming DataFrame.
    """
    # Date formatting is slow, so reuse the date string from the matching weather row when there is one.
    hour_date = clock.date_text("weather_date").alias("hour_date")
    weather_lookup = weather.select(
        clock.hour_number(*WEATHER_HOUR).alias("hour_number"), hour_date, *MEASURES
    )
    keyed_trips = cleaned_trips.withColumns(
        {
            "taxi_date": clock.day_of(PICKUP),
            "taxi_hour": clock.hour_of(PICKUP),
            "hour_number": clock.hour_number(PICKUP, clock.hour_of(PICKUP)),
        }
    )
    joined = keyed_trips.join(
        broadcast_if_small(weather_lookup, max_broadcast_bytes), "hour_number", "left"
    )
    with_date = joined.withColumn(
        "taxi_date", coalesce("hour_date", clock.date_text("taxi_date"))
    )
    return with_date.drop("hour_number", "hour_date")
