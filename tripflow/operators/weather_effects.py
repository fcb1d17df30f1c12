"""Effects of weather on demand. ``weather`` must have the weather fact schema, with one row per hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, try_divide

from tripflow.functions import clock
from tripflow.functions.categories import time_category
from tripflow.functions.numbers import finite_or_null
from tripflow.operators.joins import broadcast_if_small
from tripflow.schemas import HOUR, PICKUP


def demand_by_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute city-wide trips per hour, mean duration in minutes and mean finite fare by weather code and time of day."""
    hourly = trips.groupBy(clock.day_of(PICKUP).alias("day"), "pickup_hour").agg(
        count("*").alias("trips"),
        F.sum("trip_duration").alias("minutes"),
        F.sum(finite_or_null("fare_amount")).alias("fare_sum"),
        count(finite_or_null("fare_amount")).alias("fare_count"),
    )
    return (
        hourly.withColumn("pickup_date", clock.date_text("day"))
        .join(weather, list(HOUR), "left")
        .groupBy("weathercode", time_category("pickup_hour").alias("time_category"))
        .agg(
            F.sum("trips").alias("trips"),
            count("*").alias("hour_count"),
            avg("trips").alias("trips_per_hour"),
            (F.sum("minutes") / F.sum("trips")).alias("mean_duration"),
            try_divide(F.sum("fare_sum"), F.sum("fare_count")).alias("mean_fare"),
        )
    )


def rain_effect_by_zone(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute each zone's pickups per wet hour and per dry hour, and the wet-to-dry ratio.

    Rates are based on all hours in ``weather`` with non-null precipitation, including hours without trips.
    """
    is_wet = col("wet")
    hours = broadcast_if_small(
        weather.filter(col("precipitation").isNotNull()).select(
            clock.hour_number(*HOUR).alias("hour_number"),
            (col("precipitation") > 0).alias("wet"),
        )
    )
    wet_hours, dry_hours = hours.agg(count_if(is_wet), count_if(~is_wet)).first()
    wet_rate = try_divide("wet_trips", lit(wet_hours))
    dry_rate = try_divide("dry_trips", lit(dry_hours))
    return (
        trips.withColumn("hour_number", clock.hour_number(PICKUP, "pickup_hour"))
        .join(hours, "hour_number")
        .groupBy(col("pulocationid").alias("location_id"))
        .agg(count_if(is_wet).alias("wet_trips"), count_if(~is_wet).alias("dry_trips"))
        .withColumns(
            {
                "wet_rate": wet_rate,
                "dry_rate": dry_rate,
                "wet_ratio": try_divide(wet_rate, dry_rate),
            }
        )
    )
