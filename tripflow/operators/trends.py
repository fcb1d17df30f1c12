"""Demand trends by hour of the week, day and month.

Windows run over pre-aggregated counts, so a partition holds a zone's hours of the week, its days, or a month's zones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    desc,
    lag,
    row_number,
    sqrt,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tripflow.functions import clock
from tripflow.operators.demand import zone_hour_counts
from tripflow.schemas import PICKUP


def _zone_counts(trips: DataFrame, **periods: Column) -> DataFrame:
    keys = [period.alias(name) for name, period in periods.items()]
    return trips.groupBy(col("pulocationid").alias("location_id"), *keys).agg(
        count("*").alias("trips")
    )


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Compute each zone's trip count and share per hour of the week, and flag the peak hour (earliest on ties)."""
    counts = _zone_counts(
        trips, day_of_week=clock.day_of_week(PICKUP), pickup_hour=col("pickup_hour")
    )
    zone_window = Window.partitionBy("location_id")
    return counts.withColumns(
        {
            "share": col("trips") / F.sum("trips").over(zone_window),
            "is_peak": row_number().over(
                zone_window.orderBy(desc("trips"), "day_of_week", "pickup_hour")
            )
            == 1,
        }
    )


def daily_zone_trend(trips: DataFrame) -> DataFrame:
    """Compute daily trips per zone with a seven-day moving average, seven-day lag and month-to-date total.

    Windows use range frames over calendar days, so days without trips count as zero without gap filling.
    """
    daily = _zone_counts(trips, day=clock.day_of(PICKUP)).withColumn(
        "day_number", unix_date("day")
    )
    zone_window = Window.partitionBy("location_id").orderBy("day_number")
    month_window = Window.partitionBy("location_id", clock.month_start("day")).orderBy(
        "day_number"
    )
    return daily.select(
        "location_id",
        clock.date_text("day").alias("pickup_date"),
        "trips",
        (F.sum("trips").over(zone_window.rangeBetween(-6, 0)) / 7).alias("mean_7_days"),
        zeroifnull(F.sum("trips").over(zone_window.rangeBetween(-7, -7))).alias(
            "trips_week_before"
        ),
        F.sum("trips").over(month_window).alias("month_to_date"),
    )


def monthly_zone_ranking(trips: DataFrame) -> DataFrame:
    """Rank zones by trip count per pickup month, with their count and rank in the previous calendar month."""
    rank = (
        F.rank().over(Window.partitionBy("month").orderBy(desc("trips"))).cast("long")
    )
    ranked = _zone_counts(trips, month=clock.month_start(PICKUP)).withColumn(
        "zone_rank", rank
    )
    zone_window = Window.partitionBy("location_id").orderBy("month")

    def lag_one_month(name: str) -> Column:
        return when(
            lag("month").over(zone_window) == add_months("month", -1),
            lag(name).over(zone_window),
        )

    return ranked.select(
        clock.format_month("month").alias("pickup_month"),
        "location_id",
        "trips",
        "zone_rank",
        zeroifnull(lag_one_month("trips")).alias("previous_trips"),
        lag_one_month("zone_rank").alias("previous_rank"),
        (col("trips") / lag_one_month("trips")).alias("growth_factor"),
    )


def demand_spikes(trips: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Flag zone-hour demand spikes against the mean for the same zone, weekday and hour on all other dates.

    Counts are assumed roughly Poisson, so a spike is at least ``num_stddevs * sqrt(mean)`` above the mean.
    """
    slot_window = Window.partitionBy(
        "location_id", clock.day_of_week("pickup_date"), "pickup_hour"
    )
    demand = col("total_demand")
    baseline = col("usual_demand")
    num_peers = count("*").over(slot_window) - 1
    return (
        zone_hour_counts(trips)
        .withColumns(
            {
                "peer_count": num_peers,
                "usual_demand": try_divide(
                    F.sum(demand).over(slot_window) - demand, num_peers
                ),
            }
        )
        .withColumn(
            "is_spike",
            baseline.isNotNull() & (demand >= baseline + num_stddevs * sqrt(baseline)),
        )
    )
