"""Fleet occupancy measured by concurrent trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    sequence,
    struct,
)

from tripflow.functions import clock
from tripflow.functions.clock import SECONDS_PER_HOUR
from tripflow.functions.numbers import integer_divide
from tripflow.schemas import DROPOFF, PICKUP


def peak_trips_in_progress(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent trips, the first second at that peak, and total trip seconds per clock hour.

    Trips are split at hour boundaries, so each hour is processed independently. Start and end events are
    aggregated per second, so the running sum covers at most 3,600 rows regardless of trip count.
    """
    intervals_df = trips.select(
        clock.to_epoch_seconds(PICKUP).alias("start"),
        clock.to_epoch_seconds(DROPOFF).alias("end"),
    )
    start = col("start")
    end = col("end")
    second = col("second")
    change = col("change")
    hours = sequence(
        integer_divide(start, SECONDS_PER_HOUR),
        integer_divide(end - 1, SECONDS_PER_HOUR),
    )
    hour_start = col("hour") * SECONDS_PER_HOUR

    start_event = struct(
        greatest(start - hour_start, lit(0)).alias("second"), lit(1).alias("change")
    )
    end_event = struct((end - hour_start).alias("second"), lit(-1).alias("change"))
    changes_df = (
        intervals_df.withColumn("hour", explode(hours))
        .select("hour", inline(array(start_event, end_event)))
        .filter(second < SECONDS_PER_HOUR)
        .groupBy("hour", "second")
        .agg(F.sum(change).alias("change"))
    )

    running_window = (
        Window.partitionBy("hour")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    concurrency_df = changes_df.withColumn(
        "under_way", F.sum(change).over(running_window)
    )
    # Scale the trip count so that it dominates the ordering and ties go to the earliest second.
    peak_sort_key = col("under_way") * SECONDS_PER_HOUR - second
    hourly_df = concurrency_df.groupBy("hour").agg(
        F.max("under_way").alias("peak_trips"),
        max_by(second, peak_sort_key).alias("peak_second"),
        F.sum(change * (SECONDS_PER_HOUR - second)).alias("trip_seconds"),
    )
    return hourly_df.select(
        clock.from_epoch_seconds(hour_start).alias("hour_start"),
        "peak_trips",
        clock.from_epoch_seconds(hour_start + col("peak_second")).alias("peak_at"),
        "trip_seconds",
    )
