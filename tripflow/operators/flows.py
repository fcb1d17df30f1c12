"""Origin-destination analysis: routes, top destinations and net taxi flow between zones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tripflow.functions import clock
from tripflow.functions.categories import time_category
from tripflow.functions.numbers import finite_or_null
from tripflow.operators.profiling import append_null_row
from tripflow.operators.star import location_match_counts
from tripflow.schemas import DROPOFF, PICKUP, ROUTE


def route_counts(trips: DataFrame) -> DataFrame:
    """Count trips per (pickup zone, dropoff zone) pair."""
    return trips.groupBy(*ROUTE).agg(count("*").alias("trips"))


def pickups_and_dropoffs(routes_df: DataFrame) -> DataFrame:
    """Count pickups and dropoffs for each zone in the output of ``route_counts``."""
    endpoints_df = routes_df.select(
        "trips", posexplode(array(*ROUTE)).alias("end", "location_id")
    )
    return endpoints_df.groupBy("location_id").agg(
        F.sum(when(col("end") == 0, col("trips")).otherwise(0)).alias("pickups"),
        F.sum(when(col("end") == 1, col("trips")).otherwise(0)).alias("dropoffs"),
    )


def borough_flow_matrix(trips: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Compute trip count, mean minutes, mean finite fare and share of the origin's trips per borough pair."""
    agg_exprs = {
        "trips": count("*"),
        "minutes": F.sum("trip_duration"),
        "fare_sum": F.sum(finite_or_null("fare_amount")),
        "fare_count": count(finite_or_null("fare_amount")),
    }
    boroughs_df = location_match_counts(locations_df, "borough")

    def roll_up_to_borough(
        flows_df: DataFrame, zone_col: str, borough_col: str, other_key: str
    ) -> DataFrame:
        joined_df = flows_df.join(
            boroughs_df.toDF(zone_col, borough_col, "lookup_rows"), zone_col
        )
        return joined_df.groupBy(other_key, borough_col).agg(
            *(F.sum(col(name) * col("lookup_rows")).alias(name) for name in agg_exprs)
        )

    routes_df = trips.groupBy(*ROUTE).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    pickup_borough_df = roll_up_to_borough(
        routes_df, "pulocationid", "pickup_borough", "dolocationid"
    )
    return roll_up_to_borough(
        pickup_borough_df, "dolocationid", "dropoff_borough", "pickup_borough"
    ).select(
        "pickup_borough",
        "dropoff_borough",
        "trips",
        (col("minutes") / col("trips")).alias("mean_duration"),
        try_divide("fare_sum", "fare_count").alias("mean_fare"),
        (
            col("trips") / F.sum("trips").over(Window.partitionBy("pickup_borough"))
        ).alias("share"),
    )


def top_destinations(trips: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most frequent dropoff zones per pickup zone and time of day; ties go to the lower zone id."""
    counts_df = trips.groupBy(
        *ROUTE, time_category("pickup_hour").alias("time_category")
    ).agg(count("*").alias("trips"))
    origin_window = Window.partitionBy("pulocationid", "time_category")
    return counts_df.select(
        "pulocationid",
        "time_category",
        row_number()
        .over(origin_window.orderBy(desc("trips"), "dolocationid"))
        .cast("long")
        .alias("place"),
        "dolocationid",
        "trips",
        (col("trips") / F.sum("trips").over(origin_window)).alias("share"),
    ).filter(col("place") <= top_n)


def route_travel_times(trips: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 duration in minutes per route and time of day.

    Pre-aggregating by duration spreads a skewed route across many tasks. Durations are whole seconds up
    to the cleaning limit, so each route has at most 18,000 rows to rank.
    """
    group_keys = [*ROUTE, "time_category"]
    categorized_df = trips.withColumn("time_category", time_category("pickup_hour"))
    histogram_df = (
        categorized_df.groupBy(*group_keys, "trip_duration")
        .count()
        .repartition(*group_keys)
    )
    quantiles = percentile("trip_duration", [0.5, 0.9], frequency=col("count"))
    return histogram_df.groupBy(*group_keys).agg(
        F.sum("count").alias("trips"),
        (F.sum(col("trip_duration") * col("count")) / F.sum("count")).alias(
            "mean_duration"
        ),
        quantiles[0].alias("median_duration"),
        quantiles[1].alias("p90_duration"),
    )


def zone_net_flow(trips: DataFrame) -> DataFrame:
    """Compute departures, arrivals and net arrivals per zone and hour, with a daily running total of net arrivals."""

    def build_event(zone_col: str, time_col: str, is_arrival: bool) -> Column:
        return struct(
            col(zone_col).alias("location_id"),
            col(time_col).alias("time"),
            lit(is_arrival).alias("arrives"),
        )

    events_df = trips.select(
        inline(
            array(
                build_event("pulocationid", PICKUP, False),
                build_event("dolocationid", DROPOFF, True),
            )
        )
    )
    hourly_df = events_df.groupBy(
        "location_id",
        clock.day_of("time").alias("day"),
        clock.hour_of("time").alias("flow_hour"),
    ).agg(
        count_if(~col("arrives")).alias("departures"),
        count_if("arrives").alias("arrivals"),
    )

    net_arrivals = col("arrivals") - col("departures")
    running_window = Window.partitionBy("location_id", "day").orderBy("flow_hour")
    return hourly_df.select(
        "location_id",
        clock.date_text("day").alias("flow_date"),
        "flow_hour",
        "departures",
        "arrivals",
        net_arrivals.alias("net_arrivals"),
        F.sum(net_arrivals).over(running_window).alias("running_net"),
    )


def frequent_routes(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return routes that account for at least ``min_share`` of all trips.

    Route cardinality is low relative to trip count, so counting is as cheap as a sketch and the estimates are exact.
    """
    routes_df = route_counts(trips)
    total_trips = routes_df.agg(F.sum("trips")).scalar()
    counts_df = routes_df.select(
        *ROUTE, col("trips").alias("estimated_trips"), total_trips.alias("all_trips")
    )
    return counts_df.filter(col("estimated_trips") / col("all_trips") >= min_share)


def approx_distinct_routes(trips: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count trips and approximate distinct routes per day, per month and overall (``all``).

    HyperLogLog sketches are built once per day and merged for longer periods. The default sketch size has a
    standard error of about 0.8%.
    """
    daily_df = trips.groupBy(clock.day_of(PICKUP).alias("day")).agg(
        count("*").alias("trips"),
        hll_sketch_agg(xxhash64(*ROUTE), sketch_bits).alias("sketch"),
    )
    periods = array_compact(
        array(clock.date_text("day"), clock.format_month("day"), lit("all"))
    )
    return (
        append_null_row(daily_df)
        .withColumn("period_label", explode(periods))
        .groupBy("period_label")
        .agg(
            zeroifnull(F.sum("trips")).alias("trips"),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias("routes"),
        )
    )
