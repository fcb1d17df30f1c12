"""Integrity and reconciliation checks across trips, weather and zones."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from tripflow.functions import clock
from tripflow.operators.demand import TRAINING_MONTHS, in_months, zone_hour_counts
from tripflow.operators.flows import pickups_and_dropoffs, route_counts
from tripflow.operators.ordering import with_hour_index
from tripflow.operators.star import location_match_counts, trips_per_hour
from tripflow.operators.weather import RECENCY_ORDER
from tripflow.schemas import HOUR, MEASURES, WEATHER_HOUR
from tripflow.storage.scratch import checkpoint


def weather_conflicts(readings: DataFrame) -> DataFrame:
    """Return hours with conflicting readings, along with the payload id of the latest reading."""
    return (
        readings.groupBy(*WEATHER_HOUR)
        .agg(
            count("*").alias("readings"),
            count_distinct(struct(*MEASURES)).alias("versions"),
            count_distinct("payload_id").alias("payloads"),
            F.max(struct(*RECENCY_ORDER))["payload_id"].alias("winning_payload_id"),
        )
        .filter(col("versions") > 1)
    )


def weather_gaps(trips: DataFrame, covered_hours: DataFrame) -> DataFrame:
    """Return maximal ranges of consecutive hours that have trips but are missing from ``covered_hours``."""
    missing_hours = checkpoint(
        trips_per_hour(trips).join(covered_hours, list(HOUR), "left_anti")
    )
    # Gaps and islands: hour number minus rank is constant across consecutive hours, so it identifies the range.
    island_id = clock.hour_number(*HOUR) - col("rank")
    return (
        with_hour_index(missing_hours, "rank")
        .groupBy(island_id.alias("run"))
        .agg(
            F.min(clock.hour_start(*HOUR)).alias("first_hour"),
            F.max(clock.hour_start(*HOUR)).alias("last_hour"),
            count("*").alias("hour_count"),
            F.sum("trips").alias("trips"),
        )
        .drop("run")
    )


def zone_key_violations(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Return zones referenced by trips that do not have exactly one row in the location dimension."""
    return (
        pickups_and_dropoffs(route_counts(trips))
        .join(location_match_counts(locations), "location_id", "left")
        .select(
            "location_id",
            zeroifnull("lookup_rows").alias("lookup_rows"),
            "pickups",
            "dropoffs",
        )
        .filter(col("lookup_rows") != 1)
    )


def zone_lookup_changes(
    trips: DataFrame, locations: DataFrame, new_locations: DataFrame
) -> DataFrame:
    """Return zones that differ between two versions of the location dimension, with their pickup counts.

    ``change`` is ``added``, ``removed``, ``regrouped`` if the zone's row count per borough changed, or
    ``renamed`` if only other attributes changed. A zone with several boroughs reports the first in sort order.
    """
    old, new = col("old_rows"), col("new_rows")
    count_aggs = [F.sum(old).alias("old_rows"), F.sum(new).alias("new_rows")]
    versions = locations.withColumn("is_new", lit(False)).unionByName(
        new_locations.withColumn("is_new", lit(True))
    )
    changed = (
        versions.filter(col("location_id").isNotNull())
        .groupBy(*locations.columns)
        .agg(
            count_if(~col("is_new")).alias("old_rows"),
            count_if("is_new").alias("new_rows"),
        )
        .groupBy("location_id", "borough")
        .agg(*count_aggs, bool_or(old != new).alias("rows_differ"))
        .groupBy("location_id")
        .agg(
            *count_aggs,
            bool_or("rows_differ").alias("rows_differ"),
            bool_or(old != new).alias("boroughs_differ"),
            F.min(when(old > 0, col("borough"))).alias("old_borough"),
            F.min(when(new > 0, col("borough"))).alias("new_borough"),
        )
        .filter("rows_differ")
    )
    change_type = (
        when(old == 0, "added")
        .when(new == 0, "removed")
        .when(col("boroughs_differ"), "regrouped")
    )
    pickups = trips.groupBy(col("pulocationid").alias("location_id")).count()
    return changed.join(pickups, "location_id", "left").select(
        "location_id",
        change_type.otherwise("renamed").alias("change"),
        old,
        new,
        "old_borough",
        "new_borough",
        zeroifnull("count").alias("pickups"),
    )


def reconcile_star_totals(
    trips: DataFrame,
    locations: DataFrame,
    weather: DataFrame,
    months: Collection[int] = TRAINING_MONTHS,
) -> DataFrame:
    """Reconcile the borough summary and the demand table against the trip fact, per pickup month.

    ``borough_trips`` equals ``fact_trips - unknown_zone_trips + surplus_matches``. ``weather`` must have the
    weather fact schema, and ``months`` lists the months covered by the demand table.
    """
    trip_count = col("total_demand")
    match_count = zeroifnull("lookup_rows")

    def count_trips_if(condition: Column) -> Column:
        return F.sum(when(condition, trip_count).otherwise(0))

    is_missing_weather = coalesce(
        "temperature", "precipitation", "weathercode"
    ).isNull()
    return (
        zone_hour_counts(trips)
        .join(location_match_counts(locations), "location_id", "left")
        .join(weather, list(HOUR), "left")
        .groupBy(clock.format_month("pickup_date").alias("pickup_month"))
        .agg(
            F.sum(trip_count).alias("fact_trips"),
            count_distinct(*HOUR).alias("trip_hours"),
            F.sum(trip_count * match_count).alias("borough_trips"),
            count_trips_if(match_count == 0).alias("unknown_zone_trips"),
            F.sum(trip_count * greatest(match_count - 1, lit(0))).alias(
                "surplus_matches"
            ),
            count_trips_if(is_missing_weather).alias("trips_without_weather"),
            count_trips_if(in_months("pickup_date", months)).alias("demand_trips"),
        )
    )
