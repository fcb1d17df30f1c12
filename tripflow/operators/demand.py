"""Demand aggregation (trips per pickup zone and hour) and the model's feature table."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, substring, when

from tripflow.functions import ColumnOrName, clock
from tripflow.operators.joins import zone_hour_grid
from tripflow.operators.star import trips_per_hour
from tripflow.schemas import HOUR, PICKUP, ZONE_HOUR
from tripflow.storage.scratch import checkpoint

ALL_MONTHS = tuple(range(1, 13))
# The model is trained on January to March of any year.
TRAINING_MONTHS = (1, 2, 3)
OTHER_MONTHS = tuple(month for month in ALL_MONTHS if month not in TRAINING_MONTHS)


def in_months(time_col: ColumnOrName, months: Collection[int]) -> Column:
    """Check whether a timestamp or date falls in the given calendar months, regardless of year."""
    return F.month(clock.day_of(time_col)).isin(list(months))


def zone_hour_counts(
    trips: DataFrame, months: Collection[int] = ALL_MONTHS
) -> DataFrame:
    """Compute ``total_demand`` for each zone-hour with trips. ``months`` filters on pickup time, not file month."""
    if set(months) != set(ALL_MONTHS):
        trips = trips.filter(in_months(PICKUP, months))
    return zone_hour_counts_by(trips)


def zone_hour_counts_by(trips: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute ``zone_hour_counts`` for all months, additionally grouped by ``extra_keys``."""
    counts_df = trips_per_hour(trips, "pulocationid", *extra_keys)
    return counts_df.withColumnsRenamed(
        {"pulocationid": "location_id", "trips": "total_demand"}
    )


def with_weather_and_weekday(hours_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Add weather columns, as doubles, and the day of week. ``weather_df`` has the weather fact table's schema."""
    return _with_weekday(hours_df.join(weather_df, list(HOUR), "left"))


def _with_weekday(hourly_weather_df: DataFrame) -> DataFrame:
    return hourly_weather_df.withColumns(
        {
            "weathercode": col("weathercode").cast("double"),
            "day_of_week": clock.day_of_week("pickup_date"),
        }
    )


def hourly_demand(
    trips: DataFrame, weather_df: DataFrame, months: Collection[int] = TRAINING_MONTHS
) -> DataFrame:
    """Build the model's feature table. Weather is joined after aggregation and may be null."""
    return with_weather_and_weekday(zone_hour_counts(trips, months), weather_df)


def hourly_demand_from_counts(
    zone_hours_df: DataFrame, months: Collection[int] = TRAINING_MONTHS
) -> DataFrame:
    """Build ``hourly_demand`` from the pre-aggregated ``star.zone_hours`` counts to avoid scanning the trips."""
    renamed_df = zone_hours_df.withColumnsRenamed(
        {"pulocationid": "location_id", "temperature_2m": "temperature"}
    )
    weather_cols = ["temperature", "precipitation", "weathercode"]
    grouped = renamed_df.filter(in_months("pickup_date", months)).groupBy(
        *ZONE_HOUR, *weather_cols
    )
    return _with_weekday(
        grouped.agg(F.sum("trips").alias("total_demand")).select(
            *ZONE_HOUR, "total_demand", *weather_cols
        )
    )


def dense_hourly_demand(
    trips: DataFrame, weather_df: DataFrame, months: Collection[int] = TRAINING_MONTHS
) -> DataFrame:
    """Build ``hourly_demand``, zero-filling missing combinations of its observed zones and hours."""
    counts_df = checkpoint(zone_hour_counts(trips, months))
    hours_df = with_weather_and_weekday(counts_df.select(*HOUR).distinct(), weather_df)
    zero_demand_df = zone_hour_grid(
        hours_df, counts_df, leaving_out=counts_df
    ).withColumn("total_demand", lit(0))
    return with_weather_and_weekday(counts_df, weather_df).unionByName(zero_demand_df)


def forecast_grid(
    zones_df: DataFrame, weather_df: DataFrame, months: Collection[int] = OTHER_MONTHS
) -> DataFrame:
    """Build feature rows for every ``location_id`` in ``zones_df`` and every hour in ``months`` with weather data."""
    hours_df = _with_weekday(weather_df.filter(in_months("pickup_date", months)))
    return zone_hour_grid(hours_df, zones_df)


def split_demand(
    demand_df: DataFrame, holdout_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Flag a pseudorandom fraction of the rows as ``held_out``.

    The split hashes the seed and the row's key, so it is deterministic across row orders, partitionings and
    task retries, and a row's assignment stays stable as more months arrive.
    """
    digest = md5(concat_ws("|", lit(seed), *ZONE_HOUR))
    normalized_hash = conv(substring(digest, 1, 8), 16, 10).cast("long") / 16**8
    return demand_df.withColumn("held_out", normalized_hash < holdout_fraction)


def demand_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two demand tables, returning each zone-hour's old and new counts and its ``change`` type."""
    old = col("old_demand")
    new = col("total_demand")
    change_type = (
        when(old == 0, "insert")
        .when(new == 0, "delete")
        .when(old == new, "keep")
        .otherwise("update")
    )
    return (
        old_df.select(*ZONE_HOUR, new.alias("old_demand"))
        .join(new_df.select(*ZONE_HOUR, new), list(ZONE_HOUR), "full")
        .fillna(0, ["old_demand", "total_demand"])
        .withColumn("change", change_type)
    )
