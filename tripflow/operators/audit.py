"""Reconciliation of stored tables against the expected contents derived from their sources."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from tripflow.functions import clock
from tripflow.functions.categories import time_category
from tripflow.functions.numbers import hash_sum
from tripflow.operators import star
from tripflow.operators.cleaning import clean_trips
from tripflow.operators.joins import broadcast_if_small
from tripflow.schemas import HOUR, PICKUP, STAR
from tripflow.storage.files import UNPARTITIONED
from tripflow.storage.months import month_partition_value
from tripflow.storage.scratch import checkpoint

# Identifies the month partition a row was read from. Excluded from row comparisons.
PARTITION_COLUMN = "part"


class ChecksummedTable(NamedTuple):
    """A table's ``rows`` with their partition key, the ``columns`` to compare, and their ``daily_checksums``."""

    rows: DataFrame
    columns: list[str]
    sums: DataFrame


def with_partition_key(df: DataFrame) -> DataFrame:
    """Add the partition key: the file month, or ``UNPARTITIONED`` if the table has no month column."""
    return df.withColumn(
        PARTITION_COLUMN,
        month_partition_value() if "month" in df.columns else lit(UNPARTITIONED),
    )


def expected_tables(ingested_df: DataFrame) -> dict[str, ChecksummedTable]:
    """Derive the expected downstream tables from ``ingested_df`` alone, excluding weather and time ids.

    A single scan of the trips yields the checksums of the three trip tables and the hours of the other two.
    """
    cleaned_df = clean_trips(ingested_df)
    enriched_df = cleaned_df.withColumns(
        {"taxi_date": clock.date_text(PICKUP), "taxi_hour": clock.hour_of(PICKUP)}
    )
    fact_cols = STAR["fact_taxi_trip"].names
    cols_by_table = {
        "taxi_cleaned": cleaned_df.columns,
        "taxi_weather": enriched_df.columns,
        "fact_taxi_trip": fact_cols,
    }
    trips = with_partition_key(
        star.fact_taxi_trip(
            enriched_df, *enriched_df.drop(*fact_cols).columns, dated_in="taxi_date"
        )
    )

    checksum_exprs = (
        hash_sum(*columns).alias(name) for name, columns in cols_by_table.items()
    )
    by_hour = trips.groupBy(
        _pickup_day(trips).alias("day"), PARTITION_COLUMN, "pickup_hour"
    )
    checksums_df = checkpoint(by_hour.agg(F.count("*").alias("rows"), *checksum_exprs))
    hours_df = checkpoint(
        star.trips_per_hour(checksums_df.withColumnRenamed("day", PICKUP)).select(*HOUR)
    )

    def build_trip_table(name: str) -> ChecksummedTable:
        return ChecksummedTable(
            trips,
            cols_by_table[name],
            checksums_df.select(
                "day", PARTITION_COLUMN, "rows", col(name).alias("checksum")
            ),
        )

    def build_hourly_table(df: DataFrame) -> ChecksummedTable:
        return ChecksummedTable(
            with_partition_key(df),
            df.columns,
            daily_checksums(with_partition_key(df), df.columns),
        )

    return {name: build_trip_table(name) for name in cols_by_table} | {
        "dim_time": build_hourly_table(
            hours_df.withColumn("time_category", time_category("pickup_hour"))
        ),
        "fact_weather": build_hourly_table(hours_df),
    }


def daily_checksums(df: DataFrame, columns: list[str], *extra_keys: str) -> DataFrame:
    """Compute the row count and ``checksum`` of ``columns`` per pickup ``day``, partition and any extra keys."""
    agg_exprs = F.count("*").alias("rows"), hash_sum(*columns).alias("checksum")
    return df.groupBy(_pickup_day(df).alias("day"), PARTITION_COLUMN, *extra_keys).agg(
        *agg_exprs
    )


def daily_differences(
    stored: ChecksummedTable, expected: ChecksummedTable
) -> DataFrame:
    """Count stored, expected, missing and surplus rows per ``pickup_date`` for two tables with the same columns.

    Rows are compared as multisets, so a modified row counts as one missing and one surplus. Matching partitions
    are not rescanned. In the remaining partitions, only rows from days with mismatched checksums are shuffled.
    """
    checksums_df = checkpoint(_join_checksums(stored.sums, expected.sums)).select(
        "*", _day_key(col("day"))
    )
    is_mismatch = ~(
        col("stored_rows").eqNullSafe(col("expected_rows"))
        & col("found").eqNullSafe(col("due"))
    )
    # There is only one partition per file month. Collecting them to a list enables partition pruning.
    partitions = [
        partition
        for (partition,) in checksums_df.filter(is_mismatch)
        .select(PARTITION_COLUMN)
        .distinct()
        .collect()
    ]

    def get_signed_rows(table: ChecksummedTable, sign: int) -> DataFrame:
        df = table.rows.filter(col(PARTITION_COLUMN).isin(partitions))
        return df.select(
            *table.columns, _day_key(_pickup_day(df)), lit(sign).alias("sign")
        )

    diff_df = (
        get_signed_rows(stored, 1)
        .unionByName(get_signed_rows(expected, -1))
        .join(
            broadcast_if_small(
                _aggregate_checksums(checksums_df, "key")
                .filter(is_mismatch)
                .select("key")
            ),
            "key",
            "left_semi",
        )
        .groupBy("key", *stored.columns)
        .agg(F.sum("sign").alias("excess"))
        .select("key", "excess")
    )
    excess = col("excess")
    counts = {
        "stored_rows": col("stored_rows"),
        "expected_rows": col("expected_rows"),
        "missing_rows": when(excess < 0, -excess),
        "surplus_rows": when(excess > 0, excess),
    }
    return (
        checksums_df.unionByName(diff_df, allowMissingColumns=True)
        .groupBy("key")
        .agg(*(zeroifnull(F.sum(count)).alias(name) for name, count in counts.items()))
        .select(clock.date_text("key.day").alias("pickup_date"), *counts)
    )


def weather_mismatches(enriched_df: DataFrame, weather_fact_df: DataFrame) -> DataFrame:
    """Return hours present in both tables whose weather differs, with one row per mismatched pair of readings."""

    def pack_readings(hours_df: DataFrame, name: str) -> DataFrame:
        return hours_df.select(*HOUR, struct(*hours_df.drop(*HOUR).columns).alias(name))

    joined_df = pack_readings(star.fact_weather(enriched_df), "in_stage").join(
        pack_readings(weather_fact_df, "in_fact"), list(HOUR)
    )
    return joined_df.filter(col("in_stage") != col("in_fact"))


def _join_checksums(
    stored_checksums_df: DataFrame, expected_checksums_df: DataFrame
) -> DataFrame:
    """Return both row counts and the stored (``found``) and expected (``due``) checksums per ``day`` and partition."""
    stored_df = stored_checksums_df.withColumnsRenamed(
        {"rows": "stored_rows", "checksum": "found"}
    )
    expected_df = expected_checksums_df.withColumnsRenamed(
        {"rows": "expected_rows", "checksum": "due"}
    )
    return _aggregate_checksums(
        stored_df.unionByName(expected_df, allowMissingColumns=True),
        "day",
        PARTITION_COLUMN,
    )


def _aggregate_checksums(checksums_df: DataFrame, *keys: str) -> DataFrame:
    sum_cols = ("stored_rows", "expected_rows", "found", "due")
    return checksums_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )


def _pickup_day(df: DataFrame) -> Column:
    return (
        clock.day_of(PICKUP)
        if PICKUP in df.columns
        else col("pickup_date").try_cast("date")
    )


def _day_key(day: Column) -> Column:
    # A corrupt row may have a null date. Wrapping it in a struct makes the join key null-safe.
    return struct(day.alias("day")).alias("key")
