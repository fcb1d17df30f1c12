"""Data quality checks on trip files and on rows that pass cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat,
    count,
    count_if,
    least,
    lit,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from tripflow.functions import clock
from tripflow.functions.file_names import (
    DEFAULT_YEAR,
    file_month,
    is_file_for_year,
    is_monthly_file,
)
from tripflow.functions.numbers import finite_or_null
from tripflow.functions.text import join_matching_names
from tripflow.operators.cleaning import is_complete, is_valid
from tripflow.operators.joins import MAX_BROADCAST_KEYS
from tripflow.schemas import DROPOFF, PICKUP, ROUTE, TRIP_COLUMNS


def validate_trip_files(raw_trips: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Report whether each file's name matches ``year``, how many rows are valid and which columns are all null."""
    file_stats = raw_trips.groupBy("source_file").agg(
        count("*").alias("row_count"),
        count_if(~is_complete()).alias("incomplete_rows"),
        count_if(is_valid()).alias("valid_rows"),
        join_matching_names({name: count(name) == 0 for name in TRIP_COLUMNS}).alias(
            "empty_columns"
        ),
    )
    return file_stats.select(
        "source_file",
        is_file_for_year("source_file", year).alias("name_matches"),
        file_month("source_file").alias("month"),
        "row_count",
        "incomplete_rows",
        "valid_rows",
        "empty_columns",
    )


def validate_reissued_files(reissued: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return each reissued file with its rejection reason in ``refusal``, or null if it may replace its month."""
    rejection_reason = when(
        ~(col("name_matches") & is_monthly_file("source_file")), "misnamed"
    ).when(col("empty_columns") != "", concat(lit("empty columns: "), "empty_columns"))
    return validate_trip_files(reissued, year).select(
        "source_file", "month", "row_count", rejection_reason.alias("refusal")
    )


def file_month_mismatch(raw_trips: DataFrame) -> DataFrame:
    """Count valid trips per file and pickup month, labeled ``on_time``, ``late``, ``early`` or ``unknown``."""
    monthly_counts = (
        raw_trips.filter(is_valid())
        .groupBy("source_file", clock.month_start(PICKUP).alias("month_start"))
        .agg(
            count("*").alias("trips"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )
    pickup_month = clock.format_month("month_start")
    source_month = file_month("source_file")
    timing = (
        when(source_month.isNull(), "unknown")
        .when(pickup_month == source_month, "on_time")
        .when(pickup_month < source_month, "late")
        .otherwise("early")
    )
    return monthly_counts.select(
        "source_file",
        pickup_month.alias("pickup_month"),
        source_month.alias("month"),
        timing.alias("timing"),
        "trips",
        "first_pickup",
        "last_pickup",
    )


def duplicate_trips(raw_trips: DataFrame) -> DataFrame:
    """Return valid trips that have duplicates, with their occurrence count and source file count."""
    # Avoid count_distinct: it would shuffle every group a second time, and there is nearly one group per trip.
    file_count = size(collect_set("source_file")).cast("long")
    return (
        raw_trips.filter(is_valid())
        .groupBy(*TRIP_COLUMNS)
        .agg(count("*").alias("copies"), file_count.alias("file_count"))
        .filter(col("copies") > 1)
    )


def reversed_fares(
    raw_trips: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return valid trips that have a reversal (a row with the negated fare), with the number of cancelled charges.

    Charges and reversals are grouped on the absolute fare, so duplicates are counted rather than joined pairwise.
    If the reversal hashes are few enough to broadcast, a semi join filters out other trips before the shuffle.
    """
    hashed = raw_trips.withColumn("trip_hash", xxhash64(PICKUP, DROPOFF, *ROUTE))
    reversal_hashes = hashed.filter(col("fare_amount") < 0).select("trip_hash")
    if reversal_hashes.count() <= max_broadcast_keys:
        hashed = hashed.join(broadcast(reversal_hashes), "trip_hash", "left_semi")
    matched = _charges_and_reversals(hashed).withColumn(
        "cancelled", least("charges", "reversals")
    )
    return matched.filter(col("cancelled") > 0)


def net_daily_totals(raw_trips: DataFrame) -> DataFrame:
    """Sum valid trips and finite fares per pickup date and zone, both gross and net of duplicates and reversals.

    Net totals deduplicate trips and exclude any trip that has a matching row with the negated fare, so
    ``net_trips`` equals ``recorded_trips - repeated_trips - reversed_trips``.
    """
    charges = col("charges")
    fare = finite_or_null("fare_amount")
    is_unreversed = col("reversals") == 0
    return (
        _charges_and_reversals(raw_trips)
        .filter(charges > 0)
        .groupBy(
            clock.day_of(PICKUP).alias("pickup_date"),
            col("pulocationid").alias("location_id"),
        )
        .agg(
            F.sum(charges).alias("recorded_trips"),
            F.sum(charges - 1).alias("repeated_trips"),
            count_if(~is_unreversed).alias("reversed_trips"),
            count_if(is_unreversed).alias("net_trips"),
            zeroifnull(F.sum(charges * fare)).alias("recorded_fare"),
            zeroifnull(F.sum(when(is_unreversed, fare))).alias("net_fare"),
        )
        .withColumn("pickup_date", clock.date_text("pickup_date"))
    )


def _charges_and_reversals(raw_trips: DataFrame) -> DataFrame:
    """Count charge and reversal rows for each distinct trip that is valid when the fare's sign is ignored."""
    unsigned = raw_trips.withColumns(
        {"is_reversal": col("fare_amount") < 0, "fare_amount": F.abs("fare_amount")}
    )
    return (
        unsigned.filter(is_valid())
        .groupBy(*TRIP_COLUMNS)
        .agg(
            count_if(~col("is_reversal")).alias("charges"),
            count_if("is_reversal").alias("reversals"),
        )
    )


def reissue_changes(raw_trips: DataFrame, reissued: DataFrame) -> DataFrame:
    """Count unchanged, added and removed rows per reissued file and pickup date, including invalid rows.

    The two versions are compared as multisets, so a corrected row counts as one removal and one addition.
    """
    # Safe to collect: Spark already holds one name per file to plan a scan. A literal list also enables file pruning.
    file_names = [
        row.source_file for row in reissued.select("source_file").distinct().collect()
    ]
    original = raw_trips.filter(col("source_file").isin(file_names)).withColumn(
        "is_reissued", lit(False)
    )
    combined = original.unionByName(reissued.withColumn("is_reissued", lit(True)))
    row_counts = combined.groupBy("source_file", *TRIP_COLUMNS).agg(
        count_if(~col("is_reissued")).alias("before"),
        count_if("is_reissued").alias("after"),
    )
    unchanged = F.sum(least("before", "after"))
    return (
        row_counts.groupBy("source_file", clock.day_of(PICKUP).alias("pickup_date"))
        .agg(
            unchanged.alias("unchanged_rows"),
            (F.sum("after") - unchanged).alias("added_rows"),
            (F.sum("before") - unchanged).alias("removed_rows"),
        )
        .withColumn("pickup_date", clock.date_text("pickup_date"))
    )
