"""Data profiling and data quality jobs. Given a warehouse, they check its stored tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripflow.operators import cleaning, fares, integrity, profiling, trip_quality
from tripflow.plans.dataset import Dataset
from tripflow.plans.warehouse import Warehouse
from tripflow.schemas import MEASURES
from tripflow.sources.weather import parse_payloads, payload_validation_report

log = logging.getLogger(__name__)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each stage from raw to enriched trips to show where rows are dropped."""
    data = Dataset(spark, data_dir)
    raw_df = (
        warehouse.ingested() if (warehouse := data.warehouse()) else data.raw_trips()
    )
    return profiling.stage_counts(raw_df, data.enriched_trips())


def preview_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five arbitrary rows as the ingest stage would write them."""
    return profiling.preview(Dataset(spark, data_dir).ingested_trips())


def preview_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five arbitrary cleaned trips with all columns."""
    return profiling.preview(Dataset(spark, data_dir).trips())


def preview_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five arbitrary enriched trips."""
    columns = ("taxi_date", "taxi_hour", "trip_distance", "fare_amount", *MEASURES)
    return profiling.preview(Dataset(spark, data_dir).enriched_trips(), columns)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics and quartiles of the cleaned trips' distance, fare, duration and pickup hour."""
    return profiling.numeric_summary(Dataset(spark, data_dir).trips())


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of the cleaned trips' distance, fare, duration and pickup hour."""
    return profiling.approx_numeric_summary(Dataset(spark, data_dir).trips())


def validate_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the name, empty columns and usable rows of every initial and reissued trip file."""
    data = Dataset(spark, data_dir)

    def validate(delivery: str, raw_df: DataFrame) -> DataFrame:
        return trip_quality.validate_trip_files(raw_df).select(
            lit(delivery).alias("delivery"), "*"
        )

    return validate("first", data.raw_trips()).unionByName(
        validate("reissue", data.reissued_trips())
    )


def quarantine_rejected_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine rows rejected by cleaning with the rules they violate, and log the count per rule."""
    rejected_df = cleaning.rejected_trips(Dataset(spark, data_dir).raw_trips())
    quarantined_df = Warehouse.at(spark, out_dir).quarantine(rejected_df, "trips")
    log.info(
        "Rejected trips per rule: %s",
        dict(cleaning.rejections_per_rule(quarantined_df).collect()),
    )
    return quarantined_df


def validate_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status and time range of each weather payload."""
    return payload_validation_report(
        parse_payloads(Dataset(spark, data_dir).weather_payloads())
    )


def weather_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with conflicting readings, which would fan out the trip join without deduplication."""
    return integrity.weather_conflicts(Dataset(spark, data_dir).readings())


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of hours with trips but no weather data, for backfilling."""
    data = Dataset(spark, data_dir)
    return integrity.weather_gaps(data.trips(), data.pickup_weather())


def zone_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones that trips use but the lookup lacks or repeats, which distorts borough totals."""
    data = Dataset(spark, data_dir)
    return integrity.zone_key_violations(data.trips(), data.locations())


def zone_lookup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the latest zone file against the lookup it would replace, and count the affected trips."""
    data = Dataset(spark, data_dir)
    return integrity.zone_lookup_changes(
        data.trips(), data.locations(), data.newest_locations()
    )


def file_month_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's month with its pickup months to find late-arriving and misdated trips."""
    return trip_quality.file_month_mismatch(Dataset(spark, data_dir).raw_trips())


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips, which inflate demand because cleaning does not remove them."""
    return trip_quality.duplicate_trips(Dataset(spark, data_dir).raw_trips())


def reversed_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges that pass cleaning despite being reversed by a row with the negated fare."""
    return trip_quality.reversed_fares(Dataset(spark, data_dir).raw_trips())


def net_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily trip and fare totals per zone, both gross and net of duplicate or reversed charges."""
    return trip_quality.net_daily_totals(Dataset(spark, data_dir).raw_trips())


def flag_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fare-per-mile outliers, trimming iteratively so that extreme outliers do not mask smaller ones."""
    return fares.flag_fare_outliers(Dataset(spark, data_dir).trips())


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each reissued file, by day, against the initial delivery it would replace."""
    data = Dataset(spark, data_dir)
    return trip_quality.reissue_changes(data.raw_trips(), data.reissued_trips())


def reconcile_star_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly trip fact totals against the borough, weather and demand totals."""
    data = Dataset(spark, data_dir)
    if warehouse := data.warehouse():
        tables = warehouse.star_tables()
        return integrity.reconcile_star_totals(
            tables["fact_taxi_trip"], tables["dim_location"], tables["fact_weather"]
        )
    return integrity.reconcile_star_totals(
        data.trips(), data.locations(), data.pickup_weather()
    )
