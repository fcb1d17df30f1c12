"""Streaming ingestion, enrichment and aggregation of trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripflow import schemas
from tripflow.functions import clock
from tripflow.functions.file_names import DEFAULT_YEAR
from tripflow.operators.cleaning import ingested_trips, valid_trips
from tripflow.operators.demand import zone_hour_counts
from tripflow.operators.totals import daily_trips_per_borough
from tripflow.operators.weather import enrich_with_weather
from tripflow.storage.parquet import PartitionedTable, read_stage
from tripflow.streaming.sinks import (
    StreamTarget,
    Transform,
    start_append_sink,
    start_upsert_sink,
)


def ingest_new_files(
    raw_trips: DataFrame, target: StreamTarget, year: int = DEFAULT_YEAR
) -> list[StreamingQuery]:
    """Append trips from the files for ``year`` to a table partitioned by the month in each file name."""
    return [start_append_sink(ingested_trips(raw_trips, year), target, ["month"])]


def read_ingested(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the table written by ``ingest_new_files``."""
    return read_stage(spark, target.table, schemas.INGESTED_TRIPS)


def enrich_new_trips(
    raw_trips: DataFrame, weather: DataFrame, target: StreamTarget
) -> list[StreamingQuery]:
    """Append valid trips enriched with the hourly ``weather`` as of stream startup."""
    return [
        start_append_sink(enrich_with_weather(valid_trips(raw_trips), weather), target)
    ]


def read_enriched(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the table written by ``enrich_new_trips``."""
    return read_stage(spark, target.table, schemas.ENRICHED_TRIPS)


def maintain_hourly_demand(
    raw_trips: DataFrame, target: StreamTarget
) -> list[StreamingQuery]:
    """Incrementally update the count of valid trips per pickup zone and hour."""
    return _maintain_counts(
        raw_trips, target, schemas.ZONE_HOUR_COUNTS, zone_hour_counts
    )


def read_hourly_demand(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the table written by ``maintain_hourly_demand``."""
    return (
        _monthly_table(spark, target, schemas.ZONE_HOUR_COUNTS)
        .read()
        .drop("pickup_month")
    )


def maintain_borough_totals(
    raw_trips: DataFrame, locations: DataFrame, target: StreamTarget
) -> list[StreamingQuery]:
    """Incrementally update the count of valid trips per pickup date and borough."""
    return _maintain_counts(
        raw_trips,
        target,
        schemas.DAILY_BOROUGH_TOTALS,
        lambda trips: daily_trips_per_borough(trips, locations),
    )


def read_borough_totals(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the table written by ``maintain_borough_totals``."""
    return (
        _monthly_table(spark, target, schemas.DAILY_BOROUGH_TOTALS)
        .read()
        .drop("pickup_month")
    )


def _maintain_counts(
    raw_trips: DataFrame,
    target: StreamTarget,
    schema: StructType,
    count_trips: Transform,
) -> list[StreamingQuery]:
    """Add each micro-batch's counts to the stored totals. The last column of ``schema`` must be the count."""
    *key_cols, count_col = schema.names
    query = start_upsert_sink(
        valid_trips(raw_trips).select(schemas.PICKUP, "pickup_hour", "pulocationid"),
        target,
        _monthly_table(raw_trips.sparkSession, target, schema),
        summarize=lambda trips: count_trips(trips).withColumn(
            "pickup_month", clock.format_month("pickup_date")
        ),
        combine=lambda df: df.groupBy(*key_cols, "pickup_month").agg(
            F.sum(count_col).alias(count_col)
        ),
    )
    return [query]


def _monthly_table(
    spark: SparkSession, target: StreamTarget, schema: StructType
) -> PartitionedTable:
    return PartitionedTable(
        spark,
        target.table,
        schemas.with_string_column(schema, "pickup_month"),
        "pickup_month",
    )
