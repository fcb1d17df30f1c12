"""Streaming upserts of weather payloads into the hourly weather table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripflow import schemas
from tripflow.functions import clock
from tripflow.operators.weather import newest_readings
from tripflow.sources.weather import parse_payloads, readings, invalid_payloads
from tripflow.storage.parquet import PartitionedTable
from tripflow.streaming.sinks import StreamTarget, start_append_sink, start_upsert_sink


def maintain_weather(payloads: DataFrame, target: StreamTarget) -> list[StreamingQuery]:
    """Upsert the latest reading for each hour, routing invalid payloads to ``target.quarantine``.

    Stored readings keep their ordering metadata, so arrival order does not matter: a late-arriving older
    payload backfills missing hours without overwriting newer readings.
    """

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        latest_df = newest_readings(readings(parse_payloads(batch_df)))
        return latest_df.withColumn("weather_month", clock.format_month("weather_date"))

    return [
        start_upsert_sink(
            payloads,
            target,
            _table(payloads.sparkSession, target),
            deduplicate_batch,
            newest_readings,
        ),
        start_append_sink(
            invalid_payloads(parse_payloads(payloads)), target.quarantine
        ),
    ]


def read_weather(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the table written by ``maintain_weather``: one reading per hour, with its source payload."""
    return _table(spark, target).read().drop("file_name", "position", "weather_month")


def _table(spark: SparkSession, target: StreamTarget) -> PartitionedTable:
    return PartitionedTable(
        spark, target.table, schemas.CURRENT_WEATHER, "weather_month"
    )
