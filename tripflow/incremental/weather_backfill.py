"""Backfill revised weather into stored enriched trips."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, spark_partition_id, struct

from tripflow.operators.joins import broadcast_if_small
from tripflow.schemas import ENRICHED_TRIPS, MEASURES, TRIP_COLUMNS, WEATHER_HOUR
from tripflow.storage.files import Journal
from tripflow.storage.parquet import PartitionedTable

log = logging.getLogger(__name__)

_TAXI_HOUR_KEYS = ["taxi_date", "taxi_hour"]
_SALTS_PER_DATE = 16


class EnrichedTripsTable:
    """Enriched trips partitioned by pickup date, so revising an hour rewrites only that day's partition.

    A small side table holds each hour's original (``first``) and current ``reading``. Revisions are detected there
    without scanning trips, and are recorded there before any trip is updated so they survive an interruption.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = PartitionedTable(spark, path, ENRICHED_TRIPS, "taxi_date")
        self._hours_folder = f"{path}/_hours"

    def read(self) -> DataFrame:
        """Return the stored trips."""
        return self._table.read()

    def write(self, enriched: DataFrame) -> None:
        """Overwrite the stage with ``enriched``, which must have one weather reading per hour."""
        # Late-arriving rows spread every input split over many dates. Rebalancing avoids small files, and salting
        # distributes a skewed date across many tasks even when its compressed size is tiny.
        salted = enriched.withColumn("salt", spark_partition_id() % _SALTS_PER_DATE)
        self._table.overwrite(salted.hint("rebalance", "taxi_date", "salt"))
        hours = self.read().select(*_TAXI_HOUR_KEYS, *MEASURES).distinct()
        reading = struct(*MEASURES)
        self._enter(
            hours.select(
                *_TAXI_HOUR_KEYS, reading.alias("first"), reading.alias("reading")
            ),
            pending_dates=[],
        )

    def backfill(self, weather: DataFrame) -> DataFrame:
        """Update the stored trips from hourly ``weather``, leaving hours it does not cover unchanged.

        Returns the hours revised by this call, with their previous measures in columns prefixed with ``old_``.
        """
        self._apply_pending()
        new_readings = weather.select(*WEATHER_HOUR, struct(*MEASURES)).toDF(
            *_TAXI_HOUR_KEYS, "offered"
        )
        joined = self._hours().join(new_readings, _TAXI_HOUR_KEYS, "left")
        revised = joined.filter(col("offered") != col("reading"))
        if dates := self._table.partitions_of(revised):
            self._enter(
                joined.select(
                    *_TAXI_HOUR_KEYS,
                    "first",
                    coalesce("offered", "reading").alias("reading"),
                ),
                dates,
            )
            self._apply_pending()
        log.info("Revised the weather of %d dates in %s", len(dates), self._table.path)
        return revised.select(*_TAXI_HOUR_KEYS, *_alias_old_measures("reading"))

    def revised_trips(self) -> DataFrame:
        """Return the trips whose weather differs from the original, with both original and current measures."""
        hours = (
            self._hours()
            .filter(col("first") != col("reading"))
            .select(*_TAXI_HOUR_KEYS, "first")
        )
        trips = self._table.read(self._table.partitions_of(hours))
        return trips.join(broadcast_if_small(hours), _TAXI_HOUR_KEYS).select(
            *TRIP_COLUMNS, *_alias_old_measures("first"), *MEASURES
        )

    def _journal(self) -> Journal:
        return Journal(self._spark, f"{self._hours_folder}/journal")

    def _hours(self) -> DataFrame:
        return self._spark.read.parquet(
            f"{self._hours_folder}/{self._journal()[-1]['hours']}"
        )

    def _enter(self, hours: DataFrame, pending_dates: list[str]) -> None:
        journal = self._journal()
        version = f"version-{len(journal)}"
        hours.write.parquet(f"{self._hours_folder}/{version}", mode="overwrite")
        journal.append({"hours": version, "pending_dates": sorted(pending_dates)})

    def _apply_pending(self) -> None:
        if not (journal := self._journal()):
            raise FileNotFoundError(
                f"No enriched stage has been written to {self._table.path}"
            )
        latest = journal[-1]

        def update_weather(trips: DataFrame) -> DataFrame:
            hours = self._hours().filter(col("taxi_date").isin(latest["pending_dates"]))
            return trips.drop(*MEASURES).join(
                broadcast_if_small(hours.select(*_TAXI_HOUR_KEYS, "reading.*")),
                _TAXI_HOUR_KEYS,
                "left",
            )

        if latest["pending_dates"]:
            self._table.update_partitions(
                latest["pending_dates"], update_weather, update_id=latest["hours"]
            )
            journal.append(latest | {"pending_dates": []})


def _alias_old_measures(reading_column: str) -> list[Column]:
    return [col(reading_column)[name].alias(f"old_{name}") for name in MEASURES]
