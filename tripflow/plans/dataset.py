"""A directory of input tables and the derived DataFrames that most jobs start from."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripflow import schemas
from tripflow.functions.file_names import DEFAULT_YEAR, year_glob
from tripflow.operators.cleaning import ingested_trips, valid_trips
from tripflow.operators.demand import TRAINING_MONTHS, hourly_demand
from tripflow.operators.star import dim_location
from tripflow.operators.weather import (
    to_weather_fact_schema,
    enrich_with_weather,
    hourly_weather,
)
from tripflow.plans.warehouse import Warehouse
from tripflow.sources.trips import Delivery, read_trip_files
from tripflow.sources.weather import parse_payloads, read_weather_files, readings
from tripflow.sources.zones import (
    latest_zone_file,
    parse_zone_records,
    read_zone_file,
    valid_zones,
)
from tripflow.storage import files
from tripflow.storage.parquet import read_stage

# Two directories of monthly Parquet files, a directory of JSON API responses and a CSV file.
LANDING_PATHS = {
    "raw_trips": "trips",
    "reissued_trips": "reissued",
    "weather_payloads": "weather",
    "zone_lookup": "zones.csv",
}


@dataclass(frozen=True)
class Dataset:
    """Input tables, each a Parquet file or directory named ``<name>.parquet``. Jobs read only what they need.

    - ``raw_trips``, ``reissued_trips``: rows from the trip landing files, each with its ``source_file``.
    - ``weather_payloads``: ``payload_id``, ``fetched_at`` and the JSON ``body`` of each weather API response.
    - ``zone_lookup``: the current zone lookup. ``zone_files``: ``file_id`` and CSV ``body`` of each version.
    - ``score_requests``, ``score_scenarios``: feature rows for the demand model.

    If one of the first four tables is missing, its raw landing files are read instead; see ``LANDING_PATHS``.
    The directory may also be a warehouse, in which case trips, weather and zones are read from its stage outputs.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the table's Parquet path, falling back to its landing path."""
        return (
            f"{self.folder}/{LANDING_PATHS[table]}"
            if self._is_landed(table)
            else f"{self.folder}/{table}.parquet"
        )

    def has(self, table: str) -> bool:
        """Return whether the table exists, either as a Parquet table or as landing files."""
        return files.exists(self.spark, self.path(table))

    def warehouse(self) -> Warehouse | None:
        """Return this directory as a warehouse if it has trip stage outputs and no raw trips, otherwise None."""
        stage_paths = (
            f"{self.folder}/{stage}"
            for stage in ("taxi_processed", "taxi_cleaned", "taxi_weather")
        )
        is_warehouse = any(
            files.exists(self.spark, path) for path in stage_paths
        ) and not self.has("raw_trips")
        return Warehouse(self.spark, self.folder) if is_warehouse else None

    def _is_landed(self, table: str) -> bool:
        return table in LANDING_PATHS and not files.exists(
            self.spark, f"{self.folder}/{table}.parquet"
        )

    def _delivery(self, table: str) -> DataFrame:
        if self._is_landed(table):
            return read_trip_files(self.spark, self.path(table))
        return read_stage(self.spark, self.path(table), schemas.RAW_TRIPS)

    def raw_trips(self) -> DataFrame:
        """Read the initial delivery of trip files."""
        return self._delivery("raw_trips")

    def first_delivery(self, year: int = DEFAULT_YEAR) -> Delivery:
        """Return the initial delivery for ingestion, which fails on a missing trip column in either input layout."""
        return Delivery(
            self.spark,
            self.path("raw_trips"),
            year_glob(year) if self._is_landed("raw_trips") else "*",
        )

    def ingested_trips(self) -> DataFrame:
        """Return the rows of the year's trip files with their file month."""
        if warehouse := self.warehouse():
            return warehouse.ingested()
        delivery = self.first_delivery()
        return ingested_trips(
            read_trip_files(self.spark, delivery.path, delivery.pattern)
        )

    def reissued_trips(self) -> DataFrame:
        """Read the reissued trip files."""
        return self._delivery("reissued_trips")

    def weather_payloads(self) -> DataFrame:
        """Read the raw weather API responses."""
        if self._is_landed("weather_payloads"):
            return read_weather_files(self.spark, self.path("weather_payloads"))
        return read_stage(
            self.spark, self.path("weather_payloads"), schemas.WEATHER_PAYLOADS
        )

    def zone_lookup(self) -> DataFrame:
        """Read the zone lookup without normalizing its values."""
        if self._is_landed("zone_lookup"):
            return valid_zones(
                parse_zone_records(read_zone_file(self.spark, self.path("zone_lookup")))
            )
        return read_stage(self.spark, self.path("zone_lookup"), schemas.ZONE_LOOKUP)

    def zone_files(self) -> DataFrame:
        """Read all delivered versions of the zone lookup file."""
        return read_stage(self.spark, self.path("zone_files"), schemas.ZONE_FILES)

    def feature_rows(self, table: str) -> DataFrame:
        """Read requests or scenarios without imposing a schema, so missing feature columns can be detected."""
        return self.spark.read.parquet(self.path(table))

    def trips(self) -> DataFrame:
        """Return the cleaned trips from all files."""
        return (
            warehouse.cleaned()
            if (warehouse := self.warehouse())
            else valid_trips(self.raw_trips())
        )

    def readings(self) -> DataFrame:
        """Return all weather readings from valid payloads."""
        return readings(parse_payloads(self.weather_payloads()))

    def hourly_weather(self) -> DataFrame:
        """Return the latest weather reading for each hour."""
        return (
            warehouse.hourly_weather()
            if (warehouse := self.warehouse())
            else hourly_weather(self.readings())
        )

    def pickup_weather(self) -> DataFrame:
        """Return the hourly weather in the schema of the weather fact table."""
        return to_weather_fact_schema(self.hourly_weather())

    def enriched_trips(self) -> DataFrame:
        """Return the cleaned trips joined with the weather for their pickup hour."""
        if warehouse := self.warehouse():
            return warehouse.enriched()
        return enrich_with_weather(self.trips(), self.hourly_weather())

    def locations(self) -> DataFrame:
        """Return the location dimension."""
        return (
            warehouse.star_table("dim_location")
            if (warehouse := self.warehouse())
            else dim_location(self.zone_lookup())
        )

    def newest_locations(self) -> DataFrame:
        """Build the location dimension from the latest zone file."""
        return dim_location(
            valid_zones(parse_zone_records(latest_zone_file(self.zone_files())))
        )

    def demand(self, months: Collection[int] = TRAINING_MONTHS) -> DataFrame:
        """Return trip counts per zone and hour with the model features."""
        return hourly_demand(self.trips(), self.pickup_weather(), months)
