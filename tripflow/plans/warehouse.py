"""The warehouse directory and the steps that populate it. Each step overwrites its output and reads it back."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from tripflow import schemas
from tripflow.concurrency import map_concurrently
from tripflow.functions.file_names import DEFAULT_YEAR
from tripflow.functions.numbers import checksum
from tripflow.incremental.deliveries import IngestedTripsTable
from tripflow.model.predictor import DemandPredictor, saved_versions
from tripflow.operators import cleaning, star, totals
from tripflow.operators.demand import hourly_demand_from_counts
from tripflow.operators.weather import (
    to_weather_fact_schema,
    enrich_with_weather,
    hourly_weather,
)
from tripflow.sources import weather as weather_source
from tripflow.sources import zones as zone_source
from tripflow.sources.trips import Delivery
from tripflow.storage import csv, files
from tripflow.storage.catalog import Database
from tripflow.storage.ledger import StageManifest
from tripflow.storage.months import month_partition_value, overwrite_month_partitions
from tripflow.storage.parquet import PartitionedTable, read_stage, write_stage
from tripflow.storage.scratch import checkpoint, new_scratch_path

log = logging.getLogger(__name__)

HOURLY_TABLES = ("dim_time", "fact_weather")
REJECTED_FILES_PATH = "quarantine/reissued_files"

# Output directories of each stage.
STAGE_OUTPUTS = {
    "ingest": ["taxi_processed"],
    "clean": ["taxi_cleaned", "counts/trip_hours"],
    "load_weather": ["hourly_weather"],
    "enrich": ["taxi_weather"],
    "publish_trips": ["star/fact_taxi_trip", "counts/zone_hours"],
    "publish_hours": [f"star/{name}" for name in HOURLY_TABLES],
    "publish_zones": ["star/dim_location"],
    "export_trips": ["exports/star/fact_taxi_trip"],
    "export_hours": [f"exports/star/{name}" for name in HOURLY_TABLES],
    "export_zones": ["exports/star/dim_location"],
    "zone_totals": ["exports/total_trips_per_zone"],
    "borough_totals": ["exports/total_trips_per_borough"],
    "export_predictions": ["exports/fact_predicted_demand"],
}

# The file-month partitions to process, or None for the whole table.
Months = Collection[str] | None


@dataclass(frozen=True)
class Warehouse:
    """Stage outputs, star schema tables, exports, quarantined input and the model, all stored under ``root``.

    The star schema tables are also registered in the catalog under ``database``. The default database name
    is derived from ``root`` so that two warehouses never overwrite each other's tables.
    """

    spark: SparkSession
    root: str
    database: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at ``root``, defaulting to a new one in the shared scratch directory."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def quarantine(self, invalid_df: DataFrame, name: str) -> DataFrame:
        """Write invalid input to ``quarantine/<name>``."""
        return write_stage(invalid_df, self.path(f"quarantine/{name}"))

    def ledger(self, stage: str) -> StageManifest:
        """Return the manifest for a stage."""

        def get_output_fingerprints() -> dict[str, str]:
            if stage == "train":
                # Check existence only: models are saved atomically, and a promotion may legitimately replace one.
                return (
                    {files.UNPARTITIONED: "saved"}
                    if saved_versions(self.spark, self.path("model"))
                    else {}
                )
            return files.compute_partition_fingerprints(
                self.spark,
                [*map(self.path, STAGE_OUTPUTS[stage])],
                files.month_partition(),
            )

        return StageManifest(
            self.spark, self.path(f"_receipts/{stage}"), get_output_fingerprints
        )

    def _write_months(
        self, tables: Mapping[str, DataFrame], months: Months, source: str | None
    ) -> None:
        def write_table(name: str) -> None:
            overwrite_month_partitions(
                tables[name],
                self.path(name),
                months,
                source=source and self.path(source),
            )

        map_concurrently(self.spark, write_table, tables)

    # Trip stages

    def ingest(self, delivery: Delivery, year: int = DEFAULT_YEAR) -> DataFrame:
        """Ingest the year's files, partitioned by file month. Other months and corrected months are preserved."""
        IngestedTripsTable(self.ingested_table, self.ledger("ingest")).load(
            delivery, year
        )
        ingested_df = self.ingested()
        log.info("%s holds %d rows", self.ingested_table.path, ingested_df.count())
        return ingested_df

    def ingested(self) -> DataFrame:
        """Read the trips written by ``ingest``."""
        return self.ingested_table.read()

    @property
    def ingested_table(self) -> PartitionedTable:
        """The table of ingested trips."""
        return PartitionedTable(
            self.spark, self.path("taxi_processed"), schemas.INGESTED_TRIPS, "month"
        )

    def clean(self, ingested_df: DataFrame) -> DataFrame:
        """Clean the ingested trips and write the valid ones."""
        return write_stage(cleaning.clean_trips(ingested_df), self.path("taxi_cleaned"))

    def clean_months(self, months: Months) -> None:
        """Clean the given months of ingested trips and write their hourly trip counts."""
        self._write_months(
            {"taxi_cleaned": cleaning.clean_trips(self.ingested())},
            months,
            "taxi_processed",
        )
        # Counting from the written table reads only two columns and avoids rerunning the cleaning rules.
        self._write_months(
            {"counts/trip_hours": star.trips_per_hour(self.cleaned(), "month")},
            months,
            "taxi_cleaned",
        )

    def cleaned(self) -> DataFrame:
        """Read the trips written by ``clean``."""
        return read_stage(self.spark, self.path("taxi_cleaned"), schemas.CLEANED_TRIPS)

    def enrich(self, cleaned_df: DataFrame, weather: DataFrame) -> DataFrame:
        """Join the cleaned trips with hourly weather and write the result."""
        return write_stage(
            enrich_with_weather(cleaned_df, weather), self.path("taxi_weather")
        )

    def enrich_months(self, months: Months) -> None:
        """Enrich the given months of cleaned trips with the stored hourly weather."""
        enriched_df = enrich_with_weather(self.cleaned(), self.hourly_weather())
        self._write_months({"taxi_weather": enriched_df}, months, "taxi_cleaned")

    def weather_checksums(self) -> dict[str, str]:
        """Return a checksum of the stored weather per file month, covering only the hours with trips."""
        weather = to_weather_fact_schema(self.hourly_weather())
        trip_hours = read_stage(
            self.spark, self.path("counts/trip_hours"), schemas.TRIP_HOURS
        )
        checksums = (
            trip_hours.join(weather, list(schemas.HOUR))
            .groupBy(month_partition_value())
            .agg(checksum(*weather.columns))
        )
        return dict(checksums.collect())

    def enriched(self) -> DataFrame:
        """Read the trips written by ``enrich``."""
        return read_stage(self.spark, self.path("taxi_weather"), schemas.ENRICHED_TRIPS)

    # Lookups

    def load_weather(self, payloads: DataFrame) -> DataFrame:
        """Write the latest reading for each hour, and quarantine invalid payloads with the reason."""
        parsed_df = weather_source.parse_payloads(payloads)
        self.quarantine(weather_source.invalid_payloads(parsed_df), "weather_payloads")
        return write_stage(
            hourly_weather(weather_source.readings(parsed_df)),
            self.path("hourly_weather"),
        )

    def hourly_weather(self) -> DataFrame:
        """Read the hourly weather written by ``load_weather``."""
        return read_stage(
            self.spark, self.path("hourly_weather"), schemas.HOURLY_WEATHER
        )

    def load_zones(self, text_df: DataFrame) -> DataFrame:
        """Parse a zone file's text into lookup rows. Malformed records are quarantined with the reason."""
        records = checkpoint(zone_source.parse_zone_records(text_df))
        self.quarantine(zone_source.malformed_records(records), "zone_records")
        zones = zone_source.valid_zones(records)
        if zones.isEmpty():
            log.warning(
                "The zone file has no usable records, so borough totals will be empty"
            )
        return zones

    # Star schema

    @property
    def catalog(self) -> Database:
        """The catalog database containing the star schema tables."""
        name = self.database or f"tripflow_{files.digest(self.root)}"
        return Database(self.spark, name, self.path("star"))

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace the given star schema tables."""
        map_concurrently(
            self.spark, lambda name: self.catalog.publish(name, tables[name]), tables
        )
        log.info(
            "Database %s lists %s",
            self.catalog.name,
            ", ".join(self.catalog.table_names()),
        )

    def publish_star(
        self, enriched_df: DataFrame, zones: DataFrame
    ) -> dict[str, DataFrame]:
        """Create or replace all four star schema tables."""
        self.publish_trips(enriched_df)
        self.publish_hours()
        self.publish_zones(zones)
        return self.star_tables()

    def publish_trips(
        self, enriched_df: DataFrame, months: Months = None, source: str | None = None
    ) -> None:
        """Overwrite the given month partitions of the trip fact table and its zone-hour counts.

        The month is a partition directory only, not a column of the published fact table.
        ``source`` names the stored stage that ``enriched_df`` was read from, if any.
        """
        fact_df = star.fact_taxi_trip(enriched_df, "month", dated_in="taxi_date")
        counts = star.zone_hours(enriched_df)
        self._write_months(
            {"star/fact_taxi_trip": fact_df, "counts/zone_hours": counts},
            months,
            source,
        )
        self.catalog.adopt("fact_taxi_trip", schemas.STAR["fact_taxi_trip"])

    def zone_hours(self) -> DataFrame:
        """Read the zone-hour counts written by ``publish_trips``."""
        return read_stage(
            self.spark, self.path("counts/zone_hours"), schemas.ZONE_HOURS
        )

    def demand(self) -> DataFrame:
        """Return hourly demand for the published trips, used as model input."""
        return hourly_demand_from_counts(self.zone_hours())

    def publish_hours(self) -> None:
        """Create or replace the time dimension and weather fact table for the published trips."""
        self.publish(star.hourly_tables(self.zone_hours()))

    def publish_zones(self, zones: DataFrame) -> DataFrame:
        """Create or replace only the location dimension."""
        self.publish({"dim_location": star.dim_location(zones)})
        return self.star_table("dim_location")

    def star_table(self, name: str) -> DataFrame:
        """Read a published table from the catalog by name."""
        return self.catalog.read(name, schemas.STAR[name])

    def star_tables(self) -> dict[str, DataFrame]:
        """Read all four published tables."""
        return {name: self.star_table(name) for name in schemas.STAR}

    # Exports

    def export_star(
        self, names: Collection[str] = tuple(schemas.STAR)
    ) -> dict[str, DataFrame]:
        """Export the given published tables (all four by default) as CSV."""

        def export_table(name: str) -> None:
            if name == "fact_taxi_trip":
                self.export_trips()
            else:
                csv.write_csv(self.star_table(name), self.path(f"exports/star/{name}"))

        map_concurrently(self.spark, export_table, names)
        return self.star_exports(names)

    def export_trips(self, months: Months = None) -> None:
        """Export the given months of the trip fact table as CSV, partitioned by month."""
        path_suffix = substring_index("_metadata.file_path", "/month=", -1)
        fact_df = self.star_table("fact_taxi_trip").withColumn(
            "month", substring_index(path_suffix, "/", 1)
        )
        source = self.catalog.location_of("fact_taxi_trip")
        overwrite_month_partitions(
            fact_df,
            self.path("exports/star/fact_taxi_trip"),
            months,
            csv.csv_writer,
            source,
        )

    def star_exports(
        self, names: Collection[str] = tuple(schemas.STAR)
    ) -> dict[str, DataFrame]:
        """Read the CSV exports written by ``export_star``."""
        return {
            name: csv.read_csv(
                self.spark, self.path(f"exports/star/{name}"), schemas.STAR[name]
            )
            for name in names
        }

    def export_zone_totals(
        self, trips: DataFrame, count_col: str | None = None
    ) -> DataFrame:
        """Export trip counts per pickup zone as CSV, sorted by zone id."""
        csv.write_csv(
            totals.trips_per_zone(trips, count_col),
            self.path("exports/total_trips_per_zone"),
        )
        return self.zone_totals()

    def zone_totals(self) -> DataFrame:
        """Read the CSV export written by ``export_zone_totals``."""
        return csv.read_csv(
            self.spark, self.path("exports/total_trips_per_zone"), schemas.ZONE_TOTALS
        )

    def export_borough_totals(
        self, trips: DataFrame, locations: DataFrame, count_col: str | None = None
    ) -> DataFrame:
        """Export trip counts per pickup borough as CSV, sorted by count descending."""
        borough_counts = totals.trips_per_borough(trips, locations, count_col)
        csv.write_csv(borough_counts, self.path("exports/total_trips_per_borough"))
        return self.borough_totals()

    def borough_totals(self) -> DataFrame:
        """Read the CSV export written by ``export_borough_totals``."""
        return csv.read_csv(
            self.spark,
            self.path("exports/total_trips_per_borough"),
            schemas.BOROUGH_TOTALS,
        )

    def export_predictions(
        self, demand: DataFrame, predictor: DemandPredictor
    ) -> DataFrame:
        """Export actual and predicted demand for all rows, including the training set."""
        csv.write_predictions(
            predictor.predict(demand), self.path("exports/fact_predicted_demand")
        )
        return self.predictions()

    def predictions(self) -> DataFrame:
        """What ``export_predictions`` wrote."""
        return csv.read_predictions(
            self.spark, self.path("exports/fact_predicted_demand")
        )
