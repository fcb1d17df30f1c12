"""Jobs that build the warehouse: trip stages, lookups, the star schema and its exports."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.model.settings import DEFAULT_SETTINGS, ModelSettings
from tripflow.operators import cleaning, profiling, star
from tripflow.plans.dataset import Dataset
from tripflow.plans.end_to_end import Inputs, Stage, output_sizes, run_stages
from tripflow.plans.warehouse import Warehouse
from tripflow.schemas import HOUR
from tripflow.sources.zones import latest_zone_file


def ingest_monthly_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine the year's trip files into one table partitioned by the month in each file's name."""
    return Warehouse.at(spark, out_dir).ingest(
        Dataset(spark, data_dir).first_delivery()
    )


def clean_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop incomplete and implausible trips, add duration, hour and category columns, and write the result."""
    return Warehouse.at(spark, out_dir).clean(
        cleaning.with_file_month(Dataset(spark, data_dir).raw_trips())
    )


def load_hourly_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest valid reading for each hour and quarantine invalid payloads."""
    return Warehouse.at(spark, out_dir).load_weather(
        Dataset(spark, data_dir).weather_payloads()
    )


def enrich_with_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each valid trip with the weather for its pickup hour and write the result."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    if out_dir is None or data.warehouse():
        return warehouse.enrich(data.trips(), data.hourly_weather())
    # Record the stage in the ledger so a later publish job can reuse its output.
    run_stages(
        Inputs.of_dataset(data),
        warehouse,
        ["enrich"],
        replacing=_direct_enrichment_stages(data, warehouse),
    )
    return warehouse.enriched()


def load_zone_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the location dimension from the latest zone file and quarantine malformed records."""
    warehouse = Warehouse.at(spark, out_dir)
    return warehouse.publish_zones(
        warehouse.load_zones(latest_zone_file(Dataset(spark, data_dir).zone_files()))
    )


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: one row per hour with trips, numbered chronologically."""
    return star.dim_time(star.trips_per_hour(Dataset(spark, data_dir).trips()))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension: the zone lookup with missing-value tokens converted to nulls."""
    return Dataset(spark, data_dir).locations()


def fact_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weather fact table: the reading for each hour with trips."""
    data = Dataset(spark, data_dir)
    return (
        star.trips_per_hour(data.trips())
        .select(*HOUR)
        .join(data.pickup_weather(), list(HOUR), "left")
    )


def fact_taxi_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip fact table: every valid trip with its date and hour keys."""
    return star.fact_taxi_trip(Dataset(spark, data_dir).trips())


def publish_star_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish both dimensions and both fact tables to the catalog, then read them back by name and describe them."""
    return profiling.describe_tables(
        _refresh_star_tables(Dataset(spark, data_dir), out_dir).star_tables()
    )


def export_star_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the current star tables as CSV, then read them back and count the values in each column."""
    warehouse = _refresh_star_tables(
        Dataset(spark, data_dir),
        out_dir,
        "export_trips",
        "export_hours",
        "export_zones",
    )
    return profiling.describe_columns(warehouse.star_exports())


def _refresh_star_tables(
    data: Dataset, out_dir: str | None, *extra_stages: str
) -> Warehouse:
    """Refresh the enriched stage from the available inputs, then refresh the star tables from it."""
    inputs = Inputs.of_dataset(data)
    warehouse = (not out_dir and data.warehouse()) or Warehouse.at(data.spark, out_dir)
    stages = [
        "enrich",
        "publish_trips",
        "publish_hours",
        "publish_zones",
        *extra_stages,
    ]
    if warehouse.ledger("ingest").has_run:
        run_stages(inputs, warehouse, ["ingest", "clean", "load_weather", *stages])
    else:
        run_stages(
            inputs,
            warehouse,
            stages,
            replacing=_direct_enrichment_stages(data, warehouse),
        )
    return warehouse


def _direct_enrichment_stages(data: Dataset, warehouse: Warehouse) -> dict[str, Stage]:
    return {
        "enrich": Stage(
            ["trips", "weather"],
            lambda: warehouse.enrich(data.trips(), data.hourly_weather()),
        )
    }


def trips_per_zone(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the number of trips per pickup zone as CSV."""
    return Warehouse.at(spark, out_dir).export_zone_totals(
        Dataset(spark, data_dir).trips()
    )


def trips_per_borough(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the number of trips per pickup borough as CSV, sorted by descending count."""
    data = Dataset(spark, data_dir)
    return Warehouse.at(spark, out_dir).export_borough_totals(
        data.trips(), data.locations()
    )


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update every stage from ingest to prediction export and return each output's size."""
    warehouse = Warehouse.at(spark, out_dir)
    run_stages(
        Inputs.of_dataset(Dataset(spark, data_dir)), warehouse, settings=settings
    )
    return output_sizes(warehouse)
