"""Jobs that incrementally apply later deliveries to an existing table.

If the table does not exist in ``out_dir``, it is built from the initial delivery. Later runs update only the
data affected by a reissue or revision. Accepted corrections are preserved when the initial delivery changes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripflow.incremental.reissues import DemandStore, validate_reissue
from tripflow.incremental.star_refresh import IncrementalStarSchema
from tripflow.incremental.weather_backfill import EnrichedTripsTable
from tripflow.model.settings import DEFAULT_SETTINGS, ModelSettings
from tripflow.operators import weather
from tripflow.plans.dataset import Dataset
from tripflow.plans.end_to_end import (
    Inputs,
    WarehouseState,
    daily_output_sizes,
    run_stages,
)
from tripflow.plans.warehouse import REJECTED_FILES_PATH, Warehouse
from tripflow.storage import files
from tripflow.storage.scratch import checkpoint


def _build_if_needed(
    data: Dataset, warehouse: Warehouse, table: str, build_fn: Callable[[], object]
) -> None:
    build_log = files.Journal(data.spark, warehouse.path(f"_built/{table}"))
    success_entry = {
        "from": files.compute_fingerprint(data.spark, [data.path("raw_trips")])
    }
    is_built = build_log and build_log[-1]
    if not is_built or (build_log[-1] != success_entry and data.has("raw_trips")):
        # An empty entry marks the build as incomplete until it succeeds.
        build_log.append({})
        build_fn()
        build_log.append(success_entry)


def reload_reissued_months(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the initial delivery, then overwrite or add the month partition for each valid reissued file."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    run_stages(Inputs.of_dataset(data, with_reissue=True), warehouse, ["ingest"])
    return warehouse.ingested()


def propagate_reissued_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Propagate reissued months to all stages, exports and the model, and return each output's daily size."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    base_inputs = Inputs.of_dataset(data)
    state = WarehouseState(warehouse)
    # An interrupted correction leaves an incomplete month that only the reissue can repair.
    if not state.ledger("ingest").broken():
        run_stages(base_inputs, warehouse, settings=settings, state=state)
    run_stages(
        Inputs.of_dataset(data, with_reissue=True),
        warehouse,
        settings=settings,
        state=state,
    )
    # Process any files that arrived in the meantime; corrections are preserved.
    run_stages(base_inputs, warehouse, settings=settings, state=state)
    return daily_output_sizes(warehouse)


def merge_reissued_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the demand store from the initial delivery, merge in reissued files, and return the changes."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    store = DemandStore(spark, warehouse.path("demand_store"))
    _build_if_needed(
        data, warehouse, "demand_store", lambda: store.build(data.raw_trips())
    )
    store.replace_files(
        validate_reissue(data.reissued_trips(), warehouse.path(REJECTED_FILES_PATH))
    )
    return store.changes()


def refresh_star_by_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new trip files into the incremental star schema, and return each hour's id, trip count and weather."""
    data = Dataset(spark, data_dir)
    star = IncrementalStarSchema(
        spark, Warehouse.at(spark, out_dir).path("growing_star")
    )
    star.add_files(data.raw_trips(), data.pickup_weather())
    return star.hour_summary()


def backfill_revised_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write trips with the earliest weather readings, backfill the latest ones, and return the updated trips."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    readings = checkpoint(data.readings())
    enriched_table = EnrichedTripsTable(spark, warehouse.path("taxi_weather_by_date"))

    def run_initial_load() -> None:
        enriched_table.write(
            weather.enrich_with_weather(
                data.trips(), weather.earliest_readings(readings)
            )
        )

    _build_if_needed(data, warehouse, "taxi_weather_by_date", run_initial_load)
    enriched_table.backfill(weather.newest_readings(readings))
    return enriched_table.revised_trips()
