"""Tests that pipeline runs avoid redundant table scans and file listings, even with edge-case data."""

from unittest.mock import patch

from tests.comparing import assert_tables_equal, run_sql
from tests.reading import track_table_reads
from tests.samples import SMALL_MODEL
from tripflow.model.features import LABEL, PREDICTION
from tripflow.model.predictor import DemandPredictor
from tripflow.operators import cleaning, star
from tripflow.plans import upkeep
from tripflow.plans.definitions import load_sql_definition
from tripflow.plans.end_to_end import Inputs, run_stages
from tripflow.plans.warehouse import Warehouse
from tripflow.schemas import TRIP_HOURS, ZONE_HOUR
from tripflow.storage.parquet import read_stage

STAGES_THROUGH_PUBLISH_HOURS = [
    "ingest",
    "clean",
    "load_weather",
    "enrich",
    "publish_trips",
    "publish_hours",
]


def test_reissue_propagation_rereads_only_rewritten_tables(spark, awkward, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    demand_patch = patch.object(
        Warehouse, "demand", autospec=True, side_effect=Warehouse.demand
    )
    with demand_patch as demand_spy, track_table_reads(tmp_path) as reads:
        sizes_df = upkeep.propagate_reissued_months(
            spark, awkward.folder, warehouse.root, SMALL_MODEL
        )

    assert_tables_equal(
        sizes_df,
        run_sql(awkward.folder, load_sql_definition("propagate_reissued_months")),
    )
    scored_df = DemandPredictor.load(spark, warehouse.path("model")).predict(
        warehouse.demand()
    )
    assert_tables_equal(
        warehouse.predictions().drop("predicted_text"),
        scored_df.select(*ZONE_HOUR, LABEL, PREDICTION),
    )
    # Once for the initial load and once for the reissue.
    assert demand_spy.call_count == reads.scans["counts/trip_hours"] == 2
    assert reads.listings["star/dim_location"] == reads.listings["hourly_weather"] == 1


def test_hourly_tables_are_built_without_recleaning_trips_or_rescanning_counts(
    spark, dataset, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    with track_table_reads(tmp_path) as reads:
        run_stages(Inputs.of_dataset(dataset), warehouse, STAGES_THROUGH_PUBLISH_HOURS)

    trips_df = cleaning.clean_trips(warehouse.ingested())
    assert_tables_equal(
        read_stage(spark, warehouse.path("counts/trip_hours"), TRIP_HOURS),
        star.trips_per_hour(trips_df, "month"),
    )
    assert_tables_equal(
        warehouse.star_table("dim_time"), star.dim_time(star.trips_per_hour(trips_df))
    )
    assert_tables_equal(
        warehouse.star_table("fact_weather"), star.fact_weather(warehouse.enriched())
    )
    month_partitions = list(tmp_path.glob("taxi_processed/month=*"))
    assert reads.scans["taxi_processed"] == len(month_partitions)
    assert reads.scans["counts/zone_hours"] == (1 if month_partitions else 0)
