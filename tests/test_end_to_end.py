"""Test the pipeline end to end: outputs, incremental reruns and recovery after a failure."""

from pathlib import Path

import pytest

from tests import samples
from tests.comparing import (
    assert_rows_equal,
    assert_tables_equal,
    get_file_mtimes,
    run_sql,
)
from tests.samples import SMALL_MODEL, land_trips, make_trip, make_weather_body
from tests.stopping import inject_failure
from tripflow.model.predictor import DemandPredictor
from tripflow.operators.cleaning import clean_trips
from tripflow.plans import loading, upkeep
from tripflow.plans.dataset import Dataset
from tripflow.plans.definitions import load_sql_definition
from tripflow.plans.end_to_end import Inputs, output_sizes, run_stages
from tripflow.plans.warehouse import Warehouse
from tripflow.storage.catalog import Database
from tripflow.storage.ledger import StageManifest

POST_ENRICH_STAGES = """
    publish_trips publish_hours export_trips export_hours zone_totals borough_totals train export_predictions
""".split()
TRIP_FOLDERS = [
    "taxi_processed",
    "taxi_cleaned",
    "taxi_weather",
    "star/fact_taxi_trip",
    "exports/star/fact_taxi_trip",
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_output_sizes_match_sql_definition_and_rerun_is_noop(spark, dataset, warehouse):
    sizes_df = loading.run_all_stages(
        spark, dataset.folder, warehouse.root, SMALL_MODEL
    )
    assert_tables_equal(
        sizes_df, run_sql(dataset.folder, load_sql_definition("run_all_stages"))
    )
    assert run_stages(Inputs.of_dataset(dataset), warehouse, settings=SMALL_MODEL) == []


def test_restart_resumes_from_failed_stage(awkward, warehouse):
    inputs = Inputs.of_dataset(awkward)
    with inject_failure(Database, "adopt"):
        run_stages(inputs, warehouse, settings=SMALL_MODEL)
    with pytest.raises(RuntimeError, match="publish_trips has no finished output"):
        run_stages(inputs, warehouse, ["zone_totals"])

    assert run_stages(inputs, warehouse, settings=SMALL_MODEL) == POST_ENRICH_STAGES
    assert_tables_equal(
        output_sizes(warehouse),
        run_sql(awkward.folder, load_sql_definition("run_all_stages")),
    )


def test_corrupt_output_triggers_stage_rerun(awkward, warehouse):
    inputs = Inputs.of_dataset(awkward)
    run_stages(inputs, warehouse, ["ingest", "clean"])
    part_file = next(Path(warehouse.path("taxi_cleaned")).rglob("*.parquet"))
    part_file.write_bytes(part_file.read_bytes()[:100])
    assert run_stages(inputs, warehouse, ["ingest", "clean"]) == ["clean"]
    assert_tables_equal(warehouse.cleaned(), clean_trips(warehouse.ingested()))


def test_changed_input_reruns_only_downstream_stages(spark, warehouse, tmp_path):
    dataset = Dataset(
        spark, samples.write_dataset(tmp_path, raw_trips=[samples.make_trip()])
    )
    stages = [
        "ingest",
        "clean",
        "load_weather",
        "enrich",
        "publish_trips",
        "publish_zones",
        "borough_totals",
    ]
    assert run_stages(Inputs.of_dataset(dataset), warehouse, stages) == stages

    samples.write_table(
        Path(dataset.path("zone_lookup")),
        "zone_lookup",
        [samples.make_zone(1, "North")],
    )
    assert run_stages(Inputs.of_dataset(dataset), warehouse, stages) == [
        "publish_zones",
        "borough_totals",
    ]
    assert warehouse.borough_totals().collect() == [("North", 1)]


def test_incremental_run_rewrites_only_affected_partitions_and_matches_full_rebuild(
    spark, warehouse, tmp_path
):
    def run_pipeline(target_warehouse: Warehouse) -> list[str]:
        return run_stages(
            Inputs.of_dataset(Dataset(spark, str(landing_dir))),
            target_warehouse,
            settings=SMALL_MODEL,
        )

    def get_january_mtimes() -> list[dict]:
        return [
            get_file_mtimes(Path(warehouse.path(f"{folder}/month=2025-01")))
            for folder in TRIP_FOLDERS
        ]

    (landing_dir := tmp_path / "landed").joinpath("weather").mkdir(parents=True)
    (landing_dir / "zones.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,North,Market,Core\n"
    )
    (landing_dir / "weather/a.json").write_text(
        make_weather_body(("2025-01-06T08:00", 1.5, 0, 3))
    )
    land_trips(landing_dir / "trips", "2025-01", [make_trip(), make_trip(origin=2)])
    land_trips(landing_dir / "trips", "2025-06", [make_trip("2025-06-30 23:00")])
    run_pipeline(warehouse)
    january_mtimes = get_january_mtimes()

    land_trips(
        landing_dir / "trips",
        "2025-07",
        [make_trip("2025-07-01 08:00"), make_trip("2025-06-30 23:30")],
    )
    (landing_dir / "weather/b.json").write_text(
        make_weather_body(("2025-06-30T23:00", 20, 0, 0))
    )
    assert "train" not in run_pipeline(warehouse)
    assert get_january_mtimes() == january_mtimes

    run_pipeline(rebuilt_warehouse := Warehouse(spark, str(tmp_path / "rebuilt")))
    assert_tables_equal(output_sizes(warehouse), output_sizes(rebuilt_warehouse))
    assert_tables_equal(warehouse.enriched(), rebuilt_warehouse.enriched())
    for name, exported_df in warehouse.star_exports().items():
        assert_tables_equal(exported_df, rebuilt_warehouse.star_table(name))

    # A model promoted into the warehouse is used to export predictions and is not overwritten by retraining.
    DemandPredictor.load(spark, rebuilt_warehouse.path("model")).save(
        spark, warehouse.path("model")
    )
    assert run_pipeline(warehouse) == ["export_predictions"]


def test_corrections_propagate_to_all_outputs_after_failures_and_persist(
    spark, awkward, warehouse
):
    def propagate():
        return upkeep.propagate_reissued_months(
            spark, awkward.folder, warehouse.root, SMALL_MODEL
        )

    with inject_failure(StageManifest, "sign", call=2):
        propagate()
    with pytest.raises(
        RuntimeError, match="ingest has no finished output for month 2025-02"
    ):
        run_stages(Inputs(), warehouse, ["clean"])
    january_mtimes = [
        get_file_mtimes(Path(warehouse.path(f"{folder}/month=2025-01")))
        for folder in TRIP_FOLDERS
    ]
    with inject_failure(StageManifest, "sign", call=4):
        propagate()

    assert_tables_equal(
        propagate(),
        run_sql(awkward.folder, load_sql_definition("propagate_reissued_months")),
    )
    assert [
        get_file_mtimes(Path(warehouse.path(f"{folder}/month=2025-01")))
        for folder in TRIP_FOLDERS
    ] == january_mtimes
    assert (
        run_stages(
            Inputs.of_dataset(awkward, with_reissue=True),
            warehouse,
            settings=SMALL_MODEL,
        )
        == []
    )


def test_correction_persists_after_new_files_and_can_empty_a_partition(
    spark, warehouse, tmp_path
):
    def reload_months(months: list[str], reissued_rows: list[dict]) -> None:
        original_rows = [make_trip(month=month) for month in months]
        data_dir = samples.write_dataset(
            tmp_path, raw_trips=original_rows, reissued_trips=reissued_rows
        )
        upkeep.reload_reissued_months(spark, data_dir, warehouse.root)
        run_stages(
            Inputs.of_dataset(Dataset(spark, data_dir)), warehouse, ["ingest", "clean"]
        )

    reload_months(["2025-01", "2025-02"], [])
    reload_months(["2025-01", "2025-02"], [make_trip(month="2025-02", fare=-1.0)])
    january_mtimes = get_file_mtimes(Path(warehouse.path("taxi_cleaned/month=2025-01")))
    reload_months(["2025-01", "2025-02", "2025-03"], [make_trip(month="2025-07")])

    valid_rows = [("2025-01", 10.0), ("2025-03", 10.0), ("2025-07", 10.0)]
    assert_rows_equal(
        warehouse.ingested().select("month", "fare_amount"),
        [*valid_rows, ("2025-02", -1.0)],
    )
    assert_rows_equal(warehouse.cleaned().select("month", "fare_amount"), valid_rows)
    assert (
        get_file_mtimes(Path(warehouse.path("taxi_cleaned/month=2025-01")))
        == january_mtimes
    )


def test_single_stage_runs_from_persisted_upstream_output(awkward, warehouse):
    run_stages(Inputs.of_dataset(awkward), warehouse, ["ingest"])
    assert run_stages(Inputs(), warehouse, ["clean"]) == ["clean"]
    with pytest.raises(ValueError, match="weather input is missing"):
        run_stages(Inputs(), warehouse, ["load_weather"])
    with pytest.raises(ValueError, match="No such stage: polish"):
        run_stages(Inputs(), warehouse, ["polish"])
