"""Tests for auditing, compacting and reporting on a warehouse without access to its raw input."""

import math
import shutil
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, nanvl

from tests.comparing import (
    assert_rows_equal,
    assert_tables_equal,
    get_file_mtimes,
    row_counts,
    to_sorted_rows,
    run_sql,
)
from tests.reading import track_table_reads
from tests.samples import make_weather_payload, make_trip, write_dataset, make_zone
from tests.stopping import inject_failure
from tripflow.cli import discover_jobs
from tripflow.incremental.compaction import TableCompactor
from tripflow.plans import loading, quality, stored, upkeep
from tripflow.plans.dataset import Dataset
from tripflow.plans.definitions import load_sql_definition
from tripflow.plans.end_to_end import Inputs, run_stages
from tripflow.plans.warehouse import Warehouse
from tripflow.schemas import PICKUP
from tripflow.storage.files import Journal
from tripflow.storage.scratch import checkpoint

TRIPS = [
    make_trip(),
    make_trip(),
    make_trip(fare=float("nan")),
    make_trip(fare=0.0),
    make_trip("2025-02-03 19:00", month="2025-02"),
]
STAGES_THROUGH_STAR_SCHEMA = [
    "ingest",
    "clean",
    "load_weather",
    "enrich",
    "publish_trips",
    "publish_hours",
    "publish_zones",
]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("built")
    weather_payloads = [
        make_weather_payload(1, "2025-07-01", ("2025-01-06T08:00", 1.5, None, 3))
    ]
    tables = {
        "raw_trips": TRIPS,
        "weather_payloads": weather_payloads,
        "zone_lookup": [make_zone(1, "North")],
    }
    dataset = Dataset(spark, write_dataset(base_dir / "in", **tables))
    run_stages(
        Inputs.of_dataset(dataset),
        Warehouse(spark, str(base_dir / "warehouse")),
        STAGES_THROUGH_STAR_SCHEMA,
    )
    return base_dir


@pytest.fixture
def warehouse(spark, built, tmp_path) -> Warehouse:
    """Return a copy of a small warehouse, isolated from its raw input."""
    return Warehouse(
        spark, str(shutil.copytree(built / "warehouse", tmp_path / "copy"))
    )


def test_up_to_date_warehouse_passes_audit_and_is_profiled_without_modification(
    spark, warehouse, tmp_path
):
    mtimes_before = get_file_mtimes(Path(warehouse.root))
    daily_audit = stored.audit_stored_warehouse(
        spark, warehouse.root, str(tmp_path / "out")
    ).toArrow()
    assert set(
        to_sorted_rows(daily_audit.select(["missing_rows", "surplus_rows"]))
    ) == {(0, 0)}
    assert len(daily_audit) == 10 and (
        "taxi_weather",
        "2025-01-06",
        3,
        3,
        0,
        0,
    ) in to_sorted_rows(daily_audit)
    assert get_file_mtimes(Path(warehouse.root)) == mtimes_before

    reports = {
        report_dir.name: to_sorted_rows(pq.read_table(report_dir))
        for report_dir in (tmp_path / "out/audit").iterdir()
    }
    assert ("taxi_processed", 5, None) in reports["tables"] and len(
        reports["preview_taxi_cleaned"]
    ) == 4
    assert reports["time_category_counts"] == [("Malam", 1), ("Pagi", 3)]
    assert (
        reports["numeric_summary"][0][:3] == ("fare_amount", 3, 10.0)
        and reports["weather_mismatches"] == []
    )


def test_audit_reports_modified_missing_and_unreadable_tables(
    spark, warehouse, tmp_path
):
    modified_columns = {
        "temperature_2m": col("temperature_2m") + 1,
        "fare_amount": nanvl("fare_amount", lit(None)),
    }
    checkpoint(warehouse.enriched().withColumns(modified_columns)).write.parquet(
        warehouse.path("taxi_weather"), "overwrite"
    )
    Path(warehouse.path("star/dim_time")).rename(tmp_path / "elsewhere")
    # Deliberately corrupt one data file.
    next(iter(get_file_mtimes(Path(warehouse.path("taxi_cleaned"))))).write_text(
        "not Parquet"
    )

    daily_audit_df = stored.audit_stored_warehouse(
        spark, warehouse.root, str(tmp_path / "out")
    )
    assert_rows_equal(
        daily_audit_df.where("pickup_date = '2025-01-06'").drop("pickup_date"),
        [
            ("taxi_cleaned", 0, 3, 3, 0),
            ("taxi_weather", 3, 3, 1, 1),
            ("fact_taxi_trip", 3, 3, 0, 0),
            ("dim_time", 0, 1, 1, 0),
            ("fact_weather", 1, 1, 0, 0),
        ],
    )
    tables = to_sorted_rows(pq.read_table(tmp_path / "out/audit/tables"))
    problems = {name: problem.split()[0] for name, _, problem in tables if problem}
    assert problems == {"dim_time": "absent", "taxi_cleaned": "unreadable"}
    assert [
        row[:2]
        for row in to_sorted_rows(
            pq.read_table(tmp_path / "out/audit/weather_mismatches")
        )
    ] == [("2025-01-06", 8)]


def test_audit_scans_each_table_once_then_only_mismatched_months(
    spark, warehouse, tmp_path
):
    february_df = (
        warehouse.ingested()
        .where("month = '2025-02'")
        .withColumn("fare_amount", lit(11.0))
    )
    warehouse.ingested_table.replace_partitions(checkpoint(february_df))
    with track_table_reads(warehouse.root) as reads:
        daily_audit_df = stored.audit_stored_warehouse(
            spark, warehouse.root, str(tmp_path / "out")
        )

    # On top of the initial scan, each stage preview, the expected rows and the numeric summary add one scan each.
    expected_scans = {
        "taxi_processed": 3,
        "taxi_cleaned": 3,
        "taxi_weather": 2,
        "star/fact_taxi_trip": 1,
    }
    assert {table: reads.scans[table] for table in expected_scans} == expected_scans
    # Deliberately corrupt the January partitions so the row-level comparison fails if it rereads them.
    for part_file in Path(warehouse.root).rglob("month=2025-01/part-*"):
        part_file.write_text("not Parquet")
    expected_mismatches = [
        (table, "2025-02-03", 1, 1, 1, 1)
        for table in ("taxi_cleaned", "taxi_weather", "fact_taxi_trip")
    ]
    assert_rows_equal(
        daily_audit_df.where("missing_rows + surplus_rows > 0"), expected_mismatches
    )


@pytest.mark.parametrize("folders", [["month"], []], ids=["by month", "flat"])
def test_audit_counts_duplicate_null_date_and_wrong_partition_rows_exactly(
    spark, warehouse, tmp_path, folders
):
    # Inject bad data: null out January's month, and write February's trip twice plus once with a null pickup time.
    enriched_df = checkpoint(
        warehouse.enriched().withColumn("pickup_date", col("taxi_date"))
    )
    january_df, february_df = (
        enriched_df.where(col("month") == month) for month in ("2025-01", "2025-02")
    )
    null_pickup_df = february_df.withColumns(
        dict.fromkeys([PICKUP, "time_category"], lit(None))
    )
    corrupted_df = (
        january_df.withColumn("month", lit(None))
        .union(february_df)
        .union(february_df)
        .union(null_pickup_df)
    )
    for table in ("taxi_cleaned", "star/fact_taxi_trip"):
        corrupted_df.write.parquet(warehouse.path(table), "overwrite", folders)

    daily_audit_df = stored.audit_stored_warehouse(
        spark, warehouse.root, str(tmp_path / "out")
    )
    assert_rows_equal(
        daily_audit_df.where("table_name IN ('taxi_cleaned', 'fact_taxi_trip')"),
        [
            ("taxi_cleaned", None, 1, 0, 0, 1),
            ("taxi_cleaned", "2025-01-06", 3, 3, 3, 3),
            ("taxi_cleaned", "2025-02-03", 2, 1, 0, 1),
            ("fact_taxi_trip", None, 1, 0, 0, 1),
            ("fact_taxi_trip", "2025-01-06", 3, 3, 0, 0),
            ("fact_taxi_trip", "2025-02-03", 2, 1, 0, 1),
        ],
    )
    assert ("taxi_cleaned", 6, None) in to_sorted_rows(
        pq.read_table(tmp_path / "out/audit/tables")
    )
    assert to_sorted_rows(
        pq.read_table(tmp_path / "out/audit/time_category_counts")
    ) == [(None, 1), ("Malam", 2), ("Pagi", 3)]


def test_type_mismatch_in_uncompared_column_marks_table_unreadable(
    spark, warehouse, tmp_path
):
    # Deliberately write one column of each table with the wrong type.
    for table, column in {
        "taxi_weather": "precipitation",
        "star/dim_time": "time_id",
    }.items():
        corrupted_df = spark.read.parquet(warehouse.path(table)).withColumn(
            column, lit("text")
        )
        checkpoint(corrupted_df).write.parquet(warehouse.path(table), "overwrite")

    stored.audit_stored_warehouse(spark, warehouse.root, str(tmp_path / "out"))
    tables = to_sorted_rows(pq.read_table(tmp_path / "out/audit/tables"))
    problems = [
        (name, count, problem.split()[0]) for name, count, problem in tables if problem
    ]
    assert problems == [
        ("dim_time", 0, "unreadable"),
        ("taxi_weather", 0, "unreadable"),
    ]


def test_audit_fails_without_ingested_trips(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="taxi_processed is absent.*fact_taxi_trip is absent"
    ):
        stored.audit_stored_warehouse(spark, str(tmp_path))


def test_jobs_run_from_persisted_stages(spark, built, warehouse):
    mtimes_before = get_file_mtimes(Path(warehouse.path("star")))
    for job_name in (
        "publish_star_schema",
        "export_star_csv",
        "numeric_summary",
        "reconcile_star_totals",
    ):
        assert_tables_equal(
            discover_jobs()[job_name](spark, warehouse.root),
            run_sql(built / "in", load_sql_definition(job_name)),
        )
    assert row_counts(quality.preview_cleaned(spark, warehouse.root)) == row_counts(
        warehouse.cleaned()
    )
    assert get_file_mtimes(Path(warehouse.path("star"))) == mtimes_before


def test_publish_persists_enriched_stage_and_export_reuses_it(spark, built, tmp_path):
    loading.publish_star_schema(spark, str(built / "in"), str(tmp_path))
    mtimes_before = [
        get_file_mtimes(tmp_path / subdir) for subdir in ("taxi_weather", "star")
    ]
    loading.export_star_csv(spark, str(built / "in"), str(tmp_path))
    assert [
        get_file_mtimes(tmp_path / subdir) for subdir in ("taxi_weather", "star")
    ] == mtimes_before


@pytest.fixture
def scattered(spark, awkward, tmp_path) -> Warehouse:
    """Return a warehouse with ingested trips in many overlapping files and a partition with only an empty file."""
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.ingested_table.overwrite(awkward.ingested_trips().repartition(6))
    awkward.ingested_trips().limit(0).drop("month").write.parquet(
        warehouse.path("taxi_processed/month=2025-12")
    )
    return warehouse


def test_compaction_writes_fewer_time_ordered_files_and_preserves_rows(
    spark, awkward, scattered, tmp_path
):
    compacted_df = stored.compact_trip_table(
        spark, scattered.root, scattered.root, max_rows=100
    )
    assert_tables_equal(
        compacted_df.drop("file_number"),
        run_sql(awkward.folder, load_sql_definition("ingest_monthly_files")),
    )

    compacted_pdf = compacted_df.toPandas().fillna(
        {"month": "none", PICKUP: pd.Timestamp.min}
    )
    for _, month_pdf in compacted_pdf.groupby("month"):
        file_stats = month_pdf.groupby("file_number")[PICKUP].agg(
            ["size", "min", "max"]
        )
        assert list(file_stats.index) == list(range(1, len(file_stats) + 1)) and len(
            file_stats
        ) <= math.ceil(len(month_pdf) / 50)
        assert (
            file_stats["size"].max() <= 100
            and (
                file_stats["max"].to_numpy()[:-1] <= file_stats["min"].to_numpy()[1:]
            ).all()
        )
    compacted_mtimes = get_file_mtimes(tmp_path / "taxi_processed")
    report_pdf = pd.read_parquet(tmp_path / "compaction_report")
    assert (
        len(compacted_mtimes)
        == len(compacted_pdf.groupby(["month", "file_number"]))
        == report_pdf.files_after.sum()
    )
    assert report_pdf.files_before.sum() == 31 and list(report_pdf.rows_before) == list(
        report_pdf.rows_after
    )
    assert not list((tmp_path / "taxi_processed_compaction").rglob("*.parquet"))

    stored.compact_trip_table(spark, scattered.root, max_rows=100)
    assert get_file_mtimes(tmp_path / "taxi_processed") == compacted_mtimes


@pytest.mark.parametrize(
    "step",
    [(Journal, "append", 1), (TableCompactor, "_rewrite", 3), (Journal, "append", 2)],
    ids=["copied", "partly rewritten", "rewritten"],
)
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    spark, awkward, scattered, step
):
    with inject_failure(*step):
        stored.compact_trip_table(spark, scattered.root)
    compacted_df = stored.compact_trip_table(spark, scattered.root)
    expected_sql = f"SELECT *, 1::BIGINT AS file_number FROM ({load_sql_definition('ingest_monthly_files')})"
    assert_tables_equal(compacted_df, run_sql(awkward.folder, expected_sql))


def test_compaction_preserves_corrections_and_does_not_trigger_downstream_stages(
    spark, awkward, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    corrected_trips = upkeep.reload_reissued_months(
        spark, awkward.folder, warehouse.root
    ).toArrow()
    run_stages(Inputs(), warehouse, ["clean"])
    with inject_failure(TableCompactor, "_rewrite", 2):
        stored.compact_trip_table(spark, warehouse.root, max_rows=50)
    assert run_stages(Inputs.of_dataset(awkward), warehouse, ["ingest", "clean"]) == []
    assert_tables_equal(warehouse.ingested(), corrected_trips)
