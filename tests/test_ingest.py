"""Tests for reading monthly source files and ingesting them into month partitions."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows_equal, assert_tables_equal, get_file_mtimes
from tests.samples import trip_file_name, land_trips, make_trip
from tripflow.functions.file_names import year_glob
from tripflow.operators.cleaning import valid_trips
from tripflow.plans.warehouse import Warehouse
from tripflow.schemas import TRIP_COLUMNS
from tripflow.sources.trips import Delivery, read_trip_files


def test_read_tolerates_mixed_integer_widths_column_case_and_extra_columns(
    spark, tmp_path
):
    int64_table = pq.read_table(land_trips(tmp_path, "2025-01", [make_trip(origin=7)]))
    int32_table = int64_table.set_column(
        2, "PULocationID", pa.array([8], pa.int32())
    ).append_column("tip", pa.array([1.5]))
    pq.write_table(int32_table, tmp_path / trip_file_name("2025-02"))
    trips_df = read_trip_files(spark, str(tmp_path))
    assert trips_df.columns == ["source_file", *TRIP_COLUMNS]
    assert_rows_equal(
        trips_df.select("source_file", "pulocationid"),
        [(trip_file_name("2025-01"), 7), (trip_file_name("2025-02"), 8)],
    )


def test_source_file_name_preserves_special_characters(spark, tmp_path):
    land_trips(tmp_path, "2025-06 (copy+1) 100%", [make_trip()])
    assert read_trip_files(spark, str(tmp_path)).first().source_file == trip_file_name(
        "2025-06 (copy+1) 100%"
    )


@pytest.mark.parametrize("column", TRIP_COLUMNS)
def test_missing_required_column_raises_even_with_cleaning_filter(
    spark, tmp_path, column
):
    land_trips(tmp_path, "2025-01", [make_trip()])
    land_trips(tmp_path, "2025-02", [make_trip()], without=(column,))
    with pytest.raises(
        Exception, match=f"2025-02.parquet lacks required columns: {column}"
    ):
        valid_trips(read_trip_files(spark, str(tmp_path))).count()


def test_empty_file_must_have_required_columns(spark, tmp_path):
    land_trips(tmp_path, "2025-01", [make_trip()])
    land_trips(tmp_path, "2025-02 [empty] 100%", [])
    assert Delivery(spark, str(tmp_path)).read().count() == 1
    land_trips(tmp_path, "2025-03", [], without=("fare_amount",))
    with pytest.raises(
        ValueError, match="2025-03.parquet lacks required columns: fare_amount"
    ):
        Delivery(spark, str(tmp_path)).read()


def test_already_ingested_month_is_not_reread(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    delivery = Delivery(spark, str(tmp_path / "in"))
    january_file = land_trips(tmp_path / "in", "2025-01", [make_trip()])
    warehouse.ingest(delivery)

    # Corrupt the file but preserve its size and mtime, so that only reading it reveals the change.
    original_stat = january_file.stat()
    january_file.write_bytes(bytes(original_stat.st_size))
    os.utime(january_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    land_trips(tmp_path / "in", "2025-02", [make_trip()])
    assert_rows_equal(
        warehouse.ingest(delivery).select("month"), [("2025-01",), ("2025-02",)]
    )


def test_all_null_column_is_not_treated_as_missing(spark, tmp_path):
    land_trips(tmp_path, "2025-01", [make_trip(fare=None)])
    assert_rows_equal(
        read_trip_files(spark, str(tmp_path)).select("fare_amount"), [(None,)]
    )


def test_year_glob_skips_files_from_other_years(spark, tmp_path):
    land_trips(tmp_path, "2025-01", [make_trip()])
    # Write a corrupt file so that any attempt to read it fails.
    (tmp_path / trip_file_name("2024-12")).write_text("not Parquet")
    assert read_trip_files(spark, str(tmp_path), year_glob(2025)).count() == 1


def test_month_is_derived_from_file_name_and_null_for_supplemental_files(
    spark, tmp_path
):
    land_trips(tmp_path / "in", "2025-04", [make_trip("2025-03-31 23:50", origin=1)])
    land_trips(tmp_path / "in", "2025-03_late", [make_trip(origin=2)])
    land_trips(tmp_path / "in", "2024-12", [make_trip(origin=3)])
    ingested_df = Warehouse(spark, str(tmp_path / "out")).ingest(
        Delivery(spark, str(tmp_path / "in"))
    )
    assert_rows_equal(
        ingested_df.select("pulocationid", "month"), [(1, "2025-04"), (2, None)]
    )


def test_rerun_overwrites_only_month_partitions_in_input(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    january_partition = tmp_path / "out/taxi_processed/month=2025-01"
    land_trips(tmp_path / "first", "2025-01", [make_trip(fare=1.0)])
    land_trips(tmp_path / "first", "2025-02", [make_trip(fare=2.0)] * 2)
    warehouse.ingest(Delivery(spark, str(tmp_path / "first")))
    mtimes_before = get_file_mtimes(january_partition)

    land_trips(tmp_path / "second", "2025-02", [make_trip(fare=3.0)])
    for _ in range(2):
        ingested_df = warehouse.ingest(Delivery(spark, str(tmp_path / "second")))
        assert_rows_equal(
            ingested_df.select("month", "fare_amount"),
            [("2025-01", 1.0), ("2025-02", 3.0)],
        )
    assert get_file_mtimes(january_partition) == mtimes_before


def test_failed_ingest_leaves_table_unchanged(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    land_trips(tmp_path / "in", "2025-01", [make_trip()])
    expected = warehouse.ingest(Delivery(spark, str(tmp_path / "in"))).toArrow()

    land_trips(tmp_path / "in", "2025-01", [make_trip(fare=99.0)])
    land_trips(tmp_path / "in", "2025-02", [make_trip()], without=("fare_amount",))
    with pytest.raises(Exception, match="lacks required columns"):
        warehouse.ingest(Delivery(spark, str(tmp_path / "in")))
    assert_tables_equal(warehouse.ingested(), expected)
