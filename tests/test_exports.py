"""Tests for the published star schema and CSV exports, read back with Spark and external readers."""

import csv
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal, assert_tables_equal, run_sql
from tripflow import schemas
from tripflow.operators import demand, flows, totals
from tripflow.plans import loading
from tripflow.plans.definitions import load_sql_definition
from tripflow.plans.warehouse import Warehouse
from tripflow.sources.local import create_local_dataframe
from tripflow.storage.csv import (
    read_csv,
    read_predictions,
    write_csv,
    write_predictions,
)


def read_exported_records(export_dir: Path, delimiter: str = ",") -> list[dict]:
    """Read an export's CSV part files in filename order, without using Spark."""
    records = []
    for part_file in sorted(export_dir.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file, delimiter=delimiter, strict=True)
    return records


def test_republish_overwrites_all_star_tables_and_exports(spark, awkward, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "published_twice")
    warehouse.publish_star(
        awkward.enriched_trips().limit(3), awkward.zone_lookup().limit(1)
    )
    warehouse.export_star()

    warehouse.publish_star(awkward.enriched_trips(), awkward.zone_lookup())
    assert warehouse.catalog.table_names() == sorted(schemas.STAR)
    for name, exported_df in warehouse.export_star().items():
        expected = run_sql(awkward.folder, load_sql_definition(name))
        assert_tables_equal(spark.table(f"published_twice.{name}"), expected)
        assert_tables_equal(exported_df, expected)


def test_reports_on_published_tables_match_reference_sql(spark, awkward, tmp_path):
    star_tables = Warehouse(spark, str(tmp_path)).publish_star(
        awkward.enriched_trips(), awkward.zone_lookup()
    )
    trips_df = star_tables["fact_taxi_trip"]
    reports = {
        "borough_flow_matrix": flows.borough_flow_matrix(
            trips_df, star_tables["dim_location"]
        ),
        "route_travel_times": flows.route_travel_times(trips_df),
        "trip_totals_by_all_levels": totals.trip_totals_by_all_levels(trips_df),
        "hourly_demand": demand.hourly_demand(trips_df, star_tables["fact_weather"]),
    }
    for name, report_df in reports.items():
        assert_tables_equal(
            report_df, run_sql(awkward.folder, load_sql_definition(name))
        )


def test_star_table_is_readable_after_catalog_entry_is_dropped(
    spark, awkward, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    expected = warehouse.publish_star(awkward.enriched_trips(), awkward.zone_lookup())[
        "dim_time"
    ].toArrow()
    spark.sql(f"DROP TABLE {warehouse.catalog.name}.dim_time")
    assert_tables_equal(warehouse.star_table("dim_time"), expected)


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="has not been published"):
        Warehouse(spark, str(tmp_path)).star_table("dim_time")


TEXT = st.text(
    st.sampled_from([*' ,;"\\#\t\r\n\ufeffa']) | st.characters(codec="utf-8"),
    min_size=1,
    max_size=6,
)
ROWS = st.tuples(
    st.none() | TEXT,
    st.none() | st.floats(),
    st.none() | st.datetimes(),
    st.none() | TEXT,
)


@given(rows=st.lists(ROWS, min_size=40, max_size=80))
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, rows):
    export_dir = tmp_path_factory.mktemp("export")
    df = create_local_dataframe(
        spark, rows, "first STRING, amount DOUBLE, time TIMESTAMP_NTZ, last STRING"
    )
    write_csv(df, str(export_dir))
    assert_rows_equal(read_csv(spark, str(export_dir), df.schema), rows, tolerance=0)
    assert sorted(
        record["last"] for record in read_exported_records(export_dir)
    ) == sorted(row[3] or "" for row in rows)


def test_export_without_free_text_is_splittable(spark, spark_settings, city, tmp_path):
    write_csv(loading.fact_taxi_trip(spark, city.folder).coalesce(1), str(tmp_path))
    spark_settings({"spark.sql.files.maxPartitionBytes": "1m"})
    exported_df = read_csv(spark, str(tmp_path), schemas.STAR["fact_taxi_trip"])
    assert exported_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_summaries_are_sorted_across_part_files(spark, spark_settings, city, tmp_path):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    loading.trips_per_zone(spark, city.folder, str(tmp_path))
    loading.trips_per_borough(spark, city.folder, str(tmp_path))

    zone_export_dir = tmp_path / "exports/total_trips_per_zone"
    zone_ids = [
        int(record["pulocationid"]) for record in read_exported_records(zone_export_dir)
    ]
    totals = [
        int(record["total_trip"])
        for record in read_exported_records(
            tmp_path / "exports/total_trips_per_borough"
        )
    ]
    assert len(list(zone_export_dir.glob("*.csv"))) > 1
    assert zone_ids == sorted(set(zone_ids))
    assert len(totals) > 1 and totals == sorted(totals, reverse=True)


def test_predictions_use_semicolons_and_decimal_commas_without_scientific_notation(
    spark, tmp_path
):
    formatted_values = {
        12.5: "12,5",
        -0.7: "-0,7",
        3.0: "3,0",
        1e-7: "0,0000001",
        12345678.25: "12345678,25",
    }
    rows = [("2025-01-06", 8, 1, 2, value) for value in formatted_values]
    schema = f"{schemas.ZONE_HOUR_COUNTS.toDDL()}, predicted_demand DOUBLE"
    write_predictions(
        create_local_dataframe(spark, rows, schema).coalesce(1), str(tmp_path)
    )

    (part_file,) = tmp_path.glob("*.csv")
    assert part_file.read_text().splitlines() == [
        "pickup_date;pickup_hour;location_id;total_demand;predicted_demand",
        *(f"2025-01-06;8;1;2;{text}" for text in formatted_values.values()),
    ]
    assert (
        dict(
            read_predictions(spark, str(tmp_path))
            .select("predicted_demand", "predicted_text")
            .collect()
        )
        == formatted_values
    )
