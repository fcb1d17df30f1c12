"""Tests for the per-row work that drives the memory use and runtime of the stages that write trips."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, pmod, rand, xxhash64

from tests.comparing import assert_rows_equal
from tests.samples import trip_file_name, make_trip, write_dataset
from tripflow import schemas
from tripflow.functions import clock
from tripflow.functions.file_names import file_month
from tripflow.operators.cleaning import ingested_trips
from tripflow.operators.weather import enrich_with_weather
from tripflow.plans.dataset import Dataset
from tripflow.plans.end_to_end import Inputs, run_stages
from tripflow.plans.warehouse import Warehouse
from tripflow.sources.local import create_local_dataframe

TRIP_STAGES = [
    "ingest",
    "clean",
    "load_weather",
    "enrich",
    "publish_trips",
    "export_trips",
]


def test_initial_load_partitions_trips_by_month_only_once(spark, tmp_path, monkeypatch):
    trips = [make_trip(month=month) for month in ("2025-01", "2025-02", "2025-02_late")]
    inputs = Inputs.of_dataset(Dataset(spark, write_dataset(tmp_path, raw_trips=trips)))
    warehouse = Warehouse(spark, str(tmp_path / "all trips 100%"))
    run_stages(inputs, warehouse, ["ingest"])
    original_save = DataFrameWriter.save
    written_partitions = []

    def spy_on_save(writer, path, **options):
        original_save(writer, path, **options)
        if options.get("partitionBy"):
            written_partitions.extend(Path(path).glob("month=*"))

    monkeypatch.setattr(DataFrameWriter, "save", spy_on_save)
    run_stages(inputs, warehouse, TRIP_STAGES)
    assert written_partitions == []
    assert warehouse.star_exports(["fact_taxi_trip"])["fact_taxi_trip"].count() == 3


def test_large_trip_file_is_splittable_across_tasks(spark, tmp_path):
    time = clock.from_epoch_seconds(pmod(xxhash64("id"), 10**9) + 63 * 10**9)
    trips = spark.range(600_000, numPartitions=1).select(
        time, time, "id", "id", rand(1), rand(2), lit("2025-01")
    )
    Warehouse(spark, str(tmp_path)).ingested_table.replace_partitions(
        trips.toDF(*schemas.INGESTED_TRIPS.names)
    )
    (parquet_file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(parquet_file).num_row_groups > 1


def test_month_extraction_skips_regex_for_monthly_files(spark, tmp_path, monkeypatch):
    trips = [make_trip(month=month) for month in ("2031-01", "2031-12", "2031-03_late")]
    raw_trips = Dataset(spark, write_dataset(tmp_path, raw_trips=trips)).raw_trips()
    monkeypatch.setattr(F, "regexp_extract", lambda *_: lit("by pattern"))
    assert_rows_equal(
        ingested_trips(raw_trips, 2031).select("month"),
        [("2031-01",), ("2031-12",), ("by pattern",)],
    )


@pytest.mark.parametrize("year", [2024, 2025, 12025])
def test_file_month_is_independent_of_expected_year(spark, year):
    expected = {
        trip_file_name(month): month for month in ("2024-12", "2025-01", "2025-13")
    }
    expected |= {
        f"old_{trip_file_name('2025-02')}": "2025-02",
        trip_file_name("2025-03_late"): None,
        trip_file_name("12025-01"): None,
    }
    file_names = create_local_dataframe(
        spark, [(name,) for name in (*expected, None)], "name STRING"
    )
    assert_rows_equal(
        file_names.select("name", file_month("name", year).alias("month")),
        [*expected.items(), (None, None)],
    )


def test_date_is_formatted_per_trip_only_when_weather_is_missing(
    spark, tmp_path, monkeypatch
):
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path,
            raw_trips=[make_trip("2025-01-06 08:10"), make_trip("2025-01-07 09:10")],
        ),
    )
    weather = create_local_dataframe(
        spark, [(None, 1.5, 0.0, 3, "2025-01-06", 8)], schemas.HOURLY_WEATHER
    )
    original_date_text = clock.date_text

    def tag_date_source(time):
        return concat(
            original_date_text(time),
            lit(" of the hour" if str(time) == "weather_date" else " of the trip"),
        )

    monkeypatch.setattr(clock, "date_text", tag_date_source)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.publish_trips(enrich_with_weather(dataset.trips(), weather))
    dates = warehouse.star_table("fact_taxi_trip").select("pickup_date")
    assert_rows_equal(dates, [("2025-01-06 of the hour",), ("2025-01-07 of the trip",)])
