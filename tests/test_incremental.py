"""Tests for incremental loads of reissued files, new files and revised weather, including failure recovery."""

import pytest
from pyspark.sql.functions import day

from tests.comparing import (
    assert_rows_equal,
    assert_tables_equal,
    get_file_mtimes,
    to_sorted_rows,
    run_sql,
)
from tests.samples import (
    cleaned,
    trip_file_name,
    create_input_df,
    make_trip,
    create_weather_df,
    write_dataset,
)
from tests.stopping import inject_failure
from tripflow.incremental.reissues import DemandStore, validate_reissue
from tripflow.incremental.star_refresh import IncrementalStarSchema
from tripflow.incremental.weather_backfill import EnrichedTripsTable
from tripflow.operators.weather import enrich_with_weather, earliest_readings
from tripflow.plans import upkeep
from tripflow.plans.definitions import load_sql_definition
from tripflow.schemas import HOUR
from tripflow.storage.files import Journal
from tripflow.storage.parquet import PartitionedTable


def test_rejected_files_are_reported_with_reason(spark, tmp_path):
    reissued_rows = [
        make_trip(month="2025-02", fare=None),
        make_trip(month="2025-02"),
        make_trip(month="2025-05", origin=None, fare=None),
        make_trip(month="2025-03_late"),
        make_trip(month="2024-12"),
    ]
    accepted_df = validate_reissue(
        create_input_df(spark, "raw_trips", reissued_rows), str(tmp_path / "refused")
    )
    assert_rows_equal(
        accepted_df.select("source_file"), [(trip_file_name("2025-02"),)] * 2
    )
    assert dict(
        spark.read.parquet(str(tmp_path / "refused"))
        .select("source_file", "refusal")
        .collect()
    ) == {
        trip_file_name("2025-05"): "empty columns: pulocationid,fare_amount",
        trip_file_name("2025-03_late"): "misnamed",
        trip_file_name("2024-12"): "misnamed",
    }


INITIAL_LOAD = [
    make_trip("2025-01-31 08:00", month="2025-01"),
    make_trip("2025-01-31 08:00", month="2025-02"),
    make_trip("2025-02-10 08:00", month="2025-02"),
    make_trip("2009-01-01 08:00", month="2025-02"),
    make_trip("2025-02-10 08:00", month="2025-02_late"),
    make_trip("2025-03-01 08:00", month="2025-03"),
]
REISSUE = [
    make_trip("2025-02-10 08:00", month="2025-02"),
    make_trip("2025-02-11 08:00", month="2025-02"),
]
EXPECTED_MERGED = [
    ("2025-01-31", 8, 1, 1),
    ("2025-02-10", 8, 1, 2),
    ("2025-02-11", 8, 1, 1),
    ("2025-03-01", 8, 1, 1),
]
EXPECTED_CHANGES = [
    ("2009-01-01", 1, 0, "delete"),
    ("2025-01-31", 2, 1, "update"),
    ("2025-02-10", 2, 2, "keep"),
    ("2025-02-11", 0, 1, "insert"),
    ("2025-03-01", 1, 1, "keep"),
]


@pytest.fixture
def store(spark, tmp_path):
    store = DemandStore(spark, str(tmp_path))
    store.build(create_input_df(spark, "raw_trips", INITIAL_LOAD))
    return store


def test_reissue_rewrites_only_changed_month_partitions(spark, store, tmp_path):
    march_mtimes = get_file_mtimes(tmp_path / "demand/pickup_month=2025-03")
    store.replace_files(create_input_df(spark, "raw_trips", REISSUE))
    assert_rows_equal(store.read(), EXPECTED_MERGED)
    assert get_file_mtimes(tmp_path / "demand/pickup_month=2025-03") == march_mtimes

    mtimes_after_merge = get_file_mtimes(tmp_path / "demand")
    store.replace_files(create_input_df(spark, "raw_trips", REISSUE))
    assert get_file_mtimes(tmp_path / "demand") == mtimes_after_merge


def test_reissue_without_valid_trips_deletes_demand_from_that_file(spark, store):
    store.replace_files(
        create_input_df(spark, "raw_trips", [make_trip(month="2025-03", fare=-1.0)])
    )
    store.replace_files(
        create_input_df(
            spark,
            "raw_trips",
            [*REISSUE, make_trip("2025-03-02 08:00", month="2025-02")],
        )
    )
    assert_rows_equal(store.read(), [*EXPECTED_MERGED[:-1], ("2025-03-02", 8, 1, 1)])


@pytest.mark.parametrize("write", [1, 2])
def test_failed_merge_completes_on_retry(spark, store, write):
    with inject_failure(PartitionedTable, "replace_partitions", write):
        store.replace_files(create_input_df(spark, "raw_trips", REISSUE))
    store.replace_files(create_input_df(spark, "raw_trips", REISSUE))
    assert_rows_equal(store.read(), EXPECTED_MERGED)
    assert_rows_equal(
        store.changes().select("pickup_date", "old_demand", "total_demand", "change"),
        EXPECTED_CHANGES,
    )


def test_incremental_star_schema_is_consistent_after_failure_and_completes_on_retry(
    spark, awkward, tmp_path
):
    with inject_failure(Journal, "append", call=3):
        IncrementalStarSchema(spark, str(tmp_path)).add_files(
            awkward.raw_trips(), awkward.pickup_weather()
        )

    star = IncrementalStarSchema(spark, str(tmp_path))
    assert star.loaded_files == [trip_file_name("2024-12"), trip_file_name("2025-01")]
    hour_keys = to_sorted_rows(star.read("fact_taxi_trip").select(*HOUR).distinct())
    assert_rows_equal(star.read("dim_time").select(*HOUR), hour_keys)
    assert_rows_equal(star.read("fact_weather").select(*HOUR), hour_keys)

    star.add_files(awkward.raw_trips(), awkward.pickup_weather())
    assert_tables_equal(
        star.hour_summary(),
        run_sql(awkward.folder, load_sql_definition("refresh_star_by_file")),
    )
    for table in ("fact_taxi_trip", "fact_weather"):
        assert_tables_equal(
            star.read(table), run_sql(awkward.folder, load_sql_definition(table))
        )
        assert_tables_equal(
            spark.read.parquet(str(tmp_path / table)).drop("load"), star.read(table)
        )

    mtimes_after_load = get_file_mtimes(tmp_path)
    star.add_files(awkward.raw_trips(), awkward.pickup_weather())
    assert get_file_mtimes(tmp_path) == mtimes_after_load


def test_uncommitted_output_is_replaced_when_next_load_has_different_files(
    spark, empty, tmp_path
):
    february_rows = [make_trip(month="2025-02")]
    invalid_rows = [make_trip(fare=0.0)]
    with inject_failure(Journal, "append"):
        IncrementalStarSchema(spark, str(tmp_path)).add_files(
            create_input_df(spark, "raw_trips", february_rows), empty.pickup_weather()
        )
    raw_trips_df = create_input_df(spark, "raw_trips", february_rows + invalid_rows)
    IncrementalStarSchema(spark, str(tmp_path)).add_files(
        raw_trips_df, empty.pickup_weather()
    )
    for table in ("fact_taxi_trip", "fact_weather", "dim_time"):
        assert_rows_equal(
            spark.read.parquet(str(tmp_path / table)).select("load"), [(2,)]
        )


def test_time_ids_are_stable_when_earlier_month_arrives_late(spark, empty, tmp_path):
    star = IncrementalStarSchema(spark, str(tmp_path))
    february_rows = [make_trip("2025-02-01 08:00", month="2025-02")]
    january_rows = [make_trip("2025-01-31 08:00"), make_trip("2025-02-01 08:30")]
    for raw_rows in (february_rows, february_rows + january_rows):
        star.add_files(
            create_input_df(spark, "raw_trips", raw_rows), empty.pickup_weather()
        )
    summary_df = star.hour_summary().select(
        "time_id", "pickup_date", "first_file", "trips"
    )
    assert_rows_equal(
        summary_df,
        [
            (1, "2025-02-01", trip_file_name("2025-02"), 2),
            (2, "2025-01-31", trip_file_name("2025-01"), 1),
        ],
    )


@pytest.mark.parametrize(
    "step",
    [
        (Journal, "append", 1),
        (PartitionedTable, "replace_partitions"),
        (Journal, "append", 3),
        (Journal, "append", 4),
    ],
    ids=["hours written", "trips saved", "trips replaced", "update recorded"],
)
def test_failed_backfill_completes_on_retry_and_reports_all_changes(
    spark, awkward, tmp_path, step
):
    enriched_table = EnrichedTripsTable(spark, str(tmp_path / "stage"))
    enriched_table.write(
        enrich_with_weather(awkward.trips(), earliest_readings(awkward.readings()))
    )
    with inject_failure(*step):
        enriched_table.backfill(awkward.hourly_weather())
    enriched_table.backfill(awkward.hourly_weather())
    assert_tables_equal(
        enriched_table.read(),
        run_sql(awkward.folder, load_sql_definition("enrich_with_weather")),
    )
    assert_tables_equal(
        enriched_table.revised_trips(),
        run_sql(awkward.folder, load_sql_definition("backfill_revised_weather")),
    )


def test_backfill_without_revisions_does_not_read_trips(spark, tmp_path):
    enriched_table = EnrichedTripsTable(spark, str(tmp_path))
    weather_df = create_weather_df(spark, ("2025-01-06T08:00", 1.0, None, 1))
    enriched_table.write(enrich_with_weather(cleaned(spark, [make_trip()]), weather_df))
    # Corrupt the trip files so that any attempt to read them fails.
    for part_file in get_file_mtimes(tmp_path / "taxi_date=2025-01-06"):
        part_file.write_text("not Parquet")
    mtimes_before = get_file_mtimes(tmp_path)
    assert enriched_table.backfill(weather_df).isEmpty()
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_backfill_rewrites_only_revised_partitions_and_preserves_hours_without_readings(
    spark, tmp_path
):
    hours = ["2025-01-06T08:00", "2025-01-06T09:00", "2025-01-07T08:00"]
    trips_df = cleaned(
        spark, [make_trip(hour) for hour in [*hours, "2025-01-06T10:00"]]
    )
    enriched_table = EnrichedTripsTable(spark, str(tmp_path / "stage"))
    enriched_table.write(
        enrich_with_weather(
            trips_df, create_weather_df(spark, *((hour, 1.0, 0, 1) for hour in hours))
        )
    )
    mtimes_before = get_file_mtimes(tmp_path / "stage/taxi_date=2025-01-07")

    enriched_table.backfill(
        create_weather_df(
            spark,
            (hours[0], None, None, None),
            (hours[2], 1, 0, 1),
            ("2025-01-06T10:00", 7, 0, 1),
        )
    )
    backfilled_df = enriched_table.read().select(
        day("taxi_date"), "taxi_hour", "temperature_2m"
    )
    assert_rows_equal(
        backfilled_df, [(6, 8, None), (6, 9, 1.0), (6, 10, 7.0), (7, 8, 1.0)]
    )
    assert get_file_mtimes(tmp_path / "stage/taxi_date=2025-01-07") == mtimes_before


@pytest.mark.parametrize(
    "job, untouched",
    [
        (upkeep.reload_reissued_months, "taxi_processed/month=2025-01"),
        (upkeep.merge_reissued_demand, "demand_store/demand"),
        (upkeep.refresh_star_by_file, "growing_star"),
        (upkeep.backfill_revised_weather, "taxi_weather_by_date"),
    ],
)
def test_job_rerun_is_idempotent_and_skips_rebuild(
    spark, awkward, tmp_path, job, untouched
):
    first_result = job(spark, awkward.folder, str(tmp_path)).toArrow()
    mtimes_before = get_file_mtimes(tmp_path / untouched)
    assert_tables_equal(job(spark, awkward.folder, str(tmp_path)), first_result)
    assert get_file_mtimes(tmp_path / untouched) == mtimes_before


def test_merge_picks_up_source_changes_and_preserves_earlier_reissues(spark, tmp_path):
    for raw_rows, reissued_rows in [(INITIAL_LOAD[:1], REISSUE), (INITIAL_LOAD, [])]:
        dataset_dir = write_dataset(
            tmp_path / "in", raw_trips=raw_rows, reissued_trips=reissued_rows
        )
        upkeep.merge_reissued_demand(spark, dataset_dir, str(tmp_path))
    assert_rows_equal(
        DemandStore(spark, str(tmp_path / "demand_store")).read(), EXPECTED_MERGED
    )
