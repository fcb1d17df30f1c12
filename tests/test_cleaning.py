"""Test trip validation rules and the data quality checks for issues those rules do not catch."""

import pytest

from tests.comparing import assert_rows_equal, assert_tables_equal
from tests.samples import NAN, cleaned, create_input_df, land_trips, make_trip
from tripflow.operators import cleaning, trip_quality
from tripflow.schemas import TRIP_COLUMNS
from tripflow.sources.trips import read_trip_files


def test_rejected_rows_list_all_violated_rules(spark):
    cases = [
        *((make_trip(**{column: None}), "missing") for column in TRIP_COLUMNS),
        (make_trip(miles=0.0), "distance"),
        (make_trip(fare=-3.0), "fare"),
        (make_trip(seconds=0), "duration"),
        (make_trip(seconds=-60), "duration"),
        (make_trip(seconds=18_001), "duration"),
        (make_trip(destination=0), "zone"),
        (make_trip(origin=None, destination=-1), "missing,zone"),
        (
            make_trip(miles=-1.0, fare=0.0, seconds=0, origin=0),
            "distance,fare,duration,zone",
        ),
    ]
    rows = [row | {"source_file": str(i)} for i, (row, _) in enumerate(cases)]
    rejected_df = cleaning.rejected_trips(
        create_input_df(spark, "raw_trips", [*rows, make_trip()])
    )
    assert_rows_equal(
        rejected_df.select("source_file", "reasons"),
        [(str(i), case[1]) for i, case in enumerate(cases)],
    )
    counts_by_rule = dict(cleaning.rejections_per_rule(rejected_df).collect())
    assert counts_by_rule == {
        "missing": 7,
        "distance": 2,
        "fare": 2,
        "duration": 4,
        "zone": 3,
    }


def test_union_of_valid_and_rejected_rows_equals_input(awkward):
    rejected_df = cleaning.rejected_trips(awkward.raw_trips()).select(*TRIP_COLUMNS)
    assert_tables_equal(
        awkward.trips().select(*TRIP_COLUMNS).union(rejected_df),
        awkward.raw_trips().select(*TRIP_COLUMNS),
    )


def test_keeps_boundary_durations_and_duplicates(spark):
    rows = [
        make_trip(seconds=1),
        make_trip(seconds=18_000),
        make_trip("2025-01-06 10:00:00.9", 0.2),
        make_trip(),
        make_trip(),
    ]
    assert_rows_equal(
        cleaned(spark, rows).select("trip_duration"),
        [(1 / 60,), (300.0,), (1 / 60,), (10.0,), (10.0,)],
    )


def test_max_duration_is_configurable(spark):
    ingested_df = cleaning.with_file_month(
        create_input_df(
            spark, "raw_trips", [make_trip(seconds=600), make_trip(seconds=601)]
        )
    )
    assert cleaning.clean_trips(ingested_df, max_minutes=10).count() == 1


def test_time_categories_start_at_hour_boundaries(spark):
    expected = {
        4: "Malam",
        5: "Pagi",
        11: "Pagi",
        12: "Siang",
        17: "Siang",
        18: "Malam",
    }
    trips_df = cleaned(
        spark, [make_trip(f"2025-01-06 {hour:02d}:59") for hour in expected]
    )
    assert dict(trips_df.select("pickup_hour", "time_category").collect()) == expected


def test_distance_categories_include_their_lower_bound(spark):
    expected = [
        (2.99, "Pendek"),
        (3.0, "Sedang"),
        (9.99, "Sedang"),
        (10.0, "Jauh"),
        (NAN, "Jauh"),
    ]
    trips_df = cleaned(spark, [make_trip(miles=miles) for miles, _ in expected])
    assert_rows_equal(trips_df.select("trip_distance", "trip_category"), expected)


def test_keeps_nan_fare_when_parquet_statistics_show_only_negative_fares(
    spark, tmp_path
):
    land_trips(tmp_path, "2025-01", [make_trip(fare=-1.0), make_trip(fare=NAN)])
    assert cleaning.valid_trips(read_trip_files(spark, str(tmp_path))).count() == 1


@pytest.mark.parametrize("files", [1, 64, 65])
def test_counts_duplicates_across_any_number_of_files(spark, files):
    duplicate_rows = [
        make_trip(miles=NAN, source_file=f"part-{i}") for i in range(files)
    ] * 2
    duplicates_df = trip_quality.duplicate_trips(
        create_input_df(
            spark, "raw_trips", [*duplicate_rows, make_trip(source_file="part-0")]
        )
    )
    assert_rows_equal(
        duplicates_df.select("copies", "file_count"), [(2 * files, files)]
    )


@pytest.mark.parametrize("files", [2, 65])
def test_compares_each_reissued_file_with_its_original(spark, files):
    file_names = [f"part-{i}" for i in range(files)]
    original_rows = [
        make_trip(fare=fare, source_file=name)
        for name in [*file_names, "other"]
        for fare in (NAN, NAN, None, 5.0)
    ]
    reissued_rows = [
        make_trip(fare=fare, source_file=name)
        for name in file_names
        for fare in (NAN, None, 6.0)
    ]
    changes_df = trip_quality.reissue_changes(
        create_input_df(spark, "raw_trips", original_rows),
        create_input_df(spark, "raw_trips", reissued_rows),
    )
    assert_rows_equal(
        changes_df, [(name, "2025-01-06", 2, 1, 2) for name in file_names]
    )


def test_reversal_must_match_charge_except_for_fare_sign(spark):
    rows = [make_trip()] * 3 + [make_trip(fare=-10.0, month="2025-02")] * 2
    rows += [
        make_trip(fare=11.0),
        make_trip(fare=-11.0, miles=2.5),
        make_trip(fare=NAN),
        make_trip(fare=-NAN),
    ]
    reversals_df = trip_quality.reversed_fares(
        create_input_df(spark, "raw_trips", rows)
    )
    assert_rows_equal(
        reversals_df.select("fare_amount", "charges", "reversals", "cancelled"),
        [(10.0, 3, 2, 2)],
    )


def test_reversed_fares_match_with_and_without_broadcast(awkward):
    raw_trips_df = awkward.raw_trips()
    assert_tables_equal(
        trip_quality.reversed_fares(raw_trips_df, max_broadcast_keys=0),
        trip_quality.reversed_fares(raw_trips_df),
    )


def test_net_totals_deduplicate_trips_and_exclude_reversed_charges(spark):
    rows = (
        [make_trip(fare=10.0)] * 3
        + [make_trip(fare=20.0)] * 2
        + [make_trip(fare=-20.0), make_trip(fare=-5.0), make_trip(fare=NAN)]
    )
    totals_df = trip_quality.net_daily_totals(create_input_df(spark, "raw_trips", rows))
    assert_rows_equal(totals_df, [("2025-01-06", 1, 6, 3, 1, 2, 70.0, 10.0)])
