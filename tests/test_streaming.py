"""Tests that streaming output matches batch output regardless of micro-batch boundaries or interruptions."""

import os

import pyarrow.parquet as pq
import pytest

from tests.comparing import (
    assert_rows_equal,
    assert_tables_equal,
    get_file_mtimes,
    run_sql,
)
from tests.samples import land_trips, make_score_request, make_trip, write_table
from tests.stopping import inject_failure
from tripflow.model.predictor import invalid_date_requests
from tripflow.plans.definitions import load_sql_definition
from tripflow.sources.requests import stream_request_files
from tripflow.sources.trips import stream_trip_files
from tripflow.sources.weather import (
    parse_payloads,
    stream_payload_table,
    invalid_payloads,
)
from tripflow.storage.files import Journal
from tripflow.storage.parquet import PartitionedTable
from tripflow.streaming import predictions, trips, weather
from tripflow.streaming.sinks import StreamTarget, await_queries


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def target(tmp_path):
    return StreamTarget(str(tmp_path / "target"))


@pytest.fixture
def landed_trips(spark, landing):
    return stream_trip_files(spark, str(landing))


@pytest.fixture
def deliver(awkward, landing):
    """Return a helper that runs a stream on empty input, after each half of a table lands, and with no new data."""

    def run_stream(table_name: str, start_queries, halves=(0, 1)) -> None:
        rows = pq.read_table(awkward.path(table_name)).to_pylist()
        for half in halves:
            await_queries(start_queries())
            write_table(landing / f"half-{half}.parquet", table_name, rows[half::2])
        await_queries(start_queries())
        await_queries(start_queries())

    return run_stream


def run_reference_query(dataset, query_name: str):
    return run_sql(dataset.folder, load_sql_definition(query_name))


def test_ingested_trips_match_batch(spark, awkward, deliver, landed_trips, target):
    deliver("raw_trips", lambda: trips.ingest_new_files(landed_trips, target))
    assert_tables_equal(
        trips.read_ingested(spark, target),
        run_reference_query(awkward, "ingest_monthly_files"),
    )


def test_enriched_trips_match_batch(spark, awkward, deliver, landed_trips, target):
    deliver(
        "raw_trips",
        lambda: trips.enrich_new_trips(landed_trips, awkward.hourly_weather(), target),
    )
    assert_tables_equal(
        trips.read_enriched(spark, target),
        run_reference_query(awkward, "enrich_with_weather"),
    )


def test_hourly_demand_matches_batch(spark, awkward, deliver, landed_trips, target):
    deliver("raw_trips", lambda: trips.maintain_hourly_demand(landed_trips, target))
    assert_tables_equal(
        trips.read_hourly_demand(spark, target),
        run_reference_query(awkward, "zone_hour_counts"),
    )


def test_borough_totals_match_batch(spark, awkward, deliver, landed_trips, target):
    deliver(
        "raw_trips",
        lambda: trips.maintain_borough_totals(
            landed_trips, awkward.locations(), target
        ),
    )
    assert_tables_equal(
        trips.read_borough_totals(spark, target),
        run_reference_query(awkward, "daily_trips_per_borough"),
    )


@pytest.mark.parametrize("halves", [(0, 1), (1, 0)])
def test_weather_matches_batch_regardless_of_arrival_order(
    spark, awkward, deliver, landing, target, halves
):
    payload_stream = stream_payload_table(spark, str(landing))
    deliver(
        "weather_payloads",
        lambda: weather.maintain_weather(payload_stream, target),
        halves,
    )
    assert_tables_equal(
        weather.read_weather(spark, target),
        run_reference_query(awkward, "newest_readings"),
    )
    invalid_df = invalid_payloads(parse_payloads(awkward.weather_payloads()))
    assert_tables_equal(spark.read.parquet(target.quarantine.table), invalid_df)


def test_predictions_match_batch(spark, awkward, deliver, landing, target, predictor):
    request_stream = stream_request_files(spark, str(landing))
    requests_df = awkward.feature_rows("score_requests")
    deliver(
        "score_requests",
        lambda: predictions.start_prediction_stream(request_stream, predictor, target),
    )
    assert_tables_equal(
        predictions.read_predictions(spark, target), predictor.answer(requests_df)
    )
    assert_tables_equal(
        spark.read.parquet(target.quarantine.table), invalid_date_requests(requests_df)
    )


def test_file_with_old_mtime_is_ingested(spark, landing, landed_trips, target):
    land_trips(landing, "2025-02", [make_trip()])
    await_queries(trips.ingest_new_files(landed_trips, target))
    os.utime(land_trips(landing, "2025-01", [make_trip()]), (86_400, 86_400))
    await_queries(trips.ingest_new_files(landed_trips, target))
    assert_rows_equal(
        trips.read_ingested(spark, target).select("month"), [("2025-01",), ("2025-02",)]
    )


def test_far_future_trip_does_not_drop_late_data_and_its_partition_is_not_rewritten(
    spark, landing, target, tmp_path
):
    trip_stream = stream_trip_files(spark, str(landing), files_per_batch=1)
    land_trips(landing, "2025-01", [make_trip("2088-01-01 08:00")])
    await_queries(trips.maintain_hourly_demand(trip_stream, target))
    mtimes_before = get_file_mtimes(tmp_path / "target/table/pickup_month=2088-01")

    land_trips(landing, "2025-02", [make_trip("2009-01-01 08:00")])
    land_trips(landing, "2025-03", [make_trip(fare=-1.0)])
    land_trips(landing, "2025-04", [make_trip("2009-01-01 08:30")])
    await_queries(trips.maintain_hourly_demand(trip_stream, target))
    assert_rows_equal(
        trips.read_hourly_demand(spark, target),
        [("2088-01-01", 8, 1, 1), ("2009-01-01", 8, 1, 2)],
    )
    assert (
        get_file_mtimes(tmp_path / "target/table/pickup_month=2088-01") == mtimes_before
    )


@pytest.mark.parametrize(
    "step",
    [
        (Journal, "append", 1),
        (PartitionedTable, "replace_partitions", 1),
        (Journal, "append", 2),
    ],
    ids=["counts saved", "update recorded", "table changed"],
)
def test_interrupted_micro_batch_is_counted_exactly_once(
    spark, landing, landed_trips, target, step
):
    land_trips(landing, "2025-01", [make_trip()])
    await_queries(trips.maintain_hourly_demand(landed_trips, target))
    land_trips(landing, "2025-02", [make_trip()] * 10)
    with inject_failure(*step):
        await_queries(trips.maintain_hourly_demand(landed_trips, target))
    await_queries(trips.maintain_hourly_demand(landed_trips, target))
    assert_rows_equal(
        trips.read_hourly_demand(spark, target), [("2025-01-06", 8, 1, 11)]
    )


def test_running_stream_ingests_files_on_arrival(
    spark, landing, landed_trips, tmp_path
):
    target = StreamTarget(str(tmp_path / "target"), every="100 milliseconds")
    (query,) = trips.ingest_new_files(landed_trips, target)
    try:
        for expected_count, month in enumerate(["2025-01", "2025-02"], 1):
            staged_file = land_trips(tmp_path / "upload", month, [make_trip()])
            staged_file.rename(landing / staged_file.name)
            # Wait twice: the first call can return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert trips.read_ingested(spark, target).count() == expected_count
    finally:
        query.stop()


def test_missing_feature_column_stops_all_job_queries(
    spark, landing, target, predictor
):
    write_table(
        landing / "asked.parquet",
        "score_requests",
        [make_score_request(1)],
        without=("temperature",),
    )
    queries = predictions.start_prediction_stream(
        stream_request_files(spark, str(landing)), predictor, target
    )
    with pytest.raises(Exception, match="lacks required columns: temperature"):
        await_queries(queries)
    assert not any(query.isActive for query in queries)
