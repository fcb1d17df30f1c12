"""Tests for the physical plan properties required to run at scale."""

import re
from itertools import takewhile

import pytest

from tests.samples import make_trip, write_dataset
from tripflow.operators import (
    cleaning,
    demand,
    flows,
    star,
    totals,
    trends,
    trip_quality,
)
from tripflow.operators.weather import enrich_with_weather
from tripflow.plans import modelling, quality
from tripflow.schemas import HOUR


@pytest.fixture
def plan_of(capsys, spark_settings):
    """Return a function that captures a DataFrame's physical plan with automatic broadcast joins disabled."""
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        plan = capsys.readouterr().out
        assert not re.search(
            "Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan
        )
        return plan

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange\b", plan))


def test_cleaning_pushes_down_filters_and_does_not_shuffle(city, plan_of):
    plan = plan_of(star.fact_taxi_trip(city.trips()))
    assert count_shuffles(plan) == 0
    assert re.search(r"PushedFilters: \[[^]]*GreaterThan\(pulocationid,0\)", plan)
    assert "source_file" not in plan


def test_rejected_trips_does_not_shuffle(city, plan_of):
    assert count_shuffles(plan_of(cleaning.rejected_trips(city.raw_trips()))) == 0


def test_weather_is_broadcast_only_below_size_threshold(city, plan_of):
    broadcast_plan = plan_of(city.enriched_trips())
    shuffle_plan = plan_of(
        enrich_with_weather(
            city.trips(), city.hourly_weather(), max_broadcast_bytes=1000
        )
    )
    assert "BroadcastHashJoin" in broadcast_plan and count_shuffles(broadcast_plan) == 0
    assert "Broadcast" not in shuffle_plan


def test_scoring_does_not_shuffle(city, predictor, plan_of):
    assert (
        count_shuffles(plan_of(predictor.answer(city.feature_rows("score_requests"))))
        == 0
    )


REPORTS = {
    "borough totals": lambda data: totals.trips_per_borough(
        data.trips(), data.locations()
    ),
    "all levels": lambda data: totals.trip_totals_by_all_levels(data.trips()),
    "borough flows": lambda data: flows.borough_flow_matrix(
        data.trips(), data.locations()
    ),
    "travel times": lambda data: flows.route_travel_times(data.trips()),
    "destinations": lambda data: flows.top_destinations(data.trips()),
    "daily trend": lambda data: trends.daily_zone_trend(data.trips()),
    "spikes": lambda data: trends.demand_spikes(data.trips()),
    "repeats": lambda data: trip_quality.duplicate_trips(data.raw_trips()),
    "demand": lambda data: data.demand(),
    "held-out demand": lambda data: demand.split_demand(data.demand()).where(
        "held_out"
    ),
    "hours without weather": lambda data: star.trips_per_hour(data.trips()).join(
        data.pickup_weather().hint("broadcast"), list(HOUR), "left_anti"
    ),
}


@pytest.mark.parametrize("name", REPORTS)
def test_trips_are_scanned_once_and_aggregated_before_shuffle(city, plan_of, name):
    plan_nodes = re.findall(r"[+:]- (\w+)(.*)", plan_of(REPORTS[name](city)))
    (scan_index,) = [
        index
        for index, (_, details) in enumerate(plan_nodes)
        if "raw_trips.parquet" in details
    ]
    pre_shuffle_nodes = list(
        takewhile(lambda node: node[0] != "Exchange", reversed(plan_nodes[:scan_index]))
    )
    expected_aggregate = "ObjectHashAggregate" if name == "repeats" else "HashAggregate"
    assert [
        operator
        for operator, _ in pre_shuffle_nodes
        if operator not in ("Filter", "Project")
    ] == [expected_aggregate]
    assert not any("as string" in details for _, details in pre_shuffle_nodes)


def test_dense_hourly_demand_avoids_broadcast_and_single_partition(city, plan_of):
    plan = plan_of(demand.dense_hourly_demand(city.trips(), city.pickup_weather()))
    assert "Broadcast" not in plan and "SinglePartition" not in plan
    plan_above_explode, _ = plan.split("+- Generate explode(coalesce(array_except")
    assert count_shuffles(plan_above_explode.rpartition("\n   +- ")[2]) == 0


def test_backtest_does_not_shuffle_scored_rows_by_month(
    spark, awkward, model_path, plan_of
):
    assert (
        count_shuffles(
            plan_of(modelling.backtest_other_months(spark, awkward.folder, model_path))
        )
        == 0
    )


@pytest.mark.parametrize("file_count", [10, 100])
def test_quality_check_plans_are_independent_of_file_count(
    spark, tmp_path, plan_of, file_count
):
    rows = [make_trip(month=f"2025-{index:02d}") for index in range(file_count)]
    dataset_dir = write_dataset(tmp_path, raw_trips=rows, reissued_trips=rows)
    duplicates_df = quality.repeated_trips(spark, dataset_dir)
    changes_plan = plan_of(quality.reissue_changes(spark, dataset_dir))
    assert (
        count_shuffles(plan_of(duplicates_df)) == 1
        and duplicates_df.first().file_count == file_count
    )
    assert (
        count_shuffles(changes_plan) == 2
        and "PushedFilters: [In(source_file" in changes_plan
    )
