"""Tests that compare exact and approximate statistics with brute-force results on the same trips."""

import math
from collections import defaultdict
from itertools import accumulate, count

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.samples import INFINITY, NAN, at, cleaned, make_trip
from tripflow.operators import fares, fleet, profiling
from tripflow.operators.ordering import with_running_totals
from tripflow.plans import quality, reports
from tripflow.schemas import PICKUP, ROUTE, TRIP_COLUMNS
from tripflow.sources.local import create_local_dataframe


def assert_quantiles(
    values: np.ndarray, estimates: dict[float, float], rank_error: float
) -> None:
    for probability, estimate in estimates.items():
        assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
        assert (values <= estimate).sum() >= (probability - rank_error) * len(
            values
        ) - 1
    quantiles = [values.min(), *estimates.values(), values.max()]
    assert quantiles == sorted(quantiles)


def test_quartiles_are_interpolated_and_single_value_has_null_stddev(spark):
    df = create_local_dataframe(
        spark,
        [(1.0, 5.0), (2.0, None), (3.0, NAN), (4.0, NAN)],
        "four DOUBLE, one DOUBLE",
    )
    assert_rows_equal(
        profiling.numeric_summary(df, df.columns),
        [
            ("four", 4, 2.5, math.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0),
            ("one", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
        ],
    )


def test_running_totals_accumulate_across_range_partitions(spark, spark_settings):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    amounts = {"large": [position % 7 for position in range(500)], "small": [4, 0, 2]}
    rows = [
        (group, position, amount)
        for group in amounts
        for position, amount in enumerate(amounts[group])
    ]
    running_totals = [
        total for group in amounts for total in accumulate(amounts[group])
    ]
    df = create_local_dataframe(spark, rows, "kind STRING, place INT, amount BIGINT")
    assert_rows_equal(
        with_running_totals(df, ["kind"], "place", "amount"),
        [
            (*row, total, sum(amounts[row[0]]))
            for row, total in zip(rows, running_totals)
        ],
    )


def test_approx_summary_is_within_rank_error(spark, dataset):
    trips_pdf = dataset.trips().select(*profiling.PROFILED_COLUMNS).toPandas()
    summary = quality.approx_numeric_summary(spark, dataset.folder).collect()
    assert sorted(row.column_name for row in summary) == sorted(
        profiling.PROFILED_COLUMNS
    )
    for row in summary:
        values = trips_pdf[row.column_name].dropna().to_numpy()
        assert row.value_count == len(values)
        if len(values) == 0:
            assert set(row[2:]) == {None}
        else:
            assert (row.min_value, row.max_value) == (values.min(), values.max())
            assert_quantiles(
                values,
                {0.25: row.q25, 0.5: row.q50, 0.75: row.q75, 0.99: row.q99},
                0.001,
            )


def test_sketches_merged_across_partitions_are_within_rank_error(spark):
    row = profiling.approx_numeric_summary(
        spark.range(3_000_000, numPartitions=24), ["id"]
    ).first()
    assert_quantiles(
        np.arange(3_000_000),
        {0.25: row.q25, 0.5: row.q50, 0.75: row.q75, 0.99: row.q99},
        0.001,
    )


def test_fare_percentiles_are_within_one_rank_in_every_group(spark, dataset):
    fares_by_group = defaultdict(list)
    for zone, category, fare in (
        dataset.trips().select("pulocationid", "trip_category", "fare_amount").collect()
    ):
        if math.isfinite(fare):
            fares_by_group[zone, category].append(fare)
    result = reports.approx_zone_fare_percentiles(spark, dataset.folder).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (*key, len(values)) for key, values in fares_by_group.items()
    )
    for row in result:
        assert_quantiles(
            np.array(fares_by_group[row[:2]]),
            {0.5: row.fare_p50, 0.9: row.fare_p90, 0.99: row.fare_p99},
            0,
        )


def test_approx_distinct_routes_are_within_five_percent_in_every_period(spark, dataset):
    routes_by_period = defaultdict(list, all=[])
    for pickup, *route in dataset.trips().select(PICKUP, *ROUTE).collect():
        for period in (pickup.isoformat()[:10], pickup.isoformat()[:7], "all"):
            routes_by_period[period].append(tuple(route))
    result = reports.approx_distinct_routes(spark, dataset.folder).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (period, len(routes)) for period, routes in routes_by_period.items()
    )
    for period, _, estimate in result:
        assert estimate == pytest.approx(
            len(set(routes_by_period[period])), rel=0.05, abs=3
        )


def reference_trim_outliers(trips_df) -> list[tuple]:
    rows_by_category = defaultdict(list)
    for *fields, category in to_sorted_rows(
        trips_df.select(*TRIP_COLUMNS, "trip_category")
    ):
        miles, fare = fields[-2:]
        if np.isfinite([miles, fare, fare / miles]).all():
            rows_by_category[category].append((*fields, category, fare / miles))
    removed = []
    for remaining in rows_by_category.values():
        for iteration in count(1):
            values = np.array([row[-1] for row in remaining])
            outlier_mask = np.abs(values - values.mean()) > 4 * values.std()
            if values.min() == values.max() or not outlier_mask.any():
                break
            removed += [
                (*row, iteration)
                for row, is_outlier in zip(remaining, outlier_mask)
                if is_outlier
            ]
            remaining = [
                row
                for row, is_outlier in zip(remaining, outlier_mask)
                if not is_outlier
            ]
    return removed


def test_fare_outliers_match_reference_implementation(spark, dataset):
    assert_rows_equal(
        quality.flag_fare_outliers(spark, dataset.folder),
        reference_trim_outliers(dataset.trips()),
    )


def test_extreme_fare_masks_smaller_outlier_for_only_one_iteration(spark):
    amounts = [*range(10, 50), 1e3, 1e200, INFINITY]
    outliers_df = fares.flag_fare_outliers(
        cleaned(spark, [make_trip(miles=1.0, fare=float(fare)) for fare in amounts])
    )
    assert_rows_equal(
        outliers_df.select("fare_amount", "removed_in_round"), [(1e200, 1), (1e3, 2)]
    )


def test_outliers_are_flagged_when_fare_sum_overflows(spark):
    amounts = [*range(10, 50), *[20] * 77, 5e-324, 1e3, 1.7e308, 1.7e308]
    outliers_df = fares.flag_fare_outliers(
        cleaned(spark, [make_trip(miles=1.0, fare=float(fare)) for fare in amounts])
    )
    assert_rows_equal(
        outliers_df.select("fare_amount", "removed_in_round"),
        [(1.7e308, 1), (1.7e308, 1), (1e3, 2)],
    )


@pytest.mark.parametrize(
    "amounts",
    [[0.1] * 30, [1.0] * 16 + [18.0]],
    ids=["all equal", "exactly four deviations"],
)
def test_fares_within_threshold_are_not_flagged(spark, amounts):
    assert fares.flag_fare_outliers(
        cleaned(spark, [make_trip(miles=1.0, fare=fare) for fare in amounts])
    ).isEmpty()


def test_trip_counts_as_in_progress_in_every_hour_it_spans(spark):
    long_trip = make_trip("2025-01-06 08:30", 9000)
    short_trip = make_trip("2025-01-06 08:40")
    back_to_back_trip = make_trip("2025-01-06 08:50")
    assert_rows_equal(
        fleet.peak_trips_in_progress(
            cleaned(spark, [long_trip, short_trip, back_to_back_trip])
        ),
        [
            (at("2025-01-06 08:00"), 2, at("2025-01-06 08:40"), 3000),
            (at("2025-01-06 09:00"), 1, at("2025-01-06 09:00"), 3600),
            (at("2025-01-06 10:00"), 1, at("2025-01-06 10:00"), 3600),
        ],
    )
