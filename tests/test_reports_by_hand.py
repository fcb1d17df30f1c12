"""Tests for reports on small inputs with hand-calculated expected results."""

from tests.comparing import assert_rows_equal
from tests.samples import cleaned, make_trip, create_weather_df
from tripflow.model.diagnostics import feature_drift
from tripflow.operators import flows, trends, weather_effects
from tripflow.operators.weather import to_weather_fact_schema
from tripflow.sources.local import create_local_dataframe


def create_pickups_df(spark, *pickup_counts: tuple[str, int, int]):
    """Create a DataFrame of cleaned trips with `count` rows for each (time, zone, count) tuple."""
    return cleaned(
        spark,
        [
            make_trip(time, origin=zone)
            for time, zone, count in pickup_counts
            for _ in range(count)
        ],
    )


def test_daily_trend_treats_missing_days_as_zero_and_resets_running_total_monthly(
    spark,
):
    trips_df = create_pickups_df(
        spark,
        ("2025-01-25", 1, 7),
        ("2025-01-31", 1, 14),
        ("2025-02-01", 1, 21),
        ("2025-02-01", 2, 7),
    )
    assert_rows_equal(
        trends.daily_zone_trend(trips_df),
        [
            (1, "2025-01-25", 7, 1.0, 0, 7),
            (1, "2025-01-31", 14, 3.0, 0, 21),
            (1, "2025-02-01", 21, 5.0, 7, 21),
            (2, "2025-02-01", 7, 1.0, 0, 7),
        ],
    )


def test_monthly_ranking_gives_ties_equal_rank_and_compares_to_previous_calendar_month(
    spark,
):
    december_pickups = [
        ("2024-12-05", 1, 2),
        ("2024-12-05", 2, 2),
        ("2024-12-05", 3, 1),
    ]
    trips_df = create_pickups_df(
        spark,
        *december_pickups,
        ("2025-01-05", 3, 4),
        ("2025-01-05", 1, 1),
        ("2025-02-05", 2, 5),
    )
    assert_rows_equal(
        trends.monthly_zone_ranking(trips_df),
        [
            ("2024-12", 1, 2, 1, 0, None, None),
            ("2024-12", 2, 2, 1, 0, None, None),
            ("2024-12", 3, 1, 3, 0, None, None),
            ("2025-01", 3, 4, 1, 1, 3, 4.0),
            ("2025-01", 1, 1, 2, 2, 1, 0.5),
            ("2025-02", 2, 5, 1, 0, None, None),
        ],
    )


def test_spike_threshold_is_three_poisson_stddevs_above_mean_of_other_weeks(spark):
    monday_pickups = [
        ("2025-01-06", 1, 4),
        ("2025-01-13", 1, 10),
        ("2025-01-06", 2, 4),
        ("2025-01-13", 2, 9),
    ]
    spikes_df = trends.demand_spikes(
        create_pickups_df(spark, *monday_pickups, ("2025-01-14", 1, 30))
    )
    assert_rows_equal(
        spikes_df.select(
            "location_id", "total_demand", "peer_count", "usual_demand", "is_spike"
        ),
        [
            (1, 4, 1, 10.0, False),
            (1, 10, 1, 4.0, True),
            (2, 4, 1, 9.0, False),
            (2, 9, 1, 4.0, False),
        ]
        + [(1, 30, 0, None, False)],
    )


def test_net_flow_counts_arrivals_on_dropoff_date(spark):
    rows = [
        make_trip("2025-01-06 08:00"),
        make_trip("2025-01-06 23:55"),
        make_trip("2025-01-06 09:00", destination=1),
    ]
    assert_rows_equal(
        flows.zone_net_flow(cleaned(spark, rows)),
        [
            (1, "2025-01-06", 8, 1, 0, -1, -1),
            (1, "2025-01-06", 9, 1, 1, 0, -1),
            (1, "2025-01-06", 23, 1, 0, -1, -2),
            (2, "2025-01-06", 8, 0, 1, 1, 1),
            (2, "2025-01-07", 0, 0, 1, 1, 1),
        ],
    )


def test_feature_drift_equals_kolmogorov_smirnov_statistic(spark):
    rows = [("2025-01-06", value) for value in (1, 2, 3, 4, None)]
    rows += [("2025-04-07", value) for value in (0, 4, 4, 5, 9)]
    drift_df = feature_drift(
        create_local_dataframe(spark, rows, "pickup_date STRING, temperature INT"),
        columns=["temperature"],
    )
    # The empirical CDF at 3 is 3/4 for the training values and 1/5 for the rest. 0, 5 and 9 are outside the training range.
    assert_rows_equal(drift_df, [("temperature", 4, 5, 0.55, 0.6)])


def test_rain_effect_rates_include_zero_trip_hours_and_exclude_null_precipitation(
    spark,
):
    weather_rows = [
        (f"2025-01-06T0{hour}:00", 5, rain, 1)
        for hour, rain in enumerate([0.2, 0, 0, 0, None])
    ]
    pickup_counts = (
        ("2025-01-06 00:10", 1, 4),
        ("2025-01-06 01:10", 1, 6),
        ("2025-01-06 04:10", 1, 9),
        ("2025-01-06", 2, 1),
    )
    rain_effect_df = weather_effects.rain_effect_by_zone(
        create_pickups_df(spark, *pickup_counts),
        to_weather_fact_schema(create_weather_df(spark, *weather_rows)),
    )
    assert_rows_equal(
        rain_effect_df, [(1, 4, 6, 4.0, 2.0, 2.0), (2, 1, 0, 1.0, 0.0, None)]
    )
