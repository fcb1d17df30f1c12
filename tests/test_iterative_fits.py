"""Tests that zone rank, zone clusters and demand factors satisfy their convergence conditions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tests.comparing import assert_rows_equal, assert_tables_equal, to_sorted_rows
from tests.samples import cleaned, make_trip
from tripflow.functions import clock
from tripflow.model.factors import expected_demand, fit_factors
from tripflow.model.zone_clusters import cluster_zones_by_profile
from tripflow.operators.zone_rank import zone_flow_rank
from tripflow.plans import modelling, reports
from tripflow.schemas import HOUR, ROUTE, ZONE_HOUR
from tripflow.storage.scratch import checkpoint


def solve_stationary_distribution(trips_df) -> list[tuple]:
    """Compute the PageRank stationary distribution over zones by solving a linear system."""
    routes = to_sorted_rows(trips_df.select(*ROUTE))
    zone_to_index = {
        zone: index
        for index, zone in enumerate({zone for route in routes for zone in route})
    }
    trip_counts = np.zeros((len(zone_to_index), len(zone_to_index)), int)
    for origin, destination in routes:
        trip_counts[zone_to_index[origin], zone_to_index[destination]] += 1
    damped_transitions = (
        0.85 * trip_counts / np.maximum(trip_counts.sum(axis=1, keepdims=True), 1)
    )
    scores = np.linalg.solve(
        np.eye(len(zone_to_index)) - damped_transitions.T, np.ones(len(zone_to_index))
    )
    return [
        (zone, trip_counts[i].sum(), trip_counts[:, i].sum(), scores[i] / scores.sum())
        for zone, i in zone_to_index.items()
    ]


def test_zone_rank_matches_stationary_distribution(spark, dataset):
    assert_rows_equal(
        reports.zone_flow_rank(spark, dataset.folder),
        solve_stationary_distribution(dataset.trips()),
        tolerance=1e-8,
    )


def test_zone_rank_converges_with_cycle_self_loop_and_dangling_node(spark):
    routes = [(1, 2), (2, 1), (3, 1), (3, 4), (4, 4), (3, 5)]
    trips_df = cleaned(
        spark,
        [
            make_trip(origin=origin, destination=destination)
            for origin, destination in routes
        ],
    )
    assert_rows_equal(
        zone_flow_rank(trips_df),
        solve_stationary_distribution(trips_df),
        tolerance=1e-8,
    )


def test_each_zone_is_assigned_to_nearest_centroid(spark, dataset):
    zones_pdf = (
        reports.cluster_zones_by_profile(spark, dataset.folder)
        .toPandas()
        .set_index("location_id")
        .sort_index()
    )
    trips_pdf = dataset.trips().select("pulocationid", "pickup_hour").toPandas()
    zone_hour_counts = pd.crosstab(trips_pdf.pulocationid, trips_pdf.pickup_hour)
    assert zones_pdf.trips.to_dict() == zone_hour_counts.sum(axis=1).to_dict()
    assert (
        list(zones_pdf.cluster_id.drop_duplicates())
        == [1, 2, 3, 4][: len(zone_hour_counts)]
    )

    cluster_hour_counts = zone_hour_counts.groupby(zones_pdf.cluster_id).sum()
    centroids = cluster_hour_counts.div(cluster_hour_counts.sum(axis=1), axis=0)
    for zone in zones_pdf.itertuples():
        distances = np.linalg.norm(
            centroids - zone_hour_counts.loc[zone.Index] / zone.trips, axis=1
        )
        assert zone.centre_distance == pytest.approx(
            distances[zone.cluster_id - 1], abs=1e-9
        )
        assert zone.centre_distance <= distances.min() + 1e-6


def test_clusters_are_independent_of_partitioning(city):
    assert_tables_equal(
        cluster_zones_by_profile(city.trips().repartition(5)),
        cluster_zones_by_profile(city.trips()),
    )


@pytest.mark.parametrize(
    "hours, clusters", [([8, 8, 8], [1, 1, 1]), ([9, 8, 9, 8, 8], [1, 2, 1, 2, 2])]
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, hours, clusters):
    rows = [
        make_trip(f"2025-01-06 {hour:02d}:00", origin=zone)
        for zone, hour in enumerate(hours, 1)
        for _ in range(zone)
    ]
    expected = [(zone, zone, cluster, 0.0) for zone, cluster in enumerate(clusters, 1)]
    assert_rows_equal(cluster_zones_by_profile(cleaned(spark, rows)), expected)


def test_four_distinct_profiles_yield_four_clusters_even_when_similar(spark):
    # Zones 1-3 have nearly identical profiles (at most one early trip). All other zones share a fourth profile.
    trip_counts_by_zone = {1: (0, 2000), 2: (1, 2000), 3: (1, 40)} | dict.fromkeys(
        range(4, 60), (1, 0)
    )
    rows = []
    for zone, (early_count, late_count) in trip_counts_by_zone.items():
        rows += [make_trip("2025-01-06 06:00", origin=zone)] * early_count + [
            make_trip("2025-01-06 22:00", origin=zone)
        ] * late_count
    clusters_df = cluster_zones_by_profile(cleaned(spark, rows)).select(
        "location_id", "cluster_id"
    )
    assert_rows_equal(
        clusters_df, [(zone, min(zone, 4)) for zone in trip_counts_by_zone]
    )


def test_clustering_raises_when_not_converged(city):
    with pytest.raises(RuntimeError, match="did not settle within 1 steps"):
        cluster_zones_by_profile(city.trips(), max_steps=1)


MARGINS = {
    "zone": ["location_id"],
    "hour": ["day_of_week", "pickup_hour"],
    "weather": ["weathercode"],
}


def assert_margins_match(demand_df, fitted_df) -> pd.DataFrame:
    joined_pdf = demand_df.toPandas().merge(
        fitted_df.toPandas(),
        "outer",
        [*ZONE_HOUR, "total_demand"],
        validate="one_to_one",
    )
    assert len(joined_pdf) == demand_df.count()
    for keys in MARGINS.values():
        marginal_totals = joined_pdf.groupby(keys, dropna=False)[
            ["total_demand", "expected_demand"]
        ].sum()
        np.testing.assert_allclose(
            marginal_totals.expected_demand, marginal_totals.total_demand, rtol=1e-9
        )
    return joined_pdf


def test_factors_reproduce_marginal_totals_by_zone_hour_of_week_and_weather_code(
    spark, dataset, tmp_path
):
    joined_pdf = assert_margins_match(
        dataset.demand(),
        modelling.demand_factor_fit(spark, dataset.folder, str(tmp_path)),
    )
    for name, keys in MARGINS.items():
        joined_pdf = joined_pdf.merge(
            pd.read_parquet(tmp_path / f"{name}_factors"),
            "left",
            keys,
            validate="many_to_one",
        )
        assert (joined_pdf[f"{name}_factor"] > 0).all()
    np.testing.assert_allclose(
        joined_pdf.zone_factor * joined_pdf.hour_factor * joined_pdf.weather_factor,
        joined_pdf.expected_demand,
    )


@pytest.mark.parametrize("dataset", ["city", "awkward"], indirect=True)
def test_factors_converge_on_skewed_demand_across_many_partitions(
    dataset, spark_settings
):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    demand_df = dataset.demand()
    is_first_zone_hour = (
        struct(*ZONE_HOUR) == demand_df.agg(F.min(struct(*ZONE_HOUR))).scalar()
    )
    skewed_df = checkpoint(
        demand_df.withColumn(
            "total_demand",
            when(is_first_zone_hour, 10**7).otherwise(col("total_demand")),
        )
    )
    assert_margins_match(skewed_df, expected_demand(skewed_df, fit_factors(skewed_df)))


def test_factors_converge_with_unique_weather_code_per_hour(city):
    demand_df = checkpoint(
        city.demand().withColumn("weathercode", clock.hour_number(*HOUR).cast("double"))
    )
    assert demand_df.select("weathercode").distinct().count() > 2000
    assert_margins_match(
        demand_df, expected_demand(demand_df, fit_factors(demand_df, max_passes=40))
    )
