"""Jobs that report on valid trips: totals, flows, trends and the effect of weather."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.model import zone_clusters
from tripflow.operators import (
    fares,
    fleet,
    flows,
    totals,
    trends,
    weather_effects,
    zone_rank,
)
from tripflow.plans.dataset import Dataset


def time_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by time of day: morning, daytime and night."""
    return totals.time_category_counts(Dataset(spark, data_dir).trips())


def trip_totals_by_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard totals by month, pickup zone, time of day and distance category, with all subtotals."""
    return totals.trip_totals_by_all_levels(Dataset(spark, data_dir).trips())


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, mean duration and mean fare for each origin-destination borough pair."""
    data = Dataset(spark, data_dir)
    return flows.borough_flow_matrix(data.trips(), data.locations())


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent destinations per pickup zone and time of day."""
    return flows.top_destinations(Dataset(spark, data_dir).trips())


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact travel time percentiles for typical and slow trips per route and time of day."""
    return flows.route_travel_times(Dataset(spark, data_dir).trips())


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrivals and departures per zone and hour to find taxi surpluses and shortages."""
    return flows.zone_net_flow(Dataset(spark, data_dir).trips())


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.1% of all trips."""
    return flows.frequent_routes(Dataset(spark, data_dir).trips())


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes per day, per month and overall."""
    return flows.approx_distinct_routes(Dataset(spark, data_dir).trips())


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by their visit probability in a random walk over the observed trips."""
    return zone_rank.zone_flow_rank(Dataset(spark, data_dir).trips())


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per hour as an estimate of the required fleet size."""
    return fleet.peak_trips_in_progress(Dataset(spark, data_dir).trips())


def approx_zone_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nearest-rank median and upper-percentile fares per pickup zone and distance category."""
    return fares.zone_fare_percentiles(Dataset(spark, data_dir).trips())


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's hour-of-week demand profile and its peak."""
    return trends.weekday_hour_profile(Dataset(spark, data_dir).trips())


def daily_zone_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily trips per zone with a seven-day moving average, prior-week comparison and month-to-date total."""
    return trends.daily_zone_trend(Dataset(spark, data_dir).trips())


def monthly_zone_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by monthly trip count and report the month-over-month change."""
    return trends.monthly_zone_ranking(Dataset(spark, data_dir).trips())


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone-hours with demand far above the baseline for that zone, weekday and hour."""
    return trends.demand_spikes(Dataset(spark, data_dir).trips())


def cluster_zones_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their distribution of pickups over the day."""
    return zone_clusters.cluster_zones_by_profile(Dataset(spark, data_dir).trips())


def demand_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate city-wide trips per hour, duration and fare by weather code and time of day."""
    data = Dataset(spark, data_dir)
    return weather_effects.demand_by_weather(data.trips(), data.pickup_weather())


def rain_effect_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's pickups per hour in wet and dry weather."""
    data = Dataset(spark, data_dir)
    return weather_effects.rain_effect_by_zone(data.trips(), data.pickup_weather())
