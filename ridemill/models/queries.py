"""Named queries that run the models on the input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridemill.models import anomalies, forecast, tariffs, trip_models, zone_rhythms
from ridemill.sources.tables import YEAR, read_table, read_trips


def fit_fare_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's quarterly base charge, price per mile and price per minute."""
    return tariffs.fit_fare_formula(read_trips(spark, data_dir), YEAR)


def predict_trip_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on January to October and predict trip duration for November and December."""
    return trip_models.predict_trip_time(
        read_trips(spark, data_dir), read_table(spark, data_dir, "zones"), YEAR
    )


def predict_tipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on January to October and predict tip probability for November and December."""
    return trip_models.predict_tipping(
        read_trips(spark, data_dir), read_table(spark, data_dir, "zones"), YEAR
    )


def impute_driver_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing driver pay with model estimates instead of the zeros used in cleaning."""
    return trip_models.impute_driver_pay(read_trips(spark, data_dir))


def forecast_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual pickups per borough for the first four weeks of December."""
    trips = read_table(spark, data_dir, "trips")
    zones = read_table(spark, data_dir, "zones")
    return forecast.forecast_daily_demand(trips, zones, date(YEAR, 12, 1))


def cluster_zones_by_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones by their hourly pickup profile."""
    trips = read_table(spark, data_dir, "trips")
    zones = read_table(spark, data_dir, "zones")
    return zone_rhythms.cluster_zones_by_rhythm(trips, zones)


def score_unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all trips by a multivariate anomaly score over distance, duration, fare, extras and pay."""
    return anomalies.score_unusual_trips(
        read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones")
    )
