"""Entry points that run each model on a dataset."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kickstand.models import (
    anomalies,
    deployment,
    districts,
    energy,
    forecast,
    gap_causes,
    segments,
)
from kickstand.operators.trips import find_rides, find_trips
from kickstand.operators.weather import transform_weather
from kickstand.sources.dataset import read_table, read_tables

# Train/test cutoff: models are trained on earlier data and evaluated on data from this time onward.
HOLD_OUT_FROM = datetime(2021, 3, 8, tzinfo=UTC)


def hub_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place eight deployment hubs per city, close to where rides start."""
    return deployment.hub_placement(find_rides(read_table(spark, data_dir, "pings")))


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan short van moves that correct the vehicle imbalance caused by rides."""
    return deployment.rebalancing_plan(find_rides(read_table(spark, data_dir, "pings")))


def flow_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each city into service districts that most rides stay within."""
    return districts.flow_districts(find_rides(read_table(spark, data_dir, "pings")))


def gap_cause_classifier(
    spark: SparkSession, data_dir: str, cut: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Predict the cause of every ping gap with a classifier trained on staff labels."""
    return gap_causes.predict_causes(
        *read_tables(spark, data_dir, "pings", "gap_labels"), int(cut.timestamp())
    )


def ride_demand_forecast(
    spark: SparkSession, data_dir: str, cut: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Forecast each city's hourly rides for the next three days from ride history and weather."""
    pings, weather = read_tables(spark, data_dir, "pings", "weather_days")
    return forecast.forecast_rides(
        pings, find_trips(pings), transform_weather(weather), int(cut.timestamp())
    )


def ride_energy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress battery consumption on ride distance and duration for each vehicle model."""
    return energy.ride_energy_model(
        find_rides(read_table(spark, data_dir, "pings"), details=("model",))
    )


def vehicle_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into four usage segments."""
    pings = read_table(spark, data_dir, "pings")
    return segments.usage_segments(
        segments.usage_profiles(pings, find_trips(pings, details=()))
    )


def vehicle_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicles by symptoms of a failing battery, modem or tracker."""
    return anomalies.anomaly_scores(
        anomalies.vehicle_symptoms(read_table(spark, data_dir, "pings"))
    )
