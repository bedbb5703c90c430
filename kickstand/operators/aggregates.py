"""Daily aggregates per city: fleet metrics, and trip metrics joined with weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.schemas import BASE_AGGREGATE, CITY, TRIPS_AGGREGATE

# The date columns come from the supplier and are never derived from a ping's timestamp.
CITY_DAY = (*CITY, "dd", "mm", "yyyy")


def aggregate_base(pings: DataFrame, whole_energy_avg: bool = False) -> DataFrame:
    """Compute fleet size, centroid and battery statistics per city and day, using all pings.

    `whole_energy_avg` truncates the average battery level, to match SQL warehouses where the average of an
    integer column is an integer.
    """
    avg_energy = F.avg("energylevel")
    if whole_energy_avg:
        avg_energy = avg_energy.cast("bigint").cast("double")
    fleet_stats = pings.groupBy(*CITY_DAY).agg(
        F.count_distinct("sign").alias("vehicles_num"),
        F.avg("lat").alias("lat"),
        F.avg("lng").alias("lng"),
        avg_energy.alias("energy_level_avg"),
        F.min("energylevel").cast("double").alias("energy_level_min"),
        F.max("energylevel").cast("double").alias("energy_level_max"),
    )
    return fleet_stats.select(*BASE_AGGREGATE.columns)


def aggregate_trips(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute trip count, duration and energy statistics per city, day, trip type and weather condition.

    A trip is counted once per weather row for its day, or once with null weather if there is none.
    This join fan-out only affects the trip count, so trips are aggregated before the join and the count is
    multiplied afterwards.
    """
    trip_stats = trips.groupBy(*CITY_DAY, "type").agg(
        F.count("*").alias("trips_num"),
        F.count_distinct("sign").alias("utilized_vehicles_num"),
        F.avg("time_diff").alias("trips_duration_avg"),
        F.min("time_diff").alias("trips_duration_min"),
        F.max("time_diff").alias("trips_duration_max"),
        F.avg("start_energy").alias("start_energy_avg"),
        F.avg("end_energy").alias("end_energy_avg"),
    )
    weather_counts = weather.groupBy("dd", "temperature_avg", "weather_type").agg(
        F.count("*").alias("readings")
    )
    return (
        trip_stats.join(weather_counts, "dd", "left")
        .withColumn("trips_num", F.col("trips_num") * F.coalesce("readings", F.lit(1)))
        .select(*TRIPS_AGGREGATE.columns)
    )
