"""Classify daily weather and join it to trips. One station serves all cities, so the date is the only join key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.operators.crowds import join_lookup
from kickstand.schemas import WEATHER

# Average temperatures, in degrees Celsius, above which a day is classified as "Very good" or "Medium".
VERY_GOOD_THRESHOLD = 7
MEDIUM_THRESHOLD = 5

WEATHER_METRICS = ("temperature_avg", "rain", "humidity")


def transform_weather(staged_weather: DataFrame) -> DataFrame:
    """Derive each staged row's average temperature, truncated toward zero to whole degrees, and its weather type."""
    midpoint = (F.col("temperature_min").cast("bigint") + F.col("temperature_max")) / 2
    avg_temp = midpoint.cast("bigint").cast("double")
    weather_type = (
        F.when(avg_temp > VERY_GOOD_THRESHOLD, "Very good")
        .when(avg_temp > MEDIUM_THRESHOLD, "Medium")
        .otherwise("Bad")
    )
    derived_columns = {
        "dd": F.col("date"),
        "temperature_avg": avg_temp,
        "weather_type": weather_type,
    }
    return staged_weather.withColumns(derived_columns).select(*WEATHER.columns)


def find_duplicate_dates(staged_weather: DataFrame) -> DataFrame:
    """Return the dates that have more than one staged row, with their total and distinct row counts."""
    distinct_rows = staged_weather.groupBy(staged_weather.columns).count()
    date_counts = distinct_rows.groupBy(F.col("date").alias("dd")).agg(
        F.sum("count").alias("rows_num"), F.count("*").alias("versions_num")
    )
    return date_counts.filter("rows_num > 1")


def join_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join each row to every weather row for its date. Unmatched rows get null weather columns."""
    return join_lookup(
        df, weather.select("dd", *WEATHER_METRICS, "weather_type"), ["dd"], "left"
    )


def select_warmest_per_day(weather: DataFrame) -> DataFrame:
    """Deduplicate weather to the warmest row per day to avoid join fan-out."""
    return weather.groupBy("dd").agg(
        F.max("temperature_avg").alias("temperature_avg"),
        F.max_by("weather_type", "temperature_avg").alias("weather_type"),
    )


def average_weather_per_day(weather: DataFrame) -> DataFrame:
    """Aggregate weather to one row per day by averaging each metric."""
    return weather.groupBy("dd").agg(
        *(F.avg(name).alias(name) for name in WEATHER_METRICS)
    )
