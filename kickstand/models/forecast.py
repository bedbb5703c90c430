"""Hourly ride demand forecasting per city from ride history and weather.

The forecast is the product of three factors: fleet-wide seasonality based on hour of day, weekend and
weather; the city's demand level; and an hour-of-day adjustment for cities with enough rides to estimate
their own seasonality.
"""

from __future__ import annotations

import logging
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.clock import (
    DAY,
    HOUR,
    hour_of_day,
    is_weekend,
    time_slot,
    utc_day,
)
from kickstand.operators.trips import RIDE, is_type
from kickstand.operators.weather import average_weather_per_day
from kickstand.schemas import CITY
from kickstand.session import materialize

log = logging.getLogger(__name__)

# Prior strength: city and fleet seasonality get equal weight at this many expected rides for an hour of the day.
_SEASONALITY_PRIOR_RIDES = 200.0

_BREAK_DAYS = 365
_RIDGE = 2.0
_NEWTON_STEPS = 50


def forecast_rides(
    pings: DataFrame,
    trips: DataFrame,
    weather: DataFrame,
    cutoff: int,
    horizon_hours: int = 72,
    history_hours: int | None = None,
) -> DataFrame:
    """Forecast hourly rides from `cutoff` (hour-aligned Unix seconds) for every city with an earlier ping.

    Rides are bucketed by end time, so pings after the cutoff cannot leak into the training data. Actual counts
    are returned as `rides_num`, and the error is logged alongside that of a per-city historical mean baseline.
    By default, `history_hours` covers all history since the last gap of a year or more between rides.
    """
    if cutoff % HOUR:
        raise ValueError("The cut must be a full hour.")
    hour_start = F.col("hour_start")
    rides_num = F.col("rides_num")
    is_train = hour_start < cutoff

    by_hour = trips.filter(is_type(RIDE)).groupBy(
        *CITY, (time_slot(F.col("end_time"), HOUR) * HOUR).alias("hour_start")
    )
    ride_counts = materialize(by_hour.agg(F.count("*").alias("rides_num")), "rides")
    history_hours = history_hours or _hours_of_history(ride_counts, cutoff)
    start = cutoff - history_hours * HOUR
    end = cutoff + horizon_hours * HOUR
    hourly = materialize(
        pings.filter(F.col("time") < cutoff)
        .groupBy(*CITY)
        .agg(F.min("time").alias("launch"))
        .withColumn(
            "hour_start",
            F.explode(
                F.sequence(F.lit(start).cast("bigint"), F.lit(end - HOUR), F.lit(HOUR))
            ),
        )
        .join(ride_counts, [*CITY, "hour_start"], "left")
        .fillna(0),
        "hourly-rides",
    )

    def sum_since_launch(value: Column, *partition_cols: Column) -> Column:
        """Sum `value` from the city's launch to the cutoff, partitioned by city and `partition_cols`."""
        is_in_service = is_train & (hour_start + HOUR > F.col("launch"))
        return F.sum(F.when(is_in_service, value).otherwise(0)).over(
            Window.partitionBy(*CITY, *partition_cols)
        )

    hour = hour_of_day(hour_start)
    observed, expected = (
        sum_since_launch(F.col(name), hour) + _SEASONALITY_PRIOR_RIDES
        for name in ("rides_num", "expected")
    )
    forecast = (
        hourly.withColumn(
            "rhythm",
            F.lit(_fit_fleet_seasonality(hourly, weather, cutoff))[
                time_slot(hour_start - start, HOUR)
            ],
        )
        .withColumn(
            "expected",
            F.col("rhythm")
            * sum_since_launch(rides_num)
            / sum_since_launch(F.col("rhythm")),
        )
        .withColumn("baseline", sum_since_launch(rides_num) / history_hours)
        .withColumn("predicted", F.col("expected") * observed / expected)
        .filter(~is_train)
    )
    errors = forecast.agg(
        *(
            F.sum(F.pow(F.col(name) - rides_num, 2))
            for name in ("predicted", "baseline")
        )
    ).first()
    log.info(
        "Summed squared error of the forecast: %s; of each city's past mean: %s",
        *errors,
    )
    return forecast.select(*CITY, "hour_start", "rides_num", "predicted")


def _hours_of_history(ride_counts: DataFrame, cutoff: int) -> int:
    """Return the hours from the first ride day to the cutoff, ignoring rides before a long gap as clock errors."""
    history = ride_counts.filter(F.col("hour_start") < cutoff)
    days = sorted(
        row[0]
        for row in history.select(time_slot(F.col("hour_start"), DAY))
        .distinct()
        .collect()
    )
    start_days = days[:1] + [
        day for prev_day, day in pairwise(days) if day - prev_day >= _BREAK_DAYS
    ]
    return (cutoff - start_days[-1] * DAY) // HOUR if start_days else 1


def _fit_fleet_seasonality(
    hourly: DataFrame, weather: DataFrame, cutoff: int
) -> np.ndarray:
    """Fit fleet-wide hourly ride counts before the cutoff, and return the relative demand for every hour."""
    start = F.col("hour_start")
    features = (
        hourly.groupBy("hour_start")
        .agg(F.sum("rides_num").alias("rides"))
        .withColumn("dd", utc_day(start))
        .join(average_weather_per_day(weather), "dd", "left")
        .select(
            start,
            "rides",
            hour_of_day(start),
            is_weekend(start),
            "temperature_avg",
            "rain",
        )
    )
    table = np.array(sorted(features.collect()), dtype=float).reshape(
        -1, len(features.columns)
    )
    starts, rides, hour, weekend, temperature, rain = table.T
    is_train = starts < cutoff
    if not rides[is_train].any():
        return np.ones(len(table))

    def clip_and_centre(values: np.ndarray) -> np.ndarray:
        """Clip to the training range and subtract the training mean. Missing values are imputed with the mean."""
        train = values[is_train & ~np.isnan(values)]
        return (
            np.nan_to_num(values.clip(train.min(), train.max()) - train.mean())
            if train.size
            else np.zeros(len(values))
        )

    hour_one_hot = np.eye(24)[hour.astype(int)]
    # Scaling a feature down increases its effective ridge penalty.
    weekend_hour = hour_one_hot * weekend[:, None]
    centred_temp = clip_and_centre(temperature)
    centred_rain = clip_and_centre(np.log1p(rain.clip(0)))
    design = np.column_stack(
        [hour_one_hot, weekend_hour / 2, weekend, centred_temp / 20, centred_rain / 4]
    )
    return np.exp(design @ _poisson_ridge(design[is_train], rides[is_train]))


def _poisson_ridge(design: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the coefficients of an L2-regularized Poisson regression, using the log of the mean count as offset."""
    coefficients = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        fitted = counts.mean() * np.exp(design @ coefficients)
        hessian = (design.T * fitted) @ design + _RIDGE * np.eye(len(coefficients))
        step = np.linalg.solve(
            hessian, design.T @ (counts - fitted) - _RIDGE * coefficients
        )
        coefficients += step / max(1.0, np.abs(design @ step).max())
    return coefficients
