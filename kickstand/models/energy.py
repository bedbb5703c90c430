"""Linear regression of battery consumption per ride, in percentage points, for each vehicle model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.operators.readings import ENERGY_RANGE

# Distance and duration are treated as collinear if their squared correlation is within this tolerance of 1.
# Either is treated as constant if the ratio of its variance to its squared mean is at most this value.
_SINGULARITY_TOLERANCE = 1e-12


def ride_energy_model(rides: DataFrame, min_rides: int = 20) -> DataFrame:
    """Fit `energy used = intercept + per_km * kilometres + per_minute * minutes` by least squares, per model.

    Only plausible rides with in-range battery readings are used. The fit depends only on means and
    covariances, so it runs as a single aggregation. The fitted columns are null if there is no unique solution.
    """
    start_energy = F.col("start_energy")
    end_energy = F.col("end_energy")
    is_valid = (
        F.col("plausible")
        & start_energy.between(*ENERGY_RANGE)
        & end_energy.between(*ENERGY_RANGE)
    )
    km = F.col("distance_m") / 1000
    minutes = F.col("time_diff") / 60
    energy_used = start_energy - end_energy

    km_var = F.var_pop(km)
    minutes_var = F.var_pop(minutes)
    km_minutes_cov = F.covar_pop(km, minutes)
    km_energy_cov = F.covar_pop(km, energy_used)
    minutes_energy_cov = F.covar_pop(minutes, energy_used)
    determinant = km_var * minutes_var - km_minutes_cov * km_minutes_cov
    is_full_rank = (
        (km_var > _SINGULARITY_TOLERANCE * F.pow(F.avg(km), 2))
        & (minutes_var > _SINGULARITY_TOLERANCE * F.pow(F.avg(minutes), 2))
        & (determinant > _SINGULARITY_TOLERANCE * km_var * minutes_var)
    )
    per_km = F.try_divide(
        km_energy_cov * minutes_var - minutes_energy_cov * km_minutes_cov, determinant
    )
    per_minute = F.try_divide(
        minutes_energy_cov * km_var - km_energy_cov * km_minutes_cov, determinant
    )
    residual_var = (
        F.var_pop(energy_used)
        - per_km * km_energy_cov
        - per_minute * minutes_energy_cov
    )
    fit = {
        "intercept": F.avg(energy_used)
        - per_km * F.avg(km)
        - per_minute * F.avg(minutes),
        "per_km": per_km,
        "per_minute": per_minute,
        "rmse": F.sqrt(F.greatest(residual_var, F.lit(0.0))),
    }
    return (
        rides.filter(is_valid)
        .groupBy("model")
        .agg(
            F.count("*").alias("rides_num"),
            *(F.when(is_full_rank, value).alias(name) for name, value in fit.items()),
        )
        .filter(F.col("rides_num") >= min_rides)
    )
