"""Survival analysis of the time until a parked vehicle is next rented, by battery level.

Averaging only the waits that ended in a ride would underestimate the wait, because long waits tend to be censored
by staff or the end of the day. The Kaplan-Meier estimator keeps those in the risk set for as long as they were observed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.clock import seconds_between
from kickstand.operators.readings import ENERGY_RANGE, clean_pings
from kickstand.operators.trips import DEFAULT_RULE, TripRule, find_parking_intervals
from kickstand.reports.vehicles import VEHICLE_KEY
from kickstand.schemas import CITY


def wait_for_ride(
    pings: DataFrame,
    horizons: Sequence[int] = (15, 60, 240),
    band_width: int = 20,
    rule: TripRule = DEFAULT_RULE,
) -> DataFrame:
    """Estimate, per city and battery band, the share of parked vehicles rented within each horizon (in minutes).

    Pings are cleaned first, and vehicles that share a sign are distinguished by `code`. A wait starts when a trip
    ends and is rounded up to whole minutes; only a plausible ride counts as a rental. `energy_band` is the lower
    bound of the band containing the wait's first reading, with a full battery assigned to the top band.
    """
    energy = F.col("first.energylevel")
    group_cols = [*CITY, "energy_band"]
    band = (
        F.floor(F.least(energy, F.lit(ENERGY_RANGE[1] - 1)) / band_width) * band_width
    )
    minutes = F.ceil(seconds_between(F.col("first.time"), F.col("last.time")) / 60)
    # Pre-aggregate by minute so that a group's size is bounded by the minutes in a day, not the number of waits.
    histogram = (
        find_parking_intervals(
            clean_pings(pings), rule, CITY, keys=(*VEHICLE_KEY, "dd")
        )
        .filter(F.col("begun_by").isNotNull())
        .select(
            "first.city",
            "first.country",
            band.alias("energy_band"),
            minutes.alias("minutes"),
            "ridden_off",
        )
        .groupBy(*group_cols, "minutes")
        .agg(F.count("*").alias("waits"), F.count_if("ridden_off").alias("rides"))
    )
    at_risk_count = F.sum("waits").over(
        Window.partitionBy(group_cols).orderBy(F.desc("minutes"))
    )
    rented_shares = (
        (
            1
            - F.product(
                F.when(F.col("minutes") <= horizon, F.col("passed_over")).otherwise(1)
            )
        ).alias(f"rented_{horizon}min")
        for horizon in horizons
    )
    return (
        histogram.withColumn("passed_over", 1 - F.col("rides") / at_risk_count)
        .groupBy(group_cols)
        .agg(
            F.sum("waits").alias("waits_num"),
            F.sum("rides").alias("rides_num"),
            *rented_shares,
        )
    )
