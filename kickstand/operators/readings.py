"""Ping-level transformations: ordering, deltas, energy normalisation and cleaning."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.clock import seconds_between, utc_day, utc_text
from kickstand.functions.geo import distance_m, has_no_fix
from kickstand.functions.numeric import scale_to_percent
from kickstand.operators.crowds import join_lookup
from kickstand.operators.sequences import with_previous
from kickstand.schemas import MOBILITY_STAGING
from kickstand.session import materialize

VEHICLE_DAY = ("sign", "dd")

# Pings are sorted by their measurement columns, with the remaining columns as tiebreakers.
READING = ("time", "lat", "lng", "energylevel")
DETAILS = tuple(name for name in MOBILITY_STAGING.columns if name not in READING)

# The valid range of battery levels, and the threshold below which a vehicle is not worth renting.
ENERGY_RANGE = (0, 100)
LOW_ENERGY = 20


def ping_order(detail_cols: Sequence[str], keys: Sequence[str]) -> tuple[str, ...]:
    """Return the shortest prefix of the ping sort columns that orders `detail_cols` deterministically within a key."""
    tiebreakers = [name for name in DETAILS if name not in keys]
    prefix_length = max(
        (tiebreakers.index(name) + 1 for name in detail_cols if name not in keys),
        default=0,
    )
    return (*READING, *tiebreakers[:prefix_length])


def ping_deltas(pings: DataFrame) -> DataFrame:
    """Return each ping's formatted timestamp and its deltas from the vehicle's previous ping that day.

    The deltas are null for a vehicle's first ping of the day and zero for a duplicate reading.
    """
    deltas = [
        (F.col(name).cast("double") - F.col(f"previous.{name}")).alias(f"{name}_diff")
        for name in READING
    ]
    lagged = with_previous(pings, VEHICLE_DAY, READING)
    return lagged.select(
        *VEHICLE_DAY, "time", utc_text(F.col("time")).alias("time_parsed"), *deltas
    )


def ping_steps(pings: DataFrame, keys: Sequence[str] = VEHICLE_DAY) -> DataFrame:
    """Return each distinct reading with `step_seconds`, `step_m` and `step_energy` since the previous one."""
    return with_previous(pings, keys, READING, keep_repeats=False).withColumns(
        {
            "step_seconds": seconds_between(F.col("previous.time"), F.col("time")),
            "step_m": distance_m(
                F.col("previous.lat"), F.col("previous.lng"), F.col("lat"), F.col("lng")
            ),
            "step_energy": F.col("energylevel").cast("bigint")
            - F.col("previous.energylevel"),
        }
    )


def daily_energy_max(pings: DataFrame) -> DataFrame:
    """Return each day's maximum battery level as `day_max`, materialised for joining to large tables."""
    return materialize(
        pings.groupBy("dd").agg(F.max("energylevel").alias("day_max")), "energy-max"
    )


def normalize_energy(pings: DataFrame) -> DataFrame:
    """Add `day_max` and `energy_scaled`, the battery level as a percentage of the daily maximum."""
    scaled = scale_to_percent(F.col("energylevel"), F.col("day_max"))
    return join_lookup(pings, daily_energy_max(pings), ["dd"]).withColumn(
        "energy_scaled", scaled
    )


def normalize_sign(sign: Column) -> Column:
    """Trim surrounding spaces from a sign and uppercase its ASCII letters."""
    return F.translate(F.trim(sign), string.ascii_lowercase, string.ascii_uppercase)


def clean_pings(pings: DataFrame) -> DataFrame:
    """Drop invalid readings, normalise signs, and recompute `dd` as the UTC day of each ping's timestamp."""
    is_valid = ~has_no_fix(F.col("lat"), F.col("lng")) & F.col("energylevel").between(
        *ENERGY_RANGE
    )
    return pings.filter(is_valid).withColumns(
        {"sign": normalize_sign(F.col("sign")), "dd": utc_day(F.col("time"))}
    )
