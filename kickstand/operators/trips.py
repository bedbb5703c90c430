"""Detect gaps in a vehicle's pings and classify them as rides, charges or maintenance stops."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.clock import utc_text
from kickstand.functions.geo import distance_m
from kickstand.functions.numeric import scale_to_percent
from kickstand.operators.crowds import join_lookup
from kickstand.operators.readings import (
    DETAILS,
    READING,
    VEHICLE_DAY,
    daily_energy_max,
    ping_order,
)
from kickstand.operators.runs import join_runs, link_runs, partial_runs
from kickstand.schemas import CITY, MOBILITY_TRIPS

RIDE, CHARGE, MAINTENANCE = TRIP_TYPES = ("ride", "charge", "maintenance")
NO_TRIP = "_"

# Maximum plausible straight-line speed of a scooter between two positions.
MAX_SPEED_KMH = 30


@dataclass(frozen=True)
class TripRule:
    """Thresholds for classifying a gap. All are inclusive, and the first matching type applies.

    - maintenance: no pings for `maintenance_threshold` seconds.
    - ride: no pings for `min_gap` seconds, moved `min_move` degrees on either axis, and gained no energy.
    - charge: no pings for `min_gap` seconds, and gained `charge_threshold` points of energy.

    With `normalize_energy`, energy is first scaled to 0-100 against the day's highest reading.
    """

    maintenance_threshold: int = 18_000
    charge_threshold: float = 10
    min_gap: int = 150
    min_move: float = 0.0005
    normalize_energy: bool = False

    def __post_init__(self) -> None:
        if self.silence < 1:
            raise ValueError(
                "A gap and a maintenance stop must last at least one second."
            )

    @property
    def silence(self) -> int:
        """The minimum gap duration, in seconds, that can qualify as a trip."""
        return min(self.min_gap, self.maintenance_threshold)

    @property
    def gap_type(self) -> Column:
        return gap_type(
            self.maintenance_threshold,
            self.charge_threshold,
            self.min_gap,
            self.min_move,
        )


DEFAULT_RULE = TripRule()


def gap_type(
    maintenance_threshold: Column | float,
    charge_threshold: Column | float,
    min_gap: Column | float,
    min_move: Column | float,
) -> Column:
    """Classify a gap from its metrics, using the thresholds described in `TripRule`. Thresholds may vary per row."""
    duration = F.col("time_diff")
    energy_gain = F.col("energylevel_diff")
    return (
        F.when(duration >= maintenance_threshold, MAINTENANCE)
        .when(duration < min_gap, NO_TRIP)
        .when((F.col("move") >= min_move) & (energy_gain <= 0), RIDE)
        .when(energy_gain >= charge_threshold, CHARGE)
        .otherwise(NO_TRIP)
    )


def is_type(trip_type: str) -> Column:
    """Return whether a gap or trip has the given type."""
    return F.col("type") == trip_type


def build_ping_runs(
    pings: DataFrame,
    rule: TripRule = DEFAULT_RULE,
    details: Sequence[str] = (),
    keys: Sequence[str] = VEHICLE_DAY,
    start_details: Sequence[str] = (),
) -> DataFrame:
    """Sessionize pings into partial runs. Trips can only occur between runs.

    `details` and `start_details` name the descriptive columns to keep from the ping after and before each
    gap, respectively. Columns that are neither requested nor needed to break ties are never read.
    """
    first_order = ping_order([*details, *start_details], keys)
    last_order = ping_order(start_details, keys)
    return partial_runs(pings, keys, rule.silence, first_order, last_order)


def find_gaps_between_runs(
    runs: DataFrame,
    rule: TripRule = DEFAULT_RULE,
    details: Sequence[str] = (),
    keys: Sequence[str] = VEHICLE_DAY,
) -> DataFrame:
    """Return one row per gap between runs, with its metrics and `type`, including gaps that are not trips."""
    gaps = link_runs(runs, keys, rule.silence).filter("before IS NOT NULL")
    gaps_with_details = gaps.select(
        "*", *(f"first.{name}" for name in details if name not in keys)
    )
    return _with_gap_type(_with_gap_endpoints(gaps_with_details), rule).drop(
        "first", "last", "pings_num"
    )


def find_gaps(
    pings: DataFrame,
    rule: TripRule = DEFAULT_RULE,
    details: Sequence[str] = (),
    keys: Sequence[str] = VEHICLE_DAY,
    start_details: Sequence[str] = (),
) -> DataFrame:
    """Return every gap between consecutive pings of the same key, with its metrics and `type`.

    By default the key is the vehicle and partition date, so no gap spans two days. `details` of the later ping
    become columns; `start_details` of the earlier one are fields of `before`.
    """
    if rule.normalize_energy and "dd" not in keys:
        raise ValueError("Energy is normalised per day, so the keys must include dd.")
    gaps = find_gaps_between_runs(
        build_ping_runs(pings, rule, details, keys, start_details), rule, details, keys
    )
    return _normalize_energy(gaps, pings, rule)


def find_runs_with_preceding_gaps(
    pings: DataFrame,
    rule: TripRule = DEFAULT_RULE,
    details: Sequence[str] = (),
    keys: Sequence[str] = VEHICLE_DAY,
) -> DataFrame:
    """Return all partial runs, each with the metrics and `type` of its preceding gap, or type `_` if there is none."""
    linked_runs = link_runs(
        build_ping_runs(pings, rule, details, keys), keys, rule.silence
    )
    return _normalize_energy(
        _with_gap_type(_with_gap_endpoints(linked_runs), rule), pings, rule
    )


def find_parking_intervals(
    pings: DataFrame,
    rule: TripRule = DEFAULT_RULE,
    details: Sequence[str] = (),
    keys: Sequence[str] = VEHICLE_DAY,
) -> DataFrame:
    """Split each vehicle's day into parking intervals, with the adjacent trip types in `begun_by` and `ended_by`.

    `ridden_off` indicates whether the interval ended with a ride at a plausible speed.
    """
    is_trip = ~is_type(NO_TRIP)
    intervals = join_runs(
        _with_speed(find_runs_with_preceding_gaps(pings, rule, details, keys)),
        keys,
        cut=is_trip,
        pings_num=F.sum("pings_num"),
        begun_by=F.max(F.when(is_trip, F.col("type"))),
        ridden_in=F.bool_or(is_type(RIDE) & F.col("plausible")),
    )
    window = Window.partitionBy(*keys).orderBy("first.time")
    lead_exprs = {
        "ended_by": F.lead("begun_by"),
        "ridden_off": F.lead("ridden_in", default=False),
    }
    return intervals.withColumns(
        {name: expr.over(window) for name, expr in lead_exprs.items()}
    ).drop("ridden_in")


def find_trips(
    pings: DataFrame, rule: TripRule = DEFAULT_RULE, details: Sequence[str] = CITY
) -> DataFrame:
    """Return the gaps classified as trips, with only the requested descriptive columns."""
    return find_gaps(pings, rule, details).filter(~is_type(NO_TRIP)).drop("before")


def find_rides(
    pings: DataFrame, rule: TripRule = DEFAULT_RULE, details: Sequence[str] = CITY
) -> DataFrame:
    """Return the rides with their straight-line `distance_m`, `speed_kmh` and a `plausible` speed flag."""
    return measure_rides(find_trips(pings, rule, details))


def measure_rides(trips: DataFrame) -> DataFrame:
    """Return the same result as `find_rides`, starting from precomputed trips."""
    return _with_speed(trips.filter(is_type(RIDE)))


def to_trip_table(gaps: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert gaps to trip table rows, appending `extra_columns`. The gaps must include all detail columns."""
    trips = gaps.filter(~is_type(NO_TRIP)).withColumn(
        "time_parsed", utc_text(F.col("end_time"))
    )
    return trips.select(*MOBILITY_TRIPS.columns, *extra_columns)


def calculate_trips(pings: DataFrame, rule: TripRule = DEFAULT_RULE) -> DataFrame:
    """Derive trip table rows from staged pings, without any data cleaning."""
    return to_trip_table(find_gaps(pings, rule, DETAILS))


def classify_gaps(pings: DataFrame, rule: TripRule = DEFAULT_RULE) -> DataFrame:
    """Return every gap with its type, including non-trip gaps (type `_`)."""
    moved = (F.col("move") >= rule.min_move).alias("moved")
    return find_gaps(pings, rule).select(
        *VEHICLE_DAY, "end_time", "time_diff", "energylevel_diff", moved, "type"
    )


def _with_gap_endpoints(linked_runs: DataFrame) -> DataFrame:
    """Add the time, position and energy at the start and end of the gap preceding each linked run."""
    endpoint_exprs = (
        f"{ping}.{column} AS {side}_{name}"
        for side, ping in (("start", "before"), ("end", "first"))
        for name, column in zip(("time", "lat", "lng", "energy"), READING)
    )
    return linked_runs.selectExpr("*", *endpoint_exprs)


def _with_speed(gaps: DataFrame) -> DataFrame:
    coords = (F.col(name) for name in ("start_lat", "start_lng", "end_lat", "end_lng"))
    return (
        gaps.withColumn("distance_m", distance_m(*coords))
        .withColumn("speed_kmh", F.col("distance_m") / F.col("time_diff") * 3.6)
        .withColumn("plausible", F.col("speed_kmh") <= MAX_SPEED_KMH)
    )


def _with_gap_type(gaps: DataFrame, rule: TripRule) -> DataFrame:
    metrics = {
        "start_energy": "double(start_energy)",
        "end_energy": "double(end_energy)",
        "time_diff": "double(end_time) - start_time",
        "energylevel_diff": "double(end_energy) - start_energy",
        "move": "greatest(abs(end_lat - start_lat), abs(end_lng - start_lng))",
    }
    return gaps.withColumns(
        {name: F.expr(sql) for name, sql in metrics.items()}
    ).withColumn("type", rule.gap_type)


def _normalize_energy(gaps: DataFrame, pings: DataFrame, rule: TripRule) -> DataFrame:
    """Normalize energy if the rule enables it. Pings are ordered by raw readings, so only gap endpoints need it."""
    if not rule.normalize_energy:
        return gaps
    scaled = join_lookup(gaps, daily_energy_max(pings), ["dd"]).withColumns(
        {
            name: scale_to_percent(F.col(name), F.col("day_max"))
            for name in ("start_energy", "end_energy")
        }
    )
    return _with_gap_type(scaled.drop("day_max"), rule)
