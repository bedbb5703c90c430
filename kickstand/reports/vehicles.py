"""Vehicle-level reports: daily activity, battery use, attribute history and fleet turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.clock import DAY, parse_instant, seconds_between, utc_date
from kickstand.functions.numeric import sum_if
from kickstand.operators.crowds import split_hot_keys
from kickstand.operators.readings import (
    LOW_ENERGY,
    READING,
    VEHICLE_DAY,
    clean_pings,
    ping_order,
)
from kickstand.operators.sequences import assign_streak_ids
from kickstand.operators.trips import (
    DEFAULT_RULE,
    NO_TRIP,
    RIDE,
    TRIP_TYPES,
    TripRule,
    find_gaps,
    is_type,
    find_runs_with_preceding_gaps,
    find_parking_intervals,
)
from kickstand.schemas import CITY, Schema, fields
from kickstand.session import materialize

VEHICLE_HISTORY = Schema(
    "vehicle_history",
    fields(
        sign="string",
        code="string",
        version_no="bigint",
        city="string",
        country="string",
        model="string",
        provider="string",
        valid_from="int",
        valid_to="int",
    ),
)

# Unregistered vehicles share a sign, but each has its own unlock code.
VEHICLE_KEY = ("sign", "code")


def trips_across_days(pings: DataFrame, rule: TripRule = DEFAULT_RULE) -> DataFrame:
    """Derive trips over each sign's full history, including trips that span midnight."""
    gaps = find_gaps(
        pings, rule, details=(*CITY, "dd"), keys=("sign",), start_details=("dd",)
    )
    return gaps.filter(~is_type(NO_TRIP)).select(
        "sign",
        "type",
        *CITY,
        "start_time",
        "end_time",
        F.col("before.dd").alias("start_dd"),
        F.col("dd").alias("end_dd"),
        "time_diff",
        "energylevel_diff",
        (F.col("before.dd") != F.col("dd")).alias("crosses_day"),
    )


def cleaned_trips(pings: DataFrame, rule: TripRule = DEFAULT_RULE) -> DataFrame:
    """Derive trips from cleaned pings, using `code` to distinguish vehicles that share a sign."""
    keys = (*VEHICLE_KEY, "dd")
    trips = find_gaps(clean_pings(pings), rule, CITY, keys).filter(~is_type(NO_TRIP))
    coordinate_cols = ("start_lat", "start_lng", "end_lat", "end_lng")
    return trips.select(
        *keys,
        "type",
        *CITY,
        "start_time",
        "end_time",
        *coordinate_cols,
        "energylevel_diff",
    )


def vehicle_utilization(pings: DataFrame, rule: TripRule = DEFAULT_RULE) -> DataFrame:
    """Split the time between each vehicle's first and last ping of a day into trip time by type and idle time."""
    duration = F.col("time_diff").cast("bigint")
    observed_seconds = seconds_between(F.min("first.time"), F.max("last.time"))
    return (
        find_runs_with_preceding_gaps(pings, rule)
        .groupBy(*VEHICLE_DAY)
        .agg(
            observed_seconds.alias("observed_seconds"),
            *(
                sum_if(is_type(trip_type), duration).alias(f"{trip_type}_seconds")
                for trip_type in TRIP_TYPES
            ),
            (observed_seconds - sum_if(~is_type(NO_TRIP), duration)).alias(
                "idle_seconds"
            ),
            F.count_if(is_type(RIDE)).alias("rides_num"),
        )
        .withColumn("ride_share", F.try_divide("ride_seconds", "observed_seconds"))
    )


def parking_spells(pings: DataFrame, rule: TripRule = DEFAULT_RULE) -> DataFrame:
    """Return the parking intervals per vehicle and day, with the type of trip that ended each one."""
    return find_parking_intervals(pings, rule).select(
        *VEHICLE_DAY,
        F.col("first.time").alias("start_time"),
        F.col("last.time").alias("end_time"),
        "first.lat",
        "first.lng",
        "pings_num",
        (F.col("last.energylevel").cast("bigint") - F.col("first.energylevel")).alias(
            "energy_change"
        ),
        "ended_by",
    )


def low_battery_episodes(pings: DataFrame, low_energy: int = LOW_ENERGY) -> DataFrame:
    """Find each sign's streaks of consecutive low-battery pings across all days, with their recovery times."""
    is_low = F.col("is_inside")
    time = F.col("time")
    energy = F.col("energylevel")
    segments = assign_streak_ids(
        pings,
        ["sign"],
        READING,
        energy < low_energy,
        since=F.min(time),
        until=F.max(time),
        lowest=F.min(energy),
    )
    return (
        segments.filter("stretch_no > 0")
        .groupBy("sign", F.col("stretch_no").alias("episode_no"))
        .agg(
            F.min(F.when(is_low, F.col("since"))).alias("start_time"),
            F.max(F.when(is_low, F.col("until"))).alias("end_time"),
            F.min("lowest").alias("min_energy"),
            F.min(F.when(~is_low, F.col("since"))).alias("recovered_time"),
        )
        .withColumn(
            "wait_seconds",
            seconds_between(F.col("start_time"), F.col("recovered_time")),
        )
    )


def charge_cycles(
    trips: DataFrame, refill: float = DEFAULT_RULE.charge_threshold
) -> DataFrame:
    """Aggregate the rides that follow each battery refill, whether from a charge or a maintenance stop.

    Trips with the same sign and day never overlap, so even a shared sign has only a few hundred per day.
    """
    is_refill = F.col("energylevel_diff") >= refill
    cumulative_window = Window.partitionBy("sign").orderBy("end_time", "dd")
    return (
        trips.withColumn("cycle_no", F.count_if(is_refill).over(cumulative_window))
        .filter("cycle_no > 0")
        .groupBy("sign", "cycle_no")
        .agg(
            F.max(F.when(is_refill, F.col("end_time"))).alias("start_time"),
            F.max(F.when(is_refill, F.col("end_energy"))).alias("start_energy"),
            F.count_if(is_type(RIDE)).alias("rides_num"),
            sum_if(is_type(RIDE), F.col("time_diff")).alias("ride_seconds"),
            sum_if(is_type(RIDE), F.col("start_energy") - F.col("end_energy")).alias(
                "energy_used"
            ),
        )
        .withColumn(
            "closed",
            F.col("cycle_no") < F.max("cycle_no").over(Window.partitionBy("sign")),
        )
    )


def energy_use_by_model(rides: DataFrame) -> DataFrame:
    """Compute each model's battery consumption in percentage points per kilometre, using only plausible rides."""
    return (
        rides.filter("plausible")
        .groupBy("manufacturer", "model")
        .agg(
            F.count("*").alias("rides_num"),
            F.count_distinct("sign").alias("vehicles_num"),
            F.sum(F.col("distance_m") / 1000).alias("distance_km"),
            F.sum(F.col("start_energy") - F.col("end_energy")).alias("energy_used"),
        )
        .withColumn("energy_per_km", F.try_divide("energy_used", "distance_km"))
    )


def fleet_turnover(pings: DataFrame) -> DataFrame:
    """Count the new, retained, returning and last-seen signs per city and date."""
    vehicle_days = pings.select(
        *CITY, "sign", utc_date(F.col("time")).alias("active_date")
    ).distinct()
    date_window = Window.partitionBy(*CITY, "sign").orderBy("active_date")
    days_since_active = F.col("days_since")
    return (
        vehicle_days.withColumn(
            "days_since",
            F.datediff("active_date", F.lag("active_date").over(date_window)),
        )
        .withColumn("is_last", F.lead("active_date").over(date_window).isNull())
        .groupBy(*CITY, "active_date")
        .agg(
            F.count("*").alias("active_num"),
            F.count_if(days_since_active.isNull()).alias("new_num"),
            F.count_if(days_since_active == 1).alias("retained_num"),
            F.count_if(days_since_active > 1).alias("returned_num"),
            F.count_if("is_last").alias("last_seen_num"),
        )
    )


def vehicle_attribute_history(pings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version whenever a vehicle's city, model or provider changes.

    A missing model or provider does not count as a change: the last known value is forward-filled.
    """
    tracked_cols = (*CITY, "model", "provider")
    order_cols = ping_order(tracked_cols, VEHICLE_KEY)
    pings, hot_key_pings = split_hot_keys(
        pings.select(*VEHICLE_KEY, *order_cols), VEHICLE_KEY
    )
    if hot_key_pings is not None:
        # Only the last ping per second matters, so deduplicating bounds a hot key's row count by its time span.
        last_pings = hot_key_pings.groupBy(*VEHICLE_KEY, "time").agg(
            F.max(F.struct(*order_cols)).alias("ping")
        )
        pings = pings.unionByName(last_pings.select(*VEHICLE_KEY, "ping.*"))

    time_window = Window.partitionBy(*VEHICLE_KEY).orderBy(*order_cols)
    time = F.col("time")
    attributes = F.struct(*tracked_cols)
    has_changed = ~attributes.eqNullSafe(F.lag(attributes).over(time_window))
    is_last_in_second = ~time.eqNullSafe(F.lead(time).over(time_window))
    # Drop nearly all pings in one pass: those unchanged from an earlier second, and all but the last in each second.
    candidate_changes = pings.withColumn(
        "matters",
        is_last_in_second & (has_changed | (time == F.lag(time).over(time_window))),
    ).filter("matters")

    cumulative_window = time_window.rowsBetween(Window.unboundedPreceding, 0)
    filled_cols = {
        name: F.last(F.nullif(name, F.lit("")), ignorenulls=True).over(
            cumulative_window
        )
        for name in ("model", "provider")
    }
    return (
        candidate_changes.withColumns(filled_cols)
        .withColumn("is_new", has_changed)
        .filter("is_new")
        .select(
            *VEHICLE_KEY,
            F.row_number().over(time_window).cast("bigint").alias("version_no"),
            *tracked_cols,
            F.col("time").alias("valid_from"),
            F.lead("time").over(time_window).alias("valid_to"),
        )
    )


def collection_list(
    pings: DataFrame,
    low_energy: int = LOW_ENERGY,
    idle_seconds: int = 2 * DAY,
    missing_seconds: int = 3 * DAY,
) -> DataFrame:
    """List the vehicles that staff should collect or locate as of the latest ping, with their last known location.

    Pings are cleaned first. `reason` is the first matching condition: `missing` if the vehicle has sent no ping for
    `missing_seconds`, `low_battery`, or `idle` if the provider has reported no activity for `idle_seconds`.
    """
    last_ping = F.max(F.struct(*READING, *CITY, "lastactivity")).alias("ping")
    vehicles = materialize(
        clean_pings(pings)
        .groupBy(*VEHICLE_KEY)
        .agg(last_ping)
        .select(*VEHICLE_KEY, "ping.*"),
        "last-pings",
    )
    as_of_time = F.lit(vehicles.agg(F.max("time")).first()[0])
    reason = (
        F.when(seconds_between(F.col("time"), as_of_time) >= missing_seconds, "missing")
        .when(F.col("energylevel") < low_energy, "low_battery")
        .when(
            seconds_between(parse_instant(F.col("lastactivity")), as_of_time)
            >= idle_seconds,
            "idle",
        )
    )
    return vehicles.select(
        *VEHICLE_KEY, *CITY, *READING, reason.alias("reason")
    ).filter("reason IS NOT NULL")
