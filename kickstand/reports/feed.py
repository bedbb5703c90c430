"""Data quality audits of the ping feed: date mismatches, duplicates, position jumps, outages and volume anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.clock import is_date, seconds_between, time_slot, utc_date
from kickstand.operators.crowds import broadcast_or_salted_join, split_hot_keys
from kickstand.operators.frames import union_all
from kickstand.operators.readings import READING, VEHICLE_DAY, ping_steps
from kickstand.operators.trips import DEFAULT_RULE
from kickstand.schemas import CITY, MOBILITY_STAGING
from kickstand.session import materialize
from kickstand.sources.warehouse import collect_distinct_days

# A parked vehicle that moves further than this between two polls has a faulty tracker.
JUMP_THRESHOLD_M = 500


def day_label_audit(pings: DataFrame) -> DataFrame:
    """Count, per `dd`, the pings whose event date, `mm` or `yyyy` does not match `dd`."""
    label_counts = pings.groupBy(
        "dd", "mm", "yyyy", utc_date(F.col("time")).alias("date")
    ).count()
    dd = F.col("dd")
    event_day = F.col("date").cast("string")
    mismatches = {
        "late_num": event_day < dd,
        "early_num": event_day > dd,
        "bad_mm_num": F.col("mm") != F.substring(dd, 1, 7),
        "bad_yyyy_num": F.col("yyyy") != F.substring(dd, 1, 4),
    }
    return label_counts.groupBy("dd").agg(
        F.sum("count").alias("pings_num"),
        *(
            F.sum(F.col("count") * condition.cast("int")).alias(name)
            for name, condition in mismatches.items()
        ),
        F.min(event_day).alias("oldest_day"),
    )


def duplicate_ping_audit(pings: DataFrame) -> DataFrame:
    """Count each day's duplicate pings, conflicting pings and `sign` values shared by multiple vehicles."""
    key = (*VEHICLE_DAY, "time")
    regular, skewed = split_hot_keys(pings, key)
    # Nearly all pings have a unique key, so only those sharing a key need to be compared on every column.
    duplicates = (
        regular.withColumn("rows", F.count("*").over(Window.partitionBy(*key)))
        .filter("rows > 1")
        .drop("rows")
    )
    duplicate_counts = (
        (duplicates if skewed is None else duplicates.unionByName(skewed))
        .groupBy(*MOBILITY_STAGING.columns)
        .count()
        .groupBy(*key)
        .agg(F.sum(F.col("count") - 1).alias("repeats"), F.count("*").alias("versions"))
        .groupBy("dd")
        .agg(
            F.sum("repeats").alias("repeated_num"),
            F.count_if(F.col("versions") > 1).alias("conflicts_num"),
        )
    )
    sign_counts = pings.groupBy(*VEHICLE_DAY).agg(
        F.count("*").alias("rows"), F.count_distinct("code").alias("codes")
    )
    daily_stats = sign_counts.groupBy("dd").agg(
        F.sum("rows").alias("rows_num"),
        F.count_if(F.col("codes") > 1).alias("shared_signs_num"),
        F.min_by("sign", F.struct(-F.col("rows"), "sign")).alias("top_sign"),
        F.max("rows").alias("top_sign_rows"),
    )
    return (
        daily_stats.join(duplicate_counts, "dd", "left")
        .fillna(0)
        .select(
            "dd",
            "rows_num",
            "repeated_num",
            "conflicts_num",
            "shared_signs_num",
            "top_sign",
            "top_sign_rows",
        )
    )


def position_jumps(
    pings: DataFrame,
    jump_m: float = JUMP_THRESHOLD_M,
    min_gap: int = DEFAULT_RULE.min_gap,
) -> DataFrame:
    """List vehicle-days with a jump of over `jump_m` metres between consecutive pings under `min_gap` seconds apart."""
    steps = ping_steps(pings).filter(
        (F.col("step_seconds") > 0) & (F.col("step_seconds") < min_gap)
    )
    vehicle_days = steps.groupBy(*VEHICLE_DAY).agg(
        F.count("*").alias("steps_num"),
        F.count_if(F.col("step_m") > jump_m).alias("jumps_num"),
        F.max("step_m").alias("longest_m"),
    )
    return vehicle_days.filter("jumps_num > 0")


def feed_outages(
    pings: DataFrame, trips: DataFrame, min_gap: int = 600, lookback: int = 120
) -> DataFrame:
    """Detect city-wide feed outages, counting the vehicles seen just before each one and the trips spanning it.

    Pings are bucketed into slots of `min_gap` seconds. At most one outage begins in a slot, after its last ping, so
    every join below is many-to-one and a city's window partition is bounded by the number of slots in the date range.
    """
    join_keys = [*CITY, "slot"]
    time = F.col("time")
    slot_window = Window.partitionBy(*CITY).orderBy("slot")
    outages = materialize(
        pings.groupBy(*CITY, time_slot(time, min_gap).alias("slot"))
        .agg(F.min(time).alias("first_time"), F.max(time).alias("silent_from"))
        .withColumn("silent_to", F.lead("first_time").over(slot_window))
        .filter(seconds_between(F.col("silent_from"), F.col("silent_to")) >= min_gap)
        .drop("first_time"),
        "outages",
    )

    lookback_start = F.col("silent_from").cast("bigint") - lookback
    slotted_pings = pings.select(
        *CITY, time_slot(time, min_gap).alias("slot"), "sign", "time"
    )
    lookback_slots = outages.withColumn(
        "slot", F.explode(F.sequence(time_slot(lookback_start, min_gap), "slot"))
    )
    vehicle_counts = (
        broadcast_or_salted_join(
            slotted_pings, lookback_slots, join_keys, lookback_slots.count()
        )
        .filter(time.between(lookback_start, F.col("silent_from")))
        .groupBy(*CITY, "silent_from")
        .agg(F.count_distinct("sign").alias("vehicles_before"))
    )

    # A trip ends with a ping in its city, so it cannot end during an outage: it spans one if it is active when the
    # outage begins. Start and end events after a slot's last ping are therefore assigned to the next slot.
    active_trip_deltas = (
        trips.select(
            *CITY,
            F.stack(F.lit(2), "start_time", F.lit(1), "end_time", F.lit(-1)).alias(
                "time", "change"
            ),
        )
        .withColumn("slot", time_slot(time, min_gap))
        .join(outages, join_keys, "left")
        .groupBy(
            *CITY,
            (F.col("slot") + F.when(time > F.col("silent_from"), 1).otherwise(0)).alias(
                "slot"
            ),
        )
        .agg(F.sum("change").alias("change"))
    )
    return (
        outages.unionByName(active_trip_deltas, allowMissingColumns=True)
        .withColumn(
            "trips_spanning", F.coalesce(F.sum("change").over(slot_window), F.lit(0))
        )
        .join(vehicle_counts, [*CITY, "silent_from"])
        .select(*CITY, "silent_from", "silent_to", "vehicles_before", "trips_spanning")
    )


def feed_volume_drift(
    pings: DataFrame, history_days: int = 7, min_history: int = 3, factor: float = 1.5
) -> DataFrame:
    """Compare daily ping volume, per file and per city, with previous days to detect truncated or duplicated files.

    A simple row-count check misses both. File-level rows have a null city and are the more stable metric. Each city
    is reported for every date with a file, starting from its first appearance. `verdict` is the first match of:
    `missing` if there are no pings, `doubled` if the total is at least `factor` times the distinct count, `unknown`
    with fewer than `min_history` earlier days, `drop` or `surge` if the distinct count differs from its trailing
    median, `usual_pings`, by `factor` or more, and otherwise `usual`.
    """
    valid_date_pings = pings.filter(is_date(F.col("dd")))
    reading_counts = valid_date_pings.groupBy(
        *CITY, *VEHICLE_DAY, "code", *READING
    ).count()
    volumes = reading_counts.groupingSets([[*CITY, "dd"], ["dd"]], *CITY, "dd").agg(
        F.sum("count").alias("pings_num"), F.count("*").alias("distinct_num")
    )
    volumes = materialize(volumes, "daily-pings")
    file_days = F.lit(collect_distinct_days(volumes)).cast("array<string>")
    first_days = volumes.groupBy(*CITY).agg(F.min("dd").alias("launch"))
    calendar = first_days.select(
        *CITY,
        F.explode(F.filter(file_days, lambda day: day >= F.col("launch"))).alias("dd"),
    )
    count_exprs = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("pings_num", "distinct_num")
    )
    daily_volumes = (
        union_all([volumes, calendar]).groupBy(*CITY, "dd").agg(*count_exprs)
    )

    window = Window.partitionBy(*CITY).orderBy("dd").rowsBetween(-history_days, -1)
    distinct_count = F.col("distinct_num")
    baseline = F.col("usual_pings")
    status = (
        F.when(distinct_count == 0, "missing")
        .when(F.col("pings_num") >= distinct_count * factor, "doubled")
        .when(baseline.isNull(), "unknown")
        .when(distinct_count * factor <= baseline, "drop")
        .when(distinct_count >= baseline * factor, "surge")
        .otherwise("usual")
    )
    median = F.when(
        F.count("*").over(window) >= min_history,
        F.percentile(distinct_count, 0.5).over(window),
    )
    return daily_volumes.withColumn("usual_pings", median).withColumn("verdict", status)
