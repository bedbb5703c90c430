"""Late-arriving data: pings that were missed, corrected or resent after their day was closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.operators.crowds import BROADCAST_ROWS, detect_hot_keys
from kickstand.operators.frames import union_all
from kickstand.operators.readings import VEHICLE_DAY
from kickstand.operators.trips import (
    DEFAULT_RULE,
    NO_TRIP,
    TripRule,
    find_gaps_between_runs,
    is_type,
    build_ping_runs,
)
from kickstand.schemas import MOBILITY_STAGING
from kickstand.session import materialize

# Natural key of a ping. Comparisons are null-safe, so null codes match each other.
PING_KEY = ("sign", "code", "time")

# A trip is reported as changed if any of these columns differ.
_COMPARED_COLUMNS = (
    "type",
    "time_diff",
    "start_energy",
    "end_energy",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
)


def winning_pings(messages: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ping from the latest message for each combination of `group_cols` and ping key."""
    latest_ping = F.max_by(
        F.struct(*MOBILITY_STAGING.columns), F.struct("received_at", "message_id")
    )
    return (
        messages.groupBy(*group_cols, *PING_KEY)
        .agg(latest_ping.alias("ping"))
        .select(*group_cols, "ping.*")
    )


def apply_corrections(
    pings: DataFrame, winners: DataFrame, in_crowd: Column | None = None
) -> DataFrame:
    """Upsert the corrections in `winners`: replace all pings with a matching key and insert the missing ones.

    `in_crowd` is the `detect_hot_keys` predicate for the ping key, passed in so that batches can reuse it.
    """
    return _skew_aware_join(pings, winners, in_crowd, "left_anti").unionByName(
        winners.select(pings.columns)
    )


def changed_vehicle_days(pings: DataFrame, winners: DataFrame) -> DataFrame:
    """Return each `batch`, `sign` and `dd` that gains or loses a row when `winners` is upserted in batch order.

    A batch inserts its corrections and deletes the stored rows or earlier corrections they replace. If a single
    row is replaced by an identical one, the message was just a resend and is not counted as a change.
    """
    columns = MOBILITY_STAGING.columns
    matched_pings = _skew_aware_join(
        pings, winners, detect_hot_keys(pings, PING_KEY), "left_semi"
    )
    stored_counts = matched_pings.groupBy(*columns).agg(F.count("*").alias("copies"))
    first_batches = winners.groupBy(*PING_KEY).agg(F.min("batch").alias("batch"))
    next_batch = F.lead("batch").over(Window.partitionBy(*PING_KEY).orderBy("batch"))
    changes = union_all(
        [
            _join_on_ping_key(
                stored_counts, first_batches, "inner", "batch"
            ).withColumn("change", -F.col("copies")),
            winners.withColumns({"batch": next_batch, "change": F.lit(-1)}).filter(
                "batch IS NOT NULL"
            ),
            winners.withColumn("change", F.lit(1)),
        ]
    )
    net_changes = changes.groupBy("batch", *columns).agg(
        F.sum("change").alias("change")
    )
    return net_changes.filter("change != 0").select("batch", *VEHICLE_DAY).distinct()


def trip_changes(
    pings: DataFrame, messages: DataFrame, rule: TripRule = DEFAULT_RULE
) -> DataFrame:
    """Return the trips that are added, removed or changed by merging late messages.

    Unaffected pings are sorted only once, and their runs are reused for the old and new versions of a day.
    """
    if rule.normalize_energy:
        raise ValueError(
            "Changes cannot be listed for normalised energy, as one ping may rescale a whole day."
        )
    corrections = materialize(winning_pings(messages), "late-pings")
    is_hot_key = detect_hot_keys(pings, PING_KEY)
    if corrections.count() <= BROADCAST_ROWS:
        # Filter out vehicles without late messages, but only when a broadcast join can do so without a shuffle.
        sign_hashes = corrections.select(F.xxhash64("sign").alias("sign_hash"))
        pings = pings.join(
            F.broadcast(sign_hashes),
            F.xxhash64("sign") == F.col("sign_hash"),
            "left_semi",
        )

    # `is_new` is false for a replaced ping, true for a correction, and null for a ping present in both versions.
    keys = (*VEHICLE_DAY, "is_new")
    stored_pings = _skew_aware_join(
        pings,
        corrections.withColumn("is_new", F.lit(False)),
        is_hot_key,
        "left",
        "is_new",
    )
    runs = build_ping_runs(
        union_all([stored_pings, corrections.withColumn("is_new", F.lit(True))]),
        rule,
        keys=keys,
    )
    versioned_runs = runs.withColumn(
        "is_new",
        F.explode(F.expr("if(is_new IS NULL, array(false, true), array(is_new))")),
    )
    trips = find_gaps_between_runs(versioned_runs, rule, keys=keys).filter(
        ~is_type(NO_TRIP)
    )

    trip = F.struct(*_COMPARED_COLUMNS)
    is_new = F.col("is_new")
    trip_pairs = trips.groupBy(*VEHICLE_DAY, "end_time").agg(
        F.max(F.when(~is_new, trip)).alias("old"),
        F.max(F.when(is_new, trip)).alias("new"),
    )
    old, new = F.col("old"), F.col("new")
    return trip_pairs.filter(~old.eqNullSafe(new)).select(
        *VEHICLE_DAY,
        "end_time",
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        old["type"].alias("old_type"),
        new["type"].alias("new_type"),
        old["time_diff"].alias("old_time_diff"),
        new["time_diff"].alias("new_time_diff"),
    )


def _skew_aware_join(
    pings: DataFrame,
    winners: DataFrame,
    in_crowd: Column | None,
    how: str,
    *extra_cols: str,
) -> DataFrame:
    """Like `_join_on_ping_key`, but use a broadcast join for hot keys to avoid shuffling them.

    The broadcast is small: the number of hot keys is bounded, and each has one correction per batch.
    """
    if in_crowd is None:
        return _join_on_ping_key(pings, winners, how, *extra_cols)
    hot_joined = _join_on_ping_key(
        pings.filter(in_crowd), F.broadcast(winners.filter(in_crowd)), how, *extra_cols
    )
    return _join_on_ping_key(
        pings.filter(~in_crowd), winners, how, *extra_cols
    ).unionByName(hot_joined)


def _join_on_ping_key(
    pings: DataFrame, winners: DataFrame, how: str, *extra_cols: str
) -> DataFrame:
    """Null-safe join on the ping key, selecting only the key and `extra_cols` from `winners`."""
    right_df = winners.selectExpr(
        *extra_cols, *(f"{name} AS _{name}" for name in PING_KEY)
    )
    return pings.join(
        right_df, F.expr(" AND ".join(f"{name} <=> _{name}" for name in PING_KEY)), how
    )
