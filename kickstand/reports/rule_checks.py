"""Validation of the trip rule against alternative thresholds, staff labels and provider timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.clock import parse_instant
from kickstand.functions.numeric import sum_if
from kickstand.operators.frames import explode_values
from kickstand.operators.trips import TRIP_TYPES, TripRule, find_gaps, gap_type, is_type
from kickstand.sources.literal import create_literal_df

_MICRO_DEGREES = 1e6


def threshold_sensitivity(
    pings: DataFrame,
    min_gaps: Sequence[int] = (150, 300),
    min_moves_micro: Sequence[int] = (500, 1000),
    maintenance_thresholds: Sequence[int] = (10_800, 18_000, 28_800),
    charge_thresholds: Sequence[int] = (5, 10, 20),
) -> DataFrame:
    """Count the trips of each type under every combination of the given thresholds.

    Gaps that meet the same thresholds get the same type under every combination. The pings are therefore read once,
    the gaps are grouped into a few dozen buckets, and only one row per bucket is evaluated against the parameter grid.
    """
    duration_thresholds = [*min_gaps, *maintenance_thresholds]

    def count_thresholds_met(metric_col: str, thresholds: Sequence[float]) -> Column:
        return sum(
            (F.col(metric_col) >= threshold).cast("int") for threshold in thresholds
        )

    metric_cols = ("time_diff", "move", "energylevel_diff")
    gap_buckets = (
        find_gaps(pings, TripRule(min_gap=min(duration_thresholds)))
        .groupBy(
            count_thresholds_met("time_diff", duration_thresholds),
            count_thresholds_met(
                "move",
                [microdegrees / _MICRO_DEGREES for microdegrees in min_moves_micro],
            ),
            count_thresholds_met("energylevel_diff", charge_thresholds),
            F.col("energylevel_diff") <= 0,
        )
        .agg(
            F.count("*").alias("gaps"),
            *(F.min(name).alias(name) for name in metric_cols),
        )
        .select("gaps", *metric_cols)
        # Add an empty bucket so that every combination appears in the result even when there are no gaps.
        .unionByName(
            create_literal_df(pings.sparkSession, [(0,)], "gaps bigint"),
            allowMissingColumns=True,
        )
    )
    param_grid = {
        "min_gap": min_gaps,
        "min_move_micro": min_moves_micro,
        "maintenance_threshold": maintenance_thresholds,
        "charge_threshold": charge_thresholds,
    }
    for name, values in param_grid.items():
        gap_buckets = explode_values(gap_buckets, name, values)
    trip_type = gap_type(
        F.col("maintenance_threshold"),
        F.col("charge_threshold"),
        F.col("min_gap"),
        F.col("min_move_micro") / _MICRO_DEGREES,
    )
    return (
        gap_buckets.withColumn("type", trip_type)
        .groupBy(*param_grid)
        .agg(
            *(
                sum_if(is_type(name), F.col("gaps")).alias(f"{name}s_num")
                for name in TRIP_TYPES
            )
        )
    )


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null staff-assigned `cause` for each gap, keyed by `sign` and `end_time`."""
    labels_by_gap = labels.filter(F.col("cause").isNotNull()).groupBy(
        "sign", "end_time"
    )
    return labels_by_gap.agg(F.max_by("cause", "label_id").alias("cause"))


def gap_rule_confusion(gaps: DataFrame, labels: DataFrame) -> DataFrame:
    """Build a confusion matrix of staff-confirmed causes and rule-assigned types (`no_gap` for unmatched labels)."""
    predictions = gaps.groupBy("sign", "end_time").agg(
        F.min_by("type", "dd").alias("rule_type")
    )
    return (
        get_latest_labels(labels)
        .join(predictions, ["sign", "end_time"], "left")
        .fillna({"rule_type": "no_gap"})
        .groupBy("cause", "rule_type")
        .agg(F.count("*").alias("labels_num"))
        .withColumn(
            "cause_share",
            F.col("labels_num") / F.sum("labels_num").over(Window.partitionBy("cause")),
        )
    )


def last_activity_agreement(trips: DataFrame) -> DataFrame:
    """Measure, per provider and type, how often the provider's last-activity timestamp falls within the trip."""
    activity_time = F.col("activity")
    return (
        trips.withColumn("activity", parse_instant(F.col("lastactivity")))
        .groupBy("provider", "type")
        .agg(
            F.count("*").alias("trips_num"),
            F.count(activity_time).alias("readable_num"),
            F.count_if(
                activity_time.between(F.col("start_time"), F.col("end_time"))
            ).alias("confirmed_num"),
        )
        .withColumn("confirmed_share", F.try_divide("confirmed_num", "readable_num"))
    )
