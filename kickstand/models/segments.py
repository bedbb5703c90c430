"""Vehicle segmentation by usage pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.clock import PINGS_PER_HOUR
from kickstand.operators.clustering import cluster_centres, nearest_centre
from kickstand.operators.trips import RIDE, is_type
from kickstand.session import materialize

PROFILE = ("rides_per_day", "services_per_day", "hours_per_day", "energy_avg")


def usage_profiles(
    pings: DataFrame, trips: DataFrame, min_pings: int = 30
) -> DataFrame:
    """Compute usage features per `sign`, excluding signs with too few pings or shared by multiple vehicles."""
    ping_counts = pings.groupBy("sign").agg(F.count_distinct("time").alias("times"))
    sign_stats = (
        pings.groupBy("sign", "dd", "code")
        .agg(F.count("*").alias("rows"), F.sum("energylevel").alias("energy"))
        .groupBy("sign")
        .agg(
            F.count_distinct("dd").alias("days"),
            F.count_distinct("code").alias("codes"),
            (F.sum("energy") / F.sum("rows")).alias("energy_avg"),
        )
    )
    trip_counts = trips.groupBy("sign").agg(
        F.count_if(is_type(RIDE)).alias("rides"),
        F.count_if(~is_type(RIDE)).alias("services"),
    )
    return (
        ping_counts.filter(F.col("times") >= min_pings)
        .join(sign_stats.filter("codes <= 1"), "sign")
        .join(trip_counts, "sign", "left")
        .fillna(0)
        .select(
            "sign",
            (F.col("rides") / F.col("days")).alias("rides_per_day"),
            (F.col("services") / F.col("days")).alias("services_per_day"),
            (F.col("times") / PINGS_PER_HOUR / F.col("days")).alias("hours_per_day"),
            "energy_avg",
        )
    )


def usage_segments(profiles: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign each profile a `segment` using k-means on z-scores, numbered by ascending rides per day."""
    profiles = materialize(profiles, "profiles")
    feature_stats = profiles.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in PROFILE
        )
    ).first()
    z_scores = {
        f"{name}_score": (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(PROFILE, feature_stats)
    }
    scaled = profiles.withColumns({**z_scores, "fleet": F.lit("all")})
    centres_row = cluster_centres(
        scaled, ["fleet"], list(z_scores), num_segments, tolerance=1e-3
    ).first()
    # There is only one group with a few centres, so inline them as a literal.
    centres_literal = F.lit(centres_row["centres"] if centres_row else None).cast(
        "array<array<double>>"
    )
    segment = nearest_centre(list(z_scores), num_segments) + 1
    return scaled.withColumn("centres", centres_literal).select(
        *profiles.columns, segment.alias("segment")
    )
