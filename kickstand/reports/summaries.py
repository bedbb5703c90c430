"""Compact summaries of the ping table for cheap dashboard queries: sketches, quantiles, top routes and a sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.clock import utc_date
from kickstand.operators.readings import READING
from kickstand.reports.places import ROUTE_KEY, ride_routes
from kickstand.schemas import CITY, Schema, fields
from kickstand.session import materialize

FLEET_SKETCHES = Schema(
    "fleet_sketches",
    fields(
        city="string",
        country="string",
        active_date="date",
        pings_num="bigint",
        signs="binary",
    ),
    day="CAST(active_date AS string)",
)

# A sketch retains about 2^13 hashes: it is exact for smaller fleets and has about 1.1% relative error for larger ones.
_SKETCH_SIZE_LOG2 = 13


def fleet_sketches(pings: DataFrame) -> DataFrame:
    """Build a bounded-size theta sketch of the distinct signs per city and date."""
    vehicle_days = pings.groupBy(
        *CITY, utc_date(F.col("time")).alias("active_date"), "sign"
    ).count()
    # Hash the signs first because the sketch ignores empty strings.
    return vehicle_days.groupBy(*CITY, "active_date").agg(
        F.sum("count").alias("pings_num"),
        F.theta_sketch_agg(F.xxhash64("sign"), _SKETCH_SIZE_LOG2).alias("signs"),
    )


def active_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate each city's distinct vehicles per date and per trailing week using only `fleet_sketches`."""
    is_current_day = F.col("age") == 0

    def estimate_distinct_count(sketch_col):
        return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, _SKETCH_SIZE_LOG2))

    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(*CITY, F.date_add("active_date", F.col("age")).alias("active_date"))
        .agg(
            F.sum(F.when(is_current_day, F.col("pings_num"))).alias("pings_num"),
            estimate_distinct_count(F.when(is_current_day, F.col("signs"))).alias(
                "vehicles_day"
            ),
            estimate_distinct_count(F.col("signs")).alias("vehicles_7d"),
        )
        .filter(F.col("pings_num").isNotNull())
    )


def energy_quantiles(pings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate battery level quantiles per city and day, with a rank error of at most 1 / `accuracy`."""
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        "energylevel", [percentile / 100 for percentile in percentiles], accuracy
    )
    return pings.groupBy(*CITY, "dd").agg(
        F.count("*").alias("pings_num"),
        *(
            quantiles[index].alias(f"energy_p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def frequent_routes(trips: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the routes that account for at least `min_percent` of their city's rides.

    Route cardinality is low enough that partial aggregation gives exact counts at the same cost as a sketch.
    """
    routes = materialize(ride_routes(trips).drop("duration_avg"), "routes")
    city_totals = routes.groupBy(*CITY).agg(F.sum("rides_num").alias("city_rides"))
    return (
        routes.join(city_totals, list(CITY))
        .filter(F.col("rides_num") * 100 >= F.col("city_rides") * min_percent)
        .select(
            *CITY, *ROUTE_KEY, F.col("rides_num").alias("rides_estimate"), "city_rides"
        )
    )


def ping_map_sample(
    pings: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Uniformly sample `sample_size` distinct readings per city and day by taking the smallest hashes.

    Each task keeps only its local top `sample_size` rows per group, so no single task sorts a whole group.
    """
    group_cols = [*CITY, "dd"]
    reading_cols = ["sign", *READING]
    readings = pings.select(*group_cols, *reading_cols).distinct()
    hash_window = Window.partitionBy(group_cols).orderBy(
        F.xxhash64(F.lit(seed), *group_cols, *reading_cols), *reading_cols
    )
    sample = (
        readings.withColumn("draw", F.row_number().over(hash_window))
        .filter(F.col("draw") <= sample_size)
        .drop("draw")
    )
    return sample.join(
        readings.groupBy(group_cols).agg(F.count("*").alias("population")), group_cols
    )
