"""Warehouse integrity checks: constraints, key uniqueness, daily completeness and cross-layer reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.operators.frames import explode_values, union_all
from kickstand.operators.limits import violations_per_constraint
from kickstand.operators.weather import find_duplicate_dates
from kickstand.schemas import MOBILITY_STAGING, WEATHER_STAGING, Schema


def constraint_violations(tables: Mapping[Schema, DataFrame]) -> DataFrame:
    """Count schema constraint violations per table, column and rule."""
    return union_all(
        violations_per_constraint(df, schema) for schema, df in tables.items()
    )


def weather_key_duplicates(staged_weather: DataFrame, trips: DataFrame) -> DataFrame:
    """List duplicate weather dates and the resulting trip overcount in the aggregate."""
    daily_trips = trips.groupBy("dd").agg(F.count("*").alias("trips_num"))
    duplicate_dates = (
        find_duplicate_dates(staged_weather).join(daily_trips, "dd", "left").fillna(0)
    )
    return duplicate_dates.withColumn(
        "surplus_trips", F.col("trips_num") * (F.col("rows_num") - 1)
    )


def quality_gate_per_day(tables: Mapping[Schema, DataFrame]) -> DataFrame:
    """Check that every table has rows for every day with staged pings, catching gaps a table-level count misses."""
    row_counts = union_all(
        df.groupBy(F.col("date" if schema == WEATHER_STAGING else "dd").alias("dd"))
        .agg(F.count("*").alias("num_records"))
        .withColumn("table_name", F.lit(schema.name))
        for schema, df in tables.items()
    )
    days = tables[MOBILITY_STAGING].select("dd").distinct()
    expected = explode_values(days, "table_name", [schema.name for schema in tables])
    return (
        expected.join(row_counts, ["table_name", "dd"], "left")
        .fillna(0)
        .withColumn("passed", F.col("num_records") > 0)
    )


def layer_reconciliation(
    pings: DataFrame, trips: DataFrame, trips_aggregate: DataFrame
) -> DataFrame:
    """Reconcile daily counts across the staging, trip and aggregate layers.

    Each ping counts as a vehicle's first of the day, a trip end or dropped. The aggregate must match the trip count.
    """
    ping_counts = pings.groupBy("dd").agg(
        F.count("*").alias("pings_num"), F.count_distinct("sign").alias("first_num")
    )
    trip_counts = trips.groupBy("dd").agg(F.count("*").alias("trips_num"))
    aggregate_counts = trips_aggregate.groupBy("dd").agg(
        F.sum("trips_num").alias("aggregated_num")
    )
    return (
        ping_counts.join(trip_counts, "dd", "left")
        .join(aggregate_counts, "dd", "left")
        .fillna(0)
        .select(
            "dd",
            "pings_num",
            "first_num",
            "trips_num",
            (F.col("pings_num") - F.col("first_num") - F.col("trips_num")).alias(
                "dropped_num"
            ),
            "aggregated_num",
            (F.col("aggregated_num") == F.col("trips_num")).alias("balanced"),
        )
    )
