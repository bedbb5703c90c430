"""Read-only reports on a date range of stored trips. They do not read pings or dates outside the range."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.geo import FINE_GRID
from kickstand.operators.trips import measure_rides
from kickstand.reports import demand, places, rule_checks, summaries, vehicles
from kickstand.schemas import CITY, MOBILITY_TRIPS
from kickstand.sources.warehouse import Warehouse


def summarize_trips(trips: DataFrame) -> DataFrame:
    """Return trip, day and vehicle counts, mean duration, and the top start and end cells per city and type.

    Ties between fine-grid cells are broken by choosing the southernmost, then the westernmost.
    """
    group_cols = [*CITY, "type"]
    vehicle_days = trips.groupBy(*group_cols, "sign", "dd").agg(
        F.count("*").alias("n"), F.sum("time_diff").alias("seconds")
    )
    totals = vehicle_days.groupBy(group_cols).agg(
        F.sum("n").alias("trips_num"),
        F.count_distinct("dd").alias("days_num"),
        F.count_distinct("sign").alias("vehicles_num"),
        (F.sum("seconds") / F.sum("n")).alias("duration_avg"),
    )
    cell_counts = (
        places.explode_trip_endpoints(trips, *group_cols)
        .groupBy(*group_cols, "is_start", *places.cell_columns(FINE_GRID))
        .count()
    )
    sort_key = F.struct((-F.col("count")).alias("rank"), *places.CELL_KEY, "count")
    top_cells = cell_counts.groupBy(group_cols).agg(
        F.min(F.when(F.col("is_start"), sort_key)).alias("start"),
        F.min(F.when(~F.col("is_start"), sort_key)).alias("end"),
    )
    alias_templates = {
        "cell_lat": "{}_cell_lat",
        "cell_lng": "{}_cell_lng",
        "count": "{}s_num",
    }
    endpoint_cols = (
        F.col(endpoint)[field].alias(template.format(endpoint))
        for endpoint in ("start", "end")
        for field, template in alias_templates.items()
    )
    return totals.join(top_cells, group_cols).select(*totals.columns, *endpoint_cols)


# Reports that depend only on the trips table.
TRIP_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "summary": summarize_trips,
    "period_rollup": demand.period_rollup,
    "rolling_ride_trend": demand.rolling_ride_trend,
    "trip_duration_percentiles": demand.trip_duration_percentiles,
    "peak_concurrent_rides": demand.peak_concurrent_rides,
    "top_start_cells": partial(places.top_cells, end="start"),
    "top_end_cells": partial(places.top_cells, end="end"),
    "ride_distances": lambda trips: places.ride_distances(measure_rides(trips)),
    "ride_flows": places.ride_flows,
    "cell_net_flow": places.cell_net_flow,
    "ride_hotspots": places.ride_hotspots,
    "cell_flow_rank": places.cell_flow_rank,
    "charge_cycles": vehicles.charge_cycles,
    "energy_use_by_model": lambda trips: vehicles.energy_use_by_model(
        measure_rides(trips)
    ),
    "last_activity_agreement": rule_checks.last_activity_agreement,
    "approx_frequent_routes": summaries.frequent_routes,
}


def read_stored_trips(
    warehouse: Warehouse, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Read the stored trips from `start_date` through `end_date`, which defaults to `start_date`."""
    return warehouse.table(MOBILITY_TRIPS).read_between(
        start_date.isoformat(), (end_date or start_date).isoformat()
    )


def run_trip_report(
    name: str, warehouse: Warehouse, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Run one of the `TRIP_REPORTS` on the output of `read_stored_trips`."""
    return TRIP_REPORTS[name](read_stored_trips(warehouse, start_date, end_date))


def summarize_date_range(
    warehouse: Warehouse, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Summarize a date range, prepending `first_dd` and `last_dd` so that multiple summaries can be unioned."""
    bounds = F.lit(start_date.isoformat()).alias("first_dd"), F.lit(
        (end_date or start_date).isoformat()
    ).alias("last_dd")
    return run_trip_report("summary", warehouse, start_date, end_date).select(
        *bounds, "*"
    )


def compare_trips(live_trips: DataFrame, trial_trips: DataFrame) -> DataFrame:
    """Count trips and vehicles by day, live type and trial type. A type is null if that table lacks the trip."""
    live_trips, trial_trips = (
        trips.select(*places.TRIP_KEY, F.col("type").alias(type_alias))
        for trips, type_alias in (
            (live_trips, "live_type"),
            (trial_trips, "trial_type"),
        )
    )
    grouped_trips = live_trips.join(trial_trips, list(places.TRIP_KEY), "full").groupBy(
        "dd", "live_type", "trial_type"
    )
    return grouped_trips.agg(
        F.count("*").alias("trips_num"), F.count_distinct("sign").alias("vehicles_num")
    )
