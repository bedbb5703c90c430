"""Jobs that build and write the trip, weather and aggregate tables. All jobs are idempotent."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.operators.aggregates import aggregate_base, aggregate_trips
from kickstand.operators.limits import violations_per_day
from kickstand.operators.readings import VEHICLE_DAY
from kickstand.operators.trips import DEFAULT_RULE, TripRule, calculate_trips
from kickstand.operators.weather import find_duplicate_dates, transform_weather
from kickstand.schemas import (
    BASE_AGGREGATE,
    MOBILITY_STAGING,
    MOBILITY_TRIPS,
    TRIPS_AGGREGATE,
    WEATHER,
    WEATHER_STAGING,
)
from kickstand.session import cached, run_concurrently
from kickstand.sources.warehouse import Days, Table, Warehouse, filter_by_days

log = logging.getLogger(__name__)

# Modes for handling rows that violate the table's constraints on write.
IGNORE = "ignore"
REPORT = "report"
REFUSE_DAY = "refuse_day"


@dataclass(frozen=True)
class DayValidationResult:
    """A day's input row count and the number of those rows that violate a constraint."""

    rows: int
    violating: int


def write_days(
    table: Table, rows: DataFrame, days: Days, on_violation: str
) -> dict[str, DayValidationResult]:
    """Overwrite the given days and return a validation result for each non-empty day (none with `IGNORE`).

    With `REFUSE_DAY`, rows are validated before they are written, and a day with any violation is left empty.
    """
    if on_violation not in (IGNORE, REPORT, REFUSE_DAY):
        raise ValueError(f"Unknown way to handle violations: {on_violation!r}.")
    if on_violation != REFUSE_DAY:
        table.replace(rows, days)
        return _validate_days(table, table.read(days)) if on_violation == REPORT else {}

    with cached(rows):
        results = _validate_days(table, rows)
        rejected_days = [day for day, result in results.items() if result.violating]
        table.replace(rows.filter(~F.col("dd").isin(rejected_days)), days)
    return results


def store_trips(
    pings: DataFrame,
    warehouse: Warehouse,
    days: Days = None,
    rule: TripRule = DEFAULT_RULE,
    on_violation: str = IGNORE,
    table_name: str = MOBILITY_TRIPS.name,
) -> dict[str, DayValidationResult]:
    """Derive trips from staged pings and overwrite the given days in a trip table."""
    trips = calculate_trips(filter_by_days(pings, days), rule)
    return write_days(
        warehouse.table(replace(MOBILITY_TRIPS, name=table_name)),
        trips,
        days,
        on_violation,
    )


def store_base_aggregate(
    pings: DataFrame,
    warehouse: Warehouse,
    days: Days = None,
    on_violation: str = IGNORE,
) -> dict[str, DayValidationResult]:
    """Overwrite the given days in the fleet aggregate."""
    return write_days(
        warehouse.table(BASE_AGGREGATE),
        aggregate_base(filter_by_days(pings, days)),
        days,
        on_violation,
    )


def store_trips_aggregate(
    trips: DataFrame,
    weather: DataFrame,
    warehouse: Warehouse,
    days: Days = None,
    on_violation: str = IGNORE,
) -> dict[str, DayValidationResult]:
    """Overwrite the given days in the trip aggregate."""
    aggregated_trips = aggregate_trips(
        filter_by_days(trips, days), filter_by_days(weather, days)
    )
    return write_days(
        warehouse.table(TRIPS_AGGREGATE), aggregated_trips, days, on_violation
    )


def store_weather(staged_weather: DataFrame, warehouse: Warehouse) -> list[str]:
    """Rebuild the weather table and return any duplicate dates, whose trips will be overcounted."""
    warehouse.table(WEATHER).replace(transform_weather(staged_weather))
    duplicate_dates = sorted(
        row.dd for row in find_duplicate_dates(staged_weather).collect()
    )
    if duplicate_dates:
        log.warning(
            "%s has more than one row for %s", WEATHER.name, ", ".join(duplicate_dates)
        )
    return duplicate_dates


def refresh_days(
    warehouse: Warehouse, days: Days = None, rule: TripRule = DEFAULT_RULE
) -> None:
    """Recompute the trips and both aggregates for the given days from the stored pings and weather."""
    _derive_days(
        warehouse.read(MOBILITY_STAGING, days),
        warehouse.read(WEATHER),
        warehouse,
        days,
        rule,
    )


def refresh_vehicle_days(
    warehouse: Warehouse,
    days: Collection[str],
    changed_keys: DataFrame,
    rule: TripRule = DEFAULT_RULE,
) -> None:
    """Refresh the given days incrementally, recomputing trips for the (sign, dd) pairs in `changed_keys`.

    Equivalent to `refresh_days` provided no other pings have changed since the trips were computed. Only the
    pings for these keys are sorted; other vehicles keep their stored trips. A day with no stored trips is
    recomputed in full.
    """
    if rule.normalize_energy:
        raise ValueError(
            "With normalised energy, one vehicle's ping may change the trips of all others on its day."
        )
    pings = warehouse.read(MOBILITY_STAGING, days)
    trips = warehouse.table(MOBILITY_TRIPS).recover()
    is_affected = F.col("is_changed") | F.col("dd").isin(
        [day for day in days if not trips.has_day(day)]
    )
    affected = pings.join(
        changed_keys.withColumn("is_changed", F.lit(True)), list(VEHICLE_DAY), "left"
    ).filter(is_affected)

    def refresh_trip_tables() -> None:
        unchanged_trips = trips.read(days).join(
            changed_keys, list(VEHICLE_DAY), "left_anti"
        )
        trips.replace(
            unchanged_trips.unionByName(calculate_trips(affected, rule)), days
        )
        store_trips_aggregate(
            trips.read(days), warehouse.read(WEATHER), warehouse, days
        )

    run_concurrently(
        warehouse.spark,
        refresh_trip_tables,
        lambda: store_base_aggregate(pings, warehouse, days),
    )


def build_warehouse(
    pings: DataFrame,
    staged_weather: DataFrame,
    warehouse: Warehouse,
    rule: TripRule = DEFAULT_RULE,
) -> None:
    """Populate all six tables from externally staged data, such as an export of another warehouse."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(MOBILITY_STAGING).replace(pings),
        lambda: warehouse.table(WEATHER_STAGING).replace(staged_weather),
        lambda: store_weather(staged_weather, warehouse),
        lambda: _derive_days(
            pings, transform_weather(staged_weather), warehouse, None, rule
        ),
    )


def _derive_days(
    pings: DataFrame,
    weather: DataFrame,
    warehouse: Warehouse,
    days: Days,
    rule: TripRule,
) -> None:
    """Overwrite the given days in the three derived tables. `pings` must already be filtered to those days."""

    def write_trip_tables() -> None:
        with cached(calculate_trips(pings, rule)) as trips:
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.table(MOBILITY_TRIPS).replace(trips, days),
                lambda: warehouse.table(TRIPS_AGGREGATE).replace(
                    aggregate_trips(trips, weather), days
                ),
            )

    def write_base_aggregate() -> None:
        warehouse.table(BASE_AGGREGATE).replace(aggregate_base(pings), days)

    run_concurrently(warehouse.spark, write_trip_tables, write_base_aggregate)


def _validate_days(table: Table, rows: DataFrame) -> dict[str, DayValidationResult]:
    results = {
        day: DayValidationResult(*counts)
        for day, *counts in violations_per_day(rows, table.schema).collect()
    }
    for day, result in sorted(results.items()):
        if result.violating:
            log.warning(
                "%d of %d rows for %s break the limits of %s",
                result.violating,
                result.rows,
                day,
                table.schema.name,
            )
    return results
