"""Trips and their daily aggregate, updated incrementally as pings arrive.

The state holds runs of consecutive pings rather than individual pings, about one row per trip. Each micro-batch merges
its runs into the stored runs for the same vehicle and day, so a ping inside a previously reported gap shortens, splits
or closes it. Trips for the affected vehicles are derived before and after the merge, and only the delta is written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kickstand.operators.aggregates import CITY_DAY, aggregate_trips
from kickstand.operators.frames import union_all
from kickstand.operators.readings import DETAILS, READING, VEHICLE_DAY, ping_order
from kickstand.operators.runs import merge_runs
from kickstand.operators.trips import (
    DEFAULT_RULE,
    NO_TRIP,
    TripRule,
    to_trip_table,
    find_gaps_between_runs,
    is_type,
    build_ping_runs,
)
from kickstand.schemas import (
    CITY,
    MOBILITY_STAGING,
    MOBILITY_TRIPS,
    TRIPS_AGGREGATE,
    Schema,
    fields,
)
from kickstand.session import cached
from kickstand.sources.warehouse import (
    CHANGE_COLUMN,
    Table,
    Warehouse,
    build_changelog,
    consolidate_changes,
)
from kickstand.streaming.live import StreamingJob, BatchScope

# Distinct counts and min/max values cannot be corrected without the underlying trips.
_AGGREGATE_INPUT_COLUMNS = {
    *CITY_DAY,
    "sign",
    "end_time",
    "type",
    "time_diff",
    "start_energy",
    "end_energy",
}
AGGREGATED_TRIPS = replace(
    MOBILITY_TRIPS,
    name="aggregated_trips",
    fields=tuple(
        f for f in MOBILITY_TRIPS.fields if f.name in _AGGREGATE_INPUT_COLUMNS
    ),
)

_Writes = list[tuple[Table, DataFrame]]


def track_trips(
    pings: DataFrame,
    warehouse: Warehouse,
    rule: TripRule = DEFAULT_RULE,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the trip table."""
    job = StreamingJob(warehouse, "track_trips", interval)
    trips_table = job.table(MOBILITY_TRIPS)
    return _track_gaps(
        pings,
        job,
        rule,
        DETAILS,
        lambda gap_changes: [(trips_table, to_trip_table(gap_changes, CHANGE_COLUMN))],
    )


def track_trips_aggregate(
    pings: DataFrame,
    weather: DataFrame,
    warehouse: Warehouse,
    rule: TripRule = DEFAULT_RULE,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the trip aggregate. `weather` is a static DataFrame with the rows of the weather table.

    Only groups that gain or lose a trip are recomputed.
    """
    job = StreamingJob(warehouse, "track_trips_aggregate", interval)
    aggregate_table = job.table(TRIPS_AGGREGATE)
    trips_table = job.table(AGGREGATED_TRIPS)

    def recompute_aggregates(gap_changes: DataFrame) -> _Writes:
        trip_changes = consolidate_changes(
            gap_changes.filter(~is_type(NO_TRIP)), AGGREGATED_TRIPS
        )
        scope = BatchScope(trip_changes, (*CITY, "type", "dd"))
        current_trips = consolidate_changes(
            union_all([scope.within(trips_table), trip_changes]), AGGREGATED_TRIPS
        )
        return [
            (
                aggregate_table,
                build_changelog(
                    scope.within(aggregate_table),
                    aggregate_trips(current_trips, weather),
                ),
            ),
            (trips_table, trip_changes),
        ]

    return _track_gaps(pings, job, rule, CITY_DAY, recompute_aggregates)


def _track_gaps(
    pings: DataFrame,
    job: StreamingJob,
    rule: TripRule,
    detail_columns: Sequence[str],
    build_writes: Callable[[DataFrame], _Writes],
) -> StreamingQuery:
    """Compute the gap changelog for each micro-batch and commit the writes that `build_writes` derives from it."""
    if rule.normalize_energy:
        raise ValueError(
            "Energy cannot be normalised live, as a day's highest reading is not known yet."
        )
    sort_columns = ping_order(detail_columns, VEHICLE_DAY)
    boundary_types = {
        "first": MOBILITY_STAGING.struct_of(*sort_columns),
        "last": MOBILITY_STAGING.struct_of(*READING),
    }
    state_table = job.table(
        Schema(
            f"{job.name}_runs",
            fields(sign="string", dd="string", **boundary_types),
            day="dd",
        )
    )

    def build_batch_runs(batch: DataFrame) -> DataFrame:
        return build_ping_runs(batch, rule, detail_columns).drop("pings_num")

    def process_batch(batch_runs: DataFrame, batch_id: int) -> None:
        old_runs = BatchScope(batch_runs, VEHICLE_DAY).within(state_table)
        new_runs = merge_runs(
            old_runs.unionByName(batch_runs), VEHICLE_DAY, rule.silence
        )
        with cached(build_changelog(old_runs, new_runs)) as run_changes:
            gap_changes = find_gaps_between_runs(
                run_changes, rule, detail_columns, keys=(*VEHICLE_DAY, CHANGE_COLUMN)
            )
            job.commit(batch_id, *build_writes(gap_changes), (state_table, run_changes))

    return job.start(
        pings.select(*VEHICLE_DAY, *sort_columns),
        process_batch,
        prepare=build_batch_runs,
    )
