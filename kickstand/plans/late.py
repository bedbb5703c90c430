"""Upsert late-arriving pings and incrementally refresh the affected vehicles and days."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.operators.corrections import (
    PING_KEY,
    apply_corrections,
    changed_vehicle_days,
    winning_pings,
)
from kickstand.operators.crowds import broadcast_if_small, detect_hot_keys
from kickstand.operators.sieve import BloomFilter
from kickstand.operators.trips import DEFAULT_RULE, TripRule
from kickstand.plans.tables import refresh_days, refresh_vehicle_days
from kickstand.schemas import MOBILITY_STAGING, Schema, fields
from kickstand.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Partitioned by batch so that Spark knows each batch's size and broadcasts only those below its threshold.
_WINNING_PINGS = Schema(
    "winning_pings", fields(batch="string") + MOBILITY_STAGING.fields, day="batch"
)
_CHANGED_VEHICLE_DAYS = Schema(
    "changed_vehicle_days",
    fields(batch="string", sign="string", dd="string"),
    day="batch",
)


class _MergedBatch(NamedTuple):
    """A merged batch, its changed days, and its changed (sign, day) pairs, or None if too large to broadcast."""

    batch: str
    days: list[str]
    vehicle_days: DataFrame | None


def merge_late_pings(messages: DataFrame, warehouse: Warehouse) -> list[str]:
    """Upsert late messages into the staging table and return the days with added or removed rows."""
    return [
        day
        for merged in _merge_batches(messages, F.lit("all"), warehouse)
        for day in merged.days
    ]


def apply_late_batches(
    messages: DataFrame, warehouse: Warehouse, rule: TripRule = DEFAULT_RULE
) -> None:
    """Merge messages in one batch per arrival date, oldest first, refreshing the warehouse after each.

    `rule` must match the rule used to derive the stored trips.
    """
    refresh_stale_days(warehouse, rule)
    received_date = F.col("received_at").cast("date").cast("string")
    for batch, days, vehicle_days in _merge_batches(messages, received_date, warehouse):
        log.info("The messages of %s changed %s", batch, ", ".join(days))
        if vehicle_days is None or rule.normalize_energy:
            refresh_days(warehouse, days, rule)
        else:
            refresh_vehicle_days(warehouse, days, vehicle_days, rule)
        warehouse.folder.write_note(_stale_days_path(warehouse), [])


def refresh_stale_days(
    warehouse: Warehouse, rule: TripRule = DEFAULT_RULE
) -> list[str]:
    """Recompute trips and aggregates for the days marked stale by merges, and return those days."""
    days = get_stale_days(warehouse)
    if days:
        refresh_days(warehouse, days, rule)
        warehouse.folder.write_note(_stale_days_path(warehouse), [])
    return days


def get_stale_days(warehouse: Warehouse) -> list[str]:
    """Return the days whose pings have changed since their trips and aggregates were computed."""
    return warehouse.folder.read_note(_stale_days_path(warehouse), [])


def _stale_days_path(warehouse: Warehouse) -> str:
    return f"_journal/stale-days/{warehouse.name_of(MOBILITY_STAGING)}.json"


def _merge_batches(
    messages: DataFrame, batch_key: Column, warehouse: Warehouse
) -> Iterator[_MergedBatch]:
    """Merge batches sequentially, yielding after each one that changes data.

    All batches share one lookup scan of the staging table. Days are marked stale before they are rewritten, so a
    job interrupted after a merge still refreshes them on restart, even though repeating the merge is a no-op.
    Unaffected pings are never shuffled, and are rewritten only once regardless of how many batches touch their day.
    """
    staging = warehouse.table(MOBILITY_STAGING).recover()
    scratch = Warehouse.in_scratch(warehouse.spark)
    updates = scratch.table(_WINNING_PINGS)
    changes = scratch.table(_CHANGED_VEHICLE_DAYS)
    updates.replace(winning_pings(messages.withColumn("batch", batch_key), "batch"))
    bloom_filter = BloomFilter(updates.read(), F.xxhash64(*PING_KEY))

    # A corrected ping may be in any day partition. Pushing down the time filter lets Parquet skip nearly all history.
    min_time, max_time = updates.read().agg(F.min("time"), F.max("time")).first()
    candidates = bloom_filter.narrow(
        staging.read().filter(F.col("time").between(min_time, max_time))
    )
    changes.replace(changed_vehicle_days(candidates, updates.read()))
    batches = sorted(
        changes.read()
        .groupBy("batch")
        .agg(F.sort_array(F.collect_set("dd")), F.count("*"))
        .collect()
    )
    is_hot_key = detect_hot_keys(
        staging.read({day for _, days, _ in batches for day in days}), PING_KEY
    )

    open_files: dict[str, list[str]] = {}
    for batch, days, vehicle_day_count in batches:
        warehouse.folder.write_note(
            _stale_days_path(warehouse), sorted({*get_stale_days(warehouse), *days})
        )
        merge = partial(
            apply_corrections, winners=updates.read([batch]), in_crowd=is_hot_key
        )
        open_files = staging.revise(days, bloom_filter.split, merge, open_files)
        yield _MergedBatch(
            batch,
            days,
            broadcast_if_small(changes.read([batch]).drop("batch"), vehicle_day_count),
        )
