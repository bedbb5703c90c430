"""Enforce retention on the staging table by moving expired partitions to an archive."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.clock import is_date
from kickstand.operators.frames import union_all
from kickstand.operators.trips import DEFAULT_RULE, TripRule, calculate_trips
from kickstand.plans.late import get_stale_days
from kickstand.schemas import MOBILITY_STAGING, MOBILITY_TRIPS
from kickstand.session import run_concurrently
from kickstand.sources.literal import create_literal_df
from kickstand.sources.warehouse import Warehouse, conform_to_schema, create_empty_df

log = logging.getLogger(__name__)

PING_ARCHIVE = replace(MOBILITY_STAGING, name="mobility_archive")

ARCHIVED, HELD, KEPT = "archived", "held", "kept"


def archive_old_days(
    warehouse: Warehouse,
    archive: Warehouse,
    keep_from: date,
    rule: TripRule = DEFAULT_RULE,
) -> dict[str, str]:
    """Archive staging partitions dated before `keep_from`, and return the action taken for every staged day.

    An expired day is `held` in staging unless its stored trips match those that `rule` derives from its pings. It is
    also held if the archive already has different rows for it, since overwriting would lose them. A partition is
    deleted only after its archived copy is read back and verified, so the job can be interrupted and rerun safely.
    """
    staging = warehouse.table(MOBILITY_STAGING).recover()
    archive_table = archive.table(PING_ARCHIVE)
    is_expired = is_date(F.col("dd")) & (F.col("dd") < keep_from.isoformat())
    actions = dict(
        staging.read()
        .select("dd")
        .distinct()
        .select("dd", F.when(is_expired, HELD).otherwise(KEPT))
        .collect()
    )
    candidate_days = {day for day, action in actions.items() if action == HELD} - set(
        get_stale_days(warehouse)
    )

    staging_checksums, expected_trip_checksums, trip_checksums, archive_checksums = (
        _compute_daily_checksums(
            staging.read(candidate_days),
            conform_to_schema(
                calculate_trips(staging.read(candidate_days), rule), MOBILITY_TRIPS
            ),
            warehouse.read(MOBILITY_TRIPS, candidate_days),
            archive_table.read(candidate_days),
        )
    )
    eligible_days = [
        day
        for day in candidate_days
        if trip_checksums.get(day) == expected_trip_checksums.get(day)
    ]
    if days_to_copy := [day for day in eligible_days if day not in archive_checksums]:
        archive_table.replace(staging.read(days_to_copy), days_to_copy)
        archive_checksums |= _compute_daily_checksums(archive_table.read(days_to_copy))[
            0
        ]
    if verified_days := [
        day
        for day in eligible_days
        if archive_checksums.get(day) == staging_checksums[day]
    ]:
        staging.replace(
            create_empty_df(warehouse.spark, MOBILITY_STAGING), verified_days
        )

    actions |= dict.fromkeys(verified_days, ARCHIVED)
    if held_days := sorted(day for day, action in actions.items() if action == HELD):
        log.warning(
            "These old days stay in %s: %s", staging.schema.name, ", ".join(held_days)
        )
    return actions


def summarize_archival(
    actions: dict[str, str], warehouse: Warehouse, archive: Warehouse
) -> DataFrame:
    """Return each day's action, its staging, archive and trip row counts, and the sum of its ping timestamps."""
    one = F.lit(1)
    time = F.col("time")
    days = list(actions)
    metric_sources = (
        (
            warehouse.read(MOBILITY_STAGING, days),
            {"staging_rows": one, "time_sum": time},
        ),
        (archive.read(PING_ARCHIVE, days), {"archive_rows": one, "time_sum": time}),
        (warehouse.read(MOBILITY_TRIPS, days), {"trip_rows": one}),
    )
    metrics_df = union_all(
        df.withColumns(metrics).select("dd", *metrics) for df, metrics in metric_sources
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("staging_rows", "archive_rows", "trip_rows", "time_sum")
    )
    actions_df = create_literal_df(
        warehouse.spark, actions.items(), "dd string, action string"
    )
    return actions_df.join(
        metrics_df.groupBy("dd").agg(*sum_exprs), "dd", "left"
    ).fillna(0)


def _compute_daily_checksums(*dfs: DataFrame) -> list[dict[str, Collection]]:
    """Return an order-independent checksum (row count and sum of row hashes) per day for each DataFrame."""

    def compute_checksums(df: DataFrame) -> dict[str, Collection]:
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast(
            "decimal(20)"
        )
        return {
            day: checksum
            for day, *checksum in df.groupBy("dd")
            .agg(F.count("*"), F.sum(row_hash))
            .collect()
        }

    return run_concurrently(
        dfs[0].sparkSession, *(partial(compute_checksums, df) for df in dfs)
    )
