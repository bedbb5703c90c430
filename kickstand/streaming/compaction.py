"""Compaction of the small files that streaming jobs leave in past day partitions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from kickstand.schemas import Schema
from kickstand.session import run_concurrently
from kickstand.sources.literal import create_literal_df
from kickstand.sources.warehouse import (
    TARGET_FILE_BYTES,
    Warehouse,
    collect_distinct_days,
)
from kickstand.streaming.fleet import WINDOW_SIGHTINGS
from kickstand.streaming.ingest import DISTINCT_PINGS, QUARANTINED_LINES, STAGED_LINES

# Append-only tables. Changelog tables are compacted by the jobs that write them.
APPENDED_TABLES = (STAGED_LINES, QUARANTINED_LINES, DISTINCT_PINGS, WINDOW_SIGHTINGS)


def compact_closed_days(
    warehouse: Warehouse,
    schemas: Iterable[Schema],
    run_date: date,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact every day partition whose label sorts before `run_date`. Safe to run alongside the streaming jobs.

    Returns one row per `table_name` and `dd`, with `closed`, `files_before`, `bytes_before` and `files_after`.
    """

    def compact_table(schema: Schema) -> list[tuple]:
        table = warehouse.table(schema)
        sizes_before = {
            day: table.file_sizes(day)
            for day in collect_distinct_days(table.read(), schema.day)
        }
        closed_days = [day for day in sizes_before if day < run_date.isoformat()]
        table.compact(closed_days, file_bytes)
        return [
            (
                table.schema.name,
                day,
                day in closed_days,
                len(sizes),
                sum(sizes),
                len(table.file_sizes(day)),
            )
            for day, sizes in sizes_before.items()
        ]

    reports = run_concurrently(
        warehouse.spark, *(partial(compact_table, schema) for schema in schemas)
    )
    return create_literal_df(
        warehouse.spark,
        [row for report in reports for row in report],
        "table_name string, dd string, closed boolean, files_before bigint, bytes_before bigint, files_after bigint",
    )
