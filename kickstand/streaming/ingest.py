"""Streaming jobs that ingest pings from raw file lines and from overlapping feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kickstand.operators.crowds import join_lookup
from kickstand.operators.frames import union_all
from kickstand.operators.sieve import split_duplicate_candidates
from kickstand.schemas import MOBILITY_STAGING, Schema, fields
from kickstand.sources.archive import get_latest_deliveries, filter_ping_deliveries
from kickstand.sources.delimited import PING_FORMAT
from kickstand.sources.warehouse import Warehouse
from kickstand.streaming.live import StreamingJob, BatchScope

STAGED_LINES = Schema(
    "staged_lines",
    fields(line_id="bigint") + MOBILITY_STAGING.fields,
    day="dd",
    is_bulk=True,
)
QUARANTINED_LINES = Schema(
    "quarantined_lines",
    fields(
        line_id="bigint",
        path="string",
        file_day="string",
        line="string",
        reason="string",
        column_name="string",
    ),
    day="file_day",
)
DISTINCT_PINGS = Schema(
    "distinct_pings", MOBILITY_STAGING.fields, day="dd", is_bulk=True
)


def ingest_lines(
    lines: DataFrame,
    deliveries: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Stage each valid line of the latest ping deliveries exactly once, and quarantine invalid lines."""
    job = StreamingJob(warehouse, "ingest_lines", interval)
    staging_table = job.table(STAGED_LINES)
    quarantine_table = job.table(QUARANTINED_LINES)
    latest_files = get_latest_deliveries(filter_ping_deliveries(deliveries)).select(
        "file_id", "path", "file_day"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        matched_lines = join_lookup(
            batch, latest_files, ["file_id"], lookup_rows=deliveries.count()
        )
        valid_df = PING_FORMAT.records(matched_lines, "line_id")
        invalid_df = PING_FORMAT.faults(matched_lines)
        job.commit(batch_id, (staging_table, valid_df), (quarantine_table, invalid_df))

    return job.start(lines, process_batch)


def deduplicate_pings(
    *feeds: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each distinct ping across the feeds once, no matter how late a duplicate arrives.

    Duplicates share the same day, `time` and `sign`, so a micro-batch is compared only with stored pings in its days
    and key range. Hashes identify duplicate candidates, and only those are shuffled and compared on all columns.
    """
    job = StreamingJob(warehouse, "deduplicate_pings", interval, caches=False)
    table = job.table(DISTINCT_PINGS)
    columns = DISTINCT_PINGS.columns

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        existing_df = BatchScope(batch, ("time", "sign")).around(table)
        combined_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
            batch.withColumn("is_new", F.lit(True))
        )
        candidates_df, unique_df = split_duplicate_candidates(combined_df, columns)
        deduplicated_df = candidates_df.groupBy(*columns).agg(
            F.bool_and("is_new").alias("is_new")
        )
        job.commit(
            batch_id, (table, unique_df.unionByName(deduplicated_df).filter("is_new"))
        )

    return job.start(union_all(feed.select(*columns) for feed in feeds), process_batch)
