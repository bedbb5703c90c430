"""Load supplier files into the staging tables."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.plans.outcome import MISSING, REFUSED, Failure, Failures
from kickstand.schemas import MOBILITY_STAGING, Schema, fields
from kickstand.session import run_concurrently, new_scratch_path
from kickstand.sources.archive import (
    with_delivery_order,
    filter_ping_deliveries,
    restore_files,
)
from kickstand.sources.delimited import (
    PING_FORMAT,
    WEATHER_FORMAT,
    FileFormat,
    FileValidationStats,
    bad_lines,
    parse_valid_records,
    tally_lines,
)
from kickstand.sources.folder import Folder
from kickstand.sources.landing import Landing
from kickstand.sources.literal import create_literal_df
from kickstand.sources.warehouse import Warehouse, create_empty_df

log = logging.getLogger(__name__)

PING_QUARANTINE = Schema(
    "ping_quarantine",
    fields(
        path="string", dd="string", line="string", reason="string", column_name="string"
    ),
    day="dd",
)


def load_pings(
    landing: Landing,
    warehouse: Warehouse,
    days: Collection[str],
    truncate: bool = False,
    file_format: FileFormat = PING_FORMAT,
) -> Failures:
    """Overwrite the given days' staging partitions from their ping files, all or nothing per day.

    A day whose file is missing or has an invalid line is left empty and does not block the others. With
    `truncate`, the whole table is truncated first. The schema of `file_format` determines the target table.
    """
    staging = warehouse.table(file_format.schema)
    if truncate:
        staging.truncate()
    with landing.unchanged(*map(landing.ping_path, days)):
        file_stats = _check_ping_files(landing, days, file_format)
        failures = {
            day: failure
            for day in days
            if (
                failure := _get_load_failure(
                    landing.ping_path(day), file_stats.get(day)
                )
            )
        }
        accepted_stats = {
            day: stats for day, stats in file_stats.items() if day not in failures
        }
        staging.replace(_read_valid_pings(landing, accepted_stats, file_format), days)
    return failures


def load_pings_with_quarantine(
    landing: Landing,
    warehouse: Warehouse,
    days: Collection[str],
    file_format: FileFormat = PING_FORMAT,
) -> dict[str, FileValidationStats]:
    """Stage the valid lines of each day's file, and quarantine invalid lines verbatim with their source path.

    Returns each file's validation stats, keyed by day.
    """
    staging = warehouse.table(file_format.schema)
    quarantine = warehouse.table(PING_QUARANTINE)
    with landing.unchanged(*map(landing.ping_path, days)):
        file_stats = _check_ping_files(landing, days, file_format)
        run_concurrently(
            warehouse.spark,
            lambda: staging.replace(
                _read_valid_pings(landing, file_stats, file_format), days
            ),
            lambda: quarantine.replace(
                _read_rejected_pings(landing, file_stats, file_format), days
            ),
        )
    for day in sorted(set(days) - set(file_stats)):
        log.warning("%s was not delivered", landing.ping_path(day))
    return file_stats


def load_weather(
    landing: Landing, warehouse: Warehouse, file_format: FileFormat = WEATHER_FORMAT
) -> Failure | None:
    """Overwrite the weather staging table from the weather file. A missing or invalid file leaves it empty."""
    staging = warehouse.table(file_format.schema)
    with landing.unchanged(landing.weather_path):
        lines = (
            landing.weather_lines(file_format.line_end)
            if landing.has_weather()
            else None
        )
        stats = (
            None
            if lines is None
            else tally_lines(lines, file_format).get(None, FileValidationStats())
        )
        if failure := _get_load_failure(landing.weather_path, stats):
            staging.truncate()
        else:
            staging.replace(parse_valid_records(lines, file_format, [stats]))
    return failure


def replay_deliveries(
    deliveries: DataFrame, ping_lines: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Replay archived ping files in delivery order, and return each file's outcome and before/after row counts.

    A delivery affects only its own day, so all first deliveries load as one batch, then all second ones, and so on.
    """
    spark = warehouse.spark
    staging = warehouse.table(MOBILITY_STAGING)
    files = with_delivery_order(filter_ping_deliveries(deliveries))
    restore_folder = Folder(spark, new_scratch_path(spark, "deliveries"))
    restore_files(
        files.withColumn("path", F.concat_ws("/", "delivery_no", "path")),
        ping_lines,
        restore_folder,
    )

    batches: dict[int, dict[str, int]] = {}
    for delivery_no, day, file_id in files.select(
        "delivery_no", "file_day", "file_id"
    ).collect():
        batches.setdefault(delivery_no, {})[day] = file_id

    def count_staged_rows(days: Collection[str]) -> dict[str, int]:
        return dict(staging.read(days).groupBy("dd").count().collect())

    history = []
    counts_after = count_staged_rows(batches.get(1, {}))
    for delivery_no, batch in sorted(batches.items()):
        failures = load_pings(
            Landing(spark, restore_folder.path_of(str(delivery_no))), warehouse, batch
        )
        counts_before = counts_after
        counts_after = count_staged_rows(batch)
        for day, file_id in batch.items():
            history.append(
                (
                    file_id,
                    day,
                    day not in failures,
                    counts_before.get(day, 0),
                    counts_after.get(day, 0),
                )
            )
    return create_literal_df(
        spark,
        history,
        "file_id bigint, dd string, accepted boolean, rows_before bigint, rows_after bigint",
    )


def _check_ping_files(
    landing: Landing, days: Collection[str], file_format: FileFormat
) -> dict[str, FileValidationStats]:
    """Return validation stats for each day that has a ping file."""
    delivered_days = [day for day in days if landing.has_pings(day)]
    file_stats = (
        tally_lines(
            landing.ping_lines(delivered_days, file_format.line_end), file_format
        )
        if delivered_days
        else {}
    )
    return {day: file_stats.get(day, FileValidationStats()) for day in delivered_days}


def _read_valid_pings(
    landing: Landing,
    file_stats: dict[str, FileValidationStats],
    file_format: FileFormat,
) -> DataFrame:
    if not file_stats:
        return create_empty_df(landing.spark, file_format.schema)
    records = parse_valid_records(
        landing.ping_lines(file_stats, file_format.line_end),
        file_format,
        file_stats.values(),
    )
    # If a file changes after validation, an unexpected line must not overwrite a partition outside this load.
    day_error = F.raise_error("A line is filed under a day that is not being loaded.")
    return records.withColumn(
        "dd",
        F.when(F.col("dd").isin(list(file_stats)), F.col("dd")).otherwise(day_error),
    )


def _read_rejected_pings(
    landing: Landing,
    file_stats: dict[str, FileValidationStats],
    file_format: FileFormat,
) -> DataFrame:
    invalid_files = {day: stats for day, stats in file_stats.items() if stats.bad_lines}
    if not invalid_files:
        return create_empty_df(landing.spark, PING_QUARANTINE)
    rejected_lines = bad_lines(
        landing.ping_lines(invalid_files, file_format.line_end),
        file_format,
        invalid_files.values(),
    )
    day = F.col("file_day")
    paths = F.map_from_arrays(
        F.lit(list(invalid_files)), F.lit(list(map(landing.ping_path, invalid_files)))
    )
    return rejected_lines.withColumns(
        {"dd": day, "path": paths[day], "line": landing.as_delivered(F.col("line"))}
    )


def _get_load_failure(path: str, stats: FileValidationStats | None) -> Failure | None:
    """Log and return a failure if the file is missing or has invalid lines, otherwise return None."""
    if stats is None:
        failure = Failure(MISSING, f"{path} was not delivered")
    elif stats.bad_lines:
        failure = Failure(
            REFUSED,
            f"{path} is refused: {stats.bad_lines} of its {stats.lines} lines are bad",
        )
    else:
        return None
    log.warning("%s", failure.reason)
    return failure
