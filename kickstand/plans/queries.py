"""Entry points for running the batch jobs on a dataset.

Each job writes to a new warehouse under the shared folder, then reads its output back and returns it. Jobs that
load files first restore them from the dataset's delivery archive.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.operators.aggregates import CITY_DAY
from kickstand.operators.frames import union_all
from kickstand.operators.trips import DEFAULT_RULE, TripRule, find_trips
from kickstand.operators.weather import transform_weather as derive_weather
from kickstand.plans import late, loads, publishing, retention, tables
from kickstand.plans.daily import DailyRun, date_range, summarize_run
from kickstand.plans.gate import check_tables
from kickstand.reports.stored import compare_trips, summarize_date_range
from kickstand.schemas import (
    BASE_AGGREGATE,
    CORE_TABLES,
    MOBILITY_STAGING,
    MOBILITY_TRIPS,
    TRIPS_AGGREGATE,
    WEATHER,
    WEATHER_STAGING,
)
from kickstand.session import run_concurrently, new_scratch_path
from kickstand.sources.archive import (
    get_latest_deliveries,
    list_delivered_days,
    filter_ping_deliveries,
    restore_landing,
)
from kickstand.sources.dataset import read_table, read_tables
from kickstand.sources.literal import create_literal_df
from kickstand.sources.warehouse import Days, Warehouse, create_empty_df

# Scheduled date range of the daily run.
FIRST_DATE = date(2021, 3, 1)
LAST_DATE = date(2021, 3, 10)

# Experimental thresholds: a three-hour ping gap for maintenance, and a 20-point energy gain for a charge.
TRIAL_RULE = TripRule(maintenance_threshold=10_800, charge_threshold=20)


def daily_run(spark: SparkSession, data_dir: str, day: date = FIRST_DATE) -> DataFrame:
    """Run the full pipeline for one date and return its trip aggregate, or an empty DataFrame on failure."""
    landing = restore_landing(spark, data_dir, [day.isoformat()], weather=True)
    warehouse = Warehouse.in_scratch(spark)
    report = DailyRun(landing, warehouse).run_date(day)
    return (
        create_empty_df(spark, TRIPS_AGGREGATE)
        if report.problems
        else warehouse.read(TRIPS_AGGREGATE)
    )


def backfill_range(
    spark: SparkSession, data_dir: str, first: date = FIRST_DATE, last: date = LAST_DATE
) -> DataFrame:
    """Backfill a date range from the source files and return each date's status and row counts."""
    landing = restore_landing(spark, data_dir, date_range(first, last), weather=True)
    warehouse = Warehouse.in_scratch(spark)
    return summarize_run(DailyRun(landing, warehouse).backfill(first, last), warehouse)


def load_ping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every day's ping file, all or nothing per day, and return the staging table."""
    days = list_delivered_days(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    loads.load_pings(restore_landing(spark, data_dir, days), warehouse, days)
    return warehouse.read(MOBILITY_STAGING)


def load_weather_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather file and return its staging table."""
    warehouse = Warehouse.in_scratch(spark)
    loads.load_weather(restore_landing(spark, data_dir, weather=True), warehouse)
    return warehouse.read(WEATHER_STAGING)


def load_ping_files_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every ping file, quarantining invalid lines, and return reconciliation counts per file."""
    days = list_delivered_days(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    file_stats = loads.load_pings_with_quarantine(
        restore_landing(spark, data_dir, days), warehouse, days
    )

    files = get_latest_deliveries(
        filter_ping_deliveries(read_table(spark, data_dir, "deliveries"))
    )
    line_counts = create_literal_df(
        spark,
        [(day, stats.lines) for day, stats in file_stats.items()],
        "dd string, lines_num bigint",
    )
    loaded_counts = _count_staged(warehouse).withColumnRenamed("rows_num", "loaded_num")
    quarantined_counts = (
        warehouse.read(loads.PING_QUARANTINE)
        .groupBy("dd")
        .agg(F.count("*").alias("quarantined_num"))
    )
    return (
        files.withColumnRenamed("file_day", "dd")
        .join(line_counts, "dd")
        .join(loaded_counts, "dd", "left")
        .join(quarantined_counts, "dd", "left")
        .select(
            "file_id",
            "dd",
            "lines_num",
            "loaded_num",
            "quarantined_num",
            "vehicles_num",
        )
        .fillna(0)
    )


def reload_redelivered_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a day for each redelivery of its file, and return the row counts before and after each delivery."""
    archive = read_tables(spark, data_dir, "deliveries", "ping_lines")
    return loads.replay_deliveries(*archive, Warehouse.in_scratch(spark))


def truncate_and_reload(
    spark: SparkSession, data_dir: str, day: date = date(2021, 3, 2)
) -> DataFrame:
    """Load one day into a populated staging table with and without truncation, and return the resulting counts."""
    days = [day.isoformat()]
    landing = restore_landing(spark, data_dir, days)

    def load_and_count(truncate: bool) -> DataFrame:
        warehouse = Warehouse.in_scratch(spark)
        warehouse.table(MOBILITY_STAGING).replace(read_table(spark, data_dir, "pings"))
        loads.load_pings(landing, warehouse, days, truncate)
        return _count_staged(warehouse).select(F.lit(truncate).alias("truncated"), "*")

    return union_all(
        run_concurrently(
            spark, partial(load_and_count, False), partial(load_and_count, True)
        )
    )


def calculate_trips(
    spark: SparkSession, data_dir: str, days: Days = None, rule: TripRule = DEFAULT_RULE
) -> DataFrame:
    """Derive rides, charges and maintenance stops from gaps between pings and write them partitioned by day."""
    warehouse = Warehouse.in_scratch(spark)
    tables.store_trips(read_table(spark, data_dir, "pings"), warehouse, days, rule)
    return warehouse.read(MOBILITY_TRIPS)


def calculate_trips_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive and write trips with energy normalized to 0-100 relative to each day's maximum reading."""
    return calculate_trips(
        spark, data_dir, rule=replace(DEFAULT_RULE, normalize_energy=True)
    )


def checked_trip_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips, rejecting any day that violates the table's constraints, and return the result for each day."""
    pings = read_table(spark, data_dir, "pings")
    warehouse = Warehouse.in_scratch(spark)
    validation_results = tables.store_trips(
        pings, warehouse, on_violation=tables.REFUSE_DAY
    )
    validation_counts = create_literal_df(
        spark,
        [
            (day, result.rows, result.violating)
            for day, result in validation_results.items()
        ],
        "dd string, trips_num bigint, violating_num bigint",
    )
    stored_counts = (
        warehouse.read(MOBILITY_TRIPS)
        .groupBy("dd")
        .agg(F.count("*").alias("stored_num"))
    )
    return (
        pings.select("dd")
        .distinct()
        .join(validation_counts, "dd", "left")
        .join(stored_counts, "dd", "left")
        .fillna(0)
        .select(
            "dd",
            "trips_num",
            "violating_num",
            (F.col("violating_num") == 0).alias("accepted"),
            "stored_num",
        )
    )


def transform_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the weather table with each day's average temperature and weather category."""
    warehouse = Warehouse.in_scratch(spark)
    tables.store_weather(read_table(spark, data_dir, "weather_days"), warehouse)
    return warehouse.read(WEATHER)


def aggregate_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each city's daily fleet size, centroid and battery statistics."""
    warehouse = Warehouse.in_scratch(spark)
    tables.store_base_aggregate(
        read_table(spark, data_dir, "pings"), warehouse, on_violation=tables.REPORT
    )
    return warehouse.read(BASE_AGGREGATE)


def aggregate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily trip count, duration and energy metrics per city and trip type, joined with the day's weather."""
    pings, weather = read_tables(spark, data_dir, "pings", "weather_days")
    warehouse = Warehouse.in_scratch(spark)
    trips = find_trips(pings, details=CITY_DAY)
    tables.store_trips_aggregate(
        trips, derive_weather(weather), warehouse, on_violation=tables.REPORT
    )
    return warehouse.read(TRIPS_AGGREGATE)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six tables and check that each is non-empty."""
    return check_tables(_build_populated_warehouse(spark, data_dir)).to_frame(spark)


def merge_late_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and corrected pings into the staging table and return the full table."""
    pings, messages = read_tables(spark, data_dir, "pings", "late_pings")
    warehouse = Warehouse.in_scratch(spark)
    warehouse.table(MOBILITY_STAGING).replace(pings)
    late.merge_late_pings(messages, warehouse)
    return warehouse.read(MOBILITY_STAGING)


def refresh_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late pings in daily batches, recomputing only the affected days, and return the trip aggregate."""
    warehouse = _build_populated_warehouse(spark, data_dir)
    late.apply_late_batches(read_table(spark, data_dir, "late_pings"), warehouse)
    return warehouse.read(TRIPS_AGGREGATE)


def report_stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all trips once, then summarize the first scheduled date and the full range from the stored table only."""
    warehouse = Warehouse.in_scratch(spark)
    tables.store_trips(read_table(spark, data_dir, "pings"), warehouse)
    return union_all(
        summarize_date_range(warehouse, FIRST_DATE, end_date)
        for end_date in (None, LAST_DATE)
    )


def shadow_run(
    spark: SparkSession, data_dir: str, rule: TripRule = TRIAL_RULE
) -> DataFrame:
    """Run all delivered dates with live and trial thresholds in separate tables, and count the trips that differ."""
    days = list_delivered_days(spark, data_dir)
    live = Warehouse.in_scratch(spark)
    landing = restore_landing(spark, data_dir, days, weather=True)
    trial = Warehouse(
        spark,
        live.folder.path,
        {table.name: f"trial_{table.name}" for table in CORE_TABLES},
    )
    run_concurrently(
        spark,
        partial(DailyRun(landing, live).run, days),
        partial(DailyRun(landing, trial, rule).run, days),
    )
    return compare_trips(live.read(MOBILITY_TRIPS), trial.read(MOBILITY_TRIPS))


def archive_old_days(
    spark: SparkSession, data_dir: str, keep_from: date = date(2021, 3, 4)
) -> DataFrame:
    """Archive expired staging partitions whose stored trips have been verified, and return a summary per day."""
    pings = read_table(spark, data_dir, "pings")
    warehouse = Warehouse.in_scratch(spark)
    archive = Warehouse.in_scratch(spark)
    run_concurrently(
        spark,
        lambda: warehouse.table(MOBILITY_STAGING).replace(pings),
        lambda: tables.store_trips(pings, warehouse, on_violation=tables.REFUSE_DAY),
    )
    return retention.summarize_archival(
        retention.archive_old_days(warehouse, archive, keep_from), warehouse, archive
    )


def publish_trips_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trips to providers, authorities and analysts under the access policy, and read them back."""
    publication = publishing.Publication(spark, new_scratch_path(spark, "published"))
    publication.publish(
        find_trips(
            read_table(spark, data_dir, "pings"), details=publishing.DETAIL_COLUMNS
        ),
        publishing.ACCESS_POLICY,
    )
    return publication.read()


def _build_populated_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    tables.build_warehouse(
        *read_tables(spark, data_dir, "pings", "weather_days"), warehouse
    )
    return warehouse


def _count_staged(warehouse: Warehouse) -> DataFrame:
    by_day = warehouse.read(MOBILITY_STAGING).groupBy("dd")
    return by_day.agg(
        F.count("*").alias("rows_num"), F.count_distinct("sign").alias("vehicles_num")
    )
