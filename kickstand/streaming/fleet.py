"""Streaming fleet metrics: ten-minute window aggregates per city, and each vehicle's latest state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kickstand.functions.clock import time_slot, utc_day_sql
from kickstand.operators.readings import LOW_ENERGY, READING
from kickstand.schemas import CITY, Schema, fields
from kickstand.sources.warehouse import Warehouse, build_changelog
from kickstand.streaming.live import StreamingJob, BatchScope

WINDOW_SECONDS = 600

# Updating an exact distinct count incrementally requires tracking which vehicles appeared in each window.
WINDOW_SIGHTINGS = Schema(
    "window_sightings",
    fields(
        city="string",
        country="string",
        window_start="bigint",
        sign="string",
        pings_num="bigint",
        energy_sum="bigint",
        energy_min="int",
    ),
    day=utc_day_sql("window_start"),
)
FLEET_WINDOWS = Schema(
    "fleet_windows",
    fields(
        city="string",
        country="string",
        window_start="bigint",
        pings_num="bigint",
        vehicles_num="bigint",
        low_vehicles_num="bigint",
        energy_level_avg="double",
    ),
    day=utc_day_sql("window_start"),
)
VEHICLE_STATE = Schema(
    "vehicle_state",
    fields(
        sign="string",
        time="int",
        lat="double",
        lng="double",
        energylevel="int",
        city="string",
        country="string",
        first_time="int",
        pings_num="bigint",
    ),
)


def track_fleet_windows(
    pings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ping counts, visible vehicle counts and battery metrics per city and ten-minute window.

    Each micro-batch appends its per-vehicle aggregates and recomputes only the affected windows, so its cost does not
    grow over the day.
    """
    job = StreamingJob(warehouse, "track_fleet_windows", interval)
    sightings_table = job.table(WINDOW_SIGHTINGS)
    windows_table = job.table(FLEET_WINDOWS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        scope = BatchScope(
            batch, ("window_start", *CITY), day=F.expr(FLEET_WINDOWS.day)
        )
        vehicle_metrics = _aggregate_per_vehicle(
            scope.within(sightings_table).unionByName(batch)
        )
        window_metrics = vehicle_metrics.groupBy(*CITY, "window_start").agg(
            F.sum("pings_num").alias("pings_num"),
            F.count("*").alias("vehicles_num"),
            F.count_if(F.col("energy_min") < LOW_ENERGY).alias("low_vehicles_num"),
            (F.sum("energy_sum") / F.sum("pings_num")).alias("energy_level_avg"),
        )
        job.commit(
            batch_id,
            (
                windows_table,
                build_changelog(scope.within(windows_table), window_metrics),
            ),
            (sightings_table, _aggregate_per_vehicle(batch)),
        )

    ping_metrics = pings.select(
        *CITY,
        (time_slot(F.col("time"), WINDOW_SECONDS) * WINDOW_SECONDS).alias(
            "window_start"
        ),
        "sign",
        F.lit(1).alias("pings_num"),
        F.col("energylevel").alias("energy_sum"),
        F.col("energylevel").alias("energy_min"),
    )
    return job.start(ping_metrics, process_batch)


def track_vehicle_state(
    pings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per vehicle (`sign`) with its latest ping, first-seen time and ping count.

    The state grows with fleet size rather than over time, so it is kept in Spark's state store.
    """
    job = StreamingJob(warehouse, "track_vehicle_state", interval)
    table = job.table(VEHICLE_STATE)

    def upsert(updates: DataFrame, batch_id: int) -> None:
        previous_state = BatchScope(updates, ["sign"], day=F.lit("any")).within(table)
        job.commit(batch_id, (table, build_changelog(previous_state, updates)))

    vehicles = pings.groupBy("sign").agg(
        F.max(F.struct(*READING, *CITY)).alias("latest"),
        F.min("time").alias("first_time"),
        F.count("*").alias("pings_num"),
    )
    updates = vehicles.select("sign", "latest.*", "first_time", "pings_num")
    # Repartition first, because Spark fails to cache a micro-batch in the order emitted by the state store.
    return job.start(
        updates,
        upsert,
        prepare=lambda batch: batch.repartition("sign"),
        output_mode="update",
    )


def _aggregate_per_vehicle(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*CITY, "window_start", "sign").agg(
        F.sum("pings_num").alias("pings_num"),
        F.sum("energy_sum").alias("energy_sum"),
        F.min("energy_min").alias("energy_min"),
    )
