"""Entry points that run the streaming jobs on a dataset.

Each streams its input tables in several micro-batches into a new warehouse under the shared scratch folder, and
returns the final contents of its output table. Rows are replayed in arrival order regardless of file layout,
and the job is stopped and resumed between batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kickstand.functions.clock import day_start
from kickstand.operators.readings import READING
from kickstand.operators.weather import transform_weather
from kickstand.schemas import CITY, MOBILITY_TRIPS, TRIPS_AGGREGATE, Schema
from kickstand.session import run_concurrently
from kickstand.sources.dataset import read_table
from kickstand.sources.warehouse import Warehouse
from kickstand.streaming import fleet, ingest, presence, trips
from kickstand.streaming.replay import Replay, run_replays


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each ping line exactly once as it arrives, quarantining invalid lines."""
    job = partial(
        ingest.ingest_lines, deliveries=read_table(spark, data_dir, "deliveries")
    )
    return _run_streaming_job(
        spark, data_dir, job, ingest.STAGED_LINES, {"ping_lines": F.col("line_id")}
    )


def stream_dedup_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the regular and late ping feeds into one deduplicated table."""
    arrivals = {**_ping_arrival_time(), "late_pings": F.col("message_id")}
    return _run_streaming_job(
        spark, data_dir, ingest.deduplicate_pings, ingest.DISTINCT_PINGS, arrivals
    )


def stream_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rides, charges and maintenance stops as pings arrive."""
    return _run_streaming_job(
        spark, data_dir, trips.track_trips, MOBILITY_TRIPS, _ping_arrival_time()
    )


def stream_trips_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily trip and weather aggregate."""
    job = partial(
        trips.track_trips_aggregate,
        weather=transform_weather(read_table(spark, data_dir, "weather_days")),
    )
    return _run_streaming_job(
        spark, data_dir, job, TRIPS_AGGREGATE, _ping_arrival_time()
    )


def stream_fleet_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each city's visible vehicles and battery state in ten-minute windows."""
    columns = (*CITY, "sign", "dd", "time", "energylevel")
    return _run_streaming_job(
        spark,
        data_dir,
        fleet.track_fleet_windows,
        fleet.FLEET_WINDOWS,
        _ping_arrival_time(),
        columns,
    )


def stream_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each vehicle's latest position and battery level."""
    columns = (*CITY, "sign", "dd", *READING)
    return _run_streaming_job(
        spark,
        data_dir,
        fleet.track_vehicle_state,
        fleet.VEHICLE_STATE,
        _ping_arrival_time(),
        columns,
    )


def stream_visibility_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming pings into periods in which each vehicle was continuously available."""
    columns = ("sign", "dd", "time", "energylevel")
    return _run_streaming_job(
        spark,
        data_dir,
        presence.track_sessions,
        presence.VISIBILITY_SESSIONS,
        _ping_arrival_time(),
        columns,
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a vehicle has sent no pings for five hours, and close it when the vehicle reappears."""
    columns = ("sign", "dd", "time")
    return _run_streaming_job(
        spark,
        data_dir,
        presence.track_silences,
        presence.SILENCE_ALERTS,
        _ping_arrival_time(),
        columns,
    )


def _ping_arrival_time() -> dict[str, Column]:
    """Map `pings` to its arrival time expression: the later of the event time and the start of the `dd` day."""
    return {"pings": F.greatest("time", day_start(F.col("dd")))}


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    result: Schema,
    arrivals: Mapping[str, Column],
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Run a job to completion on the given `columns` of the tables in `arrivals`, and return the `result` table."""
    warehouse = Warehouse.in_scratch(spark)
    source_dfs = (
        read_table(spark, data_dir, name).select(*columns) for name in arrivals
    )
    replays = run_concurrently(
        spark,
        *(partial(Replay, *source) for source in zip(source_dfs, arrivals.values())),
    )
    run_replays(replays, partial(job, warehouse=warehouse))
    return warehouse.read(result)
