"""Test that streaming tables converge to the batch result despite out-of-order data and job failures."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kickstand import specs
from kickstand.operators.weather import transform_weather
from kickstand.schemas import MOBILITY_TRIPS, TRIPS_AGGREGATE
from kickstand.session import materialize
from kickstand.sources.dataset import read_table
from kickstand.sources.warehouse import Warehouse
from kickstand.streaming import fleet, ingest, presence, trips
from kickstand.streaming.live import StreamingJob
from kickstand.streaming.replay import Replay
from tests.support import assert_same_rows, run_sql, side_by_side

# Reference SQL statement name -> (streaming job, source tables, output table).
JOBS = {
    "stream_file_ingest": (ingest.ingest_lines, ["ping_lines"], ingest.STAGED_LINES),
    "stream_dedup_pings": (
        ingest.deduplicate_pings,
        ["pings", "late_pings"],
        ingest.DISTINCT_PINGS,
    ),
    "stream_trips": (trips.track_trips, ["pings"], MOBILITY_TRIPS),
    "stream_trips_aggregate": (trips.track_trips_aggregate, ["pings"], TRIPS_AGGREGATE),
    "stream_fleet_windows": (fleet.track_fleet_windows, ["pings"], fleet.FLEET_WINDOWS),
    "stream_vehicle_state": (fleet.track_vehicle_state, ["pings"], fleet.VEHICLE_STATE),
    "stream_visibility_sessions": (
        presence.track_sessions,
        ["pings"],
        presence.VISIBILITY_SESSIONS,
    ),
    "stream_silence_alerts": (
        presence.track_silences,
        ["pings"],
        presence.SILENCE_ALERTS,
    ),
}


@pytest.fixture(scope="module")
def later_batches_die_once():
    """Fail each job once after its second micro-batch is written but before Spark checkpoints it.

    The third micro-batch also fails once, after only the first output table is updated.
    """
    original_start = StreamingJob.start
    original_commit = StreamingJob.commit
    injected_faults = set()

    def commit_with_fault(job, batch_id, *writes):
        if batch_id == 2 and (job.name, batch_id) not in injected_faults:
            injected_faults.add((job.name, batch_id))
            original_commit(job, batch_id, writes[0])
            raise RuntimeError("stopped by the test")
        original_commit(job, batch_id, *writes)

    def start_with_fault(job, stream, apply_batch, **options):
        def apply_batch_with_fault(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            if batch_id == 1 and job.name not in injected_faults:
                injected_faults.add(job.name)
                raise RuntimeError("stopped by the test")

        return original_start(job, stream, apply_batch_with_fault, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamingJob, "start", start_with_fault)
        patch.setattr(StreamingJob, "commit", commit_with_fault)
        yield


@pytest.fixture(scope="module")
def recoveries(request, spark, awkward_data, later_batches_die_once):
    def assert_job_recovers(name: str) -> None:
        job, sources, output_table = JOBS[name]
        if job is ingest.ingest_lines:
            job = partial(job, deliveries=read_table(spark, awkward_data, "deliveries"))
        if job is trips.track_trips_aggregate:
            job = partial(
                job,
                weather=transform_weather(
                    read_table(spark, awkward_data, "weather_days")
                ),
            )
        source_dfs = (
            read_table(spark, awkward_data, source).withColumn("lot", F.rand(7))
            for source in sources
        )
        replays = [
            Replay(materialize(df, "lots"), arrival=F.col("lot")) for df in source_dfs
        ]
        warehouse = Warehouse.in_scratch(spark)
        start_query = partial(
            job, *(replay.stream.drop("lot") for replay in replays), warehouse=warehouse
        )

        for batch_id in range(3):
            for replay in replays:
                replay.release(batch_id)
            if batch_id > 0:
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    start_query().awaitTermination()
            start_query().awaitTermination()
        assert_same_rows(
            warehouse.read(output_table), run_sql(specs.statement(name), awkward_data)
        )

    with side_by_side(request, assert_job_recovers) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_stream_matches_batch_result_after_recovery(recoveries, name):
    recoveries[name,].result()
