"""Test that late-arriving pings correct results already written to streaming tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from kickstand.catalog import QUERIES
from kickstand.cli import main
from kickstand.schemas import TRIPS_AGGREGATE
from kickstand.streaming import fleet, ingest, live, presence
from tests.awkward import write_data
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    bag,
    make_dataframe,
    get_parquet_mtimes,
    ping,
)


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a function that appends pings to the feed and runs a streaming job to process them."""

    def append_and_process(job: str, *pings: dict) -> None:
        make_dataframe(spark, list(pings)).write.parquet(
            str(tmp_path / "feed"), mode="append"
        )
        assert (
            main(
                [
                    "live",
                    job,
                    "--feed",
                    str(tmp_path / "feed"),
                    "--warehouse",
                    warehouse.folder.path,
                ],
                spark,
            )
            == 0
        )

    return append_and_process


def test_late_ping_inside_gap_retracts_trip_and_aggregate_row(feed, warehouse):
    feed("trips-aggregate", ping(0), ping(240, lat=49.0))
    assert bag(warehouse.read(TRIPS_AGGREGATE), "type", "trips_num") == {("ride", 1): 1}
    feed("trips-aggregate", ping(120))
    assert warehouse.read(TRIPS_AGGREGATE).isEmpty()


def test_late_ping_merges_sessions_across_midnight(feed, warehouse):
    feed("sessions", ping(86_300), ping(86_560), ping(200_000))
    feed("sessions", ping(86_430, energylevel=7))
    sessions = warehouse.read(presence.VISIBILITY_SESSIONS)
    assert bag(sessions, "pings_num", "min_energy") == {(3, 7): 1, (1, 50): 1}


def test_alert_is_raised_on_event_time_then_closed_then_retracted(feed, warehouse):
    def read_alerts():
        return set(
            bag(
                warehouse.read(presence.SILENCE_ALERTS),
                "sign",
                "last_seen",
                "back_time",
            )
        )

    feed("silences", ping(0), ping(17_999, sign="B"))
    assert read_alerts() == set()
    feed("silences", ping(18_000, sign="B"))
    assert read_alerts() == {("A", MIDNIGHT_EPOCH_SECONDS, None)}
    feed("silences", ping(20_000))
    assert read_alerts() == {
        ("A", MIDNIGHT_EPOCH_SECONDS, MIDNIGHT_EPOCH_SECONDS + 20_000)
    }
    feed("silences", ping(10_000))
    assert read_alerts() == set()


def test_late_ping_updates_only_its_own_window(feed, warehouse):
    feed("fleet-windows", ping(0), ping(600))
    feed(
        "fleet-windows", ping(599, energylevel=10), ping(599, sign="B", energylevel=30)
    )
    assert bag(warehouse.read(fleet.FLEET_WINDOWS).drop("city", "country")) == {
        (MIDNIGHT_EPOCH_SECONDS, 3, 2, 1, 30.0): 1,
        (MIDNIGHT_EPOCH_SECONDS + 600, 1, 1, 0, 50.0): 1,
    }


def test_removes_duplicates_but_keeps_corrections(feed, warehouse):
    feed("distinct-pings", ping(0), ping(0))
    feed("distinct-pings", ping(0), ping(0, energylevel=49))
    assert bag(warehouse.read(ingest.DISTINCT_PINGS), "energylevel") == {
        (50,): 1,
        (49,): 1,
    }


@pytest.mark.parametrize(
    "job",
    [
        "trips",
        "trips-aggregate",
        "vehicle-state",
        "sessions",
        "silences",
        "distinct-pings",
    ],
)
def test_late_ping_writes_rows_only_for_affected_vehicle(feed, warehouse, job):
    feed(
        job,
        *(
            ping(second, sign=sign, lat=48 + second / 1e5)
            for sign in "ABCD"
            for second in (0, 20_000, 200_000)
        ),
    )
    before = get_parquet_mtimes(warehouse.folder.path)
    feed(job, ping(10_000, sign="B", lat=48.1))
    after = get_parquet_mtimes(warehouse.folder.path)
    assert before.items() < after.items()
    written = [
        pq.ParquetFile(warehouse.folder.path_of(file)).read()
        for file in after.keys() - before.keys()
    ]
    assert {
        sign
        for table in written
        if "sign" in table.column_names
        for sign in table["sign"].to_pylist()
    } == {"B"}


def test_job_periodically_compacts_changelog(feed, warehouse, monkeypatch):
    monkeypatch.setattr(live, "BATCHES_PER_COMPACTION", 3)
    for second in range(0, 480, 120):
        feed("sessions", ping(second))
    assert bag(warehouse.read(presence.VISIBILITY_SESSIONS), "pings_num") == {(4,): 1}
    assert len(get_parquet_mtimes(warehouse.folder.path)) == 2


@pytest.mark.parametrize("files", [1, 7])
def test_job_resumes_for_each_batch_regardless_of_input_file_count(
    spark, tmp_path, monkeypatch, files
):
    original_start = live.StreamingJob.start
    queries = []
    monkeypatch.setattr(
        live.StreamingJob,
        "start",
        lambda *args: queries.append(original_start(*args)) or queries[-1],
    )
    input_dir = write_data(
        tmp_path, {"pings": [ping(120 * i) for i in range(60)]}, files
    )
    assert bag(
        QUERIES["stream_visibility_sessions"](spark, input_dir), "pings_num"
    ) == {(60,): 1}
    assert [
        [progress.batchId for progress in query.recentProgress] for query in queries
    ] == [[0], [1], [2]]
