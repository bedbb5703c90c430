"""Test the daily run: failure isolation, reruns, retries, crash recovery, late-arriving pings and the CLI."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from kickstand.cli import main
from kickstand.operators.corrections import changed_vehicle_days
from kickstand.plans import late, loads, tables
from kickstand.plans.daily import DailyRun, date_range
from kickstand.schemas import (
    CORE_TABLES,
    MOBILITY_STAGING,
    MOBILITY_TRIPS,
    TRIPS_AGGREGATE,
    WEATHER_STAGING,
)
from kickstand.sources.dataset import TABLES
from kickstand.sources.folder import Folder
from kickstand.sources.handover import CommitProtocol
from kickstand.sources.landing import Landing
from kickstand.sources.warehouse import Warehouse
from tests.support import (
    DAY,
    SimulatedCrash,
    bag,
    write_ping_file,
    write_weather_file,
    make_dataframe,
    killed_at,
    get_parquet_mtimes,
    ping,
    make_ping_line,
)

FIRST, LAST = date(2021, 3, 1), date(2021, 3, 5)
DAYS = date_range(FIRST, LAST)


def snapshot_core_tables(warehouse):
    return {table.name: bag(warehouse.read(table)) for table in CORE_TABLES}


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """Create a landing zone with two valid days, one with a blank line, one with null categories and one missing."""
    landing_dir = tmp_path_factory.mktemp("landing")

    def make_lines(day_offset: int, **overrides) -> list[str]:
        return [
            make_ping_line(
                day_offset * 86_400 + 600 * step, lat=48 + step / 100, **overrides
            )
            for step in range(3)
        ]

    for day, content in zip(
        DAYS,
        (
            make_lines(0),
            make_lines(1) + make_lines(1, sign="B"),
            make_lines(2) + [""],
            make_lines(3, category=None),
        ),
    ):
        write_ping_file(landing_dir, day, content)
    write_weather_file(landing_dir, [f"{DAY};Arden;Velt;7;9;0.0;60"])
    return Landing(spark, str(landing_dir))


@pytest.fixture(scope="module")
def backfilled(spark, landing):
    warehouse = Warehouse.in_scratch(spark)
    return DailyRun(landing, warehouse).backfill(FIRST, LAST), snapshot_core_tables(
        warehouse
    )


def test_failed_days_do_not_block_other_days(backfilled):
    report, snapshot = backfilled
    assert [report.status(day) for day in DAYS] == [
        "ok",
        "ok",
        "refused",
        "failed",
        "missing",
    ]
    assert [problem.split(":")[0] for problem in report.problems] == [
        "load_pings failed for 2021-03-03",
        "load_pings failed for 2021-03-05",
        "calculate_trips failed for 2021-03-04",
    ]
    assert (
        [rows.total() for rows in snapshot.values()]
        == list(report.gate.counts.values())
        == [12, 6, 2, 3, 1, 1]
    )


def test_out_of_order_and_repeated_daily_runs_match_backfill(
    landing, warehouse, backfilled
):
    for day in (4, 2, 5, 1, 3, 2):
        DailyRun(landing, warehouse).run_date(date(2021, 3, day))
    assert snapshot_core_tables(warehouse) == backfilled[1]


def test_interrupted_run_resumes_without_reloading(
    landing, warehouse, backfilled, monkeypatch
):
    store_trips = tables.store_trips

    def crash_after_partial_write(pings_df, *args):
        store_trips(pings_df.filter("sign = 'A'"), *args)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(tables, "store_trips", crash_after_partial_write)
        DailyRun(landing, warehouse).backfill(FIRST, LAST, run_id="march/1")
    staged_files = set(warehouse.read(MOBILITY_STAGING).inputFiles())
    assert warehouse.read(MOBILITY_TRIPS).count() == 4

    report = DailyRun(landing, warehouse).backfill(FIRST, LAST, run_id="march/1")
    assert (report.problems, snapshot_core_tables(warehouse)) == (
        backfilled[0].problems,
        backfilled[1],
    )
    assert set(warehouse.read(MOBILITY_STAGING).inputFiles()) == staged_files


def test_run_killed_before_and_during_publish_resumes_without_orphan_files(
    landing, warehouse, backfilled
):
    for crash_point in ((CommitProtocol, "publish", 3), (Folder, "move", 2)):
        with killed_at(*crash_point):
            DailyRun(landing, warehouse).backfill(FIRST, LAST, run_id="march")
        assert any("/_" in file for file in get_parquet_mtimes(warehouse.folder.path))
    DailyRun(landing, warehouse).backfill(FIRST, LAST, run_id="march")
    assert snapshot_core_tables(warehouse) == backfilled[1]
    assert not any("/_" in file for file in get_parquet_mtimes(warehouse.folder.path))


def test_rejected_redelivery_reports_stale_tables(spark, inbox, warehouse):
    write_weather_file(inbox, [f"{DAY};Arden;Velt;7;9;0.0;60"])
    for malformed_lines in ([], ["cut sh"]):
        write_ping_file(
            inbox,
            DAY,
            [make_ping_line(0), make_ping_line(600, lat=49.0), *malformed_lines],
        )
        report = DailyRun(Landing(spark, str(inbox)), warehouse).run_date(FIRST)
    stale_tables = [
        problem.split()[0]
        for problem in report.problems
        if f"is stale for {DAY}" in problem
    ]
    assert stale_tables == ["mobility_trips", "base_aggregate", "trips_aggregate"]


@pytest.mark.parametrize(("errors", "status"), [(2, "ok"), (3, "failed")])
def test_step_is_retried_twice(landing, warehouse, monkeypatch, errors, status):
    calls = []

    def flaky_load(*_):
        calls.append(1)
        if len(calls) <= errors:
            raise OSError("the store is unreachable")
        return {}

    monkeypatch.setattr(loads, "load_pings", flaky_load)
    report = DailyRun(landing, warehouse, retry_delay=0).run_date(
        FIRST, step="load_pings"
    )
    assert (len(calls), report.status(DAY)) == (3, status)


def test_persistently_failing_day_is_isolated(landing, warehouse, monkeypatch):
    def failing_load(_landing, _warehouse, days, *_args):
        if DAYS[1] in days:
            raise OSError("unreadable block")
        return {}

    monkeypatch.setattr(loads, "load_pings", failing_load)
    report = DailyRun(landing, warehouse, retry_delay=0).run(DAYS, ["load_pings"])
    assert report.problems == [
        "load_pings failed for 2021-03-02: OSError: unreadable block (table mobility_staging)"
    ]


def test_unknown_step_is_rejected(landing, warehouse):
    with pytest.raises(ValueError, match="Unknown steps"):
        DailyRun(landing, warehouse).run_date(FIRST, step="run")


def test_late_pings_rewrite_only_changed_partitions_and_resume_pending_refresh(
    spark, warehouse
):
    pings = [ping(0), ping(600, lat=49.0), ping(86_400), ping(87_000, lat=49.0)]
    tables.build_warehouse(
        make_dataframe(spark, pings),
        make_dataframe(spark, [], WEATHER_STAGING.ddl),
        warehouse,
    )
    original_files = [
        warehouse.read(table, [DAYS[1]]).inputFiles()
        for table in (MOBILITY_STAGING, TRIPS_AGGREGATE)
    ]

    redated_ping = pings[1] | {"dd": DAYS[2]}
    duplicate_ping = pings[2]
    rows = [
        {"message_id": i, "received_at": datetime(2021, 3, 9), **row}
        for i, row in enumerate([redated_ping, duplicate_ping])
    ]
    messages_df = make_dataframe(spark, rows, TABLES["late_pings"])
    assert late.merge_late_pings(messages_df, warehouse) == [DAY, DAYS[2]]
    assert late.merge_late_pings(messages_df, warehouse) == []
    assert late.refresh_stale_days(warehouse) == [DAY, DAYS[2]]

    assert bag(warehouse.read(TRIPS_AGGREGATE), "dd") == {(DAYS[1],): 1}
    assert [
        warehouse.read(table, [DAYS[1]]).inputFiles()
        for table in (MOBILITY_STAGING, TRIPS_AGGREGATE)
    ] == original_files


def test_late_pings_recompute_only_affected_vehicles(spark, warehouse, monkeypatch):
    pings = [
        ping(second, sign=sign, lat=48 + second / 600)
        for sign in "ABC"
        for second in (0, 600)
    ]
    tables.build_warehouse(
        make_dataframe(spark, pings),
        make_dataframe(spark, [], WEATHER_STAGING.ddl),
        warehouse,
    )
    calculate_trips = tables.calculate_trips
    recomputed_signs = []

    def spy_calculate_trips(pings_df, rule):
        recomputed_signs.extend(row.sign for row in pings_df.collect())
        return calculate_trips(pings_df, rule)

    monkeypatch.setattr(tables, "calculate_trips", spy_calculate_trips)
    late_ping = {
        "message_id": 1,
        "received_at": datetime(2021, 3, 9),
        **ping(1200, sign="B", lat=50.0),
    }
    late.apply_late_batches(
        make_dataframe(spark, [late_ping], TABLES["late_pings"]), warehouse
    )
    assert recomputed_signs == ["B"] * 3
    assert bag(warehouse.read(MOBILITY_TRIPS), "sign") == {
        ("A",): 1,
        ("B",): 2,
        ("C",): 1,
    }
    assert bag(warehouse.read(TRIPS_AGGREGATE), "trips_num") == {(4,): 1}


def test_cli_exit_code_reflects_run_status(spark, landing, warehouse):
    path_args = ["--landing", landing.folder.path, "--warehouse", warehouse.folder.path]
    assert main(["gate", *path_args[2:]], spark) == 1
    assert main(["run", *path_args, "--date", DAY], spark) == 0
    assert main(["gate", *path_args[2:], "--date", DAY], spark) == 0
    assert main(["gate", *path_args[2:], "--date", DAYS[1]], spark) == 1
    assert (
        main(["run", *path_args, "--date", DAYS[2], "--step", "load_pings"], spark) == 1
    )
    assert main(["load-leniently", *path_args, "--date", DAYS[2]], spark) == 0
    assert bag(warehouse.read(MOBILITY_STAGING), "dd") == {(DAY,): 3, (DAYS[2],): 3}


def test_sql_command_queries_warehouse_tables(spark, warehouse, tmp_path):
    pings = [ping(0), ping(600, lat=49.0), ping(86_400), ping(87_000, lat=49.0)]
    weather = [(DAY, "Arden", "Velt", 7, 9, 0.0, 60)]
    tables.build_warehouse(
        make_dataframe(spark, pings),
        make_dataframe(spark, weather, WEATHER_STAGING.ddl),
        warehouse,
    )
    query = (
        "SELECT dd, type, weather_type FROM mobility_trips LEFT JOIN weather USING (dd)"
    )
    output_path = str(tmp_path / "answer")
    assert (
        main(
            [
                "sql",
                query,
                "--warehouse",
                warehouse.folder.path,
                "--date",
                DAY,
                "--output",
                output_path,
            ],
            spark,
        )
        == 0
    )
    assert bag(spark.read.parquet(output_path)) == {(DAY, "ride", "Very good"): 1}


def test_changed_days_are_detected_against_state_after_previous_batch(spark):
    existing_df = make_dataframe(
        spark, [ping(), ping(86_400, sign="TWICE"), ping(86_400, sign="TWICE")]
    )
    batches = {
        "1": ping(dd=DAYS[2]),
        "2": ping(dd=DAYS[2]),
        "3": ping(dd=DAYS[3]),
        "4": ping(86_400, sign="TWICE"),
    }
    rows = [{"batch": batch, **row} for batch, row in batches.items()]
    changes_df = changed_vehicle_days(
        existing_df,
        make_dataframe(spark, rows, f"batch string, {MOBILITY_STAGING.ddl}"),
    ).drop("sign")
    assert sorted(bag(changes_df)) == [
        ("1", DAY),
        ("1", DAYS[2]),
        ("3", DAYS[2]),
        ("3", DAYS[3]),
        ("4", DAYS[1]),
    ]
