"""Test CLI commands on stored tables: reports, trial runs, publishing, archiving and compaction."""

from __future__ import annotations

import json
from datetime import date

import pytest

from kickstand import specs
from kickstand.cli import main
from kickstand.operators.trips import calculate_trips
from kickstand.plans.publishing import Publication
from kickstand.plans.retention import PING_ARCHIVE, archive_old_days
from kickstand.plans.tables import store_trips
from kickstand.reports.stored import TRIP_REPORTS, run_trip_report
from kickstand.schemas import MOBILITY_STAGING, MOBILITY_TRIPS
from kickstand.sources.dataset import read_table
from kickstand.sources.handover import CommitProtocol
from kickstand.sources.warehouse import Table, Warehouse
from kickstand.streaming.ingest import DISTINCT_PINGS
from tests.support import (
    DAY,
    assert_same_rows,
    bag,
    data_dir,
    make_dataframe,
    killed_at,
    get_parquet_mtimes,
    ping,
    make_ping_line,
    run_sql,
    side_by_side,
)

NEXT_DAY = "2021-03-02"
PINGS = [
    ping(
        day * 86_400 + second,
        sign=provider,
        provider=provider,
        lat=48 + second / 60_000,
    )
    for day in range(2)
    for provider in ("go", "GO")
    for second in (0, 600)
]


@pytest.fixture
def run(spark, warehouse):
    """Return a function that runs a CLI command against the warehouse and returns its exit code."""
    return lambda *args: main(
        [*map(str, args), "--warehouse", warehouse.folder.path], spark
    )


@pytest.fixture
def filled(spark, warehouse):
    warehouse.table(MOBILITY_STAGING).replace(make_dataframe(spark, PINGS))
    store_trips(make_dataframe(spark, PINGS), warehouse)
    return warehouse


@pytest.fixture(scope="module")
def reports(request, spark):
    sample_dir = data_dir("sf0.001")
    warehouse = Warehouse.in_scratch(spark)
    store_trips(read_table(spark, sample_dir, "pings"), warehouse)

    def assert_report_matches_sql(name: str) -> None:
        report = run_trip_report(name, warehouse, date(2021, 1, 1), date(2021, 12, 31))
        assert_same_rows(report, run_sql(specs.statement(name), sample_dir))

    with side_by_side(request, assert_report_matches_sql) as futures:
        yield futures


@pytest.mark.parametrize(
    "name", [name for name in TRIP_REPORTS if name in specs.names()]
)
def test_stored_trip_report_matches_reference_sql(reports, name):
    reports[name,].result()


def test_report_accepts_single_date_or_date_range(spark, filled, run, tmp_path):
    for num_days, until_args in enumerate([(), ("--until", NEXT_DAY)], start=1):
        assert (
            run(
                "report",
                "summary",
                "--date",
                DAY,
                *until_args,
                "--output",
                tmp_path / str(num_days),
            )
            == 0
        )
        report = spark.read.parquet(str(tmp_path / str(num_days))).drop(
            "city", "country"
        )
        assert bag(report) == {
            (
                "ride",
                2 * num_days,
                num_days,
                2,
                600,
                48_000,
                9000,
                2 * num_days,
                48_010,
                9000,
                2 * num_days,
            ): 1
        }


def test_trial_with_custom_formats_and_names_preserves_live_tables(
    spark, filled, run, inbox, tmp_path
):
    inbox.mkdir()
    lines = [
        make_ping_line(0, sign="go"),
        make_ping_line(600, sign="go", lat=48.01),
        make_ping_line(0),
        make_ping_line(400, lat=49.0),
    ]
    (inbox / f"{DAY}.tsv").write_bytes("\r\n".join(lines).replace(",", "\t").encode())
    (inbox / "weather.csv").write_text(
        f"Station\nColumns\n{DAY}|Arden|Velt|7|9|0.0|60\n"
    )
    input_args = [
        "--landing",
        inbox,
        "--ping-file",
        "{date}.tsv",
        "--ping-separator",
        "\t",
        "--ping-header-lines",
        0,
    ]
    input_args += [
        "--ping-line-end",
        "crlf",
        "--weather-separator",
        "|",
        "--weather-header-lines",
        2,
    ]
    live_files = get_parquet_mtimes(filled.folder.path)

    naming_args = ["--prefix", "trial_", "--rename", "mobility_trips=new_trips"]
    assert (
        run(
            "run",
            *input_args,
            *naming_args,
            "--date",
            DAY,
            "--maintenance-threshold",
            500,
        )
        == 0
    )
    assert live_files.items() < get_parquet_mtimes(filled.folder.path).items()
    assert sum(name.startswith("trial_") for name in filled.folder.list()) == 5

    assert (
        run("compare", "new_trips", "--date", DAY, "--output", tmp_path / "changes")
        == 0
    )
    changes = bag(
        spark.read.parquet(str(tmp_path / "changes")),
        "live_type",
        "trial_type",
        "trips_num",
    )
    assert set(changes) == {
        ("ride", "maintenance", 1),
        ("ride", None, 1),
        (None, "ride", 1),
    }


def test_publish_exposes_only_currently_authorized_data(spark, filled, run, tmp_path):
    publication = Publication(spark, str(tmp_path / "published"))
    assert run("publish", "--to", publication.folder.path) == 0
    assert bag(spark.read.parquet(publication.path_for("provider", "GO")), "sign") == {
        ("GO",): 2
    }
    assert not {"sign", "start_lat", "end_time"} & set(
        spark.read.parquet(publication.path_for("analyst")).columns
    )

    filled.table(MOBILITY_TRIPS).replace(
        calculate_trips(make_dataframe(spark, PINGS[:2])), [DAY]
    )
    next_day_files = {
        entry
        for entry in get_parquet_mtimes(publication.folder.path).items()
        if NEXT_DAY in entry[0]
    }
    assert run("publish", "--to", publication.folder.path, "--date", DAY) == 0
    assert bag(spark.read.parquet(publication.path_for("provider", "GO")), "dd") == {
        (NEXT_DAY,): 1
    }
    assert next_day_files < set(get_parquet_mtimes(publication.folder.path).items())

    (tmp_path / "policy.json").write_text(
        json.dumps([{"name": "analyst", "columns": ["type"]}])
    )
    assert (
        run(
            "publish",
            "--to",
            publication.folder.path,
            "--date",
            DAY,
            "--policy",
            tmp_path / "policy.json",
        )
        == 0
    )
    published_df = spark.read.parquet(
        publication.folder.path, mergeSchema=True, recursiveFileLookup=True
    )
    assert (
        bag(published_df)
        == bag(publication.read().drop("role"))
        == {("all", "ride"): 3}
    )


def test_archive_recovers_from_crash_and_never_overwrites_archived_day(
    spark, filled, run, tmp_path
):
    archive = Warehouse(spark, str(tmp_path / "archive"))
    command = ("archive", "--keep-from", NEXT_DAY, "--to", archive.folder.path)
    with killed_at(CommitProtocol, "publish", 2):
        run(*command)
    assert run(*command) == 0
    expected = [bag(make_dataframe(spark, rows)) for rows in (PINGS[:4], PINGS[4:])]
    assert [
        bag(archive.read(PING_ARCHIVE)),
        bag(filled.read(MOBILITY_STAGING)),
    ] == expected

    late_df = make_dataframe(spark, [ping()])
    filled.table(MOBILITY_STAGING).replace(late_df, [DAY])
    store_trips(late_df, filled, [DAY])
    assert run(*command) == 1
    assert (
        bag(archive.read(PING_ARCHIVE)),
        filled.read(MOBILITY_STAGING, [DAY]).count(),
    ) == (expected[0], 1)


def test_day_is_retained_if_trips_are_missing_or_archive_copy_differs(
    spark, filled, monkeypatch
):
    filled.table(MOBILITY_TRIPS).replace(
        filled.read(MOBILITY_TRIPS, [DAY]).limit(1), [DAY]
    )
    original_replace = Table.replace
    monkeypatch.setattr(
        Table,
        "replace",
        lambda table, df, days: original_replace(table, df.limit(3), days),
    )
    assert archive_old_days(filled, Warehouse.in_scratch(spark), date(2021, 3, 9)) == {
        DAY: "held",
        NEXT_DAY: "held",
    }
    assert filled.read(MOBILITY_STAGING).count() == len(PINGS)


def test_compaction_skips_active_partition(spark, warehouse, run):
    table = warehouse.table(DISTINCT_PINGS)
    for batch_id in range(2):
        table.append_batch(
            make_dataframe(spark, PINGS[batch_id::2]).coalesce(1), batch_id
        )
    assert run("compact", "--before", NEXT_DAY) == 0
    assert [len(table.file_sizes(day)) for day in (DAY, NEXT_DAY)] == [1, 2]
    assert bag(table.read()) == bag(make_dataframe(spark, PINGS))
