"""Command-line interface. Commands exit with status 1 when a job reports a problem, so schedulers can detect it."""

from __future__ import annotations

import argparse
import dataclasses
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kickstand.catalog import QUERIES
from kickstand.operators.trips import DEFAULT_RULE, TripRule
from kickstand.plans.daily import STEPS, DailyRun, date_range, summarize_run
from kickstand.plans.gate import check_tables
from kickstand.plans.late import apply_late_batches
from kickstand.plans.loads import load_pings_with_quarantine
from kickstand.plans.publishing import ACCESS_POLICY, Publication, Role
from kickstand.plans.retention import HELD, archive_old_days
from kickstand.reports.stored import TRIP_REPORTS, compare_trips, run_trip_report
from kickstand.schemas import CORE_TABLES, MOBILITY_STAGING, MOBILITY_TRIPS, WEATHER
from kickstand.session import build_session
from kickstand.sources.dataset import TABLES
from kickstand.sources.delimited import (
    LINE_ENDINGS,
    PING_FORMAT,
    WEATHER_FORMAT,
    FileFormat,
)
from kickstand.sources.feed import stream_files
from kickstand.sources.landing import PING_PATH, WEATHER_PATH, Landing
from kickstand.sources.warehouse import TARGET_FILE_BYTES, Days, Warehouse
from kickstand.streaming import fleet, ingest, presence, trips
from kickstand.streaming.compaction import APPENDED_TABLES, compact_closed_days

_TABLES_BY_NAME = {table.name: table for table in CORE_TABLES}
_FORMATS = {"ping": PING_FORMAT, "weather": WEATHER_FORMAT}
_LIVE_JOBS = (
    "trips",
    "trips-aggregate",
    "fleet-windows",
    "vehicle-state",
    "sessions",
    "silences",
    "distinct-pings",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one, and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "until", None) and not (args.date and args.date <= args.until):
        parser.error("--until needs a --date that is not after it")
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kickstand").setLevel(logging.INFO)
    return (
        0
        if args.handler(spark or build_session(args.master, dict(args.conf)), args)
        else 1
    )


def build_parser() -> argparse.ArgumentParser:
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("--warehouse", required=True, help="folder of the tables")
    warehouse.add_argument(
        "--prefix", default="", help="text in front of the names of all six tables"
    )
    warehouse.add_argument(
        "--rename",
        type=_parse_table_rename,
        action="append",
        default=[],
        help="a table, as usual=other",
    )

    files = argparse.ArgumentParser(add_help=False)
    files.add_argument(
        "--landing", required=True, help="folder of the suppliers' files"
    )
    files.add_argument(
        "--ping-file",
        default=PING_PATH,
        help="name of a day's ping file in that folder: %(default)s",
    )
    files.add_argument(
        "--weather-file",
        default=WEATHER_PATH,
        help="name of the weather file in that folder",
    )
    for kind, defaults in _FORMATS.items():
        files.add_argument(
            f"--{kind}-separator",
            default=defaults.separator,
            help="between fields: %(default)s",
        )
        files.add_argument(
            f"--{kind}-header-lines",
            type=int,
            default=defaults.header_lines,
            help="to skip: %(default)s",
        )
        files.add_argument(f"--{kind}-line-end", choices=LINE_ENDINGS, default="lf")

    dates = argparse.ArgumentParser(add_help=False)
    dates.add_argument(
        "--date",
        required=True,
        type=date.fromisoformat,
        help="the date, or the first of a range",
    )
    dates.add_argument(
        "--until", type=date.fromisoformat, help="the last date of a range"
    )

    rule = argparse.ArgumentParser(add_help=False)
    rule.add_argument(
        "--maintenance-threshold",
        type=int,
        default=DEFAULT_RULE.maintenance_threshold,
        help="seconds",
    )
    rule.add_argument(
        "--charge-threshold",
        type=float,
        default=DEFAULT_RULE.charge_threshold,
        help="battery points",
    )
    rule.add_argument(
        "--min-gap", type=int, default=DEFAULT_RULE.min_gap, help="seconds"
    )
    rule.add_argument(
        "--min-move", type=float, default=DEFAULT_RULE.min_move, help="degrees"
    )
    rule.add_argument(
        "--normalize-energy",
        action="store_true",
        help="scale energy to each day's highest reading",
    )

    date_filter = argparse.ArgumentParser(add_help=False)
    date_filter.add_argument(
        "--date",
        type=date.fromisoformat,
        help="read only this date, or a range from it",
    )
    date_filter.add_argument(
        "--until", type=date.fromisoformat, help="the last date of that range"
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )

    parser = argparse.ArgumentParser(
        prog="kickstand", description="Trip analytics for shared-vehicle fleets."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit has not set one"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as key=value",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        return command

    run = add_command("run", _run, files, dates, warehouse, rule)
    run.add_argument(
        "--step",
        choices=STEPS,
        action="append",
        help="run only this step; may be repeated",
    )
    run.add_argument("--retries", type=int, default=DailyRun.retries)
    restart = run.add_mutually_exclusive_group()
    restart.add_argument(
        "--run-id",
        help="keep a journal under this id, and resume from it if there is one",
    )
    restart.add_argument(
        "--truncate",
        action="store_true",
        help="empty the whole staging table before loading",
    )

    add_command("load-leniently", _load_with_quarantine, files, dates, warehouse)
    add_command("merge-late", _merge_late_pings, warehouse, rule).add_argument(
        "messages", help="Parquet table of late messages"
    )
    add_command("gate", _check_tables_not_empty, warehouse, date_filter).add_argument(
        "--table", choices=_TABLES_BY_NAME, action="append"
    )

    live = add_command("live", _run_streaming_job, warehouse, rule)
    live.add_argument("job", choices=_LIVE_JOBS)
    live.add_argument(
        "--feed", required=True, help="folder in which Parquet files of pings arrive"
    )
    live.add_argument(
        "--interval", help='such as "2 minutes"; without it the job catches up and ends'
    )
    live.add_argument("--files-per-batch", type=int, default=1000)

    compact = add_command("compact", _compact, warehouse)
    compact.add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="the first date that is still open",
    )
    compact.add_argument(
        "--table", choices=[table.name for table in APPENDED_TABLES], action="append"
    )
    compact.add_argument("--file-bytes", type=int, default=TARGET_FILE_BYTES)

    archive = add_command("archive", _archive, warehouse, rule)
    archive.add_argument(
        "--keep-from",
        required=True,
        type=date.fromisoformat,
        help="the first date to keep",
    )
    archive.add_argument("--to", required=True, help="folder of the archive")

    publish = add_command("publish", _publish, warehouse, date_filter)
    publish.add_argument("--to", required=True, help="folder of the published trips")
    publish.add_argument(
        "--policy",
        type=_load_access_policy,
        default=ACCESS_POLICY,
        help="JSON file with a list of roles",
    )

    add_command("report", _report, warehouse, dates, output).add_argument(
        "name", choices=TRIP_REPORTS
    )
    add_command("compare", _compare, warehouse, date_filter, output).add_argument(
        "trial", help="name of the other trip table"
    )
    add_command("sql", _sql, warehouse, date_filter, output).add_argument("statement")

    query = add_command("query", _query, output)
    query.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of the names that `list` prints",
    )
    query.add_argument("--data", required=True, help="folder of a data set")

    subparsers.add_parser("list", help="List the queries.")
    return parser


def _run(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load the files for a date or date range, then build and validate all tables."""
    warehouse = _build_warehouse(spark, args)
    formats = {f"{kind}_format": _format(args, kind) for kind in _FORMATS}
    daily_run = DailyRun(
        _build_landing(spark, args),
        warehouse,
        _build_trip_rule(args),
        args.truncate,
        args.retries,
        **formats,
    )
    report = daily_run.run(_get_dates(args), args.step or STEPS, args.run_id)
    summarize_run(report, warehouse).orderBy("dd").show(len(report.days))
    return not report.problems


def _load_with_quarantine(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load valid lines from the ping files into staging and quarantine invalid ones."""
    days = _get_dates(args)
    file_format = _format(args, "ping")
    counts_by_day = load_pings_with_quarantine(
        _build_landing(spark, args), _build_warehouse(spark, args), days, file_format
    )
    for day, counts in counts_by_day.items():
        print(
            f"{day}: {counts.lines - counts.bad_lines} lines loaded, {counts.bad_lines} in quarantine"
        )
    return len(counts_by_day) == len(days)


def _merge_late_pings(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Merge late-arriving pings and refresh the affected days."""
    messages = spark.read.schema(TABLES["late_pings"]).parquet(args.messages)
    apply_late_batches(messages, _build_warehouse(spark, args), _build_trip_rule(args))
    return True


def _check_tables_not_empty(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Check that the given tables (all six by default) are not empty."""
    tables = [_TABLES_BY_NAME[name] for name in args.table or _TABLES_BY_NAME]
    return (
        check_tables(
            _build_warehouse(spark, args), tables, _get_optional_dates(args)
        ).problem
        is None
    )


def _run_streaming_job(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a streaming job that updates a table from the ping feed."""
    warehouse = _build_warehouse(spark, args)
    pings = stream_files(spark, args.feed, MOBILITY_STAGING.ddl, args.files_per_batch)
    match args.job:
        case "trips":
            query = trips.track_trips(
                pings, warehouse, _build_trip_rule(args), args.interval
            )
        case "trips-aggregate":
            query = trips.track_trips_aggregate(
                pings,
                warehouse.read(WEATHER),
                warehouse,
                _build_trip_rule(args),
                args.interval,
            )
        case "fleet-windows":
            query = fleet.track_fleet_windows(pings, warehouse, args.interval)
        case "vehicle-state":
            query = fleet.track_vehicle_state(pings, warehouse, args.interval)
        case "sessions":
            query = presence.track_sessions(
                pings, warehouse, args.min_gap, args.interval
            )
        case "silences":
            query = presence.track_silences(
                pings, warehouse, args.maintenance_threshold, args.interval
            )
        case _:
            query = ingest.deduplicate_pings(
                pings, warehouse=warehouse, interval=args.interval
            )
    query.awaitTermination()
    return True


def _compact(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Compact the small files left by streaming jobs in closed date partitions."""
    tables = [
        table for table in APPENDED_TABLES if not args.table or table.name in args.table
    ]
    compaction_stats = compact_closed_days(
        _build_warehouse(spark, args), tables, args.before, args.file_bytes
    )
    compaction_stats.groupBy("table_name").sum("files_before", "files_after").show()
    return True


def _archive(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Move old staging partitions to an archive once their trips are safely stored."""
    actions = archive_old_days(
        _build_warehouse(spark, args),
        Warehouse(spark, args.to),
        args.keep_from,
        _build_trip_rule(args),
    )
    for day, action in sorted(actions.items()):
        print(f"{day}: {action}")
    return HELD not in actions.values()


def _publish(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish the stored trips separately for each audience, applying its role's access policy."""
    Publication(spark, args.to).publish(
        _build_warehouse(spark, args).read(MOBILITY_TRIPS),
        args.policy,
        _get_optional_dates(args),
    )
    return True


def _report(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a report on the stored trips for a date or date range."""
    return _output_result(
        run_trip_report(
            args.name, _build_warehouse(spark, args), args.date, args.until
        ),
        args,
    )


def _compare(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Compare trip counts by type between the trip table and another table in the same warehouse."""
    trial_warehouse = Warehouse(
        spark, args.warehouse, {MOBILITY_TRIPS.name: args.trial}
    )
    trip_dfs = (
        warehouse.read(MOBILITY_TRIPS, _get_optional_dates(args))
        for warehouse in (_build_warehouse(spark, args), trial_warehouse)
    )
    return _output_result(compare_trips(*trip_dfs), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a job, report or model on a dataset."""
    return _output_result(QUERIES[args.name](spark, args.data), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a Spark SQL statement over the six tables."""
    _build_warehouse(spark, args).create_views(days=_get_optional_dates(args))
    return _output_result(spark.sql(args.statement), args)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form key=value")
    return key, value


def _parse_table_rename(text: str) -> tuple[str, str]:
    default_name, new_name = _parse_setting(text)
    if default_name not in _TABLES_BY_NAME:
        raise argparse.ArgumentTypeError(
            f"{default_name!r} is none of {', '.join(_TABLES_BY_NAME)}"
        )
    return default_name, new_name


def _load_access_policy(path: str) -> list[Role]:
    return [Role(**role) for role in json.loads(Path(path).read_text(encoding="utf-8"))]


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        args.warehouse,
        {name: args.prefix + name for name in _TABLES_BY_NAME} | dict(args.rename),
    )


def _format(args: argparse.Namespace, kind: str) -> FileFormat:
    options = {
        name: getattr(args, f"{kind}_{name}") for name in ("separator", "header_lines")
    }
    return dataclasses.replace(
        _FORMATS[kind],
        line_end=LINE_ENDINGS[getattr(args, f"{kind}_line_end")],
        **options,
    )


def _build_landing(spark: SparkSession, args: argparse.Namespace) -> Landing:
    return Landing(spark, args.landing, args.ping_file, args.weather_file)


def _get_dates(args: argparse.Namespace) -> list[str]:
    return date_range(args.date, args.until or args.date)


def _get_optional_dates(args: argparse.Namespace) -> Days:
    return _get_dates(args) if args.date else None


def _build_trip_rule(args: argparse.Namespace) -> TripRule:
    return TripRule(
        **{
            field.name: getattr(args, field.name)
            for field in dataclasses.fields(TripRule)
        }
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> bool:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
    return True
