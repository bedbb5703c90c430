"""Daily pipeline that builds six tables from supplier files for a single date or a date range.

Each step processes all dates in the same Spark jobs, so a backfill needs no more jobs than a single day.
Every step processes days independently, so the output matches that of single-date runs in any order.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.operators.frames import union_all
from kickstand.operators.trips import DEFAULT_RULE, TripRule
from kickstand.plans import loads, tables
from kickstand.plans.gate import GateResult, check_tables
from kickstand.plans.outcome import FAILED, OK, SKIPPED, Failure, Failures
from kickstand.plans.tables import REFUSE_DAY, DayValidationResult
from kickstand.schemas import (
    BASE_AGGREGATE,
    MOBILITY_STAGING,
    MOBILITY_TRIPS,
    TRIPS_AGGREGATE,
    WEATHER,
    WEATHER_STAGING,
)
from kickstand.session import run_concurrently
from kickstand.sources.delimited import PING_FORMAT, WEATHER_FORMAT, FileFormat
from kickstand.sources.landing import Landing
from kickstand.sources.literal import create_literal_df
from kickstand.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each layer maps its steps to their upstream dependencies. Steps in the same layer run concurrently.
LAYERS = (
    {"load_pings": (), "load_weather": ()},
    {
        "calculate_trips": ("load_pings",),
        "aggregate_base": ("load_pings",),
        "transform_weather": ("load_weather",),
    },
    {"aggregate_trips": ("calculate_trips", "transform_weather")},
)
TARGET_TABLES = {
    "load_pings": MOBILITY_STAGING,
    "load_weather": WEATHER_STAGING,
    "calculate_trips": MOBILITY_TRIPS,
    "aggregate_base": BASE_AGGREGATE,
    "transform_weather": WEATHER,
    "aggregate_trips": TRIPS_AGGREGATE,
}
QUALITY_GATE_STEP = "quality_gate"
STEPS = (*(step for layer in LAYERS for step in layer), QUALITY_GATE_STEP)


def date_range(start_date: date, end_date: date) -> list[str]:
    """Return the ISO date strings from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The last date, {end_date}, is before the first, {start_date}."
        )
    return [
        (start_date + timedelta(days=offset)).isoformat()
        for offset in range((end_date - start_date).days + 1)
    ]


@dataclass
class RunReport:
    """Failed and skipped days for each step of a run, plus the quality gate result.

    `tables` maps steps to target tables. `stale` lists the days where a skipped step left rows from an earlier run.
    """

    days: Sequence[str]
    tables: dict[str, str]
    failures: dict[str, Failures] = field(default_factory=dict)
    stale: dict[str, list[str]] = field(default_factory=dict)
    gate: GateResult | None = None

    def status(self, day: str) -> str:
        """Return `missing` or `refused` for a ping file problem, `failed` for any other failure, otherwise `ok`."""
        if load_failure := self.failures.get("load_pings", {}).get(day):
            return load_failure.status
        return (
            FAILED
            if any(day in failures for failures in self.failures.values())
            else OK
        )

    @property
    def problems(self) -> list[str]:
        """One error message per problem. Empty if the run succeeded."""
        problems = [
            f"{step} failed for {day}: {failure.reason} (table {self.tables[step]})"
            for step, failures in self.failures.items()
            for day, failure in sorted(failures.items())
            if failure.status != SKIPPED
        ]
        problems += [
            f"{self.tables[step]} is stale for {day}: it keeps earlier rows, as {self.failures[step][day].reason}"
            for step, days in self.stale.items()
            for day in days
        ]
        if self.gate and self.gate.problem:
            problems.append(self.gate.problem)
        return problems


@dataclass(frozen=True)
class DailyRun:
    """Runs the pipeline from a landing folder into a warehouse.

    When a step fails for a day, that partition of its table is left empty and downstream steps skip the day.
    A step that raises is retried up to `retries` times, `retry_delay` seconds apart. With `truncate`, the whole
    staging table is truncated before loading. The warehouse may override the names of the six tables.
    """

    landing: Landing
    warehouse: Warehouse
    rule: TripRule = DEFAULT_RULE
    truncate: bool = False
    retries: int = 2
    retry_delay: float = 15
    ping_format: FileFormat = PING_FORMAT
    weather_format: FileFormat = WEATHER_FORMAT

    def run_date(self, day: date, step: str | None = None) -> RunReport:
        """Run all steps, or only `step`, for a single date."""
        return self.run([day.isoformat()], STEPS if step is None else [step])

    def backfill(
        self, start_date: date, end_date: date, run_id: str | None = None
    ) -> RunReport:
        """Run all steps for a date range, leaving other dates unchanged."""
        return self.run(date_range(start_date, end_date), run_id=run_id)

    def run(
        self,
        days: Sequence[str],
        steps: Collection[str] = STEPS,
        run_id: str | None = None,
    ) -> RunReport:
        """Run the given steps for the given days.

        With a `run_id`, each step's completed days are recorded in a journal in the warehouse. Resuming an
        interrupted run with the same ID skips completed work, and unfinished steps discard their partial output.
        """
        if unknown_steps := set(steps) - set(STEPS):
            raise ValueError(
                f"Unknown steps {sorted(unknown_steps)}; choose from {STEPS}."
            )
        if run_id and self.truncate:
            raise ValueError(
                "A run that truncates cannot be resumed, as it would drop the days it had loaded."
            )

        report = RunReport(
            days,
            {
                step: self.warehouse.name_of(table)
                for step, table in TARGET_TABLES.items()
            },
        )
        for layer in LAYERS:
            selected_steps = [step for step in layer if step in steps]
            tasks = (
                partial(self._run_step, step, layer[step], report, run_id)
                for step in selected_steps
            )
            report.failures.update(
                zip(selected_steps, run_concurrently(self.warehouse.spark, *tasks))
            )
        report.stale = {
            step: self._stale_days(step, failures)
            for step, failures in report.failures.items()
        }
        for problem in report.problems:
            log.error("%s", problem)
        if QUALITY_GATE_STEP in steps:
            report.gate = check_tables(self.warehouse)
        return report

    def load_pings(self, days: Sequence[str]) -> Failures:
        return loads.load_pings(
            self.landing, self.warehouse, days, self.truncate, self.ping_format
        )

    def load_weather(self, days: Sequence[str]) -> Failures:
        failure = loads.load_weather(self.landing, self.warehouse, self.weather_format)
        return dict.fromkeys(days, failure) if failure else {}

    def calculate_trips(self, days: Sequence[str]) -> Failures:
        pings = self.warehouse.read(MOBILITY_STAGING, days)
        return _get_constraint_failures(
            tables.store_trips(pings, self.warehouse, days, self.rule, REFUSE_DAY)
        )

    def aggregate_base(self, days: Sequence[str]) -> Failures:
        pings = self.warehouse.read(MOBILITY_STAGING, days)
        return _get_constraint_failures(
            tables.store_base_aggregate(pings, self.warehouse, days, REFUSE_DAY)
        )

    def transform_weather(self, days: Sequence[str]) -> Failures:
        tables.store_weather(self.warehouse.read(WEATHER_STAGING), self.warehouse)
        return {}

    def aggregate_trips(self, days: Sequence[str]) -> Failures:
        trips = self.warehouse.read(MOBILITY_TRIPS, days)
        weather = self.warehouse.read(WEATHER)
        return _get_constraint_failures(
            tables.store_trips_aggregate(
                trips, weather, self.warehouse, days, REFUSE_DAY
            )
        )

    def _run_step(
        self,
        step: str,
        upstream_steps: Sequence[str],
        report: RunReport,
        run_id: str | None,
    ) -> Failures:
        failures = {
            day: Failure(SKIPPED, f"{upstream_step} did not complete")
            for upstream_step in upstream_steps
            for day in report.failures.get(upstream_step, {})
        }
        journal_path = (
            f"_journal/run-{quote(run_id, safe='')}/{report.tables[step]}.json"
            if run_id
            else None
        )
        completed = (
            self.warehouse.folder.read_note(journal_path, []) if journal_path else []
        )
        if pending := [
            day for day in report.days if day not in failures and day not in completed
        ]:
            failures.update(self._attempt(step, pending, self.retries))
            if journal_path:
                self.warehouse.folder.write_note(
                    journal_path,
                    completed + [day for day in pending if day not in failures],
                )
        return failures

    def _stale_days(self, step: str, failures: Failures) -> list[str]:
        table = self.warehouse.table(TARGET_TABLES[step])
        return sorted(
            day
            for day, failure in failures.items()
            if failure.status == SKIPPED and table.has_day(day)
        )

    def _attempt(self, step: str, days: Sequence[str], retries_left: int) -> Failures:
        """Run a step with retries. If a multi-day batch still raises, bisect it to isolate the failing days."""
        try:
            return getattr(self, step)(days)
        except Exception as error:
            log.warning(
                "%s raised an error for %s", step, ", ".join(days), exc_info=True
            )
            failure = Failure(
                FAILED, f"{type(error).__name__}: {error}".splitlines()[0]
            )
        if retries_left:
            time.sleep(self.retry_delay)
            return self._attempt(step, days, retries_left - 1)
        if len(days) == 1 or self.truncate:
            return dict.fromkeys(days, failure)
        midpoint = len(days) // 2
        return self._attempt(step, days[:midpoint], 0) | self._attempt(
            step, days[midpoint:], 0
        )


def summarize_run(report: RunReport, warehouse: Warehouse) -> DataFrame:
    """Return each day's run status and its current row counts in the four daily tables."""
    one = F.lit(1)
    metrics_by_table = {
        MOBILITY_STAGING: {"staging_rows": one},
        MOBILITY_TRIPS: {"trip_rows": one},
        BASE_AGGREGATE: {"base_rows": one},
        TRIPS_AGGREGATE: {"aggregate_rows": one, "trips_num": F.col("trips_num")},
    }
    metrics_df = union_all(
        warehouse.read(table, report.days).withColumns(metrics).select("dd", *metrics)
        for table, metrics in metrics_by_table.items()
    )
    totals = metrics_df.groupBy("dd").agg(
        *(F.sum(name).alias(name) for name in metrics_df.columns[1:])
    )
    statuses = [(day, report.status(day)) for day in report.days]
    return (
        create_literal_df(warehouse.spark, statuses, "dd string, status string")
        .join(totals, "dd", "left")
        .fillna(0)
    )


def _get_constraint_failures(
    validation_results: dict[str, DayValidationResult],
) -> Failures:
    return {
        day: Failure(
            FAILED, f"{result.violating} of {result.rows} rows break the table's limits"
        )
        for day, result in validation_results.items()
        if result.violating
    }
