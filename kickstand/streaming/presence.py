"""Vehicle availability sessions and inactivity alerts, tracked across day boundaries.

Both tables are partitioned by the day after which newer pings can no longer change a row. A micro-batch therefore
looks up its vehicles only in partitions from its oldest ping onward, usually just today's, and writes only changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kickstand.functions.clock import utc_day, utc_day_sql
from kickstand.operators.runs import merge_runs, slot_runs
from kickstand.operators.trips import DEFAULT_RULE
from kickstand.schemas import Schema, fields
from kickstand.session import cached
from kickstand.sources.warehouse import CHANGE_COLUMN, Table, Warehouse, build_changelog
from kickstand.streaming.live import StreamingJob, BatchScope

# Sentinel partition value for rows whose vehicle has not reappeared yet. It sorts after every date.
_OPEN = "open"
_RETURN_DAY_SQL = f"coalesce({utc_day_sql('back_time')}, '{_OPEN}')"

VISIBILITY_SESSIONS = Schema(
    "visibility_sessions",
    fields(
        sign="string",
        start_time="int",
        end_time="int",
        pings_num="bigint",
        min_energy="int",
    ),
    day=utc_day_sql("end_time"),
)
ACTIVE_SPELLS = Schema(
    "active_spells",
    fields(sign="string", start_time="int", end_time="int", back_time="int"),
    day=_RETURN_DAY_SQL,
)
SILENCE_ALERTS = Schema(
    "silence_alerts",
    fields(sign="string", last_seen="int", alert_time="bigint", back_time="int"),
    day=_RETURN_DAY_SQL,
)


def track_sessions(
    pings: DataFrame,
    warehouse: Warehouse,
    silence: int = DEFAULT_RULE.min_gap,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each vehicle's pings into periods of continuous activity. A late ping may merge two sessions."""
    job = StreamingJob(warehouse, "track_sessions", interval)
    table = job.table(VISIBILITY_SESSIONS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_nearby = (F.col("end_time") > F.col("earliest") - silence) & (
            F.col("start_time") < F.col("latest") + silence
        )
        old_sessions = _read_nearby_periods(batch, table, is_nearby, margin=silence)
        batch_runs = slot_runs(
            batch,
            ["sign"],
            silence,
            pings_num=F.count("*"),
            min_energy=F.min("energylevel"),
        )
        runs = _periods_to_runs(old_sessions).unionByName(batch_runs)
        merged_runs = merge_runs(
            runs,
            ["sign"],
            silence,
            pings_num=F.sum("pings_num"),
            min_energy=F.min("min_energy"),
        )
        job.commit(
            batch_id,
            (table, build_changelog(old_sessions, _runs_to_periods(merged_runs))),
        )

    return job.start(pings.select("sign", "time", "energylevel"), process_batch)


def track_silences(
    pings: DataFrame,
    warehouse: Warehouse,
    silence: int = DEFAULT_RULE.maintenance_threshold,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain an alert for every period of inactivity lasting at least `silence` seconds.

    The current time is the maximum event time across all pings, so an alert is raised without waiting for its vehicle
    to report. It is closed when the vehicle reappears, and retracted if a late ping puts the gap below the threshold.
    """
    job = StreamingJob(warehouse, "track_silences", interval)
    alerts_table = job.table(SILENCE_ALERTS)
    state_table = job.table(ACTIVE_SPELLS)
    alert_time = F.col("end_time").cast("bigint") + silence

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        old_periods = _read_nearby_periods(
            batch,
            state_table,
            F.col("back_time").isNull() | (F.col("back_time") >= F.col("earliest")),
        )
        runs = _periods_to_runs(old_periods.drop("back_time")).unionByName(
            slot_runs(batch, ["sign"], silence)
        )
        next_start_time = F.lead("start_time").over(
            Window.partitionBy("sign").orderBy("start_time")
        )
        new_periods = _runs_to_periods(merge_runs(runs, ["sign"], silence)).withColumn(
            "back_time", next_start_time
        )

        open_periods = state_table.read([_OPEN])
        event_times = open_periods.selectExpr("end_time", "end_time AS time").union(
            batch.selectExpr("NULL", "time")
        )
        previous_max_time, current_max_time = event_times.agg(
            F.max("end_time"), F.max("time")
        ).first()
        alert_candidates = open_periods.filter(
            alert_time > previous_max_time
        ).withColumn(CHANGE_COLUMN, F.lit(1))
        with cached(build_changelog(old_periods, new_periods)) as period_changes:
            timed_out_periods = period_changes.unionByName(alert_candidates).filter(
                alert_time <= current_max_time
            )
            alert_changes = timed_out_periods.withColumns(
                {"last_seen": F.col("end_time"), "alert_time": alert_time}
            )
            job.commit(
                batch_id, (alerts_table, alert_changes), (state_table, period_changes)
            )

    return job.start(pings.select("sign", "time"), process_batch)


def _read_nearby_periods(
    batch: DataFrame, table: Table, is_nearby: Column, margin: int = 0
) -> DataFrame:
    """Read the stored periods of the batch's vehicles that satisfy `is_nearby`.

    The predicate may reference `earliest` and `latest`, each vehicle's time bounds in the batch. Matching periods must
    not be stored under a day that ended more than `margin` seconds before the batch's oldest ping.
    """
    event_time = F.col("time").cast("bigint")
    scope = BatchScope(batch, ["sign"], day=utc_day(event_time - margin))
    stored_periods = table.read(
        table.days_from(min(scope.days)) if scope.days else [], scope.narrow
    )
    time_bounds = batch.groupBy("sign").agg(
        F.min(event_time).alias("earliest"), F.max(event_time).alias("latest")
    )
    return (
        stored_periods.join(time_bounds, "sign")
        .filter(is_nearby)
        .select(stored_periods.columns)
    )


def _periods_to_runs(periods: DataFrame) -> DataFrame:
    boundary_columns = {
        "first": F.struct(F.col("start_time").alias("time")),
        "last": F.struct(F.col("end_time").alias("time")),
    }
    return periods.withColumns(boundary_columns).drop("start_time", "end_time")


def _runs_to_periods(runs: DataFrame) -> DataFrame:
    return runs.withColumns(
        {"start_time": F.col("first.time"), "end_time": F.col("last.time")}
    ).drop("first", "last")
