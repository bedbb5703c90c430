"""Test partition overwrites, full table overwrites and recovery from failed writes."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kickstand.plans.gate import EmptyTableError, check_tables
from kickstand.plans.tables import REFUSE_DAY, REPORT, DayValidationResult, store_trips
from kickstand.schemas import MOBILITY_STAGING, MOBILITY_TRIPS, WEATHER
from kickstand.sources.folder import Folder
from kickstand.sources.handover import RETIRED, CommitProtocol
from kickstand.sources.warehouse import Warehouse, build_changelog
from tests.awkward import EDGE_CASE_DAYS
from tests.support import DAY, bag, make_dataframe, killed_at, get_parquet_mtimes, ping

NEXT_DAY = "2021-03-02"

# Every point at which a write can crash, as (Folder method, call number, whether the write is committed).
CRASH_POINTS = {
    "before the note": ("write_note", 1, False),
    "before clearing": ("delete", 1, True),
    "amid clearing": ("delete", 2, True),
    "after clearing": ("write_note", 2, True),
    "amid moving": ("move", 2, True),
    "before the last note": ("write_note", 3, True),
}


@pytest.fixture
def staging(spark, warehouse):
    table = warehouse.table(MOBILITY_STAGING)
    table.replace(make_dataframe(spark, [ping(0), ping(0), ping(86_400)]))
    return table


def test_missing_table_reads_as_empty_with_schema(warehouse):
    trips = warehouse.read(MOBILITY_TRIPS)
    assert trips.dtypes == [(field.name, field.type) for field in MOBILITY_TRIPS.fields]
    assert trips.isEmpty()


def test_partition_overwrite_preserves_files_in_other_partitions(spark, staging):
    next_day_files = staging.read([NEXT_DAY]).inputFiles()
    for _ in range(2):
        staging.replace(make_dataframe(spark, [ping(sign="B")]), [DAY])
    assert bag(staging.read(), "dd", "sign") == {(DAY, "B"): 1, (NEXT_DAY, "A"): 1}
    assert staging.read([NEXT_DAY]).inputFiles() == next_day_files


def test_overwrite_with_empty_dataframe_clears_partition(spark, staging):
    staging.replace(make_dataframe(spark, []), [DAY])
    assert bag(staging.read(), "dd") == {(NEXT_DAY,): 1}


def test_read_by_day_prunes_other_partitions(staging):
    assert all(f"day={DAY}" in file for file in staging.read([DAY]).inputFiles())


def test_full_overwrite_and_truncate_remove_existing_rows(spark, staging):
    staging.replace(make_dataframe(spark, [ping(sign="B")]))
    assert bag(staging.read(), "dd", "sign") == {(DAY, "B"): 1}
    staging.truncate()
    assert staging.read().isEmpty()


def test_failed_write_preserves_existing_partition(spark, staging):
    df = make_dataframe(spark, [ping(sign="B"), ping(sign="C")]).repartition(2)
    with pytest.raises(Exception, match="lost"):
        staging.replace(
            df.withColumn("code", F.when(F.col("sign") == "C", F.raise_error("lost"))),
            [DAY],
        )
    assert bag(staging.read([DAY]), "sign") == {("A",): 2}


def test_day_partition_accepts_arbitrary_strings(spark, warehouse):
    table = warehouse.table(MOBILITY_STAGING)
    table.replace(make_dataframe(spark, [ping(dd=day) for day in EDGE_CASE_DAYS]))
    table.replace(make_dataframe(spark, []), EDGE_CASE_DAYS[:2])
    assert set(bag(table.read(), "dd")) == {(day,) for day in EDGE_CASE_DAYS[2:]}


def test_write_resolves_columns_by_name(spark, staging):
    df = make_dataframe(spark, [ping()])
    staging.replace(df.select(F.lit(1).alias("extra"), *reversed(df.columns)))
    assert bag(staging.read()) == bag(df)
    with pytest.raises(AnalysisException):
        staging.replace(df.drop("code"))


def test_violation_policy_reports_or_rejects_invalid_day(spark, warehouse):
    pings = make_dataframe(
        spark,
        [
            ping(0),
            ping(600, lat=49.0),
            ping(900, category=None),
            ping(86_400),
            ping(87_000, lat=49.0),
        ],
    )
    expected = {
        DAY: DayValidationResult(rows=2, violating=1),
        NEXT_DAY: DayValidationResult(rows=1, violating=0),
    }
    assert store_trips(pings, warehouse, on_violation=REPORT) == expected
    assert bag(warehouse.read(MOBILITY_TRIPS), "dd") == {(DAY,): 2, (NEXT_DAY,): 1}
    assert store_trips(pings, warehouse, on_violation=REFUSE_DAY) == expected
    assert bag(warehouse.read(MOBILITY_TRIPS), "dd") == {(NEXT_DAY,): 1}


def test_check_tables_reports_first_empty_table(warehouse, staging):
    check_tables(warehouse, [MOBILITY_STAGING]).require()
    result = check_tables(warehouse, [MOBILITY_STAGING, WEATHER, MOBILITY_TRIPS])
    assert result.counts == {"mobility_staging": 3, "weather": 0, "mobility_trips": 0}
    with pytest.raises(EmptyTableError, match="weather is absent or empty"):
        result.require()


@pytest.mark.parametrize("moment", CRASH_POINTS)
def test_interrupted_write_is_atomic(spark, staging, moment):
    method_name, call_number, is_committed = CRASH_POINTS[moment]
    original_rows = bag(staging.read())
    new_df = make_dataframe(spark, [ping(sign="B"), ping(2 * 86_400)])
    with killed_at(Folder, method_name, call_number):
        staging.replace(new_df, [DAY, NEXT_DAY])
    expected = bag(new_df) if is_committed else original_rows
    assert bag(staging.read()) == expected

    staging.replace(make_dataframe(spark, []), ["another day"])
    assert bag(spark.read.parquet(staging.folder.path).drop("day")) == expected
    assert not any(
        file.startswith("_") for file in get_parquet_mtimes(staging.folder.path)
    )


def test_files_from_other_processes_are_retired_instead_of_deleted(
    spark, staging, monkeypatch
):
    # Simulate a partial file left by a task when the application crashes. The content is dummy data.
    partial_file = Path(
        staging.folder.path,
        f"_replace/killed/_temporary/0/task/day={DAY}/part-0.parquet",
    )
    partial_file.parent.mkdir(parents=True)
    partial_file.write_bytes(b"PAR1")
    other_process_files = set(get_parquet_mtimes(staging.folder.path))
    monkeypatch.setattr("kickstand.sources.handover._OWN_WRITES", set())
    for sign in "BC":
        staging.replace(make_dataframe(spark, [ping(sign=sign)]))

    assert (
        bag(staging.read(), "sign")
        == bag(spark.read.parquet(staging.folder.path), "sign")
        == {("C",): 1}
    )
    assert {
        file.partition("/")[2]
        for file in get_parquet_mtimes(staging.folder.path_of(RETIRED))
    } == other_process_files
    assert len(get_parquet_mtimes(staging.folder.path)) == len(other_process_files) + 1


@pytest.mark.parametrize("kept_bytes", [0, 9])
def test_truncated_metadata_file_falls_back_to_previous_version(
    spark, tmp_path, kept_bytes
):
    folder = Folder(spark, str(tmp_path))
    folder.write_note("days", [DAY])
    for _ in range(2):
        folder.write_note("days", [DAY, NEXT_DAY])
        (latest_file,) = (
            file for file in tmp_path.glob("days*") if NEXT_DAY in file.read_text()
        )
        latest_file.write_bytes(latest_file.read_bytes()[:kept_bytes])
        assert folder.read_note("days") == [DAY]


@pytest.mark.parametrize("moment", CRASH_POINTS)
def test_interrupted_compaction_preserves_rows_and_batch_idempotency(
    spark, warehouse, moment
):
    table = warehouse.table(MOBILITY_STAGING)
    df = make_dataframe(spark, [ping(0), ping(86_400)])
    for batch_id in range(2):
        table.append_batch(df, batch_id)
    with killed_at(Folder, *CRASH_POINTS[moment][:2]):
        table.compact([DAY, NEXT_DAY])
    for batch_id in (1, 2):
        table.append_batch(df, batch_id)
    assert bag(table.read(), "dd") == {(DAY,): 3, (NEXT_DAY,): 3}

    table.compact([DAY, NEXT_DAY])
    assert bag(table.read(), "dd") == {(DAY,): 3, (NEXT_DAY,): 3}
    assert len(get_parquet_mtimes(table.folder.path)) == 2


def test_compaction_uses_target_file_size_and_preserves_concurrent_appends(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(MOBILITY_STAGING)
    df = make_dataframe(spark, list(map(ping, range(50))))
    original_publish = CommitProtocol.publish
    table.append_batch(df, 0)

    def append_then_publish(protocol, outdated=(), **metadata):
        if outdated:
            table.append_batch(df.coalesce(1), 1)
        original_publish(protocol, outdated, **metadata)

    monkeypatch.setattr(CommitProtocol, "publish", append_then_publish)
    table.compact([DAY], file_bytes=sum(table.file_sizes(DAY)) // 3 + 1)
    assert (len(table.file_sizes(DAY)), bag(table.read())) == (3 + 1, bag(df.union(df)))
    with pytest.raises(ValueError, match="past batch 0"):
        table.append_batch(df, 0)


def test_changelog_yields_same_rows_before_and_after_compaction(spark, warehouse):
    table = warehouse.table(MOBILITY_STAGING)
    for batch_id, signs in enumerate(["AB", "BC", "CA"]):
        table.append_batch(
            build_changelog(
                table.read(), make_dataframe(spark, [ping(sign=sign) for sign in signs])
            ),
            batch_id,
        )
    assert bag(table.read(), "sign") == {("A",): 1, ("C",): 1}
    table.compact([DAY])
    assert (
        bag(spark.read.parquet(table.folder.path), "sign")
        == bag(table.read(), "sign")
        == {("A",): 1, ("C",): 1}
    )


def test_read_between_prunes_partitions_and_includes_non_date_values_in_range(
    spark, warehouse
):
    table = warehouse.table(MOBILITY_STAGING)
    days = ["2021-02-28", DAY, "2021-03-01 B", NEXT_DAY, "2021-03-03", "Z"]
    table.replace(make_dataframe(spark, [ping(dd=day) for day in days]))
    result_df = table.read_between(DAY, NEXT_DAY)
    assert sorted(row.dd for row in result_df.collect()) == days[1:4]
    assert not any(
        "2021-02-28" in file or "2021-03-03" in file for file in result_df.inputFiles()
    )


@pytest.mark.parametrize("name", ["", "..", "a/b", "_journal", "weather"])
def test_rejects_unsafe_or_conflicting_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="name"):
        Warehouse(spark, str(tmp_path), {"mobility_trips": name})
