"""Tests that full-table ping jobs sort, shuffle and rewrite only the necessary rows. All fleet data is synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from itertools import product

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.texts import pack_texts_sql, unpack_text_sql
from kickstand.operators.corrections import apply_corrections, winning_pings
from kickstand.operators.crowds import join_salted
from kickstand.operators.sieve import BloomFilter, count_duplicates
from kickstand.operators.spatial import join_recent_nearby
from kickstand.operators.trips import calculate_trips, build_ping_runs
from kickstand.plans import late, retention, tables
from kickstand.schemas import MOBILITY_STAGING, WEATHER_STAGING
from kickstand.session import materialize
from kickstand.sources.feed import stream_files
from kickstand.sources.folder import Folder
from kickstand.sources.handover import RETIRED
from kickstand.sources.warehouse import Warehouse, create_empty_df
from kickstand.streaming.ingest import DISTINCT_PINGS, deduplicate_pings
from tests.support import (
    DAY,
    MIDNIGHT_EPOCH_SECONDS,
    bag,
    make_dataframe,
    killed_at,
    ping,
)

NUM_PINGS = 20_000


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def warehouse(session, tmp_path):
    return Warehouse(session, str(tmp_path / "warehouse"))


@pytest.fixture
def pings(session) -> DataFrame:
    """Generate pings at two-minute intervals for 200 stationary vehicles spaced a kilometre apart."""
    column_exprs = {
        "sign": "string(id % 200)",
        "lat": "48D + id % 200 / 100",
        "time": f"int({MIDNIGHT_EPOCH_SECONDS} + id DIV 200 * 120)",
    }
    columns = (
        (
            F.expr(column_exprs[field.name]).alias(field.name)
            if field.name in column_exprs
            else F.lit(ping()[field.name]).cast(field.type).alias(field.name)
        )
        for field in MOBILITY_STAGING.fields
    )
    return materialize(
        session.range(NUM_PINGS, numPartitions=2).select(*columns), "fleet"
    )


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the summed metrics of the Spark stages run in the block."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    metrics = Counter()

    def get_latest_stage_id() -> int:
        context.listenerBus().waitUntilEmpty()
        return max(
            tracker.getJobInfo(
                context.statusStore().jobsList(None).head().jobId()
            ).stageIds
        )

    previous_stage_id = get_latest_stage_id()
    yield metrics
    for stage_id in filter(
        tracker.getStageInfo, range(previous_stage_id + 1, get_latest_stage_id() + 1)
    ):
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            shuffled_rows=stage.shuffleWriteRecords(),
            written_rows=stage.outputRecords(),
            memory=stage.peakExecutionMemory(),
            rows_held_and_written=(
                stage.outputRecords() if stage.peakExecutionMemory() else 0
            ),
            shuffled_bytes=stage.shuffleWriteBytes(),
        )


def make_correction_messages(pings: DataFrame, num_batches: int) -> DataFrame:
    """Build one correction message per day, each updating the battery level of a different ping of vehicle 0."""
    target_pings = pings.filter(
        f"sign = '0' AND time < {MIDNIGHT_EPOCH_SECONDS + 120 * num_batches}"
    )
    received_at = F.timestamp_seconds(
        MIDNIGHT_EPOCH_SECONDS + (F.col("time") - MIDNIGHT_EPOCH_SECONDS) * 720
    )
    return target_pings.withColumns(
        {
            "energylevel": F.lit(7),
            "message_id": F.col("time"),
            "received_at": received_at,
        }
    )


@pytest.mark.parametrize(
    ("limit", "most_passing"), [(500_000, 1_100), (3, 20_000), (0, 20_000)]
)
def test_bloom_filter_split_preserves_rows_at_any_size(
    session, monkeypatch, limit, most_passing
):
    monkeypatch.setattr("kickstand.operators.crowds.BROADCAST_ROWS", limit)
    matched, unmatched = map(
        bag,
        BloomFilter(session.range(1_000), F.xxhash64("id")).split(
            session.range(20_000)
        ),
    )
    assert matched + unmatched == bag(session.range(20_000))
    assert matched >= bag(session.range(1_000)) and len(matched) <= most_passing


def test_multiple_late_batches_rewrite_partition_once(session, warehouse, pings):
    tables.build_warehouse(pings, create_empty_df(session, WEATHER_STAGING), warehouse)
    messages = make_correction_messages(pings, 3)
    staging = warehouse.table(MOBILITY_STAGING)
    with measured(session) as metrics:
        late.apply_late_batches(messages, warehouse)
    assert NUM_PINGS <= metrics["written_rows"] < 1.1 * NUM_PINGS
    assert bag(staging.read()) == bag(apply_corrections(pings, winning_pings(messages)))
    assert not staging.folder.exists(RETIRED)


@pytest.mark.parametrize(
    ("step", "energy"), [("write_note", 51), ("delete", 52), ("move", 52)]
)
def test_interrupted_revision_of_open_files_does_not_lose_or_duplicate_rows(
    session, warehouse, step, energy
):
    staging = warehouse.table(MOBILITY_STAGING)
    staging.replace(make_dataframe(session, [ping(sign="A"), ping(sign="B")]))

    def increment_energy_level(open_files):
        return staging.revise(
            [DAY],
            lambda df: (df.filter("sign = 'A'"), df.filter("sign != 'A'")),
            lambda df: df.withColumn("energylevel", F.col("energylevel") + 1),
            open_files,
        )

    open_files = increment_energy_level({})
    with killed_at(Folder, step):
        increment_energy_level(open_files)
    assert bag(staging.read(), "sign", "energylevel") == {
        ("A", energy): 1,
        ("B", 50): 1,
    }
    assert bag(staging.recover().read(), "sign", "energylevel") == {
        ("A", energy): 1,
        ("B", 50): 1,
    }


def test_multi_partition_write_avoids_sort(session, warehouse, pings):
    multi_day_pings = pings.withColumn(
        "dd", F.expr("concat('2021-03-0', int(sign) % 9 + 1)")
    )
    with measured(session) as metrics:
        warehouse.table(MOBILITY_STAGING).replace(multi_day_pings)
    assert (metrics["written_rows"], metrics["shuffled_rows"], metrics["memory"]) == (
        NUM_PINGS,
        0,
        0,
    )
    assert bag(warehouse.read(MOBILITY_STAGING, [DAY])) == bag(
        multi_day_pings.filter(F.col("dd") == DAY)
    )
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_task_writes_all_partitions_beyond_concurrent_writer_limit(session, warehouse):
    df = make_dataframe(
        session, [ping(86_400 * day) for day in range(40)] * 2
    ).coalesce(1)
    warehouse.table(MOBILITY_STAGING).replace(df)
    assert bag(warehouse.read(MOBILITY_STAGING)) == bag(df)


def add_incompressible_padding(pings: DataFrame) -> DataFrame:
    """Pad each ping with 128 bytes of poorly compressible data."""
    return pings.withColumn(
        "lastactivity", F.sha2(F.concat_ws(" ", "sign", "time"), 512)
    )


def test_compaction_avoids_shuffle_and_sort(session, warehouse, pings):
    table = warehouse.table(MOBILITY_STAGING)
    for batch_id in range(2):
        table.append_batch(pings, batch_id)
    with measured(session) as metrics:
        table.compact([DAY])
    assert (metrics["written_rows"], metrics["shuffled_rows"], metrics["memory"]) == (
        2 * NUM_PINGS,
        0,
        0,
    )
    assert len(table.file_sizes(DAY)) == 1


def test_count_duplicates_does_not_shuffle_unique_rows(session, pings):
    df = add_incompressible_padding(pings.union(pings.filter("sign = '0'")))
    with measured(session) as metrics:
        counts = bag(count_duplicates(df))
    assert metrics["shuffled_bytes"] < 30 * NUM_PINGS
    assert counts == bag(df.groupBy(*df.columns).count())


@pytest.mark.parametrize("crowd_rows", [50_000, 2])
def test_hash_collisions_are_not_counted_as_duplicates(
    session, monkeypatch, crowd_rows
):
    monkeypatch.setattr("kickstand.operators.crowds.CROWD_ROWS", crowd_rows)
    df = make_dataframe(
        session,
        [("x", None), (None, "x"), (None, None), (None, None), ("", None)],
        "a string, b string",
    )
    assert bag(count_duplicates(df)) == Counter(
        [("x", None, 1), (None, "x", 1), (None, None, 2), ("", None, 1)]
    )


def test_merge_shuffles_only_affected_pings(session, warehouse, pings):
    warehouse.table(MOBILITY_STAGING).replace(pings)
    with measured(session) as metrics:
        assert late.merge_late_pings(
            make_correction_messages(pings, 100), warehouse
        ) == [DAY]
    assert metrics["shuffled_rows"] < NUM_PINGS / 10
    assert bag(warehouse.read(MOBILITY_STAGING), "energylevel") == {
        (7,): 100,
        (50,): NUM_PINGS - 100,
    }


def test_large_batches_are_deduplicated_without_full_shuffle(
    session, warehouse, pings, monkeypatch
):
    monkeypatch.setattr("kickstand.operators.crowds.BROADCAST_ROWS", 1_000)
    df = add_incompressible_padding(pings)
    inbox = warehouse.folder.path_of("inbox")
    with measured(session) as metrics:
        for predicate in ("int(sign) <= 100", "int(sign) >= 100"):
            df.filter(predicate).write.parquet(inbox, mode="append")
            stream_df = stream_files(session, inbox, MOBILITY_STAGING.ddl)
            deduplicate_pings(stream_df, warehouse=warehouse).awaitTermination()
    assert metrics["shuffled_bytes"] < 40 * NUM_PINGS
    assert bag(warehouse.read(DISTINCT_PINGS)) == bag(df)


def test_archiving_does_not_buffer_partition_in_memory(
    session, warehouse, pings, tmp_path
):
    warehouse.table(MOBILITY_STAGING).replace(pings)
    archive = Warehouse(session, str(tmp_path / "archive"))
    with measured(session) as metrics:
        assert retention.archive_old_days(warehouse, archive, date(2021, 3, 2)) == {
            DAY: retention.ARCHIVED
        }
    assert (metrics["written_rows"], metrics["rows_held_and_written"]) == (NUM_PINGS, 0)


def test_spatial_join_prunes_distant_pings_before_shuffle_above_broadcast_limit(
    session, pings, monkeypatch
):
    monkeypatch.setattr("kickstand.operators.crowds.BROADCAST_ROWS", 50)
    probes = pings.filter("sign = '0'").selectExpr(
        "time AS start_time", "lat AS start_lat", "lng AS start_lng"
    )
    with measured(session) as metrics:
        matches = bag(join_recent_nearby(probes, pings, 200, 120), "sign")
    assert metrics["shuffled_rows"] < NUM_PINGS / 10
    assert matches == {("0",): 199}


@pytest.mark.parametrize("key", ["id", "if(id % 2 = 0, 0, id)"])
def test_salted_join_scales_partitions_with_row_count_and_shuffles_once(
    session, pings, monkeypatch, key
):
    monkeypatch.setattr("kickstand.operators.crowds.JOIN_ROWS_PER_TASK", 1_000)
    monkeypatch.setattr("kickstand.operators.crowds.CROWD_ROWS", 1_000)
    left_df = session.range(NUM_PINGS).selectExpr("id", f"{key} AS key")
    right_df = session.range(NUM_PINGS).toDF("key")
    with measured(session) as metrics:
        partition_sizes = bag(
            join_salted(left_df, right_df, ["key"]).select(F.spark_partition_id())
        )
    assert (
        partition_sizes.total() == NUM_PINGS and max(partition_sizes.values()) < 5_000
    )
    assert metrics["shuffled_rows"] < 2.6 * NUM_PINGS


def test_build_warehouse_does_not_sort_pings_on_write(session, warehouse, pings):
    with measured(session) as metrics:
        tables.build_warehouse(
            pings, create_empty_df(session, WEATHER_STAGING), warehouse
        )
    assert metrics["written_rows"] == NUM_PINGS + 1
    assert metrics["rows_held_and_written"] == 0


@pytest.mark.parametrize("vehicles", [100, 200])
def test_sort_partition_size_stays_bounded_as_input_grows(
    session, pings, monkeypatch, vehicles
):
    monkeypatch.setattr("kickstand.operators.crowds.SORT_ROWS_PER_TASK", 1_000)
    monkeypatch.setattr("kickstand.operators.crowds.CROWD_ROWS", 500)
    session.conf.set("spark.sql.shuffle.partitions", "2")
    runs = build_ping_runs(pings.filter(f"int(sign) < {vehicles}")).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = dict(runs.groupBy("task").sum("pings_num").collect()).values()
    assert sum(partition_sizes) == 100 * vehicles and max(partition_sizes) <= 2_000


def test_skewed_key_is_split_without_changing_trips(session, pings, monkeypatch):
    monkeypatch.setattr("kickstand.operators.crowds.CROWD_ROWS", 50)
    session.conf.set("spark.sql.shuffle.partitions", "1")
    df = pings.withColumn(
        "sign", F.expr("if(int(sign) < 100, string(nullif(int(sign) % 10, 0)), sign)")
    )
    df = df.withColumn(
        "time", F.expr(f"time + if(time < {MIDNIGHT_EPOCH_SECONDS + 6_000}, 0, 18000)")
    )
    trips = bag(calculate_trips(df))
    monkeypatch.setattr("kickstand.operators.crowds.SORT_ROWS_PER_TASK", 800)
    assert bag(build_ping_runs(df).groupBy("sign").count(), "count") == {
        (2,): 100,
        (100 * 120 // 150,): 10,
    }
    assert bag(calculate_trips(df)) == trips and trips.total() == 110


def test_packed_strings_preserve_sort_order_and_round_trip(session):
    texts = [
        None,
        *(
            "".join(chars)
            for size in range(3)
            for chars in product("\0\1\2 ä", repeat=size)
        ),
        "\1\0\0\2",
    ]
    df = make_dataframe(
        session,
        list(product(texts, texts, [None, "", "\0"])),
        "a string, b string, c string",
    )
    packed = df.selectExpr(f"{pack_texts_sql(df.columns)} AS texts").orderBy("texts")
    unpacked = packed.selectExpr(
        *(unpack_text_sql("texts", position) for position in (1, 2, 3))
    )
    assert unpacked.collect() == df.orderBy(*df.columns).collect()


def test_build_warehouse_limits_shuffle_bytes_for_string_attributes(
    session, warehouse, pings
):
    session.conf.set("spark.sql.shuffle.partitions", "2")
    string_columns = (
        "model",
        "code",
        "energytype",
        "lastactivity",
        "manufacturer",
        "provider",
        "category",
    )
    df = pings.withColumns(
        {
            name: F.expr(f"left(md5(sign), pmod(hash(sign, '{name}'), 10))")
            for name in string_columns
        }
    )
    with measured(session) as metrics:
        tables.build_warehouse(df, create_empty_df(session, WEATHER_STAGING), warehouse)
    assert metrics["shuffled_bytes"] < 60 * NUM_PINGS
