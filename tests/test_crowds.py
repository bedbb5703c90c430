"""Test that hot keys too large for one task are split without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kickstand import specs
from kickstand.catalog import QUERIES
from kickstand.operators import corrections, crowds
from kickstand.operators.corrections import PING_KEY
from kickstand.operators.readings import VEHICLE_DAY, ping_deltas
from kickstand.operators.trips import build_ping_runs
from kickstand.reports.feed import duplicate_ping_audit
from kickstand.schemas import MOBILITY_STAGING
from kickstand.sources.dataset import read_table
from tests.awkward import write_edge_case_data
from tests.support import (
    DAY,
    MIDNIGHT_EPOCH_SECONDS,
    assert_same_rows,
    bag,
    make_dataframe,
    ping,
    run_sql,
    side_by_side,
)

SKEW_TEST_JOBS = (
    "calculate_trips",
    "cleaned_trips",
    "duplicate_ping_audit",
    "feed_outages",
    "late_ping_trip_changes",
    "low_battery_episodes",
    "merge_late_pings",
    "no_parking_report",
    "parking_spells",
    "ping_deltas",
    "position_jumps",
    "refresh_changed_days",
    "stream_trips",
    "trips_across_days",
    "vehicle_attribute_history",
    "vehicle_utilization",
    "vehicles_near_ride_start",
    "zone_ride_counts",
)


@pytest.fixture
def skewed_pings(spark):
    """Build one day of synthetic pings in 12 partitions, where every third row duplicates the same ping."""
    return spark.range(300_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 'PENDING', string(id % 1000)) AS sign",
        f"'{DAY}' AS dd",
        f"int({MIDNIGHT_EPOCH_SECONDS} + if(id % 3 = 0, 0, id DIV 1000 * 60)) AS time",
        "48D AS lat",
        "9D AS lng",
        "50 AS energylevel",
    )


def test_only_skewed_key_is_detected_as_hot(skewed_pings):
    regular_df, hot_df = crowds.split_hot_keys(skewed_pings, VEHICLE_DAY)
    assert hot_df.groupBy("sign").count().collect() == [("PENDING", 100_000)]
    assert crowds.detect_hot_keys(regular_df, VEHICLE_DAY) is None


def test_hot_key_is_aggregated_to_one_run_per_time_bucket_before_sorting(skewed_pings):
    runs_df = build_ping_runs(skewed_pings.withColumn("sign", F.lit("PENDING")))
    assert runs_df.agg(F.sum("pings_num"), F.count("*")).first() == (
        300_000,
        300 * 60 // 150,
    )


def test_salted_join_returns_each_match_once_per_distinct_row(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "if(id < 200000, 0, id) AS cell", "id % 1000 AS vehicle"
    )
    zones_df = make_dataframe(
        spark,
        [(0, "a"), (0, "b"), (200_001, "c"), (-1, "d")],
        "cell bigint, zone string",
    )
    assert bag(crowds.join_salted(skewed_df, zones_df, ["cell"]), "zone") == {
        ("a",): 1000,
        ("b",): 1000,
        ("c",): 1,
    }


def test_ping_deltas_preserves_hot_key_duplicates(skewed_pings):
    deltas_df = ping_deltas(skewed_pings).filter("sign = 'PENDING'")
    assert set(bag(deltas_df.groupBy("time_diff").count())) == {
        (None, 1),
        (0.0, 99_999),
    }


def test_audit_counts_duplicates_for_hot_and_regular_keys(spark):
    rows_with_counts = [
        ping() | {"n": 100_000},
        ping(lat=49.0) | {"n": 1},
        ping(sign="B") | {"n": 2},
        ping(sign="C") | {"n": 1},
    ]
    pings_df = make_dataframe(
        spark, rows_with_counts, f"{MOBILITY_STAGING.ddl}, n int"
    ).withColumn("n", F.expr("explode(sequence(1, n))"))
    assert crowds.detect_hot_keys(pings_df, (*VEHICLE_DAY, "time")) is not None
    assert duplicate_ping_audit(pings_df.drop("n")).collect() == [
        (DAY, 100_004, 100_000, 1, 0, "A", 100_001)
    ]


class TestSmallCrowds:
    @pytest.fixture(scope="class")
    @classmethod
    def crowded_comparisons(cls, request, spark, tmp_path_factory):
        """Force skew handling on the edge-case data: lower the hot-key threshold and disable partition coalescing."""
        dataset_dir = write_edge_case_data(
            tmp_path_factory.mktemp("crowded"), copies=250
        )
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "12")
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

        def compare(name: str) -> None:
            assert_same_rows(
                QUERIES[name](session, dataset_dir),
                run_sql(specs.statement(name), dataset_dir),
            )

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(crowds, "CROWD_ROWS", 50)
            for module in (crowds, corrections):
                patch.setattr(module, "BROADCAST_ROWS", 0)
            pings_df = read_table(session, dataset_dir, "pings")
            for keys in (VEHICLE_DAY, PING_KEY):
                assert all(
                    split_df.count()
                    for split_df in crowds.split_hot_keys(pings_df, keys)
                )
            with side_by_side(request, compare) as futures:
                yield futures

    @pytest.mark.parametrize("name", SKEW_TEST_JOBS)
    def test_job_matches_reference_sql(self, crowded_comparisons, name):
        crowded_comparisons[name,].result()
