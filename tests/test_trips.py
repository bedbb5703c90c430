"""Test trip rule boundary conditions and that results are independent of input partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kickstand import specs
from kickstand.functions.numeric import scale_to_percent
from kickstand.operators.aggregates import aggregate_base, aggregate_trips
from kickstand.operators.readings import ping_deltas
from kickstand.operators.trips import TripRule, calculate_trips, classify_gaps
from kickstand.operators.weather import transform_weather
from kickstand.schemas import WEATHER_STAGING
from kickstand.sources.dataset import read_table
from tests.support import (
    DAY,
    MIDNIGHT_EPOCH_SECONDS,
    assert_same_rows,
    bag,
    make_dataframe,
    ping,
    run_sql,
)

# Each case is (gap in seconds, end position, energy delta, expected type). All gaps begin at START.
START = (48.7758, 9.0)
PING_GAP_CASES = [
    (120, START, 0, None),
    (149, (48.79, 9.0), -5, None),
    (150, (48.79, 9.0), -5, "ride"),
    (150, (48.7758, 9.01), -5, "ride"),
    (600, (48.76, 9.0), -5, "ride"),
    (600, (48.7763, 9.0), -1, "ride"),
    (600, (48.776299, 9.0), -1, "_"),
    (600, (48.79, 9.0), 0, "ride"),
    (600, (48.79, 9.0), 1, "_"),
    (600, (48.79, 9.0), 9, "_"),
    (600, (48.79, 9.0), 10, "charge"),
    (600, START, 10, "charge"),
    (600, START, -5, "_"),
    (17_999, (48.79, 9.0), -5, "ride"),
    (18_000, (48.79, 9.0), -5, "maintenance"),
    (18_000, START, 50, "maintenance"),
]


def test_gap_classification_at_thresholds(spark):
    pings = []
    for i, (seconds, (lat, lng), energy_delta, _) in enumerate(PING_GAP_CASES):
        pings.append(ping(sign=str(i), lat=START[0], lng=START[1]))
        pings.append(
            ping(seconds, sign=str(i), lat=lat, lng=lng, energylevel=50 + energy_delta)
        )
    types = dict(
        classify_gaps(make_dataframe(spark, pings)).select("sign", "type").collect()
    )
    assert [types.get(str(i)) for i in range(len(PING_GAP_CASES))] == [
        gap[-1] for gap in PING_GAP_CASES
    ]


def test_trip_starts_at_last_tied_ping_and_ends_at_first(spark):
    pings = [
        ping(0, lat=48.0),
        ping(0, lat=48.1, energylevel=60),
        ping(600, lat=48.2, provider="a"),
        ping(600, lat=48.2, provider=None),
        ping(600, lat=48.3),
    ]
    (trip,) = calculate_trips(make_dataframe(spark, pings)).collect()
    assert (trip.start_lat, trip.start_energy, trip.end_lat, trip.provider) == (
        48.1,
        60,
        48.2,
        None,
    )
    assert (trip.start_time, trip.time_diff, trip.time_parsed) == (
        MIDNIGHT_EPOCH_SECONDS,
        600,
        "2021-03-01 00:10:00",
    )


def test_trips_do_not_span_day_partitions(spark):
    assert calculate_trips(
        make_dataframe(spark, [ping(86_000), ping(87_000, lat=49.0)])
    ).isEmpty()


def test_thresholds_are_configurable(spark):
    pings = make_dataframe(spark, [ping(0), ping(120), ping(400, energylevel=55)])
    assert bag(calculate_trips(pings), "type") == {}
    assert bag(calculate_trips(pings, TripRule(charge_threshold=5)), "type") == {
        ("charge",): 1
    }
    assert bag(calculate_trips(pings, TripRule(maintenance_threshold=100)), "type") == {
        ("maintenance",): 2
    }


def test_energy_normalization_makes_charge_threshold_a_percentage(spark):
    pings = make_dataframe(spark, [ping(0, energylevel=37), ping(600, energylevel=43)])
    trips = calculate_trips(pings, TripRule(normalize_energy=True))
    assert bag(trips, "type", "start_energy", "end_energy") == {
        ("charge", 86.0, 100.0): 1
    }


@pytest.mark.parametrize("partitions", [1, 2, 37])
def test_trips_do_not_depend_on_partitioning_or_duplicates(
    spark, awkward_data, partitions
):
    pings = read_table(spark, awkward_data, "pings")
    trips = calculate_trips(pings.union(pings).repartition(partitions))
    assert_same_rows(trips, run_sql(specs.statement("calculate_trips"), awkward_data))


def test_scale_to_percent_rounds_half_to_even_and_returns_null_for_zero_range(spark):
    df = make_dataframe(
        spark, [(1, 400), (3, 400), (-1, 100), (5, 0)], "value int, top int"
    )
    scaled_df = df.select(
        scale_to_percent(F.col("value"), F.col("top")),
        scale_to_percent(F.lit(30), 60, 20),
    )
    assert bag(scaled_df) == {
        (0.2, 25.0): 1,
        (0.8, 25.0): 1,
        (-1.0, 25.0): 1,
        (None, 25.0): 1,
    }


def test_ping_deltas_preserves_heavily_duplicated_rows(spark):
    duplicates = (
        make_dataframe(spark, [ping(4000)])
        .withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(25_002))))
        .drop("n")
    )
    deltas = ping_deltas(duplicates.union(make_dataframe(spark, [ping(0), ping(9000)])))
    assert bag(deltas, "time_diff") == {
        (None,): 1,
        (4000.0,): 1,
        (0.0,): 25_001,
        (5000.0,): 1,
    }


def test_average_temperature_is_truncated_toward_zero(spark):
    cases = {
        (7, 8): (7, "Medium"),
        (8, 8): (8, "Very good"),
        (6, 6): (6, "Medium"),
        (5, 6): (5, "Bad"),
        (-3, 0): (-1, "Bad"),
    }
    staging_df = make_dataframe(
        spark,
        [(DAY, "Arden", "Velt", *temp_range, 0.0, 50) for temp_range in cases],
        WEATHER_STAGING.ddl,
    )
    actual = bag(
        transform_weather(staging_df),
        "temperature_min",
        "temperature_max",
        "temperature_avg",
        "weather_type",
    )
    assert set(actual) == {
        temp_range + expected for temp_range, expected in cases.items()
    }


def test_weather_join_counts_trips_per_match_and_keeps_unmatched_trips(spark):
    trips = calculate_trips(
        make_dataframe(
            spark, [ping(0), ping(600, lat=49.0), ping(86_400), ping(87_000, lat=49.0)]
        )
    )
    staging_df = make_dataframe(
        spark,
        [(DAY, "Far", "Away", min_temp, 8, 0.0, 50) for min_temp in (8, 8, 0)],
        WEATHER_STAGING.ddl,
    )
    aggregated_df = aggregate_trips(trips, transform_weather(staging_df))
    assert set(
        bag(aggregated_df, "dd", "weather_type", "trips_num", "utilized_vehicles_num")
    ) == {
        (DAY, "Very good", 2, 1),
        (DAY, "Bad", 1, 1),
        ("2021-03-02", None, 1, 1),
    }


def test_average_energy_level_can_be_truncated_to_integer(spark):
    pings = make_dataframe(spark, [ping(energylevel=50), ping(energylevel=51)])
    assert aggregate_base(pings).first().energy_level_avg == 50.5
    assert aggregate_base(pings, whole_energy_avg=True).first().energy_level_avg == 50
