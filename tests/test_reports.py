"""Test reports on cases small enough to verify by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kickstand.operators.trips import TripRule
from kickstand.reports.feed import feed_volume_drift
from kickstand.reports.vehicles import collection_list, parking_spells
from kickstand.reports.waiting import wait_for_ride
from kickstand.sources.dataset import read_table
from tests.support import bag, data_dir, make_dataframe, ping


def test_censored_wait_counts_only_for_observed_duration(spark):
    pings = []
    for sign, minutes, is_rented in (
        ("A", 10, True),
        ("B", 20, False),
        ("C", 30, True),
        ("D", 100, False),
    ):
        pings += [
            ping(0, sign=sign, lat=47.0),
            *(ping(600 + 120 * n, sign=sign) for n in range(minutes // 2 + 1)),
        ]
        pings += [
            ping(1200 + 60 * minutes, sign=sign, lat=48.01, energylevel=5)
        ] * is_rented
    (band,) = (
        wait_for_ride(make_dataframe(spark, pings))
        .filter("energy_band > 0")
        .drop("city", "country")
        .collect()
    )
    # One of four vehicles is rented at 10 minutes, and one of the remaining two at 30 minutes.
    assert band == pytest.approx(
        (40, 4, 2, 1 / 4, 1 - 3 / 4 * 1 / 2, 1 - 3 / 4 * 1 / 2)
    )


def test_unregistered_vehicles_have_separate_waits_and_gps_jump_is_not_a_ride(spark):
    def make_unregistered_ping(second: int, vehicle: int, **overrides) -> dict:
        return ping(
            second,
            sign="PENDING",
            code=str(vehicle),
            lat=48 + vehicle / 100,
            **overrides,
        )

    pings = [make_unregistered_ping(0, vehicle, energylevel=5) for vehicle in range(2)]
    pings += [make_unregistered_ping(600 * i, i % 2) for i in range(1, 21)]
    pings.append(ping(14_000, sign="PENDING", code="0", lat=60.0))
    assert bag(
        wait_for_ride(make_dataframe(spark, pings)),
        "waits_num",
        "rides_num",
        "rented_240min",
    ) == {(3, 0, 0): 1}


def test_volume_drift_uses_previous_week_median_as_baseline(spark):
    volumes = [12, 12, 12, 9, 8, 0, 16]
    pings = [
        ping(day * 86_400 + second)
        for day, volume in enumerate(volumes)
        for second in range(volume)
    ]
    newtown_pings = [ping(day * 86_400, city="Newtown") for day in (5, 7, 7)]
    drift_df = (
        feed_volume_drift(make_dataframe(spark, pings + newtown_pings))
        .filter("city IS NOT NULL")
        .orderBy("city", "dd")
    )
    assert [(row.usual_pings, row.verdict) for row in drift_df.collect()] == [
        *[(None, "unknown")] * 3,
        (12, "usual"),
        (12, "drop"),
        (12, "missing"),
        (10.5, "surge"),
        (12, "missing"),
        (None, "unknown"),
        (None, "missing"),
        (None, "doubled"),
    ]


def test_volume_drift_flags_only_doubled_and_halved_days(spark):
    pings = read_table(spark, data_dir("sf0.1"), "pings")
    doubled_day = "2021-03-02"
    halved_day = "2021-03-08"
    sampled_df = pings.filter(
        (F.col("dd") != halved_day) | (F.hash("sign", "time") < 0)
    )
    rows = feed_volume_drift(
        sampled_df.union(pings.filter(F.col("dd") == doubled_day))
    ).collect()
    flagged = {
        row.dd: row.verdict
        for row in rows
        if row.city is None and row.verdict not in ("usual", "unknown")
    }
    assert flagged == {doubled_day: "doubled", halved_day: "drop"}
    assert {row.verdict for row in rows if row.dd == doubled_day and row.pings_num} == {
        "doubled"
    }


def test_collection_list_uses_latest_valid_reading(spark):
    now = 3 * 86_400
    pings = [
        ping(0, sign="GONE", energylevel=5),
        ping(1, sign="RENTED"),
        ping(now - 120, sign="FLAT", energylevel=19),
        ping(now, sign="FLAT", energylevel=255),
        ping(now - 120, sign="REFILLED", energylevel=5),
        ping(now, sign=" refilled", energylevel=100),
        ping(now, sign="UNUSED", lastactivity="2021-03-02T01:00:00+01:00"),
        ping(now, sign="USED", lastactivity="2021-03-02T00:00:01Z"),
    ]
    actual = bag(collection_list(make_dataframe(spark, pings)), "sign", "reason")
    assert set(actual) == {
        ("GONE", "missing"),
        ("FLAT", "low_battery"),
        ("UNUSED", "idle"),
    }


def test_parking_spells_respect_energy_normalization(spark):
    pings = make_dataframe(spark, [ping(0, energylevel=37), ping(600, energylevel=43)])
    assert bag(parking_spells(pings), "ended_by") == {(None,): 1}
    assert bag(parking_spells(pings, TripRule(normalize_energy=True)), "ended_by") == {
        ("charge",): 1,
        (None,): 1,
    }
