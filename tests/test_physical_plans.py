"""Test physical plans for pruned scans, minimal shuffles and the absence of Python UDFs."""

from __future__ import annotations

import re

import pytest

from kickstand.catalog import QUERIES
from kickstand.operators.trips import calculate_trips, classify_gaps
from kickstand.schemas import WEATHER_STAGING
from kickstand.sources.dataset import read_table
from kickstand.sources.delimited import PING_FORMAT
from kickstand.sources.handover import CommitProtocol
from tests.support import DAY, data_dir, write_ping_file, make_ping_line


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def pings(spark):
    return read_table(spark, data_dir("sf0.001"), "pings")


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_calculate_trips_uses_one_scan_and_one_shuffle(plan_of, pings):
    operators = get_plan_operators(plan_of(calculate_trips(pings)))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert not any("Python" in op or "Pandas" in op for op in operators)


def test_classify_gaps_prunes_unused_columns(plan_of, pings):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(classify_gaps(pings))
    )
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "sign",
        "dd",
        "time",
        "lat",
        "lng",
        "energylevel",
    }


def test_trip_day_filter_is_pushed_down(plan_of, pings):
    assert re.search(
        r"PushedFilters: .*EqualTo\(dd,",
        plan_of(calculate_trips(pings).where("dd = '2021-03-01'")),
    )


def test_line_parser_codegen_stays_below_jit_method_size_limit(plan_of, landing, inbox):
    write_ping_file(inbox, DAY, [make_ping_line()])
    code = plan_of(PING_FORMAT.records(landing.ping_lines([DAY])), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


@pytest.mark.parametrize("name", ["top_start_cells", "ping_map_sample"])
def test_window_group_limit_is_applied_before_shuffle(spark, plan_of, name):
    assert (
        get_plan_operators(plan_of(QUERIES[name](spark, data_dir("sf0.001")))).count(
            "WindowGroupLimit"
        )
        == 2
    )


@pytest.mark.parametrize(
    "name", ["trips_with_weather", "no_parking_report", "vehicles_near_ride_start"]
)
def test_joins_use_sort_merge_when_broadcast_is_disabled(
    spark, plan_of, monkeypatch, name
):
    monkeypatch.setattr("kickstand.operators.crowds.BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    operators = get_plan_operators(plan_of(QUERIES[name](session, data_dir("sf0.001"))))
    assert {op for op in operators if re.search("Join|Broadcast|Cartesian", op)} == {
        "SortMergeJoin"
    }


def test_skewed_key_filters_are_pushed_down(plan_of, pings, monkeypatch):
    monkeypatch.setattr("kickstand.operators.crowds.CROWD_ROWS", 50)
    filters = re.findall(r"PushedFilters: (.*)", plan_of(calculate_trips(pings)))
    assert any(
        all(re.search(rf"(In|EqualTo)\({key},", pushed) for key in ("sign", "dd"))
        for pushed in filters
    )


@pytest.mark.parametrize("crowd_rows", [50_000, 1])
def test_neighbour_pairs_are_aggregated_before_shuffle(
    spark, plan_of, monkeypatch, crowd_rows
):
    monkeypatch.setattr("kickstand.operators.crowds.CROWD_ROWS", crowd_rows)
    monkeypatch.setattr("kickstand.operators.crowds._CROWD_SHARE", 0.05)
    plan = plan_of(
        QUERIES["vehicles_near_ride_start"](spark, data_dir("sf0.001")), "simple"
    )
    count_to_join_plan = re.search(r"(?s)partial_count.*?SortMergeJoin \[_cell", plan)[
        0
    ]
    assert "Exchange" not in count_to_join_plan


def test_unpartitioned_table_uses_round_robin_partitioning(
    spark, plan_of, warehouse, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        CommitProtocol,
        "write_aside",
        lambda _, df, *__: plans.append(plan_of(df)) or [],
    )
    warehouse.table(WEATHER_STAGING).replace(
        read_table(spark, data_dir("sf0.001"), "weather_days")
    )
    assert "RoundRobinPartitioning" in plans[0] and "hashpartitioning" not in plans[0]
