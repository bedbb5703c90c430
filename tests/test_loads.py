"""Tests for loading supplier files. All malformed lines are synthetic."""

from __future__ import annotations

import gzip
import itertools
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from kickstand import specs
from kickstand.plans.daily import DailyRun
from kickstand.plans.loads import (
    PING_QUARANTINE,
    load_pings,
    load_pings_with_quarantine,
    load_weather,
)
from kickstand.plans.tables import store_trips
from kickstand.schemas import MOBILITY_STAGING, MOBILITY_TRIPS, WEATHER_STAGING
from kickstand.sources.archive import list_delivered_days, restore_landing
from kickstand.sources.delimited import PING_FORMAT, FileFormat, tally_lines
from kickstand.sources.landing import Landing
from kickstand.sources.warehouse import Warehouse
from tests.support import (
    DAY,
    PING_HEADER,
    bag,
    write_ping_file,
    write_weather_file,
    make_dataframe,
    ping,
    make_ping_line,
    run_sql,
)

NEXT_DAY = "2021-03-02"

LINE_VALIDATION_CASES = {
    make_ping_line(): (None, None),
    make_ping_line(
        model=None, sign="ü" * 10, energylevel="-000000000000007", lat='"48"'
    ): (None, None),
    "": ("shape", None),
    make_ping_line() + ",": ("shape", None),
    make_ping_line(city='Ar"den'): ("shape", None),
    make_ping_line(city='"Arden'): ("shape", None),
    make_ping_line(category="scooter\r"): ("shape", None),
    make_ping_line(sign='""'): ("missing", "sign"),
    make_ping_line(lat="4.8e1"): ("number", "lat"),
    make_ping_line(lat="9" * 400): ("number", "lat"),
    make_ping_line(time=2**31): ("number", "time"),
    make_ping_line(energylevel=" 50"): ("number", "energylevel"),
    make_ping_line(model="x" * 11, sign=None): ("length", "model"),
    make_ping_line(dd=NEXT_DAY): ("wrong_day", "dd"),
    make_ping_line(dd=NEXT_DAY, category="x" * 21): ("length", "category"),
    PING_HEADER: ("number", "lat"),
}


def make_raw_lines_df(spark, lines):
    return make_dataframe(
        spark, [(line, DAY) for line in lines], "line string, file_day string"
    )


def test_validation_reports_leftmost_error(spark):
    lines = make_raw_lines_df(spark, LINE_VALIDATION_CASES)
    results = [
        (row.line, (row.reason, row.column_name))
        for row in PING_FORMAT.faults(lines).collect()
    ]
    results += [
        (row.line, (None, None)) for row in PING_FORMAT.records(lines, "line").collect()
    ]
    assert len(results) == len(LINE_VALIDATION_CASES)
    assert dict(results) == LINE_VALIDATION_CASES


def test_integer_fields_accept_exactly_the_int32_range(spark):
    offsets = [0, *(sign * 10**power for sign in (1, -1) for power in range(11))]
    numbers = {
        boundary + offset for boundary in (0, 2**31 - 1, -(2**31)) for offset in offsets
    }
    records = PING_FORMAT.records(
        make_raw_lines_df(spark, [make_ping_line(time=number) for number in numbers])
    )
    assert {row.time for row in records.collect()} == {
        number for number in numbers if -(2**31) <= number < 2**31
    }


def test_fields_are_unquoted_but_not_trimmed(spark):
    lines = make_raw_lines_df(
        spark, [make_ping_line(city='"Arden, ""Old"""', sign=" a ", model='""')]
    )
    assert PING_FORMAT.records(lines).first().asDict() == ping(
        city='Arden, "Old"', sign=" a ", model=None
    )


def test_short_strings_with_special_characters_round_trip(spark):
    alphabet = [
        '"',
        ",",
        " ",
        "\t",
        "\\",
        "#",
        "\0",
        "'",
        "a",
        "\ufeff",
        "\u2028",
        "🛴",
    ]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    encoded_to_text = {'"{}"'.format(text.replace('"', '""')): text for text in texts}
    encoded_to_text |= {
        text: text
        for text in [*texts, "null", "NaN", "\\N"]
        if not set(text) & set('",')
    }
    expected = {
        make_ping_line(city=field, code=field, category=field): (text,) * 3
        for field, text in encoded_to_text.items()
    }
    records = PING_FORMAT.records(make_raw_lines_df(spark, expected), "line").collect()
    assert {row.line: (row.city, row.code, row.category) for row in records} == expected


def test_load_is_atomic_per_day(landing, inbox, warehouse):
    write_ping_file(inbox, DAY, [make_ping_line(), make_ping_line()])
    write_ping_file(inbox, NEXT_DAY, [make_ping_line(86_400), ""])
    failures = load_pings(landing, warehouse, [DAY, NEXT_DAY, "2021-03-03"])
    assert {day: failure.status for day, failure in failures.items()} == {
        NEXT_DAY: "refused",
        "2021-03-03": "missing",
    }
    assert bag(warehouse.read(MOBILITY_STAGING)) == {tuple(ping().values()): 2}


@pytest.mark.parametrize(
    "bad_line",
    ["cut sh", make_ping_line(86_400, sign="STRAY"), make_ping_line(lat="north")],
)
def test_file_replaced_after_validation_is_revalidated(
    landing, inbox, warehouse, monkeypatch, bad_line
):
    write_ping_file(inbox, NEXT_DAY, [make_ping_line(86_400)])
    load_pings(landing, warehouse, [NEXT_DAY])
    redeliveries = [[make_ping_line(), bad_line]]

    def tally_and_redeliver(*args):
        line_counts = tally_lines(*args)
        if redeliveries:
            write_ping_file(inbox, DAY, redeliveries.pop())
        return line_counts

    write_ping_file(inbox, DAY, [make_ping_line()])
    monkeypatch.setattr("kickstand.plans.loads.tally_lines", tally_and_redeliver)
    assert (
        DailyRun(landing, warehouse, retry_delay=0)
        .run([DAY], ["load_pings"])
        .status(DAY)
        == "refused"
    )
    assert bag(warehouse.read(MOBILITY_STAGING), "dd", "sign") == {(NEXT_DAY, "A"): 1}


def test_empty_redelivery_clears_partition(landing, inbox, warehouse):
    for lines in ([make_ping_line()], []):
        write_ping_file(inbox, DAY, lines)
        assert load_pings(landing, warehouse, [DAY]) == {}
        assert warehouse.read(MOBILITY_STAGING).count() == len(lines)


def test_truncate_removes_other_partitions_even_if_file_is_missing(
    landing, inbox, warehouse
):
    write_ping_file(inbox, DAY, [make_ping_line()])
    load_pings(landing, warehouse, [DAY])
    load_pings(landing, warehouse, [NEXT_DAY], truncate=True)
    assert warehouse.read(MOBILITY_STAGING).isEmpty()


def test_multi_split_file_skips_only_first_line_as_header(spark, inbox, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    write_ping_file(
        inbox,
        DAY,
        [make_ping_line(second % 10) for second in range(200)],
        header=make_ping_line(3),
    )
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    load_pings(Landing(session, str(inbox)), warehouse, [DAY])
    assert list(bag(warehouse.read(MOBILITY_STAGING), "time").values()) == [20] * 10


def test_invalid_lines_are_quarantined_verbatim_until_file_is_fixed(
    landing, inbox, warehouse
):
    write_ping_file(inbox, DAY, ["", make_ping_line(), PING_HEADER, ""])
    for _ in range(2):
        load_pings_with_quarantine(landing, warehouse, [DAY])
    quarantine = warehouse.read(PING_QUARANTINE).filter(
        F.col("path").endswith(f"{DAY}.csv")
    )
    assert bag(quarantine, "line", "reason") == {
        ("", "shape"): 2,
        (PING_HEADER, "number"): 1,
    }
    assert warehouse.read(MOBILITY_STAGING).count() == 1

    write_ping_file(inbox, DAY, [make_ping_line()])
    load_pings_with_quarantine(landing, warehouse, [DAY])
    assert warehouse.read(PING_QUARANTINE).isEmpty()


def test_weather_load_overwrites_table_and_truncates_on_invalid_line(
    landing, inbox, warehouse
):
    assert load_weather(landing, warehouse).status == "missing"
    for day in (DAY, NEXT_DAY):
        write_weather_file(inbox, [f'{day};"Arden; Old";Velt;-3;8;0.5;70'] * 2)
        assert load_weather(landing, warehouse) is None
    assert bag(warehouse.read(WEATHER_STAGING)) == {
        (NEXT_DAY, "Arden; Old", "Velt", -3, 8, 0.5, 70): 2
    }

    write_weather_file(inbox, [f"{DAY};Arden;Velt;-3;8;0,5;70"])
    assert load_weather(landing, warehouse).status == "refused"
    assert warehouse.read(WEATHER_STAGING).isEmpty()


def test_supports_supplier_specific_file_names_format_and_tables(
    spark, inbox, warehouse
):
    staging = replace(MOBILITY_STAGING, name="bike_staging")
    trips = replace(MOBILITY_TRIPS, name="bike_trips")
    inbox.mkdir()
    with gzip.open(inbox / f"bikes_{DAY}.txt.gz", "wt") as file:
        file.write(
            "\n".join(
                [PING_HEADER, make_ping_line(0), make_ping_line(600, lat=49.0)]
            ).replace(",", "|")
        )

    landing = Landing(spark, str(inbox), ping_template="bikes_{date}.txt.gz")
    assert (
        load_pings(
            landing,
            warehouse,
            [DAY],
            file_format=FileFormat(staging, "|", day_column="dd"),
        )
        == {}
    )
    store_trips(warehouse.read(staging), warehouse, table_name=trips.name)
    assert bag(warehouse.read(trips), "type") == {("ride",): 1}
    assert warehouse.folder.list() == ["bike_staging", "bike_trips"]


def test_archived_lines_are_quarantined_verbatim_with_original_path(
    spark, warehouse, awkward_data
):
    days = list_delivered_days(spark, awkward_data)
    load_pings_with_quarantine(
        restore_landing(spark, awkward_data, days), warehouse, days
    )
    sql = """
        SELECT path, line FROM ping_lines JOIN deliveries USING (file_id)
        WHERE line_id IN (
            SELECT line_id FROM $checked_lines
            WHERE source = 'ping' AND file_day IS NOT NULL AND is_current AND reason IS NOT NULL
        )
    """
    expected = Counter(
        tuple(row.values())
        for row in run_sql(specs.expand_references(sql), awkward_data).to_pylist()
    )
    assert bag(warehouse.read(PING_QUARANTINE), "path", "line") == expected
    assert all(any(line_break in line for _, line in expected) for line_break in "\r\n")


@pytest.mark.parametrize(
    "headers", [[], ["Export", PING_HEADER, ""], [PING_HEADER, make_ping_line()]]
)
def test_configured_header_lines_are_skipped_regardless_of_content(
    spark, inbox, warehouse, headers
):
    inbox.mkdir()
    multiline_record = make_ping_line(city="Ar\nden")
    (inbox / f"{DAY}.csv").write_bytes(
        "".join(
            f"{line}\r\n" for line in [*headers, make_ping_line(), multiline_record]
        ).encode()
    )
    file_format = replace(PING_FORMAT, header_lines=len(headers), line_end="\r\n")
    line_counts = load_pings_with_quarantine(
        Landing(spark, str(inbox), "{date}.csv"), warehouse, [DAY], file_format
    )[DAY]
    assert (line_counts.lines, line_counts.bad_lines) == (2, 1)
    assert bag(warehouse.read(MOBILITY_STAGING)) == {tuple(ping().values()): 1}
    assert bag(warehouse.read(PING_QUARANTINE), "line") == {(multiline_record,): 1}
