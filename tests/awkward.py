"""Small synthetic datasets: one with the edge cases the schemas allow, and one with no rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq

from kickstand.operators.corrections import PING_KEY
from kickstand.sources.dataset import TABLES
from kickstand.sources.landing import ping_path
from tests.support import (
    PING_HEADER,
    WEATHER_HEADER,
    make_arrow_table,
    ping,
    make_ping_line,
)

INT_MAX = 2**31 - 1
EDGE_CASE_DAYS = (
    "",
    " 2021-03-01",
    "03/01=%21",
    "März",
    "..",
    "__HIVE_DEFAULT_PARTITION__",
)
SIGNS = (
    "A",
    " a",
    "",
    "ß",
    "B",
    "C",
    "A sign that is too long",
    "PENDING",
    "PENDING",
    "PENDING",
)
HOME_LOCATIONS = (
    ("Arden", "Velt", 48.7758, 9.1829),
    ("Arden", "Ost", 0.0, 0.0),
    ("Dateline", "A country with a very long name", -16.5, 179.9995),
    ("Pôle 🛴", "", 89.999, -20.0),
)
ACTIVITY_TIMES = (
    None,
    "unknown",
    "2021-02-30T10:00:00Z",
    "2021-03-01T24:00:00Z",
    "2021-03-01T10:00:00+18:01",
    "2021-03-01T10:00:00Z\n",
    "2021-03-01 10:00:00Z",
    "2021-03-01T01:10:00.123456789+01:00",
    "2021-02-28T06:20:00-18:00",
    "2021-03-01T02:00:00Z",
)


def write_edge_case_data(output_dir: Path, seed: int = 0, copies: int = 0) -> str:
    """Write the edge-case dataset, adding `copies` duplicates of three corrected pings and three other pings."""
    rng = random.Random(seed)
    pings = _generate_pings(rng)
    tables = {
        "pings": pings,
        "late_pings": _generate_late_pings(rng, pings),
        "weather_days": _generate_weather_days(),
        "gap_labels": _generate_labels(rng, pings),
        "city_zones": _generate_zones(),
        **_generate_archive(),
    }
    get_key = itemgetter(*PING_KEY)
    corrected_keys = set(map(get_key, tables["late_pings"]))
    pings += (
        [row for row in pings if get_key(row) in corrected_keys][:3] + pings[-3:]
    ) * copies
    return write_data(output_dir, tables)


def write_empty_data(output_dir: Path) -> str:
    return write_data(output_dir, {})


def write_data(output_dir: Path, tables: dict[str, list], num_files: int = 3) -> str:
    """Write each table round-robin across `num_files` Parquet files. Omitted tables are written empty."""
    for name, ddl in TABLES.items():
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for file_index in range(num_files):
            arrow_table = make_arrow_table(
                tables.get(name, [])[file_index::num_files], ddl
            )
            pq.write_table(
                arrow_table, output_dir / f"{name}.parquet" / f"{file_index}.parquet"
            )
    return str(output_dir)


def _generate_pings(rng: random.Random) -> list[dict]:
    rows = []
    for index, sign in enumerate(SIGNS):
        city, country, lat, lng = HOME_LOCATIONS[index % len(HOME_LOCATIONS)]
        second, energy, code = rng.randrange(600), 60, rng.choice([None, f"00{index}"])
        for _ in range(150):
            second += rng.choices(
                [0, 1, 120, 149, 150, 600, 17_999, 18_000],
                [2, 1, 20, 4, 8, 8, 0.5, 0.5],
            )[0]
            energy = max(
                energy
                + rng.choices([0, -1, -9, 1, 9, 10, 40], [12, 6, 5, 1, 1, 1, 0.5])[0],
                -1,
            )
            shifted_lng = lng + rng.choice([0, 0, 0.0004, 0.0005, 0.0011, 0.0123])
            row = ping(
                second,
                city=city,
                country=country,
                sign=sign,
                code=code,
                lat=round(lat + rng.choice([0, 0, 0, 0.0005, -0.0072]), 6),
                lng=round(shifted_lng - 360 * (shifted_lng > 180), 6),
                energylevel=energy,
                model=rng.choice(["S1", "S1", "S1", "S2", "", None]),
                provider=rng.choice(["go", "go", "GO", "", None]),
                lastactivity=rng.choice(ACTIVITY_TIMES),
            )
            overrides = [
                {},
                {"city": "Elsewhere"},
                {"mm": "03"},
                {"energylevel": 19},
                {"dd": rng.choice(EDGE_CASE_DAYS)},
            ]
            if row["dd"] > "2021-03-01":
                overrides += [{"category": None}, {"energytype": None}]
            rows += [
                row,
                *(row | rng.choice(overrides) for _ in range(rng.choice([0, 0, 1, 2]))),
            ]
    rows += [
        ping(time=-INT_MAX - 1, sign="OLD", dd="extremes", energylevel=-INT_MAX - 1),
        ping(time=-1, sign="OLD", dd="extremes", energylevel=INT_MAX),
        ping(time=INT_MAX, sign="OLD", dd="extremes"),
        *(
            ping(second, sign="FLAT", dd="flat", energylevel=0, lat=48 + second / 1e6)
            for second in (0, 900, 30_000)
        ),
        # This time falls in a daylight saving gap in the test session's time zone.
        *(
            ping(time=1_615_689_000 - offset, sign="SPRING", dd="2021-03-14")
            for offset in (0, 20_000)
        ),
    ]
    rng.shuffle(rows)
    return rows


def _generate_late_pings(rng: random.Random, pings: list[dict]) -> list[dict]:
    messages = []
    originals = rng.sample([row for row in pings if row["sign"] != "OLD"], 40)
    for original in originals + originals[:10]:
        overrides = [
            {},
            {"lat": 48.9},
            {"energylevel": 99},
            {"dd": "2021-03-05"},
            {"time": original["time"] + 75},
        ]
        messages.append(original | rng.choice(overrides))
    # Move all of one day's pings to another day, which must leave the original partition empty.
    messages += [row | {"dd": "2021-03-01"} for row in pings if row["dd"] == "flat"]
    received_times = [
        datetime(2021, 3, 4, 23, 30),
        datetime(2021, 3, 5),
        datetime(2021, 3, 5, 9),
    ]
    messages = [
        {"message_id": i, "received_at": rng.choice(received_times), **row}
        for i, row in enumerate(messages)
    ]
    return messages + messages[:5]


def _generate_weather_days() -> list[tuple]:
    readings = [
        ("2021-03-01", 7, 8),
        ("2021-03-01", 7, 8),
        ("2021-03-01", 8, 9),
        ("", -3, 0),
        ("März", 5, 6),
    ]
    readings += [
        ("extremes", INT_MAX, INT_MAX),
        ("2021-03-09", 6, 6),
        ("2021-03-09", 6, 6),
    ]
    return [
        (day, "Arden", "Velt", low, high, len(day) / 4, 50 + len(day) % 3)
        for day, low, high in readings
    ]


def _generate_labels(rng: random.Random, pings: list[dict]) -> list[tuple]:
    causes = [
        "ride",
        "ride",
        "charge",
        "maintenance",
        "relocation",
        "dropout",
        "Ride",
        None,
    ]
    sampled_pings = rng.choices(pings, k=400)
    return [
        (index, row["sign"], row["time"], rng.choice(causes))
        for index, row in enumerate(sampled_pings)
    ]


def _generate_zones() -> list[tuple]:
    def make_box(south: float, west: float, north: float, east: float) -> list[tuple]:
        return [(south, west), (south, east), (north, east), (north, west)]

    city_block = make_box(48.77551, 9.18251, 48.77611, 9.18351)
    rings = [
        city_block,
        city_block[::-1] + city_block[-1:],
        city_block + city_block,
        [(48.761, 9.171), (48.781, 9.201), (48.761, 9.201), (48.781, 9.171)],
        [
            (48.761, 9.171),
            (48.781, 9.171),
            (48.781, 9.201),
            (48.761, 9.201),
            (48.7771, 9.1831),
        ],
        make_box(-0.00011, -0.00011, 0.00011, 0.00071),
        make_box(-89.5, -181, 89.9993, 181),
        make_box(1, 1, 1, 1),
        city_block[:2],
        [],
        None,
        [*city_block, None],
        [*city_block, (None, 9.0)],
    ]
    polygons = [
        ring and [vertex and {"lat": vertex[0], "lng": vertex[1]} for vertex in ring]
        for ring in rings
    ]
    return [
        (2 * polygon_index + kind_index, "Nowhere", "Velt", kind, None, polygon)
        for polygon_index, polygon in enumerate(polygons)
        for kind_index, kind in enumerate(["no_parking", "No_Parking"])
    ]


def _generate_archive() -> dict[str, list[tuple]]:
    def make_ride_lines(day: int, **overrides) -> list[str]:
        return [
            make_ping_line(day * 86_400 + 600 * step, lat=48 + step / 100, **overrides)
            for step in range(4)
        ]

    # These lines are intentionally malformed.
    malformed_lines = [
        "",
        " ",
        PING_HEADER,
        make_ping_line(),
        *(
            make_ride_lines(1)[0] + suffix
            for suffix in (",", "\r", "\n" + make_ride_lines(1)[1])
        ),
        *(
            make_ride_lines(1, city=city)[0]
            for city in ('a"b', '"a"b', '"a', '""', "x" * 51, '"' + '""' * 15_000 + '"')
        ),
        *(
            make_ride_lines(1, lng=lng)[0]
            for lng in ("1e3", "NaN", ".5", "5.", "+5", " 5", "9" * 400, "٣")
        ),
        *(make_ride_lines(1, time=time)[0] for time in (INT_MAX + 1, "1.0", "-")),
    ]
    edge_case_lines = make_ride_lines(
        0,
        city='"Arden, ""Old"" Town"',
        sign="🛴" * 10,
        model='""',
        energylevel='"-007"',
        code=" 1\\$1#\0",
    )
    ping_files = [
        (
            ping_path("2021-03-01"),
            PING_HEADER,
            make_ride_lines(0) + make_ride_lines(0) + edge_case_lines,
        ),
        (ping_path("2021-03-02"), PING_HEADER, make_ride_lines(1)),
        (ping_path("2021-03-02"), PING_HEADER, make_ride_lines(1) + malformed_lines),
        (
            ping_path("2021-03-03"),
            make_ride_lines(2)[0],
            make_ride_lines(2)
            + make_ride_lines(2, sign="B")
            + make_ride_lines(2, sign="C"),
        ),
        (ping_path("2021-03-04"), "", make_ride_lines(3, category=None)),
        (
            ping_path("2021-03-05"),
            PING_HEADER,
            make_ride_lines(4) + make_ride_lines(4, city="x" * 26, sign="B")[:1],
        ),
        (ping_path("2021-03-08"), PING_HEADER, make_ride_lines(7)),
        (ping_path("2021-03-08"), PING_HEADER, []),
        (ping_path("2021-03-13"), PING_HEADER, make_ride_lines(12)),
        (ping_path("2021-02-30"), PING_HEADER, make_ride_lines(0)),
        (
            "2021/04/mobility-data-2021-03-06.csv",
            PING_HEADER,
            make_ride_lines(5) + [""],
        ),
    ]
    quoted_line = '2021-03-01;"Arden; Old";Velt;7;9;0.5;70'
    weather_files = [
        (
            "weather.csv",
            WEATHER_HEADER,
            ["2021-03-01;Arden;Velt;1;9;0,5;70", "2021-03-01;Arden;Velt;;9;0.5;70%"],
        ),
        (
            "weather.csv",
            WEATHER_HEADER,
            [quoted_line, quoted_line, "2021-03-05;Arden;Velt;-3;0;2;80"],
        ),
    ]
    due_at = datetime(2021, 3, 2, 7)
    archive = {
        "deliveries": [],
        "ping_lines": [(0, 999, "a line without a file")],
        "weather_lines": [],
    }
    for file_id, (path, header, lines) in enumerate(ping_files + weather_files):
        delivered_at = due_at + timedelta(hours=20, microseconds=-1) * (
            (file_id + 1) // 2
        )
        archive["deliveries"].append((file_id, path, delivered_at, header))
        table = archive["weather_lines" if path == "weather.csv" else "ping_lines"]
        table += [
            (len(table) + index, file_id, line) for index, line in enumerate(lines)
        ]
    return archive
