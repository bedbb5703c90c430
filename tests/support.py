"""Helpers for building small test inputs and comparing DataFrames with reference SQL over the same tables."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kickstand.schemas import MOBILITY_STAGING
from kickstand.session import build_session
from kickstand.sources.dataset import TABLES
from kickstand.sources.landing import ping_path

DAY = "2021-03-01"
MIDNIGHT_EPOCH_SECONDS = int(datetime(2021, 3, 1, tzinfo=UTC).timestamp())
PING_HEADER = ",".join(MOBILITY_STAGING.columns)
WEATHER_HEADER = "date;city;country;temperature_min;temperature_max;rain;humidity"


def local_session() -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs, which need a large code cache but no optimising JIT or large buffers.
        "spark.driver.extraJavaOptions": (
            "-XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        ),
        "spark.buffer.pageSize": "1m",
        # Use a large UTC offset with daylight saving time to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def ping(second: int = 0, **values) -> dict:
    """Build a synthetic scooter ping `second` seconds after the start of `DAY`, with matching date columns."""
    day = (
        datetime.fromtimestamp(MIDNIGHT_EPOCH_SECONDS + second, UTC).date().isoformat()
    )
    defaults = (
        "Arden",
        "Velt",
        48.0,
        9.0,
        "S1",
        "A",
        "001",
        50,
        "electric",
        None,
        "Acme",
        "go",
    )
    row = (*defaults, MIDNIGHT_EPOCH_SECONDS + second, day[:4], day[:7], day, "scooter")
    return dict(zip(MOBILITY_STAGING.columns, row)) | values


def make_ping_line(second: int = 0, **values) -> str:
    return ",".join(
        "" if value is None else str(value) for value in ping(second, **values).values()
    )


def write_ping_file(
    landing_dir: Path, day: str, lines: list[str], header: str = PING_HEADER
) -> None:
    """Write one day's ping file to the landing directory."""
    file = landing_dir / ping_path(day)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("".join(f"{line}\n" for line in [header, *lines]), encoding="utf-8")


def write_weather_file(landing_dir: Path, lines: list[str]) -> None:
    landing_dir.mkdir(parents=True, exist_ok=True)
    (landing_dir / "weather.csv").write_text(
        "".join(f"{line}\n" for line in [WEATHER_HEADER, *lines]), encoding="utf-8"
    )


def make_arrow_table(rows: list, ddl: str) -> pa.Table:
    """Build an Arrow table from dictionaries or tuples."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, rows: list, ddl: str = MOBILITY_STAGING.ddl
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def bag(rows: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, ignoring order and counting duplicates."""
    return Counter(tuple(row) for row in rows.select(*columns or ["*"]).collect())


def great_circle_metres(lat1, lng1, lat2, lng2):
    """Compute the great-circle distance in metres from the chord length between two points."""
    lat1, lng1, lat2, lng2 = map(np.radians, (lat1, lng1, lat2, lng2))
    xy_distance = np.abs(
        np.cos(lat1) * np.exp(1j * lng1) - np.cos(lat2) * np.exp(1j * lng2)
    )
    return (
        2
        * 6_371_000
        * np.arcsin(
            np.minimum(np.hypot(xy_distance, np.sin(lat1) - np.sin(lat2)) / 2, 1)
        )
    )


@contextmanager
def side_by_side(request, check: Callable[..., None]) -> Iterator[dict[tuple, Future]]:
    """Run `check` concurrently with the parameters of every selected test that uses the calling fixture.

    A single job on such small inputs leaves most cores idle. Yields a dict of futures keyed by parameter values.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {tuple(case.values()): pool.submit(check, **case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


class SimulatedCrash(BaseException):
    """Simulates process termination. The code under test must not catch it."""


@contextmanager
def killed_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch a function to raise `SimulatedCrash` from invocation number `call` on, and expect the block to raise it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) >= call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, name, inject_crash)
        yield


def get_parquet_mtimes(directory: str | Path) -> dict[str, int]:
    """Return the modification time of every Parquet file under a local directory, including hidden files."""
    return {
        str(file.relative_to(directory)): file.stat().st_mtime_ns
        for file in Path(directory).rglob("*.parquet")
    }


def run_sql(sql: str, dataset_dir: str) -> pa.Table:
    """Run DuckDB SQL over a dataset."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{dataset_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a small tolerance."""
    actual_table = actual.toArrow()
    assert (actual_table.schema.names, actual_table.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual_table.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual_table.column_names,
        _sort_table(actual_table).columns,
        _sort_table(expected).columns,
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls of {name} differ"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                1e-9,
                1e-7,
                False,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_float_cols = [
        pc.round(column, 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(position): column
            for position, column in enumerate(non_float_cols + rounded_float_cols)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
