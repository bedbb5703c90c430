"""Spark session setup and job utilities: shared scratch storage and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kickstand.sources.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MAX_CONCURRENT_ACTIONS = 16
_MATERIALIZED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32

# Per-session reference count of the active writes that rely on the concurrent writer setting.
_UNSORTED_WRITES: Counter[str] = Counter()
_UNSORTED_WRITES_LOCK = threading.Lock()

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Recording the Python call site of every column costs more than building the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The same plans run for every batch and day. These settings let their generated code be compiled only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM does not JIT-compile longer methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a Spark session for the CLI. These settings do not affect job results."""
    builder = SparkSession.builder.appName("kickstand").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kickstand-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/kickstand/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write `rows` to the shared folder as Parquet and return a DataFrame that reads them back.

    This truncates the lineage, and the result survives executor loss. It also gives Spark accurate size
    statistics: in a join, the result is broadcast if it is under the session's broadcast threshold and
    shuffled otherwise.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path, compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED[materialized_df] = path
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results, e.g. between loop iterations. They must not be read again."""
    for df in materialized_dfs:
        parent, _, name = _MATERIALIZED.pop(df).rpartition("/")
        Folder(df.sparkSession, parent).delete(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers so that partitioned writes avoid sorting and spilling.

    The limit covers a month of daily partitions. A task that exceeds it falls back to sorting the remaining rows.
    A limit already set on the session is left unchanged.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _UNSORTED_WRITES_LOCK:
        if (
            owns_setting := _UNSORTED_WRITES[session_id]
            or spark.conf.get(_MAX_OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(_MAX_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
            _UNSORTED_WRITES[session_id] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _UNSORTED_WRITES_LOCK:
                _UNSORTED_WRITES[session_id] -= 1
                if not _UNSORTED_WRITES[session_id]:
                    del _UNSORTED_WRITES[session_id]
                    spark.conf.unset(_MAX_OPEN_FILES_SETTING)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all to finish, and return their results in order."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
