"""Test materialization to storage shared by all executors and error handling in concurrent actions."""

from __future__ import annotations

import time

import pytest

from kickstand.session import (
    SHARED_FOLDER_SETTING,
    run_concurrently,
    materialize,
    release,
    get_shared_folder,
)


@pytest.fixture
def session(spark):
    """Return an isolated session that allows changing the shared folder setting."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    return session


def test_materialize_writes_to_configured_shared_folder(session, tmp_path):
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    df = materialize(session.range(3), "numbers")
    assert df.count() == 3
    assert all(str(tmp_path) in file for file in df.inputFiles())


def test_cluster_requires_shared_folder(session, monkeypatch):
    session.conf.unset(SHARED_FOLDER_SETTING)
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(session)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []

    def slow_write() -> None:
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_write)
    assert finished


def test_release_accepts_only_materialized_dataframes(session, tmp_path):
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    first_df, second_df = (
        materialize(session.range(size), "numbers") for size in (2, 3)
    )
    release(first_df)
    with pytest.raises(KeyError):
        release(session.read.parquet(*second_df.inputFiles()))
    assert (len(list(tmp_path.glob("kickstand/*"))), second_df.count()) == (1, 3)
