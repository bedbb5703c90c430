"""Publish trips with role-based row- and column-level access control.

Each audience has its own folder, `role=<role>/reader=<audience>`, on which access can be granted. Restricted data
is never written to that folder, so it does not need to be masked.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.operators.frames import union_all
from kickstand.schemas import CITY
from kickstand.session import cached
from kickstand.sources.folder import Folder
from kickstand.sources.handover import CommitProtocol
from kickstand.sources.literal import create_literal_df
from kickstand.sources.warehouse import (
    PARTITION_COLUMN,
    Days,
    filter_by_days,
    partition_folder,
    partition_value,
)


@dataclass(frozen=True)
class Role:
    """An access role that grants the given `columns` of the trips matching the SQL predicate `rows`.

    Each non-null value of `audience_column` defines an audience that receives only its own trips.
    Without an audience column, the role has a single audience, `all`.
    """

    name: str
    columns: Sequence[str]
    audience_column: str | None = None
    rows: str = "true"

    def __post_init__(self) -> None:
        if not re.fullmatch("[a-z][a-z0-9_-]*", self.name):
            raise ValueError(
                f"{self.name!r} is no name for a role: use small letters, digits, _ and -."
            )


_PARTITION_COLUMNS = ("role", "reader", PARTITION_COLUMN)
_COMMON_COLUMNS = (*CITY, "dd", "type", "time_diff")
_TIME_LOCATION_COLUMNS = (
    "start_time",
    "end_time",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
)

# The default access policy and the ping columns it requires.
ACCESS_POLICY = (
    Role(
        "provider",
        (*_COMMON_COLUMNS, "sign", "code", *_TIME_LOCATION_COLUMNS),
        audience_column="provider",
        rows="provider <> ''",
    ),
    Role(
        "authority",
        (*_COMMON_COLUMNS, *_TIME_LOCATION_COLUMNS),
        audience_column="country",
    ),
    Role("analyst", _COMMON_COLUMNS, rows="type = 'ride'"),
)
DETAIL_COLUMNS = (*CITY, "code", "provider")


class Publication:
    """A folder of published trips that is updated atomically, like a table."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._handover = CommitProtocol(self.folder, "publish")

    def path_for(self, role: str, audience: str = "all") -> str:
        """Return the folder path for an audience. Names that are not path-safe are hashed."""
        return self.folder.path_of(
            f"role={role}/{partition_folder(audience, 'reader')}"
        )

    def publish(
        self, trips: DataFrame, policy: Sequence[Role], days: Days = None
    ) -> None:
        """Overwrite the given day partitions for all audiences.

        If the policy has changed since the last publish, all days are republished from `trips` so that no audience
        retains data to which its access was revoked.
        """
        if not policy or len({role.name for role in policy}) < len(policy):
            raise ValueError(
                "A policy needs one or more roles, each with a name of its own."
            )
        grants = [
            [
                role.name,
                role.audience_column,
                role.rows,
                _apply_role_policy(trips, role).schema.toDDL(),
            ]
            for role in policy
        ]
        if grants != self._handover.facts.get("grants", grants):
            days = None
        with cached(filter_by_days(trips, days)) as selected_trips:
            for index, role in enumerate(policy):
                role_df = _apply_role_policy(
                    selected_trips.withColumn(
                        PARTITION_COLUMN, partition_value(F.col("dd"))
                    ),
                    role,
                    PARTITION_COLUMN,
                )
                role_df = role_df.withColumns(
                    {
                        "role": F.lit(role.name),
                        "reader": partition_value(F.col("audience")),
                    }
                )
                self._handover.write_aside(
                    role_df.hint("rebalance", *_PARTITION_COLUMNS),
                    *_PARTITION_COLUMNS,
                    add=index > 0,
                )
        self._handover.publish(_list_day_folders(self.folder, days), grants=grants)

    def read(self) -> DataFrame:
        """Return all published rows with their `role` and `audience`. Columns not granted to a role are null."""
        spark = self.folder.spark
        folders = self._handover.current(
            _list_day_folders(self.folder), _list_day_folders
        )
        role_dfs = [create_literal_df(spark, [], "role string, audience string")]
        for role, *_, ddl in self._handover.facts.get("grants", []):
            paths = [
                self.folder.path_of(folder)
                for folder in folders
                if f"role={role}/" in folder
            ]
            reader = spark.read.schema(ddl).option("recursiveFileLookup", True)
            role_df = (
                reader.parquet(*paths) if paths else create_literal_df(spark, [], ddl)
            )
            role_dfs.append(role_df.withColumn("role", F.lit(role)))
        return union_all(role_dfs)


def _apply_role_policy(trips: DataFrame, role: Role, *extra_cols: str) -> DataFrame:
    audience = (
        F.col(role.audience_column).cast("string")
        if role.audience_column
        else F.lit("all")
    )
    return (
        trips.filter(role.rows)
        .filter(audience.isNotNull())
        .select(audience.alias("audience"), *role.columns, *extra_cols)
    )


def _list_day_folders(folder: Folder, days: Days = None) -> list[str]:
    partitions = None if days is None else set(map(partition_folder, days))
    role_dirs = (name for name in folder.list() if name.startswith("role="))
    audience_dirs = (
        f"{role_dir}/{name}" for role_dir in role_dirs for name in folder.list(role_dir)
    )
    return [
        f"{path}/{day}"
        for path in audience_dirs
        for day in folder.list(path)
        if partitions is None or day in partitions
    ]
