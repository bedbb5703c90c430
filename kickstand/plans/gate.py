"""End-of-run data quality gate that checks that every table is non-empty."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.operators.frames import union_all
from kickstand.schemas import CORE_TABLES, Schema
from kickstand.sources.literal import create_literal_df
from kickstand.sources.warehouse import Days, Warehouse

log = logging.getLogger(__name__)


class EmptyTableError(ValueError):
    """Raised when a required table is missing or empty."""


@dataclass(frozen=True)
class GateResult:
    """Row counts by table, in the order the tables were checked."""

    counts: dict[str, int]

    @property
    def problem(self) -> str | None:
        """An error message naming the first empty table, or None if the gate passed."""
        empty_tables = [name for name, count in self.counts.items() if count == 0]
        return (
            f"The quality gate failed: {empty_tables[0]} is absent or empty"
            if empty_tables
            else None
        )

    def require(self) -> None:
        """Raise `EmptyTableError` if the gate failed."""
        if self.problem:
            raise EmptyTableError(self.problem)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (index, name, count, count > 0)
            for index, (name, count) in enumerate(self.counts.items(), start=1)
        ]
        return create_literal_df(
            spark,
            rows,
            "check_no int, table_name string, num_records bigint, passed boolean",
        )


def check_tables(
    warehouse: Warehouse, tables: Sequence[Schema] = CORE_TABLES, days: Days = None
) -> GateResult:
    """Count the rows in the given tables in a single job and log the result.

    Historical rows let a table pass even if today's partition is empty. Pass `days` to count only those
    partitions of the daily tables.
    """
    counts_df = union_all(
        warehouse.read(table, days).select(
            F.lit(table.name).alias("name"), F.count("*")
        )
        for table in tables
    )
    counts = dict(counts_df.collect())
    result = GateResult({table.name: counts[table.name] for table in tables})
    for name, count in result.counts.items():
        if count:
            log.info("%s has %d rows", name, count)
    if result.problem:
        log.error("%s", result.problem)
    return result
