"""DataFrame helpers shared by several reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_values(
    df: DataFrame, col_name: str, values: Sequence[str | int]
) -> DataFrame:
    """Replicate each row once per value in a short list of literals, storing the value in `col_name`."""
    return df.withColumn(col_name, F.explode(F.lit(list(values))))
