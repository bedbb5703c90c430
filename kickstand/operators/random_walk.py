"""Stationary distribution of a random walk with restarts (PageRank), on one weighted graph per group."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.session import materialize, release

# Graphs with more edges than this are solved with distributed joins instead of in a single task.
EDGES_PER_TASK = 2_000_000

_CHECKPOINT_INTERVAL = 5

_FROM = ("from_lat", "from_lng")
_TO = ("to_lat", "to_lng")
_CELL = ("cell_lat", "cell_lng")


def stationary_shares(
    edges: DataFrame,
    group_cols: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-12,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return each cell's stationary probability within its group as `share`, given edges with a `weight`.

    With probability `damping` the walk follows an edge chosen in proportion to its weight. Otherwise, and always
    from a cell with no outgoing edges, it restarts at a random cell of the group. Both kinds of restart are
    uniform, so the shares are proportional to the solution of `visits = 1 + damping * inflow(visits)`.
    """
    if not 0 < damping < 1:
        raise ValueError("The damping must lie between 0 and 1.")
    iterations = math.ceil(math.log(tolerance) / math.log(damping))
    edges = materialize(edges.select(*group_cols, *_FROM, *_TO, "weight"), "walk-edges")
    large_groups = (
        edges.groupBy(*group_cols).count().where(F.col("count") > edges_per_task)
    )
    if large_groups.isEmpty():
        return _shares_in_tasks(edges, group_cols, damping, iterations)
    small_shares = _shares_in_tasks(
        edges.join(large_groups, list(group_cols), "left_anti"),
        group_cols,
        damping,
        iterations,
    )
    large_shares = _shares_by_joins(
        edges.join(large_groups, list(group_cols), "left_semi"),
        group_cols,
        damping,
        iterations,
    )
    return small_shares.unionByName(large_shares)


def _shares_in_tasks(
    edges: DataFrame, group_cols: Sequence[str], damping: float, iterations: int
) -> DataFrame:
    def compute_pagerank(key: tuple, graph: pd.DataFrame) -> pd.DataFrame:
        endpoints = np.vstack(
            [graph[list(_FROM)].to_numpy(), graph[list(_TO)].to_numpy()]
        )
        cells, cell_indices = np.unique(endpoints, axis=0, return_inverse=True)
        src, dst = cell_indices.reshape(2, -1)
        weight = graph.weight.to_numpy(float)
        transition_prob = damping * weight / np.bincount(src, weight)[src]
        visits = np.ones(len(cells))
        for _ in range(iterations):
            visits = 1 + np.bincount(dst, transition_prob * visits[src], len(cells))
        return pd.DataFrame(cells, columns=_CELL).assign(
            share=visits / visits.sum(), **dict(zip(group_cols, key))
        )

    schema = f"{edges.select(*group_cols).schema.toDDL()}, cell_lat bigint, cell_lng bigint, share double"
    return edges.groupBy(*group_cols).applyInPandas(compute_pagerank, schema)


def _shares_by_joins(
    edges: DataFrame, group_cols: Sequence[str], damping: float, iterations: int
) -> DataFrame:
    src_keys = [*group_cols, *_FROM]
    outflow = edges.groupBy(src_keys).agg(F.sum("weight").alias("outflow"))
    transition_prob = damping * F.col("weight") / F.col("outflow")
    transitions = materialize(
        edges.join(outflow, src_keys).withColumn("chance", transition_prob),
        "walk-moves",
    )
    cells = (
        transitions.select(src_keys)
        .union(transitions.select(*group_cols, *_TO))
        .distinct()
    )
    visits = restarts = materialize(
        cells.withColumn("visits", F.lit(1.0)), "walk-cells"
    )

    checkpoints = []
    for iteration in range(1, iterations + 1):
        inflow = transitions.join(visits, src_keys).select(
            *group_cols, *_TO, F.col("chance") * F.col("visits")
        )
        visits = (
            restarts.union(inflow)
            .groupBy(src_keys)
            .agg(F.sum("visits").alias("visits"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            visits = materialize(visits, "walk-visits")
            release(*checkpoints)
            checkpoints = [visits]

    totals = visits.groupBy(*group_cols).agg(F.sum("visits").alias("total"))
    shares = visits.join(totals, list(group_cols)).select(
        *src_keys, (F.col("visits") / F.col("total")).alias("share")
    )
    return shares.withColumnsRenamed(dict(zip(_FROM, _CELL)))
