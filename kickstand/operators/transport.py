"""Near-optimal transport plans that move each cell's surplus to cells with a deficit.

Any feasible plan can be improved piecewise: a block of its moves is a balanced subproblem, and solving the block
exactly keeps the whole plan feasible (domain decomposition, after Benamou 1994). Each sweep partitions a group's
moves into blocks along a new direction, until the group's plan is provably within tolerance of the optimum.

The lower bound comes from duality. For any price function that differs between two locations by at most their
distance, no plan costs less than the price of all surpluses minus that of all deficits. Good prices come from solving
the group on a coarser grid of tiles. If progress stalls before the duality gap is within tolerance, the group's block
size and tile limit double. Both eventually yield the exact solution, so every group converges.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from kickstand.functions.geo import EARTH_RADIUS_M, cell_centre, distance_m
from kickstand.operators.crowds import join_lookup
from kickstand.operators.frames import explode_values, union_all
from kickstand.operators.sequences import with_running_total
from kickstand.session import materialize

# Initial block size for every group.
MOVES_PER_BLOCK = 2_000

# A group's block size doubles after a sweep that reduces its cost by less than this fraction.
_MIN_RELATIVE_SAVING = 0.02

# Number of vehicles matched per batch when building the initial plan.
_MATCHING_BATCH_SIZE = 10_000

_GOLDEN_ANGLE = math.pi * (3 - math.sqrt(5))
_PRICING_BATCH_SIZE = 20_000

_CELL = ["cell_lat", "cell_lng"]
_FROM = ["from_lat", "from_lng"]
_TO = ["to_lat", "to_lng"]


def plan_moves(
    balances: DataFrame,
    groups: Sequence[str],
    grid: int,
    moves_per_block: int = MOVES_PER_BLOCK,
    slack: float = 0.1,
) -> DataFrame:
    """Return the moves, with `vehicles_num` and `distance_m`, that rebalance each cell's `surplus` within its group.

    Cells (`cell_lat`, `cell_lng`) lie on a grid of `grid` cells per degree, and each group's surpluses must sum
    to 0. Each group's plan costs at most `1 + slack` times its optimum, independently of the other groups.
    """
    cells = materialize(balances.where("surplus != 0"), "balances")
    moves = _build_initial_moves(cells, groups)
    converged_moves = []
    initial_state = {
        "_block_size": F.lit(moves_per_block),
        "_earlier_cost": F.lit(math.inf),
    }
    unconverged = materialize(
        cells.select(*groups).distinct().withColumns(initial_state), "groups"
    )
    for iteration in itertools.count():
        moves = _sweep(
            join_lookup(moves, unconverged, groups),
            groups,
            grid,
            iteration * _GOLDEN_ANGLE,
        )
        unconverged = _filter_unconverged_groups(
            unconverged, moves, cells, groups, grid, slack
        )
        converged_moves.append(moves.join(unconverged, list(groups), "left_anti"))
        if unconverged.isEmpty():
            return (
                union_all(converged_moves)
                .drop("_block")
                .withColumn("distance_m", _move_distance(grid))
            )


def solve_min_cost_flow(
    cost: np.ndarray, supply: Sequence[int], demand: Sequence[int]
) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    """Solve a balanced transportation problem with the network simplex method.

    Returns (source, target, amount) triples and the dual prices of the targets.
    """
    num_sources = len(supply)
    # Scale the amounts and perturb each supply by 1 to rule out degenerate pivots, which could cause cycling.
    scale = 2 * num_sources + 1
    remaining = [amount * scale + 1 for amount in supply] + [
        amount * scale for amount in demand
    ]
    remaining[-1] += num_sources

    # The basis is a spanning tree over sources and targets; `flows[a][b]` is the flow on the edge between a and b.
    flows: list[dict[int, int]] = [{} for _ in remaining]
    for source in range(num_sources):
        for target in (np.argsort(cost[source]) + num_sources).tolist():
            if amount := min(remaining[source], remaining[target]):
                flows[source][target] = flows[target][source] = amount
                remaining[source] -= amount
                remaining[target] -= amount
            if not remaining[source]:
                break

    parent = [-1] * len(flows)
    depth = [0] * len(flows)
    price = np.zeros(len(flows))

    def attach_subtree(root: int, new_parent: int) -> None:
        queue = [(root, new_parent)]
        for node, parent_node in queue:
            parent[node], depth[node] = parent_node, depth[parent_node] + 1
            price[node] = (
                cost[min(node, parent_node), max(node, parent_node) - num_sources]
                - price[parent_node]
            )
            queue.extend(
                (neighbour, node)
                for neighbour in flows[node]
                if neighbour != parent_node
            )

    def pivot(source: int, target: int) -> None:
        paths = [source], [target]
        while paths[0][-1] != paths[1][-1]:
            deeper_path = max(paths, key=lambda path: depth[path[-1]])
            deeper_path.append(parent[deeper_path[-1]])
        # Flow alternately decreases and increases along both paths; the first edge to reach zero leaves the basis.
        amount, side, leaving_node = min(
            (flows[node][parent[node]], side, node)
            for side, path in enumerate(paths)
            for node in path[:-1:2]
        )
        for path in paths:
            for i, (node, parent_node) in enumerate(itertools.pairwise(path)):
                flows[node][parent_node] = flows[parent_node][node] = flows[node][
                    parent_node
                ] + (amount if i % 2 else -amount)
        del (
            flows[leaving_node][parent[leaving_node]],
            flows[parent[leaving_node]][leaving_node],
        )
        flows[source][target] = flows[target][source] = amount
        attach_subtree(*((target, source) if side else (source, target)))

    for child in flows[0]:
        attach_subtree(child, 0)
    batch_rows = max(_PRICING_BATCH_SIZE // len(demand), 1)
    tolerance = 1e-9 * cost.max()
    improved = True
    while improved:
        improved = False
        for start in range(0, num_sources, batch_rows):
            savings = (
                price[:num_sources, None][start : start + batch_rows]
                + price[num_sources:]
                - cost[start : start + batch_rows]
            )
            row, column = divmod(int(savings.argmax()), len(demand))
            if savings[row, column] > tolerance:
                pivot(start + row, num_sources + column)
                improved = True

    unscaled_flows = (
        (a, b - num_sources, (flow + num_sources) // scale)
        for a in range(num_sources)
        for b, flow in flows[a].items()
    )
    return [move for move in unscaled_flows if move[2]], price[num_sources:]


def _move_distance(grid: int) -> Column:
    return distance_m(*(cell_centre(F.col(name), grid) for name in _FROM + _TO))


def _build_initial_moves(cells: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Build a feasible plan by matching the n-th unit of supply to the n-th unit of demand, both ordered by cell."""
    cell = F.struct(*_CELL)
    is_source = F.col("gives")
    vehicles = F.abs("surplus")
    end = F.col("running_total")
    cumulative = with_running_total(
        cells.withColumn("gives", F.col("surplus") > 0),
        [*groups, "gives"],
        _CELL,
        vehicles,
    )
    batch_ids = F.sequence(
        F.floor((end - vehicles) / _MATCHING_BATCH_SIZE),
        F.floor((end - 1) / _MATCHING_BATCH_SIZE),
    )
    position = F.least(
        end - F.col("stretch") * _MATCHING_BATCH_SIZE, F.lit(_MATCHING_BATCH_SIZE)
    )
    boundaries = (
        cumulative.withColumn("stretch", F.explode(batch_ids))
        .groupBy(*groups, "stretch", position.alias("position"))
        .agg(
            F.max(F.when(is_source, cell)).alias("source"),
            F.max(F.when(~is_source, cell)).alias("target"),
        )
    )
    reverse_window = Window.partitionBy(*groups, "stretch").orderBy(F.desc("position"))
    source, target = (
        F.last(side, ignorenulls=True).over(reverse_window)
        for side in ("source", "target")
    )
    amount = F.col("position") - F.lead("position", default=0).over(reverse_window)
    moves = boundaries.select(
        *groups,
        source.alias("source"),
        target.alias("target"),
        amount.alias("vehicles_num"),
    )
    return moves.select(*groups, "source.*", "target.*", "vehicles_num").toDF(
        *groups, *_FROM, *_TO, "vehicles_num"
    )


def _sweep(
    moves: DataFrame, groups: Sequence[str], grid: int, direction: float
) -> DataFrame:
    """Partition each group's moves into blocks of `_block_size` along a compass direction and solve each exactly."""
    north, east = (
        F.col(start).cast("double") + F.col(end) for start, end in zip(_FROM, _TO)
    )
    projected = moves.withColumn(
        "_along", north * math.cos(direction) + east * math.sin(direction)
    )
    block_id = F.floor((F.col("running_total") - 1) / F.col("_block_size")).alias(
        "_block"
    )
    numbered = with_running_total(projected, groups, ["_along", *_FROM, *_TO], F.lit(1))
    blocks = numbered.select(*groups, block_id, *_FROM, *_TO, "vehicles_num")

    def solve_block(key: tuple, block_pdf: pd.DataFrame) -> pd.DataFrame:
        supply, demand = (
            block_pdf.groupby(columns).vehicles_num.sum() for columns in (_FROM, _TO)
        )
        sources = np.array(supply.index.tolist())
        targets = np.array(demand.index.tolist())
        flows, _ = solve_min_cost_flow(
            _great_circle_distances_m((sources + 0.5) / grid, (targets + 0.5) / grid),
            supply.tolist(),
            demand.tolist(),
        )
        solved = pd.DataFrame(
            [(*sources[a], *targets[b], n) for a, b, n in flows],
            columns=[*_FROM, *_TO, "vehicles_num"],
        )
        return solved.assign(**dict(zip([*groups, "_block"], key)))

    solved = _repartition_and_group(blocks, [*groups, "_block"]).applyInPandas(
        solve_block, blocks.schema
    )
    aggregations = F.sum("vehicles_num").alias("vehicles_num"), F.max("_block").alias(
        "_block"
    )
    return materialize(
        solved.groupBy(*groups, *_FROM, *_TO).agg(*aggregations), "moves"
    )


def _filter_unconverged_groups(
    unconverged: DataFrame,
    moves: DataFrame,
    cells: DataFrame,
    groups: Sequence[str],
    grid: int,
    slack: float,
) -> DataFrame:
    """Return the groups not yet proven to be within `slack` of optimal. A single-block plan is already optimal."""
    cost = F.col("cost")
    plans = moves.groupBy(*groups).agg(
        F.sum(F.col("vehicles_num") * _move_distance(grid)), F.max("_block")
    )
    multi_block = materialize(
        unconverged.join(
            plans.toDF(*groups, "cost", "last").where("last > 0"), list(groups)
        ),
        "groups",
    )
    if multi_block.isEmpty():
        return multi_block
    bounds = _compute_lower_bounds(
        join_lookup(cells, multi_block, groups), groups, grid
    )
    growth_factor = F.when(
        cost > F.col("_earlier_cost") * (1 - _MIN_RELATIVE_SAVING), 2
    ).otherwise(1)
    remaining = (
        multi_block.join(bounds, list(groups), "left")
        .fillna({"bound": 0})
        .where(cost > (1 + slack) * F.col("bound"))
    )
    next_state = {
        "_block_size": F.col("_block_size") * growth_factor,
        "_earlier_cost": cost,
    }
    return materialize(
        remaining.withColumns(next_state).select(unconverged.columns), "groups"
    )


def _compute_lower_bounds(
    cells: DataFrame, groups: Sequence[str], grid: int
) -> DataFrame:
    """Return a lower `bound` on each group's plan cost, omitting groups whose tiles are all balanced.

    A cell's price is the minimum, over all deficit tiles, of its distance to the tile minus the tile's dual price.
    """

    def compute_dual_prices(key: tuple, tiles: pd.DataFrame) -> pd.DataFrame:
        tiles = tiles.sort_values(["lat", "lng"])
        sources = tiles[tiles.surplus > 0]
        targets = tiles[tiles.surplus < 0]
        source_coords, target_coords = (
            side[["lat", "lng"]].to_numpy() for side in (sources, targets)
        )
        _, prices = solve_min_cost_flow(
            _great_circle_distances_m(source_coords, target_coords),
            sources.surplus.tolist(),
            (-targets.surplus).tolist(),
        )
        return pd.DataFrame(
            [(*key, np.column_stack([target_coords, prices]).tolist())],
            columns=[*groups, "targets"],
        )

    schema = f"{cells.select(*groups).schema.toDDL()}, targets array<array<double>>"
    prices = materialize(
        _repartition_and_group(
            _aggregate_tiles(cells, groups, grid), groups
        ).applyInPandas(compute_dual_prices, schema),
        "prices",
    )
    lat, lng = (cell_centre(F.col(name), grid) for name in _CELL)
    price = F.array_min(
        F.transform(
            "targets",
            lambda target: distance_m(lat, lng, target[0], target[1]) - target[2],
        )
    )
    priced_cells = join_lookup(
        cells,
        prices,
        groups,
        lookup_rows=prices.agg(F.sum(F.size("targets"))).first()[0] or 0,
    )
    return priced_cells.groupBy(*groups).agg(
        F.sum(F.col("surplus") * price).alias("bound")
    )


def _aggregate_tiles(cells: DataFrame, groups: Sequence[str], grid: int) -> DataFrame:
    """Sum surpluses per tile at the finest resolution at which a group has at most `_block_size` tiles."""
    tile_keys = [
        F.call_function("shiftright", F.col(name), F.col("shift")) for name in _CELL
    ]
    by_resolution = explode_values(cells, "shift", range(64)).groupBy(
        *groups, "_block_size", "shift"
    )
    # Always allow four tiles, which is enough to cover any group at the coarsest resolution.
    candidates = by_resolution.agg(F.count_distinct(*tile_keys).alias("tiles")).where(
        "tiles <= greatest(_block_size, 4)"
    )
    shifts = materialize(
        candidates.groupBy(*groups).agg(F.min("shift").alias("shift")), "tile-sizes"
    )
    centroid = (
        cell_centre(F.avg(f"cell_{axis}"), grid).alias(axis) for axis in ("lat", "lng")
    )
    tiles = (
        join_lookup(cells, shifts, groups)
        .groupBy(*groups, *tile_keys)
        .agg(*centroid, F.sum("surplus").alias("surplus"))
    )
    return tiles.where("surplus != 0").select(*groups, "lat", "lng", "surplus")


def _repartition_and_group(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Repartition before grouping so that Spark does not coalesce small but compute-heavy groups into one task."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *keys
    ).groupBy(*keys)


def _great_circle_distances_m(
    source_coords: np.ndarray, target_coords: np.ndarray
) -> np.ndarray:
    """Return the pairwise great-circle distances in metres between two arrays of (lat, lng)."""
    (lat1, lng1), (lat2, lng2) = (
        np.radians(source_coords).T[:, :, None],
        np.radians(target_coords).T,
    )
    haversine = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lng2 - lng1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine.clip(0, 1)))
