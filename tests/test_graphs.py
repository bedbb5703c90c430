"""Test connected components, PageRank and transport plans against brute force, below and above single-task limits."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from kickstand import specs
from kickstand.catalog import QUERIES
from kickstand.operators import transport
from kickstand.operators.components import connected_components, label_patches
from kickstand.operators.random_walk import stationary_shares
from kickstand.operators.transport import solve_min_cost_flow, plan_moves
from tests.support import make_dataframe, great_circle_metres, run_sql

CELL_SCHEMA = "city string, cell_lat bigint, cell_lng bigint"


def flood_fill(cells: set[tuple]) -> dict[tuple, tuple]:
    labels = {}
    for seed in sorted(cells):
        queue = [seed]
        for city, row, column in queue:
            if (city, row, column) in cells and (city, row, column) not in labels:
                labels[city, row, column] = seed
                queue += [
                    (city, row + dy, column + dx)
                    for dy in (-1, 0, 1)
                    for dx in (-1, 0, 1)
                ]
    return labels


def exact_pagerank(edges: list[tuple], damping: float) -> dict[tuple, float]:
    """Solve the PageRank balance equations for (from_lat, from_lng, to_lat, to_lng, weight) edges."""
    cells = sorted({edge[:2] for edge in edges} | {edge[2:4] for edge in edges})
    weights = np.zeros((len(cells), len(cells)))
    for edge in edges:
        weights[cells.index(edge[:2]), cells.index(edge[2:4])] += edge[4]
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = damping * weights / weights.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(cells)
    return dict(
        zip(
            cells,
            np.linalg.solve(
                transition_matrix.T - np.eye(len(cells)) + 1, np.ones(len(cells))
            ),
        )
    )


def count_rebalanced_surpluses(moves) -> Counter:
    net_outflow = Counter()
    for move in moves:
        net_outflow[move.city, move.from_lat, move.from_lng] += move.vehicles_num
        net_outflow[move.city, move.to_lat, move.to_lng] -= move.vehicles_num
    return net_outflow


def has_improving_cycle(moves) -> bool:
    """Return whether reassigning destinations along a cycle of moves reduces distance, proving the plan suboptimal."""
    endpoints = (
        np.array(
            [[move.from_lat, move.from_lng, move.to_lat, move.to_lng] for move in moves]
        )
        + 0.5
    ) / 200
    detour = great_circle_metres(
        endpoints[:, None, 0], endpoints[:, None, 1], endpoints[:, 2], endpoints[:, 3]
    )
    detour -= detour.diagonal().copy()[:, None] - 1e-3
    for via in range(len(moves)):
        detour = np.minimum(detour, detour[:, via, None] + detour[via])
    return bool((detour.diagonal() < 0).any())


def test_connected_components_of_shuffled_chain_and_pair(spark):
    nodes = random.Random(1).sample(range(60), 60)
    edges = make_dataframe(
        spark,
        [*itertools.pairwise(nodes), (70, 71), (71, 70), (80, 80)],
        "a int, b int",
    )
    assert sorted(connected_components(edges).collect()) == [
        *((node, 0) for node in range(1, 60)),
        (71, 70),
    ]


@pytest.mark.parametrize("tile", [3, 512])
def test_patch_labels_match_flood_fill(spark, tile):
    rng = random.Random(2)
    cells = {
        (city, rng.randint(-15, 15), rng.randint(-15, 15))
        for city in "ab"
        for _ in range(450)
    }
    cells |= {("a", 2**62, -(2**62)), ("a", 2**62 - 1, -(2**62) - 1)}
    labelled = label_patches(
        make_dataframe(spark, list(cells), CELL_SCHEMA), ["city"], tile
    ).collect()
    assert len(labelled) == len(cells)
    assert {tuple(row[:3]): tuple(row.patch) for row in labelled} == flood_fill(cells)


@pytest.mark.parametrize(("damping", "tolerance"), [(0.3, 1e-8), (0.85, 1e-6)])
def test_distributed_and_single_task_pagerank_match_exact_solution(
    spark, damping, tolerance
):
    rng = random.Random(3)
    graphs = {
        "large": [
            (*(rng.randint(-2, 2) for _ in range(4)), rng.randint(1, 9))
            for _ in range(30)
        ],
        "small": [(0, 0, 0, 0, 5), (0, 0, 1, 1, 1)],
    }
    ddl = "city string, from_lat bigint, from_lng bigint, to_lat bigint, to_lng bigint, weight bigint"
    edges = make_dataframe(
        spark, [(city, *edge) for city, graph in graphs.items() for edge in graph], ddl
    )
    shares = stationary_shares(
        edges, ["city"], damping, tolerance, edges_per_task=10
    ).collect()
    exact = {city: exact_pagerank(graph, damping) for city, graph in graphs.items()}
    expected = {
        (city, *cell): share for city in graphs for cell, share in exact[city].items()
    }
    assert {tuple(row[:3]): row.share for row in shares} == pytest.approx(
        expected, abs=tolerance
    )


def test_cell_flow_rank_matches_exact_pagerank_of_ride_flows(spark, any_data):
    flows = (
        run_sql(specs.statement("ride_flows"), any_data)
        .to_pandas()
        .groupby(["city", "country"])
    )
    expected = {
        (*city, *cell): share
        for city, edges in flows
        for cell, share in exact_pagerank(
            list(edges.iloc[:, 2:7].itertuples(index=False, name=None)), 0.85
        ).items()
    }
    actual = {
        tuple(row[:4]): row.share
        for row in QUERIES["cell_flow_rank"](spark, any_data).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("seed", range(20))
def test_simplex_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    sources, sinks = (
        np.unique(rng.integers(4, size=6), return_inverse=True)[1] for _ in range(2)
    )
    cost = rng.integers(4, size=(sources.max() + 1, sinks.max() + 1)).astype(float)
    flows, dual_prices = solve_min_cost_flow(
        cost, np.bincount(sources).tolist(), np.bincount(sinks).tolist()
    )
    assert sorted(
        source for source, _, amount in flows for _ in range(amount)
    ) == sorted(sources)
    assert sorted(sink for _, sink, amount in flows for _ in range(amount)) == sorted(
        sinks
    )
    optimum = min(
        cost[sources, assignment].sum() for assignment in itertools.permutations(sinks)
    )
    assert sum(cost[source, sink] * amount for source, sink, amount in flows) == optimum
    assert (cost - dual_prices).min(axis=1)[sources].sum() + dual_prices[
        sinks
    ].sum() == optimum


def test_blockwise_plan_is_near_optimal_alongside_higher_cost_city(spark):
    rng, surplus = np.random.default_rng(4), Counter()
    for start in rng.normal(0, 8, size=(3000, 2)):
        surplus["a", *map(int, np.floor(start))] -= 1
        surplus["a", *map(int, np.floor(start + rng.normal(0, 2, size=2)))] += 1
    for row in range(300):
        surplus["costly", row, 0], surplus["costly", row, 5000] = 70, -70
    balances = make_dataframe(
        spark,
        [(*cell, amount) for cell, amount in surplus.items()],
        f"{CELL_SCHEMA}, surplus bigint",
    )
    exact_plan, blockwise_plan = (
        plan_moves(balances, ["city"], 200, size, slack=0.05).collect()
        for size in (2000, 200)
    )
    assert (
        count_rebalanced_surpluses(exact_plan)
        == count_rebalanced_surpluses(blockwise_plan)
        == surplus
    )
    optimum, cost = (
        sum(m.vehicles_num * m.distance_m for m in plan if m.city == "a")
        for plan in (exact_plan, blockwise_plan)
    )
    assert optimum * (1 - 1e-9) <= cost <= optimum * 1.05


def test_large_city_converges_near_optimum_without_increasing_block_size(
    spark, monkeypatch
):
    # Moving the vehicles of all 2,500 cells due north is optimal, since no plan can cover fewer degrees of latitude.
    amounts = {
        (row, column): 1 + (row * column) % 3
        for row in range(50)
        for column in range(50)
    }
    surplus = Counter(
        {("a", row, column): amount for (row, column), amount in amounts.items()}
    )
    surplus.subtract(
        {("a", row + 50, column): amount for (row, column), amount in amounts.items()}
    )
    original_sweep, block_sizes = transport._sweep, []

    def spy_on_sweep(moves, *args):
        block_sizes.append(moves.first()["_block_size"])
        return original_sweep(moves, *args)

    monkeypatch.setattr(transport, "_sweep", spy_on_sweep)
    balances = make_dataframe(
        spark,
        [(*cell, amount) for cell, amount in surplus.items()],
        f"{CELL_SCHEMA}, surplus bigint",
    )
    plan = plan_moves(balances, ["city"], 200, moves_per_block=300).collect()
    assert count_rebalanced_surpluses(plan) == surplus
    optimum = sum(amounts.values()) * great_circle_metres(0, 0, 50 / 200, 0)
    assert (
        optimum * (1 - 1e-9)
        <= sum(move.vehicles_num * move.distance_m for move in plan)
        <= optimum * 1.1
    )
    assert set(block_sizes) == {300}


def test_rebalancing_plan_balances_every_cell_at_minimum_cost(spark, any_data):
    sql = """
        SELECT city, country, floor(unnest([start_lat, end_lat]) * 200) AS y,
            floor(unnest([start_lng, end_lng]) * 200) AS x, unnest([-1, 1]) AS change
        FROM $measured_rides WHERE plausible
    """
    plan = QUERIES["rebalancing_plan"](spark, any_data).collect()
    assert all(move.vehicles_num >= 1 for move in plan)
    for (city, country), endpoints in (
        run_sql(specs.expand_references(sql), any_data)
        .to_pandas()
        .groupby(["city", "country"])
    ):
        moves = [move for move in plan if (move.city, move.country) == (city, country)]
        assert count_rebalanced_surpluses(moves) == Counter(
            endpoints.groupby(["city", "y", "x"]).change.sum().to_dict()
        )
        assert not (moves and has_improving_cycle(moves))
