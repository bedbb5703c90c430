"""Tests for source mixing: per-source targets, tree-based quota splitting and the mixed output."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kickstand.llm.mixing import (
    MixConfig,
    capped_targets,
    mix_documents,
    plan_mix,
    split_quotas,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    document,
    documents,
    get_physical_plan,
    prose,
    words,
)
from tests.support import bag

RECIPE = MixConfig(
    (5, 2, 1), budget=1.5, max_epochs=2, block_words=40, shard_blocks=200
)
SOURCES = ["hot"] * 6 + ["Z", "a", "é", None]
ROWS = [document(n, prose(n, 1 + n % 37), source=SOURCES[n % 10]) for n in range(1500)]


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(documents(spark, ROWS), RECIPE).orderBy("doc_id").collect()


@pytest.mark.parametrize(
    ("sizes", "weights", "targets"),
    [
        ([100, 100], [1, 1], [150, 150]),
        ([10, 100, 890], [5, 2, 1], [20, 200, 1280]),
        ([10, 70, 120], [5, 2, 1], [20, 140, 140]),
        ([0, 100, 100], [5, 0, 1], [0, 0, 200]),
        ([], [], []),
    ],
)
def test_redistributes_excess_until_no_target_exceeds_cap(sizes, weights, targets):
    assert capped_targets(sizes, weights, 1.5, 2) == pytest.approx(targets)


def test_split_quotas_is_exact_and_consistent_across_shard_ranges():
    quotas = np.array([30_000, 0, 7, 69_999])
    shards, offsets, counts = map(
        np.array, zip(*split_quotas(quotas, 1000, range(1000), seed=3))
    )
    assert shards.tolist() == list(range(1000))
    assert (counts.sum(axis=0).tolist(), set(counts.sum(axis=1))) == (
        quotas.tolist(),
        {100, 101},
    )
    assert np.array_equal(offsets, counts.cumsum(axis=0) - counts)
    # The variance of a source's per-shard block count should match that of a full shuffle.
    assert counts[:, 0].var() == pytest.approx(100 * 0.3 * 0.7, rel=0.15)
    assert np.array_equal(
        [
            shard_counts
            for *_, shard_counts in split_quotas(quotas, 1000, range(617, 620), seed=3)
        ],
        counts[617:620],
    )


def test_each_source_is_within_half_a_document_of_its_target(plan):
    sources = ["Z", "a", "hot", "é", None]
    sizes = [
        sum(len(words(row[1])) for row in ROWS if row[3] == source)
        for source in sources
    ]
    for source, size, target in zip(
        sources, sizes, capped_targets(sizes, [5, 2, 1, 5, 2], 1.5, 2)
    ):
        source_plan = [
            entry for entry, row in zip(plan, ROWS, strict=True) if row[3] == source
        ]
        assert {(entry.source_size, entry.target) for entry in source_plan} == {
            (size, target)
        }
        assert abs(sum(entry.taken for entry in source_plan) - target) <= 37 / 2
        assert {entry.taken / entry.size for entry in source_plan} == {
            np.floor(target / size),
            np.ceil(target / size),
        }


def test_mix_matches_plan_with_balanced_shuffled_shards_regardless_of_partitioning(
    spark, plan
):
    docs = with_conflicting_columns(documents(spark, ROWS[::-1]).repartition(5))
    mixed = (
        mix_documents(docs, RECIPE)
        .withColumn("partition", F.spark_partition_id())
        .collect()
    )
    assert list(mixed[0].document.asDict()) == docs.columns
    expected = Counter(
        (row, shard) for row, entry in zip(ROWS, plan) for shard in entry.shards
    )
    assert Counter((tuple(row.document[:5]), row.shard) for row in mixed) == expected

    hot_fraction = np.mean([row.document.source == "hot" for row in mixed])
    for shard in range(6):
        shard_rows = [row for row in mixed if row.shard == shard]
        is_hot = np.array([row.document.source == "hot" for row in shard_rows])
        assert {row.partition for row in shard_rows} == {shard}
        assert len(shard_rows) == pytest.approx(len(mixed) / 6, rel=0.15)
        assert [half.mean() for half in np.array_split(is_hot, 2)] == pytest.approx(
            [hot_fraction] * 2, abs=0.15
        )


def test_plan_handles_edge_case_rows_and_excludes_unconfigured_sources(spark):
    plan_df = plan_mix(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
        MixConfig({"books": 1, None: 1, "Web": 1}, max_epochs=3),
    )
    sizes = [len(words(row[1])) for row in EDGE_CASE_ROWS]
    expected = [
        (row[0], size, 0 if row[3] == "web" else 3 * size)
        for row, size in zip(EDGE_CASE_ROWS, sizes)
    ]
    assert bag(plan_df, "doc_id", "size", "taken") == Counter(expected)


def test_blocks_are_not_broadcast_and_no_text_is_shuffled(spark):
    physical_plan = get_physical_plan(plan_mix(documents(spark, ROWS), RECIPE))
    assert (
        re.search(r"SortMergeJoin \[source_index#\d+, block#", physical_plan)
        and "text#" not in physical_plan
    )
