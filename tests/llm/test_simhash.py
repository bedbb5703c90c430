"""Test SimHash fingerprints and their connected components against brute-force implementations."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kickstand.llm.pivots import initial_masks, find_near_duplicate_edges
from kickstand.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    mark_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    document,
    documents,
    split_lowercase_words,
    prose,
    documents_from_texts,
)
from tests.support import bag, make_dataframe

NEAR_DUPLICATES = [
    document(100 + n, f"{prose(n % 3, 600)} {prose(n, n % 7)}") for n in range(24)
]


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def find_pairs_within_hamming_distance(
    fingerprints: Iterable[int], max_bits: int = 4
) -> list[tuple[int, int]]:
    fingerprints = list(fingerprints)
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_bits
    ]


def find_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_components(rows: list[tuple]) -> list[tuple]:
    """Return (doc_id, fingerprint, minimum doc_id in the component, component size) for each row."""
    simhashes = [reference_simhash(row[1]) for row in rows]
    roots = find_component_roots(
        simhashes, find_pairs_within_hamming_distance(set(simhashes))
    )
    members = [
        [
            row[0]
            for row, other in zip(rows, simhashes)
            if roots[other] == roots[simhash]
        ]
        for simhash in simhashes
    ]
    min_ids = (
        min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for ids in members
    )
    return [
        (row[0], simhash, min_id, len(ids))
        for row, simhash, min_id, ids in zip(rows, simhashes, min_ids, members)
    ]


def test_short_text_fingerprint_equals_normalized_text_hash(spark):
    row = (
        documents_from_texts(spark, [" Two\nwÖrds "])
        .select(fingerprint(F.col("text")), F.xxhash64(F.lit("two wÖrds")))
        .first()
    )
    assert row[0] == row[1]


@pytest.mark.parametrize(("rows", "tables"), [(0, 5), (10**7, 15), (10**11, 70)])
def test_at_least_one_mask_excludes_any_four_flipped_bits(rows, tables):
    rng = random.Random(1)
    masks = initial_masks(rows, 4)
    assert len(masks) == tables
    for _ in range(2000):
        flipped = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped for mask in masks)


@pytest.mark.parametrize(("max_bits", "bucket_rows"), [(4, 2048), (4, 40), (1, 8)])
def test_components_match_brute_force_even_with_split_buckets(
    spark, max_bits, bucket_rows
):
    rng, fingerprints = random.Random(2), [0, -1]
    for _ in range(400):
        base = rng.choice(
            [rng.getrandbits(64), rng.choice(fingerprints), fingerprints[-1], 0, 0]
        )
        fingerprints.append(
            to_signed_int64(
                base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
        )
    distinct_df = make_dataframe(
        spark, [(value,) for value in set(fingerprints)], "fingerprint bigint"
    )
    edges = find_near_duplicate_edges(
        distinct_df, max_bits, bucket_rows=bucket_rows
    ).collect()
    expected_pairs = find_pairs_within_hamming_distance(set(fingerprints), max_bits)
    assert find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints, expected_pairs
    )
    assert 0 < len(edges) < len(fingerprints)


def test_marks_components_for_edge_cases_and_near_duplicates(spark):
    rows = EDGE_CASE_ROWS + NEAR_DUPLICATES
    expected = reference_components(rows)
    assert sorted(
        bag(
            mark_near_duplicates(with_conflicting_columns(documents(spark, rows)))
        ).elements(),
        key=str,
    ) == sorted(expected, key=str)
    assert len({row[1] for row in expected if row[2] == 100}) > 1


def test_deduplication_keeps_one_full_row_per_component(spark):
    rows = EDGE_CASE_ROWS + NEAR_DUPLICATES
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert bag(deduplicated_df, *docs_df.columns[:5]) == {
        row: 1
        for row, component in zip(rows, reference_components(rows))
        if row[0] == component[2]
    }
