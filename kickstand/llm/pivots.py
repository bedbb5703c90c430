"""Link 64-bit fingerprints within a small Hamming distance using pivot-based filtering.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on the
distance between them. A pair is pruned as soon as one bound exceeds the threshold, and only the rest are verified.

Pivot distances are too concentrated to partition on, so partitioning uses the pigeonhole principle: split the bits
into more blocks than may differ, and near duplicates must match on some of them. Fingerprints that match on the bits
under a `mask` form a bucket, and pivot filtering runs within each bucket. Neither step produces false negatives.
"""

from __future__ import annotations

from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.corpus import join_groups
from kickstand.operators.frames import union_all
from kickstand.session import materialize

PIVOTS = 32

# Masks are chosen to keep a typical bucket within _TARGET_BUCKET_ROWS. Buckets over BUCKET_ROWS are split further.
_TARGET_BUCKET_ROWS = 64
BUCKET_ROWS = 2048

_ROWS_PER_GROUP = 20_000


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_bits: int,
    n_pivots: int = PIVOTS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return edges (`a`, `b`) giving the same components as linking all distinct `fingerprint` values within `max_bits`.

    Each task emits a star graph per component it finds, so a cluster is never expanded into all of its pairs.
    """
    pivots = np.random.default_rng(0).integers(1 << 64, size=n_pivots, dtype=np.uint64)

    def find_group_edges(rows: pa.Table) -> pa.Table:
        values, masks = (
            rows[name].to_numpy().view(np.uint64) for name in ("fingerprint", "mask")
        )
        linked, roots = _link_buckets(values, masks, pivots, max_bits)
        return pa.table({"a": linked.view(np.int64), "b": roots.view(np.int64)})

    # A bucket with more than 2 ** max_bits rows is guaranteed to have enough unmasked bits to split on.
    buckets = _bounded_buckets(
        fingerprints.select("fingerprint"), max_bits, max(bucket_rows, 2**max_bits)
    )
    group = F.pmod(
        F.xxhash64("mask", "bits"), F.lit(buckets.count() // _ROWS_PER_GROUP + 1)
    ).alias("group")
    return (
        buckets.select(group, "mask", "fingerprint")
        .groupBy("group")
        .applyInArrow(find_group_edges, "a bigint, b bigint")
    )


def initial_masks(n_rows: int, max_bits: int) -> list[int]:
    """Return signed masks wide enough to bucket `n_rows` values. For any `max_bits` bits, some mask excludes them all."""
    n_blocks = max_bits + 1
    while n_blocks < 64 and n_rows > _TARGET_BUCKET_ROWS * 2 ** (
        64 * (n_blocks - max_bits) / n_blocks
    ):
        n_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, n_blocks - max_bits)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _bounded_buckets(
    fingerprints: DataFrame, max_bits: int, max_rows: int
) -> DataFrame:
    """Assign fingerprints to buckets (`mask`, `bits`) of at most `max_rows`, so every near-duplicate pair shares one."""
    masks = F.array(
        *(
            F.lit(mask).cast("bigint")
            for mask in initial_masks(fingerprints.count(), max_bits)
        )
    )
    pending = fingerprints.withColumn("masks", masks)
    finalized = []
    while True:
        bucketed = pending.select("fingerprint", F.explode("masks").alias("mask"))
        bucketed = bucketed.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        sizes = bucketed.groupBy("mask", "bits").agg(F.count("*").alias("members"))
        oversized = materialize(
            sizes.filter(F.col("members") > max_rows).withColumn(
                "masks", _refine_masks(max_bits)
            ),
            "buckets",
        )
        if oversized.isEmpty():
            return union_all([*finalized, bucketed])
        pending = materialize(
            join_groups(bucketed, oversized, ["mask", "bits"], "fingerprint"), "buckets"
        )
        finalized.append(pending.filter("members IS NULL").select(*bucketed.columns))


def _refine_masks(max_bits: int) -> Column:
    """Return masks that extend `mask` with disjoint subsets of its unset bits. Near duplicates match on at least one subset."""
    free_bits_sql = "filter(transform(sequence(0, 63), place -> shiftleft(1L, place)), bit -> (mask & bit) = 0)"
    subset_sql = (
        f"filter({free_bits_sql}, (bit, rank) -> rank % {max_bits + 1} = share)"
    )
    return F.expr(
        f"transform(sequence(0, {max_bits}), share -> aggregate({subset_sql}, mask, (bits, bit) -> bits | bit))"
    )


def _link_buckets(
    values: np.ndarray, masks: np.ndarray, pivots: np.ndarray, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the linked fingerprints and the smallest fingerprint in each one's component. Buckets must be complete."""
    pivot_distances = np.bitwise_count(pivots[:, None] ^ values).astype(np.int8)
    order = np.lexsort((pivot_distances[0], values & masks, masks))
    values = values[order]
    masks = masks[order]
    pivot_distances = np.ascontiguousarray(pivot_distances[:, order])
    is_new_bucket = (masks[1:] != masks[:-1]) | (
        (values[1:] ^ values[:-1]) & masks[1:] != 0
    )
    # Each bucket is sorted by distance to the first pivot, so a row's candidates immediately follow it.
    sort_keys = np.append(0, np.cumsum(is_new_bucket)) * 256 + pivot_distances[0]
    n_candidates = (
        np.searchsorted(sort_keys, sort_keys + max_bits, "right")
        - np.arange(len(sort_keys))
        - 1
    )

    distinct, nodes = np.unique(values, return_inverse=True)
    roots = np.arange(len(distinct))
    rows = np.arange(len(values))
    for step in count(1):
        rows = rows[n_candidates[rows] >= step]
        if not len(rows):
            break
        candidates = rows[roots[nodes[rows]] != roots[nodes[rows + step]]]
        for distances in pivot_distances[1:]:
            if len(candidates):
                candidates = candidates[
                    np.abs(distances[candidates] - distances[candidates + step])
                    <= max_bits
                ]
        matches = candidates[
            np.bitwise_count(values[candidates] ^ values[candidates + step]) <= max_bits
        ]
        roots = _merge_components(roots, nodes[matches], nodes[matches + step])
    is_linked = roots != np.arange(len(roots))
    return distinct[is_linked], distinct[roots[is_linked]]


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
