"""Mix sources by target weight into shards that are each a uniform random sample of the whole mix.

Each source's documents are concatenated in a seeded random order and repeated until its target is reached. That
sequence is split into equal-sized blocks, and the block count is the source's quota. Quotas are divided among shards
by multivariate hypergeometric sampling down a binary tree, which matches a global shuffle of the blocks without
running one. Each shard takes its blocks from a per-source permutation and is then shuffled independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.llm.corpus import WORD, attach_documents, row_key, text_or_empty
from kickstand.session import materialize

# The source table is collected, planned on the driver and broadcast. Exceeding this limit raises instead of truncating.
MAX_SOURCES = 1_000_000

# Keeps the block count within NumPy's hypergeometric sampling limit. Larger mixes get larger blocks instead.
_MAX_BLOCKS = 900_000_000

_SOURCES_SCHEMA = (
    "source string, source_index int, source_size bigint, lanes bigint, target double, "
    "quota bigint, stride bigint, shift bigint"
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix. Sizes are measured in words.

    `weights` maps sources to weights, and unlisted sources get 0. If it is a sequence, it is cycled over the sources
    sorted by code point (nulls last). The mix size is `budget` times the corpus size, and each document is sampled at
    most `max_epochs` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 2048
    shard_blocks: int = 4096
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, the source's `target`, `taken` (words sampled) and `shards` for each row.

    Documents are never split, so a source deviates from its target by at most half a document. Null is treated as a
    regular source, texts with no words are never sampled, and duplicate rows count separately. Text is never shuffled,
    and the result is independent of row order and partitioning.
    """
    doc_plans, samples = _sample_documents(docs, config)
    doc_shards = samples.groupBy("serial").agg(
        F.sort_array(F.collect_list("shard")).alias("shards")
    )
    planned = doc_plans.join(doc_shards, "serial", "left").withColumn(
        "shards", F.coalesce("shards", F.array())
    )
    sampled_words = (F.col("size") * F.size("shards")).alias("taken")
    return planned.select(
        "row_key.doc_id", "size", "source_size", "target", sampled_words, "shards"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix described by `plan_mix`: `shard`, zero-based `epoch` and the input row as the `document` struct.

    Each shard occupies a single partition, with its rows in random order.
    """
    _, samples = _sample_documents(docs, config)
    samples = materialize(samples.select("row_key", "shard", "epoch"), "draws")
    num_shards = (samples.agg(F.max("shard")).first()[0] or 0) + 1
    mixed = attach_documents(samples, docs).repartitionById(num_shards, "shard")
    shuffled = mixed.sortWithinPartitions(
        F.xxhash64("epoch", _shuffle_key(config.seed)), "row_key"
    )
    return shuffled.select("shard", "epoch", "document")


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: int
) -> list[float]:
    """Allocate `budget * sum(sizes)` by weight, capping targets at `max_epochs * size` and redistributing the excess."""
    targets = [0.0] * len(sizes)
    remaining_words = budget * sum(sizes)
    remaining_weight = math.fsum(weights)
    for index in sorted(
        (i for i, weight in enumerate(weights) if weight > 0),
        key=lambda i: sizes[i] / weights[i],
    ):
        allocation = (
            remaining_words * weights[index] / max(remaining_weight, weights[index])
        )
        targets[index] = float(min(allocation, max_epochs * sizes[index]))
        remaining_words = remaining_words - targets[index]
        remaining_weight = remaining_weight - weights[index]
    return targets


def split_quotas(
    quotas: np.ndarray, num_shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (shard, per-source block offsets, per-source block counts) for each shard in `shard_range`.

    An offset is the number of blocks assigned to earlier shards. Each tree node has its own seed, so tasks that
    compute different shards get the same splits at shared ancestors.
    """
    total_blocks = int(quotas.sum())

    def split(
        start: int, end: int, offsets: np.ndarray, counts: np.ndarray
    ) -> Iterator:
        if start >= shard_range.stop or end <= shard_range.start:
            return
        if end - start == 1:
            yield start, offsets, counts
            return
        mid = (start + end) // 2
        rng = np.random.default_rng([seed, start, end])
        left_counts = rng.multivariate_hypergeometric(
            counts,
            total_blocks * mid // num_shards - total_blocks * start // num_shards,
        )
        yield from split(start, mid, offsets, left_counts)
        yield from split(mid, end, offsets + left_counts, counts - left_counts)

    return split(0, num_shards, np.zeros_like(quotas), quotas)


def _sample_documents(
    docs: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all rows joined to their source's plan, and one row per sampled occurrence with `epoch` and `shard`."""
    spark = docs.sparkSession
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint").alias("size")
    )
    row_id = F.monotonically_increasing_id().alias("serial")
    doc_sizes = materialize(
        docs.select(row_key(docs), F.col("source").cast("string"), word_count, row_id),
        "sizes",
    )
    plan = _plan_sources(doc_sizes, config)
    sources = F.broadcast(spark.createDataFrame(plan, _SOURCES_SCHEMA))
    doc_plans = doc_sizes.join(
        sources, doc_sizes["source"].eqNullSafe(sources["source"])
    ).drop("source")

    epochs = F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
    midpoint = (
        F.col("epoch") * F.col("source_size") + F.col("start") + F.col("size") / 2
    )
    block = F.least(
        F.floor(midpoint / F.col("target") * F.col("quota")), F.col("quota") - 1
    ).alias("block")
    candidates = _add_start_offsets(
        doc_plans.filter("size > 0"), config.seed
    ).withColumn("epoch", epochs)
    samples = candidates.filter(midpoint < F.col("target")).select(
        "serial", "row_key", "epoch", "source_index", block
    )
    return doc_plans, samples.join(
        _assign_blocks_to_shards(spark, sources, plan["quota"].to_numpy(), config),
        ["source_index", "block"],
    )


def _plan_sources(doc_sizes: DataFrame, config: MixConfig) -> pa.Table:
    """Compute each source's target size, block quota, and the `stride` and `shift` of its block permutation."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("size"), F.ceil(F.sqrt(F.count("*"))).alias("lanes")
    )
    totals = totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"A mix can have at most {MAX_SOURCES:,} sources. Group them first."
        )
    names, sizes = totals["source"].to_pylist(), totals["size"].to_pylist()
    weights_by_source = (
        config.weights
        if isinstance(config.weights, Mapping)
        else dict(zip(names, cycle(config.weights)))
    )
    weights = [weights_by_source.get(name, 0) for name in names]
    targets = np.array(capped_targets(sizes, weights, config.budget, config.max_epochs))
    quotas = np.ceil(
        targets / max(config.block_words, targets.sum() / _MAX_BLOCKS)
    ).astype(np.int64)

    starts, shifts = np.random.default_rng(config.seed).integers(
        quotas + 1, size=(2, len(quotas))
    )
    strides = [
        next(n for n in count(start) if math.gcd(n, quota) == 1)
        for start, quota in zip(starts, quotas)
    ]
    columns = [
        totals["source"],
        np.arange(len(names)),
        totals["size"],
        totals["lanes"],
        targets,
    ]
    names = [field.split()[0] for field in _SOURCES_SCHEMA.split(",")]
    return pa.table([*columns, quotas, np.array(strides, np.int64), shifts], names)


def _shuffle_key(seed: int) -> Column:
    """Return a seeded hash of only the row's ID and text, so that adding a column does not change the mix."""
    return F.xxhash64(F.lit(seed), "row_key.doc_id", "row_key.text_hash")


def _add_start_offsets(doc_plans: DataFrame, seed: int) -> DataFrame:
    """Add `start`, the cumulative word count before each row in its source's random order.

    To avoid skew, the prefix sum over a source of n rows uses about sqrt(n) buckets (`lane`) of sqrt(n) rows each,
    so even the largest source is never processed by a single task.
    """
    doc_plans = doc_plans.withColumn("draw", _shuffle_key(seed)).withColumn(
        "lane", F.pmod("draw", "lanes")
    )
    buckets = doc_plans.groupBy("source_index", "lane").agg(
        F.sum("size").alias("words")
    )
    bucket_offset = F.sum("words").over(
        Window.partitionBy("source_index").orderBy("lane")
    ) - F.col("words")
    buckets = buckets.select("source_index", "lane", bucket_offset.alias("before_lane"))
    bucket_window = Window.partitionBy("source_index", "lane").orderBy(
        "draw", "row_key", "serial"
    )
    start_offset = (
        F.col("before_lane") + F.sum("size").over(bucket_window) - F.col("size")
    )
    return doc_plans.join(buckets, ["source_index", "lane"]).withColumn(
        "start", start_offset
    )


def _assign_blocks_to_shards(
    spark: SparkSession, sources: DataFrame, quotas: np.ndarray, config: MixConfig
) -> DataFrame:
    """Return the `shard` assigned to each `block` of each source."""
    num_shards = -(-int(quotas.sum()) // config.shard_blocks)
    seed = config.seed

    def generate_rank_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_ids in (
            batch["id"].to_pylist() for batch in batches if batch.num_rows
        ):
            for shard, offsets, counts in split_quotas(
                quotas, num_shards, range(shard_ids[0], shard_ids[-1] + 1), seed
            ):
                source_indices = np.flatnonzero(counts)
                columns = [
                    np.full(len(source_indices), shard),
                    source_indices,
                    offsets[source_indices],
                    (offsets + counts - 1)[source_indices],
                ]
                yield pa.record_batch(
                    columns, ["shard", "source_index", "first", "last"]
                )

    rank_ranges = spark.range(num_shards).mapInArrow(
        generate_rank_ranges,
        "shard bigint, source_index bigint, first bigint, last bigint",
    )
    ranks = rank_ranges.join(sources, "source_index").withColumn(
        "rank", F.explode(F.sequence("first", "last"))
    )
    blocks = ranks.selectExpr(
        "int(source_index)", "pmod(rank * stride + shift, quota) AS block", "int(shard)"
    )
    # Force a sort-merge join: Spark underestimates this table's size from the shard count and would broadcast it.
    return blocks.hint("merge")
