"""Exact deduplication in pure Spark SQL. Heavy hitters are resolved with a broadcast join to avoid skew.

Texts are duplicates if they match after removing ASCII whitespace, with null treated as empty. Each group keeps the
text with the most code points, breaking ties by lowest `doc_id` (nulls last). Fully identical rows are reduced to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.llm.corpus import WHITE_SPACE, row_key, document_struct, text_or_empty
from kickstand.session import materialize

# Misra-Gries summary size. It bounds the broadcast size and limits any shuffled digest to 1/COUNTERS of all rows.
COUNTERS = 4096

_SUMMARIES_PER_MERGE = 64


def mark_exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Return `doc_id`, `keep_id` (the retained row's ID), `group_size`, `kept` and `text_sha256` for each row.

    Text is never shuffled, and neither are the per-row digests of heavy hitters.
    """
    digests = _materialize_digests(docs)
    heavy_hitters = F.broadcast(_find_heavy_hitters(digests, counters))
    digest_window = Window.partitionBy("digest")
    infrequent = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "winner": F.min("claim").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return infrequent.unionByName(digests.join(heavy_hitters, "digest")).select(
        F.col("claim.row_key.doc_id").alias("doc_id"),
        F.col("winner.row_key.doc_id").alias("keep_id"),
        "group_size",
        (F.col("claim.serial") == F.col("winner.serial")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Deduplicate by text, keeping all columns. Duplicates of heavy hitters are filtered out before the shuffle."""
    heavy_hitters = F.broadcast(
        _find_heavy_hitters(_materialize_digests(docs), counters)
    )
    keyed_docs = docs.select(
        _digest(), _negative_length(), row_key(docs), document_struct(docs)
    )
    candidates = keyed_docs.join(heavy_hitters, "digest", "left").filter(
        "winner IS NULL OR winner.row_key = row_key"
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy("brevity", "row_key")
    )
    return (
        candidates.withColumn("place", row_number)
        .filter("place = 1")
        .select("document.*")
    )


def misra_gries(digests: DataFrame, counters: int) -> DataFrame:
    """Build a Misra-Gries summary of the `digest` column: at most `counters` rows of `digest` and `count`.

    Counts are underestimated by at most rows / (counters + 1), so every digest more frequent than that is included.
    Each `chunk` (numbered from 0) is summarised independently, and the summaries are tree-merged as in Agarwal
    et al., "Mergeable Summaries" (2012): sum the counts, then subtract the (counters + 1)-th largest from each.
    """
    num_chunks = (digests.agg(F.max("chunk")).first()[0] or 0) + 1
    by_count = Window.partitionBy("chunk").orderBy(F.desc("count"))
    chunk_window = by_count.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decremented = F.col("count") - F.coalesce(
        F.nth_value("count", counters + 1).over(chunk_window), F.lit(0)
    )

    summaries = (
        digests.groupBy("chunk", "digest")
        .count()
        .withColumn("count", decremented)
        .filter("count > 0")
    )
    while num_chunks > 1:
        num_chunks = -(-num_chunks // _SUMMARIES_PER_MERGE)
        grouped = summaries.groupBy(
            (F.col("chunk") % num_chunks).alias("chunk"), "digest"
        )
        summaries = (
            grouped.agg(F.sum("count").alias("count"))
            .withColumn("count", decremented)
            .filter("count > 0")
        )
    return summaries.select("digest", "count")


def _digest() -> Column:
    return F.unhex(
        F.sha2(F.regexp_replace(text_or_empty(), WHITE_SPACE, ""), 256)
    ).alias("digest")


def _negative_length() -> Column:
    return (-F.length(text_or_empty())).alias("brevity")


def _materialize_digests(docs: DataFrame) -> DataFrame:
    """Hash each text once and materialize the result so that `serial` is stable.

    `claim` is the sort key: the row with the lowest value for each digest is kept.
    """
    sort_key = F.struct(
        _negative_length(),
        row_key(docs),
        F.monotonically_increasing_id().alias("serial"),
    )
    return materialize(
        docs.select(
            _digest(), sort_key.alias("claim"), F.spark_partition_id().alias("chunk")
        ),
        "digests",
    )


def _find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Count the Misra-Gries candidates exactly and return `winner` and `group_size` for those above the threshold."""
    candidates = digests.join(
        F.broadcast(misra_gries(digests, counters)), "digest", "left_semi"
    )
    groups = candidates.groupBy("digest").agg(
        F.min("claim").alias("winner"), F.count("*").alias("group_size")
    )
    return materialize(
        groups.filter(F.col("group_size") > max(1, digests.count() // (counters + 1))),
        "frequent",
    )
