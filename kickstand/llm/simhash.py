"""Near-duplicate detection with SimHash (Charikar, 2002): fingerprints of similar texts are close in Hamming distance."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kickstand.llm.batches import map_texts
from kickstand.llm.corpus import attach_documents, join_groups, row_key
from kickstand.llm.pivots import find_near_duplicate_edges
from kickstand.operators.components import connected_components
from kickstand.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 60_000


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the signed 64-bit SimHash: the bits set in over half of a text's XXH64 shingle hashes, including repeats.

    Words are ASCII-lowercased. Text with fewer than `shingle_words` words is one shingle; null or no words gives 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _majority_bits(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(fingerprints, "<i8"))

    return map_texts(text, compute_fingerprints, "bigint")


def mark_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for each row.

    Rows are linked if their fingerprints differ in at most `max_bits` bits. A component's id is its minimum `doc_id`,
    or null if all are null. Fingerprints are deduplicated first, so exact duplicates add no search cost.
    """
    rows = _materialize_fingerprints(docs, shingle_words)
    distinct = _assign_component_roots(rows, max_bits)
    components = _summarize_components(distinct).selectExpr(
        "root", "first.doc_id AS component_id", "members"
    )
    labels = join_groups(
        distinct.withColumnRenamed("members", "copies"),
        components,
        ["root"],
        "fingerprint",
    )
    labels = labels.selectExpr(
        "fingerprint", "component_id", "members AS component_size", "copies AS members"
    )
    labeled_rows = join_groups(
        rows, materialize(labels, "labels"), ["fingerprint"], "row_key"
    )
    return labeled_rows.select(
        "row_key.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Keep one row per connected component, choosing the minimum `doc_id` and preserving all columns."""
    components = _summarize_components(
        _assign_component_roots(
            _materialize_fingerprints(docs, shingle_words), max_bits
        )
    )
    return attach_documents(components.selectExpr("first AS row_key"), docs).select(
        "document.*"
    )


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    rows = docs.select(
        row_key(docs), fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    return materialize(rows, "fingerprints")


def _assign_component_roots(rows: DataFrame, max_bits: int) -> DataFrame:
    """Return each distinct `fingerprint` with its row count (`members`), minimum row key (`first`) and component `root`."""
    distinct = rows.groupBy("fingerprint").agg(
        F.count("*").alias("members"), F.min("row_key").alias("first")
    )
    distinct = materialize(distinct, "fingerprints")
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_bits)
    ).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _summarize_components(fingerprint_roots: DataFrame) -> DataFrame:
    components = fingerprint_roots.groupBy("root").agg(
        F.sum("members").alias("members"), F.min("first").alias("first")
    )
    return materialize(components, "components")


def _majority_bits(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_weights = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_weights += 2 * bit_counts.astype(np.int64) - len(batch)
    return np.packbits(bit_weights > 0).tobytes()
