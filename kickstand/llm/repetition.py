"""Quality filters based on repeated word n-grams and duplicate lines within a document."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.batches import (
    sizes_to_offsets,
    map_texts,
    raw_bytes,
    split_words,
    struct_of,
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for rejecting a document. The share thresholds come from Rae et al. (2021), table A1."""

    # Base rule: minimum word count, and maximum percentage of words in windows that occur more than once.
    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    # Maximum share of word characters in lines, and in n-grams (keyed by n), that occurred earlier in the document.
    max_line_share: float = 0.20
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return each document's `doc_id`, repetition metrics and filter results, without a shuffle.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `#*$%&|<>`);
    - `n_dup_lines`: lines with at least one word that duplicate an earlier line;
    - `n_repeat_words`: words in windows that occur more than once, including the first occurrence;
    - `base_failed`: whether the document fails the base rule, and `kept`: whether it passes every rule;
    - `dup_line_share` and `dup_<n>gram_share`: share of word characters in duplicates, excluding the first occurrence.

    Null or empty text has 0 for every metric and fails the minimum word count. A value exactly at its threshold passes.
    """
    return docs.select("doc_id", _metrics_column(rules).alias("measures")).select(
        "doc_id", "measures.*"
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Filter to the rows that `measure_repetition` marks as `kept`, preserving all columns."""
    return docs.filter(_metrics_column(rules)["kept"])


def _metrics_column(rules: RepetitionRules) -> Column:
    count_fields = [
        f"{name} bigint"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    share_fields = [f"{name} double" for name in _share_limits(rules)]
    result_type = ", ".join(
        [*count_fields, "base_failed boolean", "kept boolean", *share_fields]
    )
    return map_texts(
        F.col("text"), lambda texts: _compute_metrics(texts, rules), result_type
    )


def _share_limits(rules: RepetitionRules) -> dict[str, float]:
    ngram_limits = {
        f"dup_{n}gram_share": limit
        for n, limit in sorted(rules.max_ngram_shares.items())
    }
    return {"dup_line_share": rules.max_line_share, **ngram_limits}


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> pa.Array:
    def sum_by_doc(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)).astype(np.int64)

    lines = pc.split_pattern(texts, "\n")
    line_doc_indices = pc.list_parent_indices(lines).to_numpy()
    words, line_indices = split_words(lines.flatten())
    doc_indices = line_doc_indices[line_indices]
    word_lengths = pc.utf8_length(words).to_numpy()
    char_offsets = sizes_to_offsets(word_lengths)
    data, bounds = raw_bytes(texts)

    _, is_dup_line = _flag_duplicates(
        _assign_string_ids(lines.flatten(), line_doc_indices)
    )
    is_dup_line &= np.bincount(line_indices, minlength=len(line_doc_indices)) > 0
    repeated_chars = [sum_by_doc(doc_indices, word_lengths * is_dup_line[line_indices])]
    for n, starts, seen_before in _repeated_ngrams(
        words, doc_indices, max([rules.window_words, *rules.max_ngram_shares])
    ):
        if n == rules.window_words:
            n_repeat_words = sum_by_doc(
                doc_indices[starts], _disjoint_ends(starts, n) - starts
            )
        if n in rules.max_ngram_shares:
            dup_starts = starts[seen_before]
            repeated_chars.append(
                sum_by_doc(
                    doc_indices[dup_starts],
                    char_offsets[_disjoint_ends(dup_starts, n)]
                    - char_offsets[dup_starts],
                )
            )

    n_words = sum_by_doc(doc_indices)
    word_chars = sum_by_doc(doc_indices, word_lengths)
    limits = _share_limits(rules)
    shares = dict(zip(limits, np.array(repeated_chars) / word_chars.clip(min=1)))
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return struct_of(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), bounds)),
        n_dup_lines=sum_by_doc(line_doc_indices[is_dup_line]),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed
        & np.all([shares[name] <= limit for name, limit in limits.items()], axis=0),
        **shares,
    )


def _repeated_ngrams(
    words: pa.Array, doc_indices: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n, the start indices of n-grams repeated within a document, and a mask of non-first occurrences.

    An n-gram's 64-bit polynomial rolling hash extends the hash of its first n - 1 words. An n-gram can only repeat
    if that prefix does, so the set of candidate positions shrinks as n grows.
    """
    word_hashes = _splitmix64(_assign_string_ids(words, doc_indices))
    doc_ends = np.cumsum(np.bincount(doc_indices))[doc_indices]
    starts = np.arange(len(words))
    hashes = np.zeros(len(words), np.uint64)
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= doc_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _HASH_BASE + word_hashes[starts + n - 1]
        is_repeated, seen_before = _flag_duplicates(hashes)
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts, seen_before[is_repeated]


def _assign_string_ids(strings: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    """Assign ids that match exactly when two strings are equal and in the same document."""
    return (doc_indices << 32 | strings.dictionary_encode().indices.to_numpy()).astype(
        np.uint64
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix values across all 64 bits with the bijective SplitMix64 finalizer."""
    values = values + _HASH_BASE
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _flag_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each value occurs more than once, and whether it occurs earlier in the array."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    # Dictionary codes are assigned in order of first appearance, so a first occurrence raises the running maximum.
    return (
        np.bincount(codes)[codes] > 1,
        np.diff(np.maximum.accumulate(codes), prepend=-1) == 0,
    )


def _disjoint_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Return the end of each n-word window, clipped to the next window's start to avoid double counting."""
    ends = starts + n
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends
