"""Language identification with a byte-level GRU. Per-byte predictions are mean-pooled over each text."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm import gru
from kickstand.llm.batches import sizes_to_offsets, map_texts, raw_bytes, struct_of

UNDETERMINED = "und"

# Texts are split into windows of this many bytes. Every window is scored, in batches sized to fit the CPU cache.
WINDOW_BYTES = 64
_WINDOWS_PER_BATCH = 512

_WINDOWS_PER_SAMPLED_ROW = 4


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and the classifier's weights. `weights` is None if there are no languages."""

    languages: tuple[str, ...]
    weights: gru.Weights | None


def fit_language_model(
    labelled_docs: DataFrame,
    sample_rows: int = 8_000,
    hidden_size: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on the `text` and `lang` columns of at most `sample_rows` rows, balanced across languages.

    Rows with no label or no letters are ignored. Each sampled row contributes a few windows at random offsets, so the
    sample size is independent of text length. Other columns and row order do not affect the model. For more than a
    handful of languages, increase `hidden_size` (units per direction) and `steps`.
    """
    text_bytes = F.col("text").cast("binary")
    num_positions = F.greatest(F.octet_length("text") - WINDOW_BYTES + 1, F.lit(1))
    starts = (
        F.pmod(F.hash("draw", F.lit(i)), num_positions) + 1
        for i in range(_WINDOWS_PER_SAMPLED_ROW)
    )
    windows = F.array(
        *(F.substring(text_bytes, start, WINDOW_BYTES) for start in starts)
    )
    valid_docs = labelled_docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    candidates = valid_docs.withColumn("draw", F.xxhash64(F.lit(seed), "text")).select(
        "lang", "draw", windows.alias("windows")
    )
    sample = _stratified_sample(candidates, sample_rows).toArrow()
    if not sample.num_rows:
        return LanguageModel((), None)

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    symbols, _ = _split_into_windows(sample["windows"].combine_chunks().flatten())
    weights = gru.train(
        symbols.T, np.repeat(labels, _WINDOWS_PER_SAMPLED_ROW), hidden_size, steps, seed
    )
    return LanguageModel(tuple(languages), weights)


def predicted_language(model: LanguageModel) -> Column:
    """Return a struct of the `text` column's most likely language (`lang_pred`) and its probability (`score`).

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties resolve to the first language in sorted order.
    """
    unknown = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return unknown

    def predict(texts: pa.Array) -> pa.Array:
        symbols, text_indices = _split_into_windows(texts)
        totals = np.zeros((len(texts), len(model.languages)))
        for batch, probabilities in _predict_in_batches(model, symbols):
            np.add.at(
                totals,
                text_indices[batch],
                (probabilities * (symbols[batch].T != gru.PADDING)).sum(axis=1).T,
            )
        top_languages = pa.array(model.languages).take(totals.argmax(axis=1))
        return struct_of(
            lang_pred=top_languages,
            score=totals.max(axis=1) / totals.sum(axis=1).clip(min=1e-9),
        )

    return F.when(
        _has_letter(),
        map_texts(F.col("text"), predict, "lang_pred string, score double"),
    ).otherwise(unknown)


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return contiguous byte spans with the same predicted language: `doc_id`, `start`, `end` (exclusive), `lang`.

    Empty and null texts produce no spans. The result is empty if the model has no languages.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        symbols, _ = _split_into_windows(texts)
        labels = np.zeros_like(symbols)
        for batch, probabilities in _predict_in_batches(model, symbols):
            labels[batch] = probabilities.argmax(axis=0).T
        labels = labels[symbols != gru.PADDING]
        _, offsets = raw_bytes(texts)
        boundaries = np.union1d(offsets, np.flatnonzero(np.diff(labels)) + 1)
        starts, ends = boundaries[:-1], boundaries[1:]
        text_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
        span_languages = pa.array(model.languages).take(labels[starts])
        flat_spans = struct_of(
            start=starts - text_starts, end=ends - text_starts, lang=span_languages
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), flat_spans)

    spans = map_texts(
        F.col("text"),
        find_spans,
        "array<struct<start: bigint, end: bigint, lang: string>>",
    )
    return docs.filter(F.lit(bool(model.languages))).select("doc_id", F.inline(spans))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of `languages` (default: any in the model) with a score of at least `min_score`.

    Null texts and texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    prediction = predicted_language(model)
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.filter(
        _has_letter()
        & prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _stratified_sample(candidates: DataFrame, sample_size: int) -> DataFrame:
    """Sample distinct rows round-robin across languages, ordered within each language by the random `draw` column.

    Scaling `draw` by the language's text count approximates a row's rank well enough. This avoids exact ranking and
    lets rows that cannot be selected be filtered out before the shuffle.
    """
    counts_by_lang = dict(
        candidates.groupBy("lang").agg(F.approx_count_distinct("draw")).collect()
    )
    if not counts_by_lang:
        return candidates
    stratum_size = F.map_from_arrays(
        F.lit(list(counts_by_lang)), F.lit(list(counts_by_lang.values()))
    )[F.col("lang")]
    approx_rank = (F.col("draw") / 2.0**64 + 0.5) * stratum_size
    return (
        candidates.filter(approx_rank <= sample_size)
        .distinct()
        .orderBy(approx_rank, "lang")
        .limit(sample_size)
    )


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-size windows of symbols and each window's text index. The last window of each text is padded."""
    data, offsets = raw_bytes(texts)
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    remaining_bytes = (
        np.diff(offsets)[text_indices]
        - (np.arange(len(text_indices)) - sizes_to_offsets(window_counts)[text_indices])
        * WINDOW_BYTES
    )
    symbols = np.full((len(text_indices), WINDOW_BYTES), gru.PADDING, np.int16)
    symbols[np.arange(WINDOW_BYTES) < remaining_bytes[:, None]] = data
    return symbols, text_indices


def _predict_in_batches(
    model: LanguageModel, symbols: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(symbols), _WINDOWS_PER_BATCH):
        batch = slice(start, start + _WINDOWS_PER_BATCH)
        yield batch, gru.label_probabilities(
            model.weights, symbols[batch].T.astype(np.intp, order="C")
        )
