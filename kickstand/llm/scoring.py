"""Score documents with two language models trained on the corpus: context-tree weighting and word unigrams.

Both models grow with the corpus, so neither is broadcast. Texts are stored in size-bounded blocks, each with its own
word and n-gram counts. Spark aggregates these into the models and joins each block with the entries it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kickstand.llm.batches import (
    SLICE_BYTES,
    rebatch_by_bytes,
    map_batches,
    raw_bytes,
    compute_slices,
    split_words,
)
from kickstand.llm.context_tree import code_lengths
from kickstand.llm.corpus import text_or_empty
from kickstand.session import materialize

CONTEXT_BYTES = 3
BLOCK_BYTES = 32 << 20

_END_BYTE = ord("\n")

# Each row holds one text, word or n-gram of a block. `key` is the packed n-gram, or the text or word index in the block.
_STORED_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "key": pa.int64(),
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "text": pa.string(),
        "word": pa.string(),
        "word_count": pa.int64(),
        "gram_count": pa.int64(),
    }
)
_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double, bits_per_byte double"
)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    depth: int = CONTEXT_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows that are not `held_out` (null is treated as false), and score every row.

    Tokens are the ASCII-lowercased words plus an end token; null or empty text has only the end token. The byte
    model reads the words joined by spaces and terminated by a line feed, with contexts of up to `depth` bytes.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10
    unigram probability with add-one smoothing), and the byte model's `score` (log10 probability) and `bits_per_byte`.
    Duplicate rows each count toward training. With no training data, the base score is 0 and each byte costs 8 bits.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            rebatch_by_bytes(batches, block_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            yield from _stored_rows(block_id, block, depth)

    def score(block: pa.Table, model_entries: pa.Table) -> pa.Table:
        return _score_block(block, model_entries, depth, totals)

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        held_out.eqNullSafe(True).alias("held_out"),
        text_or_empty(),
    )
    stored = materialize(
        map_batches(texts, build_blocks, from_arrow_schema(_STORED_SCHEMA)),
        "blocks",
        compression="zstd",
    )
    blocks = stored.where("held_out IS NOT NULL").select(
        "block", "key", "doc_id", "held_out", "text"
    )

    word_counts = _corpus_word_counts(stored)
    totals = word_counts.where("is_first").agg(F.sum("value"), F.count("*")).first()
    totals = (totals[0] or 0, totals[1], blocks.where("NOT held_out").count())
    model_entries = word_counts.selectExpr(
        "block AS owner", "true AS is_word", "key", "double(value) AS value"
    ).union(_gram_costs(stored, depth).selectExpr("block", "false", "gram", "bits"))
    return (
        blocks.groupBy("block")
        .cogroup(model_entries.groupBy("owner"))
        .applyInArrow(score, _SCORES_SCHEMA)
    )


def _corpus_word_counts(stored: DataFrame) -> DataFrame:
    """Return corpus-wide counts for each block's in-vocabulary words. One row per word per block limits skew."""
    word_window = Window.partitionBy("word")
    word_counts = stored.where("word IS NOT NULL").select(
        "block",
        "key",
        F.sum("word_count").over(word_window).alias("value"),
        (F.col("block") == F.min("block").over(word_window)).alias("is_first"),
    )
    return materialize(word_counts.where("value > 0"), "words", compression="zstd")


def _gram_costs(stored: DataFrame, depth: int) -> DataFrame:
    ngrams = stored.where("gram_count IS NOT NULL").selectExpr(
        "block", "key AS gram", "gram_count"
    )
    counts = materialize(
        ngrams.groupBy("gram").agg(F.sum("gram_count").alias("count")), "grams"
    )
    return ngrams.join(code_lengths(counts, depth), "gram")


def _stored_rows(
    block_id: int, block: pa.Table, depth: int
) -> Iterator[pa.RecordBatch]:
    def build_batches(
        key: np.ndarray, **columns: pa.Array | np.ndarray
    ) -> list[pa.RecordBatch]:
        null_columns = {
            field.name: pa.nulls(len(key), field.type) for field in _STORED_SCHEMA
        }
        return pa.table(
            null_columns | columns | {"block": np.full(len(key), block_id), "key": key},
            _STORED_SCHEMA,
        ).to_batches(2000)

    yield from build_batches(
        np.arange(len(block)),
        doc_id=block["doc_id"],
        held_out=block["held_out"],
        text=block["text"],
    )

    vocabs, word_counts, ngram_tables = [], [], []
    for chunk in rebatch_by_bytes(block.to_batches(), SLICE_BYTES):
        texts = chunk["text"].combine_chunks()
        is_train = ~chunk["held_out"].to_numpy()
        vocab, codes, doc_lengths = _dictionary_encode_words(texts)
        vocabs.append(vocab)
        word_counts.append(
            np.bincount(codes[np.repeat(is_train, doc_lengths)], minlength=len(vocab))
        )
        for weight, mask in enumerate([~is_train, is_train]):
            ngrams, counts = pc.value_counts(
                _byte_ngrams(texts.filter(mask), depth)[0]
            ).flatten()
            ngram_tables.append(
                pa.table({"gram": ngrams, "count": pc.multiply(counts, weight)})
            )

    vocab, vocab_indices = _merge_vocabularies(vocabs)
    counts = np.bincount(
        np.concatenate(vocab_indices), np.concatenate(word_counts)
    ).astype(np.int64)
    yield from build_batches(np.arange(len(vocab)), word=vocab, word_count=counts)
    ngram_counts = (
        pa.concat_tables(ngram_tables)
        .group_by("gram", use_threads=False)
        .aggregate([("count", "sum")])
    )
    yield from build_batches(ngram_counts["gram"], gram_count=ngram_counts["count_sum"])


def _score_block(
    block: pa.Table, model_entries: pa.Table, depth: int, totals: tuple[int, int, int]
) -> pa.Table:
    n_train_words, vocab_size, n_train_docs = totals
    denominator = n_train_words + n_train_docs + vocab_size + (n_train_docs > 0) + 1
    known_words = model_entries.filter(model_entries["is_word"])
    ngram_costs = model_entries.filter(pc.invert(model_entries["is_word"]))

    # Restore the original row order so that words get the same vocabulary indices as when they were stored.
    block, order = block.combine_chunks(), np.argsort(block["key"].to_numpy())
    vocab, vocab_indices = _merge_vocabularies(
        [
            _dictionary_encode_words(chunk["text"].combine_chunks())[0]
            for chunk in _iter_block_slices(block, order)
        ]
    )
    word_counts = np.zeros(len(vocab))
    word_counts[known_words["key"].to_numpy()] = known_words["value"].to_numpy()

    def score_chunk(chunk: pa.Table, chunk_vocab_indices: np.ndarray) -> pa.Table:
        texts = chunk["text"].combine_chunks()
        _, codes, doc_lengths = _dictionary_encode_words(texts)
        counts = np.append(word_counts[chunk_vocab_indices], n_train_docs)
        ends = np.cumsum(doc_lengths)
        tokens = np.insert(codes, ends, len(chunk_vocab_indices))
        starts = ends - doc_lengths + np.arange(len(doc_lengths))
        ngrams, bounds = _byte_ngrams(texts, depth)
        bits = np.add.reduceat(
            ngram_costs["value"]
            .take(pc.index_in(ngrams, ngram_costs["key"]))
            .to_numpy(),
            bounds[:-1],
        )
        scores = {
            "n_tokens": doc_lengths + 1,
            "n_known": np.add.reduceat((counts > 0)[tokens], starts, dtype=np.int64),
            "train_tokens": np.full(len(chunk), n_train_words + n_train_docs),
            "base_score": np.add.reduceat(
                np.log10((counts + 1) / denominator)[tokens], starts
            ),
            "score": bits * -np.log10(2),
            "bits_per_byte": bits / np.diff(bounds),
        }
        return pa.table(
            {"doc_id": chunk["doc_id"], "held_out": chunk["held_out"], **scores}
        )

    return pa.concat_tables(
        map(score_chunk, _iter_block_slices(block, order), vocab_indices)
    )


def _iter_block_slices(block: pa.Table, order: np.ndarray) -> Iterator[pa.Table]:
    """Yield a block's rows in the given order, one slice at a time, to avoid copying the whole block."""
    return (
        block.take(order[row_slice])
        for row_slice in compute_slices(
            pc.binary_length(block["text"]).to_numpy()[order]
        )
    )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary in order of first appearance, each word's index in it, and each text's word count."""
    words, doc_indices = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.bincount(doc_indices, minlength=len(texts)),
    )


def _merge_vocabularies(vocabs: list[pa.Array]) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the merged vocabulary in order of first appearance, and each input vocabulary's indices into it."""
    encoded = pa.concat_arrays(vocabs).dictionary_encode()
    return encoded.dictionary, np.split(
        encoded.indices.to_numpy(), np.cumsum([len(vocab) for vocab in vocabs])[:-1]
    )


def _byte_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts for the byte model, and return the packed n-gram ending at each byte and the text offsets."""
    lines = [
        b" ".join(text.lower().split()) + b"\n"
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    data, bounds = raw_bytes(pa.array(lines, pa.large_binary()))
    ngrams, lagged_bytes = data.astype(np.int64), data
    for lag in range(1, depth + 1):
        # Pad the context before each text's first byte with end markers.
        lagged_bytes = np.roll(lagged_bytes, 1)
        lagged_bytes[bounds[:-1]] = _END_BYTE
        ngrams |= lagged_bytes.astype(np.int64) << 8 * lag
    return ngrams, bounds
