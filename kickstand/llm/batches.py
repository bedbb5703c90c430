"""Helpers for processing Arrow batches of text within a task, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Target input size per kernel call. Kernels allocate arrays many times larger than their input.
SLICE_BYTES = 1 << 20

# Per-row overhead, so that empty strings also count towards the slice size.
_ROW_BYTES = 32

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    text: Column, kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply a kernel that returns one value per text to size-bounded slices, replacing nulls with empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for chunk in slice_texts(texts)])

    return F.arrow_udf(apply, result_type)(F.coalesce(text, F.lit("")))


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with smaller batches, for memory-intensive functions.

    Spark's batches hold up to 64 MB, and several copies of each are in memory during transfer to Python. This lowers
    the session's batch size limit unless it has been set explicitly.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)
    return df.mapInArrow(function, schema)


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[pa.Array]:
    """Split an array of texts into one or more slices, each exceeding `target_bytes` by at most one text."""
    return [
        texts[row_slice]
        for row_slice in compute_slices(
            pc.binary_length(texts).to_numpy(), target_bytes
        )
    ]


def compute_slices(sizes: np.ndarray, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return the row ranges that `slice_texts` uses for texts of the given sizes."""
    split_points = (
        np.flatnonzero(
            np.diff(sizes_to_offsets(sizes + _ROW_BYTES)[:-1] // target_bytes)
        )
        + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
    ]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch into tables whose `text` exceeds `target_bytes` by at most one row, regardless of input batch sizes."""
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
            )
            num_rows = min(
                np.searchsorted(cumulative_bytes, remaining_bytes) + 1,
                len(cumulative_bytes),
            )
            buffer.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words with the index of each word's source text."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_word),
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
    )


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets, from 0 to the total length."""
    _, offsets_buffer, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative offsets, from 0 to the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def struct_of(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
