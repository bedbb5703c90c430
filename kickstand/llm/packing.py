"""Pack documents into full training sequences with balanced compute cost.

Attention is computed within each piece, so a sequence with one long piece is slower than one with many short pieces,
and devices wait for the slowest. Pieces are therefore assigned longest first to the lowest-cost sequence they fit in.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.llm.batches import rebatch_by_bytes, map_batches
from kickstand.llm.corpus import text_or_empty
from kickstand.llm.encoding import Encoder, id_bytes

SEQUENCE_TOKENS = 4096

# A piece of n tokens costs n + ATTENTION_COST * n * n. For a transformer the coefficient is about 1 / (6 * hidden size).
ATTENTION_COST = 1 / (6 * 2048)

# Bytes of text packed at a time. This keeps padding below one sequence in about a thousand.
POOL_BYTES = 12 << 20

_PIECES_SCHEMA = "doc_id bigint, row_id bigint, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = SEQUENCE_TOKENS,
    attention_cost: float = ATTENTION_COST,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Return one row per piece: `doc_id`, `row_id`, `start`, `doc_tokens`, `sequence_id`, `offset` and `ids`.

    Token ids are serialized as little-endian 32-bit integers, which a data loader can use directly.
    Every token belongs to exactly one piece, which begins at token `start` of its document and `offset` of its sequence.
    Null or empty text encodes to just the end token. Duplicate rows are packed separately and distinguished by `row_id`.
    Sequence and row ids are unique but not consecutive. No shuffle is needed: each partition is packed independently,
    in an order that is deterministic across task retries, so a mixed shard keeps its source mix.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder.load()
        next_row_id = next_sequence_id = TaskContext.get().partitionId() << 32
        for pool in rebatch_by_bytes(batches, pool_bytes):
            ids = encode(pool["text"].combine_chunks())
            bounds = ids.offsets.to_numpy().astype(np.int64)
            lengths = np.diff(bounds)
            rows, starts, sequences, offsets = np.array(
                sorted(place_pieces(lengths, capacity, attention_cost))
            ).T
            pieces = {
                "doc_id": pool["doc_id"].take(rows),
                "row_id": next_row_id + rows,
                "start": starts,
                "doc_tokens": lengths[rows],
                "sequence_id": next_sequence_id + sequences,
                "offset": offsets,
                "ids": id_bytes(
                    ids.values.to_numpy(), np.append(bounds[rows] + starts, bounds[-1])
                ).cast(pa.binary()),
            }
            yield from pa.table(pieces).to_batches(1000)
            next_row_id = next_row_id + len(pool)
            next_sequence_id = next_sequence_id + sequences.max() + 1

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    return map_batches(
        texts.sortWithinPartitions(F.xxhash64("doc_id"), "text"),
        pack_partition,
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return `sequence_id`, `ids`, `n_tokens` (excluding padding) and `piece_offsets` (attention boundaries).

    A sequence is padded to `capacity` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    length = (F.octet_length("ids") / 4).cast("int")
    pad_length = F.when(F.bit_count(length) == 1, 0).otherwise(capacity - length)
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces).withColumn("ids", ids)
    return sequences.select(
        "sequence_id",
        F.concat(
            "ids",
            F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length)),
        ).alias("ids"),
        length.alias("n_tokens"),
        F.col("pieces.offset").alias("piece_offsets"),
    )


def place_pieces(
    lengths: np.ndarray, capacity: int, attention_cost: float
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (document, start, sequence, offset) for each piece, using the minimum number of sequences.

    The longest pending document is assigned to the lowest-cost sequence it fits in. If it fits in none, it is split
    to fill the sequence with the most free space, and the remainder is requeued.
    """
    pending = sorted(
        (-length, doc_index, 0) for doc_index, length in enumerate(lengths.tolist())
    )
    # Two min-heaps: sequences that fit the current length, keyed by cost, and the rest, keyed by tokens used.
    eligible: list[tuple[float, int, int]] = []
    deferred = [
        (0, 0.0, sequence) for sequence in range(-(-int(lengths.sum()) // capacity))
    ]
    while pending:
        neg_length, doc_index, start = heappop(pending)
        length = -neg_length
        while deferred and deferred[0][0] + length <= capacity:
            used, cost, sequence = heappop(deferred)
            heappush(eligible, (cost, used, sequence))
        if eligible:
            cost, used, sequence = heappop(eligible)
        else:
            used, cost, sequence = heappop(deferred)
            length = capacity - used
            heappush(pending, (neg_length + length, doc_index, start + length))
        yield doc_index, start, sequence, used
        heappush(
            deferred,
            (used + length, cost + length + attention_cost * length * length, sequence),
        )
