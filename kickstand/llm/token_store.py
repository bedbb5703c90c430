"""Token id storage in Parquet list columns, optimized for selective reads.

A store is a directory with two tables. `tokens` has one file per shard and one row per document, globally sorted by
ascending `doc_id`. `shards` records each shard's offset in the global token stream. It is written last, so a
partially written store cannot be opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.llm.batches import rebatch_by_bytes, map_batches
from kickstand.llm.corpus import text_or_empty
from kickstand.llm.encoding import Encoder

# Cap the shard count to bound the broadcast of `shards`. At the cap, shards grow beyond their target size.
_MAX_SHARDS = 1 << 20
_ENCODE_BATCH_BYTES = 3 << 20

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, first_token bigint, shard_tokens bigint, longest bigint"


@dataclass(frozen=True)
class Layout:
    """File sizing and encoding settings. A Parquet page is the smallest unit a selective read can fetch."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_text_bytes: int = 64 << 20
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 128

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the options for Spark's Parquet writer, which adds column and offset indexes to every row group."""
        use_dictionary = {"dictionary": True, "delta": False}[self.encoding]
        return {
            "compression": "zstd",
            # Parquet v2 delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": use_dictionary,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_documents,
        }


class TokenStore:
    """Reader and writer for a token store at a Spark-accessible path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._tokens_path = f"{path}/tokens"
        self._shards_path = f"{path}/shards"

    def write(
        self, docs: DataFrame, encoder: Encoder, layout: Layout = Layout()
    ) -> TokenStore:
        """Tokenize and write all documents. An existing store is never overwritten.

        Null or empty text encodes to just the end-of-text token. Rows with a null `doc_id` sort last. Rows with a
        duplicate `doc_id` are all kept, ordered by text hash.
        """

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encode = encoder.load()
            shard = TaskContext.get().partitionId()
            offset = 0
            for rows in rebatch_by_bytes(batches, _ENCODE_BATCH_BYTES):
                ids = encode(rows["text"].combine_chunks())
                bounds = offset + ids.offsets.to_numpy().astype(np.int64)
                columns = [
                    rows["doc_id"],
                    np.full(len(rows), shard, np.int32),
                    bounds[:-1],
                    np.diff(bounds),
                    ids,
                ]
                yield from pa.table(
                    columns, ["doc_id", "shard", "offset", "n_tokens", "ids"]
                ).to_batches(1000)
                offset = bounds[-1]

        texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty()).withColumn(
            "tie", F.xxhash64("text")
        )
        text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        sort_keys = (F.asc_nulls_last("doc_id"), "tie")
        shards = texts.repartitionByRange(
            min(text_bytes // layout.shard_text_bytes + 1, _MAX_SHARDS), *sort_keys
        )
        encoded = map_batches(
            shards.sortWithinPartitions(*sort_keys), encode_shard, _TOKENS_SCHEMA
        )
        encoded.write.options(**layout.writer_options()).parquet(self._tokens_path)
        self._write_shards()
        return self

    def read(self) -> DataFrame:
        """Return `doc_id`, `start` (the document's global token offset), `n_tokens` and `ids`.

        Filters on `doc_id` are pushed down to skip row groups and pages. No tokens are read unless `ids` is selected.
        """
        return self._with_starts(self._tokens())

    def read_tokens(self, start: int, end: int) -> DataFrame:
        """Return the global token range [`start`, `end`) as one row per document: `doc_id`, `start` and `ids`."""
        shard_start = F.col("first_token")
        shard_end = F.col("first_token") + F.col("shard_tokens")
        overlapping_shards = self._shards().filter(
            (shard_start < end) & (shard_end > start)
        )
        first_shard, last_shard = overlapping_shards.agg(
            F.min(F.struct("*")), F.max(F.struct("*"))
        ).first()
        pushdown_filter = F.lit(False)
        if first_shard and start < end:
            shard, offset = F.col("shard"), F.col("offset")
            pushdown_filter = (
                shard.between(first_shard.shard, last_shard.shard)
                & (
                    (shard > first_shard.shard)
                    | (offset > start - first_shard.first_token - first_shard.longest)
                )
                & ((shard < last_shard.shard) | (offset < end - last_shard.first_token))
            )
        slice_offset = F.greatest(start - F.col("start"), F.lit(0))
        slice_length = F.least(end - F.col("start"), "n_tokens") - slice_offset
        ids = F.slice("ids", (slice_offset + 1).cast("int"), slice_length.cast("int"))
        documents = self._with_starts(self._tokens().filter(pushdown_filter)).filter(
            slice_length > 0
        )
        return documents.select(
            "doc_id", (F.col("start") + slice_offset).alias("start"), ids.alias("ids")
        )

    def _write_shards(self) -> None:
        sizes = (
            self._tokens()
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("size"), F.max("n_tokens").alias("longest"))
        )
        offset = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
        shards = sizes.select(
            "shard",
            offset.alias("first_token"),
            F.col("size").alias("shard_tokens"),
            "longest",
        )
        shards.write.parquet(self._shards_path)

    def _with_starts(self, tokens: DataFrame) -> DataFrame:
        start = (F.col("first_token") + F.col("offset")).alias("start")
        return tokens.join(F.broadcast(self._shards()), "shard").select(
            "doc_id", start, "n_tokens", "ids"
        )

    def _tokens(self) -> DataFrame:
        return self._spark.read.schema(_TOKENS_SCHEMA).parquet(self._tokens_path)

    def _shards(self) -> DataFrame:
        return self._spark.read.schema(_SHARDS_SCHEMA).parquet(self._shards_path)
