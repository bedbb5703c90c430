"""Shared helpers for starting streaming jobs, scoping reads to a micro-batch, and committing it exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kickstand.operators.crowds import broadcast_if_small
from kickstand.schemas import Schema
from kickstand.session import cached, run_concurrently
from kickstand.sources.warehouse import CHANGE_COLUMN, Table, Warehouse

# Compact a day's changelog once it has this many batches, to keep vehicle lookups cheap.
BATCHES_PER_COMPACTION = 32


@dataclass(frozen=True)
class StreamingJob:
    """The output location and trigger settings of a streaming job.

    The checkpoint is stored in the warehouse under the job's name, so a restarted job resumes where it stopped.
    Without a trigger `interval`, such as "2 minutes", the job processes the available data and then stops. Jobs that
    need full rows disable `caches` and re-read the micro-batch for each step, as a backlog would not fit in memory.
    """

    warehouse: Warehouse
    name: str
    interval: str | None = None
    caches: bool = True

    def table(self, schema: Schema) -> Table:
        """Return one of the job's tables after recovering any interrupted write."""
        return self.warehouse.table(schema).recover()

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that transforms each micro-batch with `prepare` and passes the result to `process_batch`.

        The prepared batch is cached if `caches` is set. After a restart, an unfinished batch is replayed unchanged.
        """

        def prepare_and_process(batch: DataFrame, batch_id: int) -> None:
            with (cached if self.caches else nullcontext)(
                prepare(batch)
            ) as prepared_df:
                process_batch(prepared_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(prepare_and_process)
            .outputMode(output_mode)
            .option(
                "checkpointLocation",
                self.warehouse.folder.path_of(f"_streams/{self.name}/progress"),
            )
            .trigger(**trigger)
            .start()
        )

    def commit(self, batch_id: int, *writes: tuple[Table, DataFrame]) -> None:
        """Append rows or changelogs to tables. All writes are staged first, then committed in the given order.

        A retried batch skips tables that have already committed it. For the remaining tables to get the same rows on
        retry, each write may be derived from its own table and from later ones in `writes`, but not from earlier ones.
        """
        publish_callbacks = run_concurrently(
            self.warehouse.spark,
            *(partial(t.prepare_batch, df, batch_id) for t, df in writes),
        )
        affected_partitions = [publish() for publish in publish_callbacks]
        for (table, df), partitions in zip(writes, affected_partitions):
            if CHANGE_COLUMN in df.columns:
                table.compact_partitions(partitions, min_batches=BATCHES_PER_COMPACTION)


class BatchScope:
    """The `days` and keys affected by a micro-batch, used to prune table reads."""

    def __init__(self, batch: DataFrame, keys: Sequence[str], day: Column | str = "dd"):
        self._keys = list(keys)
        leading_key = F.col(keys[0])
        agg_exprs = (
            F.collect_set(day),
            F.approx_count_distinct(F.xxhash64(*keys)),
            F.min(leading_key),
            F.max(leading_key),
        )
        self.days, approx_key_count, min_key, max_key = batch.agg(*agg_exprs).first()
        self._is_in_range = leading_key.between(min_key, max_key)
        distinct_keys = batch.select(*keys).distinct()
        self._few = broadcast_if_small(distinct_keys, approx_key_count)
        self._distinct = self._few or distinct_keys

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter to rows matching the batch's keys. The range filter on the first key enables row group skipping."""
        return df.filter(self._is_in_range).join(
            self._distinct, self._keys, "left_semi"
        )

    def within(self, table: Table) -> DataFrame:
        """Read the table's rows that match the batch's days and keys."""
        return table.read(self.days, self.narrow)

    def around(self, table: Table) -> DataFrame:
        """Like `within`, but without a shuffle: with too many keys to broadcast, return all rows in the key range."""
        return (
            self.within(table)
            if self._few
            else table.read(self.days, lambda df: df.filter(self._is_in_range))
        )
