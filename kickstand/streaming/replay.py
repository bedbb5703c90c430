"""Replay stored rows as streams in arrival order, to test streaming jobs on historical data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kickstand.session import run_concurrently, new_scratch_path
from kickstand.sources.feed import stream_files
from kickstand.sources.folder import Folder

NUM_BATCHES = 3


class Replay:
    """A copy of a DataFrame, split into roughly equal batches that are released to a stream one at a time.

    `arrival` is a numeric expression that orders the rows. It must depend only on each row's own values.
    """

    def __init__(
        self, rows: DataFrame, arrival: Column, num_batches: int = NUM_BATCHES
    ):
        spark = rows.sparkSession
        self.batches = num_batches
        self._folder = Folder(spark, new_scratch_path(spark, "replay"))

        probabilities = [batch_id / num_batches for batch_id in range(1, num_batches)]
        boundaries = rows.select(
            arrival.cast("double").alias("arrival")
        ).approxQuantile("arrival", probabilities, 0.05)
        batch_id_expr = sum(
            ((arrival > boundary).cast("int") for boundary in boundaries), F.lit(0)
        )

        def stage_batch(batch_id: int) -> None:
            rows.filter(batch_id_expr == batch_id).write.parquet(
                self._folder.path_of(f"held/{batch_id}")
            )

        run_concurrently(
            spark, *(partial(stage_batch, batch_id) for batch_id in range(num_batches))
        )
        source_folder = self._folder.subfolder("released")
        source_folder.create()
        self.stream = stream_files(spark, source_folder.path, rows.schema.toDDL())

    def release(self, batch_id: int) -> None:
        """Move a staged batch into the stream's source folder."""
        if batch_id < self.batches:
            self._folder.move(f"held/{batch_id}", f"released/{batch_id}")


def run_replays(
    replays: Sequence[Replay], start_job: Callable[..., StreamingQuery]
) -> None:
    """Release the batches in order. After each one, start the job on the streams and wait for it to terminate."""
    for batch_id in range(max(replay.batches for replay in replays)):
        for replay in replays:
            replay.release(batch_id)
        start_job(*(replay.stream for replay in replays)).awaitTermination()
