"""Streaming source for a folder of incoming Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_files(
    spark: SparkSession, path: str, ddl: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a folder's files recursively, oldest first. By default, a micro-batch reads all available files."""
    reader = spark.readStream.schema(ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path, recursiveFileLookup=True)
