"""Fixed-schema Parquet tables that support partition overwrites, full overwrites and batch appends.

Every write is atomic, even if an executor or the whole application fails.
"""

from __future__ import annotations

import dataclasses
import hashlib
import re
from collections.abc import Callable, Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.schemas import CORE_TABLES, Field, Schema
from kickstand.session import new_scratch_path
from kickstand.sources.folder import Folder
from kickstand.sources.handover import CommitProtocol

# Day labels come from suppliers and may be arbitrary strings. They are stored unchanged in the data. A label is
# used as the partition value only if it is path-safe; otherwise its hash is used.
PARTITION_COLUMN = "day"
_PATH_SAFE_PATTERN = "[0-9a-z][0-9a-z-]{0,15}"

# The single partition of a table that is not partitioned by day.
_UNDATED_PARTITION = "all"

# In a changelog batch, this column is 1 for an inserted row and -1 for a retracted row.
CHANGE_COLUMN = "_change"

# Target size of compacted files, and the subfolder that holds them in each partition, alongside later batches.
TARGET_FILE_BYTES = 128 << 20
_COMPACTED_BATCH_FOLDER = "batch=-1"

# A selection of day labels, or None for all days.
Days = Collection[str] | None


def partition_value(day: Column) -> Column:
    """Return the partition value for a day label."""
    return F.when(day.rlike(rf"\A{_PATH_SAFE_PATTERN}\z"), day).otherwise(
        F.sha2(day, 256)
    )


def partition_folder(label: str, column: str = PARTITION_COLUMN) -> str:
    """Return the partition folder name for a label, consistent with `partition_value`."""
    value = (
        label
        if re.fullmatch(_PATH_SAFE_PATTERN, label)
        else hashlib.sha256(label.encode()).hexdigest()
    )
    return f"{column}={value}"


def filter_by_days(rows: DataFrame, days: Days) -> DataFrame:
    """Filter to rows whose day label is in `days`, or keep all rows if `days` is None."""
    return rows if days is None else rows.filter(F.col("dd").isin(list(days)))


def collect_distinct_days(rows: DataFrame, day_expr: str = "dd") -> list[str]:
    """Collect the sorted distinct values of a day expression. The result is bounded by the number of calendar days."""
    return sorted(row[0] for row in rows.selectExpr(day_expr).distinct().collect())


def conform_to_schema(rows: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns by name and cast them to its types. Fails if a column is missing."""
    return rows.selectExpr(
        *(f"CAST(`{f.name}` AS {f.type}) AS `{f.name}`" for f in schema.fields)
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_exprs = (
        f"CAST(NULL AS {field.type}) AS `{field.name}`" for field in schema.fields
    )
    return spark.range(1).selectExpr(*null_exprs).filter(F.lit(False))


def build_changelog(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Build a changelog that retracts the rows of `old_df` and inserts the rows of `new_df`."""
    return old_df.withColumn(CHANGE_COLUMN, F.lit(-1)).unionByName(
        new_df.withColumn(CHANGE_COLUMN, F.lit(1))
    )


def consolidate_changes(changes: DataFrame, schema: Schema) -> DataFrame:
    """Sum the changes for identical rows and drop those that net to zero. A null change counts as an insert."""
    net_change = (
        F.sum(F.coalesce(CHANGE_COLUMN, F.lit(1))).cast("int").alias(CHANGE_COLUMN)
    )
    return (
        changes.groupBy(*schema.columns)
        .agg(net_change)
        .filter(F.col(CHANGE_COLUMN) != 0)
    )


class Table:
    """A Parquet table that is created on first write and reads as empty until then.

    Supports a single writer at a time, except that one process may compact while another appends.
    """

    def __init__(self, folder: Folder, schema: Schema):
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self._replacing, self._appending, self._compacting = (
            CommitProtocol(folder, operation)
            for operation in ("replace", "append", "compact")
        )

    def read(
        self,
        days: Days = None,
        scan_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the table. If it is partitioned by day, only the files for `days` are listed and scanned.

        `scan_filter` is applied to the scanned rows before any appended changes are consolidated.
        """
        return self._read(self._current_folders(days), scan_filter)

    def read_between(self, first_day: str, last_day: str) -> DataFrame:
        """Read rows whose day label is in the inclusive range, compared as strings. Dates outside it are pruned."""

        def may_be_in_range(folder: str) -> bool:
            value = re.search(f"{PARTITION_COLUMN}=([^/]+)", folder)[1]
            return first_day <= value <= last_day or not re.fullmatch(
                _PATH_SAFE_PATTERN, value
            )

        folders = list(filter(may_be_in_range, self._current_folders(None)))
        return self._read(
            folders,
            lambda rows: rows.filter(
                F.expr(self.schema.day).between(first_day, last_day)
            ),
        )

    def days_from(self, first_day: str) -> list[str]:
        """Return the stored days that sort at or after `first_day`. Requires all day labels to be path-safe."""
        days = (
            name.removeprefix(f"{PARTITION_COLUMN}=")
            for name in _list_partitions(self.folder, None)
        )
        return [day for day in days if day >= first_day]

    def file_sizes(self, day: str) -> list[int]:
        """Return the size in bytes of each file in a day's partition."""
        return [
            size
            for folder in self._current_folders([day])
            for size in self.folder.file_sizes(folder)
        ]

    def has_day(self, day: str) -> bool:
        """Return whether the day has files or, if the table is not partitioned by day, whether it has any files."""
        return any(map(self.folder.has_entries, self._current_folders([day])))

    def recover(self) -> Table:
        """Complete any write that was interrupted after committing. Call before deriving new rows from the table."""
        self._replacing.finish()
        self._appending.finish()
        return self

    def replace(self, rows: DataFrame, days: Days = None) -> None:
        """Overwrite every day partition present in `rows`, and clear any of `days` that has no new rows.

        If `days` is None, the whole table is overwritten. `rows` may be derived from this table, because old
        files are removed only after the new ones are fully written.
        """
        self.recover()
        self._compacting.finish()
        staged_partitions = self._write_aside(
            conform_to_schema(rows, self.schema), self._replacing
        )
        self._replacing.publish(
            sorted({*staged_partitions, *_list_partitions(self.folder, days)})
        )

    def revise(
        self,
        days: Collection[str],
        split: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
        transform: Callable[[DataFrame], DataFrame],
        mutable_files: Mapping[str, list[str]],
    ) -> dict[str, list[str]]:
        """Rewrite the mutable rows of the given days using `transform`, as one of a series of incremental updates.

        `split` separates mutable rows, which the series may update, from finalized rows. The first write to a day
        stores them in separate files, so later writes rewrite only the mutable files. Returns those files by day, to
        be passed as `mutable_files` to the next call in the series.
        """
        self.recover()
        self._compacting.finish()
        new_days = [day for day in days if day not in mutable_files]
        files = [file for day in days for file in mutable_files.get(day, [])]
        mutable_df, finalized_df = split(self.read(new_days))
        updated_df = filter_by_days(
            transform(mutable_df.unionByName(self._read(files))), days
        )
        self._write_aside(conform_to_schema(updated_df, self.schema), self._replacing)
        staged_files = self._replacing.claim_files()
        if new_days:
            self._replacing.write_aside(
                finalized_df.withColumn(PARTITION_COLUMN, self._partition()),
                PARTITION_COLUMN,
                add=True,
            )
            self._replacing.claim_files()
        self._replacing.publish([*_list_partitions(self.folder, new_days), *files])
        files_by_day = {
            day: [
                file
                for file in staged_files
                if file.startswith(f"{partition_folder(day)}/")
            ]
            for day in days
        }
        return {**mutable_files, **files_by_day}

    def truncate(self) -> None:
        """Delete all rows from the table."""
        self.replace(create_empty_df(self.spark, self.schema))

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append rows to their day partitions, unless this batch ID has already been committed."""
        self.prepare_batch(rows, batch_id)()

    def prepare_batch(self, rows: DataFrame, batch_id: int) -> Callable[[], list[str]]:
        """Stage a batch and return a callback that commits it and returns the affected partitions.

        Batch IDs must increase, and only the latest may be retried. Rows that include `CHANGE_COLUMN` are treated as
        a changelog, which requires the table's rows to be distinct.
        """
        metadata = self.recover()._appending.facts
        if batch_id == metadata.get("batch"):
            return list
        if batch_id < metadata.get("batch", 0):
            raise ValueError(
                f"{self.schema.name} is past batch {batch_id}. It belongs to another job, or to a lost one."
            )
        has_changes = CHANGE_COLUMN in rows.columns
        rows = conform_to_schema(
            rows, self._with_change() if has_changes else self.schema
        )
        staged_partitions = self._write_aside(
            consolidate_changes(rows, self.schema) if has_changes else rows,
            self._appending,
            batch_id,
        )

        def publish() -> list[str]:
            self._appending.publish(
                batch=batch_id,
                has_changes=has_changes or metadata.get("has_changes", False),
            )
            return staged_partitions

        return publish

    def compact(
        self, days: Collection[str], file_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Compact each day's appended batches into files of about `file_bytes`. Concurrent appends are preserved."""
        self.compact_partitions(_list_partitions(self.folder, days), file_bytes)

    def compact_partitions(
        self,
        partitions: Iterable[str],
        file_bytes: int = TARGET_FILE_BYTES,
        min_batches: int = 1,
    ) -> None:
        """Compact those of the given partitions that contain at least `min_batches` batches. See `compact`."""
        self._replacing.finish()
        self._compacting.finish()
        compacted_by_folder = {}
        for partition in partitions:
            batch_folders = [
                name
                for name in self.folder.list(partition)
                if name.startswith("batch=")
            ]
            if len(batch_folders) >= min_batches:
                # Move the batches into one subfolder, where they stay readable but are isolated from later appends.
                for name in set(batch_folders) - {_COMPACTED_BATCH_FOLDER}:
                    self.folder.move(
                        f"{partition}/{name}",
                        f"{partition}/{_COMPACTED_BATCH_FOLDER}/{name}",
                    )
                compaction_folder = f"{partition}/{_COMPACTED_BATCH_FOLDER}"
                sizes = self.folder.file_sizes(compaction_folder)
                target_file_count = -(-sum(sizes) // file_bytes)
                if len(sizes) > target_file_count or any(
                    name.startswith("batch=")
                    for name in self.folder.list(compaction_folder)
                ):
                    # Coalesce small files to avoid a shuffle. Only splitting large files requires one.
                    rows = self._read([compaction_folder])
                    compacted_by_folder[compaction_folder] = (
                        rows.coalesce(target_file_count)
                        if len(sizes) >= target_file_count
                        else rows.repartition(target_file_count)
                    )
        if compacted_by_folder:
            self._compacting.write_folders_aside(compacted_by_folder)
            self._compacting.publish(compacted_by_folder)

    def _current_folders(self, days: Days) -> list[str]:
        days = days if self.schema.day else None
        folders = _list_partitions(self.folder, days)
        for protocol in (self._replacing, self._compacting, self._appending):
            folders = protocol.current(
                folders, lambda staging_folder: _list_partitions(staging_folder, days)
            )
        return folders

    def _read(
        self,
        folders: list[str],
        scan_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        has_changes = self._appending.facts.get("has_changes")
        reader = self.spark.read.schema(
            (self._with_change() if has_changes else self.schema).ddl
        )
        rows = scan_filter(
            reader.parquet(*map(self.folder.path_of, folders), recursiveFileLookup=True)
        )
        return (
            consolidate_changes(rows, self.schema) if has_changes else rows
        ).selectExpr(*map(_quote_identifier, self.schema.columns))

    def _write_aside(
        self, rows: DataFrame, protocol: CommitProtocol, batch_id: int | None = None
    ) -> list[str]:
        partition_columns = {PARTITION_COLUMN: self._partition()} | (
            {} if batch_id is None else {"batch": F.lit(batch_id)}
        )
        rows = rows.withColumns(partition_columns)
        if not self.schema.is_bulk:
            # Unlike repartitioning, rebalancing splits a skewed day across many tasks and coalesces small ones.
            rows = rows.hint(
                "rebalance", *([PARTITION_COLUMN] if self.schema.day else [])
            )
        return protocol.write_aside(rows, *partition_columns)

    def _partition(self) -> Column:
        return (
            partition_value(F.expr(self.schema.day))
            if self.schema.day
            else F.lit(_UNDATED_PARTITION)
        )

    def _with_change(self) -> Schema:
        return dataclasses.replace(
            self.schema, fields=(*self.schema.fields, Field(CHANGE_COLUMN, "int"))
        )


class Warehouse:
    """A folder with one subfolder per table.

    `names` overrides the default table names, so that multiple sets of tables can share a warehouse.
    """

    def __init__(
        self, spark: SparkSession, path: str, names: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.names = dict(names or {})
        table_names = [self.name_of(table) for table in CORE_TABLES]
        if len(set(table_names)) < len(table_names):
            raise ValueError(
                f"Two tables cannot have the same name: {', '.join(table_names)}."
            )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse under the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def name_of(self, schema: Schema) -> str:
        """Resolve and validate a table's physical name in this warehouse."""
        name = self.names.get(schema.name, schema.name)
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_-]*", name):
            raise ValueError(
                f"{name!r} is no table name: use a letter, and then letters, digits, _ and -."
            )
        return name

    def table(self, schema: Schema) -> Table:
        name = self.name_of(schema)
        return Table(
            self.folder.subfolder(name), dataclasses.replace(schema, name=name)
        )

    def read(self, schema: Schema, days: Days = None) -> DataFrame:
        return self.table(schema).read(days)

    def create_views(
        self, schemas: Iterable[Schema] = CORE_TABLES, days: Days = None
    ) -> None:
        """Register each table's current contents as a temp view for `spark.sql`, optionally limited to `days`."""
        for schema in schemas:
            self.read(schema, days).createOrReplaceTempView(schema.name)


def _list_partitions(folder: Folder, days: Days) -> list[str]:
    if days is None:
        return [
            name for name in folder.list() if name.startswith(f"{PARTITION_COLUMN}=")
        ]
    return sorted(filter(folder.exists, {partition_folder(day) for day in days}))


def _quote_identifier(name: str) -> str:
    return f"`{name}`"
