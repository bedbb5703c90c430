"""Skew handling for hot keys: keys with too many rows for one task, such as the sign shared by unregistered vehicles.

Hot keys are detected by sampling, so the remaining keys need only one regular shuffle. Whether a key is classified
as hot only affects how rows are partitioned across tasks. It never changes the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil, inf
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A key is hot if it has roughly this many rows or more and fills at least this fraction of an average shuffle
# partition. For reference, one vehicle sends 720 pings a day.
CROWD_ROWS = 50_000
_CROWD_SHARE = 0.25

# Expected number of sampled rows for the smallest hot key.
_SAMPLED_ROWS = 50

# Maximum number of narrow rows to broadcast explicitly.
BROADCAST_ROWS = 500_000

# Target number of narrow rows sorted per task in a salted join.
JOIN_ROWS_PER_TASK = 500_000

# Target number of full ping rows per task when sorting within keys, which takes about 200 MB.
SORT_ROWS_PER_TASK = 500_000

SALT = "_salt"


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the rows with a hot key, or None if there are no hot keys.

    Eagerly runs a small job that reads only the key columns. A hot key fills a minimum fraction of a shuffle
    partition, so the partition count bounds the number of hot keys. The predicate lists the key values as literals,
    so predicate pushdown can skip the files and row groups that contain none of them.
    """
    return _estimate_hot_keys_and_tasks(rows, keys)[0]


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular rows and hot-key rows. The latter is None if there are no hot keys."""
    return _split_by_condition(rows, detect_hot_keys(rows, keys))


def split_for_sort(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None, int | None]:
    """Like `split_hot_keys`, but also return the number of tasks needed to sort the rows without spilling.

    The task count scales with the sample size, however few shuffle partitions the session has, and the hot-key
    threshold is relative to one such task. It is None if the input is small enough to leave partitioning to Spark.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_hot_key, tasks = _estimate_hot_keys_and_tasks(rows, keys, SORT_ROWS_PER_TASK)
    is_small = tasks <= min(_shuffle_partitions(rows.sparkSession), num_cores)
    # Round up to a multiple of the core count, so no core is idle and sampling noise rarely changes the task count.
    return *_split_by_condition(rows, is_hot_key), (
        None if is_small else ceil(tasks / num_cores) * num_cores
    )


def broadcast_or_salted_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], right_count: int
) -> DataFrame:
    """Use a broadcast join if `right_count` is within the broadcast limit, and `join_salted` otherwise."""
    if right_count <= BROADCAST_ROWS:
        return rows.join(F.broadcast(right_df), list(keys))
    return join_salted(rows, right_df, keys)


def join_salted(rows: DataFrame, right_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join for when duplicates in `rows` do not matter. Hot-key rows are deduplicated and salted by row hash.

    Spark uses compressed size both to detect skew and to coalesce partitions, so it can assign millions of similar
    rows to one task. The task count is therefore derived from the row count instead.
    """
    tasks = max(
        rows.count() // JOIN_ROWS_PER_TASK + 1, _shuffle_partitions(rows.sparkSession)
    )
    salted, replicated = salt_hot_keys(
        rows, right_df, keys, by=rows.columns, tasks=tasks
    )
    return salted.join(replicated, [*keys, SALT]).drop(SALT)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join to a lookup table on low-cardinality, possibly skewed keys such as day or city, keeping duplicate rows.

    A small lookup is broadcast; its size is `lookup_rows`, or is counted if omitted. Otherwise hot keys are salted.
    """
    if (lookup.count() if lookup_rows is None else lookup_rows) <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys), how)
    salted, replicated = salt_hot_keys(
        rows, lookup, keys, by=rows.columns, keep_repeats=True
    )
    return salted.join(replicated, [*keys, SALT], how).drop(SALT)


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame | None:
    """Return `rows` with a broadcast hint, or None if `row_count` exceeds the broadcast limit."""
    return F.broadcast(rows) if row_count <= BROADCAST_ROWS else None


def salt_hot_keys(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    keep_repeats: bool = False,
    tasks: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a `SALT` column to both sides of a join.

    Hot-key rows are salted by a hash of the `by` columns, and their matches in `right_df` are replicated for every
    salt value. If `tasks` is given, `rows` is also repartitioned for the join into that many partitions.
    """

    def maybe_repartition(df: DataFrame, *columns: str) -> DataFrame:
        return df.repartition(tasks, *columns) if tasks else df

    is_hot_key = detect_hot_keys(rows, keys)
    if is_hot_key is None:
        return maybe_repartition(rows, *keys).withColumn(
            SALT, F.lit(0)
        ), right_df.withColumn(SALT, F.lit(0))
    if not keep_repeats:
        rows = rows.filter(~is_hot_key).unionByName(rows.filter(is_hot_key).distinct())
    num_salts = F.when(is_hot_key, _shuffle_partitions(rows.sparkSession)).otherwise(1)
    replicated = right_df.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Hint a sort-merge join: Spark underestimates the size of the replicated side and might broadcast it.
    return maybe_repartition(
        rows.withColumn(SALT, F.pmod(F.hash(*by), num_salts)), *keys, SALT
    ), replicated.hint("merge")


def _estimate_hot_keys_and_tasks(
    rows: DataFrame, keys: Sequence[str], rows_per_task: float = inf
) -> tuple[Column | None, int]:
    """Return the `detect_hot_keys` predicate and the task count for partitions of at most `rows_per_task` rows."""
    key_hash = F.xxhash64(*keys)
    num_partitions = _shuffle_partitions(rows.sparkSession)
    fraction = min(_SAMPLED_ROWS / CROWD_ROWS, 1.0)
    sample = rows.sample(fraction, seed=0).select(
        F.struct(key_hash, *keys).alias("key")
    )
    # The rollup adds the total sample size as a row with a null key.
    key_counts = (
        sample.rollup("key")
        .count()
        .filter(f"count >= {min(_SAMPLED_ROWS, CROWD_ROWS)}")
        .orderBy(F.desc("count"))
    )
    top_counts = dict(key_counts.take(int(num_partitions / _CROWD_SHARE) + 1))
    tasks = ceil(top_counts.get(None, 0) / fraction / rows_per_task)
    if tasks > num_partitions and len(top_counts) > num_partitions / _CROWD_SHARE:
        # Smaller partitions lower the threshold, so there may be more hot keys than were fetched.
        top_counts = dict(key_counts.take(int(tasks / _CROWD_SHARE) + 1))
    partition_size = top_counts.pop(None, 0) / max(num_partitions, tasks)
    hot_keys = [
        key
        for key, count in top_counts.items()
        if count >= partition_size * _CROWD_SHARE
    ]
    if not hot_keys:
        return None, tasks
    return (
        reduce(
            and_,
            map(
                _null_safe_isin, [key_hash, *map(F.col, keys)], map(set, zip(*hot_keys))
            ),
        ),
        tasks,
    )


def _split_by_condition(
    rows: DataFrame, in_crowd: Column | None
) -> tuple[DataFrame, DataFrame | None]:
    return (
        (rows, None)
        if in_crowd is None
        else (rows.filter(~in_crowd), rows.filter(in_crowd))
    )


def _null_safe_isin(column: Column, values: set) -> Column:
    """Like `isin`, but never evaluates to null, and matches nulls if `values` contains None."""
    non_null_match = column.isNotNull() & column.isin(list(values - {None}))
    return non_null_match | column.isNull() if None in values else non_null_match


def _shuffle_partitions(spark: SparkSession) -> int:
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
