"""Skew-resistant window operations over the ordered rows of each key.

A regular key is sorted in a single task. A hot key is deduplicated before the shuffle and then range-partitioned
on its ordering columns, so that only boundary values have to be exchanged between adjacent partitions.

Input rows consist of the key columns and the ordering columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.operators.crowds import split_hot_keys
from kickstand.session import materialize

# Maximum number of copies of a row that a task generates in one block.
_COPIES_PER_BLOCK = 10_000


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep_repeats: bool = True,
) -> DataFrame:
    """Add a `previous` struct with the `order_by` columns of the preceding row, or null for a key's first row.

    A duplicate row has its preceding copy as `previous`, or is dropped if `keep_repeats` is False.
    """
    current = F.struct(*order_by)
    regular_df, hot_df = split_hot_keys(df.select(*keys, *order_by), keys)
    result = regular_df.withColumn(
        "previous", F.lag(current).over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    if not keep_repeats:
        result = result.filter(~current.eqNullSafe(F.col("previous")))
    if hot_df is None:
        return result

    partitioned = _range_partition_hot_keys(hot_df, keys, order_by)
    # Copy each partition's last row into the next partition so that lag() can see it, then drop the copy.
    next_partition = F.lead("_slice").over(Window.partitionBy(*keys).orderBy("_slice"))
    boundary_rows = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.max(current).alias("last"))
        .select(*keys, "last.*", next_partition.alias("_slice"))
        .filter("_slice IS NOT NULL")
    )
    distinct_rows = (
        partitioned.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn(
            "previous",
            F.lag(current).over(Window.partitionBy("_slice", *keys).orderBy(*order_by)),
        )
        .filter("_copies IS NOT NULL")
    )
    result = result.unionByName(distinct_rows.select(result.columns))
    if keep_repeats:
        duplicates = _repeat_rows(partitioned, F.col("_copies") - 1).withColumn(
            "previous", current
        )
        result = result.unionByName(duplicates.select(result.columns))
    return result


def assign_streak_ids(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    condition: Column,
    **aggregations: Column,
) -> DataFrame:
    """Number the streaks of consecutive rows that satisfy `condition`, starting at 1 for each key.

    Other rows take the number of the preceding streak, or 0. The result has the keys, `stretch_no`, `is_inside`
    (the value of the condition), and `aggregations` as partial aggregates per streak segment, which the caller
    must combine. Aggregations must be insensitive to duplicate rows, and keys must not be null.
    """
    regular_df, hot_df = split_hot_keys(df.select(*keys, *order_by), keys)

    def aggregate_segments(
        input_df: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(*order_by)
        in_streak = F.col("is_inside")
        is_start = in_streak & ~F.col("_before").eqNullSafe(True)
        return (
            input_df.withColumn("is_inside", condition)
            .withColumns(
                {
                    "_before": F.lag(in_streak).over(window),
                    "_after": F.lead(in_streak).over(window),
                }
            )
            .withColumn(
                "stretch_no",
                F.count_if(is_start).over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy(*partition_keys, "stretch_no", "is_inside")
            .agg(
                F.bool_or(in_streak & F.col("_before").isNull()).alias("_at_start"),
                F.bool_or(in_streak & F.col("_after").isNull()).alias("_at_end"),
                *(
                    aggregation.alias(name)
                    for name, aggregation in aggregations.items()
                ),
            )
        )

    columns = [*keys, "stretch_no", "is_inside", *aggregations]
    regular_streaks = aggregate_segments(regular_df, keys).select(columns)
    if hot_df is None:
        return regular_streaks

    segments = materialize(
        aggregate_segments(
            _range_partition_hot_keys(hot_df, keys, order_by), ["_slice", *keys]
        ),
        "stretches",
    )
    partition_stats = segments.groupBy(*keys, "_slice").agg(
        *(F.max(name).alias(name) for name in ("stretch_no", "_at_start", "_at_end"))
    )
    # A streak that crosses a partition boundary was counted in both partitions.
    offset_window = Window.partitionBy(*keys).orderBy("_slice")
    is_continuation = F.col("_at_start") & F.lag("_at_end", default=False).over(
        offset_window
    )
    offsets = partition_stats.withColumn(
        "_begun", F.col("stretch_no") - is_continuation.cast("int")
    ).select(
        *keys,
        "_slice",
        (F.sum("_begun").over(offset_window) - F.col("stretch_no")).alias("_offset"),
    )
    hot_streaks = segments.join(offsets, [*keys, "_slice"]).withColumn(
        "stretch_no", F.expr("stretch_no + _offset")
    )
    return regular_streaks.unionByName(hot_streaks.select(columns))


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], amount: Column
) -> DataFrame:
    """Add `running_total`, the cumulative sum of `amount` per key. `order_by` must be unique within each key.

    All rows are range-partitioned about evenly, so a hot key costs no more per row than a small one.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "slices",
    )
    totals = partitioned.groupBy(*keys, "_slice").agg(F.sum(amount).alias("_total"))
    offset = F.sum("_total").over(Window.partitionBy(*keys).orderBy("_slice")) - F.col(
        "_total"
    )
    local_total = F.sum(amount).over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    joined = partitioned.join(totals.withColumn("_before", offset), [*keys, "_slice"])
    return joined.select(
        *df.columns, (F.col("_before") + local_total).alias("running_total")
    )


def _range_partition_hot_keys(
    hot_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each distinct row with its count (`_copies`) and range partition ID (`_slice`, rising in sort order)."""
    distinct_rows = hot_df.groupBy(*keys, *order_by).agg(F.count("*").alias("_copies"))
    partitioned = distinct_rows.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Spark picks range boundaries by sampling, so they are only stable once the result is materialized.
    return materialize(partitioned, "slices")


def _repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row `num_copies` times, spreading rows with very large counts across tasks."""
    blocks = (
        df.withColumn("_times", num_copies)
        .filter("_times > 0")
        .withColumn(
            "_done",
            F.explode(
                F.sequence(F.lit(0), F.col("_times") - 1, F.lit(_COPIES_PER_BLOCK))
            ),
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_done"
        )
    )
    block_size = F.least(F.col("_times") - F.col("_done"), F.lit(_COPIES_PER_BLOCK))
    return blocks.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), block_size))
    ).select(df.columns)
