"""Sessionisation into runs: sequences of a vehicle's pings with no inactivity gap, stored as their first and last ping.

Partial runs can be built from any subset of a key's pings and merged later, and the result is the same however the
pings were partitioned. This lets a hot key be processed in parallel even though order matters. Runs also serve as
the state of the live tables: a late ping is just another short run to merge.

A DataFrame of runs has the key columns and the structs `first` and `last`, each with `time` as its first field.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.clock import time_slot
from kickstand.functions.texts import pack_texts_sql, unpack_text_sql
from kickstand.operators.crowds import split_for_sort


def partial_runs(
    pings: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    first_cols: Sequence[str],
    last_cols: Sequence[str],
) -> DataFrame:
    """Split each key's pings into runs at gaps of `gap_seconds` or more.

    Pings are ordered by `first_cols`, of which `last_cols` must be a prefix. `pings_num` is each run's row count.
    Regular keys take one shuffle and one sort. Hot keys are aggregated instead, first to collapse duplicates and
    then by time slot, which leaves at most one run per slot: 576 a day for a 150-second gap.
    The number of sort tasks grows with the input, so task size stays bounded.
    """
    regular_pings, hot_pings, tasks = split_for_sort(pings, keys)
    runs = _build_sorted_runs(
        regular_pings, keys, gap_seconds, first_cols, last_cols, tasks
    )
    if hot_pings is None:
        return runs
    deduplicated = hot_pings.groupBy(*keys, *first_cols).count()
    hot_runs = slot_runs(
        deduplicated, keys, gap_seconds, first_cols, last_cols, pings_num=F.sum("count")
    )
    # Co-partition both sets of runs so that linking them needs no further shuffle.
    return runs.unionByName(_repartition_by_keys(hot_runs, keys, tasks))


def slot_runs(
    pings: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    first_cols: Sequence[str] = ("time",),
    last_cols: Sequence[str] = ("time",),
    **aggs: Column,
) -> DataFrame:
    """Return one partial run per key and time slot of `gap_seconds`, with optional aggregates over its pings.

    Pings in the same slot always belong to the same run, so a plain aggregation is enough.
    """
    slots = pings.groupBy(*keys, time_slot(F.col("time"), gap_seconds)).agg(
        _min_or_max_struct(F.min, first_cols).alias("first"),
        _min_or_max_struct(F.max, last_cols).alias("last"),
        *(expr.alias(name) for name, expr in aggs.items()),
    )
    return slots.select(*keys, "first", "last", *aggs)


def link_runs(runs: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Add `before`: the preceding ping for runs that follow a gap of at least `gap_seconds`, and null otherwise."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    linked_runs = runs.withColumn("before", F.max("last").over(preceding_window))
    return linked_runs.withColumn(
        "before",
        F.expr(f"if(bigint(first.time) - before.time >= {gap_seconds}, before, NULL)"),
    )


def join_runs(
    linked_runs: DataFrame, keys: Sequence[str], cut: Column, **aggs: Column
) -> DataFrame:
    """Combine consecutive runs, starting a new run wherever `cut` is true."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        linked_runs.withColumn(
            "_run_no", F.count(F.when(cut, True)).over(cumulative_window)
        )
        .groupBy(*keys, "_run_no")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(expr.alias(name) for name, expr in aggs.items()),
        )
        .drop("_run_no")
    )


def merge_runs(
    runs: DataFrame, keys: Sequence[str], gap_seconds: int, **aggs: Column
) -> DataFrame:
    """Merge runs that overlap or are less than `gap_seconds` apart, computing `aggs` for each merged run."""
    return join_runs(
        link_runs(runs, keys, gap_seconds), keys, F.col("before").isNotNull(), **aggs
    )


def _build_sorted_runs(
    pings: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    first_cols: Sequence[str],
    last_cols: Sequence[str],
    tasks: int | None,
) -> DataFrame:
    # Pack the trailing string sort columns into one column, and unpack them only for pings at run boundaries.
    dtypes = dict(pings.dtypes)
    leading_cols = first_cols[
        : max(pos for pos, name in enumerate(first_cols, 1) if dtypes[name] != "string")
    ]
    string_cols = first_cols[len(leading_cols) :]
    select_exprs = {name: name for name in leading_cols} | (
        {"_texts": pack_texts_sql(string_cols)} if string_cols else {}
    )
    field_exprs = {name: f"ping.{name}" for name in leading_cols}
    field_exprs |= {
        name: unpack_text_sql("ping._texts", pos)
        for pos, name in enumerate(string_cols, 1)
    }

    def unpack_struct_sql(names: Sequence[str]) -> str:
        return "struct({})".format(
            ", ".join(f"{field_exprs[name]} AS {name}" for name in names)
        )

    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY time, ping)"
    projected = pings.selectExpr(
        *keys, *(f"{sql} AS {name}" for name, sql in select_exprs.items())
    )
    # Pack each ping into one struct so that the sort and the window handle it as a single block of bytes.
    packed = _repartition_by_keys(projected, keys, tasks).selectExpr(
        *keys, "time", f"struct({', '.join(select_exprs)}) AS ping"
    )
    boundaries = packed.selectExpr(
        "*",
        f"row_number() {over_clause} AS row_no",
        f"(bigint(time) - lag(time) {over_clause} < {gap_seconds}) IS NOT TRUE AS opens",
        f"(lead(time) {over_clause} - bigint(time) < {gap_seconds}) IS NOT TRUE AS closes",
    ).filter("opens OR closes")

    # Among boundary rows, a ping that opens a run either also closes it or is followed by the ping that does.
    last_sql = unpack_struct_sql(last_cols)
    runs = boundaries.selectExpr(
        *keys,
        "opens",
        f"{unpack_struct_sql(first_cols)} AS first",
        f"if(closes, {last_sql}, lead({last_sql}) {over_clause}) AS last",
        f"if(closes, 0, lead(row_no) {over_clause} - row_no) + 1L AS pings_num",
    )
    return runs.filter("opens").drop("opens")


def _repartition_by_keys(
    df: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    return df.repartition(tasks, *keys) if tasks else df


def _min_or_max_struct(
    agg_func: Callable[[Column], Column], columns: Sequence[str]
) -> Column:
    """Return the min or max struct of `columns`. A single numeric column is aggregated directly to avoid a sort."""
    if len(columns) == 1:
        return F.struct(agg_func(F.col(columns[0])).alias(columns[0]))
    return agg_func(F.struct(*columns))
