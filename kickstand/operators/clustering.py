"""Grouped k-means: fits many clusterings at once, such as one per city.

Each iteration is one aggregation over all points, so groups of any size are processed in a distributed way. It moves
every centre to the mean of its points, as in Lloyd's algorithm. While a group has too few centres it also samples a
new one, with probability proportional to a point's squared distance from the nearest centre, as in k-means++.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.operators.crowds import join_lookup
from kickstand.operators.frames import explode_values, union_all
from kickstand.session import materialize

# Restarts run in parallel. A few iterations after all centres are initialised, only the lowest-cost one continues.
_NUM_RESTARTS = 6
_TRIAL_STEPS = 3

_HASH_RANGE = 2**52


def cluster_centres(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    k: int,
    tolerance: float,
) -> DataFrame:
    """Run k-means per group and return the arrays `centres` and `sizes`, with centres in ascending order.

    A group gets `k` centres, or one per distinct point if it has fewer. No cluster is empty, and every centre is
    within `tolerance` of the mean of its rows. Each group is iterated until this holds; convergence is guaranteed
    because every iteration reduces the sum of squared distances. The result does not depend on row order.
    """
    points = materialize(
        df.groupBy(*group_cols, *features).agg(F.count("*").alias("_weight")), "points"
    )
    k_per_group = materialize(
        points.groupBy(*group_cols).agg(
            F.least(F.count("*"), F.lit(k)).alias("wanted")
        ),
        "groups",
    )
    centres = explode_values(k_per_group, "try_no", range(_NUM_RESTARTS)).withColumn(
        "centres", F.array().cast("array<array<double>>")
    )
    step = _build_kmeans_step(group_cols, features, k, tolerance)
    converged = []
    num_active = k_per_group.count() * _NUM_RESTARTS
    cost_rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.col("cost").cast("float"), "try_no")
    )
    for iteration in count(1):
        state = step(
            join_lookup(points, centres, group_cols, lookup_rows=num_active * k)
        )
        if iteration == k + _TRIAL_STEPS:
            state = (
                state.withColumn("place", cost_rank).filter("place = 1").drop("place")
            )
        state = materialize(state, "centres")
        if iteration >= k + _TRIAL_STEPS or not num_active:
            converged.append(state.filter("is_settled"))
            state = state.filter("NOT is_settled")
            if not (num_active := state.count()):
                return union_all(converged).select(*group_cols, "centres", "sizes")
        centres = state.select(
            *group_cols, "try_no", "wanted", F.col("moved").alias("centres")
        )


def nearest_centre(features: Sequence[str], k: int) -> Column:
    """Return the zero-based index of the nearest of a row's `centres` (at most `k`). Ties go to the lowest index."""
    distances = _squared_distances(features, k)
    return F.expr(f"int(array_position({distances}, array_min({distances})) - 1)")


def _squared_distances(features: Sequence[str], k: int) -> str:
    def distance_sql(index: int) -> str:
        return " + ".join(
            f"pow(`{name}` - get(centres, {index})[{axis}], 2)"
            for axis, name in enumerate(features)
        )

    return f"array({', '.join(map(distance_sql, range(k)))})"


def _build_kmeans_step(
    group_cols: Sequence[str], features: Sequence[str], k: int, tolerance: float
) -> Callable[[DataFrame], DataFrame]:
    """Build one iteration, which maps points with `centres` to `sizes`, `cost`, `moved` and `is_settled` per restart."""
    restart_keys = (*group_cols, "try_no", "wanted", "centres")
    min_sq_dist = F.expr(f"array_min({_squared_distances(features, k)})")
    assignment_cols = {
        "cluster": nearest_centre(features, k),
        "cost": F.col("_weight") * F.coalesce(min_sq_dist, F.lit(1.0)),
    }

    # Weighted sampling: divide each weight by an exponential variate and take the maximum.
    uniform = (
        F.pmod(F.xxhash64("try_no", F.size("centres"), *features), F.lit(_HASH_RANGE))
        + 0.5
    ) / _HASH_RANGE
    sampling_key = F.col("cost") / -F.log(uniform)
    cluster_aggs = (
        F.sum("_weight").alias("size"),
        F.sum("cost").alias("cost"),
        F.array(
            *(
                F.sum(F.col(name) * F.col("_weight")) / F.sum("_weight")
                for name in features
            )
        ).alias("mean"),
        F.max("luck").alias("luck"),
        F.array(*(F.max_by(name, "luck") for name in features)).alias("drawn"),
    )
    sq_shift = sum(
        F.pow(F.col("mean")[axis] - F.get("centres", "cluster")[axis], 2)
        for axis in range(len(features))
    )
    cluster_stats = F.when(
        F.col("cluster").isNotNull(), F.struct("cluster", "size", "mean")
    )
    restart_aggs = (
        F.sort_array(F.collect_list(cluster_stats)).alias("clusters"),
        F.sum("cost").alias("cost"),
        F.sqrt(F.max(sq_shift)).alias("shift"),
        F.max_by("drawn", "luck").alias("drawn"),
    )

    # An empty cluster has no mean, so its centre is dropped and replaced by a sampled point.
    needs_centre = (F.size("clusters") < F.col("wanted")) & (F.col("cost") > 0)
    new_centres = F.when(
        needs_centre, F.array_append("clusters.mean", F.col("drawn"))
    ).otherwise(F.col("clusters.mean"))
    has_converged = (
        ~needs_centre
        & (F.size("clusters") == F.size("centres"))
        & (F.col("shift") <= tolerance)
    )
    output_cols = {
        "sizes": F.col("clusters.size"),
        "moved": F.sort_array(new_centres),
        "is_settled": has_converged,
    }

    def step(points: DataFrame) -> DataFrame:
        clusters = (
            points.withColumns(assignment_cols)
            .withColumn("luck", sampling_key)
            .groupBy(*restart_keys, "cluster")
            .agg(*cluster_aggs)
        )
        return (
            clusters.groupBy(*restart_keys)
            .agg(*restart_aggs)
            .withColumns(output_cols)
            .drop("clusters", "drawn")
        )

    return step
