"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), implemented with joins and aggregations.

Each byte is decomposed into eight binary decisions, each with a context tree over the preceding bytes. A node mixes
the Krichevsky-Trofimov (KT) estimate from its own counts with its children's weighted probability, using equal
priors. The weights depend only on counts, not on their order, so the trees can be built from n-gram counts.

A `gram` is an integer of depth + 1 bytes whose least significant byte is the one being encoded. A `node` stores its
context in the same position, and its low byte holds a 1 followed by the bits already encoded. Dropping the oldest
context byte gives the parent node.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.session import materialize

MAX_DEPTH = 6


def code_lengths(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Map distinct (`gram`, `count`) rows to (`gram`, `bits`), the fitted code length of each byte given its context.

    Use a count of 0 to score an n-gram without training on it.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must lie between 0 and {MAX_DEPTH}.")
    decisions = ngram_counts.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(7)))
    ).selectExpr(
        "gram",
        "count",
        "gram & ~255 | shiftright(gram & 255 | 256, place + 1) AS node",
        "getbit(gram, place) = 1 AS is_one",
    )
    bit_probs = _mix_path_probabilities(_compute_weighted_log_probs(decisions, depth))
    probability = F.when(F.col("is_one"), F.col("one")).otherwise(F.col("zero"))
    return (
        decisions.join(bit_probs, "node")
        .groupBy("gram")
        .agg(F.sum(-F.log2(probability)).alias("bits"))
    )


def _compute_weighted_log_probs(decisions: DataFrame, depth: int) -> list[DataFrame]:
    """Return the nodes at each depth, root first, with their counts and KT (`own`) and `weighted` log probabilities."""
    ones = F.col("count") * F.col("is_one").cast("int")
    leaves = decisions.groupBy("node").agg(
        F.sum(F.col("count") - ones).alias("zeros"), F.sum(ones).alias("ones")
    )
    levels = [
        materialize(
            leaves.withColumn("own", _kt_log_probability()).withColumn(
                "weighted", F.col("own")
            ),
            "contexts",
        )
    ]
    for level in reversed(range(depth)):
        sums = (
            F.sum("zeros").alias("zeros"),
            F.sum("ones").alias("ones"),
            F.sum("weighted").alias("split"),
        )
        nodes = (
            levels[0]
            .groupBy(_ancestor(level).alias("node"))
            .agg(*sums)
            .withColumn("own", _kt_log_probability())
        )
        weighted = (
            F.greatest("own", "split")
            + F.log1p(F.exp(-F.abs(F.col("own") - F.col("split"))))
            - math.log(2)
        )
        levels.insert(
            0,
            materialize(
                nodes.withColumn("weighted", weighted).drop("split"), "contexts"
            ),
        )
    return levels


def _mix_path_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Return the `zero` and `one` probabilities at each leaf, mixing the estimates along its path from the root.

    Each node receives the weight remaining after its ancestors, scaled by the posterior probability of its own
    estimate versus its children's.
    """
    mixture = None
    for level, nodes in enumerate(levels):
        if mixture is None:
            nodes = nodes.withColumns(
                {"zero": F.lit(0.0), "one": F.lit(0.0), "left": F.lit(1.0)}
            )
        else:
            nodes = nodes.join(
                mixture.withColumnRenamed("node", "parent"),
                _ancestor(level - 1) == F.col("parent"),
            )
        posterior = (
            F.lit(1.0)
            if level == len(levels) - 1
            else F.exp(F.col("own") - F.col("weighted")) / 2
        )
        weight = F.col("left") * F.least(posterior, F.lit(1.0))
        weight_per_count = weight / (F.col("zeros") + F.col("ones") + 1)
        mixture = nodes.select(
            "node",
            (F.col("zero") + weight_per_count * (F.col("zeros") + 0.5)).alias("zero"),
            (F.col("one") + weight_per_count * (F.col("ones") + 0.5)).alias("one"),
            (F.col("left") - weight).alias("left"),
        )
    return mixture


def _ancestor(level: int) -> Column:
    return F.col("node").bitwiseAND((1 << 8 * (level + 1)) - 1)


def _kt_log_probability() -> Column:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given `zeros` and `ones` counts."""
    zeros, ones = F.col("zeros"), F.col("ones")
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at x + 8 where it is accurate to ten digits."""
    shifted = x + 8
    series = (
        1 / (12 * shifted)
        - 1 / (360 * shifted**3)
        + 1 / (1260 * shifted**5)
        - 1 / (1680 * shifted**7)
    )
    rising_factorial = reduce(mul, (x + i for i in range(8)))
    return (
        (shifted - 0.5) * F.log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )
