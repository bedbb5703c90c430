"""Classification of ping gaps by cause, trained on staff labels.

The trip rule misclassifies van relocations as rides and misses round trips. A decision tree trained on the
same gaps distinguishes these cases, mostly by energy consumption and the provider's last-activity time.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.clock import parse_instant
from kickstand.functions.geo import distance_m
from kickstand.operators.trips import TRIP_TYPES, find_gaps, is_type
from kickstand.reports.places import TRIP_KEY
from kickstand.reports.rule_checks import get_latest_labels
from kickstand.session import materialize

log = logging.getLogger(__name__)

# The first cause is the default prediction when there is no training data.
CAUSES = ("ride", "charge", "maintenance", "relocation", "dropout")

_EXAMPLES_PER_TASK = 1_000_000


def predict_causes(pings: DataFrame, labels: DataFrame, cutoff: int) -> DataFrame:
    """Predict the cause of every gap, training only on labelled gaps that ended before `cutoff`.

    Later gaps are marked `held_out`, and the accuracy on their labels is logged.
    """
    causes = F.lit(list(CAUSES))
    gaps = materialize(
        find_gaps(pings, details=("lastactivity",))
        .join(
            get_latest_labels(labels.filter(F.col("cause").isin(*CAUSES))),
            ["sign", "end_time"],
            "left",
        )
        .select(
            *TRIP_KEY,
            (F.col("end_time") >= cutoff).alias("held_out"),
            (F.array_position(causes, F.col("cause")) - 1)
            .cast("double")
            .alias("label"),
            F.array(*(feature.cast("double") for feature in _features())).alias(
                "features"
            ),
        ),
        "gap-features",
    ).withColumn("features", array_to_vector(F.col("features")))

    train = gaps.filter("label IS NOT NULL AND NOT held_out")
    if num_train := train.count():
        # The tree samples rows to choose split thresholds, so fix the partitioning and row order for reproducibility.
        train = train.repartition(
            num_train // _EXAMPLES_PER_TASK + 1, *TRIP_KEY
        ).sortWithinPartitions(*TRIP_KEY)
        tree = DecisionTreeClassifier(
            maxDepth=7,
            maxBins=64,
            minInstancesPerNode=min(num_train // 200 + 1, 20),
            seed=0,
        )
        scored = tree.fit(train).transform(gaps)
    else:
        scored = gaps.withColumn("prediction", F.lit(0.0))

    is_correct = (F.col("prediction") == F.col("label")).cast("int")
    num_test, accuracy = (
        scored.filter("held_out AND label IS NOT NULL")
        .agg(F.count("*"), F.avg(is_correct))
        .first()
    )
    log.info(
        "Trained on %d labelled gaps; accuracy on %d held-out ones: %s",
        num_train,
        num_test,
        accuracy,
    )
    return scored.select(
        *TRIP_KEY,
        "held_out",
        causes[F.col("prediction").cast("int")].alias("predicted_cause"),
    )


def _features() -> list[Column]:
    distance = distance_m(
        F.col("start_lat"), F.col("start_lng"), F.col("end_lat"), F.col("end_lng")
    )
    was_active = parse_instant(F.col("lastactivity")).between(
        F.col("start_time"), F.col("end_time")
    )
    return [
        F.col("time_diff"),
        F.col("energylevel_diff"),
        F.col("end_energy"),
        distance,
        distance / F.col("time_diff"),
        F.col("energylevel_diff") / F.col("time_diff"),
        F.col("energylevel_diff") / (distance + 100),
        # Activity is unknown for unparseable timestamps, so impute a neutral value between false and true.
        F.coalesce(was_active.cast("double"), F.lit(0.5)),
        *(is_type(trip_type) for trip_type in TRIP_TYPES),
    ]
