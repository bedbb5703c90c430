"""Anomaly detection for failing vehicle batteries, modems and trackers.

Each symptom is modelled as a count relative to the vehicle's exposure. Its baseline rate and its dispersion
among healthy vehicles are estimated from the fleet. A score is the excess over the baseline in standard
deviations, so vehicles with little exposure are not flagged because of sampling noise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.geo import has_no_fix
from kickstand.functions.numeric import sum_if
from kickstand.operators.readings import ENERGY_RANGE, ping_steps, normalize_sign
from kickstand.operators.trips import DEFAULT_RULE
from kickstand.reports.feed import JUMP_THRESHOLD_M
from kickstand.reports.vehicles import VEHICLE_KEY
from kickstand.session import materialize

# Maps each part to its symptom count column and exposure column.
SYMPTOMS = {
    "battery": ("idle_energy_loss", "idle_seconds"),
    "modem": ("dropouts_num", "pings_num"),
    "tracker": ("bad_fixes_num", "pings_num"),
}

# A gap counts as a dropout rather than use if the vehicle reappears within this distance at the same battery level.
_STATIONARY_THRESHOLD_M = 50

# The z-score of the 75th percentile of a normal distribution.
_QUARTILE = 0.6745


def vehicle_symptoms(pings: DataFrame) -> DataFrame:
    """Count symptoms per vehicle, keyed by code and sign (ignoring the sign's case and surrounding spaces)."""
    steps = ping_steps(
        pings.withColumn("sign", normalize_sign(F.col("sign"))), VEHICLE_KEY
    )
    seconds = F.col("step_seconds")
    metres = F.col("step_m")
    energy = F.col("step_energy")
    is_regular = (seconds > 0) & (seconds < DEFAULT_RULE.min_gap)
    is_gap = (seconds >= DEFAULT_RULE.min_gap) & (
        seconds < DEFAULT_RULE.maintenance_threshold
    )
    has_valid_energy = F.col("energylevel").between(*ENERGY_RANGE) & F.col(
        "previous.energylevel"
    ).between(*ENERGY_RANGE)
    return steps.groupBy(*VEHICLE_KEY).agg(
        F.count("*").alias("pings_num"),
        sum_if(is_regular & has_valid_energy, seconds).alias("idle_seconds"),
        F.greatest(sum_if(is_regular & has_valid_energy, -energy), F.lit(0)).alias(
            "idle_energy_loss"
        ),
        F.count_if(
            is_gap & (metres < _STATIONARY_THRESHOLD_M) & (F.abs(energy) <= 1)
        ).alias("dropouts_num"),
        F.count_if(
            has_no_fix(F.col("lat"), F.col("lng"))
            | (is_regular & (metres > JUMP_THRESHOLD_M))
        ).alias("bad_fixes_num"),
    )


def anomaly_scores(symptoms: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score each part of each vehicle and rank vehicles by their highest score. Ties share a rank.

    `suspected_part` is the highest-scoring part if its score is at least `threshold`.
    """
    symptoms = materialize(symptoms, "symptoms")
    rates = symptoms.agg(
        *(
            F.try_divide(F.sum(count), F.sum(exposure))
            for count, exposure in SYMPTOMS.values()
        )
    )
    residuals = {
        part: _poisson_residual(*SYMPTOMS[part], rate or 0.0)
        for part, rate in zip(SYMPTOMS, rates.first())
    }

    # Failing vehicles inflate the baseline rates, so re-estimate them without the outliers.
    rates = symptoms.agg(
        *(
            F.try_divide(
                *(
                    sum_if(residuals[part] < threshold, F.col(name))
                    for name in SYMPTOMS[part]
                )
            )
            for part in SYMPTOMS
        )
    )
    residuals = {
        part: _poisson_residual(*SYMPTOMS[part], rate or 0.0)
        for part, rate in zip(SYMPTOMS, rates.first())
    }
    quartiles = symptoms.agg(
        *(F.percentile_approx(residual, 0.75) for residual in residuals.values())
    ).first()
    scores = {
        f"{part}_score": F.round(
            F.greatest(residual / max((quartile or 0) / _QUARTILE, 1.0), F.lit(0.0)), 2
        )
        for (part, residual), quartile in zip(residuals.items(), quartiles)
    }

    worst = F.greatest(
        *(
            F.expr(f"struct({part}_score AS score, '{part}' AS part)")
            for part in SYMPTOMS
        )
    )
    scored = symptoms.withColumns(scores).withColumns(
        {
            "anomaly_score": worst["score"],
            "suspected_part": F.when(worst["score"] >= threshold, worst["part"]),
        }
    )
    # Scores are rounded to two decimals, so the single-partition window ranks a small histogram, not every vehicle.
    num_higher = F.sum("count").over(Window.orderBy(F.desc("anomaly_score"))) - F.col(
        "count"
    )
    ranks = (
        scored.groupBy("anomaly_score")
        .count()
        .select("anomaly_score", (num_higher + 1).alias("anomaly_rank"))
    )
    return scored.join(materialize(ranks, "ranks"), "anomaly_score").select(
        *scored.columns, "anomaly_rank"
    )


def _poisson_residual(count_col: str, exposure_col: str, rate: float) -> Column:
    """Return observed minus expected count after the Anscombe transform, which stabilizes the variance at about 1."""
    return 2 * (
        F.sqrt(F.col(count_col) + 3 / 8) - F.sqrt(F.col(exposure_col) * rate + 3 / 8)
    )
