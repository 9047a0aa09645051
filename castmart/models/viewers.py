"""Baseline model of viewer counts: predict a broadcast's next count and detect anomalies.

Counts are modelled as ``ln(1 + viewers)``, stored in the ``level`` column, because audiences
change in proportion to their size. A *step* is any observation after a broadcast's first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from castmart.functions import sum_or_zero
from castmart.functions.times import SLOT_HOURS, SNAPSHOT_HOURS, slot_hour
from castmart.models.fitting import days_from_cutoff, fit_linear
from castmart.operators.ranking import rank_by_count
from castmart.operators.skew import salted_join
from castmart.plans.days import Bound
from castmart.plans.facts import broadcast_window, observations
from castmart.session import materialize

# Fractions of the steps in each audience size bucket that are classified as surges and as flat.
SURGE_SHARE = 0.01
FLAT_SHARE = 0.05
# Smaller audiences repeat their count by chance too often for a flat step to be meaningful.
MIN_FLAT_VIEWERS = 20


def predict_next_viewers(facts: DataFrame, cutoff: Bound) -> DataFrame:
    """Train on the days before ``cutoff`` and predict the viewer count of each later step.

    A prediction uses only the step's timestamp and ids, and strictly earlier rows.
    """
    steps = _build_step_features(facts)
    expected_level = _fit_expected_level(steps.filter(days_from_cutoff(cutoff) < 0))
    return steps.filter(days_from_cutoff(cutoff) >= 0).select(
        *("stream_id", "snapshot_datetime", "previous_viewers"),
        col("viewer_count").alias("actual_viewers"),
        expm1(expected_level).alias("predicted_viewers"),
    )


def score_inflated_audiences(facts: DataFrame) -> DataFrame:
    """Rank all streamers by evidence of inflated viewer counts, most suspicious first.

    Purchased viewers produce two signals: a count far above the model's prediction (``surges``),
    or one that stays constant where a real audience would fluctuate (``flat_steps``). Thresholds
    are learned per audience size bucket. ``score`` is the log-likelihood ratio of the streamer's
    rates of both against the baseline rates, so repeated anomalies outweigh a single outlier. A
    high score calls for manual review and is not proof: raids and events also cause surges.
    """
    steps = _build_step_features(facts).filter(col("user_id").isNotNull())
    steps = steps.withColumn("expected", _fit_expected_level(steps)).withColumns(
        {
            "size": floor("expected"),
            "excess": col("level") - col("expected"),
            "move": F.abs(col("level") - log1p("previous_viewers")),
        }
    )
    # Safe to broadcast: a level is the log of a 64-bit count, so there are under 50 size buckets.
    thresholds = steps.groupBy("size").agg(
        percentile_approx("excess", 1 - SURGE_SHARE).alias("surge_above"),
        percentile_approx("move", FLAT_SHARE).alias("flat_below"),
    )
    is_surge = col("excess") >= greatest("surge_above", log(lit(3.0)))
    is_sizeable = col("viewer_count") >= MIN_FLAT_VIEWERS
    surplus_viewers = when(
        is_surge, col("viewer_count") - expm1("expected").cast("long")
    )
    streamer_stats = (
        steps.join(broadcast(thresholds), "size")
        .groupBy("user_id")
        .agg(
            count("*").alias("steps"),
            avg("viewer_count").alias("avg_viewers"),
            count_if(is_surge).alias("surges"),
            (sum_or_zero(surplus_viewers) * SNAPSHOT_HOURS).alias(
                "surplus_viewer_hours"
            ),
            count_if(is_sizeable & (col("move") <= col("flat_below"))).alias(
                "flat_steps"
            ),
            count_if(is_sizeable).alias("sizeable_steps"),
        )
    )
    score = _log_likelihood_ratio("surges", "steps", SURGE_SHARE)
    score += _log_likelihood_ratio("flat_steps", "sizeable_steps", FLAT_SHARE)
    scored = materialize(streamer_stats.withColumn("points", floor(score * 100)))
    return rank_by_count(scored, "points", "user_id", "place").select(
        *("place", "user_id"),
        (col("points") / 100).alias("score"),
        *("steps", "avg_viewers", "surges", "flat_steps", "surplus_viewer_hours"),
    )


def _build_step_features(facts: DataFrame) -> DataFrame:
    """Return each observation after a broadcast's first, with features from earlier rows.

    Streamer history is pre-aggregated per snapshot, which bounds its window partitions by the
    number of snapshots.
    """
    valid_facts = facts.filter(col("viewer_count") >= 0)
    observed = observations(valid_facts, "snapshot_date", "user_id", "viewer_count")
    observed = observed.withColumn("level", log1p("viewer_count"))

    join_keys = ["user_id", "snapshot_datetime"]
    history_window = Window.partitionBy("user_id").orderBy("snapshot_datetime")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    history = (
        observed.groupBy(*join_keys)
        .agg(F.sum("level").alias("levels"), count("*").alias("rows"))
        .select(
            *join_keys,
            F.sum("rows").over(history_window).alias("streamer_rows"),
            (
                F.sum("levels").over(history_window)
                / F.sum("rows").over(history_window)
            ).alias("streamer_level"),
        )
    )
    preceding_window = broadcast_window().rowsBetween(Window.unboundedPreceding, -1)
    steps = observed.withColumns(
        {
            "previous_viewers": lag("viewer_count").over(broadcast_window()),
            "broadcast_rows": count("*").over(preceding_window),
            "broadcast_level": avg("level").over(preceding_window),
        }
    ).filter(col("broadcast_rows") > 0)
    return materialize(
        salted_join(steps, history, join_keys, ["stream_id"], count_on=valid_facts)
    )


def _fit_expected_level(training: DataFrame) -> Column:
    """Fit a linear model of ``level`` and return its clamped prediction.

    The features capture reversion to the streamer's mean and growth early in a broadcast.
    """
    previous_level = log1p("previous_viewers")
    baseline = coalesce("streamer_level", "broadcast_level")
    cold_start_weight = 1 / (coalesce("streamer_rows", "broadcast_rows") + 1)
    features = [
        *(previous_level, col("broadcast_level"), baseline),
        *(cold_start_weight, cold_start_weight * (baseline - previous_level)),
        *(col("broadcast_rows") == 1, 1 / col("broadcast_rows")),
        greatest(previous_level - baseline - 1, lit(0.0)),
        *[slot_hour("snapshot_datetime") == hour for hour in SLOT_HOURS[1:]],
    ]
    prediction = fit_linear(training, features, col("level"), fallback=baseline)
    return least(greatest(prediction, lit(0.0)), log(lit(2.0**62)))


def _log_likelihood_ratio(
    hits_col: str, trials_col: str, baseline_rate: float
) -> Column:
    """Return the binomial log-likelihood ratio if the rate exceeds the baseline, otherwise 0."""
    rate = try_divide(hits_col, trials_col)
    misses = col(trials_col) - col(hits_col)
    hit_term = col(hits_col) * log(rate / baseline_rate)
    miss_term = zeroifnull(misses * log((1 - rate) / (1 - baseline_rate)))
    return when(rate > baseline_rate, hit_term + miss_term).otherwise(0.0)
