"""Streamer churn prediction and segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    when,
)

from castmart.functions.text import empty_as_null
from castmart.functions.times import DAYS_PER_WEEK
from castmart.models.fitting import days_from_cutoff, fit_logistic
from castmart.plans.days import Bound
from castmart.plans.facts import observations
from castmart.session import materialize

_FEATURES = ("avg_viewers", "active_days", "snapshots_per_broadcast", "games")


def predict_churn(facts: DataFrame, cutoff: Bound) -> DataFrame:
    """Predict the churn probability of each streamer active in the week before ``cutoff``.

    Churn means no activity in the following week. The model is trained on the same windows shifted
    back one week, whose labels are known by the cutoff. ``churned`` is the outcome observed in the
    available data and never leaks into the prediction.
    """
    day = col("day") - col("origin")
    examples = materialize(
        facts.filter(col("user_id").isNotNull())
        .select("user_id", "snapshot_date")
        .distinct()
        .withColumn("day", days_from_cutoff(cutoff))
        .withColumn("origin", explode(lit([-DAYS_PER_WEEK, 0])))
        .groupBy("user_id", "origin")
        .agg(
            count_if(day.between(-DAYS_PER_WEEK, -1)).alias("active_days"),
            count_if(day.between(-2 * DAYS_PER_WEEK, -DAYS_PER_WEEK - 1)).alias(
                "active_days_before"
            ),
            F.min(when(day < 0, -day)).alias("days_silent"),
            (F.min(day) >= -DAYS_PER_WEEK).alias("is_new"),
            (~bool_or(day.between(0, DAYS_PER_WEEK - 1))).alias("churned"),
        )
        .filter(col("active_days") > 0)
    )
    features = [
        *(log("active_days"), log1p("active_days_before")),
        *(log("days_silent"), col("is_new")),
    ]
    train_df = examples.filter(col("origin") < 0)
    fallback = 1 / (col("active_days") + 1)
    probability = fit_logistic(train_df, features, col("churned"), fallback)
    return examples.filter(col("origin") == 0).select(
        "user_id", "active_days", "churned", probability.alias("churn_probability")
    )


def segment_streamers(facts: DataFrame, n_segments: int = 5) -> DataFrame:
    """Cluster streamers by audience, activity, broadcast length and game variety using k-means.

    Each feature is transformed with ``ln(1 + x)`` and standardized. Segments are numbered from 0 in
    order of typical audience size, so segment IDs keep their meaning across runs.
    """
    valid_facts = facts.filter(col("user_id").isNotNull() & (col("viewer_count") >= 0))
    streamers = materialize(
        observations(valid_facts, "user_id", "snapshot_date", "game_id", "viewer_count")
        .groupBy("user_id")
        .agg(
            avg("viewer_count").alias("avg_viewers"),
            count_distinct("snapshot_date").alias("active_days"),
            (count("*") / count_distinct("stream_id")).alias("snapshots_per_broadcast"),
            count_distinct(empty_as_null("game_id")).alias("games"),
        )
    )
    scaled_features = _standardize(streamers, [log1p(feature) for feature in _FEATURES])
    if not scaled_features:
        return streamers.withColumn("segment", lit(0))

    features_df = streamers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=n_segments, maxIter=100, tol=0.005, seed=1).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[col("prediction")].alias("segment")
    return model.transform(features_df).select(*streamers.columns, segment)


def _standardize(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale ``features`` to zero mean and unit variance over ``df``, dropping constant ones."""
    stats = [struct(F.min(c) < F.max(c), avg(c), stddev_pop(c)) for c in features]
    return [
        (feature - mean) / stddev
        for feature, (varies, mean, stddev) in zip(features, df.agg(*stats).first())
        if varies
    ]
