"""Predict the mature flag from stream metadata."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    transform,
)

from castmart.functions.text import clean_tags, language_code, title_words
from castmart.models.fitting import has_label_variation, days_from_cutoff
from castmart.operators.skew import salted_join
from castmart.plans.days import Bound
from castmart.plans.facts import observations
from castmart.session import materialize

_NUM_HASHED_FEATURES = 2**17


def classify_mature(facts: DataFrame, cutoff: Bound) -> DataFrame:
    """Predict the mature probability of each new streamer's observations, labelled or not.

    A streamer is new if first observed on or after ``cutoff``. A logistic regression is trained on
    the other streamers' title words, tags, game and language. Feature hashing handles unseen values
    without a vocabulary. Streamers are weighted equally, regardless of how much they stream.
    """
    valid_facts = facts.filter(
        col("stream_id").isNotNull() & col("user_id").isNotNull()
    )
    input_cols = ["user_id", "is_mature", "title", "tags", "game_id", "language"]
    first_seen = valid_facts.groupBy("user_id").agg(
        F.min("snapshot_date").alias("snapshot_date")
    )
    new_streamers = materialize(
        first_seen.filter(days_from_cutoff(cutoff) >= 0).select("user_id")
    )

    def join_new_streamers(how: str) -> DataFrame:
        return salted_join(
            valid_facts,
            new_streamers,
            ["user_id"],
            ["stream_id", "snapshot_datetime"],
            how,
        )

    labelled = join_new_streamers("left_anti").filter(col("is_mature").isNotNull())
    train_df = materialize(
        labelled.select(*input_cols)
        .distinct()
        .select(
            "user_id",
            col("is_mature").cast("double").alias("label"),
            _feature_tokens().alias("cues"),
        )
    )
    unscored = observations(join_new_streamers("left_semi"), *input_cols).withColumn(
        "cues", _feature_tokens()
    )
    return _with_mature_probability(unscored, train_df).select(
        "stream_id", "snapshot_datetime", "user_id", "is_mature", "mature_probability"
    )


def _feature_tokens() -> Column:
    def add_prefix(prefix: str, values: Column) -> Column:
        return transform(
            coalesce(values, array()), lambda token: concat(lit(prefix), token)
        )

    return array_compact(
        concat(
            add_prefix("word:", title_words("title")),
            add_prefix("tag:", clean_tags("tags")),
            add_prefix("game:", array("game_id")),
            add_prefix("language:", array(language_code("language"))),
        )
    )


def _with_mature_probability(df: DataFrame, train_df: DataFrame) -> DataFrame:
    if not has_label_variation(train_df):
        (base_rate,) = train_df.agg(coalesce(avg("label"), lit(0.5))).first()
        return df.withColumn("mature_probability", lit(base_rate))
    hashing_tf = HashingTF(
        inputCol="cues", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    weights = materialize(
        train_df.groupBy("user_id").agg((1 / count("*")).alias("weight"))
    )
    weighted = salted_join(train_df, weights, ["user_id"], ["cues"])
    # Disable standardization so regularization keeps the coefficients of rare features near zero.
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.002, standardization=False, maxIter=30, tol=1e-4
    )
    scored = estimator.fit(hashing_tf.transform(weighted)).transform(
        hashing_tf.transform(df)
    )
    return scored.withColumn("mature_probability", vector_to_array("probability")[1])
