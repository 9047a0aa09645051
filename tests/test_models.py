"""Test that models beat their baselines on held-out days without leaking future data."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, concat, lit, when

from castmart.models import (
    fitting,
    forecast,
    mature,
    queries,
    recommend,
    streamers,
    viewers,
)
from castmart.sources.dataset import read_facts
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows, known_broadcast_rows

CUTOFF = queries.CUTOFF


@pytest.fixture
def is_realistic(any_dir, hostile_dir):
    """Return False for the adversarial dataset, which is noise and only suits structural checks."""
    return any_dir != hostile_dir


def mean_squared_log_error(predictions, actuals):
    return np.mean((np.log1p(predictions) - np.log1p(actuals)) ** 2)


def auc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.asarray(labels, dtype=bool)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_segments_are_compact_and_ordered_by_audience_size(
    spark, any_dir, is_realistic
):
    segments_df = queries.segment_streamers(spark, any_dir)
    features_sql = """
        SELECT user_id, avg(viewer_count) AS avg_viewers,
               count(DISTINCT snapshot_date) AS active_days,
               count(*) / count(DISTINCT stream_id) AS snapshots_per_broadcast,
               count(DISTINCT nullif(game_id, '')) AS games
        FROM (SELECT DISTINCT * FROM streams_fct)
        WHERE stream_id IS NOT NULL AND user_id IS NOT NULL AND viewer_count >= 0
        GROUP BY user_id
    """
    assert_matches_sql(segments_df.drop("segment"), features_sql, any_dir)
    result = np.array([row[1:] for row in segments_df.collect()])
    features, labels = np.log1p(result[:, :4]), result[:, 4].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.98
    )
    assert np.diff(centroids[:, 0]).min() > -0.02
    if is_realistic:
        assert ((features - centroids[labels]) ** 2).sum() <= 0.45 * (features**2).sum()


def test_streamers_with_identical_features_share_one_segment(spark):
    rows = [
        made_up.fact(key, datetime(2024, 1, 1), user_id=key, viewer_count=3)
        for key in "abc"
    ]
    segments_df = streamers.segment_streamers(made_up.table(spark, "streams_fct", rows))
    assert [row.segment for row in segments_df.collect()] == [0, 0, 0]


def test_fit_linear_fits_small_samples_and_falls_back_on_constant_label(spark, caplog):
    df, x = spark.range(3), col("id")
    prediction = fitting.fit_linear(df, [x], 2 * x + 1, fallback=lit(-1.0))
    assert [y for (y,) in df.select(prediction).collect()] == pytest.approx(
        [1, 3, 5], abs=0.01
    )
    assert not caplog.text
    assert df.select(fitting.fit_linear(df, [x], lit(7), lit(-1.0))).first() == (-1,)
    assert "does not vary" in caplog.text


def test_new_streamer_mature_labels_do_not_leak_into_scores(spark, hostile_dir):
    """Change user IDs from the cutoff onward to create new streamers with all edge-case values."""
    is_holdout = col("snapshot_date") >= CUTOFF
    remapped_id = when(is_holdout, concat("user_id", lit("+"))).otherwise(
        col("user_id")
    )
    facts_df = read_facts(spark, hostile_dir).withColumn("user_id", remapped_id)
    flipped_df = facts_df.withColumn("is_mature", col("is_mature") != is_holdout)
    original_scores, flipped_scores = (
        {
            row[:2]: row.mature_probability
            for row in mature.classify_mature(df, CUTOFF).collect()
        }
        for df in (facts_df, flipped_df)
    )
    assert original_scores and all(
        0 <= score <= 1 for score in original_scores.values()
    )
    assert original_scores == pytest.approx(flipped_scores, abs=1e-6)


@pytest.mark.parametrize(
    "model, outcomes",
    [
        (forecast.forecast_game_audience, ["actual_viewers"]),
        (streamers.predict_churn, ["churned"]),
        (recommend.recommend_games, []),
    ],
)
def test_holdout_rows_do_not_affect_predictions(spark, hostile_dir, model, outcomes):
    facts_df = read_facts(spark, hostile_dir)
    train_df = facts_df.where(col("snapshot_date") < CUTOFF)
    assert_same_rows(
        *[model(df, CUTOFF).drop(*outcomes).collect() for df in (facts_df, train_df)]
    )


def test_snapshot_does_not_leak_into_its_own_viewer_predictions(spark, hostile_dir):
    holdout_rows = known_broadcast_rows(hostile_dir, f"snapshot_date > {CUTOFF}")
    ((peak_time, _),) = Counter(
        row.snapshot_datetime for row in holdout_rows
    ).most_common(1)
    facts_df = read_facts(spark, hostile_dir)
    snapshot_time = col("snapshot_datetime").cast("string")
    factor = when(snapshot_time >= str(peak_time), 100).otherwise(1)
    original_df, perturbed_df = (
        viewers.predict_next_viewers(df, CUTOFF).where(snapshot_time <= str(peak_time))
        for df in (
            facts_df,
            facts_df.withColumn("viewer_count", col("viewer_count") * factor),
        )
    )
    assert_same_rows(
        original_df.drop("actual_viewers").collect(),
        perturbed_df.drop("actual_viewers").collect(),
    )


def test_bot_inflated_audiences_rank_above_organic_audiences(spark):
    rng, rows = random.Random(1), []
    for user in ["steady bots", "bursts of bots", *map(str, range(300)), None]:
        log_mean = 5 if "bots" in str(user) else rng.uniform(2, 7)
        for step in range(30):
            count = round(math.exp(rng.gauss(log_mean, 0.4)))
            if user == "steady bots":
                count = 150 + rng.randrange(2)
            elif user == "bursts of bots" and step % 5 == 3:
                count *= 30
            snapshot_time = datetime(2024, 1, 1) + timedelta(hours=4 * step)
            rows.append(
                made_up.fact(
                    f"{user}/{step // 5}",
                    snapshot_time,
                    user_id=user,
                    viewer_count=count,
                )
            )
    scores_df = viewers.score_inflated_audiences(
        made_up.table(spark, "streams_fct", rows)
    )
    ranking = scores_df.orderBy("place").collect()
    assert [row.place for row in ranking] == list(range(1, 303))
    assert {row.user_id for row in ranking[:2]} == {"steady bots", "bursts of bots"}
    assert ranking[1].score > 1.5 * ranking[2].score
