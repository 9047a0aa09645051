"""Broadcasts reconstructed from periodic snapshots: summaries, game segments and switches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    max_by,
    min_by,
    mode,
    try_divide,
    when,
)

from castmart.functions import is_distinct_from, sum_or_zero
from castmart.functions.text import empty_as_null, is_non_empty
from castmart.functions.times import epoch_seconds
from castmart.plans.facts import broadcast_window, observations


def summarize_broadcasts(facts: DataFrame) -> DataFrame:
    """Return one row per broadcast with its duration, audience, main game and latest title."""
    time_col = "snapshot_datetime"
    observed = observations(
        facts, "user_id", "game_id", "viewer_count", "title", "started_at"
    )
    # The deterministic mode breaks ties by choosing the lowest value.
    main_game = mode(empty_as_null("game_id"), deterministic=True)
    return observed.groupBy("stream_id").agg(
        max_by("user_id", time_col).alias("user_id"),
        F.min("started_at").alias("started_at"),
        F.min(time_col).alias("first_seen"),
        F.max(time_col).alias("last_seen"),
        count("*").alias("observations"),
        (epoch_seconds(F.max(time_col)) - epoch_seconds(F.min("started_at"))).alias(
            "live_seconds"
        ),
        F.max("viewer_count").alias("peak_viewers"),
        avg("viewer_count").alias("avg_viewers"),
        main_game.alias("main_game_id"),
        max_by("title", time_col).alias("last_title"),
    )


def game_segments(facts: DataFrame) -> DataFrame:
    """Split each broadcast into contiguous single-game segments, numbered chronologically."""
    time_col = "snapshot_datetime"
    window = broadcast_window()
    is_first = lag(time_col).over(window).isNull()
    is_segment_start = is_first | is_distinct_from(
        "game_id", lag("game_id").over(window)
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        observations(facts, "game_id", "viewer_count")
        .withColumn("starts", is_segment_start)
        .withColumn(
            "segment_number", count_if("starts").over(cumulative_window).cast("int")
        )
        .groupBy("stream_id", "segment_number", "game_id")
        .agg(
            F.min(time_col).alias("first_seen"),
            F.max(time_col).alias("last_seen"),
            count("*").alias("observations"),
            min_by("viewer_count", time_col).alias("first_viewers"),
            max_by("viewer_count", time_col).alias("last_viewers"),
        )
    )


def switch_flows(facts: DataFrame) -> DataFrame:
    """Return mid-broadcast switch counts and viewer retention per ordered pair of games."""
    prev_viewers = col("earlier_viewers")
    current_viewers = col("viewer_count")
    both_non_null = prev_viewers.isNotNull() & current_viewers.isNotNull()
    flows = (
        observations(facts, col("game_id").alias("to_game_id"), "viewer_count")
        .withColumn("from_game_id", lag("to_game_id").over(broadcast_window()))
        .withColumn("earlier_viewers", lag("viewer_count").over(broadcast_window()))
        .filter(is_non_empty("from_game_id") & is_non_empty("to_game_id"))
        .filter(col("from_game_id") != col("to_game_id"))
        .groupBy("from_game_id", "to_game_id")
        .agg(
            count("*").alias("switches"),
            count_distinct("stream_id").alias("broadcasts"),
            sum_or_zero(when(both_non_null, prev_viewers)).alias("viewers_before"),
            sum_or_zero(when(both_non_null, current_viewers)).alias("viewers_after"),
        )
    )
    return flows.withColumn("kept_ratio", try_divide("viewers_after", "viewers_before"))
