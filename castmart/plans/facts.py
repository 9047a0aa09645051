"""Deduplicate the fact table on read, in case a day was appended more than once.

Rows with the same stream and snapshot are duplicates. Deduplication uses only the columns a job
needs, so the scan stays narrow, and each map task drops its own duplicates before the shuffle.
A live broadcast then has at most one row per snapshot, which bounds every per-broadcast window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast, col, count_distinct

from castmart.functions import sum_or_zero
from castmart.functions.text import is_non_empty
from castmart.functions.times import SNAPSHOT_HOURS


def distinct_facts(facts: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``stream_id``, ``snapshot_datetime`` and ``columns``, and drop duplicates."""
    return facts.select("stream_id", "snapshot_datetime", *columns).distinct()


def observations(facts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the distinct rows with a non-null ``stream_id`` and ``snapshot_datetime``."""
    has_key = col("stream_id").isNotNull() & col("snapshot_datetime").isNotNull()
    return distinct_facts(facts.filter(has_key), *columns)


def count_snapshots_per_period(facts: DataFrame, period: Column) -> DataFrame:
    """Count the ``snapshots`` with observations in each day or week.

    The result has only one row per calendar period, so it carries a broadcast join hint.
    """
    by_period = facts.filter(col("stream_id").isNotNull()).groupBy(period)
    return broadcast(
        by_period.agg(count_distinct("snapshot_datetime").alias("snapshots"))
    )


def streamer_games(facts: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null ``user_id`` and non-empty ``game_id``."""
    valid_facts = facts.filter(col("user_id").isNotNull() & is_non_empty("game_id"))
    return valid_facts.select("user_id", "game_id").distinct()


def broadcast_window() -> WindowSpec:
    """Return a window over each live broadcast's observations, ordered by snapshot time."""
    return Window.partitionBy("stream_id").orderBy("snapshot_datetime")


def viewer_hours(viewers_col: Column | str = "viewer_count") -> Column:
    """Estimate hours watched as the sum of viewer counts times the snapshot interval."""
    return (sum_or_zero(viewers_col) * SNAPSHOT_HOURS).alias("viewer_hours")
