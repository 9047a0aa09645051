"""Platform-wide audience metrics over time and by language, mature flag, weekday and slot."""

from __future__ import annotations

import json
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    col,
    count,
    expr,
    from_json,
    grouping_id,
    inline,
    lag,
    lit,
    max_by,
    when,
)

from castmart.functions import sum_or_zero
from castmart.functions.text import language_code
from castmart.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    SLOT_HOURS,
    SNAPSHOT_HOURS,
    epoch_micros,
    slot_hour,
)
from castmart.operators.calendar import global_time_window
from castmart.plans.facts import broadcast_window, observations, viewer_hours

_WEEKDAYS = range(1, 8)


def timeline(facts: DataFrame) -> DataFrame:
    """Return live streams, viewers, stream churn and a 24-hour moving average per snapshot.

    Churn is computed without a self-join. A stream is retained if it was last seen in the
    previous snapshot, so only the maximum ``last_seen`` among the current snapshot's streams
    needs to be checked.
    """
    snapshots = (
        observations(facts, "viewer_count")
        .withColumn("last_seen", lag("snapshot_datetime").over(broadcast_window()))
        .groupBy("snapshot_datetime", "last_seen")
        .agg(count("*").alias("streams"), sum_or_zero("viewer_count").alias("viewers"))
        .groupBy("snapshot_datetime")
        .agg(
            F.sum("streams").alias("live_streams"),
            F.sum("viewers").alias("viewers"),
            F.max("last_seen").alias("freshest"),
            max_by("streams", "last_seen").alias("freshest_streams"),
        )
    )
    time_window = global_time_window(epoch_micros("snapshot_datetime"))
    prev_snapshot = lag("snapshot_datetime").over(time_window)
    retained_streams = when(
        col("freshest") == prev_snapshot, col("freshest_streams")
    ).when(prev_snapshot.isNotNull(), 0)
    window_24h = time_window.rangeBetween(
        1 - SECONDS_PER_DAY * MICROS_PER_SECOND, Window.currentRow
    )
    return snapshots.select(
        *("snapshot_datetime", "live_streams", "viewers"),
        (col("live_streams") - retained_streams).alias("appeared"),
        (lag("live_streams").over(time_window) - retained_streams).alias("vanished"),
        avg("viewers").over(window_24h).alias("avg_viewers_24h"),
    )


def cube(facts: DataFrame) -> DataFrame:
    """Aggregate observations, exact distinct streamers and viewer hours over all 16 grouping sets.

    ``totalled`` is the grouping ID, which distinguishes subtotals from real nulls: it adds 8 if
    language is rolled up, 4 for the mature flag, 2 for the weekday and 1 for the slot. To avoid
    expanding each fact row 16 times, sums are rolled up from pre-aggregated rows and streamers
    are counted from their weekly schedule bitmasks.
    """
    additive_metrics = (
        observations(facts, "viewer_count", "language", "is_mature")
        .groupBy("language", "is_mature", "snapshot_datetime")
        .agg(count("*").alias("rows"), F.sum("viewer_count").alias("viewers"))
        .withColumns(_dimension_columns())
        .cube(*_dimension_columns())
        .agg(
            grouping_id().cast("int").alias("totalled"),
            F.sum("rows").alias("observations"),
            viewer_hours("viewers"),
        )
    )
    return (
        additive_metrics.unionByName(
            _count_streamers_per_cell(facts), allowMissingColumns=True
        )
        .groupBy("totalled", *_dimension_columns())
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("observations", "streamers", "viewer_hours")
            ]
        )
    )


def _dimension_columns() -> dict[str, Column]:
    return {
        "language": language_code("language"),
        "is_mature": col("is_mature"),
        "iso_weekday": F.weekday("snapshot_datetime") + 1,
        "slot_hour": slot_hour("snapshot_datetime"),
    }


def _count_streamers_per_cell(facts: DataFrame) -> DataFrame:
    """Count the streamers whose schedule bitmask (one bit per weekly slot) overlaps each cell."""
    slots_per_day = len(SLOT_HOURS)
    bit_index = expr(
        f"(iso_weekday - 1) * {slots_per_day} + slot_hour div {SNAPSHOT_HOURS}"
    )
    dim_cols = ["language", "is_mature"]
    grouping_sets = [
        ["user_id", *cols] for cols in (dim_cols, dim_cols[:1], dim_cols[1:], [])
    ]
    return (
        facts.filter(col("stream_id").isNotNull())
        .withColumns(_dimension_columns())
        .withColumn("position", bit_index.cast("int"))
        .groupBy("user_id", *dim_cols)
        .agg(expr("bit_or(shiftleft(1L, position))").alias("schedule"))
        .groupingSets(grouping_sets, "user_id", *dim_cols)
        .agg(
            grouping_id().alias("kinds_totalled"), bit_or("schedule").alias("schedule")
        )
        .groupBy("kinds_totalled", *dim_cols, "schedule")
        .agg(count("user_id").alias("streamers"))
        .select("*", inline(_week_slot_masks()))
        .filter(col("schedule").bitwiseAND(col("slots")) != 0)
        .withColumn(
            "totalled", (4 * col("kinds_totalled") + col("times_totalled")).cast("int")
        )
        .groupBy("totalled", *_dimension_columns())
        .agg(F.sum("streamers").alias("streamers"))
    )


def _week_slot_masks() -> Column:
    """Build the ``slots`` bitmask for each weekday and slot combination, including subtotals."""
    week_slots = list(product(_WEEKDAYS, SLOT_HOURS))
    masks = [
        {
            "iso_weekday": weekday,
            "slot_hour": hour,
            "times_totalled": 2 * (weekday is None) + (hour is None),
            "slots": sum(
                1 << bit_index
                for bit_index, slot in enumerate(week_slots)
                if weekday in (None, slot[0]) and hour in (None, slot[1])
            ),
        }
        for weekday, hour in product([*_WEEKDAYS, None], [*SLOT_HOURS, None])
    ]
    fields = "iso_weekday int, slot_hour int, times_totalled int, slots long"
    return from_json(lit(json.dumps(masks)), f"array<struct<{fields}>>")
