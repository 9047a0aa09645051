"""Per-game audience metrics by day, snapshot and week, and audience distributions.

The data is skewed: a single game can account for a third of all rows. Every report therefore
pre-aggregates on a finer-grained key before applying a per-game window or join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    desc,
    expr,
    lag,
    least,
    max_by,
    percentile,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from castmart.functions import sum_or_zero
from castmart.functions.text import is_non_empty
from castmart.functions.times import SNAPSHOT_HOURS, slot_hour, week_start
from castmart.operators.calendar import global_time_window
from castmart.operators.ranking import top_per_key
from castmart.operators.skew import salted_join
from castmart.plans.facts import observations, count_snapshots_per_period
from castmart.session import materialize


def daily_audience(facts: DataFrame, games_dim: DataFrame) -> DataFrame:
    """Return daily streamers, broadcasts, viewer hours, and peak and average viewers per game.

    Concurrent viewers are averaged over all of the day's snapshots, so those without the game
    count as zero. Null and empty game IDs form separate groups. Both distinct counts and the peak
    share one shuffle.
    """
    keys = ["snapshot_date", "game_id"]
    detail_cols = ["snapshot_datetime", "user_id", "stream_id"]
    partial_aggs = (
        observations(facts, *keys, "user_id", "viewer_count")
        .groupingSets(
            [[*keys, detail_col] for detail_col in detail_cols], *keys, *detail_cols
        )
        .agg(sum_or_zero("viewer_count").alias("viewers"))
    )
    concurrent_viewers = when(col("snapshot_datetime").isNotNull(), col("viewers"))
    games = partial_aggs.groupBy(*keys).agg(
        count("user_id").alias("streamers"),
        count("stream_id").alias("broadcasts"),
        F.sum(concurrent_viewers).alias("viewers"),
        F.max(concurrent_viewers).alias("peak_viewers"),
    )
    games = games.join(
        count_snapshots_per_period(facts, col("snapshot_date")), "snapshot_date"
    )
    return _with_game_names(games, games_dim).select(
        *keys,
        *("game_name", "streamers", "broadcasts"),
        (col("viewers") * SNAPSHOT_HOURS).alias("viewer_hours"),
        "peak_viewers",
        (col("viewers") / col("snapshots")).alias("avg_viewers"),
    )


def top_per_snapshot(
    facts: DataFrame, games_dim: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the most watched games per snapshot, with their viewer share and previous rank.

    The previous rank may be far outside the top N. It is computed by counting the games that
    ranked higher, which avoids fully ranking any snapshot.
    """
    totals = materialize(
        observations(facts.filter(is_non_empty("game_id")), "game_id", "viewer_count")
        .groupBy("snapshot_datetime", "game_id")
        .agg(
            sum_or_zero("viewer_count").alias("viewers"),
            count("*").alias("live_streams"),
        )
    )
    snapshots = (
        totals.groupBy("snapshot_datetime")
        .agg(F.sum("viewers").alias("all_viewers"))
        .withColumn(
            "before",
            lag("snapshot_datetime").over(global_time_window("snapshot_datetime")),
        )
    )
    top_games = top_per_key(
        totals, ["snapshot_datetime"], [desc("viewers"), "game_id"], top_n
    )
    top_games = materialize(top_games.join(snapshots, "snapshot_datetime"))

    sort_key = struct((-col("viewers")).alias("fewer_viewers"), "game_id")
    previous = totals.select(
        col("snapshot_datetime").alias("before"), sort_key.alias("standing")
    )
    lookup = previous.select(
        "before", "standing.game_id", col("standing").alias("own_standing")
    )
    top_with_previous = lookup.join(top_games, ["before", "game_id"])
    prev_ranks = (
        salted_join(
            previous, materialize(top_with_previous), ["before"], ["standing"], "inner"
        )
        .filter(col("standing") <= col("own_standing"))
        .groupBy("snapshot_datetime", "game_id")
        .agg(count("*").cast("int").alias("previous_place"))
    )
    top_games = top_games.join(prev_ranks, ["snapshot_datetime", "game_id"], "left")
    return _with_game_names(top_games, games_dim).select(
        *(
            "snapshot_datetime",
            "place",
            "game_id",
            "game_name",
            "viewers",
            "live_streams",
        ),
        try_divide("viewers", "all_viewers").alias("viewer_share"),
        "previous_place",
    )


def weekly_trends(facts: DataFrame) -> DataFrame:
    """Compare each game's weekly average concurrent viewers with the previous calendar week.

    Averages use each week's actual snapshot count, so missing data does not look like a decline.
    """
    week = week_start("snapshot_datetime").alias("week_start")
    weeks = count_snapshots_per_period(facts, week)
    next_week = date_add("week_start", 7)
    prev_weeks = weeks.select(next_week, "snapshots").toDF(
        "week_start", "snapshots_before"
    )

    weekly_totals = (
        observations(facts.filter(is_non_empty("game_id")), "game_id", "viewer_count")
        .groupBy(week, "game_id")
        .agg(sum_or_zero("viewer_count").alias("viewers"))
    )
    exploded_weeks = posexplode(array("week_start", next_week)).alias(
        "age", "week_start"
    )
    week_over_week = (
        weekly_totals.select("game_id", "viewers", exploded_weeks)
        .groupBy("week_start", "game_id")
        .agg(
            F.sum(when(col("age") == 0, col("viewers"))).alias("now"),
            F.sum(when(col("age") == 1, col("viewers"))).alias("before"),
        )
        .join(weeks, "week_start")
        .join(prev_weeks, "week_start")
    )
    current_avg = zeroifnull("now") / col("snapshots")
    prev_avg = zeroifnull("before") / col("snapshots_before")
    presence = when(col("before").isNull(), "new").when(col("now").isNull(), "gone")
    return week_over_week.select(
        "week_start",
        "game_id",
        current_avg.alias("avg_viewers"),
        prev_avg.alias("previous_avg_viewers"),
        try_divide(current_avg, prev_avg).alias("growth_ratio"),
        presence.otherwise("both").alias("presence"),
    )


def slot_percentiles(facts: DataFrame) -> DataFrame:
    """Compute the mean and exact p50, p90 and p99 of stream viewer counts per game and time slot.

    Percentiles are computed from a histogram of viewer counts, whose size grows only with the
    square root of a game's total audience rather than with its row count.
    """
    valid_facts = facts.filter(
        is_non_empty("game_id") & col("viewer_count").isNotNull()
    )
    histogram = (
        observations(valid_facts, "game_id", "viewer_count")
        .groupBy(
            "game_id", slot_hour("snapshot_datetime").alias("slot_hour"), "viewer_count"
        )
        .count()
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile("viewer_count", list(probabilities.values()), col("count"))
    return histogram.groupBy("game_id", "slot_hour").agg(
        F.sum("count").alias("observations"),
        (F.sum(col("viewer_count") * col("count")) / F.sum("count")).alias(
            "mean_viewers"
        ),
        *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
    )


def audience_concentration(facts: DataFrame) -> DataFrame:
    """Return each game's top streamer share, streamers covering half its audience, and Gini.

    Streamers with equal weight (total viewers) are grouped into one tier, so the per-game window
    runs over distinct weights only. The Gini coefficient's sum of pairwise differences is derived
    from each tier's rank.
    """
    is_valid = (
        is_non_empty("game_id")
        & col("user_id").isNotNull()
        & (col("viewer_count") >= 0)
    )
    tiers = (
        observations(facts.filter(is_valid), "game_id", "user_id", "viewer_count")
        .groupBy("game_id", "user_id")
        .agg(F.sum("viewer_count").alias("weight"))
        .groupBy("game_id", "weight")
        .agg(count("*").alias("members"), F.min("user_id").alias("first_user"))
    )
    weight = col("weight")
    tier_size = col("members")
    game_window = Window.partitionBy("game_id")
    preceding_window = game_window.orderBy(weight.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = tiers.withColumns(
        {
            "streamers": F.sum(tier_size).over(game_window),
            "whole": F.sum(weight * tier_size).over(game_window),
            "heavier": zeroifnull(F.sum(tier_size).over(preceding_window)),
            "held_above": zeroifnull(F.sum(weight * tier_size).over(preceding_window)),
        }
    )
    num_lower_ranked = col("streamers") - col("heavier") - tier_size
    pair_diffs = _to_decimal(weight * tier_size) * (num_lower_ranked - col("heavier"))
    num_needed = expr("(whole - 2 * held_above + 2 * weight - 1) div (2 * weight)")
    below_half = 2 * col("held_above") < col("whole")
    return (
        ranked.filter(col("whole") > 0)
        .groupBy("game_id", "streamers", "whole")
        .agg(
            max_by("first_user", weight).alias("top_user_id"),
            (F.max(weight) / col("whole")).alias("top_share"),
            F.sum(when(below_half, least(tier_size, num_needed))).alias(
                "streamers_for_half"
            ),
            (F.sum(pair_diffs).cast("double") / col("streamers") / col("whole")).alias(
                "gini"
            ),
        )
        .drop("whole")
    )


def _to_decimal(column: Column) -> Column:
    """Cast an integer column to decimal to avoid overflow in multiplication."""
    return column.cast("decimal(38, 0)")


def _with_game_names(df: DataFrame, games_dim: DataFrame) -> DataFrame:
    names = games_dim.select("game_id", col("name").alias("game_name"))
    return df.join(names, "game_id", "left")
