"""Streamer analytics: leaderboards, activity, retention, streaks and audience spikes.

Rows are aggregated to one per streamer and snapshot, day or week before any per-streamer window,
so window partition size is bounded by the date range even for an account with millions of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    min_by,
    percentile,
    row_number,
    struct,
    when,
    zeroifnull,
)

from castmart.functions import sum_or_zero
from castmart.functions.text import empty_as_null, language_code
from castmart.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    DAYS_PER_WEEK,
    epoch_micros,
    week_start,
)
from castmart.operators.calendar import global_time_window, explode_dates
from castmart.operators.ranking import top_per_key
from castmart.operators.skew import salted_join
from castmart.plans.facts import observations, viewer_hours
from castmart.session import materialize


def weekly_leaderboard(
    facts: DataFrame, streamers_dim: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the top streamers by viewer hours for each week and language."""
    group_keys = ["week_start", "language"]
    totals = (
        observations(
            _filter_known_streamers(facts), "user_id", "language", "viewer_count"
        )
        .withColumn("week_start", week_start("snapshot_datetime"))
        .withColumn("language", language_code("language"))
        .groupBy(*group_keys, "user_id")
        .agg(
            viewer_hours(),
            F.max("viewer_count").alias("peak_viewers"),
            count_distinct("stream_id").alias("broadcasts"),
        )
    )
    top_streamers = top_per_key(
        totals, group_keys, [desc("viewer_hours"), "user_id"], top_n
    )
    return top_streamers.join(streamers_dim, "user_id", "left").select(
        *group_keys,
        "place",
        "user_id",
        "user_name",
        "viewer_hours",
        "peak_viewers",
        "broadcasts",
    )


def profiles(
    facts: DataFrame, streamers_dim: DataFrame, games_dim: DataFrame
) -> DataFrame:
    """Return totals and the most observed game for every streamer in the dimension or facts."""
    game_id = empty_as_null("game_id").alias("game_id")
    observation_count = col("observations")
    subtotals = (
        observations(_filter_known_streamers(facts), "user_id", game_id, "viewer_count")
        .groupingSets(
            [["user_id", "stream_id"], ["user_id", "game_id"]],
            "user_id",
            "stream_id",
            "game_id",
        )
        .agg(
            count("*").alias("observations"),
            viewer_hours(),
            F.max("snapshot_datetime").alias("last_seen"),
        )
    )
    is_stream_subtotal = col("stream_id").isNotNull()
    game_sort_key = when(
        col("game_id").isNotNull(), struct(-observation_count, "game_id")
    )
    totals = subtotals.groupBy("user_id").agg(
        count("stream_id").alias("broadcasts"),
        F.sum(when(is_stream_subtotal, col("viewer_hours"))).alias("viewer_hours"),
        F.max("last_seen").alias("last_seen"),
        min_by("game_id", game_sort_key).alias("main_game_id"),
    )
    known_streamers = _filter_known_streamers(streamers_dim).drop("last_updated_date")
    all_streamers = materialize(
        known_streamers.join(totals, "user_id", "full").fillna(0)
    )
    game_names = games_dim.select("game_id", "name").toDF(
        "main_game_id", "main_game_name"
    )
    enriched = salted_join(all_streamers, game_names, ["main_game_id"], ["user_id"])
    return enriched.select(*all_streamers.columns, "main_game_name")


def active_daily(facts: DataFrame) -> DataFrame:
    """Count daily active streamers (new, continuing and returning) and exact 7-day actives.

    Each active day counts a streamer toward the 7-day total until their next active day, for at
    most seven days. These spans never overlap, so a plain sum replaces a distinct count.
    """
    date = col("date")
    user_window = Window.partitionBy("user_id").orderBy("date")
    user_dates = facts.select(
        "user_id", col("snapshot_datetime").cast("date").alias("date")
    )
    days_until_next = datediff(lead(date).over(user_window), date)
    span_counts = (
        _filter_known_streamers(user_dates)
        .distinct()
        .withColumn("pause", datediff(date, lag(date).over(user_window)))
        .withColumn("span", least(days_until_next, lit(DAYS_PER_WEEK)))
        .groupBy("date", (col("pause") <= DAYS_PER_WEEK).alias("continuing"), "span")
        .count()
    )
    same_day_count = when(col("activity_date") == date, col("count"))
    daily_counts = (
        span_counts.withColumn(
            "activity_date", explode_dates(date, date_add(date, col("span") - 1))
        )
        .groupBy("activity_date")
        .agg(
            F.sum(same_day_count).alias("active"),
            F.sum("count").alias("active_7d"),
            F.sum(when(col("continuing").isNull(), same_day_count)).alias(
                "new_streamers"
            ),
            F.sum(when(col("continuing"), same_day_count)).alias(
                "continuing_streamers"
            ),
            F.sum(when(~col("continuing"), same_day_count)).alias(
                "returning_streamers"
            ),
        )
    )
    date_spine = user_dates.select(
        explode_dates(F.min(date), F.max(date)).alias("activity_date")
    )
    return date_spine.join(daily_counts, "activity_date", "left").fillna(0)


def retention_cohorts(facts: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of streamers grouped by their first active week."""
    user_weeks = facts.select("user_id", week_start("snapshot_datetime").alias("week"))
    activity = (
        _filter_known_streamers(user_weeks)
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", "week")
        .count()
        .groupBy("cohort_week")
        .agg(map_from_entries(collect_list(struct("week", "count"))).alias("by_week"))
        .withColumn("last_week", user_weeks.agg(F.max("week")).scalar())
    )
    cohort_size = col("by_week")[col("cohort_week")]
    active_count = zeroifnull(col("by_week")[col("week")])
    return activity.withColumn(
        "week", explode_dates("cohort_week", "last_week", DAYS_PER_WEEK)
    ).select(
        "cohort_week",
        (datediff("week", "cohort_week") / DAYS_PER_WEEK)
        .cast("int")
        .alias("weeks_later"),
        cohort_size.alias("cohort_size"),
        active_count.alias("active"),
        (active_count / cohort_size).alias("retention"),
    )


def streaks(facts: DataFrame) -> DataFrame:
    """Compute each streamer's longest and current daily streak, ignoring days never loaded."""
    date_desc_window = global_time_window(desc("snapshot_date"))
    loaded_days = facts.select("snapshot_date").distinct()
    loaded_days = broadcast(
        loaded_days.withColumn("age", row_number().over(date_desc_window))
    )

    user_day_rank = row_number().over(Window.partitionBy("user_id").orderBy("age"))
    user_streaks = (
        _filter_known_streamers(facts)
        .select("user_id", "snapshot_date")
        .distinct()
        .join(loaded_days, "snapshot_date")
        .withColumn("days_missed_since", col("age") - user_day_rank)
        .groupBy("user_id", "days_missed_since")
        .agg(
            count("*").alias("length"),
            F.min("snapshot_date").alias("first_day"),
            F.max("snapshot_date").alias("last_day"),
        )
    )
    longest = F.max(struct("length", "days_missed_since", "first_day", "last_day"))
    return user_streaks.groupBy("user_id").agg(
        F.sum("length").alias("active_days"),
        count("*").alias("streaks"),
        longest["length"].alias("longest_streak"),
        longest["first_day"].alias("longest_from"),
        longest["last_day"].alias("longest_to"),
        sum_or_zero(when(col("days_missed_since") == 0, col("length"))).alias(
            "current_streak"
        ),
    )


def audience_spikes(
    facts: DataFrame,
    history_hours: int = 168,
    min_history: int = 5,
    min_viewers: int = 50,
    factor: float = 5.0,
) -> DataFrame:
    """Find observations with at least ``factor`` times the streamer's exact rolling median viewers.

    The minimum is a lower bound on the median, and duplicates affect neither minimum nor maximum,
    so a cheap window over those prunes most snapshots first. Medians are computed only for the
    remaining candidates, from a viewer count histogram joined on streamer and date.
    """
    valid_facts = _filter_known_streamers(facts).filter(col("viewer_count").isNotNull())
    snapshot_keys = ["user_id", "snapshot_datetime"]
    lookback_micros = history_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    snapshot_micros = epoch_micros("snapshot_datetime")
    history_window = (
        Window.partitionBy("user_id").orderBy("now").rangeBetween(-lookback_micros, -1)
    )
    candidate_snapshots = (
        valid_facts.groupBy(*snapshot_keys)
        .agg(F.min("viewer_count").alias("fewest"), F.max("viewer_count").alias("most"))
        .withColumn("now", snapshot_micros)
        .withColumn("floor", F.min("fewest").over(history_window))
        .filter((col("most") >= min_viewers) & (col("most") >= factor * col("floor")))
    )

    date = col("snapshot_datetime").cast("date")
    lookback_days = math.ceil(history_hours * SECONDS_PER_HOUR / SECONDS_PER_DAY)
    histogram = (
        observations(valid_facts, "user_id", "viewer_count")
        .groupBy(*snapshot_keys, "viewer_count")
        .count()
        .select(
            "user_id",
            date.alias("date"),
            snapshot_micros.alias("then"),
            "viewer_count",
            "count",
        )
    )
    baselines = (
        candidate_snapshots.withColumn(
            "date", explode_dates(date_sub(date, lookback_days), date)
        )
        .join(histogram, ["user_id", "date"])
        .filter((col("now") - col("then")).between(1, lookback_micros))
        .groupBy(*snapshot_keys, "most")
        .agg(
            F.sum("count").alias("history_size"),
            percentile("viewer_count", 0.5, col("count")).alias("usual_viewers"),
        )
    )
    threshold = factor * col("usual_viewers")
    has_spike = (col("history_size") >= min_history) & (col("most") >= threshold)
    spike_snapshots = materialize(baselines.filter(has_spike))

    eligible_facts = valid_facts.filter(col("viewer_count") >= min_viewers)
    candidates = observations(eligible_facts, "user_id", "viewer_count")
    joined = salted_join(
        candidates,
        spike_snapshots,
        snapshot_keys,
        ["stream_id"],
        "inner",
        count_on=eligible_facts,
    )
    return joined.filter(col("viewer_count") >= threshold).select(
        "stream_id",
        "snapshot_datetime",
        "user_id",
        "viewer_count",
        "history_size",
        "usual_viewers",
    )


def _filter_known_streamers(df: DataFrame) -> DataFrame:
    return df.filter(col("user_id").isNotNull())
