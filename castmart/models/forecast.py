"""Forecast each game's average concurrent viewers for the week starting at a cutoff date."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_add,
    expm1,
    greatest,
    inline,
    lit,
    log1p,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from castmart.functions import sum_or_zero
from castmart.functions.text import is_non_empty
from castmart.functions.times import DAYS_PER_WEEK, format_day
from castmart.models.fitting import days_from_cutoff, fit_linear
from castmart.plans.days import Bound, to_date
from castmart.plans.facts import observations, count_snapshots_per_period
from castmart.session import materialize


def forecast_game_audience(facts: DataFrame, cutoff: Bound) -> DataFrame:
    """Return daily forecast and actual viewers per game for the seven days starting at ``cutoff``.

    Only games seen before the cutoff are included. A single global model combines each game's
    overall, last-week and same-weekday averages on a log scale. It is trained by forecasting the
    week before the cutoff from earlier days, so no data on or after the cutoff leaks into a
    forecast. Days that were never loaded count as 0 in ``actual_viewers`` and
    ``last_week_viewers`` but are excluded from training.
    """
    day = days_from_cutoff(cutoff).alias("day")
    snapshot_counts = materialize(count_snapshots_per_period(facts, day))
    loaded_days = {row.day for row in snapshot_counts.collect()}
    daily_viewers = (
        observations(
            facts.filter(is_non_empty("game_id")),
            "game_id",
            "snapshot_date",
            "viewer_count",
        )
        .groupBy("game_id", "snapshot_date")
        .agg(F.sum(greatest("viewer_count", lit(0))).alias("viewers"))
        .withColumn("day", day)
        .join(snapshot_counts, "day")
    )

    day = col("day")
    origin = col("origin")
    target = col("target")
    avg_viewers = col("viewers") / col("snapshots")
    is_history = day < origin
    same_weekday = (target - day) % DAYS_PER_WEEK == 0

    def mean_log_viewers(condition: Column, day_count_col: str) -> Column:
        return try_divide(
            sum_or_zero(when(is_history & condition, log1p(avg_viewers))),
            F.max(day_count_col),
        )

    examples = materialize(
        daily_viewers.select("*", inline(_target_days(loaded_days)))
        .groupBy("game_id", "target", "weekdays")
        .agg(
            bool_or(is_history).alias("seen"),
            sum_or_zero(when(day == target, avg_viewers)).alias("actual_viewers"),
            sum_or_zero(when(day == target - DAYS_PER_WEEK, avg_viewers)).alias(
                "last_week_viewers"
            ),
            mean_log_viewers(lit(True), "days").alias("level"),
            mean_log_viewers(day >= origin - DAYS_PER_WEEK, "recent_days").alias(
                "recent_level"
            ),
            mean_log_viewers(same_weekday, "weekdays").alias("weekday_level"),
        )
        .filter("seen")
    )
    level = col("level")
    weekday_weight = col("weekdays") / (col("weekdays") + 3)
    features = [
        level,
        zeroifnull(col("recent_level") - level),
        zeroifnull(col("weekday_level") - level) * weekday_weight,
    ]
    train_df = examples.filter(
        target.isin([d for d in loaded_days if -DAYS_PER_WEEK <= d < 0])
    )
    log_forecast = fit_linear(
        train_df, features, log1p("actual_viewers"), fallback=level
    )
    return examples.filter(target >= 0).select(
        "game_id",
        format_day(date_add(lit(to_date(cutoff)), target))
        .cast("long")
        .alias("snapshot_date"),
        *("actual_viewers", "last_week_viewers"),
        expm1(greatest(log_forecast, lit(0.0))).alias("forecast_viewers"),
    )


def _target_days(loaded_days: Collection[int]) -> Column:
    """Build an array of training and forecast days, each with its counts of loaded history days."""
    targets = []
    for target in range(-DAYS_PER_WEEK, DAYS_PER_WEEK):
        origin = target - target % DAYS_PER_WEEK
        history_days = [day for day in loaded_days if day < origin]
        fields = {
            "target": target,
            "origin": origin,
            "days": len(history_days),
            "recent_days": sum(day >= origin - DAYS_PER_WEEK for day in history_days),
            "weekdays": sum(
                (target - day) % DAYS_PER_WEEK == 0 for day in history_days
            ),
        }
        targets.append(
            struct(*[lit(value).alias(name) for name, value in fields.items()])
        )
    return array(*targets)
