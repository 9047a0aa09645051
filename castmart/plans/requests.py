"""Resolve the days covered by a log of load requests and replay their combined effect."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode_outer,
    least,
    lit,
    struct,
    when,
)

from castmart.functions import sum_or_zero
from castmart.functions.times import LOAD_DELAY_DAYS, format_day, parse_day
from castmart.operators.calendar import dates_between
from castmart.operators.ranking import first_per_key
from castmart.operators.skew import salted_join
from castmart.operators.upsert import last_known_values, upsert
from castmart.plans.checks import MISALIGNED, MISSING
from castmart.plans.transform import is_date_mismatch, newest_first
from castmart.session import materialize
from castmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Identifies a point-in-time view of a day: all of its files that had landed before a request.
_AS_OF_KEY = ["process_date", "last_landed"]
_CHUNK_DAYS = 365


def explode_request_days(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per day, or one ``fault`` row with a null day if invalid.

    A request with a null start or end date covers only the day two days before it was made.
    """
    is_scheduled = col("start_date").isNull() | col("end_date").isNull()
    scheduled_date = date_sub(col("requested_at").cast("date"), LOAD_DELAY_DAYS)
    date_ranges = requests.select(
        "request_id",
        "requested_at",
        when(is_scheduled, scheduled_date)
        .otherwise(parse_day("start_date"))
        .alias("first"),
        when(is_scheduled, scheduled_date)
        .otherwise(parse_day("end_date"))
        .alias("last"),
    )
    has_invalid_bounds = col("first").isNull() | col("last").isNull()
    range_error = when(has_invalid_bounds, "bad_bounds").when(
        col("last") < col("first"), "reversed"
    )
    # A mistyped year can produce a huge range, so distribute it across tasks in one-year chunks.
    chunk_starts = when(
        col("fault").isNull(), dates_between("first", "last", _CHUNK_DAYS)
    )
    dates = dates_between(
        "stretch", least("last", date_add("stretch", _CHUNK_DAYS - 1))
    )
    return (
        date_ranges.withColumn("fault", range_error)
        .withColumn("stretch", explode_outer(chunk_starts))
        .repartition(
            requests.sparkSession.sparkContext.defaultParallelism,
            "request_id",
            "stretch",
        )
        .withColumn("date", explode_outer(dates))
        .select(
            "request_id",
            "requested_at",
            "fault",
            format_day("date").alias("process_date"),
        )
    )


def plan_requests(
    requests: DataFrame, raw_games: DataFrame, raw_streams: DataFrame
) -> DataFrame:
    """Return raw row counts and readiness status per request and day, as of the request time."""
    landings = _count_rows_per_landing(raw_games, "game_rows").unionByName(
        _count_rows_per_landing(raw_streams, "stream_rows"), allowMissingColumns=True
    )
    count_exprs = [
        when(col("fault").isNull(), sum_or_zero(name)).alias(name)
        for name in ("game_rows", "stream_rows")
    ]
    visible_landings = _visible(explode_request_days(requests), landings)
    daily_counts = visible_landings.groupBy("request_id", "process_date", "fault").agg(
        *count_exprs
    )
    readiness = when(least("game_rows", "stream_rows") > 0, "ready").otherwise(MISSING)
    status = coalesce("fault", readiness).alias("status")
    return daily_counts.select(
        "request_id", "process_date", status, "game_rows", "stream_rows"
    )


def replay_games(
    requests: DataFrame, raw_games: DataFrame, games_dim: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the replayed games dimension, with ``last_request_id``, and the failed requests.

    Requests are not run one at a time. Those that saw the same files for a day share a
    point-in-time view. Each view is deduplicated once, and only its latest successful request can
    affect the result. A day therefore costs at most one pass per file, however often it is replayed.
    """
    visible_landings = _visible(
        explode_request_days(requests), _count_rows_per_landing(raw_games, "game_rows")
    )
    request_days = materialize(
        visible_landings.groupBy(
            "request_id", "requested_at", "fault", "process_date"
        ).agg(F.max("landed_at").alias("last_landed"))
    )
    as_of_keys = request_days.select(*_AS_OF_KEY).distinct()
    games_as_of = salted_join(
        raw_games, as_of_keys, ["process_date"], ["arrival"], "inner"
    ).filter(col("landed_at") <= col("last_landed"))
    latest_games = materialize(
        first_per_key(games_as_of, ["id", *_AS_OF_KEY], newest_first()).select(
            *_AS_OF_KEY,
            col("id").alias("game_id"),
            "name",
            "box_art_url",
            is_date_mismatch().alias("off"),
        )
    )
    failures = materialize(_find_failed_requests(request_days, latest_games))

    replay_order = struct("requested_at", "request_id", "process_date")
    successful_requests = request_days.join(failures, "request_id", "left_anti")
    latest_requests = successful_requests.groupBy(*_AS_OF_KEY).agg(
        F.max(replay_order).alias("turn")
    )
    updates = salted_join(
        latest_games, latest_requests, _AS_OF_KEY, ["game_id"], "inner"
    ).select(
        "game_id",
        "name",
        "box_art_url",
        col("process_date").alias("last_updated_date"),
        col("turn.request_id").alias("last_request_id"),
        "turn",
    )
    existing_dim = games_dim.withColumn("last_request_id", lit(None).cast("long"))
    return (
        upsert(existing_dim, last_known_values(updates, "game_id", "turn"), "game_id"),
        failures,
    )


def replay_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Apply a request log to the stored games dimension and log each failed request.

    Returns the updated dimension with the last request that loaded each game.
    """
    raw_games = warehouse.raw_games.read()
    existing_dim = warehouse.games_dim.read()
    updated_dim, failures = replay_games(requests, raw_games, existing_dim)
    for request_id, reason, first_bad_day in failures.toLocalIterator():
        log.warning("request %s failed: %s %s", request_id, reason, first_bad_day or "")
    updated_dim = materialize(updated_dim)
    warehouse.games_dim.replace(updated_dim)
    return updated_dim


def _count_rows_per_landing(raw: DataFrame, count_col: str) -> DataFrame:
    return raw.groupBy("process_date", "landed_at").agg(count("*").alias(count_col))


def _visible(request_days: DataFrame, landings: DataFrame) -> DataFrame:
    """Left join each requested day to its landings that occurred before the request time."""
    landings = landings.withColumnRenamed("process_date", "filed_under")
    join_condition = [
        col("process_date") == col("filed_under"),
        col("landed_at") < col("requested_at"),
    ]
    return request_days.join(landings, join_condition, "left")


def _find_failed_requests(
    request_days: DataFrame, latest_games: DataFrame
) -> DataFrame:
    """Return each failed request's ``reason`` and first failing day (null for an invalid range)."""
    misaligned = latest_games.filter("off").select(*_AS_OF_KEY, "off").distinct()
    day_error = when(col("last_landed").isNull(), MISSING).when(col("off"), MISALIGNED)
    checked_days = request_days.join(misaligned, _AS_OF_KEY, "left").select(
        "request_id",
        coalesce("fault", day_error).alias("reason"),
        col("process_date").alias("first_bad_day"),
    )
    failed_days = checked_days.filter(col("reason").isNotNull())
    return first_per_key(failed_days, ["request_id"], ["first_bad_day"])
