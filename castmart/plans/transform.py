"""Transformations from raw snapshots to daily tables, and from daily tables to the star schema.

Every transformation is keyed by ``process_date``, so one plan handles any number of days and gives
the same result as processing each day separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, desc_nulls_last, struct

from castmart import schemas
from castmart.functions import is_distinct_from
from castmart.functions.times import parse_stamp, parse_start, stamp_day
from castmart.operators.ranking import first_per_key

# Raw stream rows that match on these columns are duplicates of the same fact.
STREAM_DEDUP_KEY = ("id", "snapshot_datetime", "process_date")


def filter_by_days(raw_df: DataFrame, days: Sequence[str]) -> DataFrame:
    """Return the raw rows whose ``process_date`` is in ``days``."""
    return raw_df.filter(col("process_date").isin(list(days)))


def is_date_mismatch() -> Column:
    """Return a predicate for raw rows whose snapshot date differs from their ``process_date``."""
    return is_distinct_from(stamp_day("snapshot_datetime"), "process_date")


def newest_first() -> list[Column]:
    """Return the deduplication sort order: latest snapshot first, then earliest arrival."""
    return [desc_nulls_last("snapshot_datetime"), col("arrival")]


def recency() -> Column:
    """Return a ``max_by`` ordering key that is greatest for the row ``newest_first`` ranks first."""
    return struct("snapshot_datetime", bitwise_not("arrival"))


def deduplicate_games(raw_games: DataFrame) -> DataFrame:
    """Keep the latest row per game and day in full, including its nulls."""
    return first_per_key(raw_games, ["process_date", "id"], newest_first())


def deduplicate_streams(raw_streams: DataFrame) -> DataFrame:
    """Keep the first row received per stream and snapshot; pagination can produce duplicates."""
    return first_per_key(raw_streams, STREAM_DEDUP_KEY, ["arrival"])


def daily_games(raw_games: DataFrame) -> DataFrame:
    """Return one row per game and day."""
    deduped_df = _with_snapshot_date(deduplicate_games(raw_games)).withColumnRenamed(
        "id", "game_id"
    )
    return deduped_df.select(*schemas.DAILY_GAMES.names)


def daily_streamers(deduped_df: DataFrame) -> DataFrame:
    """Return one row per streamer and day, taken from their latest deduplicated stream row."""
    latest_df = first_per_key(deduped_df, ["user_id", "process_date"], newest_first())
    return _with_snapshot_date(latest_df).select(*schemas.DAILY_STREAMERS.names)


def daily_facts(deduped_df: DataFrame) -> DataFrame:
    """Project deduplicated stream rows onto the fact columns, leaving timestamps as strings."""
    return (
        _with_snapshot_date(deduped_df)
        .withColumnRenamed("id", "stream_id")
        .select(*schemas.DAILY_FACTS.names)
    )


def to_dimension_updates(daily_df: DataFrame) -> DataFrame:
    """Map daily games or streamers to their dimension's schema."""
    return daily_df.withColumnRenamed("snapshot_date", "last_updated_date")


def cast_fact_types(daily_df: DataFrame) -> DataFrame:
    """Cast daily facts to warehouse types. Validate start times first: malformed ones become null."""
    return daily_df.withColumns(
        {
            "snapshot_date": col("snapshot_date").cast("long"),
            "snapshot_datetime": parse_stamp("snapshot_datetime"),
            "started_at": parse_start("started_at"),
        }
    )


def _with_snapshot_date(df: DataFrame) -> DataFrame:
    return df.withColumn("snapshot_date", stamp_day("snapshot_datetime"))
