"""Audits of data the load silently drops: time zone offsets and values superseded within a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    length,
    lit,
    max_by,
    struct,
    when,
)

from castmart.functions.text import is_non_empty
from castmart.functions.times import parse_stamp, parse_start, extract_start_zone
from castmart.plans.checks import check_games, check_streams
from castmart.plans.transform import (
    is_date_mismatch,
    deduplicate_streams,
    filter_by_days,
    recency,
)


def profile_start_time_formats(raw_streams: DataFrame) -> DataFrame:
    """Count deduplicated rows and measure stored start time errors per day and start time format.

    The fact table stores the wall-clock time as written, so a start with an offset is ``shifted``
    relative to the UTC snapshot times, and durations derived from it are off by the same amount.
    ``stored_in_future`` counts stored starts later than their snapshot, and ``truly_in_future``
    those that are later once converted to UTC. The load rejects a day with a date mismatch or a
    malformed start; ``day_loads`` is then false, and none of its rows count as stored.
    """
    zone, start = col("zone"), col("start")
    has_offset = length(zone) > 1
    offset = when(has_offset, zone).otherwise("00:00").cast("interval hour to minute")
    start_format = (
        when(~is_non_empty("started_at"), "unknown")
        .when(start.isNull(), "malformed")
        .when(has_offset, "offset")
        .when(zone == "Z", "utc")
        .otherwise("no_zone")
    )
    parsed_df = deduplicate_streams(raw_streams).withColumns(
        {
            "start": parse_start("started_at"),
            "zone": extract_start_zone("started_at"),
            "seen": parse_stamp("snapshot_datetime"),
        }
    )
    shift_minutes = when(start.isNotNull(), F.abs(offset.cast("long")))
    error_metrics = {
        "shifted": count_if(shift_minutes > 0),
        "max_shift_minutes": F.max(shift_minutes),
        "stored_in_future": count_if(start > col("seen")),
        "truly_in_future": count_if(start - offset > col("seen")),
    }
    format_stats_df = parsed_df.groupBy("process_date", start_format.alias("form")).agg(
        count("*").alias("kept_rows"),
        bool_or(is_date_mismatch()).alias("off_day"),
        *[metric.alias(name) for name, metric in error_metrics.items()],
    )
    is_valid = ~col("off_day") & (col("form") != "malformed")
    is_day_valid = bool_and(is_valid).over(Window.partitionBy("process_date"))
    return format_stats_df.select(
        *["process_date", "form", "kept_rows", is_day_valid.alias("day_loads")],
        *[when(is_day_valid, col(name)).alias(name) for name in error_metrics],
    ).fillna(0, ["shifted", "stored_in_future", "truly_in_future"])


def find_shadowed_values(
    raw_games: DataFrame,
    raw_streams: DataFrame,
    games_dim: DataFrame,
    streamers_dim: DataFrame,
) -> DataFrame:
    """Find attribute values from valid days that a later null keeps out of the dimension.

    Deduplication keeps each day's latest row in full, so one file missing a column can null it for
    the whole day. ``hidden_value`` is the day's latest non-null value. It is not reported if the
    dimension already has it or another day loads it. Rejected days are ignored entirely.
    """
    games_df = filter_by_days(
        raw_games, check_games(raw_games).accepted
    ).withColumnRenamed("id", "game_id")
    streams_df = deduplicate_streams(
        filter_by_days(raw_streams, check_streams(raw_streams).accepted)
    )
    shadowed_streamers_df = _find_shadowed_for_dimension(
        streams_df, streamers_dim, "streamers_dim"
    )
    return _find_shadowed_for_dimension(games_df, games_dim, "games_dim").union(
        shadowed_streamers_df
    )


def _find_shadowed_for_dimension(
    source_df: DataFrame, dimension_df: DataFrame, table_name: str
) -> DataFrame:
    key_column, *attribute_columns = dimension_df.drop("last_updated_date").columns
    latest_df = source_df.groupBy(key_column, "process_date").agg(
        *[
            struct(
                max_by(name, when(col(name).isNotNull(), recency())).alias("value"),
                max_by(name, recency()).isNotNull().alias("arrives"),
            ).alias(name)
            for name in attribute_columns
        ]
    )
    daily_df = latest_df.unpivot(
        [key_column, "process_date"], attribute_columns, "column_name", "cell"
    )
    daily_df = daily_df.select("*", "cell.*")
    existing_df = dimension_df.unpivot(
        key_column, attribute_columns, "column_name", "value"
    )
    values_df = daily_df.unionByName(
        existing_df.withColumn("arrives", lit(True)), allowMissingColumns=True
    )
    is_ever_loaded = bool_or("arrives").over(
        Window.partitionBy(key_column, "column_name", "value")
    )
    return (
        values_df.filter(col("value").isNotNull())
        .withColumn("arrives", is_ever_loaded)
        .filter(~col("arrives"))
        .select(lit(table_name), key_column, "process_date", "column_name", "value")
        .toDF("table_name", "id", "process_date", "column_name", "hidden_value")
    )
