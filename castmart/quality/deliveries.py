"""Audits of raw file deliveries: rows in the wrong partition and missing, truncated or late files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    format_string,
    lit,
    max_by,
    percentile,
    row_number,
    sqrt,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from castmart.functions import sum_or_zero
from castmart.functions.times import (
    SLOT_HOURS,
    DAYS_PER_WEEK,
    format_day,
    extract_file_stamp,
    scheduled_load_time,
    parse_day,
    parse_stamp,
    slot_hour,
    stamp_day,
)
from castmart.operators.calendar import explode_dates
from castmart.plans.transform import filter_by_days, recency
from castmart.session import materialize, run_concurrently

ENTITIES = ("games", "streams")
# A count of n has a standard deviation of about sqrt(n); a shortfall must exceed this many of them.
_NOISE_DEVIATIONS = 4


def day_alignment(raw_games: DataFrame, raw_streams: DataFrame) -> DataFrame:
    """Count each day's raw and deduplicated rows by snapshot date, and flag the days that pass.

    A day passes if every deduplicated row's snapshot date matches its ``process_date``. Rows are
    pre-aggregated by id and timestamp, so the window that ranks a game holds one row per snapshot.
    """

    def count_per_snapshot(raw_df: DataFrame) -> DataFrame:
        return raw_df.groupBy("id", "process_date", "snapshot_datetime").count()

    recency_window = Window.partitionBy("id", "process_date").orderBy(
        desc("snapshot_datetime")
    )
    games_df = count_per_snapshot(raw_games).withColumn(
        "kept", row_number().over(recency_window) == 1
    )
    counts_df = (
        _union_entities(
            games_df, count_per_snapshot(raw_streams).withColumn("kept", lit(True))
        )
        .groupBy(
            "entity",
            "process_date",
            stamp_day("snapshot_datetime").alias("snapshot_date"),
        )
        .agg(F.sum("count").alias("raw_rows"), count_if("kept").alias("kept_rows"))
    )
    is_valid = (col("kept_rows") == 0) | col("snapshot_date").eqNullSafe(
        col("process_date")
    )
    day_window = Window.partitionBy("entity", "process_date")
    return counts_df.withColumn("day_passes", bool_and(is_valid).over(day_window))


def missing_snapshots(raw_games: DataFrame, raw_streams: DataFrame) -> DataFrame:
    """Report file counts, unpaired files and missing four-hour slots per entity and calendar day.

    The first aggregation leaves one row per file, so the remaining steps process little data.
    """
    file_key = ["process_date", "file_name"]
    files_df = _union_entities(
        raw_games.groupBy(*file_key).count(), raw_streams.groupBy(*file_key).count()
    )
    files_df = materialize(
        files_df.withColumn("stamp", extract_file_stamp("file_name"))
    )
    snapshot_window = Window.partitionBy("stamp")
    daily_stats_df = (
        files_df.withColumn(
            "unpaired",
            F.min("entity").over(snapshot_window)
            == F.max("entity").over(snapshot_window),
        )
        .groupBy("entity", "process_date")
        .agg(
            count("*").alias("files"),
            F.sum("count").alias("raw_rows"),
            count_if("unpaired").alias("unpaired_files"),
            collect_set(format_string("%02d", slot_hour(parse_stamp("stamp")))).alias(
                "slots"
            ),
        )
    )
    date_range = explode_dates(
        parse_day(F.min("process_date")), parse_day(F.max("process_date"))
    )
    calendar_df = files_df.select(date_range.alias("date")).select(
        explode(lit(list(ENTITIES))).alias("entity"),
        format_day("date").alias("process_date"),
    )
    all_slots = lit([f"{hour:02d}" for hour in SLOT_HOURS])
    missing_slots = coalesce(array_except(all_slots, "slots"), all_slots)
    return calendar_df.join(daily_stats_df, ["entity", "process_date"], "left").select(
        "entity",
        "process_date",
        *[
            zeroifnull(name).alias(name)
            for name in ("files", "raw_rows", "unpaired_files")
        ],
        array_join(missing_slots, ",").alias("missing_slots"),
        col("slots").isNull().alias("day_missing"),
    )


def detect_truncated_snapshots(
    raw_games: DataFrame,
    raw_streams: DataFrame,
    min_share: float = 0.5,
    min_history: int = 3,
) -> DataFrame:
    """Compare each file's distinct id count with its time slot's median over the prior seven days.

    An extractor that stops paginating early writes a well-formed file that passes all other checks.
    ``truncated`` flags files below ``min_share`` of the median, provided the baseline has at least
    ``min_history`` files and the shortfall exceeds the random variation expected of small counts.
    """
    file_key = ["process_date", "file_name"]
    id_count = count_distinct("id").alias("ids")
    files_df = _union_entities(
        raw_games.groupBy(*file_key).agg(id_count),
        raw_streams.groupBy(*file_key).agg(id_count),
    )
    prior_week_window = (
        Window.partitionBy(
            "entity", slot_hour(parse_stamp(extract_file_stamp("file_name")))
        )
        .orderBy(unix_date(parse_day("process_date")))
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    has_history = count("*").over(prior_week_window) >= min_history
    median_id_count = when(has_history, percentile("ids", 0.5).over(prior_week_window))
    exceeds_noise = col("usual_ids") - col("ids") > _NOISE_DEVIATIONS * sqrt(
        "usual_ids"
    )
    is_truncated = (col("share_of_usual") < min_share) & exceeds_noise
    return (
        files_df.withColumn("usual_ids", median_id_count)
        .withColumn("share_of_usual", try_divide("ids", "usual_ids"))
        .withColumn("truncated", coalesce(is_truncated, lit(False)))
    )


def measure_late_file_impact(raw_games: DataFrame, raw_streams: DataFrame) -> DataFrame:
    """Report data that missed the scheduled load, and the effect of a backfill, per entity and day.

    A late row kept by deduplication is *added* if its key had no on-time row, else *replaced*.
    """
    games_df, streams_df = run_concurrently(
        raw_games.sparkSession,
        lambda: _count_late_rows_per_day(raw_games, ["id"]),
        lambda: _count_late_rows_per_day(raw_streams, ["id", "snapshot_datetime"]),
    )
    return _union_entities(games_df, streams_df)


def _count_late_rows_per_day(raw_df: DataFrame, key_columns: list[str]) -> DataFrame:
    is_late = col("landed_at") >= scheduled_load_time("process_date")
    daily_stats_df = materialize(
        raw_df.groupBy("process_date", "file_name", "landed_at")
        .count()
        .groupBy("process_date")
        .agg(
            count_if(is_late).alias("late_files"),
            sum_or_zero(when(is_late, col("count"))).alias("late_rows"),
        )
    )
    # Only days with late files need a row-level comparison; this collects at most one row per day.
    affected_days = [
        row.process_date
        for row in daily_stats_df.filter(col("late_files") > 0).collect()
    ]
    changes_df = (
        filter_by_days(raw_df, affected_days)
        .withColumn("late", is_late)
        .groupBy(*key_columns, "process_date")
        .agg(
            max_by("late", recency()).alias("late_wins"),
            bool_and("late").alias("all_late"),
        )
        .filter("late_wins")
        .groupBy("process_date")
        .agg(count_if("all_late").alias("added"), count("*").alias("changed"))
    )
    return (
        daily_stats_df.join(changes_df, "process_date", "left")
        .fillna(0)
        .select(
            *daily_stats_df.columns,
            col("added").alias("added_rows"),
            (col("changed") - col("added")).alias("replaced_rows"),
            (col("changed") > 0).alias("needs_backfill"),
        )
    )


def _union_entities(games_df: DataFrame, streams_df: DataFrame) -> DataFrame:
    games_df, streams_df = (
        df.select(lit(entity).alias("entity"), "*")
        for entity, df in zip(ENTITIES, (games_df, streams_df))
    )
    return games_df.unionByName(streams_df)
