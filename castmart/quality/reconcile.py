"""Audits of the star schema: reconciliation with the raw layer and referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from castmart.functions import sum_or_zero
from castmart.functions.text import is_non_empty
from castmart.functions.times import parse_stamp
from castmart.operators.ranking import first_per_key
from castmart.plans.facts import distinct_facts

_COMPARED_COLUMNS = ("user_id", "game_id", "viewer_count", "title")


def reconcile(raw_streams: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Count matching, mismatched, raw-only, fact-only and duplicate fact rows per snapshot.

    Both sides are first reduced to one row per stream and snapshot, so the join is one-to-one.
    """
    source_df = first_per_key(
        raw_streams, ["id", "snapshot_datetime"], ["arrival"]
    ).select(
        "id",
        parse_stamp("snapshot_datetime").alias("listed_at"),
        struct(*_COMPARED_COLUMNS).alias("raw"),
    )
    target_df = (
        facts_df.groupBy("stream_id", "snapshot_datetime", *_COMPARED_COLUMNS)
        .count()
        .select(
            "stream_id",
            "snapshot_datetime",
            struct(*_COMPARED_COLUMNS).alias("fact"),
            "count",
        )
    )
    join_condition = [
        col("id").eqNullSafe(col("stream_id")),
        col("listed_at") == col("snapshot_datetime"),
    ]
    snapshot_time = coalesce("listed_at", "snapshot_datetime").alias(
        "snapshot_datetime"
    )
    return (
        source_df.join(target_df, join_condition, "full_outer")
        .groupBy(snapshot_time)
        .agg(
            count_if(col("raw") == col("fact")).alias("equal_rows"),
            count_if(col("raw") != col("fact")).alias("differing_rows"),
            count_if(col("fact").isNull()).alias("only_raw"),
            count_if(col("raw").isNull()).alias("only_fact"),
            sum_or_zero(col("count") - 1).alias("surplus_copies"),
        )
    )


def find_orphan_keys(
    facts_df: DataFrame, games_dim: DataFrame, streamers_dim: DataFrame
) -> DataFrame:
    """Find game and streamer foreign keys with no dimension row, with their row and viewer totals.

    Null and empty keys are treated as unset and ignored. Facts are aggregated per key before the
    anti join, so a popular game contributes only one row to it.
    """
    deduped_df = distinct_facts(
        facts_df,
        "snapshot_date",
        "viewer_count",
        col("game_id").alias("games_dim"),
        col("user_id").alias("streamers_dim"),
    )
    measures = ["snapshot_date", "viewer_count"]
    key_columns = ["table_name", "missing_id"]
    fact_keys_df = (
        deduped_df.unpivot(measures, ["games_dim", "streamers_dim"], *key_columns)
        .filter(is_non_empty("missing_id"))
        .groupBy(*key_columns)
        .agg(
            count("*").alias("fact_rows"),
            sum_or_zero("viewer_count").alias("viewers"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
        )
    )
    game_keys_df = games_dim.select(lit("games_dim"), "game_id")
    streamer_keys_df = streamers_dim.select(lit("streamers_dim"), "user_id")
    return fact_keys_df.join(
        game_keys_df.union(streamer_keys_df).toDF(*key_columns),
        key_columns,
        "left_anti",
    )
