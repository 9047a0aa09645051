"""Report entry points, exposed as named queries that take ``(spark, data_dir)``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from castmart.analytics import (
    audience,
    broadcasts,
    games,
    labels,
    networks,
    sketches,
    streamers,
)
from castmart.session import new_scratch_path
from castmart.sources.dataset import database_source, publish, read_facts, read_tables


def game_daily_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each game's daily streamers, viewer hours, and average and peak viewers."""
    return games.daily_audience(
        *read_tables(spark, data_dir, "streams_fct", "games_dim")
    )


def top_games_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most watched games per snapshot, with viewer share and previous rank."""
    return games.top_per_snapshot(
        *read_tables(spark, data_dir, "streams_fct", "games_dim")
    )


def game_weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each game's week-over-week audience change, accounting for missing snapshots."""
    return games.weekly_trends(read_facts(spark, data_dir))


def game_slot_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean, p50, p90 and p99 of stream viewer counts per game and time slot."""
    return games.slot_percentiles(read_facts(spark, data_dir))


def game_audience_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each game's audience is among its top streamers."""
    return games.audience_concentration(read_facts(spark, data_dir))


def audience_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live streams and viewers per snapshot, with churn and a 24-hour moving average."""
    return audience.timeline(read_facts(spark, data_dir))


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break the audience down by language, mature flag, weekday and slot, with every subtotal."""
    return audience.cube(read_facts(spark, data_dir))


def broadcast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate snapshots into one row per broadcast, with its duration, audience and main game."""
    return broadcasts.summarize_broadcasts(read_facts(spark, data_dir))


def broadcast_game_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each broadcast into contiguous single-game segments."""
    return broadcasts.game_segments(read_facts(spark, data_dir))


def game_switch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mid-broadcast switches between games and measure their viewer retention."""
    return broadcasts.switch_flows(read_facts(spark, data_dir))


def streamer_weekly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 most watched streamers per week and language."""
    tables = read_tables(spark, data_dir, "streams_fct", "streamers_dim")
    return streamers.weekly_leaderboard(*tables)


def catalog_streamer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema to a new catalog database and build streamer profiles from it."""
    database = f"castmart_{uuid.uuid4().hex}"
    publish(spark, data_dir, database, new_scratch_path(spark, "database"))
    table_names = "streams_fct", "streamers_dim", "games_dim"
    return streamers.profiles(
        *read_tables(spark, database_source(database), *table_names)
    )


def active_streamers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily and weekly active streamers, split into new, continuing and returning."""
    return streamers.active_daily(read_facts(spark, data_dir))


def streamer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streamer retention for cohorts defined by the week they were first seen."""
    return streamers.retention_cohorts(read_facts(spark, data_dir))


def streamer_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each streamer's longest and current streak of consecutive streaming days."""
    return streamers.streaks(read_facts(spark, data_dir))


def audience_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots where a stream's viewer count far exceeds its streamer's recent baseline."""
    return streamers.audience_spikes(read_facts(spark, data_dir))


def tag_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each tag's weekly streamers, viewer hours and audience share."""
    return labels.tag_weekly_reach(read_facts(spark, data_dir))


def title_keywords_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most distinctive title keywords for each game."""
    return labels.title_keywords(read_facts(spark, data_dir))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of tags that frequently co-occur on broadcasts."""
    return labels.frequent_tag_sets(read_facts(spark, data_dir))


def related_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each game's ten most similar games by Jaccard similarity of their streamer sets."""
    return networks.related_games(read_facts(spark, data_dir))


def game_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group games into communities (connected components) based on high streamer overlap."""
    return networks.game_communities(read_facts(spark, data_dir))


def game_switch_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score games by PageRank in the graph of mid-broadcast switches."""
    return networks.switch_centrality(read_facts(spark, data_dir))


def approx_similar_streamers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five approximate nearest neighbours per streamer, based on games and tags."""
    return networks.similar_streamers(read_facts(spark, data_dir))


def login_handover_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by reused logins."""
    tables = read_tables(spark, data_dir, "raw_streams", "streamers_dim")
    return networks.login_handover_groups(*tables)


def approx_rolling_streamers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each game's distinct streamers over the trailing week from stored sketches."""
    path = new_scratch_path(spark, "streamer-sketches")
    sketch_table = sketches.store_streamer_sketches(read_facts(spark, data_dir), path)
    return sketches.rolling_streamers(sketch_table.read())


def approx_viewer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 of stream viewer counts per language and week."""
    return sketches.viewer_quantiles(read_facts(spark, data_dir))


def approx_frequent_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's most common title words without counting the long tail exactly."""
    return sketches.frequent_title_words(read_facts(spark, data_dir))
