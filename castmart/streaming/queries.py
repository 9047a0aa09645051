"""The streaming jobs exposed as named queries that take ``(spark, data_dir)``.

Each query replays the raw tables in ``data_dir`` through its job in a scratch warehouse, stopping
and restarting between batches, and returns all output that the job published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castmart.sources.dataset import create_scratch_warehouse
from castmart.sources.warehouse import STAR_TABLES
from castmart.streaming.backlog import BatchLimit
from castmart.streaming.incremental import IncrementalLoad
from castmart.streaming.job import StreamingJob
from castmart.streaming.live import GameWindows, SnapshotDedupe
from castmart.streaming.replay import replay
from castmart.streaming.sessions import StreamerSessions
from castmart.streaming.settled import BroadcastChanges, DailyGamesClose, MatchGames

# Every batch requires a restart, so use a long time span; the row limit still caps batch size.
_BATCH_LIMIT = BatchLimit(hours=12 * 24)


def incremental_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load new files into the star schema, handling late files and restarts."""
    return _replay_job(IncrementalLoad, spark, data_dir, *STAR_TABLES)


def streaming_snapshot_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stream snapshots as they land, accepting files up to two days late."""
    return _replay_job(SnapshotDedupe, spark, data_dir)


def streaming_game_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each game's audience metrics over sliding 24-hour windows as snapshots land."""
    return _replay_job(GameWindows, spark, data_dir)


def streaming_daily_games_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each day's games once, when the day closes two days after its start."""
    return _replay_job(DailyGamesClose, spark, data_dir)


def streaming_match_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stream row to its snapshot's game row while both sources land independently."""
    return _replay_job(MatchGames, spark, data_dir)


def streaming_streamer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each streamer's observations across broadcast restarts."""
    return _replay_job(StreamerSessions, spark, data_dir)


def streaming_broadcast_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed for game, title and language from incoming snapshots."""
    return _replay_job(BroadcastChanges, spark, data_dir)


def _replay_job(
    job_cls: type[StreamingJob], spark: SparkSession, data_dir: str, *table_names: str
) -> DataFrame:
    job = job_cls(
        create_scratch_warehouse(spark, data_dir, *table_names), limit=_BATCH_LIMIT
    )
    replay(job, data_dir)
    return job.result()
