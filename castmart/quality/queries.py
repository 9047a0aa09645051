"""Data quality audits exposed as named queries that take ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castmart.quality import contents, deliveries, losses, quarantine, reconcile
from castmart.session import new_scratch_path
from castmart.sources.dataset import read_table, read_tables
from castmart.sources.warehouse import RAW_TABLES


def check_day_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshot dates in each day's raw files and flag which days can be loaded."""
    return deliveries.day_alignment(*read_tables(spark, data_dir, *RAW_TABLES))


def find_missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days without files, missing time slots, and snapshots missing one of their two files."""
    return deliveries.missing_snapshots(*read_tables(spark, data_dir, *RAW_TABLES))


def find_truncated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files with far fewer distinct ids than the median for their time slot."""
    return deliveries.detect_truncated_snapshots(
        *read_tables(spark, data_dir, *RAW_TABLES)
    )


def late_file_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with late-arriving files and report what a backfill would change."""
    return deliveries.measure_late_file_impact(
        *read_tables(spark, data_dir, *RAW_TABLES)
    )


def profile_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of each raw stream file to detect dropped columns and missing values."""
    return contents.profile_files(read_table(spark, data_dir, "raw_streams"))


def explain_raw_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streams duplicated within a snapshot, how the duplicates differ and which is kept."""
    return contents.explain_duplicates(read_table(spark, data_dir, "raw_streams"))


def quarantine_bad_stream_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw stream rows into clean and quarantine tables, and return the quarantined rows."""
    raw_streams = read_table(spark, data_dir, "raw_streams")
    _, quarantine_table = quarantine.quarantine_invalid_streams(
        raw_streams, new_scratch_path(spark, "screened")
    )
    return quarantine_table.read().select(
        "arrival",
        "file_name",
        "id",
        "user_id",
        "snapshot_datetime",
        "started_at",
        "reasons",
    )


def audit_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day and start time format, and how many shift when the offset is dropped."""
    return losses.profile_start_time_formats(read_table(spark, data_dir, "raw_streams"))


def find_hidden_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List names and image URLs that never reach a dimension as the day's latest value is null."""
    tables = read_tables(spark, data_dir, *RAW_TABLES, "games_dim", "streamers_dim")
    return losses.find_shadowed_values(*tables)


def reconcile_raw_with_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw layer with the fact table for each snapshot."""
    return reconcile.reconcile(
        *read_tables(spark, data_dir, "raw_streams", "streams_fct")
    )


def find_orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List game and streamer keys that are in the fact table but missing from the dimensions."""
    tables = read_tables(spark, data_dir, "streams_fct", "games_dim", "streamers_dim")
    return reconcile.find_orphan_keys(*tables)
