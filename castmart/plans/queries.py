"""Expose the load jobs as named queries that take ``(spark, data_dir)``.

Each query runs its job on a scratch copy of the tables in ``data_dir`` and returns the result
read back from storage, giving a dry run that leaves the source data unchanged. The default days
are examples for callers to override.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from castmart import schemas
from castmart.functions import sum_or_zero
from castmart.functions.text import with_tags_as_text
from castmart.functions.times import extract_file_stamp
from castmart.plans import (
    checks,
    dimensions,
    erasure,
    landing,
    maintenance,
    orphans,
    requests,
    rollup,
    stages,
    transform,
)
from castmart.session import materialize, new_scratch_path, run_concurrently
from castmart.sources.dataset import (
    read_extract,
    read_extracts,
    read_table,
    read_tables,
    create_scratch_warehouse,
)
from castmart.sources.tables import copy_into
from castmart.sources.warehouse import DAILY_TABLES, RAW_TABLES, STAR_TABLES, Warehouse

log = logging.getLogger(__name__)


def land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp each finished extractor run and land its games and streams in the raw layer."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    landing.land_runs(warehouse, *read_extracts(spark, data_dir))

    def read_landed(entity: str, label_col: str, viewers: Column) -> DataFrame:
        return warehouse.read(f"raw_{entity}").select(
            lit(entity).alias("entity"),
            *("arrival", "snapshot_datetime", "process_date", "id"),
            col(label_col).alias("label"),
            viewers.cast("long").alias("viewer_count"),
        )

    games = read_landed("games", "name", lit(None))
    return games.unionByName(read_landed("streams", "title", col("viewer_count")))


def sample_ingest(spark: SparkSession, data_dir: str, one_in: int = 10) -> DataFrame:
    """Land all rows for a deterministic sample of streamers, for development."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    extract_runs = read_table(spark, data_dir, "extract_runs")
    streams = read_extract(spark, data_dir, "extract_streams")
    landing.land_runs(warehouse, extract_runs, None, streams, sample_one_in=one_in)
    landed_streams = warehouse.raw_streams.with_columns(run_id=schemas.NUMBER).read()
    return landed_streams.select(
        "arrival",
        "run_id",
        "id",
        "user_id",
        "game_id",
        "viewer_count",
        "snapshot_datetime",
    )


def run_load_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five load stages in sequence and report each table's daily totals after each."""
    warehouse = create_scratch_warehouse(spark, data_dir, *RAW_TABLES, *STAR_TABLES)
    stage_totals = []
    for stage_number, stage in enumerate(stages.STAGES, start=1):
        stages.run_stage(warehouse, stage)
        table_totals = [
            _aggregate_daily_totals(warehouse, name)
            for name in (*DAILY_TABLES, *STAR_TABLES)
        ]
        totals = reduce(DataFrame.union, table_totals)
        stage_totals.append(
            materialize(totals.select(lit(stage_number).alias("stage"), "*"))
        )
    return reduce(DataFrame.union, stage_totals)


def plan_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days covered by each load request and whether their raw data was available."""
    return requests.plan_requests(
        *read_tables(spark, data_dir, "load_requests", *RAW_TABLES)
    )


def replay_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the games dimension by replaying a log of scheduled runs and backfills."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_games", "games_dim")
    return requests.replay_requests(
        warehouse, read_table(spark, data_dir, "load_requests")
    )


def preview_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show old and new values of a pending games upsert side by side, without writing it."""
    raw_games, games_dim = read_tables(spark, data_dir, "raw_games", "games_dim")
    valid_games = transform.filter_by_days(
        raw_games, checks.check_games(raw_games).accepted
    )
    return dimensions.preview_game_changes(
        games_dim, transform.daily_games(valid_games)
    )


def merge_missing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving and unloaded snapshots into the fact table, adding only missing rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_streams", "streams_fct")
    return maintenance.merge_missing_facts(warehouse)


def repair_doubled_fact_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and deduplicate the fact table days that were appended more than once."""
    return maintenance.repair_duplicated_days(
        create_scratch_warehouse(spark, data_dir, "streams_fct")
    )


def refresh_game_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily game rollup, then recompute only the days present in the raw layer."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_streams")
    rollup.build_rollup(warehouse, read_table(spark, data_dir, "streams_fct"))
    rollup.refresh_rollup(warehouse)
    return rollup.rollup_table(warehouse).read()


def _aggregate_daily_totals(warehouse: Warehouse, table_name: str) -> DataFrame:
    df = warehouse.read(table_name).withColumnRenamed(
        "last_updated_date", "snapshot_date"
    )
    viewers = col("viewer_count") if "viewer_count" in df.columns else lit(0)
    day = col("snapshot_date").cast("string").alias("row_day")
    by_day = df.groupBy(lit(table_name).alias("table_name"), day)
    return by_day.agg(
        count("*").alias("row_count"), sum_or_zero(viewers).alias("viewers")
    )
