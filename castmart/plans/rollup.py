"""Maintain a rollup table per game and day, refreshed incrementally without rescanning history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from castmart.functions import sum_or_zero
from castmart.plans import transform
from castmart.plans.checks import DayCheckResult, check_streams
from castmart.plans.facts import distinct_facts
from castmart.schemas import FLAG, NUMBER, TEXT, schema
from castmart.sources.tables import DayPartitionedTable
from castmart.sources.warehouse import Warehouse

GAME_ROLLUP = schema(
    snapshot_date=NUMBER,
    game_id=TEXT,
    observations=NUMBER,
    streamers=NUMBER,
    viewers=NUMBER,
    refreshed=FLAG,
)


def rollup_table(warehouse: Warehouse) -> DayPartitionedTable:
    """Return the rollup table. ``refreshed`` marks the days that were recomputed from raw rows."""
    path = warehouse.derived_path("game_rollup")
    return DayPartitionedTable(warehouse.spark, path, GAME_ROLLUP, "snapshot_date")


def build_rollup(warehouse: Warehouse, facts: DataFrame | None = None) -> None:
    """Build the rollup for all days in ``facts`` (default: the fact table) after deduplicating."""
    facts = warehouse.streams_fct.read() if facts is None else facts
    deduplicated = distinct_facts(
        facts, "snapshot_date", "game_id", "user_id", "viewer_count"
    )
    rollup_table(warehouse).replace_days(
        _aggregate_by_game_and_day(deduplicated, refreshed=False)
    )


def refresh_rollup(
    warehouse: Warehouse, days: Sequence[str] | None = None
) -> DayCheckResult:
    """Overwrite the rollup partition of each aligned raw day in ``days`` (default: all)."""
    raw = warehouse.raw_streams.read(days)
    check_result = check_streams(raw, days)
    facts = transform.daily_facts(
        transform.deduplicate_streams(
            transform.filter_by_days(raw, check_result.accepted)
        )
    )
    rollup_table(warehouse).replace_days(
        _aggregate_by_game_and_day(facts, refreshed=True)
    )
    return check_result


def _aggregate_by_game_and_day(facts: DataFrame, refreshed: bool) -> DataFrame:
    return facts.groupBy("snapshot_date", "game_id").agg(
        count("*").alias("observations"),
        count_distinct("user_id").alias("streamers"),
        sum_or_zero("viewer_count").alias("viewers"),
        lit(refreshed).alias("refreshed"),
    )
