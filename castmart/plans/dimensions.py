"""Preview pending changes to the current-state dimensions and build their SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from castmart.functions import is_distinct_from
from castmart.operators.upsert import (
    last_known_values,
    mark_stale,
    join_old_and_new,
    upserted_value,
)
from castmart.plans.load import Dimension
from castmart.plans.transform import to_dimension_updates
from castmart.sources.tables import VersionedTable
from castmart.sources.warehouse import Warehouse


def preview_game_changes(games_dim: DataFrame, daily_games: DataFrame) -> DataFrame:
    """Return each game's old and new values for an upsert of ``daily_games``, without writing.

    ``action`` is insert, absent (no daily rows), update or same. ``moves_back`` flags records
    that the upsert would overwrite with data from an older day.
    """
    updates = last_known_values(
        to_dimension_updates(daily_games), "game_id", "last_updated_date"
    )
    new_name = upserted_value("name")
    new_box_art_url = upserted_value("box_art_url")
    action = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "absent")
        .when(
            is_distinct_from("old.name", new_name)
            | is_distinct_from("old.box_art_url", new_box_art_url),
            "update",
        )
        .otherwise("same")
    )
    is_older = col("new.last_updated_date") < col("old.last_updated_date")
    return join_old_and_new(games_dim, updates, "game_id").select(
        "game_id",
        action.alias("action"),
        col("old.name").alias("old_name"),
        new_name.alias("new_name"),
        col("old.box_art_url").alias("old_box_art_url"),
        new_box_art_url.alias("new_box_art_url"),
        coalesce(is_older, lit(False)).alias("moves_back"),
    )


def with_ignored_days(
    dim_after: DataFrame, dim_before: DataFrame, daily_df: DataFrame, key: str
) -> DataFrame:
    """Add to ``dim_after`` the number of stale daily rows that a guarded upsert skipped per key."""
    flagged_updates = mark_stale(
        to_dimension_updates(daily_df), dim_before, key, "last_updated_date"
    )
    stale_counts = (
        flagged_updates.filter("stale").groupBy(col(key).alias("_key")).count()
    )
    joined = dim_after.join(stale_counts, col(key).eqNullSafe(col("_key")), "left")
    return joined.select(
        *dim_after.columns, coalesce("count", lit(0)).alias("ignored_days")
    )


def build_history(daily_df: DataFrame, key: str) -> DataFrame:
    """Build SCD Type 2 history from a daily table: numbered versions with validity ranges per key.

    As in the dimension, a null never overwrites a non-null value. Each key has one row per day,
    so window size is bounded by the number of days. Null keys are excluded.
    """
    value_cols = [
        name for name in daily_df.columns if name not in (key, "snapshot_date")
    ]
    key_window = Window.partitionBy(key).orderBy("valid_from")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_filled = [
        last(name, ignorenulls=True).over(running_window).alias(name)
        for name in value_cols
    ]
    states = (
        daily_df.filter(col(key).isNotNull())
        .withColumnRenamed("snapshot_date", "valid_from")
        .withColumn("state", struct(*forward_filled))
    )
    changes = states.withColumn(
        "changed", is_distinct_from("state", lag("state").over(key_window))
    )
    return changes.filter("changed").select(
        key,
        row_number().over(key_window).alias("version"),
        "state.*",
        "valid_from",
        lead("valid_from").over(key_window).alias("valid_to"),
    )


def write_history(
    warehouse: Warehouse, dimension: Dimension, daily_df: DataFrame | None = None
) -> DataFrame:
    """Write the history of ``daily_df`` (default: the whole daily table) and read it back."""
    history = build_history(
        warehouse.read(dimension.daily) if daily_df is None else daily_df, dimension.key
    )
    path = warehouse.derived_path(f"{dimension.table}_history")
    table = VersionedTable(warehouse.spark, path, history.schema)
    table.replace(history)
    return table.read()
