"""Upserts that insert new keys, keep unmatched rows and never overwrite a value with null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from castmart.functions import as_column


def conform_to_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly ``columns``, in order. Raises ``ValueError`` if any are missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"rows lack the target's columns: {', '.join(missing)}")
    return df.select(*columns)


def last_known_values(
    updates: DataFrame, key: str, order_by: Column | str
) -> DataFrame:
    """Return one row per key with each column's last non-null value by ``order_by``."""
    aggregations = [
        max_by(name, when(col(name).isNotNull(), as_column(order_by))).alias(name)
        for name in updates.columns
        if name != key
    ]
    return updates.groupBy(key).agg(*aggregations)


def join_old_and_new(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Full outer join on ``key``, returning it with each side's row as structs ``old`` and ``new``.

    A struct is null where that side has no match. The join is null-safe.
    """
    old = target.select(col(key).alias("old_key"), struct("*").alias("old"))
    new = updates.select(col(key).alias("new_key"), struct("*").alias("new"))
    joined = old.join(new, col("old_key").eqNullSafe(col("new_key")), "full_outer")
    return joined.select(coalesce("old_key", "new_key").alias(key), "old", "new")


def upserted_value(name: str) -> Column:
    """Return a column's new value from ``join_old_and_new``, or its old value if that is null.

    An empty string counts as a value and overwrites the old one.
    """
    return coalesce(col("new")[name], col("old")[name])


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return ``target`` merged with ``updates``, which must have one row per key."""
    joined = join_old_and_new(target, conform_to_columns(updates, target.columns), key)
    return joined.select(*[upserted_value(name).alias(name) for name in target.columns])


def mark_stale(
    updates: DataFrame, target: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Add a ``stale`` flag that marks updates dated before the target row with the same key."""
    target_dates = target.select(col(key).alias("_key"), col(date_col).alias("_day"))
    joined = updates.join(target_dates, col(key).eqNullSafe(col("_key")), "left")
    is_stale = coalesce(col(date_col) < col("_day"), lit(False))
    return joined.select(*updates.columns, is_stale.alias("stale"))


def upsert_days(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    date_col: str,
    keep_newer: bool = False,
) -> DataFrame:
    """Upsert several days of ``updates`` in a single pass, as if applied in ascending date order.

    Updates are aggregated to one row per key before the join, so the target is rewritten once
    regardless of the date range. By default, replaying an old day overwrites newer target values.
    With ``keep_newer``, updates older than their key's target row are ignored.
    """
    updates = conform_to_columns(updates, target.columns)
    if keep_newer:
        updates = (
            mark_stale(updates, target, key, date_col)
            .filter(~col("stale"))
            .drop("stale")
        )
    return upsert(target, last_known_values(updates, key, date_col), key)
