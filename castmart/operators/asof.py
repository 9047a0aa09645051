"""As-of join: match each row to the latest version of its key at or before the row's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct

from castmart.operators.skew import salted_join


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    spread_by: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add to ``df`` the value columns of ``versions``, which has one row per key and time.

    The added columns are null if the key is null or no version is early enough. Only the distinct
    (key, time) pairs are unioned with the versions, so a window partition holds at most two rows
    per time regardless of skew. The results are joined back with a salted join. ``key_source``
    is an optional cheaper DataFrame that contains all the (key, time) pairs of ``df``.
    """
    lookup_keys = (df if key_source is None else key_source).select(key, time)
    value_cols = [name for name in versions.columns if name not in (key, time)]
    packed = versions.filter(col(key).isNotNull()).select(
        key, time, struct(*value_cols).alias("_v")
    )
    combined = packed.unionByName(lookup_keys.distinct(), allowMissingColumns=True)

    is_lookup = col("_v").isNull()
    fill_window = (
        Window.partitionBy(key)
        .orderBy(time, is_lookup)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_values = (
        combined.withColumn("_latest", last("_v", ignorenulls=True).over(fill_window))
        .filter(is_lookup)
        .select(key, time, "_latest.*")
    )
    return salted_join(df, latest_values, [key, time], spread_by, count_on=lookup_keys)
