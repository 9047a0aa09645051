"""Date range generation, and windows over time series with one row per point in time."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    date_from_unix_date,
    explode,
    lit,
    sequence,
    transform,
    unix_date,
)


def explode_dates(start: Column | str, end: Column | str, step_days: int = 1) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive, or none if either is null."""
    return explode(dates_between(start, end, step_days))


def dates_between(start: Column | str, end: Column | str, step_days: int = 1) -> Column:
    """Return an array of the dates from ``start`` to ``end`` inclusive. Reversed bounds fail."""
    epoch_days = sequence(unix_date(start), unix_date(end), lit(step_days))
    return transform(epoch_days, lambda epoch_day: date_from_unix_date(epoch_day))


def global_time_window(time_col: Column | str) -> WindowSpec:
    """Return an unpartitioned window for aggregates with one row per snapshot, day or week.

    Such a table grows by about 2,200 rows a year regardless of data volume, so one task is enough.
    Do not use this on tables that grow with the number of streamers or games.
    """
    return Window.orderBy(time_col)
