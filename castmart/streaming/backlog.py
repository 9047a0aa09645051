"""Split a backlog of raw rows into bounded batches, grouped and ordered by landing time."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct, timestamp_micros

from castmart.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
)


@dataclass(frozen=True)
class BatchLimit:
    """Maximum landing time span and row count per batch.

    Rows with the same landing time are never split across batches. If ``rows`` is not set, the
    job uses its own ``rows_per_batch``.
    """

    hours: int = 24
    rows: int | None = None


@dataclass
class Batch:
    """A landing time range (``first`` to ``last``, in microseconds) and its source partitions."""

    first: int
    last: int = 0
    rows: int = 0
    places: set[Row] = field(default_factory=set)

    def days(self, table_name: str) -> list[str]:
        """List the table's day partitions that contain rows in this batch."""
        return sorted({day for name, day, _ in self.places if name == table_name})

    def folders(self, table_name: str) -> str:
        """Build a glob for the table's snapshot folders in this batch; it may match nothing."""
        table_partitions = sorted(p[1:] for p in self.places if p[0] == table_name) or [
            ("none", "none")
        ]
        return (
            "{"
            + ",".join(
                f"process_date={day}/snapshot={stamp}"
                for day, stamp in table_partitions
            )
            + "}"
        )


def landed_after(raw_df: DataFrame, cutoff_micros: int) -> DataFrame:
    """Filter a raw file scan to rows that landed after ``cutoff_micros``.

    A file's modification time is never earlier than its landing time, so older files are skipped
    without being opened. A one-day margin allows for clock skew.
    """
    modified_at = col("_metadata.file_modification_time")
    recent_df = raw_df.filter(
        modified_at
        > timestamp_micros(lit(cutoff_micros - SECONDS_PER_DAY * MICROS_PER_SECOND))
    )
    return recent_df.filter(epoch_micros("landed_at") > cutoff_micros)


def split_backlog(tables: Mapping[str, DataFrame], limit: BatchLimit) -> list[Batch]:
    """Split raw tables into batches. Collects one row per landing time (only a few per day)."""

    def count_by_partition(name: str) -> DataFrame:
        snapshot = col("snapshot") if "snapshot" in tables[name].columns else lit("")
        partition_key = struct(lit(name), "process_date", snapshot).alias("place")
        counts_df = tables[name].groupBy("landed_at", partition_key).count()
        return counts_df.select(
            epoch_micros("landed_at").alias("landed"), "place", "count"
        )

    landings = reduce(DataFrame.union, map(count_by_partition, tables)).groupBy(
        "landed"
    )
    landings = landings.agg(F.sum("count"), collect_set("place"))
    batches: list[Batch] = []
    for landed_micros, row_count, partitions in sorted(landings.collect()):
        within_row_limit = batches and (
            limit.rows is None or batches[-1].rows + row_count <= limit.rows
        )
        if (
            not within_row_limit
            or landed_micros - batches[-1].first
            >= limit.hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
        ):
            batches.append(Batch(first=landed_micros))
        batch = batches[-1]
        batch.last, batch.rows = landed_micros, batch.rows + row_count
        batch.places.update(partitions)
    return batches
