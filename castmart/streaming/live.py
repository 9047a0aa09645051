"""Jobs that publish as soon as a snapshot lands: deduplication and sliding-window aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    explode,
    lit,
    make_dt_interval,
)

from castmart.functions.times import (
    SLOT_HOURS,
    format_day,
    slot_hour,
    from_zoned_timestamp,
)
from castmart.plans.days import shift_day
from castmart.plans.facts import viewer_hours
from castmart.schemas import NUMBER, TEXT, TIME, schema
from castmart.sources.tables import DayPartitionedTable
from castmart.streaming.job import StreamingJob, first_landed

_SNAPSHOT_SCHEMA = schema(
    stream_id=TEXT,
    snapshot_datetime=TIME,
    arrival=NUMBER,
    user_id=TEXT,
    game_id=TEXT,
    viewer_count=NUMBER,
    day=TEXT,
)
_AUDIENCE_FIELDS = dict(
    game_id=TEXT,
    observations=NUMBER,
    viewer_hours=NUMBER,
    top_stream_viewers=NUMBER,
    day=TEXT,
)


def deduplicate_by_first_arrival(on_time_df: DataFrame, *columns: str) -> DataFrame:
    """Emit the earliest landed row for each stream and snapshot, immediately and only once.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch. This aggregation picks the
    first, combines duplicates before the shuffle, and in update mode emits a key only in the batch
    where it first appears. The watermark evicts a key once no more duplicates can be accepted.
    """
    return (
        on_time_df.withColumn("batch_time", current_timestamp())
        .groupBy("id", "event_time")
        .agg(
            first_landed(*columns),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select(
            col("id").alias("stream_id"),
            from_zoned_timestamp("event_time").alias("snapshot_datetime"),
            "first.*",
        )
    )


class SnapshotDedupe(StreamingJob):
    """Deduplicate stream snapshots as they land, accepting files up to two days late."""

    name = "snapshot_dedupe"
    output_mode = "update"

    def plan(self) -> DataFrame:
        on_time_df = self.timely(self.warehouse.raw_streams)
        return deduplicate_by_first_arrival(
            on_time_df, "arrival", "user_id", "game_id", "viewer_count"
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        output_df = batch_df.withColumns(
            {"day": format_day("snapshot_datetime"), "batch": lit(batch_id)}
        )
        self._snapshots().replace_days(output_df)

    def result(self) -> DataFrame:
        return self._snapshots().read().drop("day")

    def _snapshots(self) -> DayPartitionedTable:
        return self.by_day_and_batch(self.output, _SNAPSHOT_SCHEMA, "day")


class GameWindows(StreamingJob):
    """Maintain audience metrics per game over 24-hour windows that slide every four hours.

    Each batch writes partial aggregates per game and four-hour slot. Windows for the affected days
    are then recomputed from the slots, so open windows are always up to date and only aggregates,
    not raw rows, are exploded into the six overlapping windows.
    """

    name = "game_windows"
    output_mode = "update"

    def plan(self) -> DataFrame:
        on_time_df = self.timely(self.warehouse.raw_streams, known="id")
        return deduplicate_by_first_arrival(on_time_df, "game_id", "viewer_count")

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        midnight = col("snapshot_datetime").cast("date").cast("timestamp_ntz")
        slot_start = midnight + make_dt_interval(hours=slot_hour("snapshot_datetime"))
        slotted_df = batch_df.withColumns(
            {"slot_start": slot_start, "day": format_day("snapshot_datetime")}
        )
        totals_df = slotted_df.groupBy("day", "slot_start", "game_id").agg(
            count("*").alias("observations"),
            viewer_hours(),
            F.max("viewer_count").alias("top_stream_viewers"),
        )
        self._slots().replace_days(totals_df.withColumn("batch", lit(batch_id)))

        affected_days = [
            day for (day,) in slotted_df.select("day").distinct().collect()
        ]
        window_start_days = {
            shift_day(day, offset) for day in affected_days for offset in (-1, 0)
        }
        days_to_read = window_start_days | {shift_day(day, 1) for day in affected_days}
        windows_df = _aggregate_sliding_windows(self._slots().read(days_to_read))
        self._windows().replace_days(
            windows_df.filter(col("day").isin(window_start_days))
        )

    def result(self) -> DataFrame:
        return self._windows().read().drop("day")

    def _slots(self) -> DayPartitionedTable:
        slot_schema = schema(slot_start=TIME, **_AUDIENCE_FIELDS)
        return self.by_day_and_batch(f"{self.state}/slots", slot_schema, "day")

    def _windows(self) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.spark,
            self.output,
            schema(window_start=TIME, **_AUDIENCE_FIELDS),
            "day",
        )


def _aggregate_sliding_windows(slots_df: DataFrame) -> DataFrame:
    offset_hours = explode(lit(SLOT_HOURS))
    window_start = col("slot_start") - make_dt_interval(hours="hours_in")
    return (
        slots_df.withColumn("hours_in", offset_hours)
        .groupBy(window_start.alias("window_start"), "game_id")
        .agg(
            F.sum("observations").alias("observations"),
            F.sum("viewer_hours").alias("viewer_hours"),
            F.max("top_stream_viewers").alias("top_stream_viewers"),
        )
        .withColumn("day", format_day("window_start"))
    )
