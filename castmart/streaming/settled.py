"""Jobs that publish a row only after late data can no longer change it, and never update it.

Each job keeps one aggregate per key or snapshot in Spark's state store. In append mode the
watermark finalizes all keys of a snapshot or day in the same batch, and snapshots in time order,
so downstream steps are plain batch processing on complete data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    lag,
    lit,
    make_dt_interval,
    max_by,
    stack,
    struct,
    unix_seconds,
)

from castmart.functions import is_distinct_from
from castmart.functions.times import (
    SECONDS_PER_DAY,
    format_day,
    from_epoch_seconds,
    scheduled_load_time,
    parse_day,
    from_zoned_timestamp,
)
from castmart.operators.skew import salted_join
from castmart.plans.checks import check_alignment, collect_stamp_days
from castmart.plans.days import shift_day
from castmart.plans.facts import broadcast_window
from castmart.plans.transform import filter_by_days, recency
from castmart.schemas import FLAG, NUMBER, TEXT, TIME, schema
from castmart.sources.tables import DayPartitionedTable
from castmart.sources.warehouse import RAW_TABLES
from castmart.streaming.job import StreamingJob, first_landed

# Rows buffered until their snapshot is complete. ``second`` is the snapshot timestamp in epoch
# seconds, and the partition column ``shelf`` is its epoch day. The special ``_COMPLETE`` partition
# instead lists the snapshots that each batch finalized.
_BUFFERED_FIELDS = dict(
    is_game=FLAG,
    id=TEXT,
    game_id=TEXT,
    viewer_count=NUMBER,
    name=TEXT,
    landed_at=TIME,
    arrival=NUMBER,
)
_PENDING_SCHEMA = schema(**_BUFFERED_FIELDS, second=NUMBER, shelf=TEXT)
_COMPLETE = "complete"


class DailyGamesClose(StreamingJob):
    """Publish each day's games once, when the day closes two days after its start.

    Rows that land later are ignored. A day that fails the alignment check is logged and skipped.
    """

    name = "daily_games_close"
    follows = ("raw_games",)
    columns = schema(
        game_id=TEXT,
        name=TEXT,
        box_art_url=TEXT,
        snapshot_date=TEXT,
        snapshot_datetime=TEXT,
    )

    def plan(self) -> DataFrame:
        on_time_df = self.timely(
            self.warehouse.raw_games,
            event_time=parse_day("process_date").cast("timestamp_ntz"),
            in_time=col("landed_at") < scheduled_load_time("process_date"),
        )
        row = struct("process_date", "name", "box_art_url", "snapshot_datetime")
        latest = max_by(row, recency())
        return (
            on_time_df.groupBy("id", "event_time")
            .agg(latest.alias("row"))
            .select("id", "row.*")
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        aligned_df = filter_by_days(
            batch_df, check_alignment("games", collect_stamp_days(batch_df)).accepted
        )
        column_renames = {"id": "game_id", "process_date": "snapshot_date"}
        self._days().replace_days(aligned_df.withColumnsRenamed(column_renames))

    def result(self) -> DataFrame:
        return self._days().read()

    def _days(self) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.spark, self.output, self.columns, "snapshot_date"
        )


class MatchGames(StreamingJob):
    """Join each stream row to its snapshot's game row, regardless of which source lands first.

    A snapshot is joined once it is complete in both sources. The state store holds one key per
    open snapshot, while the rows are buffered in a day-partitioned table. Each row is written once
    and read when needed for the join, whereas rows in state are reloaded and scanned by every
    batch. The buffer table is stored next to the checkpoint; its published days are never read
    again and may be expired.
    """

    name = "match_games"
    follows = RAW_TABLES
    columns = schema(
        stream_id=TEXT,
        snapshot_datetime=TIME,
        game_id=TEXT,
        viewer_count=NUMBER,
        matched=FLAG,
        game_name=TEXT,
        day=TEXT,
    )

    def plan(self) -> DataFrame:
        games_df = self.timely(self.warehouse.raw_games, known="id")
        streams_df = self.timely(self.warehouse.raw_streams, known="id")
        combined_df = games_df.withColumn("is_game", lit(True)).unionByName(
            streams_df.withColumn("is_game", lit(False)), allowMissingColumns=True
        )
        completed_df = (
            combined_df.groupBy("event_time")
            .count()
            .withColumn("shelf", lit(_COMPLETE))
        )
        event_seconds = unix_seconds("event_time")
        pending_df = combined_df.withColumn(
            "shelf", floor(event_seconds / SECONDS_PER_DAY).cast("string")
        )
        buffered_df = pending_df.unionByName(completed_df, allowMissingColumns=True)
        return buffered_df.select(
            *_BUFFERED_FIELDS, event_seconds.alias("second"), "shelf", "count"
        )

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish the batch without caching it, since ``publish`` reads it exactly once."""
        self.publish(batch_df, batch_id)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        buffer_table = self.by_day_and_batch(
            f"{self.state}/waiting", _PENDING_SCHEMA, "shelf"
        )
        buffer_table.replace_days(
            batch_df.withColumn("batch", lit(batch_id)), by_day=True
        )
        if not buffer_table.holds(_COMPLETE, batch_id):
            return
        completed_df = buffer_table.with_columns(batch=NUMBER).read([_COMPLETE])
        # This collects only one row per snapshot.
        ready_timestamps = [
            row.second
            for row in completed_df.filter(col("batch") == batch_id).collect()
        ]
        ready_df = buffer_table.read(
            {ts // SECONDS_PER_DAY for ts in ready_timestamps}
        ).filter(col("second").isin(ready_timestamps))

        def deduplicate(df: DataFrame, *columns: str) -> DataFrame:
            earliest_df = df.groupBy("id", "second").agg(first_landed(*columns))
            return earliest_df.select("id", "second", "first.*")

        join_keys = ["game_id", "second"]
        observations_df = ready_df.filter(~col("is_game"))
        games_df = deduplicate(ready_df.filter("is_game"), "name", "is_game").toDF(
            *join_keys, "game_name", "matched"
        )
        streams_df = deduplicate(observations_df, "game_id", "viewer_count")
        joined_df = salted_join(
            streams_df, games_df, join_keys, ["id"], count_on=observations_df
        )
        self._matches().replace_days(
            joined_df.withColumnRenamed("id", "stream_id")
            .fillna({"matched": False})
            .withColumn("snapshot_datetime", from_epoch_seconds("second"))
            .withColumns(
                {"day": format_day("snapshot_datetime"), "batch": lit(batch_id)}
            )
        )

    def result(self) -> DataFrame:
        return self._matches().read().drop("day")

    def _matches(self) -> DayPartitionedTable:
        return self.by_day_and_batch(self.output, self.columns, "day")


class BroadcastChanges(StreamingJob):
    """Emit a change feed for the game, title and language of each broadcast.

    Each row is compared with its broadcast's previous row by snapshot timestamp, if that row is at
    most two days older. Finalized rows are partitioned by day, and a batch reads only the
    partitions within that lookback window.
    """

    name = "broadcast_changes"
    watched = ("game_id", "title", "language")
    reach_days = 2
    columns = schema(
        stream_id=TEXT,
        snapshot_datetime=TIME,
        changed_column=TEXT,
        old_value=TEXT,
        new_value=TEXT,
        day=TEXT,
    )

    def plan(self) -> DataFrame:
        on_time_df = self.timely(self.warehouse.raw_streams, known="id")
        deduped_df = on_time_df.groupBy("id", "event_time").agg(
            first_landed(*self.watched)
        )
        snapshot_time = from_zoned_timestamp("event_time").alias("snapshot_datetime")
        return deduped_df.select(col("id").alias("stream_id"), snapshot_time, "first.*")

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        finalized_df = batch_df.withColumns(
            {"day": format_day("snapshot_datetime"), "batch": lit(batch_id)}
        )
        history_table = self.by_day_and_batch(
            f"{self.state}/settled", finalized_df.drop("batch").schema, "day"
        )
        history_table.replace_days(finalized_df)

        affected_days = [
            day for (day,) in finalized_df.select("day").distinct().collect()
        ]
        days_to_read = {
            shift_day(day, -offset)
            for day in affected_days
            for offset in range(self.reach_days + 1)
        }
        previous = lag(struct("snapshot_datetime", *self.watched)).over(
            broadcast_window()
        )
        gap = col("snapshot_datetime") - col("previous.snapshot_datetime")
        stack_args = [
            arg
            for name in self.watched
            for arg in (lit(name), f"previous.{name}", name)
        ]
        unpivot_expr = stack(lit(len(self.watched)), *stack_args)
        self._changes().replace_days(
            history_table.with_columns(batch=NUMBER)
            .read(days_to_read)
            .withColumn("previous", previous)
            .filter(
                (col("batch") == batch_id)
                & (gap <= make_dt_interval(lit(self.reach_days)))
            )
            .select("*", unpivot_expr.alias("changed_column", "old_value", "new_value"))
            .filter(is_distinct_from("old_value", "new_value"))
        )

    def result(self) -> DataFrame:
        return self._changes().read().drop("day")

    def _changes(self) -> DayPartitionedTable:
        return self.by_day_and_batch(self.output, self.columns, "day")
