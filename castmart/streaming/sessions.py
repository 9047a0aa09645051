"""Sessionize each streamer's observations across broadcast restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    lit,
    session_window,
    size,
)

from castmart.functions.times import format_day, parse_stamp, from_zoned_timestamp
from castmart.operators.skew import salted_join
from castmart.schemas import NUMBER, TEXT, TIME, schema
from castmart.sources.tables import DayPartitionedTable
from castmart.streaming.job import StreamingJob, is_within_allowed_lateness


class StreamerSessions(StreamingJob):
    """Emit one row per streamer and closed session of observations at most six hours apart.

    A late row within the allowed lateness can merge two sessions. The number of broadcasts per
    account is unbounded, so their IDs are not kept in state. They are counted when a session
    closes, by reading a few columns from the raw day partitions that contain its rows.
    """

    name = "streamer_sessions"
    gap = "6 hours"
    columns = schema(
        user_id=TEXT,
        first_seen=TIME,
        last_seen=TIME,
        snapshots=NUMBER,
        broadcasts=NUMBER,
        peak_viewers=NUMBER,
        day=TEXT,
    )

    def plan(self) -> DataFrame:
        on_time_df = self.timely(self.warehouse.raw_streams, known="user_id")
        return (
            on_time_df.withColumn("seen", from_zoned_timestamp("event_time"))
            .groupBy("user_id", session_window("event_time", self.gap))
            .agg(
                F.min("seen").alias("first_seen"),
                F.max("seen").alias("last_seen"),
                size(collect_set("seen")).alias("snapshots"),
                collect_set("process_date").alias("filed_under"),
                F.max("viewer_count").alias("peak_viewers"),
            )
            .drop("session_window")
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        sessions_df = self._with_broadcasts(batch_df)
        output_df = sessions_df.withColumns(
            {"day": format_day("last_seen"), "batch": lit(batch_id)}
        )
        self._sessions().replace_days(output_df)

    def result(self) -> DataFrame:
        return self._sessions().read().drop("day")

    def _with_broadcasts(self, sessions_df: DataFrame) -> DataFrame:
        days = [
            day
            for (day,) in sessions_df.select(explode("filed_under"))
            .distinct()
            .collect()
        ]
        sessions_df = sessions_df.drop("filed_under")
        on_time_df = self.warehouse.raw_streams.read(days).filter(
            is_within_allowed_lateness()
        )
        observations_df = on_time_df.select(
            "user_id", "id", parse_stamp("snapshot_datetime").alias("seen")
        )
        return (
            salted_join(
                observations_df, sessions_df, ["user_id"], ["id", "seen"], "inner"
            )
            .filter(col("seen").between(col("first_seen"), col("last_seen")))
            .groupBy(*sessions_df.columns)
            .agg(count_distinct("id").alias("broadcasts"))
        )

    def _sessions(self) -> DayPartitionedTable:
        return self.by_day_and_batch(self.output, self.columns, "day")
