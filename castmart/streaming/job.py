"""Shared base for streaming jobs: file sources, landing-time watermarks and restartable runs.

Lateness is based on when a row *landed*, not on its micro-batch, so results are independent of
batch boundaries and restarts. The source must deliver files in landing order, with all files of
one landing time in the same batch; ``run_available`` guarantees this for a backlog.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, make_dt_interval, min_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructField, StructType

from castmart.functions.times import (
    SECONDS_PER_HOUR,
    to_zoned_timestamp,
    parse_stamp,
    time_literal,
)
from castmart.schemas import NUMBER, TEXT, schema
from castmart.session import settings
from castmart.sources.tables import DayPartitionedTable, VersionedTable
from castmart.sources.warehouse import Warehouse
from castmart.streaming.backlog import BatchLimit, landed_after, split_backlog

log = logging.getLogger(__name__)

# Maximum allowed delay between a row's snapshot timestamp and its landing time.
LATENESS_HOURS = 48
END_OF_TIME = datetime(9000, 1, 1)


def is_within_allowed_lateness() -> Column:
    """True for a raw row that landed at most 48 hours after its snapshot timestamp."""
    allowed_lateness = make_dt_interval(hours=lit(LATENESS_HOURS))
    return col("landed_at") <= parse_stamp("snapshot_datetime") + allowed_lateness


def first_landed(*columns: str) -> Column:
    """Aggregate to the ``columns`` of the earliest landed row, breaking ties by lowest arrival."""
    return min_by(struct(*columns), struct("landed_at", "arrival")).alias("first")


@dataclass(frozen=True)
class StreamingJobReport:
    """Metrics for one job run, including the peak and final number of keys in state.

    ``too_late`` counts rows that exceeded the allowed lateness. ``behind_the_clock`` counts rows
    dropped by the watermark. It is 0 unless files were delivered out of landing order, or after
    the clock was advanced past them.
    """

    batches: int
    too_late: int
    behind_the_clock: int
    keys_in_state: int
    most_keys_in_state: int

    @classmethod
    def of(cls, batches: Sequence[StreamingQueryProgress]) -> StreamingJobReport:
        """Aggregate a run's progress reports, which must be in batch order."""
        state_sizes = [
            sum(op.numRowsTotal + op.numRowsRemoved for op in batch.stateOperators)
            for batch in batches
        ]
        return cls(
            len(batches),
            sum(
                row.too_late
                for batch in batches
                for row in batch.observedMetrics.values()
            ),
            sum(
                op.numRowsDroppedByWatermark
                for batch in batches
                for op in batch.stateOperators
            ),
            sum(op.numRowsTotal for last in batches[-1:] for op in last.stateOperators),
            max(state_sizes, default=0),
        )


class StreamingJob(ABC):
    """A streaming query over a warehouse's raw layer, with its own checkpoint and output.

    Subclasses define the query in ``plan`` and write each micro-batch in ``publish``. Spark may
    replay a batch after a failure, so ``publish`` must be idempotent: overwrite, not append.
    """

    name: str
    follows = ("raw_streams",)
    output_mode = "append"
    # Memory limits the batch size: a batch's keys are held in state and its output is cached.
    rows_per_batch: int | None = 5_000_000

    def __init__(
        self,
        warehouse: Warehouse,
        partitions: int | None = None,
        limit: BatchLimit = BatchLimit(),
    ):
        """Configure the job. The number of state ``partitions`` is fixed by the first run.

        It defaults to ``spark.sql.shuffle.partitions`` if set, otherwise to one per core.
        ``limit`` caps the batch size when processing a backlog.
        """
        self.warehouse = warehouse
        self.spark = warehouse.spark
        configured = self.spark.conf.get("spark.sql.shuffle.partitions", None)
        self.partitions = (
            partitions or configured or self.spark.sparkContext.defaultParallelism
        )
        self.state = warehouse.state_path(self.name)
        self.output = warehouse.derived_path(self.name)
        self.limit = (
            replace(limit, rows=self.rows_per_batch) if limit.rows is None else limit
        )
        self._visible: Mapping[str, str] = {}

    @abstractmethod
    def plan(self) -> DataFrame:
        """Build the streaming DataFrame."""

    @abstractmethod
    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of query output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return all output published so far."""

    def start(self, flush: bool = True, **trigger: object) -> StreamingQuery:
        """Start or resume the query, for example with ``processingTime="5 minutes"``.

        With ``flush``, a no-data micro-batch publishes finalized rows and evicts their state as
        soon as the watermark advances. Otherwise that work waits for the next files. Each batch
        reads all new files, so process any backlog with ``run_available`` first.
        """
        writer = (
            self.plan()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.on_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.state}/checkpoint")
        conf_overrides = {
            "spark.sql.shuffle.partitions": str(self.partitions),
            "spark.sql.streaming.noDataMicroBatches.enabled": str(flush),
        }
        with settings(self.spark, conf_overrides):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def run_available(self, flush: bool = True) -> StreamingJobReport:
        """Resume, process the files that have landed since the last run, and stop.

        Spark's per-trigger limits use modification time and may split files that landed together,
        so a backlog is exposed to the query in batches aligned to landing times. The checkpoint is
        the source of truth for processed files; the cursor only avoids replanning those batches.
        """
        cursor = VersionedTable(
            self.spark, f"{self.state}/cursor", schema(landed=NUMBER)
        )
        tables = {name: self.warehouse.table(name) for name in self.follows}
        backlog = {name: table.whole([]).read() for name, table in tables.items()}
        if cursor_row := cursor.read().first():
            backlog = {
                name: landed_after(df, cursor_row.landed)
                for name, df in backlog.items()
            }

        progress = []
        batches = split_backlog(backlog, self.limit)
        for batch in batches:
            if batch is batches[-1]:
                progress += self.run_batch(flush)
            else:
                path_globs = {
                    table.path: batch.folders(name) for name, table in tables.items()
                }
                progress += self.run_batch(False, path_globs)
            last_landed = lit(batch.last).alias("landed")
            cursor.replace(self.spark.range(1, numPartitions=1).select(last_landed))
            cursor.retire_own_versions(keep=0)
        return self.report(progress if batches else self.run_batch(flush))

    def run_batch(
        self, flush: bool, path_globs: Mapping[str, str] | None = None
    ) -> list[StreamingQueryProgress]:
        """Resume, process all new files at once, and stop. ``path_globs`` filters each table."""
        self._visible = path_globs or {}
        try:
            query = self.start(flush, availableNow=True)
        finally:
            self._visible = {}
        try:
            query.awaitTermination()
            return list(
                {
                    progress.batchId: progress for progress in query.recentProgress
                }.values()
            )
        finally:
            query.stop()

    def report(self, progress: Sequence[StreamingQueryProgress]) -> StreamingJobReport:
        """Aggregate and log the batch metrics of a run."""
        report = StreamingJobReport.of(progress)
        dropped_rows = report.too_late or report.behind_the_clock
        log.log(
            logging.WARNING if dropped_rows else logging.INFO,
            "%s: %s",
            self.name,
            report,
        )
        return report

    def advance_clock(self, to: datetime = END_OF_TIME) -> None:
        """Write a heartbeat declaring that no more data will land before ``to``.

        The default marks the end of the stream. The next run then publishes any output that was
        only waiting for the watermark to advance.
        """
        heartbeat_df = self.spark.range(1, numPartitions=1).select(
            time_literal(to).alias("landed_at")
        )
        heartbeat_df.write.mode("append").parquet(f"{self.state}/clock")

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Cache and publish the batch, so repeated reads do not rerun the stateful operators.

        Spark disables adaptive query execution for stateful queries. ``publish`` is plain batch
        processing, so the session's setting is restored there to balance task and file sizes.
        """
        aqe_key = "spark.sql.adaptive.enabled"
        batch_df.persist()
        try:
            if batch_df.count():
                with settings(
                    batch_df.sparkSession, {aqe_key: self.spark.conf.get(aqe_key)}
                ):
                    self.publish(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    def feed(self, table: DayPartitionedTable) -> DataFrame:
        """Read a raw table as a stream of its new files."""
        # Declaring every partition column lets a query start on a directory that is still empty.
        read_schema = StructType(
            [*table.schema, *[StructField(name, TEXT) for name in table.parts]]
        )
        # By default Spark would skip files that are a week older than the newest it has seen.
        reader = self.spark.readStream.options(basePath=table.path, maxFileAge="36500d")
        path = (
            f"{table.path}/{self._visible[table.path]}" if self._visible else table.path
        )
        return reader.schema(read_schema).parquet(path).select(*table.schema.names)

    def timely(
        self,
        table: DayPartitionedTable,
        known: str | None = None,
        event_time: Column | None = None,
        in_time: Column | None = None,
    ) -> DataFrame:
        """Stream the rows within the allowed lateness, with a watermark on ``event_time``.

        Event time defaults to the snapshot timestamp. With an event-time watermark alone, one
        future-dated row could advance it and cause on-time rows to be dropped. Landing time
        therefore gets its own watermark with a 48-hour delay, and Spark uses the lower of the two.

        Rows with a null in the column named by ``known`` are dropped. Filter here rather than
        downstream, or predicate pushdown will also remove the heartbeats and stall the watermark.
        """
        event_time = (
            parse_stamp("snapshot_datetime") if event_time is None else event_time
        )
        in_time = is_within_allowed_lateness() if in_time is None else in_time
        source_df = self.feed(table)
        manual_clock = self.spark.readStream.schema("landed_at timestamp_ntz")
        # A manual heartbeat would advance the watermark past the backlog that is still unread.
        clock_glob = "*.none" if self._visible else "*.parquet"
        manual_clock = manual_clock.parquet(f"{self.state}/clock/{clock_glob}")

        metric_name = f"lateness of {table.path}"
        events_df = (
            source_df.withColumns(
                {"event_time": to_zoned_timestamp(event_time), "in_time": in_time}
            )
            .observe(metric_name, count_if(~col("in_time")).alias("too_late"))
            .filter("in_time")
        )
        if known:
            events_df = events_df.filter(col(known).isNotNull())
        events_df = events_df.unionByName(
            _build_heartbeats(manual_clock), allowMissingColumns=True
        )
        heartbeats_df = _build_heartbeats(
            source_df.select("landed_at").union(manual_clock)
        )
        combined_df = events_df.withWatermark("event_time", "0 seconds").unionByName(
            heartbeats_df.withWatermark(
                "event_time", f"{LATENESS_HOURS * SECONDS_PER_HOUR + 1} seconds"
            ),
            allowMissingColumns=True,
        )
        # Event-time filters are never pushed below a watermark, so heartbeats still advance it.
        return combined_df.filter(~col("event_time").eqNullSafe(col("tick"))).drop(
            "tick"
        )

    def by_day_and_batch(
        self, path: str, schema: StructType, day_col: str
    ) -> DayPartitionedTable:
        """Return a table partitioned by day and batch, so a retried batch overwrites only itself.

        Written rows must have a ``batch`` column.
        """
        return DayPartitionedTable(self.spark, path, schema, day_col, parts=("batch",))


def _build_heartbeats(landings_df: DataFrame) -> DataFrame:
    landed_at = to_zoned_timestamp("landed_at")
    return landings_df.select(landed_at.alias("event_time"), landed_at.alias("tick"))
