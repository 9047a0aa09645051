"""Incrementally load the three star tables from new files, including late or out-of-order ones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from castmart.functions.times import is_malformed_start
from castmart.plans import daily, load
from castmart.plans.export import star_rows
from castmart.plans.transform import is_date_mismatch
from castmart.quality.quarantine import with_failure_reasons
from castmart.schemas import TEXT, schema
from castmart.session import run_concurrently
from castmart.sources.tables import DayPartitionedTable, VersionedTable
from castmart.sources.warehouse import RAW_TABLES
from castmart.streaming.job import StreamingJob


class IncrementalLoad(StreamingJob):
    """Load new raw games and streams files, quarantining date-mismatched and malformed rows.

    A micro-batch only identifies which days have changed. The daily rows and facts for those days
    are rebuilt from all their raw rows and overwritten, so replaying a batch is idempotent.

    Dimensions cannot simply be upserted per batch: a row superseded by a later file would leave
    stale values behind. Instead, each is rebuilt from a checkpoint covering all but the latest
    ``open_days`` days, which avoids reading the full daily history. Only a late file for an older
    day forces the checkpoint to be recomputed from the baseline, the dimension as it was when this
    job first ran. The job must be the only writer of the star tables. A run writes one version per
    batch and retains ``spare_versions`` before the current one for in-flight readers.
    """

    name = "incremental_load"
    follows = RAW_TABLES
    open_days = 7
    spare_versions = 10
    # No rows are held in memory, and each batch rewrites whole days and both dimensions. Limiting
    # batches by row count would make that work quadratic in the number of rows landed per day.
    rows_per_batch = None

    def plan(self) -> DataFrame:
        def read_and_validate(entity: str) -> DataFrame:
            raw_df = self.feed(self._raw(entity)).withColumn("entity", lit(entity))
            return with_failure_reasons(raw_df, _validation_rules(entity))

        return read_and_validate("games").unionByName(
            read_and_validate("streams"), allowMissingColumns=True
        )

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish without caching: the query is stateless, so column-pruned rescans are cheaper."""
        self.publish(batch_df, batch_id)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        is_clean = (col("reasons") == "").alias("is_clean")
        changes = (
            batch_df.select("entity", "process_date", is_clean).distinct().collect()
        )
        jobs = []
        for entity, rebuild in (
            ("games", self._rebuild_games),
            ("streams", self._rebuild_streams),
        ):
            entity_changes = [row for row in changes if row.entity == entity]
            if changed_days := sorted(
                row.process_date for row in entity_changes if row.is_clean
            ):
                jobs.append(partial(rebuild, changed_days))
            if not all(row.is_clean for row in entity_changes):
                invalid_df = batch_df.filter((col("entity") == entity) & ~is_clean)
                quarantine_df = invalid_df.withColumn("batch", lit(batch_id))
                jobs.append(
                    partial(self.quarantine(entity).replace_days, quarantine_df)
                )
        run_concurrently(self.spark, *jobs)

    def result(self) -> DataFrame:
        return star_rows(self.warehouse)

    def quarantine(self, entity: str) -> DayPartitionedTable:
        """Return the quarantine table for ``games`` or ``streams``, with failure ``reasons``."""
        quarantine_schema = StructType(
            [*self._raw(entity).schema, *schema(reasons=TEXT)]
        )
        return self.by_day_and_batch(
            f"{self.output}/quarantine/{entity}", quarantine_schema, "process_date"
        )

    def _rebuild_games(self, days: Sequence[str]) -> None:
        daily.write_games(self.warehouse, self._clean_rows("games", days), days)
        self._rebuild_dimension(load.GAMES, min(days))

    def _rebuild_streams(self, days: Sequence[str]) -> None:
        daily.write_streams(self.warehouse, self._clean_rows("streams", days), days)
        run_concurrently(
            self.spark,
            lambda: self._rebuild_dimension(load.STREAMERS, min(days)),
            lambda: load.write_facts(self.warehouse, days, replace=True),
        )

    def _rebuild_dimension(
        self, dimension: load.Dimension, first_changed_day: str
    ) -> None:
        target = self.warehouse.table(dimension.table)
        checkpoint_schema = StructType([*target.schema, *schema(folded_through=TEXT)])
        baseline = VersionedTable(
            self.spark, f"{self.state}/origin/{dimension.table}", target.schema
        )
        checkpoint = VersionedTable(
            self.spark, f"{self.state}/fold/{dimension.table}", checkpoint_schema
        )
        if baseline.current_version() is None:
            baseline.replace(target.read())

        def upsert_days(base_df: DataFrame, days: Sequence[str]) -> DataFrame:
            return load.upserted(
                self.warehouse, dimension, days, base=base_df.drop("folded_through")
            )

        base_df, checkpoint_day = baseline.read(), ""
        checkpoint_row = checkpoint.current_version() and checkpoint.read().first()
        if checkpoint_row and checkpoint_row.folded_through < first_changed_day:
            base_df, checkpoint_day = checkpoint.read(), checkpoint_row.folded_through
        pending_days = [
            day
            for day in self.warehouse.table(dimension.daily).days()
            if day > checkpoint_day
        ]
        if closed_days := pending_days[: -self.open_days]:
            checkpoint.replace(
                upsert_days(base_df, closed_days).withColumn(
                    "folded_through", lit(closed_days[-1])
                )
            )
            base_df = checkpoint.read()
        target.replace(upsert_days(base_df, pending_days[-self.open_days :]))
        checkpoint.retire_own_versions(keep=0)
        if isinstance(target, VersionedTable):
            target.retire_own_versions(keep=self.spare_versions)

    def _raw(self, entity: str) -> DayPartitionedTable:
        return self.warehouse.table(f"raw_{entity}")

    def _clean_rows(self, entity: str, days: Sequence[str]) -> DataFrame:
        validated_df = with_failure_reasons(
            self._raw(entity).read(days), _validation_rules(entity)
        )
        return validated_df.filter(col("reasons") == "")


def _validation_rules(entity: str) -> dict[str, Column]:
    stream_rules = (
        {"bad_start": is_malformed_start("started_at")} if entity == "streams" else {}
    )
    return {"off_day": is_date_mismatch(), **stream_rules}
