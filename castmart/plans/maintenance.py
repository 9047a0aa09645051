"""Fact table maintenance: insert missing rows, remove duplicates and compact small files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor

from castmart.functions import sum_or_zero
from castmart.operators.skew import salted_join
from castmart.plans import transform
from castmart.plans.checks import check_streams, find_malformed_raw_starts
from castmart.plans.rewrite import restore_lost_days, staged
from castmart.session import materialize, run_concurrently
from castmart.sources.tables import DayPartitionedTable, repartition_for_write
from castmart.sources.warehouse import Warehouse

_FACT_KEY = ["stream_id", "snapshot_datetime"]


def merge_missing_facts(
    warehouse: Warehouse, days: Sequence[str] | None = None
) -> DataFrame:
    """Insert raw observations for ``days`` (default: all) that are missing from the fact table.

    The merge is insert-only and idempotent. Invalid days are rejected and logged.
    Returns, for each day in the table, the counts of previously stored, inserted and matched
    rows, and the current viewer total.
    """
    spark = warehouse.spark
    fact_table = warehouse.streams_fct
    raw = warehouse.raw_streams.read(days)
    alignment_check, malformed_starts = run_concurrently(
        spark, lambda: check_streams(raw, days), lambda: find_malformed_raw_starts(raw)
    )
    accepted_days = alignment_check.without(malformed_starts).accepted
    deduplicated = transform.deduplicate_streams(
        transform.filter_by_days(raw, accepted_days)
    )
    candidates = transform.cast_fact_types(transform.daily_facts(deduplicated))

    existing_counts = _count_rows_per_day(fact_table.read(), "stored_rows")
    counts_before = materialize(
        existing_counts.join(
            _count_rows_per_day(candidates, "offered"), "snapshot_date", "full"
        )
    )
    fact_table.append(_anti_join_on_key(candidates, fact_table.read(accepted_days)))

    counts = (
        _aggregate_daily_totals(fact_table.read())
        .join(counts_before, "snapshot_date", "left")
        .fillna(0)
    )
    inserted_count = col("rows") - col("stored_rows")
    return counts.select(
        "snapshot_date",
        "stored_rows",
        inserted_count.alias("inserted_rows"),
        (col("offered") - inserted_count).alias("matched_rows"),
        "viewers",
    )


def repair_duplicated_days(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the fact table, rewriting only the day partitions that contain duplicates.

    Detection reads only the key columns, since rows that share a key are identical. Deduplicated
    rows are fully staged before a partition is overwritten, and each run first restores any
    partition lost to an interrupted overwrite. Returns before and after statistics per day.
    """
    fact_table = warehouse.streams_fct
    restore_lost_days(warehouse, "streams_fct")

    key_counts = fact_table.read().groupBy("snapshot_date", *_FACT_KEY).count()
    counts_before = materialize(
        key_counts.groupBy("snapshot_date").agg(
            F.sum("count").alias("rows_before"), F.max("count").alias("max_copies")
        )
    )
    if duplicated_days := _collect_snapshot_dates(
        counts_before.filter(col("max_copies") > 1)
    ):
        deduplicated = repartition_for_write(
            fact_table.read(duplicated_days).distinct(), "snapshot_date"
        )
        with staged(warehouse, "streams_fct", deduplicated) as staged_df:
            fact_table.replace_days(staged_df, by_day=True)

    return counts_before.join(
        _aggregate_daily_totals(fact_table.read()), "snapshot_date"
    ).select(
        "snapshot_date",
        "rows_before",
        col("rows").alias("rows_after"),
        "max_copies",
        col("viewers").alias("viewers_after"),
        (col("rows") < col("rows_before")).alias("rewritten"),
    )


def compact_days(warehouse: Warehouse, rows_per_file: int = 1_000_000) -> DataFrame:
    """Compact each day partition with excess files to exactly ``ceil(rows / rows_per_file)`` files.

    Row contents and other days are unchanged. As with a repair, staging makes it safe to interrupt.
    Returns each day's ``files_before`` and ``files_after``.
    """
    fact_table = warehouse.streams_fct
    if not isinstance(fact_table, DayPartitionedTable):
        raise ValueError(
            "a catalog table is compacted by the procedures of its own format"
        )
    restore_lost_days(warehouse, "streams_fct")
    files_before = materialize(fact_table.files_per_day())
    partition_stats = files_before.join(
        _count_rows_per_day(fact_table.read(), "rows"), "snapshot_date"
    )
    if fragmented_days := _collect_snapshot_dates(
        partition_stats.filter(col("files") > ceil(col("rows") / rows_per_file))
    ):
        with staged(
            warehouse,
            "streams_fct",
            _assign_chunks(fact_table.read(fragmented_days), rows_per_file),
        ) as staged_df:
            # Each chunk except a day's last fills exactly one file, so chunks can share a task.
            chunks = staged_df.repartition("snapshot_date", "chunk")
            fact_table.replace_days(chunks, by_day=True, rows_per_file=rows_per_file)
    files_after = fact_table.files_per_day().toDF("snapshot_date", "files_after")
    return files_before.toDF("snapshot_date", "files_before").join(
        files_after, "snapshot_date"
    )


def _assign_chunks(facts: DataFrame, chunk_size: int) -> DataFrame:
    """Assign each day's rows to chunks of ``chunk_size``, using file row counts to avoid a sort."""
    indexed_df = facts.select("*", "_metadata.file_path", "_metadata.row_index")
    day_window = Window.partitionBy("snapshot_date").orderBy("file_path")
    file_row_counts = indexed_df.groupBy("snapshot_date", "file_path").count()
    row_offset = F.sum("count").over(day_window) - col("count")
    file_offsets = materialize(
        file_row_counts.select("file_path", row_offset.alias("start"))
    )
    joined = salted_join(indexed_df, file_offsets, ["file_path"], ["row_index"])
    chunk_id = floor((col("start") + col("row_index")) / chunk_size)
    return joined.select(*facts.columns, chunk_id.alias("chunk"))


def _anti_join_on_key(candidates: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the candidates whose key is not in ``existing_df``, using null-safe equality."""
    existing_keys = existing_df.select(
        *[col(name).alias(f"stored_{name}") for name in _FACT_KEY]
    ).distinct()
    join_condition = [col(name).eqNullSafe(col(f"stored_{name}")) for name in _FACT_KEY]
    return candidates.join(existing_keys, join_condition, "left_anti")


def _collect_snapshot_dates(df: DataFrame) -> list[int]:
    return [day for (day,) in df.select("snapshot_date").distinct().collect()]


def _count_rows_per_day(facts: DataFrame, count_col: str) -> DataFrame:
    return facts.groupBy("snapshot_date").agg(count("*").alias(count_col))


def _aggregate_daily_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("snapshot_date").agg(
        count("*").alias("rows"), sum_or_zero("viewer_count").alias("viewers")
    )
