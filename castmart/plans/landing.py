"""Land extractor output in the raw layer.

Rows are tagged with their run's timestamp and otherwise unchanged, including duplicates and
undeclared columns, so any later load can be replayed or audited from the raw layer alone. Each
snapshot has its own partition, so landing the same timestamp again overwrites only that snapshot.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, concat, desc, lit, xxhash64

from castmart.functions.times import (
    extract_file_stamp,
    to_naive_utc,
    stamp_day,
    time_literal,
    to_stamp,
)
from castmart.operators.ranking import first_per_key, with_row_index
from castmart.session import materialize, run_concurrently
from castmart.sources.flat_files import arrival_number, read_flat_files
from castmart.sources.tables import Days, DayPartitionedTable
from castmart.sources.warehouse import Warehouse

_LANDING_COLUMNS = (
    "snapshot_datetime",
    "file_name",
    "landed_at",
    "process_date",
    "snapshot",
)


def get_stamped_runs(runs: DataFrame) -> DataFrame:
    """Return finished runs with their snapshot timestamp: the finish time truncated to seconds."""
    return runs.filter(col("finished_at").isNotNull()).select(
        "run_id", "finished_at", to_stamp("finished_at").alias("snapshot_datetime")
    )


def join_run_stamps(
    extract: DataFrame, run_stamps: DataFrame, sample_one_in: int | None
) -> DataFrame:
    """Inner join extracted rows to their run's timestamp, optionally sampling streamers first.

    ``run_stamps`` is broadcast because it has one row per run, only a few per day.
    """
    if conflicting_cols := [
        name for name in _LANDING_COLUMNS if name in extract.columns
    ]:
        raise ValueError(
            f"landing would overwrite these columns: {', '.join(conflicting_cols)}"
        )
    if sample_one_in is not None:
        extract = sample_streamers(extract, sample_one_in)
    return extract.join(broadcast(run_stamps), "run_id")


def sample_streamers(streams: DataFrame, one_in: int) -> DataFrame:
    """Return all rows for about one in every ``one_in`` streamers, sampled by ``user_id`` hash.

    The sample is deterministic across runs, so broadcasts stay complete across snapshots.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    return streams.filter(
        col("user_id").isNotNull() & (xxhash64("user_id") % one_in == 0)
    )


def land_runs(
    warehouse: Warehouse,
    runs: DataFrame,
    games: DataFrame | None,
    streams: DataFrame | None,
    sample_one_in: int | None = None,
    landed_at: datetime | None = None,
    only_new: bool = False,
) -> None:
    """Land the ``games`` and ``streams`` rows of every finished run, matched on ``run_id``.

    If runs share a timestamp, only the latest is landed. ``sample_one_in`` lands only a sample of
    streamers, for development. ``landed_at`` records when the rows became available and defaults
    to their run's finish time. With ``only_new``, existing snapshots are skipped.
    """
    latest_first = [desc("finished_at"), desc("run_id")]
    latest_runs = first_per_key(
        get_stamped_runs(runs), ["snapshot_datetime"], latest_first
    )
    available_at = col("finished_at") if landed_at is None else time_literal(landed_at)
    # Materialize once so that both entities are guaranteed the same timestamps.
    run_stamps = materialize(
        latest_runs.select(
            "run_id", "snapshot_datetime", available_at.alias("landed_at")
        )
    )

    writes = []
    for entity, extract, one_in in (
        ("games", games, None),
        ("streams", streams, sample_one_in),
    ):
        if extract is not None:
            table = warehouse.table(f"raw_{entity}")
            df = _with_file_metadata(
                entity, join_run_stamps(extract, run_stamps, one_in)
            )
            existing_snapshots = _find_existing_snapshots(table, run_stamps)
            if only_new:
                df = df.filter(~col("snapshot").isin(existing_snapshots))
            elif existing_snapshots:
                _validate_non_empty_overwrite(df, existing_snapshots, entity)
            writes.append(partial(table.replace_days, df))
    run_concurrently(warehouse.spark, *writes)


def land_snapshot(
    warehouse: Warehouse,
    games: DataFrame,
    streams: DataFrame,
    finished_at: datetime | None = None,
    sample_one_in: int | None = None,
) -> None:
    """Land a single run under one snapshot timestamp, which defaults to the current time.

    An input without an ``arrival`` column is assigned sequence numbers in Spark's read order.
    These sort after the numbers of every earlier snapshot.
    """
    finished_at = to_naive_utc(finished_at or datetime.now(UTC))
    run_id = lit(int(f"{finished_at:%Y%m%d%H%M%S}"))
    finish_time = time_literal(finished_at)
    run = warehouse.spark.range(1).select(
        run_id.alias("run_id"), finish_time.alias("finished_at")
    )

    def with_run_metadata(df: DataFrame) -> DataFrame:
        if "arrival" not in df.columns:
            df = with_row_index(df, "arrival")
            df = df.withColumn("arrival", arrival_number(finish_time, col("arrival")))
        return df.withColumn("run_id", run_id)

    land_runs(
        warehouse,
        run,
        with_run_metadata(games),
        with_run_metadata(streams),
        sample_one_in,
    )


def import_flat_files(
    warehouse: Warehouse,
    folder: str,
    entity: str,
    days: Days | None = None,
    keep_unknown: bool = False,
) -> None:
    """Import historical ``<entity>_<stamp>.parquet`` files into the raw layer.

    ``keep_unknown`` also copies undeclared columns; read them with ``DayPartitionedTable.whole``.
    """
    df = read_flat_files(warehouse.spark, folder, entity, days, keep_unknown)
    table = warehouse.table(f"raw_{entity}")
    table.replace_days(
        df.withColumn("snapshot", extract_file_stamp("file_name")), by_day=True
    )


def _with_file_metadata(entity: str, df: DataFrame) -> DataFrame:
    stamp = col("snapshot_datetime")
    return df.withColumns(
        {
            "file_name": concat(lit(f"{entity}_"), stamp, lit(".parquet")),
            "process_date": stamp_day(stamp),
            "snapshot": stamp,
        }
    )


def _find_existing_snapshots(
    table: DayPartitionedTable, run_stamps: DataFrame
) -> list[str]:
    if not table.days():
        return []
    incoming_stamps = [
        stamp for (stamp,) in run_stamps.select("snapshot_datetime").collect()
    ]
    return [
        stamp
        for stamp in incoming_stamps
        if table.holds(stamp.partition("_")[0], stamp)
    ]


def _validate_non_empty_overwrite(
    df: DataFrame, existing_snapshots: list[str], entity: str
) -> None:
    """Raise if ``df`` has no replacement rows for one of ``existing_snapshots``.

    An empty run cannot overwrite the existing rows, so the snapshot would mix two runs.
    """
    replaced_snapshots = (
        df.select("snapshot")
        .filter(col("snapshot").isin(existing_snapshots))
        .distinct()
    )
    if empty_snapshots := sorted(
        set(existing_snapshots) - {stamp for (stamp,) in replaced_snapshots.collect()}
    ):
        raise ValueError(
            f"the new run has no {entity} to replace those of {', '.join(empty_snapshots)}"
        )
