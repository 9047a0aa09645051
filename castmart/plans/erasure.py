"""Process erasure requests by deleting streamers from the raw, daily and star layers."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, lit, when

from castmart.functions import sum_or_zero
from castmart.functions.text import is_non_empty
from castmart.operators.sieve import CAUGHT, Sieve, sieve_for
from castmart.operators.skew import fits_broadcast, salted_join
from castmart.plans.rewrite import restore_lost_days, staged
from castmart.session import materialize, run_concurrently
from castmart.sources import folders
from castmart.sources.tables import CatalogTable, VersionedTable, repartition_for_write
from castmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DIMENSION = "streamers_dim"
DAY_TABLES = ("raw_streams", "daily_facts", "daily_streamers", "streams_fct")


def erase_streamers(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete every row whose ``user_id`` exactly matches one in ``requests``.

    Only affected partitions are rewritten, preserving all their columns. Affected earlier versions
    of the dimension are also rewritten. If interrupted, rerun to finish. Returns, per table and
    day, the previous row count and the current row, streamer and viewer totals.

    Exports and the output and state of streaming jobs are not covered. Those jobs treat a
    rewritten raw file as new input, so restart them from scratch. Files left by an aborted write
    do not belong to any table, so they are logged for manual cleanup.
    """
    unwanted = materialize(
        requests.filter(is_non_empty("user_id")).select("user_id").distinct()
    )
    with sieve_for(unwanted, "user_id") as sieve:
        jobs = [
            partial(_erase_from_partitions, warehouse, name, unwanted, sieve)
            for name in DAY_TABLES
        ]
        jobs.append(partial(_erase_from_dimension, warehouse, unwanted))
        reports = run_concurrently(warehouse.spark, *jobs)
    for path in find_leftover_folders(warehouse):
        log.error("a failed write left %s, which may still hold erased rows", path)
    return reduce(DataFrame.unionByName, reports)


def find_leftover_folders(warehouse: Warehouse) -> list[str]:
    """Return the folders left by incomplete writes to the five tables covered by erasure."""
    leftover_paths = []
    for table in map(warehouse.table, (*DAY_TABLES, DIMENSION)):
        if isinstance(table, VersionedTable):
            leftover_paths += table.unfinished_folders()
        elif not isinstance(table, CatalogTable):
            children = folders.list_children(warehouse.spark, table.path)
            temp_folders = [
                name
                for name in children
                if name.startswith(("_temporary", ".spark-staging"))
            ]
            leftover_paths += [f"{table.path}/{name}" for name in temp_folders]
    return leftover_paths


def _erase_from_partitions(
    warehouse: Warehouse, name: str, unwanted: DataFrame, sieve: Sieve
) -> DataFrame:
    """Delete the ``unwanted`` streamers from a day-partitioned table.

    Rows are already stored by day, so only those matching the ``sieve`` prefilter are shuffled.
    """
    restore_lost_days(warehouse, name)
    table = warehouse.table(name)
    candidate_id = when(col(CAUGHT), col("user_id")).alias("user_id")
    streamer_counts = (
        sieve.mark(table.whole([]).read())
        .groupBy(*table.partitions, candidate_id)
        .count()
    )
    flagged_counts = streamer_counts.join(
        unwanted.withColumn("erase", lit(True)), "user_id", "left"
    )
    partition_stats = materialize(
        flagged_counts.groupBy(*table.partitions).agg(
            F.sum("count").alias("rows"),
            sum_or_zero(when(col("erase"), col("count"))).alias("hit"),
        )
    )
    # Safe to collect: one row per day or snapshot.
    if affected_partitions := partition_stats.filter("hit > 0").collect():
        days = {row[table.day] for row in affected_partitions}
        partition_keys = broadcast(
            partition_stats.filter("hit > 0").select(*table.partitions)
        )
        affected_df = (
            table.whole(days)
            .read(days)
            .join(partition_keys, table.partitions, "left_semi")
        )
        if fits_broadcast(unwanted):
            retained_df = _exclude_streamers(affected_df, unwanted)
        else:
            unmatched_df, candidates = sieve.split(affected_df)
            retained_df = unmatched_df.unionByName(
                repartition_for_write(
                    _exclude_streamers(candidates, unwanted), *table.partitions
                )
            )
        with staged(warehouse, name, retained_df) as staged_df:
            table.replace_days(staged_df, by_day=True)
        for row in affected_partitions:
            if row.hit == row.rows:
                table.empty_partition(*[row[column] for column in table.partitions])

    day = col(table.day).cast("string").alias("row_day")
    counts_before = partition_stats.groupBy(day).agg(F.sum("rows").alias("rows_before"))
    return _build_erasure_report(
        name, counts_before, table.read().withColumn("row_day", day)
    )


def _erase_from_dimension(warehouse: Warehouse, unwanted: DataFrame) -> DataFrame:
    table = warehouse.table(DIMENSION)
    null_day = lit(None).cast("string").alias("row_day")
    counts_before = materialize(
        table.read().groupBy(null_day).agg(count("*").alias("rows_before"))
    )

    def has_rows_to_erase(df: DataFrame) -> bool:
        return not df.join(unwanted, "user_id", "left_semi").isEmpty()

    if has_rows_to_erase(table.read()):
        table.replace(_exclude_streamers(table.read(), unwanted))
    if isinstance(table, VersionedTable):
        table.finish_amendment()
        for version in table.earlier_versions():
            if has_rows_to_erase(table.read(version)):
                table.amend(version, _exclude_streamers(table.read(version), unwanted))
    return _build_erasure_report(
        DIMENSION, counts_before, table.read().withColumn("row_day", null_day)
    )


def _exclude_streamers(df: DataFrame, unwanted: DataFrame) -> DataFrame:
    salt_cols = {"user_id", "arrival", "stream_id", "snapshot_datetime"}.intersection(
        df.columns
    )
    return salted_join(df, unwanted, ["user_id"], sorted(salt_cols), "left_anti")


def _build_erasure_report(
    name: str, counts_before: DataFrame, current_df: DataFrame
) -> DataFrame:
    viewers = col("viewer_count") if "viewer_count" in current_df.columns else lit(0)
    counts_after = current_df.groupBy(col("row_day").alias("stored_day")).agg(
        count("*").alias("rows_after"),
        count_distinct("user_id").alias("streamers_after"),
        sum_or_zero(viewers).alias("viewers_after"),
    )
    joined = counts_before.join(
        counts_after, col("row_day").eqNullSafe(col("stored_day")), "left"
    )
    rewritten = (col("rows_after") < col("rows_before")).alias("rewritten")
    return (
        joined.drop("stored_day")
        .fillna(0)
        .select(lit(name).alias("table_name"), "*", rewritten)
    )
