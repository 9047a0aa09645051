"""Quarantine invalid stream rows so that a few of them do not block a whole day's load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when

from castmart.functions.text import is_non_empty
from castmart.functions.times import is_malformed_start
from castmart.plans.transform import is_date_mismatch
from castmart.sources.tables import DayPartitionedTable, repartition_for_write


def stream_validation_rules() -> dict[str, Column]:
    """Return the failure conditions for raw stream rows by rule name, in reporting order."""
    return {
        "off_day": is_date_mismatch(),
        "no_stream_id": ~is_non_empty("id"),
        "no_user_id": ~is_non_empty("user_id"),
        "bad_start": is_malformed_start("started_at"),
    }


def with_failure_reasons(raw_df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``reasons``: the comma-separated names of the rules a row fails, empty if it is valid."""
    reasons = [when(condition, name) for name, condition in rules.items()]
    return raw_df.withColumn("reasons", concat_ws(",", *reasons))


def quarantine_invalid_streams(
    raw_streams: DataFrame, path: str
) -> tuple[DayPartitionedTable, DayPartitionedTable]:
    """Write the clean and quarantine tables, partitioned by day, under the new directory ``path``.

    Both are written in one pass and one commit, so each row is in exactly one of them, unchanged.
    The clean rows can then be passed to a ``Warehouse`` as its ``raw_streams``.
    """
    spark = raw_streams.sparkSession
    flagged_df = with_failure_reasons(raw_streams, stream_validation_rules())
    status = when(col("reasons") == "", "clean").otherwise("quarantine")
    partition_columns = ["verdict", "process_date"]
    partitioned_df = repartition_for_write(
        flagged_df.withColumn("verdict", status), *partition_columns
    )
    partitioned_df.write.partitionBy(*partition_columns).parquet(path)
    return (
        DayPartitionedTable(
            spark, f"{path}/verdict=clean", raw_streams.schema, "process_date"
        ),
        DayPartitionedTable(
            spark, f"{path}/verdict=quarantine", flagged_df.schema, "process_date"
        ),
    )
