"""Audits of raw stream file contents: column profiles and conflicting duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
    min_by,
    size,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from castmart.functions import named, sum_or_zero
from castmart.operators.skew import salted_join
from castmart.session import materialize

PROFILED_COLUMNS = (
    *("id", "user_id", "user_login", "user_name", "game_id", "viewer_count"),
    *("title", "started_at", "language", "tags", "is_mature"),
)
COMPARED_COLUMNS = (
    "game_id",
    "title",
    "user_id",
    "user_login",
    "user_name",
    "viewer_count",
)
# JSON serialization would otherwise truncate timestamps to milliseconds.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def profile_files(
    raw_df: DataFrame, columns: tuple[str, ...] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute null, empty and exact distinct counts per file and column.

    ``absent`` flags a column that is missing or entirely null in a file. One scan covers all
    columns, and rows are pre-aggregated by value so that a large file is spread across tasks.
    """

    def cast_to_string(name: str) -> Column:
        if isinstance(raw_df.schema[name].dataType, ArrayType):
            return when(size(name) == 0, "").otherwise(to_json(name)).alias(name)
        return col(name).cast("string").alias(name)

    strings_df = raw_df.select("file_name", *map(cast_to_string, columns))
    value_counts_df = (
        strings_df.unpivot("file_name", list(columns), "column_name", "value")
        .groupBy("file_name", "column_name", "value")
        .count()
    )
    return value_counts_df.groupBy("file_name", "column_name").agg(
        F.sum("count").alias("row_count"),
        sum_or_zero(when(col("value").isNull(), col("count"))).alias("null_count"),
        sum_or_zero(when(col("value") == "", col("count"))).alias("empty_count"),
        count("value").alias("distinct_count"),
        (count("value") == 0).alias("absent"),
    )


def unknown_column_coverage(raw_df: DataFrame) -> DataFrame:
    """Count the files, non-null values and distinct values of each undeclared column per day.

    ``raw_df`` is a full raw table imported with its unknown columns. Every day is reported for
    every such column, which shows when the column was added or dropped.
    """
    if "unknown_columns" not in raw_df.columns:
        raw_df = raw_df.withColumn("unknown_columns", array().cast("array<string>"))
    key_columns = ["process_date", "column_name"]
    files_df = raw_df.select(
        "file_name", "process_date", explode("unknown_columns").alias(key_columns[1])
    )
    files_df = materialize(
        files_df.groupBy(*key_columns).agg(count_distinct("file_name").alias("files"))
    )

    map_args = []
    for (name,) in files_df.select("column_name").distinct().collect():
        json_value = to_json(array(named(name)), _MICROSECOND_TIMESTAMP_OPTIONS)
        map_args += [lit(name), when(named(name).isNotNull(), json_value)]
    exploded_entries = explode(create_map(*map_args).cast("map<string, string>"))
    values_df = raw_df.select(
        "process_date", exploded_entries.alias("column_name", "value")
    )
    coverage_df = values_df.groupBy(*key_columns).agg(
        count("*").alias("row_count"),
        count("value").alias("filled_rows"),
        count_distinct("value").alias("distinct_values"),
    )
    return files_df.join(coverage_df, key_columns, "right").fillna(0)


def explain_duplicates(raw_streams: DataFrame) -> DataFrame:
    """Report streams duplicated within a snapshot, which columns differ, and which row is kept."""

    def name_if_differs(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    # Duplicates are rare, so find them by key hash before comparing wide columns such as title.
    key_columns = ["id", "snapshot_datetime", "process_date"]
    hashed_df = raw_streams.withColumn("listing", xxhash64(*key_columns))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("listing").count().filter("count > 1")
    )
    groups = salted_join(
        hashed_df, duplicate_hashes_df, ["listing"], ["arrival"], "left_semi"
    ).groupBy(*key_columns)
    groups = groups.agg(
        count("*").alias("copies"),
        F.min("arrival").alias("kept_arrival"),
        min_by("viewer_count", "arrival").alias("kept_viewers"),
        F.min("viewer_count").alias("min_viewers"),
        F.max("viewer_count").alias("max_viewers"),
        concat_ws(",", *map(name_if_differs, COMPARED_COLUMNS)).alias(
            "differing_columns"
        ),
    )
    other_columns = [name for name in groups.columns if name != "process_date"]
    return groups.filter(col("copies") > 1).select("process_date", *other_columns)
