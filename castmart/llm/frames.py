"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    length,
    lit,
    make_valid_utf8,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from castmart.operators import skew
from castmart.session import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def decodable_text(column: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, so tasks can decode it."""
    return make_valid_utf8(text_or_empty(column))


def salted_join_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    size_col: str,
    how: str = "inner",
    rows_per_piece: int = skew.ROWS_PER_SALT,
) -> DataFrame:
    """Join ``df`` to a materialized per-group table, salting hot keys if it cannot be broadcast.

    Row counts per key are read from ``size_col`` in ``groups``, which avoids a counting pass.
    """
    if skew.fits_broadcast(groups):
        return df.join(broadcast(groups), list(keys), how)
    hot_keys = hot_keys_from_sizes(groups, keys, size_col, rows_per_piece)
    salted = skew.add_salt(df, keys, salt_by, hot_keys)
    return salted.join(
        skew.replicate_per_salt(groups, keys, hot_keys), [*keys, skew.SALT_COLUMN], how
    ).drop(skew.SALT_COLUMN)


def hot_keys_from_sizes(
    groups: DataFrame, keys: Sequence[str], size_col: str, rows_per_piece: int
) -> DataFrame:
    """Build the same bounded hot-key table as ``skew.find_hot_keys`` from known group sizes."""
    large_groups = groups.filter(col(size_col) > rows_per_piece).groupBy(
        xxhash64(*keys).alias("_key")
    )
    salt_counts = large_groups.agg(
        ceil(F.max(size_col) / rows_per_piece).alias("_pieces")
    )
    return salt_counts.orderBy(desc("_pieces"), "_key").limit(skew.MAX_HOT_KEYS)


def filter_documents_by_id(
    docs: DataFrame, selected_ids: DataFrame, same: Column
) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``selected_ids``, with all columns.

    The join is null-safe. Rows are deduplicated on ``doc_id`` and the ``same`` expression.
    """
    join_key = struct("doc_id").alias("identity")
    df = docs.select(struct("*").alias("row"), join_key)
    df = df.join(selected_ids.select(join_key), "identity", "left_semi")
    df = df.withColumn("text", col("row.text"))
    dedup_window = Window.partitionBy("identity", xxhash64(same)).orderBy(
        desc(length("text")), xxhash64(col("row").cast("string"))
    )
    return (
        df.withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
        .select("row.*")
    )


def with_sorted_index(df: DataFrame, order: Column, index_col: str) -> DataFrame:
    """Add a zero-based global row index sorted by ``order``, avoiding a single-partition sort."""
    partitioned = df.repartitionByRange(order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    preceding_rows = F.sum("count").over(Window.orderBy("_range")) - col("count")
    # One row per shuffle partition.
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", preceding_rows.alias("_start"))
    )
    local_index = row_number().over(Window.partitionBy("_range").orderBy(order)) - 1
    with_offsets = partitioned.join(broadcast(offsets), "_range")
    return with_offsets.select(
        *df.columns, (col("_start") + local_index).alias(index_col)
    )
