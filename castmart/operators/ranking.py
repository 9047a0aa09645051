"""Top-N rows per key, and global row numbering.

Spark applies the top-N limit on both sides of the shuffle (``WindowGroupLimit``), so each map task
emits at most N rows per key, regardless of how many rows the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from castmart.session import materialize

Columns = Sequence[Column | str]

_TIE_BUCKETS = 256
# monotonically_increasing_id puts the row number in this many low bits and the partition id above.
_ROW_BITS = 33


def top_per_key(
    df: DataFrame, keys: Columns, order_by: Columns, limit: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys compare equal.

    Unlike ``dropDuplicates``, the result does not depend on partitioning or task retries.
    """
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def rank_by_count(df: DataFrame, count_col: str, key: str, rank_col: str) -> DataFrame:
    """Rank all rows from 1 by ``count_col`` descending, without moving them to one partition.

    Ties are bucketed and ordered by a hash of ``key``, and each bucket is numbered independently.
    Only the bucket sizes are summed in a single task, and there are few of them: n distinct
    counts sum to at least n squared over 2.
    """
    group_cols = [count_col, "_part"]
    bucketed = df.withColumn("_part", pmod(xxhash64(key), lit(_TIE_BUCKETS)))
    window = Window.orderBy(desc(count_col), "_part")
    sizes = bucketed.groupBy(*group_cols).agg(count("*").alias("_size"))
    offsets = sizes.select(
        *group_cols, (F.sum("_size").over(window) - col("_size")).alias("_base")
    )
    local_rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(key))
    return bucketed.join(offsets, group_cols).select(
        *df.columns, (col("_base") + local_rank).alias(rank_col)
    )


def with_row_index(df: DataFrame, index_col: str) -> DataFrame:
    """Add a consecutive zero-based index in read order, without shuffling or sorting the rows."""
    with_ids = materialize(df.withColumn(index_col, monotonically_increasing_id()))
    partition_id = shiftright(index_col, _ROW_BITS).alias("_part")
    offset = F.sum("count").over(Window.orderBy("_part")) - col("count")
    partition_offsets = (
        with_ids.groupBy(partition_id).count().select("_part", offset.alias("_base"))
    )
    joined = with_ids.select("*", partition_id).join(
        broadcast(partition_offsets), "_part"
    )
    row_index = col("_base") + col(index_col) % 2**_ROW_BITS
    return joined.withColumn(index_col, row_index).drop("_part", "_base")
