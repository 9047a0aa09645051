"""Salted joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# A key with more rows than this is split into salt buckets of about this size.
ROWS_PER_SALT = 100_000
# The hot key table is broadcast, so it is capped at this many (key hash, salt count) rows.
# Any key beyond the cap holds less than 1/100,000 of the rows and is joined unsalted.
MAX_HOT_KEYS = 100_000
SALT_COLUMN = "_piece"


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    count_on: DataFrame | None = None,
    rows_per_piece: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return the same rows as ``left.join(right, keys, how)``, spreading hot keys across tasks.

    ``right`` is broadcast if it is within the session's broadcast threshold. Otherwise each hot
    key, including null, is salted with a hash of ``salt_by``, and only those keys' rows in
    ``right`` are replicated per salt. Hot keys are detected on ``count_on`` if given. The counts
    never affect the result, so any cheaper DataFrame with a similar key distribution will do.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would expose the repeated rows of the other side"
        )
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(
            "keys are hashed, so they must have the same types on both sides"
        )
    if fits_broadcast(right):
        return left.join(broadcast(right), list(keys), how)
    hot_keys = find_hot_keys(
        left if count_on is None else count_on, keys, rows_per_piece
    )
    salted = add_salt(left, keys, salt_by, hot_keys)
    return salted.join(
        replicate_per_salt(right, keys, hot_keys), [*keys, SALT_COLUMN], how
    ).drop(SALT_COLUMN)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner puts ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str], rows_per_piece: int) -> DataFrame:
    """Return the hashes of the most frequent keys and the number of salts each needs."""
    counts = df.groupBy(xxhash64(*keys).alias("_key")).count()
    hot_keys = counts.filter(col("count") > rows_per_piece).orderBy(
        desc("count"), "_key"
    )
    num_salts = ceil(col("count") / rows_per_piece)
    return hot_keys.limit(MAX_HOT_KEYS).select("_key", num_salts.alias("_pieces"))


def add_salt(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[Column | str],
    hot_keys: DataFrame,
) -> DataFrame:
    """Assign each row a salt in ``SALT_COLUMN``. It is deterministic, so task retries are safe."""
    salt = pmod(xxhash64(*salt_by), col("_pieces"))
    return _with_salt_counts(df, keys, hot_keys).select(
        *df.columns, salt.alias(SALT_COLUMN)
    )


def replicate_per_salt(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Replicate each row once for every ``SALT_COLUMN`` value of its key."""
    salts = explode(sequence(lit(0).cast("long"), col("_pieces") - 1))
    return _with_salt_counts(df, keys, hot_keys).select(
        *df.columns, salts.alias(SALT_COLUMN)
    )


def _with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    joined = df.withColumn("_key", xxhash64(*keys)).join(
        broadcast(hot_keys), "_key", "left"
    )
    return joined.fillna({"_pieces": 1})
