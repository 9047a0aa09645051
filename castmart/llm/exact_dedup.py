"""Exact deduplication with skew-safe aggregation, using only DataFrame functions.

Duplicates are aggregated in three stages: within each input partition, then by digest and salt,
then across salts. The full content is part of the grouping key at every stage, so hash collisions
never merge different texts. Even a text that makes up a third of the corpus is shuffled only once
per partition, and reaches the final stage at most ``salts`` times.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    pmod,
    replace,
    sha2,
    spark_partition_id,
)

from castmart.llm.frames import (
    WHITE_SPACE,
    salted_join_groups,
    filter_documents_by_id,
    text_or_empty,
)
from castmart.session import materialize

TextFunction = Callable[[Column], Column]

_ID_RANGE = Decimal(2**64)
_ID_OFFSET = Decimal(2**63)


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace characters."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def sha256_hex(content: Column) -> Column:
    """Return the SHA-256 digest of a string's UTF-8 bytes as lowercase hex."""
    return sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction = without_white_space,
    digest: TextFunction = sha256_hex,
    salts: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Texts are duplicates if they are identical after ``normalise``. Each group keeps the document
    with the most code points before normalisation, breaking ties by smallest id. A row with a null
    id is kept only if every id in its group is null.

    Null text is treated as empty, so it matches blank texts. Texts of any length are compared in
    full. Repeated rows are each returned and counted. Other columns are ignored, and empty input
    produces empty output.
    """
    hashed_docs = _normalise_and_hash(docs, normalise, digest)
    groups = _group_by_content(hashed_docs, salts).drop("content")
    groups = groups.withColumn(
        "shared", count("*").over(Window.partitionBy("digest")) > 1
    )
    members = _assign_groups(hashed_docs, materialize(groups), salts)
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: TextFunction = without_white_space, salts: int = 256
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their columns.

    Repeated rows are returned once. Different texts that share a ``doc_id`` are kept or dropped
    together.
    """
    groups = _group_by_content(_normalise_and_hash(docs, normalise, sha256_hex), salts)
    keep_ids = materialize(groups.select(col("keep_id").alias("doc_id")))
    return filter_documents_by_id(docs, keep_ids, same=normalise(text_or_empty()))


def _normalise_and_hash(
    docs: DataFrame, normalise: TextFunction, digest: TextFunction
) -> DataFrame:
    text = text_or_empty()
    normalised = docs.select(
        "doc_id", length(text).alias("chars"), normalise(text).alias("content")
    )
    return normalised.withColumn("digest", digest(col("content")))


def _group_by_content(hashed_docs: DataFrame, salts: int) -> DataFrame:
    """Return ``digest``, ``keep_id`` and ``group_size`` for each distinct ``content``."""
    # Each partition has one salt, so map-side aggregation fully deduplicates the partition.
    salted = hashed_docs.withColumn("salt", spark_partition_id() % salts)
    partial_groups = salted.groupBy("digest", "salt", "content").agg(
        F.min(_keep_priority()).alias("best"), count("*").alias("group_size")
    )
    groups = partial_groups.groupBy("digest", "content").agg(
        F.min("best").alias("best"), F.sum("group_size").alias("group_size")
    )
    keep_id = (pmod("best", lit(_ID_RANGE)) - lit(_ID_OFFSET)).cast("long")
    return groups.select("digest", "content", keep_id.alias("keep_id"), "group_size")


def _keep_priority() -> Column:
    """Build a numeric sort key: longest text first, then smallest id.

    A struct key would force a sort-based aggregation over all texts.
    """
    return col("doc_id") + lit(_ID_OFFSET) - col("chars") * lit(_ID_RANGE)


def _assign_groups(hashed_docs: DataFrame, groups: DataFrame, salts: int) -> DataFrame:
    """Join each row to its duplicate group.

    The aggregation has identified the collision-free digests, so their rows join on digest alone
    without shuffling text. Rows with colliding digests join on both digest and content.
    """
    collision_free = groups.filter(~col("shared"))
    collisions = groups.filter("shared")
    members = salted_join_groups(
        hashed_docs.select("doc_id", "digest"),
        collision_free,
        ["digest"],
        ["doc_id"],
        "group_size",
    )
    if collisions.isEmpty():
        return members
    collision_groups = materialize(
        _group_by_content(hashed_docs.join(collisions, "digest", "left_semi"), salts)
    )
    collision_members = salted_join_groups(
        hashed_docs, collision_groups, ["digest", "content"], ["doc_id"], "group_size"
    )
    return members.drop("shared").unionByName(
        collision_members.drop("chars", "content")
    )
