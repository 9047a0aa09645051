"""Holdout splitting and label sampling for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64


def held_out(folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the evaluation fold. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == 0, lit(False))


def sample_labels(labels: DataFrame, label_col: str, max_labelled: int) -> DataFrame:
    """Sample up to ``max_labelled`` documents by id hash, returning ``doc_id`` and ``label``.

    Labels other than 0 and 1 are ignored, and documents with conflicting labels are dropped. The
    row limit makes the result safe to broadcast.
    """
    label = col(label_col).cast("int")
    valid_labels = labels.filter(label.isin(0, 1) & col("doc_id").isNotNull())
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("other")
    )
    consistent_labels = label_ranges.filter("label = other").drop("other")
    return consistent_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labelled)
