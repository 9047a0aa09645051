"""Models exposed as named queries taking ``(spark, data_dir)``.

Models with a cutoff train on the days before it and return the actual outcome with each prediction.
The default dates are examples that callers override.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castmart.models import forecast, mature, recommend, streamers, viewers
from castmart.sources.dataset import read_facts

CUTOFF = 20240212


def segment_streamers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster streamers into five segments by audience, activity, broadcast length and variety."""
    return streamers.segment_streamers(read_facts(spark, data_dir))


def score_inflated_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model normal viewer curves and rank the streamers whose audiences look inflated."""
    return viewers.score_inflated_audiences(read_facts(spark, data_dir))
