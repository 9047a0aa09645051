"""Bounded-size sketches that approximate metrics that are expensive to compute exactly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BinaryType

from castmart.functions import sum_or_zero
from castmart.functions.text import is_non_empty, language_code, title_words
from castmart.functions.times import format_day, parse_day, week_start
from castmart.plans.facts import observations
from castmart.schemas import NUMBER, TEXT, schema
from castmart.session import materialize
from castmart.sources.tables import DayPartitionedTable

STREAMER_SKETCHES = schema(game_id=TEXT, streamers=BinaryType(), snapshot_date=NUMBER)

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of the quantile summaries is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# A frequent-items sketch with m slots and a load factor of 0.75 overcounts a word by at most
# 3.5 / m of the total number of words processed.
WORD_SKETCH_WIDTH = 2**15
_OVERCOUNT_FACTOR = 3.5
# Skew headroom: one sketch may receive this many times its expected share of a day's words.
_SKEW_FACTOR = 3


def store_streamer_sketches(facts: DataFrame, path: str) -> DayPartitionedTable:
    """Write an HLL sketch of streamers per game and day, overwriting the days in ``facts``.

    User IDs are hashed first because the sketch ignores empty strings.
    """
    sketch = hll_sketch_agg(xxhash64("user_id"), _REGISTER_BITS).alias("streamers")
    valid_facts = facts.filter(col("user_id").isNotNull() & is_non_empty("game_id"))
    table = DayPartitionedTable(
        facts.sparkSession, path, STREAMER_SKETCHES, "snapshot_date"
    )
    table.replace_days(valid_facts.groupBy("game_id", "snapshot_date").agg(sketch))
    return table


def rolling_streamers(sketches: DataFrame) -> DataFrame:
    """Estimate each game's distinct streamers over the trailing week using only stored sketches."""
    window_end_date = format_day(date_add(parse_day("snapshot_date"), "age")).cast(
        "long"
    )
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy("game_id", window_end_date.alias("snapshot_date"))
        .agg(
            hll_sketch_estimate(hll_union_agg("streamers")).alias("streamers_7d"),
            F.min("age").alias("youngest"),
        )
        .filter(col("youngest") == 0)
        .drop("youngest")
    )


def viewer_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of stream viewer counts per week and language."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "viewer_count", list(probabilities.values()), _PERCENTILE_ACCURACY
    )
    return (
        observations(
            facts.filter(col("viewer_count").isNotNull()), "language", "viewer_count"
        )
        .groupBy(
            week_start("snapshot_datetime").alias("week_start"),
            language_code("language").alias("language"),
        )
        .agg(
            count("*").alias("observations"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def frequent_title_words(
    facts: DataFrame,
    min_share: float = 0.02,
    tolerance: float = 0.01,
    slots: int = WORD_SKETCH_WIDTH,
) -> DataFrame:
    """Find heavy hitters: title words that appear in at least ``min_share`` of a day's observations.

    There are no false negatives, and counts are overestimated by at most ``tolerance`` times the
    day's observations. Each task shuffles sketches of size ``slots`` (a power of two) instead of
    its full vocabulary. Sketch error grows with the words per observation, so that ratio is
    measured first and words are hash-partitioned across enough sketches per day to stay well
    within the error bound.
    """
    titles = observations(facts, "snapshot_date", "title")
    titles = materialize(
        titles.select("snapshot_date", title_words("title").alias("words"))
    )
    daily = titles.groupBy("snapshot_date").agg(
        count("*").alias("day_observations"),
        sum_or_zero(array_size("words")).alias("words"),
    )
    (max_avg_words,) = daily.agg(
        zeroifnull(F.max(col("words") / col("day_observations")))
    ).first()
    # A sketch reports a word only if its count exceeds twice the maximum overcount.
    words_per_sketch = min(tolerance, min_share / 2) * slots / _OVERCOUNT_FACTOR
    num_sketches = math.floor(max_avg_words * _SKEW_FACTOR / words_per_sketch) + 1

    max_tracked = slots * 3 // 4
    counts = (
        titles.select("snapshot_date", explode("words").alias("word"))
        .groupBy("snapshot_date", pmod(xxhash64("word"), num_sketches))
        .agg(
            expr(f"approx_top_k(word, {max_tracked}, {max_tracked})").alias("estimates")
        )
        .select("snapshot_date", inline("estimates").alias("word", "count"))
        .join(daily, "snapshot_date")
    )
    is_frequent = col("word").isNotNull() & (
        col("count") / col("day_observations") >= min_share
    )
    return counts.filter(is_frequent).select(
        "snapshot_date",
        "word",
        "day_observations",
        col("count").alias("estimated_count"),
    )
