"""Tag and title analytics: tag reach, keywords per game and frequent tag itemsets."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    length,
    lit,
    max_by,
    product,
    size,
    sort_array,
    try_divide,
    when,
)

from castmart.functions.text import clean_tags, is_non_empty, tags_text, title_words
from castmart.functions.times import week_start
from castmart.operators.ranking import top_per_key
from castmart.operators.skew import salted_join
from castmart.plans.facts import observations, viewer_hours
from castmart.session import materialize


def tag_weekly_reach(facts: DataFrame) -> DataFrame:
    """Return observations, streamers, viewer hours and total audience share per week and tag."""
    week = week_start("snapshot_datetime").alias("week_start")
    observed = observations(facts, "user_id", "viewer_count", "tags")
    # Append a null tag to every observation to compute the weekly totals in the same pass.
    tags = array_append(coalesce(clean_tags("tags"), array()), lit(None).cast("string"))
    totals = materialize(
        observed.select(week, "user_id", "viewer_count", explode(tags).alias("tag"))
        .groupBy("week_start", "tag")
        .agg(
            count("*").alias("observations"),
            count_distinct("user_id").alias("streamers"),
            viewer_hours(),
        )
    )
    reach = totals.filter("tag IS NOT NULL")
    weekly_totals = totals.filter("tag IS NULL").selectExpr(
        "week_start", "viewer_hours AS whole"
    )
    return reach.join(broadcast(weekly_totals), "week_start", "left").select(
        *reach.columns, try_divide("viewer_hours", "whole").alias("viewer_share")
    )


def title_keywords(
    facts: DataFrame, top_n: int = 10, min_doc_freq: int = 2
) -> DataFrame:
    """Return each game's top title keywords: words frequent in that game and rare in others.

    A document contains all title words for one (broadcast, game) pair. A word's score is its
    squared document frequency within the game divided by its overall document frequency. A
    broadcast has at most one title per snapshot and rarely changes it, so the collected sets of
    titles stay small.
    """
    valid_facts = facts.filter(col("stream_id").isNotNull() & is_non_empty("game_id"))
    per_game = (
        valid_facts.groupBy("stream_id", "game_id")
        .agg(array_join(collect_set("title"), " ").alias("document"))
        .select("game_id", explode(title_words("document")).alias("word"))
        .filter(length("word") > 1)
        .groupBy("game_id", "word")
        .agg(count("*").alias("game_documents"))
    )
    overall = per_game.groupBy("word").agg(
        F.sum("game_documents").alias("all_documents")
    )
    doc_freq = col("game_documents")
    scored = salted_join(
        per_game.filter(doc_freq >= min_doc_freq), overall, ["word"], ["game_id"]
    )
    scored = scored.withColumn(
        "score", doc_freq.cast("double") * doc_freq / col("all_documents")
    )
    return top_per_key(scored, ["game_id"], [desc("score"), "word"], top_n).select(
        "game_id", "place", "word", "game_documents", "all_documents", "score"
    )


def frequent_tag_sets(
    facts: DataFrame, support_divisor: int = 200, min_broadcasts: int = 2
) -> DataFrame:
    """Mine itemsets of two or more tags with support of at least ``1 / support_divisor``.

    Each basket holds a broadcast's latest non-null tags. ``lift`` is an itemset's support divided
    by its expected support if the tags were independent. Parallel FP-growth finds itemsets of any
    size without enumerating each basket's subsets, and merges identical baskets before the shuffle.
    """
    tagged_at = when(col("tags").isNotNull(), col("snapshot_datetime"))
    baskets = materialize(
        facts.filter(col("stream_id").isNotNull())
        .groupBy("stream_id")
        .agg(max_by("tags", tagged_at).alias("tags"))
        .select(coalesce(clean_tags("tags"), array()).alias("items"))
    )
    num_broadcasts = max(baskets.count(), min_broadcasts)
    min_count = max(min_broadcasts, math.ceil(num_broadcasts / support_divisor))
    # FP-growth converts minSupport back to a count by rounding up, so subtract 0.5 to keep
    # floating-point error from raising the threshold.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / num_broadcasts)
    support = col("freq") / num_broadcasts
    itemsets = materialize(fp_growth.fit(baskets).freqItemsets)

    singletons = itemsets.filter(size("items") == 1).select(col("items")[0], support)
    return (
        itemsets.filter(size("items") > 1)
        .withColumn("tag", explode("items"))
        .join(singletons.toDF("tag", "tag_support"), "tag")
        .groupBy("items", "freq")
        .agg(product("tag_support").alias("by_chance"))
        .select(
            tags_text(sort_array("items")).alias("tags_text"),
            size("items").alias("set_size"),
            col("freq").alias("broadcasts"),
            support.alias("support"),
            (support / col("by_chance")).alias("lift"),
        )
    )
