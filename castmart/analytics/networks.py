"""Graph and similarity analytics based on shared streamers, game switches, tags and logins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    transform,
)

from castmart.analytics.broadcasts import switch_flows
from castmart.functions.text import clean_tags, empty_as_null, is_non_empty
from castmart.operators.components import connected_components
from castmart.operators.neighbours import nearest_sets
from castmart.operators.overlap import closest_items, spanning_pairs
from castmart.operators.random_walk import pagerank
from castmart.operators.skew import salted_join
from castmart.plans.facts import streamer_games
from castmart.session import materialize


def related_games(facts: DataFrame, top_n: int = 10, min_shared: int = 2) -> DataFrame:
    """Return each game's most similar games by exact Jaccard similarity of their streamer sets."""
    game_streamers = materialize(streamer_games(facts).select("game_id", "user_id"))
    neighbours = closest_items(game_streamers, top_n, min_shared).drop("size")
    return neighbours.toDF(
        "game_id", "place", "related_game_id", "shared_streamers", "similarity"
    )


def game_communities(
    facts: DataFrame, min_shared: int = 2, overlap_divisor: int = 5
) -> DataFrame:
    """Group games into communities (connected components) and report each community's size.

    Two games have an edge if they share at least ``min_shared`` streamers, making up at least
    ``1 / overlap_divisor`` of those who stream either game. A community's ID is its lowest game ID.
    """
    game_streamers = materialize(streamer_games(facts).select("game_id", "user_id"))
    edges = spanning_pairs(game_streamers, overlap_divisor, min_shared)
    components = connected_components(edges).toDF("game_id", "first_game")

    community_id = coalesce("first_game", "game_id")
    memberships = salted_join(game_streamers, components, ["game_id"], ["user_id"])
    memberships = memberships.withColumn("community_id", community_id)
    games = memberships.groupBy("game_id", "community_id").agg(
        count("*").alias("streamers")
    )
    community_sizes = memberships.groupBy("community_id").agg(
        count_distinct("game_id").alias("community_games"),
        count_distinct("user_id").alias("community_streamers"),
    )
    return salted_join(games, community_sizes, ["community_id"], ["game_id"]).select(
        "game_id", "streamers", "community_id", "community_games", "community_streamers"
    )


def switch_centrality(facts: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each game's weighted PageRank in the graph of mid-broadcast switches.

    ``score`` is the stationary probability of a random walk over the switches; see ``pagerank``.
    """
    edges = materialize(
        switch_flows(facts).select("from_game_id", "to_game_id", "switches")
    )
    valid_facts = facts.filter(col("stream_id").isNotNull() & is_non_empty("game_id"))
    degree_contributions = [
        valid_facts.select("game_id", lit(0).alias("into"), lit(0).alias("out_of")),
        edges.select("to_game_id", "switches", lit(0)),
        edges.select("from_game_id", lit(0), "switches"),
    ]
    games = materialize(
        reduce(DataFrame.union, degree_contributions)
        .groupBy("game_id")
        .agg(F.sum("into").alias("switches_in"), F.sum("out_of").alias("switches_out"))
    )
    scores = pagerank(games.select("game_id"), edges, damping).toDF("game_id", "score")
    return games.join(scores, "game_id")


def similar_streamers(
    facts: DataFrame, limit: int = 5, min_similarity: float = 0.25
) -> DataFrame:
    """Find streamers' approximate nearest neighbours by games and tags; see ``nearest_sets``."""
    game = concat(lit("game:"), empty_as_null("game_id"))
    tags = transform(clean_tags("tags"), lambda tag: concat(lit("tag:"), tag))
    features = array_compact(array_append(coalesce(tags, array()), game))
    activity = facts.filter(col("user_id").isNotNull()).select(
        "user_id", "game_id", "tags"
    )
    streamer_features = activity.distinct().select("user_id", explode(features))
    neighbours = nearest_sets(streamer_features, limit, min_similarity)
    return neighbours.toDF("user_id", "similar_user_id", "similarity")


def login_handover_groups(
    raw_streams: DataFrame, streamers_dim: DataFrame
) -> DataFrame:
    """Group accounts connected by reused logins, which make lookups by login ambiguous.

    Each account is linked only to the lowest user ID that used the same login. This gives the
    same connected components as linking every pair.
    """
    account_cols = ["user_id", "user_login"]
    user_logins = materialize(
        raw_streams.select(*account_cols)
        .union(streamers_dim.select(*account_cols))
        .filter(col("user_id").isNotNull() & is_non_empty("user_login"))
        .select("user_id", lower("user_login").alias("login"))
        .distinct()
    )
    shared_logins = (
        user_logins.groupBy("login")
        .agg(F.min("user_id").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = materialize(
        salted_join(user_logins, shared_logins, ["login"], ["user_id"], "inner")
    )
    members = connected_components(edges.select("user_id", "first_holder"))
    members = members.toDF("user_id", "group_id")

    def count_by(df: DataFrame, key: str, output_col: str) -> DataFrame:
        return df.groupBy(key).agg(count("*").alias(output_col))

    return (
        salted_join(
            members,
            count_by(members, "group_id", "group_size"),
            ["group_id"],
            ["user_id"],
        )
        .join(count_by(user_logins, "user_id", "logins"), "user_id")
        .join(count_by(edges, "user_id", "shared_logins"), "user_id")
    )
