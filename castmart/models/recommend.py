"""Recommend games to streamers using item-based collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, desc, explode, lit, sequence

from castmart.operators.overlap import closest_items
from castmart.operators.ranking import rank_by_count, top_per_key
from castmart.operators.skew import ROWS_PER_SALT, salted_join
from castmart.plans.days import Bound, to_date, to_day
from castmart.plans.facts import streamer_games
from castmart.session import materialize, run_concurrently

# Pseudocount added to each game's streamer count to down-weight games with very few streamers.
_SHRINKAGE = 5
_POPULARITY_WEIGHT = 0.5
# Fixed-point scale: votes are summed as integers so the total does not depend on row order.
_VOTE_SCALE = 10**9


def recommend_games(
    facts: DataFrame,
    cutoff: Bound | None = None,
    places: int = 10,
    neighbours: int = 20,
) -> DataFrame:
    """Recommend the top ``places`` games that each streamer has not streamed before ``cutoff``.

    This is a k-nearest-neighbour model over games. Each of a streamer's games votes for its
    ``neighbours`` most similar games, weighted by the share of its streamers who also stream them.
    Popular games also get a vote, and enough of them are included to fill every list.
    """
    if cutoff is not None:
        facts = facts.filter(col("snapshot_date") < int(to_day(to_date(cutoff))))
    interactions = materialize(streamer_games(facts))

    neighbour_votes, popularity_votes = run_concurrently(
        facts.sparkSession,
        lambda: _neighbour_votes(interactions, neighbours),
        lambda: _popularity_votes(interactions, places),
    )
    # A null vote marks a game as already streamed, which excludes it for that streamer.
    votes = neighbour_votes.union(popularity_votes).union(
        interactions.withColumn("vote", lit(None))
    )
    candidates = votes.groupBy("user_id", "game_id").agg(
        F.sum((col("vote") * _VOTE_SCALE).cast("long")).alias("votes"),
        bool_and(col("vote").isNotNull()).alias("is_new"),
    )
    order_by = [desc("votes"), "game_id"]
    top_games = top_per_key(candidates.filter("is_new"), ["user_id"], order_by, places)
    return top_games.select("user_id", "place", "game_id")


def _neighbour_votes(interactions: DataFrame, neighbours: int) -> DataFrame:
    similarities = closest_items(
        interactions.select("game_id", "user_id"), neighbours, min_shared=1
    ).select(
        col("item").alias("game_id"),
        "other",
        (col("shared") / (col("size") + _SHRINKAGE)).alias("vote"),
    )
    rows_per_salt = ROWS_PER_SALT // neighbours
    votes = salted_join(
        interactions,
        materialize(similarities),
        ["game_id"],
        ["user_id"],
        rows_per_piece=rows_per_salt,
    )
    return votes.select("user_id", col("other").alias("game_id"), "vote")


def _popularity_votes(interactions: DataFrame, places: int) -> DataFrame:
    """Return votes for the n + ``places`` most popular games for each streamer with n games.

    This leaves enough candidates after already streamed games are excluded.
    """
    games = interactions.groupBy("game_id").agg(count("*").alias("streamers"))
    ranked_games = materialize(rank_by_count(games, "streamers", "game_id", "position"))
    streamers = interactions.groupBy("user_id").count()
    rank = explode(sequence(lit(1).cast("long"), col("count") + places))
    candidate_ranks = streamers.select("user_id", rank.alias("position"))
    vote = _POPULARITY_WEIGHT * col("streamers") / streamers.agg(count("*")).scalar()
    candidates = salted_join(
        candidate_ranks, ranked_games, ["position"], ["user_id"], "inner"
    )
    return candidates.select("user_id", "game_id", vote.alias("vote"))
