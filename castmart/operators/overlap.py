"""Exact Jaccard neighbours of sets, by a prefix-filtered similarity join.

Items (games) are sets of members (streamers), and members are taken rarest first. Two items only
ever meet through a member that they share.

*Narrow* members come first. A join counts them per pair, which shuffles at most ``wide_degree``
rows per membership and never gathers a large item's members. The few *wide* members of an item,
such as bots that stream everything, travel with it as a list, and complete those counts.

That leaves the pairs that share only wide members. An item looks for them through a prefix of its
list alone: it stops where too few members are left to reach its bar. Tasks search blocks of items
and pass on only a few partners of each, so a wide member never has its items paired in a shuffle.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    stack,
    struct,
    when,
    zeroifnull,
)

from castmart.operators.ranking import top_per_key
from castmart.operators.skew import (
    SALT_COLUMN,
    add_salt,
    find_hot_keys,
    replicate_per_salt,
    salted_join,
)
from castmart.session import materialize

# The block search travels with the job, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A member of more items than this is wide. Results do not depend on either number.
WIDE_DEGREE = 256
BLOCK_ITEMS = 4096

# Picks one seeker's partners, given per offered item the shared members, the size of the union, and
# a label that starts as its place and is the chooser's to change within a block.
PairSelector = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
_PAIRS_SCHEMA = pa.schema(
    {
        "item": "string",
        "other": "string",
        "size": "int64",
        "shared": "int64",
        "either": "int64",
    }
)


def closest_items(
    memberships: DataFrame, places: int, min_shared: int, wide_degree: int = WIDE_DEGREE
) -> DataFrame:
    """Each item's first ``places`` partners by similarity, then shared members, then id.

    ``memberships`` holds distinct (item, member) rows of text and is read several times. Returns
    ``item``, ``place``, ``other``, ``shared``, ``size`` (the item's) and ``similarity``.
    """

    def best(pairs: DataFrame) -> DataFrame:
        ranked = pairs.withColumn("similarity", col("shared") / col("either"))
        order = [desc("similarity"), desc("shared"), "other"]
        return top_per_key(ranked, ["item"], order, places)

    items, has_wide, pairs = _pairs_via_narrow_members(
        memberships, min_shared, wide_degree
    )
    found = best(pairs)
    if has_wide:
        found = materialize(found)
        bars = found.filter(col("place") == places).select("item", "similarity")
        items = items.join(bars, "item", "left")
        choose = partial(_select_closest, places)
        bar = zeroifnull("similarity")
        more = _through_wide_members(items, bar, min_shared, places, choose)
        # Where both searches found a pair, the first has counted its narrow members too.
        both = found.select(*more.columns).union(more).groupBy("item", "other", "size")
        found = best(
            both.agg(F.max("shared").alias("shared"), F.min("either").alias("either"))
        )
    return found.select("item", "place", "other", "shared", "size", "similarity")


def spanning_pairs(
    memberships: DataFrame, one_in: int, min_shared: int, wide_degree: int = WIDE_DEGREE
) -> DataFrame:
    """Enough pairs of ``item`` and ``other`` to connect the same items as all links do.

    Items are linked if they share ``min_shared`` members, and one in ``one_in`` of either's.
    """
    items, has_wide, pairs = _pairs_via_narrow_members(
        memberships, min_shared, wide_degree
    )
    if has_wide:
        choose = partial(_select_spanning, one_in)
        bar = lit(1 / one_in)
        pairs = pairs.unionByName(
            _through_wide_members(items, bar, min_shared, 1, choose)
        )
    return pairs.filter(one_in * col("shared") >= col("either")).select("item", "other")


def _pairs_via_narrow_members(
    memberships: DataFrame, min_shared: int, wide_degree: int
) -> tuple[DataFrame, bool, DataFrame]:
    """The items with their ``wide`` lists, whether any is filled, and the pairs found so far."""
    memberships = memberships.toDF("item", "member")
    degrees = memberships.groupBy("member").agg(count("*").alias("degree"))
    wide = materialize(degrees.filter(col("degree") > wide_degree))
    marked = salted_join(memberships, wide, ["member"], ["item"])
    is_wide = col("degree").isNotNull()
    rarest_first = sort_array(collect_list(when(is_wide, struct("degree", "member"))))
    items = marked.groupBy("item").agg(count("*"), rarest_first["member"])
    items = materialize(items.toDF("item", "size", "wide"))

    narrow = (
        marked.filter(~is_wide)
        .groupBy("member")
        .agg(collect_list("item").alias("items"))
    )
    met = narrow.select("items", explode("items").alias("item"))
    met = met.select("item", explode("items").alias("other")).filter("item < other")
    counted = met.groupBy("item", "other").count()
    # An item with many partners has many members too, and those are cheaper to count.
    counted = salted_join(
        counted, items, ["item"], ["other"], "inner", count_on=memberships
    )
    others = items.toDF("other", "other_size", "other_wide")
    as_other = memberships.toDF("other", "member")
    counted = salted_join(
        counted, others, ["other"], ["item"], "inner", count_on=as_other
    )

    shared = col("count") + size(array_intersect("wide", "other_wide"))
    both_ways = stack(lit(2), "item", "other", "size", "other", "item", "other_size")
    pairs = counted.filter(shared >= min_shared).select(
        both_ways.alias("item", "other", "size"),
        shared.alias("shared"),
        (col("size") + col("other_size") - shared).alias("either"),
    )
    return items, not wide.isEmpty(), pairs


def _through_wide_members(
    items: DataFrame, bar: Column, min_shared: int, partners: int, choose: PairSelector
) -> DataFrame:
    """The pairs that ``choose`` picks, measured by their wide members alone.

    A pair is found at its rarest common member, from which on both lists must be long enough. Of
    the items whose lists end alike from there, only the smallest can be anyone's best ``partners``.
    """
    rows = items.select("*", posexplode("wide").alias("position", "member"))
    rows = rows.withColumn("rest", F.slice("wide", col("position") + 1, size("wide")))
    rows = rows.filter(size("rest") >= min_shared)
    columns = ["member", "item", "size", "rest"]
    seekers = materialize(
        rows.filter(size("rest") / col("size") >= bar).select(*columns)
    )
    offers = top_per_key(
        rows.select(*columns), ["rest"], ["size", "item"], partners + 1
    )
    offers = materialize(offers.drop("place"))

    def in_blocks(own: DataFrame, opposite: DataFrame, *names: str) -> DataFrame:
        cut, copied = (
            find_hot_keys(side, ["member"], BLOCK_ITEMS) for side in (own, opposite)
        )
        blocks = add_salt(own, ["member"], ["item"], cut).withColumnRenamed(
            SALT_COLUMN, names[0]
        )
        return replicate_per_salt(blocks, ["member"], copied).withColumnRenamed(
            SALT_COLUMN, names[1]
        )

    def search(seeking: pa.Table, offered: pa.Table) -> pa.Table:
        return _search_block(seeking, offered.sort_by("item"), min_shared, choose)

    keys = ["member", "row_block", "column_block"]
    left = in_blocks(seekers, offers, "row_block", "column_block").groupBy(*keys)
    right = in_blocks(offers, seekers, "column_block", "row_block").groupBy(*keys)
    schema = "item string, other string, size long, shared long, either long"
    return left.cogroup(right).applyInArrow(search, schema)


def _search_block(
    seeking: pa.Table, offered: pa.Table, min_shared: int, choose: PairSelector
) -> pa.Table:
    others = offered["item"].to_pylist()
    sizes = offered["size"].to_numpy()
    place_of = {other: place for place, other in enumerate(others)}
    holders = defaultdict(list)
    for place, members in enumerate(offered["rest"].to_pylist()):
        for member in members:
            holders[member].append(place)
    postings = {member: np.array(places) for member, places in holders.items()}

    found, labels = [], np.arange(len(others))
    for seeker in seeking.to_pylist() if others else ():
        hits = np.concatenate(
            [postings[member] for member in seeker["rest"] if member in postings]
        )
        shared = np.bincount(hits, minlength=len(others))
        shared[shared < min_shared] = 0
        if seeker["item"] in place_of:
            shared[place_of[seeker["item"]]] = 0
        either = seeker["size"] + sizes - shared
        for place in choose(shared, either, labels):
            partner = {
                "other": others[place],
                "shared": shared[place],
                "either": either[place],
            }
            found.append(seeker | partner)
    return pa.Table.from_pylist(found, _PAIRS_SCHEMA)


def _select_closest(
    places: int, shared: np.ndarray, either: np.ndarray, _: np.ndarray
) -> np.ndarray:
    similarity = shared / either
    last = -min(places, len(shared))
    best = np.flatnonzero(
        (similarity >= np.partition(similarity, last)[last]) & (shared > 0)
    )
    return best[np.lexsort((best, -shared[best], -similarity[best]))[:places]]


def _select_spanning(
    one_in: int, shared: np.ndarray, either: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """One link to each group that the block's links so far have formed; those groups then merge."""
    linked = np.flatnonzero(one_in * shared >= either)
    reached, first = np.unique(groups[linked], return_index=True)
    if len(reached) > 1:
        groups[np.isin(groups, reached)] = reached[0]
    return linked[first]
