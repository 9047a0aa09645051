"""Approximate nearest sets by Jaccard similarity, at a fixed cost per set.

Equal sets are searched once. The distinct ones meet in a fixed number of MinHash bands. Within a
bucket they are sorted by further hashes (an LSH forest: Bawa, Condie and Ganesan, 2005), so the
more alike two sets are, the closer they sort, and each meets only the few that follow it. Only ids,
keys and short signatures are shuffled for that. The likeliest candidates of each set are then
measured on their elements. Similarities are exact; the search may miss a neighbour.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    shiftrightunsigned,
    size,
    stack,
    struct,
    xxhash64,
)

from castmart.operators.ranking import top_per_key
from castmart.operators.skew import salted_join
from castmart.session import materialize

# Two sets of similarity 0.5 share one of these bands with a chance of 1 - (1 - 0.5 ** 3) ** 64,
# which is 99.98%. Even the commonest bucket holds only a part of one band's rows.
BANDS = 64
_BUCKET_HASHES = 3
_SORT_HASHES = 8
_LOOKAHEAD = 2
# A signature keeps the last four bits of each hash, sixteen to a number.
_NUM_HASHES = 64
_SIGNATURE_COLUMNS = [f"signature_{number}" for number in range(_NUM_HASHES // 16)]
_CANDIDATES_PER_NEIGHBOUR = 2
# These bands go first, to learn how well a pair from the others must agree to be worth a shuffle.
_PILOT_BANDS = 8
# Sets of up to this size are measured as lists, and larger ones element by element.
_LIST_ELEMENTS = 1024


def nearest_sets(elements: DataFrame, limit: int, min_similarity: float) -> DataFrame:
    """Up to ``limit`` rows of ``item``, ``other`` and ``similarity`` per item.

    ``elements`` holds (item, element) rows, repeats allowed. The result is the same on every run.
    """
    # With an item's elements side by side, it is summarised once and not once per task.
    elements = materialize(
        elements.toDF("item", "element").distinct().hint("rebalance", "item")
    )
    items = materialize(_compute_signatures(elements))
    # A few items stand for each kind of set, and the first of them is searched.
    delegates = materialize(top_per_key(items, ["kind"], ["item"], limit + 1))
    sets = delegates.filter("place = 1")

    pairs = _top_candidate_pairs(sets, _CANDIDATES_PER_NEIGHBOUR * limit)
    measured = _compute_exact_similarity(materialize(pairs), elements, sets)
    alike = _symmetrize_pairs(
        measured.filter(col("similarity") >= min_similarity), "similarity"
    )
    kinds = alike.union(sets.select("kind", "kind", lit(1.0)))

    closest = [desc("similarity"), "other"]
    kinds = top_per_key(kinds, ["item"], closest, limit + 1).drop("place")
    kinds = materialize(kinds.toDF("kind", "other_kind", "similarity"))
    others = delegates.select("kind", "item").toDF("other_kind", "other")
    offers = salted_join(kinds, others, ["other_kind"], ["kind"], "inner")
    offers = materialize(top_per_key(offers, ["kind"], closest, limit + 1))
    found = salted_join(
        items.select("item", "kind"), offers, ["kind"], ["item"], "inner"
    )
    found = top_per_key(found.filter("item != other"), ["item"], closest, limit)
    return found.select("item", "other", "similarity")


def generate_candidates(sets: DataFrame, bands: range = range(BANDS)) -> DataFrame:
    """Each set with its followers in some bands, and how many of their hashes seem to agree.

    If ``sets`` has a column ``bar``, both sets' values come along as ``bar`` and ``other_bar``.
    """
    bar = col("bar") if "bar" in sets.columns else lit(0).alias("bar")
    rows = _explode_bands(sets, bands).select(
        "bucket", "position", "item", *_SIGNATURE_COLUMNS, bar
    )
    in_order = Window.partitionBy("bucket").orderBy("position", "item")
    own = struct("item", *_SIGNATURE_COLUMNS, "bar")
    followers = array(*[lead(own, gap + 1).over(in_order) for gap in range(_LOOKAHEAD)])
    # Shuffled first, so that the item does not travel a second time inside the struct.
    met = rows.repartition("bucket").select(
        own.alias("own"), followers.alias("followers")
    )
    met = met.select("own", explode("followers").alias("next")).filter(
        col("next").isNotNull()
    )
    differing = sum(
        _count_differing_nibbles(col(f"own.{n}"), col(f"next.{n}"))
        for n in _SIGNATURE_COLUMNS
    )
    pairs = met.select(
        "own.item", "next.item", _NUM_HASHES - differing, "own.bar", "next.bar"
    )
    return pairs.toDF("item", "other", "agreement", "bar", "other_bar")


def _top_candidate_pairs(sets: DataFrame, each: int) -> DataFrame:
    """Once each, the pairs in which one set is among the ``each`` best candidates of the other.

    A candidate that agrees less than a set's last choice from the pilot bands cannot be chosen in
    the end either, so it is dropped where it is found.
    """

    def best(offers: DataFrame) -> DataFrame:
        once = offers.repartition("item").distinct()
        return top_per_key(once, ["item"], [desc("agreement"), "other"], each)

    pilot = materialize(
        best(
            _symmetrize_pairs(
                generate_candidates(sets, range(_PILOT_BANDS)), "agreement"
            )
        )
    )
    bars = pilot.filter(col("place") == each).select(
        "item", col("agreement").alias("bar")
    )
    met = generate_candidates(
        sets.join(bars, "item", "left").fillna({"bar": 0}), range(_PILOT_BANDS, BANDS)
    )
    ends = stack(lit(2), "item", "other", "bar", "other", "item", "other_bar")
    offers = met.select(ends.alias("item", "other", "bar"), "agreement").filter(
        "agreement >= bar"
    )
    chosen = best(offers.drop("bar").union(pilot.drop("place"))).filter("item != other")
    pairs = chosen.select(least("item", "other"), greatest("item", "other"))
    return pairs.toDF("item", "other").distinct()


def _compute_signatures(elements: DataFrame) -> DataFrame:
    """Per item its size, a 128-bit digest of its set as ``kind``, and its MinHash values."""
    digest = [
        bit_xor(xxhash64(lit(half), "element")).alias(half) for half in ("high", "low")
    ]
    hashed = elements.withColumn("code", xxhash64("element"))
    summaries = hashed.groupBy("item").agg(
        count("*").alias("size"),
        struct(*digest).alias("kind"),
        *[
            expr(f"min(hash({seed}, code)) AS hash_{seed}")
            for seed in range(_NUM_HASHES)
        ],
    )
    packed = [
        _pack_hashes(range(first, first + 16), 4) for first in range(0, _NUM_HASHES, 16)
    ]
    return summaries.withColumns(dict(zip(_SIGNATURE_COLUMNS, map(expr, packed))))


def _explode_bands(sets: DataFrame, bands: range) -> DataFrame:
    """Each set once per band, with its ``bucket`` and its ``position`` within that."""
    drawn = range(_BUCKET_HASHES + _SORT_HASHES)

    def band(number: int) -> str:
        seeds = random.Random(number).sample(range(_NUM_HASHES), len(drawn))
        return f"struct({number} AS band, array({', '.join(map(str, seeds))}) AS seeds)"

    names = [f"hash_{seed}" for seed in range(_NUM_HASHES)]
    listed = sets.withColumn("hashes", array(*names)).drop(*names)
    rows = listed.selectExpr("*", f"inline(array({', '.join(map(band, bands))}))")
    rows = rows.selectExpr("*", *[f"hashes[seeds[{n}]] AS hash_{n}" for n in drawn])
    bucket = xxhash64("band", *names[:_BUCKET_HASHES])
    position = expr(_pack_hashes(drawn[_BUCKET_HASHES:], 64 // _SORT_HASHES))
    return rows.withColumns({"bucket": bucket, "position": position})


def _pack_hashes(seeds, bits: int) -> str:
    """The last ``bits`` of some MinHash values, side by side in one number."""
    parts = (
        f"shiftleft(hash_{s} & {2**bits - 1}L, {bits * n})" for n, s in enumerate(seeds)
    )
    return " | ".join(parts)


def _count_differing_nibbles(one: Column, other: Column) -> Column:
    bits = one.bitwiseXOR(other)
    for shift in (2, 1):
        bits = bits.bitwiseOR(shiftrightunsigned(bits, shift))
    return bit_count(bits.bitwiseAND(0x1111111111111111))


def _symmetrize_pairs(pairs: DataFrame, figure: str) -> DataFrame:
    ends = stack(lit(2), "item", "other", "other", "item").alias("item", "other")
    return pairs.select(ends, figure)


def _compute_exact_similarity(
    pairs: DataFrame, elements: DataFrame, sets: DataFrame
) -> DataFrame:
    """The exact ``similarity`` of pairs of items, which are returned as their kinds."""
    described = sets.select("item", "kind", "size")
    is_large = col("size") > _LIST_ELEMENTS
    sized = _count_shared_by_arrays(pairs, elements, described.filter(~is_large))
    large = described.filter(is_large).select("item")
    if not large.isEmpty():
        one, two = (
            pairs.join(large.toDF(end), end, "left_semi") for end in pairs.columns
        )
        rest = materialize(one.unionByName(two).distinct())
        sized = sized.unionByName(_count_shared_by_join(rest, elements, described))
    similarity = col("count") / (col("size") + col("other_size") - col("count"))
    return sized.select("kind", "other_kind", similarity).toDF(
        "item", "other", "similarity"
    )


def _count_shared_by_arrays(
    pairs: DataFrame, elements: DataFrame, described: DataFrame
) -> DataFrame:
    """The ``count`` of common elements, if any, of the pairs whose sets are both described."""
    members = salted_join(
        elements, described.select("item"), ["item"], ["element"], "left_semi"
    )
    lists = members.groupBy("item").agg(collect_list("element").alias("list"))
    lists = materialize(described.join(lists, "item"))
    others = lists.toDF("other", "other_kind", "other_size", "other_list")
    both = pairs.join(lists, "item").join(others, "other")
    counted = both.withColumn(
        "count", size(array_intersect("list", "other_list")).cast("long")
    )
    return counted.filter(col("count") > 0).drop("list", "other_list")


def _count_shared_by_join(
    pairs: DataFrame, elements: DataFrame, described: DataFrame
) -> DataFrame:
    """``_shared_in_lists`` for sets of any size."""
    wanted = salted_join(elements, pairs, ["item"], ["element"], "inner")
    common = wanted.join(
        elements.withColumnRenamed("item", "other"), ["other", "element"]
    )
    sized = common.groupBy("item", "other").count().join(described, "item")
    return sized.join(described.toDF("other", "other_kind", "other_size"), "other")
