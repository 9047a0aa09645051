"""Mix sources to target weights by pivotal dependent rounding, using only DataFrame functions.

A source's target gives each of its documents a fractional copy count. Fractions are rounded in
pairs: allocated words are randomly transferred between two documents until one has an integer
count, and the other carries the remainder forward (Deville and Tillé, 1998). Each step preserves
the total word allocation and every document's expected copy count. Remainders are combined by tree
reduction, so no task has to process an entire source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from castmart.llm.frames import (
    WORD_PATTERN,
    salted_join_groups,
    with_sorted_index,
    text_or_empty,
)
from castmart.session import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a function that looks up weights by source name; ``None`` matches a null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        source = col("source")
        cases = [
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", coalesce(*cases, lit(float(default_weight)))
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that cycles ``weights`` over sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_array = lit([float(weight) for weight in weights])
        indexed = with_sorted_index(sources, asc_nulls_last("source"), "place")
        return indexed.withColumn(
            "weight", weight_array[col("place") % len(weights)]
        ).drop("place")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` to include in the mix.

    Returns ``doc_id``, ``source``, ``size`` (in words), ``source_size``, ``target`` (per source, in
    words), ``copies`` and ``taken``. A budget of ``scale`` times the total word count is split
    across sources by weight. Each target is capped at ``max_copies`` times the source size, and the
    excess is redistributed. A source deviates from its target by at most half a document. The
    result depends on ``seed``, not on partitioning.

    Null is treated as a regular source. Null or blank text has size 0 and its copy count is rounded
    down, or set to one if its source has no words. Duplicate rows and null ids are rounded
    individually. Other columns are ignored, and empty input produces empty output.
    """
    if scale < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "scale must be at least 0, max_copies at least 1 and fan_in at least 2"
        )
    sizes = docs.select("doc_id", "source", _size().alias("size"))
    duplicate_index = row_number().over(
        Window.partitionBy(*sizes.columns).orderBy("size")
    )
    sizes = materialize(
        sizes.withColumn("unit", struct("doc_id", duplicate_index.alias("repeat")))
    )

    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources = materialize(weight_fn(materialize(totals)))
    targets = _compute_source_targets(sources, scale, max_copies).withColumn(
        "pool", struct("source")
    )
    df = salted_join_groups(
        sizes.withColumn("pool", struct("source")),
        targets.drop("source"),
        ["pool"],
        ["unit"],
        "documents",
    )
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(1.0))
    df = df.withColumns(
        {"whole": floor(sampling_rate), "words": (sampling_rate % 1) * col("size")}
    )

    max_source_docs = sources.agg(F.max("documents")).first()[0] or 0
    rounded_up = _select_rounded_up(
        df.filter("words > 0"), max_source_docs, seed, fan_in
    )
    # Force a sort-merge join: materialized ids compress so well that the planner would
    # underestimate their size and broadcast them.
    rounded_up = rounded_up.withColumn("extra", lit(1)).hint("merge")
    df = df.join(rounded_up, ["pool", "unit", "size"], "left")
    copies = col("whole") + coalesce("extra", lit(0))
    return df.select(
        *["doc_id", "source", "size", "source_size", "target"],
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from ``plan_mix``, keeping all columns."""

    def build_join_key(size: Column) -> Column:
        """Build a single string key so the window and the join share one shuffle of the texts."""
        return to_json(struct("doc_id", "source", size.alias("size"))).alias("key")

    df = docs.select(struct("*").alias("row"), build_join_key(_size()))
    key_window = Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    df = df.withColumn("repeat", row_number().over(key_window) - 1)
    # Rows with the same key are indistinguishable in the plan, so distribute their copies evenly.
    counts = plan.groupBy(build_join_key(col("size")))
    counts = counts.agg(F.sum("copies").alias("copies"), count("*").alias("alike"))
    exploded_copies = explode(
        array_repeat(lit(0), expr("int((copies + repeat) DIV alike)"))
    )
    return df.join(counts, "key").select("row", exploded_copies).select("row.*")


def _size() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def _compute_source_targets(
    sources: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Words per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    weight = col("weight")
    cap = (col("source_size") * max_copies).cast("double")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = F.sum("source_size") * scale - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level, min_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight))), F.min(weight)
        ).first()
        if min_weight is not None and min_weight < 0:
            raise ValueError("weights must not be negative")
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(weight * level, cap))
        level = next_level


def _select_rounded_up(
    df: DataFrame, max_source_docs: int, seed: int, fan_in: int
) -> DataFrame:
    """Return ``pool``, ``unit`` and ``size`` for documents whose copy count is rounded up."""
    n_leaves = ceil(col("documents") / fan_in)
    pending = df.select(
        "pool",
        pmod(xxhash64("unit", "size", lit(seed)), n_leaves).alias("node"),
        _entry_struct(struct("size", "unit"), col("words")).alias("entry"),
    )
    rounded_up, level = [], 0
    while level == 0 or fan_in**level < max_source_docs:
        nodes = materialize(_reduce_nodes(pending, seed))
        rounded_up.append(nodes.select("pool", inline("raised")))
        parent = floor(col("node") / fan_in)
        pending = nodes.select("pool", parent.alias("node"), col("open").alias("entry"))
        level += 1
    roots = pending.filter(2 * col("entry.words") >= col("entry.document.size"))
    return reduce(
        DataFrame.unionByName, rounded_up, roots.select("pool", "entry.document.*")
    )


def _reduce_nodes(pending: DataFrame, seed: int) -> DataFrame:
    """Reduce each node to its rounded-up documents (``raised``) and one pending entry (``open``).

    Longer documents are processed first, giving them the most chances to resolve before the root.
    """
    entries = sort_array(collect_list("entry"), asc=False).alias("entries")
    nodes = pending.groupBy("pool", "node").agg(entries)
    initial_state = _state_struct(col("entries")[0], F.slice("entries.document", 1, 0))
    remaining = F.slice("entries", 2, F.size("entries"))
    final_state = aggregate(
        remaining,
        initial_state,
        lambda state, entry: _pivotal_sampling_step(state, entry, seed),
    )
    return nodes.select("pool", "node", inline(array(final_state)))


def _pivotal_sampling_step(state: Column, incoming: Column, seed: int) -> Column:
    """Reallocate words between the pending and incoming entries until one is rounded up or down."""
    pending = state["open"]
    rounded_up = state["raised"]
    total_words = pending["words"] + incoming["words"]

    def max_gain(entry: Column) -> Column:
        return least(entry["document"]["size"], total_words) - entry["words"]

    def transfer_words(recipient: Column, donor: Column) -> Column:
        size = recipient["document"]["size"]
        recipient_rounded_up = _state_struct(
            _entry_struct(donor["document"], total_words - size),
            concat(rounded_up, array(recipient["document"])),
        )
        donor_rounded_down = _state_struct(
            _entry_struct(recipient["document"], total_words), rounded_up
        )
        return when(total_words >= size, recipient_rounded_up).otherwise(
            donor_rounded_down
        )

    pair_hash = xxhash64(pending["document"], incoming["document"], lit(seed))
    uniform_draw = shiftrightunsigned(pair_hash, 11) / float(2**53)
    pending_receives = uniform_draw * (
        max_gain(pending) + max_gain(incoming)
    ) < max_gain(incoming)
    return when(pending_receives, transfer_words(pending, incoming)).otherwise(
        transfer_words(incoming, pending)
    )


def _entry_struct(document: Column, words: Column) -> Column:
    return struct(document.alias("document"), words.alias("words"))


def _state_struct(pending_entry: Column, rounded_up: Column) -> Column:
    return struct(pending_entry.alias("open"), rounded_up.alias("raised"))
