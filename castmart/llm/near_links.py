"""Find the connected components of near-duplicates in LSH buckets without all-pairs comparison.

1. Compare each bucket member with one pivot. A bucket left with a single component is resolved.
2. In unresolved buckets, prune documents that share too few shingles with other components to gain
   an edge. This removes pages that only share a template or a passage.
3. Group the rest into families of variants and represent each member by its symmetric difference
   from the family's centre. A member far from the centre can match another only if they share about
   half of the other's differences, so a prefix-filtered join on those finds every remaining edge.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    min_by,
    row_number,
    struct,
)

from castmart.llm import hyperminhash
from castmart.llm.frames import salted_join_groups
from castmart.llm.shingles import SimilarityConfig, shingle_hashes, shingle_set
from castmart.llm.tasks import map_rows
from castmart.operators import skew
from castmart.operators.components import connected_components
from castmart.session import materialize_with_cleanup, materialize

# Comparisons against one document per task, edges per task, and the size above which a component
# gets its own centre. These only affect performance, not results.
PARTNERS_PER_TASK = 2_000
LINKS_PER_TASK = 500_000
LARGE_COMPONENT = 1_000


@dataclass
class ComponentResolver:
    """Resolves LSH buckets into components. ``met`` holds every member's sketch and text."""

    met: DataFrame
    similarity: SimilarityConfig

    def components(self, members: DataFrame) -> DataFrame:
        """Return ``node`` and ``component`` for every member that has a near-duplicate."""
        members = members.filter("node != pivot")
        labels = _merge_components(self._confirm(members.select("pivot", "node")))
        members = members.join(labels, "node", "left")
        members = members.withColumn("component", coalesce("component", "node"))
        members = _unresolved_bucket_members(members)
        if not members.isEmpty():
            members = _unresolved_bucket_members(
                members.join(self._hopeful(members), "node")
            )

        candidates = []
        while not members.isEmpty():
            families, members = _assign_family_centres(members)
            differences = materialize(self._differences(families))
            candidates.append(_prefix_filter_pairs(differences, self.similarity))
        if not candidates:
            return labels
        return _merge_components(
            labels.union(self._confirm(reduce(DataFrame.union, candidates)))
        )

    def _confirm(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that pass the sketch filter and meet the exact Jaccard threshold."""
        pairs = materialize(pairs.toDF("one", "other").distinct())
        sketches = self._with_both_sides(pairs, "n_shingles", "registers")
        candidates = sketches.mapInArrow(
            _make_sketch_filter(self.similarity), "one long, other long"
        )
        width, (numerator, denominator) = (
            self.similarity.shingle_words,
            self.similarity.ratio,
        )

        def verify_pair(
            left_id: int, right_id: int, left_text: bytes, right_text: bytes
        ) -> Iterator[tuple]:
            left_shingles = shingle_set(left_text, width)
            right_shingles = shingle_set(right_text, width)
            overlap = len(left_shingles & right_shingles)
            if denominator * overlap >= numerator * (
                len(left_shingles) + len(right_shingles) - overlap
            ):
                yield left_id, right_id

        texts = self._with_both_sides(materialize(candidates), "text")
        return map_rows(texts, verify_pair, "one long, other long")

    def _with_both_sides(self, pairs: DataFrame, *columns: str) -> DataFrame:
        """Join the given columns of both documents onto ``pairs``.

        Hot keys are salted identically on both sides, so the two joins reuse one shuffle.
        """
        doc_ids = pairs.select(explode(array("one", "other")).alias("doc_id"))
        hot_keys = skew.find_hot_keys(doc_ids, ["doc_id"], PARTNERS_PER_TASK)
        documents = skew.replicate_per_salt(
            self.met.select("doc_id", *columns), ["doc_id"], hot_keys
        )
        for side, opposite in (("one", "other"), ("other", "one")):
            side_docs = documents.toDF(
                side, *[f"{side}_{column}" for column in columns], skew.SALT_COLUMN
            )
            joined = skew.add_salt(pairs, [side], [opposite], hot_keys).join(
                side_docs, [side, skew.SALT_COLUMN]
            )
            pairs = joined.select(
                *pairs.columns, *side_docs.drop(side, skew.SALT_COLUMN).columns
            )
        return pairs

    def _hopeful(self, members: DataFrame) -> DataFrame:
        """Return the nodes that share enough shingles with other components to possibly match."""
        width, (numerator, denominator) = (
            self.similarity.shingle_words,
            self.similarity.ratio,
        )

        def hash_shingles(node: int, component: int, text: bytes) -> Iterator[tuple]:
            yield node, component, shingle_hashes(text, width).view(np.int64)

        nodes = members.select(col("node").alias("doc_id"), "component").distinct()
        texts = nodes.join(self.met, "doc_id").select("doc_id", "component", "text")
        shingle_sets = map_rows(
            texts, hash_shingles, "node long, component long, shingles array<long>"
        )
        postings = shingle_sets.select(
            "node", "component", explode("shingles").alias("shingle")
        )
        shared_keys = _multi_component_keys(postings, ["shingle"])
        shared = salted_join_groups(
            postings.drop("component"), shared_keys, ["shingle"], ["node"], "count"
        )
        sizes = self.met.select(col("doc_id").alias("node"), "n_shingles")
        counts = shared.groupBy("node").count().join(sizes, "node")
        return counts.filter(
            denominator * col("count") >= numerator * col("n_shingles")
        ).select("node")

    def _differences(self, families: DataFrame) -> DataFrame:
        """Compute each member's symmetric difference from its centre's shingles, and its ``excess``.

        For a threshold p / q, sets A and B match if (q + p) * |A ^ B| <= (q - p) * (|A| + |B|).
        ``excess`` is one member's contribution to the left-hand side minus the right-hand side.
        """
        width, (numerator, denominator) = (
            self.similarity.shingle_words,
            self.similarity.ratio,
        )

        def diff_against_centre(*values) -> Iterator[tuple]:
            *fields, centre_text, text = values
            centre_hashes = shingle_hashes(centre_text, width)
            hashes = shingle_hashes(text, width)
            differences = np.setxor1d(centre_hashes, hashes, assume_unique=True).view(
                np.int64
            )
            excess = (denominator + numerator) * len(differences) - (
                denominator - numerator
            ) * len(hashes)
            yield *fields, excess, -(denominator - numerator) * len(
                centre_hashes
            ), differences

        pairs = families.withColumnsRenamed({"centre": "one", "node": "other"})
        member_schema = (
            "centre long, node long, component long, apart boolean, deferred boolean"
        )
        schema = (
            f"{member_schema}, excess long, centre_excess long, differences array<long>"
        )
        return map_rows(
            self._with_both_sides(pairs, "text"), diff_against_centre, schema
        )


def _make_sketch_filter(similarity: SimilarityConfig):
    """Build an Arrow batch filter that keeps pairs whose sketches may reach the threshold."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [
                b"".join(batch[f"{side}_registers"].to_pylist())
                for side in ("one", "other")
            ]
            registers = [
                np.frombuffer(p, "<u2").reshape(-1, hyperminhash.BUCKETS)
                for p in packed
            ]
            sizes = [
                batch[f"{side}_n_shingles"].to_numpy() for side in ("one", "other")
            ]
            estimate, n_used = hyperminhash.estimate_jaccard(*registers, *sizes)
            mask = hyperminhash.may_reach_threshold(
                estimate, n_used, similarity.threshold, similarity.miss
            )
            yield batch.select(["one", "other"]).filter(pa.array(mask))

    return filter_candidates


def _multi_component_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that occur in more than one component, with their row ``count``."""
    key_stats = rows.groupBy(*keys).agg(
        count("*").alias("count"),
        (F.min("component") < F.max("component")).alias("several"),
    )
    return materialize(key_stats.filter("several").drop("several"))


def _unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with the largest component as ``family``."""
    members = materialize(members.select("bucket", "node", "component"))
    buckets = members.groupBy("bucket", "component").count().groupBy("bucket")
    buckets = buckets.agg(
        count("*").alias("components"),
        F.sum("count").alias("size"),
        min_by("component", struct(-col("count"), "component")).alias("family"),
    )
    unresolved = materialize(buckets.filter("components > 1"))
    return materialize(
        salted_join_groups(members, unresolved, ["bucket"], ["node"], "size")
    )


def _assign_family_centres(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each node with its family's ``centre``, and the members that need another pass.

    A family's buckets are very similar, so they are processed together. The centre is the node of
    the largest component that appears in the most buckets; other components are flagged ``apart``.
    Members of a second large component would share the same differences from that centre and
    generate all pairs. In that case, edges between ``apart`` members are ``deferred`` until they
    get their own centre.
    """
    nodes = materialize(members.groupBy("family", "node", "component").count())
    components = nodes.groupBy("family", "component").agg(
        count("*").alias("size"), F.max(struct("count", "node")).alias("best")
    )
    centres = components.groupBy("family").agg(
        F.sum("size").alias("size"),
        F.max(struct("size", "best", "component")).alias("central"),
        (count_if(col("size") > LARGE_COMPONENT) > 1).alias("crowded"),
    )
    centres = materialize(centres)
    is_noncentral = col("component") != col("central.component")

    grouped = salted_join_groups(nodes, centres, ["family"], ["node"], "size").groupBy(
        col("central.best.node").alias("centre"),
        "node",
        "component",
        is_noncentral.alias("apart"),
    )
    families = materialize(
        grouped.agg(bool_and(is_noncentral & col("crowded")).alias("deferred"))
    )
    if (to_split := centres.filter("crowded")).isEmpty():
        return families, members.limit(0)
    deferred = salted_join_groups(
        members.drop("size"), to_split, ["family"], ["node"], "size"
    ).filter(is_noncentral)
    return families, _unresolved_bucket_members(deferred)


def _prefix_filter_pairs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Generate each family's cross-component candidate pairs from the output of ``_differences``.

    Shared differences cancel out. Ordered rarest first, the differences from the first shared one
    onward must be able to offset both members' excess. A member far from the centre has more excess
    than the centre offsets, so only a prefix of each candidate's differences needs to be joined.
    """
    is_far = col("excess") + col("centre_excess") > 0
    join_keys = ["centre", "shingle"]
    rows = members.withColumn("shingle", explode("differences")).drop("differences")
    shared_keys = _multi_component_keys(rows, join_keys)
    frequency_window = Window.partitionBy("centre", "node").orderBy(
        desc("count"), "shingle"
    )
    overlap_bound = row_number().over(frequency_window).cast("long") * (
        2 * sum(similarity.ratio)
    )
    rows = salted_join_groups(
        rows, shared_keys, join_keys, ["node"], "count"
    ).withColumn("cancels", overlap_bound)
    rows = materialize(rows)

    outlier = struct("node", "component", "excess", "cancels").alias("outlier")
    outliers = rows.filter(col("apart") & is_far).select(*join_keys, "count", outlier)
    prefixes = rows.filter("NOT deferred AND cancels > excess - centre_excess").drop(
        "count"
    )
    joined = salted_join_groups(
        prefixes,
        outliers,
        join_keys,
        ["node"],
        "count",
        rows_per_piece=PARTNERS_PER_TASK,
    )
    joined = joined.filter("component != outlier.component")
    joined = joined.filter("least(cancels, outlier.cancels) >= excess + outlier.excess")
    pairs = joined.select(
        least("node", "outlier.node"), greatest("node", "outlier.node")
    )
    return pairs.union(members.filter(col("apart") & ~is_far).select("centre", "node"))


def _merge_components(edges: DataFrame) -> DataFrame:
    """Compute connected components after reducing each partition's edges to star graphs."""
    edges = materialize(edges)
    coalesced = edges.coalesce(edges.count() // LINKS_PER_TASK + 1)
    star_edges = coalesced.mapInArrow(_local_union_find, "node long, root long")
    return materialize_with_cleanup(lambda: connected_components(star_edges))


def _local_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find over a partition's edges, flushing the state whenever it grows too large."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    def flush() -> pa.RecordBatch:
        nodes = list(parents)
        arrays = [
            pa.array(column, pa.int64())
            for column in (nodes, list(map(find_root, nodes)))
        ]
        parents.clear()
        return pa.record_batch(arrays, names=["node", "root"])

    for batch in batches:
        for edge in zip(*[column.to_pylist() for column in batch.columns]):
            low, high = sorted(map(find_root, edge))
            if low != high:
                parents[high] = low
        if len(parents) > 2 * LINKS_PER_TASK:
            yield flush()
    yield flush()
