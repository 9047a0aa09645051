"""Near-duplicate detection with HyperMinHash.

All documents are sketched in one pass, and each distinct shingle set is assigned to LSH buckets
once. Documents that share a band are candidates. A candidate pair's similarity is estimated from
the sketches and then verified on the full shingle sets; ``near_links`` does this without comparing
all pairs in a bucket. Duplicate groups are the connected components of the verified edges.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, when
from xxhash import xxh3_128_digest

from castmart.llm import hyperminhash
from castmart.llm.frames import (
    salted_join_groups,
    filter_documents_by_id,
    text_or_empty,
)
from castmart.llm.near_links import ComponentResolver
from castmart.llm.shingles import SimilarityConfig, shingle_hashes
from castmart.llm.tasks import map_rows
from castmart.session import materialize_with_cleanup, materialize


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of ``docs`` to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``. ``component_id`` is the
    smallest id in the connected component, and ``kept`` is true only for that document.

    Null or blank text has no shingles and no edges. Long texts are not truncated. Duplicate rows
    are preserved, and rows with the same id share their edges. A row with a null id is grouped only
    with a document that has an identical shingle set. Other columns are ignored, and empty input
    produces empty output.
    """
    return materialize_with_cleanup(lambda: _assign_components(docs, config))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per near-duplicate group, with all columns, and drop duplicate rows."""
    representatives = find_near_duplicates(docs, config).filter("kept")
    return filter_documents_by_id(docs, representatives, same=text_or_empty())


def sketch_documents(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``set_digest``, ``registers`` and ``bands`` per row."""
    shingle_size = config.shingle_words
    band_size = hyperminhash.rows_per_band(config.threshold, config.miss)

    def sketch_row(doc_id: int | None, text: bytes) -> Iterator[tuple]:
        hashes = shingle_hashes(text, shingle_size)
        registers = hyperminhash.build_sketch(hashes)
        bands = hyperminhash.band_keys(registers, band_size)
        yield doc_id, len(hashes), xxh3_128_digest(
            hashes.tobytes()
        ), registers.tobytes(), bands

    schema = "doc_id long, n_shingles long, set_digest binary, registers binary, bands array<long>"
    return map_rows(_select_texts(docs), sketch_row, schema)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketches = materialize(sketch_documents(docs, config))
    members = materialize_with_cleanup(lambda: _bucket_members(sketches))
    candidates = sketches.join(
        members.select(col("node").alias("doc_id")).distinct(), "doc_id"
    )
    candidates = (
        candidates.select("doc_id", "n_shingles", "registers")
        .distinct()
        .join(_select_texts(docs), "doc_id")
    )
    components = ComponentResolver(
        materialize(candidates.distinct()), config
    ).components(members)

    min_doc_id = F.min(when(col("n_shingles") > 0, col("doc_id")))
    shingle_sets = sketches.groupBy("set_digest").agg(
        min_doc_id.alias("node"), count("*").alias("rows")
    )
    duplicate_sets = shingle_sets.filter("rows > 1").join(components, "node", "left")
    set_component_id = coalesce("component", "node").alias("of_set")
    duplicate_sets = duplicate_sets.select("set_digest", "rows", set_component_id)
    df = sketches.select("doc_id", "n_shingles", "set_digest")
    df = salted_join_groups(
        df, materialize(duplicate_sets), ["set_digest"], ["doc_id"], "rows", "left"
    )
    component_id = coalesce("of_set", "component", "doc_id")
    return df.join(components.toDF("doc_id", "component"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of each LSH bucket that contains more than one distinct shingle set.

    The columns are ``bucket``, ``node`` and ``pivot`` (the smallest node in the bucket).
    """
    shingle_sets = sketches.groupBy("set_digest", "bands").agg(
        F.min("doc_id").alias("node")
    )
    members = shingle_sets.filter("node IS NOT NULL").select(
        explode("bands").alias("bucket"), "node"
    )
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("pivot")
    )
    candidate_buckets = materialize(buckets.filter("size > 1"))
    return salted_join_groups(
        members, candidate_buckets, ["bucket"], ["node"], "size"
    ).drop("size")
