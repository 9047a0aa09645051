"""Transform raw documents into packed training sequences.

The pipeline removes toxic documents, then exact and near duplicates. The remaining documents are
resampled to the target source weights and packed. Each stage is materialized as Parquet in the
shared scratch directory before the next reads it, so losing an executor never requires recomputing
more than the current stage.

Every stage treats null text as empty and other nulls as ordinary values. Long texts are not
truncated, and empty input produces empty output. Extra columns pass through all stages but the
last. Duplicate rows are treated identically, and exact deduplication keeps only one of them.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from castmart.llm import exact_dedup, mixing, near_dedup, packing, queries, toxicity
from castmart.llm.frames import read_corpus_table
from castmart.llm.tokenizing import resolve_tokenizer_path
from castmart.session import (
    build_session,
    materialize_with_cleanup,
    release_materialized,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels in ``sf_dir``; keep empty ones."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_lexicon(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace; null and blank texts form one group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster linked by 80% similarity of five-word shingles."""
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the training mix, including each document zero, one or two times."""
    return mixing.apply_mix(docs, queries.plan_training_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every chunk of every document copy, with its token IDs and position.

    ``packing.assemble_sequences`` combines the chunks into sequences.
    """
    return packing.pack_documents(
        docs,
        resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        queries.SEQUENCE_TOKENS,
        queries.END_OF_DOCUMENT,
        spread_repeats=True,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, passing each one's full output to the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        stage_input = docs
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        if stage_index > 0:
            release_materialized(stage_input)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and store its padded sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the sequences as Parquet")
    args = parser.parse_args(argv)
    chunks_df = run(
        SparkSession.getActiveSession() or build_session("corpus"), args.data
    )
    packing.assemble_sequences(chunks_df, queries.SEQUENCE_TOKENS).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
