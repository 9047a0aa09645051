"""Tests that results are unchanged when lost shuffle output is recomputed."""

from __future__ import annotations

import pytest

import corpus_pipeline
from castmart.llm import chat, queries
from castmart.llm.frames import read_corpus_table
from tests.compare import assert_same_rows
from tests.faults import losing_shuffle_output


@pytest.fixture(scope="module")
def many_files(spark, data_root, tmp_path_factory) -> str:
    """Split the sample corpus into several files so a shuffle can lose only some map outputs."""
    output_dir = tmp_path_factory.mktemp("many_files")
    for name in ("documents", "labels", "conversations"):
        df = read_corpus_table(spark, str(data_root / "sf0.01"), name)
        df.repartition(6).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def formatted_chats(spark, data_dir):
    turns_df = read_corpus_table(spark, data_dir, "conversations")
    return chat.format_chats(chat.turns_to_events(turns_df))


def test_results_are_unchanged_after_shuffle_output_loss(unbroadcast, many_files):
    jobs = [
        corpus_pipeline.run,
        queries.exact_duplicates,
        queries.quality_scores,
        formatted_chats,
    ]
    with losing_shuffle_output(unbroadcast):
        recovered_results = [job(unbroadcast, many_files).collect() for job in jobs]
    for job, rows in zip(jobs, recovered_results):
        assert_same_rows(rows, job(unbroadcast, many_files).collect())
