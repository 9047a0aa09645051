from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from castmart.llm import queries
from castmart.session import materialize
from tests.llm import corpus

QUERIES = [
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.document_tokens,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.packed_pieces,
    queries.source_mix,
    queries.license_mentions,
    corpus_pipeline.run,
]


def test_stages_output_expected_documents_and_preserve_schema(spark, tmp_path):
    clean = [corpus.generate_prose(150, seed) for seed in range(30)]
    # The insult is synthetic test data for the toxicity filter.
    dirty = [
        "you worthless idiot",
        f"{clean[0]} ",
        corpus.replace_random_words(clean[1], 1, 0),
        None,
        "",
    ]
    data_dir = corpus.write_corpus(tmp_path, corpus.document_table(clean + dirty))
    docs_df = input_df = corpus.documents(
        spark, [*clean, *dirty, clean[2]], ids=[*range(35), 2]
    )
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        id_counts[name] = Counter(row.doc_id for row in docs_df.collect())
    assert id_counts["toxicity"] == Counter([*range(30), 31, 32, 33, 34, 2])
    assert id_counts["exact_dedup"] == Counter([*range(1, 30), 31, 32, 33])
    assert id_counts["near_dedup"] == Counter([*range(1, 30), 31, 33])
    assert (
        id_counts["mixing"].keys() <= id_counts["near_dedup"].keys()
        and max(id_counts["mixing"].values()) == 2
    )
    assert id_counts["packing"] == id_counts["mixing"]


def test_end_to_end_run_packs_sequences_densely(spark, any_corpus):
    pieces_pdf = corpus_pipeline.run(spark, any_corpus).toPandas()
    sequence_lengths = pieces_pdf.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 1024 and sequence_lengths.mean() > 1000
    pieces_by_copy = pieces_pdf.groupby(["doc_id", "copy"])
    assert (pieces_by_copy.length.sum() == pieces_by_copy.doc_tokens.max()).all()


def test_cli_writes_padded_sequences(spark, odd_corpus, tmp_path):
    corpus_pipeline.main([odd_corpus, str(tmp_path / "sequences")])
    sequences = spark.read.parquet(str(tmp_path / "sequences")).collect()
    assert len(sequences) > 100
    assert all(len(row.ids) in (4 * 1024, 4 * row.n_tokens) for row in sequences)


@pytest.mark.parametrize("query", QUERIES)
def test_handles_invalid_utf8_text(spark, tmp_path, query):
    # The synthetic text is deliberately invalid UTF-8.
    docs = corpus.document_table(["placeholder"])
    invalid_utf8 = pa.array([b"caf\xe9 \xff\xfe au lait \xf0\x9f"]).view(pa.string())
    data_dir = corpus.write_corpus(tmp_path, docs.set_column(1, "text", invalid_utf8))
    assert {row.doc_id for row in query(spark, data_dir).collect()} == {0}


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert (
        query(spark, corpus.write_corpus(tmp_path, corpus.document_table([]))).collect()
        == []
    )
