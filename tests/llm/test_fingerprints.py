from __future__ import annotations

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from castmart.llm import fingerprints
from castmart.llm.fingerprints import MIN_VOTES, NEIGHBOURHOOD_SIZE, WINDOW_SIZE
from tests.compare import assert_same_rows
from tests.llm import corpus

CONTENT_STRATEGY = st.binary(min_size=WINDOW_SIZE + 1) | st.text(
    "abc ", min_size=WINDOW_SIZE + 1
).map(str.encode)


def likeness(left: str, right: str) -> float:
    return fingerprints.compare(
        *[fingerprints.digest(text.encode()) for text in (left, right)]
    )


@given(CONTENT_STRATEGY)
def test_rolling_entropy_matches_shannon_entropy(content):
    for start, actual in enumerate(fingerprints.window_entropies(content)):
        probs = [
            count / WINDOW_SIZE
            for count in Counter(content[start : start + WINDOW_SIZE]).values()
        ]
        entropy = -sum(p * math.log2(p) for p in probs)
        assert actual == pytest.approx(
            1000 * entropy / math.log2(WINDOW_SIZE), abs=1.01
        )


@given(CONTENT_STRATEGY)
def test_selects_windows_with_at_least_min_votes(content):
    ranks = fingerprints._ENTROPY_PRECEDENCE[
        fingerprints.window_entropies(content)
    ].tolist()
    votes = Counter(
        min(
            range(max(first, 0), min(first + NEIGHBOURHOOD_SIZE, len(ranks))),
            key=ranks.__getitem__,
        )
        for first in range(1 - NEIGHBOURHOOD_SIZE, len(ranks))
    )
    expected = sorted(start for start, count in votes.items() if count >= MIN_VOTES)
    assert fingerprints.select_features(content).tolist() == expected != []


def test_digest_is_independent_of_block_size(monkeypatch):
    content = corpus.generate_prose(2_000, 1).encode()
    expected = fingerprints.digest(content)
    monkeypatch.setattr(fingerprints, "_BLOCK_BYTES", 101)
    assert fingerprints.digest(content) == expected


@pytest.mark.parametrize("words", [200, 2_000, 40_000])
def test_similarity_approximates_overlap_fraction(words):
    text = corpus.generate_prose(words, 1)
    unrelated = corpus.generate_prose(words, 2)
    assert likeness(text, text) == 1 and likeness(text, unrelated) < 0.02
    for overlap in (0.25, 0.5, 0.9):
        shared_chars = int(overlap * len(text))
        shifted = unrelated[: len(text) - shared_chars] + text[:shared_chars]
        assert (
            likeness(text, shifted)
            == likeness(shifted, text)
            == pytest.approx(overlap, abs=0.12)
        )


def test_handles_edge_case_texts_and_duplicate_rows(spark):
    texts = corpus.edge_case_texts()
    docs_df = corpus.documents(spark, texts)
    result_df = fingerprints.fingerprint_documents(docs_df.union(docs_df))
    digests = [fingerprints.digest((text or "").encode()) for text in texts]
    assert digests[:2] == ["", ""] and len(set(digests)) == len(texts) - 1
    assert_same_rows(result_df.collect(), list(enumerate(digests)) * 2)
    similarity_col = fingerprints.fingerprint_similarity(
        col("fingerprint"), lit(digests[3])
    )
    expected = [(doc_id, float(doc_id == 3)) for doc_id in range(len(texts))]
    assert_same_rows(result_df.select("doc_id", similarity_col).collect(), expected * 2)
