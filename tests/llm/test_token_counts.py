from __future__ import annotations

from operator import mul
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer, models, pre_tokenizers

from castmart.llm import queries, token_counts
from castmart.llm.prefix_bpe import PrefixCounter
from castmart.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm import corpus

FRAGMENTS = [
    *"'revlstmdaEÉ1 .,!<|>\n\t\xa0\x1c\x85\u3000İΣß😀中",
    *[
        "'re",
        "'LL",
        "  ",
        "the",
        "ing",
        "aaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|end",
    ],
    *["\u0301", "\u0323", "\u0338", "\u1100", "\u1161", "\u11a8", "Å", "क\u093c", "é"],
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map(
    "".join
) | st.text(max_size=20)
RUN = st.builds(
    mul, st.sampled_from([f for f in FRAGMENTS if f.strip()]), st.integers(1, 24)
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tools(request) -> tuple[Tokenizer, PrefixCounter, Encoder]:
    config_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return (
        Tokenizer.from_str(config_json),
        PrefixCounter(config_json),
        Encoder(config_json),
    )


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=3_000, deadline=None)
@given(text=EDGE_CASE_TEXT_STRATEGY)
def test_prefix_counts_match_reference_tokenizer(tools, text):
    tokenizer, counter, encoder = tools
    expected = [len(encode_text(tokenizer, text[:end])) for end in range(len(text) + 1)]
    assert token_counts.prefix_counts(counter.steps(text)).tolist() == expected
    assert list(memoryview(encoder.encode(text)).cast("I")) == encode_text(
        tokenizer, text
    )


@pytest.mark.parametrize(
    "unit", ["a", "ab", " ", "\n", "-", "中文", "é,", "<|endoftext|>"]
)
def test_prefix_counts_for_long_repeated_runs(tools, unit):
    tokenizer, counter, _ = tools
    text = unit * 5_000 + "z"
    counts = token_counts.prefix_counts(counter.steps(text))
    for end in (1, 77, 1_001, 4_999, len(text) - 1, len(text)):
        assert counts[end] == len(encode_text(tokenizer, text[:end]))


@settings(max_examples=200, deadline=None)
@given(
    runs=st.lists(RUN, min_size=2, max_size=5),
    glue=st.sampled_from(["e\u0301", "<\u0338", ""]),
)
def test_prefix_counts_for_long_words_with_combining_characters(tools, runs, glue):
    tokenizer, counter, _ = tools
    text = glue.join(runs) + "s\u0323"
    expected = [len(encode_text(tokenizer, text[:end])) for end in range(len(text) + 1)]
    assert token_counts.prefix_counts(counter.steps(text)).tolist() == expected


@pytest.mark.parametrize(
    "unit", ["e\u0301", "か\u3099き", "\u1100\u1161\u11a8", "=\u0338"]
)
def test_decomposed_unicode_word_is_not_resplit_per_character(tools, unit, monkeypatch):
    tokenizer, counter, _ = tools
    text = unit * 3_000
    original_split = counter._split
    sizes = []
    monkeypatch.setattr(
        counter, "_split", lambda part: sizes.append(len(part)) or original_split(part)
    )
    counts = token_counts.prefix_counts(counter.steps(text))
    assert sum(sizes) < 25 * len(text)
    for end in (*range(200, 206), *range(len(text) - 5, len(text) + 1)):
        assert counts[end] == len(encode_text(tokenizer, text[:end]))


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level BPE"):
        PrefixCounter(Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).to_str())
    prefix_space_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json")
    )
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    with pytest.raises(ValueError, match="how this tokenizer splits"):
        PrefixCounter(prefix_space_tokenizer.to_str())


def test_query_matches_reference_tokenizer(spark, any_corpus):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    expected = [
        (
            doc_id,
            len(text.encode()),
            num_tokens := len(encode_text(tokenizer, text)),
            num_tokens > 2048,
        )
        for doc_id, text in corpus.read_texts_by_id(any_corpus).items()
    ]
    counts_df = queries.document_tokens(spark, any_corpus)
    assert_same_rows(counts_df.drop("chars_within_limit").collect(), expected)
    assert "Exchange" not in corpus.get_physical_plan(counts_df)


def test_computes_token_budget_lookups_from_prefix_steps(spark):
    path = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a b understanding",
        "a b understanding",
        corpus.generate_prose(30, 1),
    ]
    docs_df = corpus.documents(spark, texts)
    steps_col = col("prefix_steps")
    result_df = token_counts.count_tokens(
        docs_df.union(docs_df), path, budgets=[3]
    ).select(
        "doc_id",
        token_counts.tokens_in_prefix(steps_col, lit(9)),
        token_counts.longest_prefix(steps_col, lit(3)),
        col("fitting_chars")[0],
    )
    expected = []
    for doc_id, text in enumerate(text or "" for text in texts):
        max_chars = max(
            end
            for end in range(len(text) + 1)
            if len(encode_text(tokenizer, text[:end])) <= 3
        )
        expected.append(
            (doc_id, len(encode_text(tokenizer, text[:9])), max_chars, max_chars)
        )
    assert_same_rows(result_df.collect(), expected * 2)
