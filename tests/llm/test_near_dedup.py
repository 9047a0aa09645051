from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from castmart.llm import hyperminhash, near_dedup, near_links, queries
from castmart.llm.shingles import SimilarityConfig
from castmart.session import materialize
from tests.compare import assert_same_rows
from tests.llm import corpus

THREE_WORDS = SimilarityConfig(shingle_words=3, threshold=0.85)


def brute_force_near_dedup(
    texts: dict[int, str | None], shingle_words: int = 3, threshold_pct: int = 85
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(len(words) - shingle_words + 1, min(len(words), 1)))
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_words]) for start in starts
        }
    component = {doc_id: doc_id for doc_id in texts}
    for (id_a, a), (id_b, b) in combinations(
        sorted(shingles.items(), key=lambda s: len(s[1])), 2
    ):
        if (
            a
            and component[id_a] != component[id_b]
            and 100 * len(a) >= threshold_pct * len(b)
        ):
            if 100 * len(a & b) >= threshold_pct * (len(a) + len(b) - len(a & b)):
                low, high = sorted([component[id_a], component[id_b]])
                component = {
                    key: low if old == high else old for key, old in component.items()
                }
    return [
        (key, len(shingles[key]), component[key], key == component[key])
        for key in texts
    ]


def random_hashes(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, count, dtype=np.uint64)


def sketch_pair(num_shared: int, num_unique: int, seed: int) -> list[np.ndarray]:
    hashes = random_hashes(num_shared + 2 * num_unique, seed)
    return [
        hyperminhash.build_sketch(np.sort(subset))
        for subset in (hashes[: num_shared + num_unique], hashes[num_unique:])
    ]


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = int("00000101" + "0001" + "1010101010" + "1" * 42, 2)
    registers = hyperminhash.build_sketch(
        np.array([min_hash, min_hash + 2**54], dtype=np.uint64)
    )
    assert np.flatnonzero(registers).tolist() == [5]
    assert divmod(int(registers[5]), 1024) == (3 + 1, 0b1010101010)


def test_expected_collisions_match_observed_for_disjoint_sets():
    pairs = [sketch_pair(0, 5_000, seed) for seed in range(3_000)]
    observed = np.mean([(left == right).sum() for left, right in pairs])
    assert observed == pytest.approx(
        hyperminhash.expected_collisions([5_000], [5_000])[0], rel=0.2
    )


@pytest.mark.parametrize("scale", [1, 10, 300])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_filter(scale):
    num_shared = 34 * scale
    num_unique = 3 * scale
    band_rows = hyperminhash.rows_per_band(0.85, 1e-6)
    left, right = map(
        np.array,
        zip(*[sketch_pair(num_shared, num_unique, seed) for seed in range(1_000)]),
    )
    for pair in zip(left, right):
        assert np.equal(
            *[hyperminhash.band_keys(registers, band_rows) for registers in pair]
        ).any()
    sizes = np.full(len(left), num_shared + num_unique)
    estimate, used_registers = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    assert estimate.mean() == pytest.approx(0.85, abs=0.005)
    assert hyperminhash.may_reach_threshold(estimate, used_registers, 0.85, 1e-6).all()
    assert not hyperminhash.may_reach_threshold(
        estimate / 3, used_registers, 0.85, 1e-6
    ).any()


def test_query_matches_brute_force(spark, any_corpus):
    actual = queries.near_duplicates(spark, any_corpus).collect()
    assert_same_rows(
        actual, brute_force_near_dedup(corpus.read_texts_by_id(any_corpus))
    )


def test_handles_clusters_chains_and_outliers_near_threshold(unbroadcast, monkeypatch):
    monkeypatch.setattr(near_links, "PARTNERS_PER_TASK", 40)
    monkeypatch.setattr(near_links, "LINKS_PER_TASK", 100)
    base = corpus.generate_prose(200, seed=5)
    chain = [corpus.generate_prose(200, seed=6)]
    variants = [
        corpus.replace_random_words(base, 1 + seed % 7, seed) for seed in range(300)
    ]
    for seed in range(60):
        chain.append(corpus.replace_random_words(chain[-1], 4, seed))
    outliers = [
        corpus.replace_random_words(text, 2, 1_000 + n)
        for n, text in enumerate(variants[::9])
    ]
    texts = [*variants[::-1], *chain[::2], *chain[1::2], *outliers, *[chain[7]] * 200]
    result_df = near_dedup.find_near_duplicates(
        corpus.documents(unbroadcast, texts), THREE_WORDS
    )
    assert_same_rows(
        result_df.collect(), brute_force_near_dedup(dict(enumerate(texts)))
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs passed to each ``_confirm`` call."""
    counts = []
    original_confirm = near_links.ComponentResolver._confirm

    def confirm_spy(resolver, pairs_df):
        counts.append(pairs_df.distinct().count())
        return original_confirm(resolver, pairs_df)

    monkeypatch.setattr(near_links.ComponentResolver, "_confirm", confirm_spy)
    return counts


def test_two_large_variant_clusters_get_separate_centres(spark, monkeypatch, compared):
    monkeypatch.setattr(near_links, "LARGE_COMPONENT", 50)
    base = corpus.generate_prose(200, seed=8)
    versions = [base, corpus.replace_random_words(base, 7, seed=-1)]
    replacements = [f"common{n}" for n in range(3)]
    texts = [*versions]
    for seed in range(1_200):
        rng = random.Random(seed)
        words = versions[seed % 2].split()
        for index in rng.sample(range(len(words)), 1 + seed % 7):
            words[index] = rng.choice(replacements)
        texts.append(" ".join(words))
    result_df = near_dedup.find_near_duplicates(
        corpus.documents(spark, texts), THREE_WORDS
    )
    assert_same_rows(
        result_df.collect(), brute_force_near_dedup(dict(enumerate(texts)))
    )
    assert sum(compared) < 15 * len(texts)


def test_avoids_all_pairs_comparison_for_templated_pages(spark, compared):
    template = corpus.generate_prose(180, seed=2)
    texts = [
        template + " ".join(f"p{page}w{n}" for n in range(20)) for page in range(1_000)
    ]
    result_df = near_dedup.find_near_duplicates(
        corpus.documents(spark, texts), THREE_WORDS
    )
    assert result_df.filter("kept").count() == len(texts)
    assert sum(compared) < 10 * len(texts)


def test_pair_join_reuses_text_shuffle_for_both_sides(unbroadcast, monkeypatch):
    monkeypatch.setattr(near_links, "PARTNERS_PER_TASK", 5)
    docs_df = materialize(corpus.documents(unbroadcast, list(map(str, range(30)))))
    pairs = [*[(0, n) for n in range(1, 30)], *[(n, 29) for n in range(1, 29)]]
    pairs_df = materialize(unbroadcast.createDataFrame(pairs, "one long, other long"))
    joined_df = near_links.ComponentResolver(docs_df, THREE_WORDS)._with_both_sides(
        pairs_df, "text"
    )
    assert_same_rows(joined_df.collect(), [(*pair, *map(str, pair)) for pair in pairs])
    final_plan = corpus.get_physical_plan(joined_df).partition("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet \[doc_id#\d+L,text#", final_plan)) == 1


def test_links_pair_exactly_at_threshold(spark):
    words = [f"w{n}" for n in range(102)]
    other_words = [f"v{n}" for n in range(102)]
    texts = [
        " ".join(part) for part in (words, words[:87], other_words, other_words[:86])
    ]
    result_df = near_dedup.find_near_duplicates(
        corpus.documents(spark, texts), THREE_WORDS
    )
    assert [row.component_id for row in result_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
    ]


def test_drop_preserves_schema_and_blank_texts_and_removes_duplicates(spark):
    base = corpus.generate_prose(200, seed=3)
    texts = [
        base,
        base,
        corpus.replace_random_words(base, 2, 0),
        None,
        "",
        "other",
        "unnamed",
    ]
    docs_df = corpus.documents(spark, texts, ids=[4, 4, 9, 1, 2, 3, None])
    deduped_df = near_dedup.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id").collect(), [(1,), (2,), (3,), (4,), (None,)]
    )
