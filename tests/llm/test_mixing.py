from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, repeat

from castmart.llm import mixing, queries
from tests.compare import assert_same_rows
from tests.llm import corpus


def brute_force_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: [3, 1, 2][index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        quotas = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped_sources = [
            source for source, quota in quotas.items() if quota > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | quotas
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_meets_targets(plan_rows) -> None:
    sizes = Counter()
    sampled = Counter()
    max_size = Counter()
    for row in plan_rows:
        sizes[row.source] += row.size
        sampled[row.source] += row.taken
        max_size[row.source] = max(max_size[row.source], row.size)
    targets = brute_force_targets(sizes)
    for row in plan_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size <= 2 * row.size
        assert not row.source_size or abs(row.copies - row.target / row.source_size) < 1
    assert all(
        abs(sampled[name] - targets[name]) <= max_size[name] / 2 + 1e-6
        for name in sizes
    )


def test_query_meets_all_source_targets(spark, any_corpus):
    plan_rows = queries.source_mix(spark, any_corpus).collect()
    texts = corpus.read_texts_by_id(any_corpus)
    expected_sizes = [
        (doc_id, len(text.encode().split())) for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:2] for row in plan_rows], expected_sizes)
    assert_meets_targets(plan_rows)


def test_mix_plan_is_deterministic_with_skewed_source_and_low_fan_in(unbroadcast):
    texts = ["w " * (n % 37) for n in range(900)]
    sources = [[*["hot"] * 4, "Z", "é", None][n % 7] for n in range(899)] + ["tiny"]
    docs_df = corpus.documents(unbroadcast, texts, sources=sources)

    def collect_plan(df, seed):
        weight_fn = mixing.round_robin_weights([3, 1, 2])
        return mixing.plan_mix(df, weight_fn, 1.5, seed=seed, fan_in=4).collect()

    baseline = collect_plan(docs_df, seed=0)
    assert_meets_targets(baseline)
    assert_same_rows(collect_plan(docs_df.repartition(7), seed=0), baseline)
    assert set(collect_plan(docs_df, seed=1)) != set(baseline)


def test_sampling_rate_is_independent_of_document_length(spark):
    docs_df = spark.range(12_000).select(
        col("id").alias("doc_id"),
        lit("only").alias("source"),
        repeat(lit("w "), lit([1, 10, 100])[col("id") % 3]).alias("text"),
    )
    plan_df = mixing.plan_mix(docs_df, mixing.weights_by_name({"only": 1}), scale=0.3)
    sampling_rates = dict(plan_df.groupBy("size").avg("copies").collect())
    assert sampling_rates == pytest.approx({1: 0.3, 10: 0.3, 100: 0.3}, abs=0.025)
    assert "Python" not in corpus.get_physical_plan(plan_df)


def test_handles_unweighted_or_empty_sources_and_unreachable_scale(spark):
    sources = [None, "unnamed", "blank", None]
    docs_df = corpus.documents(spark, ["a b", "c", None, "d"], sources=sources)
    plan_df = mixing.plan_mix(
        docs_df, mixing.weights_by_name({None: 1, "blank": 5}), scale=9
    )
    expected = [(0, 6.0, 2), (1, 0.0, 0), (2, 0.0, 1), (3, 6.0, 2)]
    assert_same_rows(plan_df.select("doc_id", "target", "copies").collect(), expected)


def test_apply_mix_replicates_full_rows_including_duplicates(unbroadcast):
    docs_df = corpus.documents(
        unbroadcast, ["a b c"] * 40, ids=[None, 1] * 20, sources=["web"] * 40
    )
    plan_df = mixing.plan_mix(docs_df, mixing.weights_by_name({"web": 1}), scale=1.25)
    mixed_df = mixing.apply_mix(docs_df, plan_df)
    assert mixed_df.dtypes == docs_df.dtypes and mixed_df.count() == 50
    assert (
        corpus.get_physical_plan(mixed_df).partition("Window")[0].count("Exchange") == 0
    )
    copies_df = plan_df.groupBy("doc_id").sum("copies")
    assert_same_rows(mixed_df.groupBy("doc_id").count().collect(), copies_df.collect())
