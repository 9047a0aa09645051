"""Test set overlap, connected components, PageRank and nearest neighbours against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import numpy as np
import pandas as pd
import pytest

from castmart.analytics import queries
from castmart.operators import neighbours as search
from castmart.operators import overlap, random_walk
from castmart.operators.components import connected_components
from castmart.operators.neighbours import (
    BANDS,
    _compute_signatures,
    generate_candidates,
    nearest_sets,
)
from castmart.operators.random_walk import pagerank
from tests.compare import assert_same_rows, fact_rows, known_broadcast_rows
from tests.made_up import make_dataframe
from tests.traffic import metered


def brute_force_components(edges):
    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def stationary_distribution(nodes, weights, damping=0.85):
    """Compute the random walk's stationary distribution from its dense transition matrix."""
    index = {node: n for n, node in enumerate(nodes)}
    size = len(nodes)
    adjacency = np.zeros((size, size))
    for (source, target), weight in weights.items():
        adjacency[index[source], index[target]] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transitions = (
        damping * adjacency / adjacency.sum(axis=1, keepdims=True)
        + (1 - damping) / size
    )
    return dict(zip(nodes, np.linalg.matrix_power(transitions, 512)[0]))


def jaccard(left, right):
    return len(left & right) / len(left | right)


def sets_to_dataframe(spark, sets):
    rows = [(item, str(member)) for item, members in sets.items() for member in members]
    return make_dataframe(spark, "item string, member string", rows)


def sets_with_hubs(seed, hubs, num_items=150):
    rng = random.Random(seed)
    hub_coverage = [1.0, *[rng.uniform(0.3, 1.0) for _ in range(hubs - 1)]]
    return {
        f"item{n}": {rng.randrange(120) for _ in range(rng.randrange(5))}
        | {
            f"hub{hub}"
            for hub, fraction in enumerate(hub_coverage)
            if rng.random() <= fraction
        }
        for n in range(num_items)
    }


@pytest.mark.parametrize("hubs, min_shared", [(1, 1), (5, 2), (70, 2)])
def test_overlap_finds_top_neighbours_and_preserves_connectivity(
    unbroadcast, monkeypatch, hubs, min_shared
):
    monkeypatch.setattr(overlap, "BLOCK_ITEMS", 40)
    sets = sets_with_hubs(seed=hubs, hubs=hubs)
    all_pairs = {
        (item, other): (jaccard(sets[item], sets[other]), shared)
        for item, other in permutations(sets, 2)
        if (shared := len(sets[item] & sets[other])) >= min_shared
    }
    neighbours = defaultdict(list)
    memberships = sets_to_dataframe(unbroadcast, sets)
    for (item, other), (similarity, shared) in all_pairs.items():
        neighbours[item].append((-similarity, -shared, other))
    expected = [
        (item, rank, other, -shared, len(sets[item]), -similarity)
        for item in neighbours
        for rank, (similarity, shared, other) in enumerate(
            sorted(neighbours[item])[:3], 1
        )
    ]
    closest = overlap.closest_items(memberships, 3, min_shared, wide_degree=20)
    assert_same_rows(closest.collect(), expected)

    for divisor in (5, 2, 1):
        edges = {
            pair
            for pair, (similarity, _) in all_pairs.items()
            if similarity >= 1 / divisor
        }
        result = overlap.spanning_pairs(
            memberships, divisor, min_shared, wide_degree=20
        ).collect()
        assert set(result) <= edges and brute_force_components(
            result
        ) == brute_force_components(edges)


@pytest.fixture
def pairs_passed_on(monkeypatch):
    """Record how many pairs each search over high-degree members emits to a shuffle."""
    counts = []
    original_search = overlap._through_wide_members

    def search_and_count(*args):
        pairs = original_search(*args)
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(overlap, "_through_wide_members", search_and_count)
    return counts


def test_members_shared_by_all_items_do_not_cause_pair_explosion(
    spark, pairs_passed_on
):
    sets = {f"item{n}": {"bot", "other bot", n} for n in range(3000)}
    assert overlap.closest_items(
        sets_to_dataframe(spark, sets), 10, min_shared=2
    ).count() == 10 * len(sets)
    assert pairs_passed_on == [10 * len(sets)]


def test_pairs_scale_linearly_when_high_degree_members_partly_overlap(
    spark, pairs_passed_on
):
    rng = random.Random(1)
    for num_items in (1200, 2400):
        sets = {
            f"item{n}": {bot for bot in range(20) if rng.random() < 0.5}
            for n in range(num_items)
        }
        overlap.closest_items(sets_to_dataframe(spark, sets), 10, min_shared=2)
        overlap.spanning_pairs(sets_to_dataframe(spark, sets), 5, min_shared=2)
    small_run_counts, large_run_counts = np.reshape(pairs_passed_on, (2, 2))
    assert (large_run_counts < 2.2 * small_run_counts).all()


def test_connected_components_of_chain_star_and_random_graph(unbroadcast):
    rng = random.Random(1)
    chain = list(pairwise(f"c{n:03d}" for n in range(70)))
    star = [("s50", f"s{n}") for n in range(100)]
    random_edges = [
        (str(rng.randrange(150)), str(rng.randrange(150))) for _ in range(90)
    ]
    edges = [
        *chain,
        *star,
        *random_edges,
        *random_edges[:5],
        ("loop", "loop"),
        ("", "empty"),
    ]
    result = connected_components(
        make_dataframe(unbroadcast, "a string, b string", edges)
    )
    assert_same_rows(result.collect(), brute_force_components(edges).items())


def test_pagerank_with_dangling_nodes_cycle_and_long_path(spark):
    rng = random.Random(1)
    nodes = [str(n) for n in range(120)]
    weights = {tuple(rng.sample(nodes[:50], 2)): rng.randint(1, 9) for _ in range(80)}
    weights |= dict.fromkeys(pairwise([*nodes[49:110], nodes[100]]), 1)
    edges_df = make_dataframe(
        spark, "a string, b string, w long", [(*e, w) for e, w in weights.items()]
    )
    result = pagerank(make_dataframe(spark, "node string", zip(nodes)), edges_df)
    assert dict(result.collect()) == pytest.approx(
        stationary_distribution(nodes, weights), rel=1e-8
    )


def test_pagerank_with_hub_edges_split_across_partitions(unbroadcast):
    nodes = [str(n) for n in range(30)]
    weights = {("0", node): int(node) for node in nodes[1:]} | {
        ("1", "0"): 1,
        ("2", "1"): 1,
    }
    edges_df = make_dataframe(
        unbroadcast, "a string, b string, w long", [(*e, w) for e, w in weights.items()]
    )
    nodes_df = make_dataframe(unbroadcast, "node string", zip(nodes))
    result = pagerank(nodes_df, edges_df, steps_per_pass=6, hub_edges=5)
    assert dict(result.collect()) == pytest.approx(
        stationary_distribution(nodes, weights), rel=1e-8
    )


def test_pagerank_raises_when_tolerance_is_below_rounding_error(spark, monkeypatch):
    combine = random_walk._best_combination

    def combine_with_noise(*args):
        state, (residual, max_residual, visits) = combine(*args)
        return state, [max(residual, 1e-16), max(max_residual, 1e-16), visits]

    monkeypatch.setattr(random_walk, "_best_combination", combine_with_noise)
    edges_df = make_dataframe(spark, "a string, b string, w long", [("x", "y", 1)])
    with pytest.raises(ArithmeticError, match="stalled"):
        pagerank(
            make_dataframe(spark, "node string", zip("xy")),
            edges_df,
            tolerance=1e-20,
            steps_per_pass=2,
        )


def test_switch_centrality_matches_stationary_distribution(spark, any_dir):
    observations = sorted(
        known_broadcast_rows(any_dir), key=lambda r: (r.stream_id, r.snapshot_datetime)
    )
    switches = Counter(
        (prev.game_id, curr.game_id)
        for prev, curr in pairwise(observations)
        if prev.stream_id == curr.stream_id
        and prev.game_id
        and curr.game_id
        and prev.game_id != curr.game_id
    )
    expected = stationary_distribution(
        sorted({row.game_id for row in observations if row.game_id}), switches
    )
    result = queries.game_switch_centrality(spark, any_dir).collect()
    assert {row.game_id: row.score for row in result} == pytest.approx(
        expected, rel=1e-8
    )
    for row in result:
        assert row.switches_out == sum(
            n for edge, n in switches.items() if edge[0] == row.game_id
        )
        assert row.switches_in == sum(
            n for edge, n in switches.items() if edge[1] == row.game_id
        )


def assert_good_neighbours(rows, sets):
    neighbours = defaultdict(dict)
    for item, other, similarity in rows:
        assert item != other and other not in neighbours[item]
        assert similarity == jaccard(sets[item], sets[other]) >= 0.25
        neighbours[item][other] = similarity
    assert max(map(len, neighbours.values())) <= 5

    max_similarity = {
        a: max(jaccard(sets[a], sets[b]) for b in sets if b != a) for a in sets
    }
    recall_hits = [
        max(neighbours[item].values(), default=0) >= 0.8 * max_similarity[item]
        for item in sets
        if max_similarity[item] >= 0.5
    ]
    assert np.mean(recall_hits) >= 0.95


def test_similar_streamers_have_exact_similarity_and_high_recall(spark, any_dir):
    features = defaultdict(set)
    for row in fact_rows(any_dir):
        tags = [("tag", (tag or "").strip(" ").lower()) for tag in row.tags or []]
        for feature in [("game", row.game_id), *tags]:
            if row.user_id is not None and feature[1]:
                features[row.user_id].add(feature)
    assert_good_neighbours(
        queries.approx_similar_streamers(spark, any_dir).collect(), features
    )


def test_nearest_sets_with_many_duplicates_and_large_sets(unbroadcast):
    rng = random.Random(1)
    sets = {f"copy{n}": {"a", "b", "c"} for n in range(150)}
    sets |= {f"small{n}": set(rng.sample(range(25), 4)) for n in range(200)}
    sets |= {f"large{n}": set(range(100, 100 + 6 * n + 6)) for n in range(8)}
    result = nearest_sets(sets_to_dataframe(unbroadcast, sets), 5, 0.25)
    assert_good_neighbours(result.collect(), sets)


def test_pruning_and_lists_reduce_shuffle_without_changing_neighbours(
    unbroadcast, monkeypatch
):
    rng = random.Random(1)
    sets = {
        f"set{n}": set(rng.sample(range(60), rng.randint(5, 25))) for n in range(3000)
    }
    sets |= {f"huge{n}": set(range(100, 1000 + 100 * n)) for n in range(4)}
    with metered(unbroadcast) as metrics:
        result = nearest_sets(sets_to_dataframe(unbroadcast, sets), 5, 0.25).collect()
    assert 0 < metrics.shuffled < 11_000 * len(sets)
    assert all(
        similarity == jaccard(sets[item], sets[other])
        for item, other, similarity in result
    )
    assert sum(row.item.startswith("huge") for row in result) == 4 * 3

    monkeypatch.setattr(search, "_PILOT_BANDS", 1)
    monkeypatch.setattr(search, "_LIST_ELEMENTS", 0)
    assert_same_rows(
        result, nearest_sets(sets_to_dataframe(unbroadcast, sets), 5, 0.25).collect()
    )


@pytest.mark.parametrize("population", [3_000, 60_000])
def test_nearest_sets_scales_linearly_and_maintains_recall(spark, population):
    rng = np.random.default_rng(1)
    has_feature = rng.random((population, 300)) < 1.2 / np.arange(2, 302)
    items, features = has_feature.nonzero()
    elements = spark.createDataFrame(pd.DataFrame({"item": items, "element": features}))
    assert (
        generate_candidates(_compute_signatures(elements)).count()
        <= 2 * BANDS * population
    )

    approx_max = dict(
        nearest_sets(elements, 5, 0.25).groupBy("item").max("similarity").collect()
    )
    sizes = has_feature.sum(axis=1)
    probes = np.arange(500)
    shared = has_feature[probes].astype(np.float32) @ has_feature.T.astype(np.float32)
    shared[probes, probes] = 0
    exact_max = (shared / np.maximum(sizes[probes, None] + sizes - shared, 1)).max(
        axis=1
    )
    assert (
        np.mean(
            [
                approx_max.get(n, 0) >= 0.8 * exact_max[n]
                for n in probes
                if exact_max[n] >= 0.5
            ]
        )
        >= 0.95
    )
