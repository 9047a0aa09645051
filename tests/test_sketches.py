"""Test that sketch estimates stay within their error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from castmart.analytics import queries, sketches
from castmart.sources.dataset import read_facts
from tests import made_up
from tests.compare import fact_rows, known_broadcast_rows


def test_rolling_streamer_estimates_are_close_to_exact_counts(spark, any_dir):
    streamers = defaultdict(set)
    for row in fact_rows(any_dir, "user_id IS NOT NULL AND game_id <> ''"):
        streamers[row.game_id, row.snapshot_datetime.date()].add(row.user_id)
    exact_counts = {
        (game, int(f"{day:%Y%m%d}")): len(
            set().union(
                *[streamers.get((game, day - timedelta(lag)), ()) for lag in range(7)]
            )
        )
        for game, day in streamers
    }
    result = queries.approx_rolling_streamers(spark, any_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(exact_counts)
    for game, day, estimate in result:
        assert (
            estimate >= 1
            and abs(estimate - exact_counts[game, day])
            <= 0.03 * exact_counts[game, day]
        )


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark, tmp_path):
    facts_df = spark.range(300_000).select(
        lit("7").alias("game_id"),
        (col("id") % 200_000).cast("string").alias("user_id"),
        when(col("id") < 150_000, 20240229).otherwise(20240306).alias("snapshot_date"),
    )
    sketches_df = sketches.store_streamer_sketches(
        facts_df, str(tmp_path / "sketches")
    ).read()
    assert sketches_df.agg(F.max(length("streamers"))).first()[0] < 17_000
    estimates = {
        day: n for _, day, n in sketches.rolling_streamers(sketches_df).collect()
    }
    assert abs(estimates[20240229] / 150_000 - 1) < 0.03
    assert abs(estimates[20240306] / 200_000 - 1) < 0.03


def test_approx_quantiles_are_observed_values_within_rank_error(spark, any_dir):
    groups = defaultdict(list)
    for row in known_broadcast_rows(any_dir, "viewer_count IS NOT NULL"):
        day = row.snapshot_datetime.date()
        language = (row.language or "").lower() or None
        groups[day - timedelta(day.weekday()), language].append(row.viewer_count)
    result = queries.approx_viewer_quantiles(spark, any_dir).collect()
    assert len(result) == len(groups)
    for week, language, n, *estimates in result:
        counts = groups[week, language]
        assert n == len(counts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in counts
            assert (
                sum(count < estimate for count in counts) <= (quantile + 0.001) * n + 1
            )
            assert (
                sum(count <= estimate for count in counts) >= (quantile - 0.001) * n - 1
            )


def assert_frequent_words(result, data_dir):
    daily_totals, word_counts = Counter(), Counter()
    for row in known_broadcast_rows(data_dir):
        daily_totals[row.snapshot_date] += 1
        words = regex.findall(r"[\p{L}\p{M}\p{Nd}]+", (row.title or "").lower())
        word_counts.update((row.snapshot_date, word) for word in set(words))
    reported = [(day, word) for day, word, *_ in result]
    assert len(reported) == len(set(reported))
    assert {
        key for key, count in word_counts.items() if 50 * count >= daily_totals[key[0]]
    } <= set(reported)
    for day, word, n, estimate in result:
        assert n == daily_totals[day]
        assert (
            100 * word_counts[day, word]
            >= n
            >= 100 * abs(estimate - word_counts[day, word])
        )


def test_reports_all_frequent_words_and_no_rare_words(spark, any_dir):
    assert_frequent_words(
        queries.approx_frequent_title_words(spark, any_dir).collect(), any_dir
    )


def test_frequent_word_error_bounds_hold_when_sketch_overflows(spark, tmp_path):
    """Day 1's long tail of rare words exceeds sketch capacity; day 2's requires many sketches."""

    def generate_facts(day, num_rows, num_rare_words):
        for n in range(num_rows):
            rare_words = " ".join(f"rare{n}x{i}" for i in range(num_rare_words))
            title = f"exactly{n % 50} under{n % 101} {rare_words}"
            yield made_up.fact(str(n), datetime(2024, 1, day), title=title)

    made_up.write_tables(
        tmp_path,
        {"streams_fct": [*generate_facts(1, 5000, 2), *generate_facts(2, 200, 300)]},
    )
    result_df = sketches.frequent_title_words(
        read_facts(spark, str(tmp_path)), slots=2048
    )
    assert_frequent_words(result_df.collect(), str(tmp_path))
