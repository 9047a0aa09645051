"""Test ranking, upserts, salted joins and as-of joins against plain Python reference results."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from castmart import session
from castmart.operators.asof import as_of_join
from castmart.operators.ranking import first_per_key, rank_by_count
from castmart.operators.skew import fits_broadcast, salted_join
from castmart.operators.upsert import upsert, upsert_days
from tests.compare import assert_same_rows
from tests.made_up import make_dataframe

RECORD_SCHEMA = "key string, a string, b string, day string"
keys = st.sampled_from([None, "", "k1", "k2"])
values = st.sampled_from([None, None, "", "x", "y"])
days = st.sampled_from(["20240101", "20240102", "20240103", "20240104"])


@pytest.mark.parametrize("partitions", [1, 7])
def test_first_per_key_is_independent_of_partitioning(spark, partitions):
    rows = [
        (key, arrival) for arrival, key in enumerate([None, "a", None, "a", "b"] * 20)
    ]
    df = make_dataframe(spark, "key string, arrival long", reversed(rows)).repartition(
        partitions
    )
    assert_same_rows(
        first_per_key(df, ["key"], ["arrival"]).collect(), rows[:2] + [rows[4]]
    )


def test_rank_by_count_assigns_consecutive_ranks_by_descending_count(spark):
    df = make_dataframe(
        spark, "key long, n long", [(key, key * key % 7) for key in range(900)]
    )
    ranked_rows = rank_by_count(df, "n", "key", "place").orderBy("place").collect()
    assert [row.place for row in ranked_rows] == list(range(1, 901))
    assert [row.n for row in ranked_rows] == sorted(
        (row.n for row in ranked_rows), reverse=True
    )


def test_upsert_ignores_null_values_and_preserves_unmatched_rows(spark):
    schema = "key string, a string, b string"
    target_df = make_dataframe(
        spark, schema, [("k", "old", "old"), (None, "old", None), ("idle", "x", "y")]
    )
    updates_df = make_dataframe(
        spark, schema, [("k", None, ""), (None, None, "new"), ("added", None, "z")]
    )
    assert_same_rows(
        upsert(target_df, updates_df, "key").collect(),
        [
            ("k", "old", ""),
            (None, "old", "new"),
            ("idle", "x", "y"),
            ("added", None, "z"),
        ],
    )


def test_upsert_enforces_target_columns(spark):
    target_df = make_dataframe(spark, "a string, key string", [("old", "k")])
    updates_df = make_dataframe(
        spark, "extra int, key string, a string", [(1, "k", "new")]
    )
    assert upsert(target_df, updates_df, "key").first().asDict() == {
        "a": "new",
        "key": "k",
    }
    assert upsert(target_df, updates_df, "key").columns == target_df.columns
    with pytest.raises(ValueError, match="columns: a"):
        upsert(target_df, updates_df.drop("a"), "key")


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(
    existing=st.dictionaries(keys, st.tuples(values, values, days)),
    daily_updates=st.dictionaries(
        st.tuples(days, keys), st.tuples(values, values), min_size=5
    ),
    keep_newer=st.booleans(),
)
def test_multi_day_upsert_matches_sequential_upserts(
    spark, existing, daily_updates, keep_newer
):
    expected = dict(existing)
    for (day, key), incoming in sorted(
        daily_updates.items(), key=lambda item: item[0][0]
    ):
        if not (keep_newer and key in existing and day < existing[key][2]):
            current = expected.get(key, (None, None))
            merged = [
                old if new is None else new for old, new in zip(current, incoming)
            ]
            expected[key] = (*merged, day)

    target_df = make_dataframe(
        spark, RECORD_SCHEMA, [(key, *record) for key, record in existing.items()]
    )
    updates_df = make_dataframe(
        spark,
        RECORD_SCHEMA,
        [(key, *incoming, day) for (day, key), incoming in daily_updates.items()],
    )
    result_df = upsert_days(target_df, updates_df, "key", "day", keep_newer)
    assert_same_rows(
        result_df.collect(), [(key, *record) for key, record in expected.items()]
    )


def skewed_df(spark):
    """Return a skewed DataFrame (one third hot key, one third null keys) and a lookup table."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 3 == 1, (row_id % 500).cast("string")
    )
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("7", 4), ("unused", 5)]
    return spark.range(6000).withColumn("key", key), make_dataframe(
        spark, "key string, value int", lookup_rows
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(unbroadcast, how):
    left_df, right_df = skewed_df(unbroadcast)
    salted_df = salted_join(left_df, right_df, ["key"], ["id"], how, rows_per_piece=50)
    assert_same_rows(salted_df.collect(), left_df.join(right_df, "key", how).collect())


def test_salted_join_spreads_hot_keys_across_partitions(unbroadcast):
    def get_max_partition_rows(df):
        return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]

    left_df, right_df = skewed_df(unbroadcast)
    with session.settings(unbroadcast, {"spark.sql.adaptive.enabled": "false"}):
        assert get_max_partition_rows(left_df.join(right_df, "key", "left")) >= 4000
        assert (
            get_max_partition_rows(
                salted_join(left_df, right_df, ["key"], ["id"], rows_per_piece=10)
            )
            < 1500
        )


def test_fits_broadcast_respects_threshold(spark, unbroadcast):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**18))
    assert not fits_broadcast(unbroadcast.range(1))


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark):
    df = spark.range(1)
    with pytest.raises(ValueError):
        salted_join(df, df, ["id"], ["id"], "full")
    with pytest.raises(TypeError):
        salted_join(df, df.select(col("id").cast("int")), ["id"], ["id"])


def test_as_of_join_matches_latest_version_at_or_before_row_time(unbroadcast):
    rng = random.Random(1)
    sample_keys = [None, "", "hot", "hot", "hot", "rare"]
    rows = [
        (n, rng.choice([*sample_keys, "unknown"]), rng.randrange(30))
        for n in range(400)
    ]
    versions = {
        (rng.choice(sample_keys), rng.randrange(5, 25)): rng.choice([None, n])
        for n in range(25)
    }

    def get_value_as_of(key, time):
        version_times = [
            valid_from
            for version_key, valid_from in versions
            if version_key == key and valid_from <= time
        ]
        return (
            versions[key, max(version_times)]
            if version_times and key is not None
            else None
        )

    joined_df = as_of_join(
        make_dataframe(unbroadcast, "n int, key string, time int", rows),
        make_dataframe(
            unbroadcast,
            "key string, time int, v int",
            [(*k, v) for k, v in versions.items()],
        ),
        key="key",
        time="time",
        spread_by=["n"],
    )
    expected = [(n, get_value_as_of(key, time)) for n, key, time in rows]
    assert_same_rows(joined_df.select("n", "v").collect(), expected)
