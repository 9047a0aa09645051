from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from castmart.llm import exact_dedup, queries
from castmart.registry import read_query_sql
from tests.compare import assert_same_rows
from tests.llm import corpus


def brute_force_exact_dedup(texts: list[str | None]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    return [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    ]


def test_query_matches_reference_sql(spark, any_corpus):
    query = queries.exact_duplicates
    corpus.assert_columns_match_sql(
        query(spark, any_corpus), read_query_sql(query), any_corpus
    )


@pytest.mark.parametrize("salts", [1, 2, 256])
def test_finds_duplicates_in_skewed_corpus(unbroadcast, salts):
    texts = [
        *corpus.edge_case_texts(),
        *["a b", "ab", "a  b", "a\tb\n"] * 50,
        *map(str, range(200)),
    ]
    result_df = exact_dedup.find_exact_duplicates(
        corpus.documents(unbroadcast, texts), salts=salts
    )
    assert_same_rows(result_df.drop("digest").collect(), brute_force_exact_dedup(texts))


def test_hash_collisions_do_not_merge_different_texts(spark):
    texts = ["ab", "a b", "cd", "c d ", "ef", "xyz", "x yz", None]
    result_df = exact_dedup.find_exact_duplicates(
        corpus.documents(spark, texts), digest=length
    )
    assert_same_rows(result_df.drop("digest").collect(), brute_force_exact_dedup(texts))


def test_handles_duplicate_rows_and_null_ids(spark):
    docs_df = corpus.documents(
        spark, ["a", "a", "a ", "b", "b"], ids=[7, 7, None, None, None]
    )
    actual = exact_dedup.find_exact_duplicates(docs_df).drop("digest").collect()
    duplicated_rows = [(7, 7, 3, True), (None, None, 2, True)]
    assert_same_rows(actual, [*duplicated_rows, *duplicated_rows, (None, 7, 3, False)])


def test_drop_preserves_schema_and_keeps_one_row_per_group(spark):
    docs_df = corpus.documents(
        spark, ["a b", "a  b", "a  b", None, " ", "c"], ids=[1, 2, 2, 3, 4, 5]
    )
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted((row.doc_id, row.text) for row in deduped_df.collect()) == [
        (2, "a  b"),
        (4, " "),
        (5, "c"),
    ]


def test_plan_has_no_python_udfs(spark):
    plan = corpus.get_physical_plan(
        exact_dedup.find_exact_duplicates(corpus.documents(spark, ["a"]))
    )
    assert "Python" not in plan and "InArrow" not in plan
