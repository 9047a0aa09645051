from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from castmart.llm import quality, queries
from castmart.llm.frames import read_corpus_table
from castmart.session import materialize
from tests.compare import assert_same_rows
from tests.llm import corpus


def junk(seed: int) -> str:
    """Generate low-quality text with pipe separators, symbol spam or repeated uppercase words."""
    words = corpus.generate_prose(80, seed).split()
    return [" | ".join(words), "$$$ ".join(words), " ".join(words[:8] * 10).upper()][
        seed % 3
    ]


@pytest.fixture(scope="module")
def mixed(spark):
    """Return 600 documents, every fourth of them low quality, and labels for the first 60."""
    texts = [corpus.generate_prose(80, n) if n % 4 else junk(n) for n in range(600)]
    labels_df = spark.range(60).selectExpr("id AS doc_id", "int(id % 4 > 0) AS quality")
    return corpus.documents(spark, texts), labels_df


def test_held_out_accuracy_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.quality_scores(spark, data_dir).where("held_out")
    eval_pdf = scored_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    recall_by_class = (
        (eval_pdf.predicted == eval_pdf.quality).groupby(eval_pdf.quality).mean()
    )
    assert recall_by_class[1] > 0.98 and recall_by_class[0] > 0.85
    assert eval_pdf.score.mean() == pytest.approx(eval_pdf.quality.mean(), abs=0.03)


def test_classifies_accurately_with_few_labels(mixed):
    scored_df = quality.score_quality(*mixed)
    assert (
        scored_df.where((col("score") >= 0.5) != (col("doc_id") % 4 > 0)).count() <= 3
    )


def test_each_view_trains_on_pseudo_labels_from_other_views(mixed, monkeypatch):
    docs_df, labels_df = mixed
    label_batches = []
    train_sizes = {view: [] for view in quality.VIEWS}
    original_confident = quality._confident
    original_fit_view = quality._fit_view

    def confident_spy(*args):
        label_batches.append(original_confident(*args))
        return label_batches[-1]

    def fit_view_spy(view, examples, calibration):
        train_sizes[view].append(len(examples))
        return original_fit_view(view, examples, calibration)

    monkeypatch.setattr(quality, "_confident", confident_spy)
    monkeypatch.setattr(quality, "_fit_view", fit_view_spy)
    quality.co_train(
        materialize(quality.extract_features(docs_df, ["source"])), labels_df, rounds=2
    )
    pseudo_labels = [row for batch in label_batches for row in batch.to_pylist()]
    assert len(label_batches) == 2 and all(row["doc_id"] >= 60 for row in pseudo_labels)
    assert all(row["label"] == (row["doc_id"] % 4 > 0) for row in pseudo_labels)
    for view, sizes in train_sizes.items():
        assert (
            sizes[-1] - sizes[0]
            == sum(row["teacher"] != view for row in pseudo_labels)
            > 0
        )


def test_scores_are_independent_of_partitioning(mixed):
    docs_df, labels_df = mixed
    runs = [
        quality.score_quality(docs_df.repartition(n), labels_df).collect()
        for n in (1, 5)
    ]
    assert_same_rows(*runs)


def test_scores_all_edge_case_and_duplicate_rows(spark, mixed):
    docs_df, labels_df = mixed
    edge_cases_df = corpus.documents(
        spark, corpus.edge_case_texts(), ids=[None, 5, 5, *range(1_000, 1_007)]
    )
    scores = [
        row.score
        for row in quality.score_quality(
            docs_df.union(edge_cases_df), labels_df
        ).collect()
    ]
    assert len(scores) == 610 and all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize(
    "labelled, expected", [([], 0.5), ([(0, 1), (1, 1), (2, None)], 0.75)]
)
def test_empty_or_single_class_labels_fall_back_to_smoothed_prior(
    spark, labelled, expected
):
    labels_df = spark.createDataFrame(labelled, "doc_id long, quality int")
    scored_df = quality.score_quality(
        corpus.documents(spark, corpus.EDGE_CASE_TEXTS), labels_df
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([expected] * 8)
