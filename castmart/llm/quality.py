"""Document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses a document's words and another its page metadata. In each round, both score
every unlabelled document, and each one's most confident predictions become pseudo-labels for the
other. Each view is then calibrated on held-out labels, and their log-odds are averaged.

Texts are read once. Scoring and selection are distributed; only the labelled sample and the
pseudo-labelled examples, both bounded by parameters, are collected to the driver for training.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, exp, lit, pmod, struct

from castmart.llm import quality_views
from castmart.llm.frames import text_or_empty
from castmart.llm.labels import sample_labels
from castmart.llm.tasks import map_rows
from castmart.session import release_materialized, materialize

log = logging.getLogger(__name__)

# Maps each view to the number of its leading features that are hash buckets.
VIEWS = {"content": quality_views.WORD_BUCKETS, "page": quality_views.FIELD_BUCKETS}
# Hashed features are numerous and weak, so they get a stronger L2 penalty than numeric features.
PENALTY, BUCKET_PENALTY = 1.0, 100.0
CALIBRATION_FOLDS = 4
_STORAGE_DTYPE = np.dtype("<f2")


@dataclass(frozen=True)
class LinearModel:
    """Log-odds of good quality as a linear function of features."""

    weights: np.ndarray | float
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of ``features``."""
        return (features * self.weights).sum(axis=1) + self.bias


def score_quality(
    docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``content_score`` and ``page_score`` (0 to 1) for every row.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad) for a subset of the documents.

    Null text is treated as empty, and null metadata as its own category. Long texts are not
    truncated, and duplicate rows are each scored. With fewer than two labelled classes, every row
    gets the smoothed positive rate. Other columns are ignored, and empty input gives empty output.
    """
    features = materialize(extract_features(docs, metadata))
    return score_views(features, co_train(features, labels))


def extract_features(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Return ``doc_id`` and packed feature vectors for the ``content`` and ``page`` views."""

    def extract_row_features(
        doc_id: int | None, text: bytes, fields: list
    ) -> Iterator[tuple]:
        content = quality_views.content_features(text)
        page = quality_views.page_features(text, fields)
        yield doc_id, content.astype(_STORAGE_DTYPE).tobytes(), page.astype(
            _STORAGE_DTYPE
        ).tobytes()

    rows = docs.select(
        col("doc_id").cast("long"),
        text_or_empty().cast("binary"),
        array(*[col(field).cast("string") for field in metadata]).cast("array<string>"),
    )
    return map_rows(
        rows, extract_row_features, "doc_id long, content binary, page binary"
    )


def co_train(
    features: DataFrame,
    labels: DataFrame,
    rounds: int = 3,
    per_round: int = 500,
    confidence: float = 0.9,
    max_labelled: int = 20_000,
) -> dict[str, LinearModel]:
    """Train a calibrated classifier for each view.

    Each uses at most ``max_labelled`` labelled documents. Every round adds about ``per_round``
    more, pseudo-labelled by the other view with a probability of at least ``confidence``.
    """
    sample = features.join(
        broadcast(sample_labels(labels, "quality", max_labelled)), "doc_id"
    )
    is_calibration = pmod(F.hash("doc_id"), CALIBRATION_FOLDS) == 0
    labelled = _collect_examples(sample.withColumn("calibrates", is_calibration))
    n_pos = labelled["label"].to_numpy().sum()
    if n_pos in (0, len(labelled)):
        log.warning("quality labels do not vary, so every document gets the same score")
        return dict.fromkeys(
            VIEWS, LinearModel(0.0, math.log((n_pos + 1) / (len(labelled) - n_pos + 1)))
        )

    calibration = labelled.filter(labelled["calibrates"])
    train_set = labelled.filter(~labelled["calibrates"].to_numpy()).drop_columns(
        "calibrates"
    )
    examples = dict.fromkeys(VIEWS, train_set)
    used_ids = labelled.select(["doc_id"])
    # Pseudo-labels follow the labelled class distribution and never outnumber the true labels.
    round_fraction = min(per_round, len(labelled) / max(rounds, 1)) / len(labelled)
    quotas = {
        1: math.ceil(round_fraction * n_pos),
        0: math.ceil(round_fraction * (len(labelled) - n_pos)),
    }

    models = {view: _fit_view(view, examples[view], calibration) for view in VIEWS}
    for _ in range(rounds):
        used_df = broadcast(features.sparkSession.createDataFrame(used_ids))
        pseudo_labelled = _confident(
            features.join(used_df, "doc_id", "left_anti"), models, quotas, confidence
        )
        if not len(pseudo_labelled):
            break
        used_ids = pa.concat_tables([used_ids, pseudo_labelled.select(["doc_id"])])
        for view in VIEWS:
            from_other_view = pseudo_labelled.filter(
                pseudo_labelled["teacher"].to_numpy() != view
            )
            new_examples = from_other_view.select(train_set.column_names).cast(
                train_set.schema
            )
            examples[view] = pa.concat_tables([examples[view], new_examples])
            models[view] = _fit_view(view, examples[view], calibration)
    return models


def score_views(features: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
    """Return the combined ``score`` and per-view scores for each row of ``features``."""
    combined = sum(col(view) for view in VIEWS) / len(VIEWS)
    log_odds = {"score": combined, **{f"{view}_score": col(view) for view in VIEWS}}
    scores = [(1 / (1 + exp(-value))).alias(name) for name, value in log_odds.items()]
    return _predict_log_odds(features, models).select("doc_id", *scores)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalties: np.ndarray
) -> LinearModel:
    """Fit ridge logistic regression by Newton's method; penalties apply to standardised features."""
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-3
    design = np.column_stack([(features - mean) / std, np.ones(len(features))])
    ridge = np.append(penalties, 1e-2)

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + ridge @ weights**2 / 2

    weights, improvement = np.zeros(design.shape[1]), math.inf
    while improvement > 1e-4:
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        scaled = design * np.sqrt(probs * (1 - probs))[:, None]
        gradient = design.T @ (probs - targets) + ridge * weights
        step = np.linalg.solve(scaled.T @ scaled + np.diag(ridge), gradient)
        prev_loss = loss(weights)
        while (improvement := prev_loss - loss(weights - step)) < 0:
            step /= 2
        weights = weights - step
    return LinearModel(weights[:-1] / std, weights[-1] - weights[:-1] @ (mean / std))


def _fit_view(view: str, examples: pa.Table, calibration: pa.Table) -> LinearModel:
    """Fit a view's classifier and apply Platt scaling if ``calibration`` contains both classes."""
    examples = examples if len(examples) else calibration
    features = _unpack_features(examples[view])
    penalties = np.where(
        np.arange(features.shape[1]) < VIEWS[view], BUCKET_PENALTY, PENALTY
    )
    model = fit_logistic(features, examples["label"].to_numpy(), penalties)

    is_positive = calibration["label"].to_numpy() == 1
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    if not n_pos or not n_neg:
        return model
    targets = np.where(is_positive, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    margins = model.log_odds(_unpack_features(calibration[view]))
    platt = fit_logistic(margins[:, None], targets, np.array([1e-2]))
    return LinearModel(
        model.weights * platt.weights[0], model.bias * platt.weights[0] + platt.bias
    )


def _confident(
    unlabelled: DataFrame,
    models: Mapping[str, LinearModel],
    quotas: dict[int, int],
    confidence: float,
) -> pa.Table:
    """Collect each view's highest-confidence documents per class, with the view as ``teacher``."""
    predictions = materialize(_predict_log_odds(unlabelled, models))
    selections = []
    for view in VIEWS:
        for label, quota in quotas.items():
            margin = col(view) if label else -col(view)
            confident = predictions.filter(1 / (1 + exp(-margin)) >= confidence)
            top_k = confident.orderBy(desc(margin), "doc_id").limit(quota)
            selections.append(top_k.select("doc_id", lit(view), lit(label)))
    pseudo_labels = reduce(DataFrame.union, selections).toDF(
        "doc_id", "teacher", "label"
    )
    examples = _collect_examples(unlabelled.join(broadcast(pseudo_labels), "doc_id"))
    release_materialized(predictions)
    return examples


def _collect_examples(rows: DataFrame) -> pa.Table:
    """Collect a bounded sample to the driver, deduplicated and sorted by its non-feature columns."""
    keys = rows.drop(*VIEWS).columns
    deduplicated = rows.groupBy(*keys).agg(F.min(struct(*VIEWS)).alias("views"))
    return (
        deduplicated.select(*keys, "views.*")
        .toArrow()
        .sort_by([(key, "ascending") for key in keys])
    )


def _predict_log_odds(
    features: DataFrame, models: Mapping[str, LinearModel]
) -> DataFrame:
    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predictions = {
                view: models[view].log_odds(_unpack_features(batch[view]))
                for view in VIEWS
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **predictions})

    return features.mapInArrow(
        predict_batches, "doc_id long, content double, page double"
    )


def _unpack_features(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = np.frombuffer(b"".join(packed.to_pylist()), dtype=_STORAGE_DTYPE)
    return values.reshape(len(packed), -1).astype(np.float64)
