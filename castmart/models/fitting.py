"""Fit small linear models and hand them back as column expressions.

Scoring is then ordinary generated code, with no vectors to assemble per row.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, datediff, exp, lit

from castmart.functions.times import parse_day
from castmart.plans.days import Bound, to_date

log = logging.getLogger(__name__)


def days_from_cutoff(cutoff: Bound) -> Column:
    """A fact's day counted from ``cutoff``: negative in the past that a model may learn from."""
    return datediff(parse_day("snapshot_date"), lit(to_date(cutoff)))


def fit_linear(
    training: DataFrame, features: Sequence[Column], label: Column, fallback: Column
) -> Column:
    """The least-squares prediction of ``label``; ``fallback`` if it cannot be learned."""
    examples = _build_examples(training, features, label)
    if not has_label_variation(examples):
        return fallback
    model = LinearRegression(solver="normal", regParam=1e-4).fit(examples)
    return _linear_predictor(features, model.coefficients, model.intercept)


def fit_logistic(
    training: DataFrame, features: Sequence[Column], label: Column, fallback: Column
) -> Column:
    """The probability that ``label`` is true; ``fallback`` if it cannot be learned.

    Equal examples are merged into one with a weight. Features of few values then leave the solver
    a small table, in a fixed order, however many rows there are.
    """
    examples = _build_examples(training, features, label)
    if not has_label_variation(examples):
        return fallback
    merged = examples.groupBy("features", "label").count().orderBy("features", "label")
    model = LogisticRegression(regParam=0.01, weightCol="count").fit(merged)
    return 1 / (
        1 + exp(-_linear_predictor(features, model.coefficients, model.intercept))
    )


def has_label_variation(examples: DataFrame) -> bool:
    """Whether their ``label`` varies. If not, there is nothing to fit, and that is logged."""
    rows, lowest, highest = examples.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if lowest == highest:
        log.warning(
            "the label of %d examples does not vary; using a rule of thumb", rows
        )
    return lowest != highest


def _build_examples(
    rows: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(array(*[feature.cast("double") for feature in features]))
    return rows.select(vector.alias("features"), label.cast("double").alias("label"))


def _linear_predictor(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    terms = [
        feature.cast("double") * float(weight)
        for feature, weight in zip(features, weights)
    ]
    return sum(terms, lit(intercept))
