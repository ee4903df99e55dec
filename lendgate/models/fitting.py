"""Helpers for fitting linear models on named feature columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame

from lendgate.functions.expressions import array_of, literal, aliased_columns
from lendgate.operators.joins import create_literal_df

# Light L2 regularisation keeps coefficients finite under collinearity or perfect class separation.
L2_PENALTY = 1e-3
TOLERANCE = 1e-4

# Singular values below this fraction of the largest are treated as numerical noise.
SINGULARITY_THRESHOLD = 1e-12


def feature_values(features: Mapping[str, str]) -> list[Column]:
    """Cast feature expressions to double columns, replacing nulls with 0."""
    return aliased_columns(
        **{name: f"coalesce(double({expr}), 0D)" for name, expr in features.items()}
    )


def log_scale(expr: str) -> str:
    """Apply ``log1p`` to an amount or day count, treating negative and null values as 0."""
    return f"log1p(greatest({expr}, 0))"


def fit_classifier(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    num_classes: int = 2,
    weight: str = "1",
) -> PipelineModel:
    """Fit a logistic regression for labels from 0 to ``num_classes - 1``.

    Adds one all-zero training row per class, similar to Laplace smoothing. A class missing from the
    data keeps a small probability, and empty input gives uniform probabilities instead of an error.
    """
    train_df = rows.select(
        *features,
        *aliased_columns(label=f"double({label})", weight=f"double({weight})"),
    )
    smoothing_df = create_literal_df(
        rows.sparkSession,
        (
            {**dict.fromkeys(features, 0.0), "label": float(index), "weight": 1.0}
            for index in range(num_classes)
        ),
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    estimator = LogisticRegression(
        regParam=L2_PENALTY, tol=TOLERANCE, weightCol="weight"
    )
    return PipelineModel(
        [
            assembler,
            estimator.fit(assembler.transform(train_df.unionByName(smoothing_df))),
        ]
    )


def with_probabilities(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``chances``, an array of the classifier's predicted class probabilities.

    Coefficients are inlined as SQL literals to avoid serialising the model with each task.
    """
    assembler, classifier = model.stages
    margins = [
        _linear_predictor(assembler.getInputCols(), coefficients, intercept)
        for coefficients, intercept in zip(
            classifier.coefficientMatrix.toArray(), classifier.interceptVector
        )
    ]
    # A binary model stores only the margin of class 1 relative to class 0.
    margins = ["0D", *margins] if len(margins) == 1 else margins
    margin_cols = [f"margin_{index}" for index in range(len(margins))]
    softmax = (
        f"1 / ({' + '.join(f'exp({other_col} - {col})' for other_col in margin_cols)})"
        for col in margin_cols
    )
    return rows.select(
        "*",
        *aliased_columns(**dict(zip(margin_cols, margins)), chances=array_of(softmax)),
    ).drop(*margin_cols)


def fit_regression(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str = "1",
    intercept: bool = True,
) -> str | None:
    """Fit weighted least squares and return a SQL prediction expression, or None for empty input.

    The normal equations are computed in a single aggregation. If constant or collinear features make
    them singular, the minimum-norm solution spreads the coefficient across those features.
    """
    terms = [*features, "1D" if intercept else "0D"]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    gram_entries, moments = (
        rows.select(
            *features,
            *aliased_columns(label=f"double({label})", weight=f"double({weight})"),
        )
        .selectExpr(
            array_of(
                f"sum(weight * {terms[row]} * {terms[column]})"
                for row, column in index_pairs
            ),
            array_of(f"sum(weight * {term} * label)" for term in terms),
        )
        .first()
    )
    if gram_entries[0] is None:
        return None
    gram = np.zeros((len(terms), len(terms)))
    for (row, column), value in zip(index_pairs, gram_entries):
        gram[row, column] = gram[column, row] = value
    *coefficients, fitted_intercept = np.linalg.lstsq(
        gram, np.array(moments), rcond=SINGULARITY_THRESHOLD
    )[0]
    return _linear_predictor(features, coefficients, fitted_intercept)


def _linear_predictor(
    features: Sequence[str], coefficients: Iterable[float], intercept: float
) -> str:
    terms = (
        f"{literal(float(coefficient))} * {name}"
        for coefficient, name in zip(coefficients, features)
    )
    return f"({literal(float(intercept))} + {' + '.join(terms)})"
