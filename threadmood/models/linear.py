"""Multinomial logistic regression, trained to convergence with Spark ML."""

import math
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from threadmood.functions.sentiment import CLASSES
from threadmood.models.sparse import SparseRows

# Elastic net on standardised features. The tolerance is the only effective stopping criterion.
_REGRESSION_PARAMS = {
    "regParam": 0.01,
    "elasticNetParam": 0.5,
    "tol": 1e-6,
    "maxIter": 2**31 - 1,
}


@dataclass(frozen=True)
class LinearClassifier:
    """A linear model with an intercept and per-term coefficients for each class."""

    intercepts: np.ndarray
    coefficients: np.ndarray

    learner: ClassVar[str] = "linear"
    description: ClassVar[dict[str, Any]] = {
        "model_type": "logistic regression",
        "options": _REGRESSION_PARAMS,
        "departures": [
            "Scores are linear in the features; the settings for trees are not used."
        ],
    }

    @classmethod
    def fit(
        cls, examples: DataFrame, n_terms: int, classes: list[int]
    ) -> "LinearClassifier":
        """Train on ``features``, ``category`` and ``weight``, given the classes in the data.

        Other classes are never predicted. With no examples, the model always predicts neutral.
        """
        class_indices = [CLASSES.index(value) for value in classes or [0]]
        intercepts = np.full(len(CLASSES), -math.inf)
        intercepts[class_indices] = 0.0
        coefficients = np.zeros((len(CLASSES), n_terms))
        if len(class_indices) > 1 and n_terms > 0:
            label = array_position(lit(classes), col("category")).cast("double") - 1
            estimator = LogisticRegression(
                family="multinomial", weightCol="weight", **_REGRESSION_PARAMS
            )
            labelled = examples.withColumn("label", label).persist()
            try:
                model = estimator.fit(labelled)
            finally:
                labelled.unpersist()
            intercepts[class_indices] = model.interceptVector.toArray()
            coefficients[class_indices] = model.coefficientMatrix.toArray()
        return cls(intercepts, coefficients)

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "LinearClassifier":
        """Load a classifier from a table produced by :meth:`to_arrow`."""
        return cls(
            table["intercept"].to_numpy(), np.array(table["coefficients"].to_pylist())
        )

    def to_arrow(self) -> pa.Table:
        """Convert to an Arrow table with one row per class."""
        return pa.table(
            {
                "category": CLASSES,
                "intercept": self.intercepts,
                "coefficients": list(self.coefficients),
            }
        )

    def scores(self, features: SparseRows) -> np.ndarray:
        """Return raw scores with shape ``(n_classes, n_rows)``."""
        contributions = features.weights * self.coefficients[:, features.terms]
        sums = [
            np.bincount(features.rows, values, features.n_rows)
            for values in contributions
        ]
        return self.intercepts[:, None] + sums

    def effects(self, features: SparseRows) -> np.ndarray:
        """Return each term's contribution to each class score, summed over all rows."""
        return self.coefficients * np.bincount(
            features.terms, features.weights, features.n_terms
        )
