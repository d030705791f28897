"""Linear regression price model."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from lotmill.errors import MissingInputError, NoTrainingDataError
from lotmill.models.moments import Moments, compute_moments
from lotmill.schemas import MODEL_FEATURES, TARGET
from lotmill.sources.files import Location

_INTERCEPT = "intercept"

# Relative singular value cutoff below which standardized features are treated as collinear.
_COLLINEARITY = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature. Prediction is a single column expression, for both batch and streaming."""

    name: ClassVar[str] = "Linear Regression"

    intercept: float
    weights: dict[str, float]

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.weights)

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
    ) -> "LinearModel":
        """Fit ordinary least squares in a single pass over the training data."""
        moments = compute_moments(train_df, [*features, TARGET])
        if moments is None:
            raise NoTrainingDataError(
                "there are no listings to fit the linear model on"
            )
        return cls.from_moments(moments)

    @classmethod
    def from_moments(cls, moments: Moments) -> "LinearModel":
        """Fit a least-squares regression of the last column on the others.

        Year and age are usually collinear, which makes MLlib fall back to an iterative approximation.
        The minimum-norm solution used here is exact with or without collinearity.
        """
        correlations = np.nan_to_num(moments.correlations)
        standardized_weights, *_ = np.linalg.lstsq(
            correlations[:-1, :-1], correlations[:-1, -1], rcond=_COLLINEARITY
        )
        weights = np.nan_to_num(
            standardized_weights * moments.spreads[-1] / moments.spreads[:-1]
        )
        intercept = moments.means[-1] - weights @ moments.means[:-1]
        return cls(float(intercept), dict(zip(moments.columns, weights.tolist())))

    @classmethod
    def from_terms(cls, terms_df: DataFrame) -> "LinearModel":
        """Build a model from a DataFrame with `term` and `weight` columns. Unknown terms are ignored."""
        known_terms_df = terms_df.filter(col("term").isin(_INTERCEPT, *MODEL_FEATURES))
        weights = dict(known_terms_df.select("term", "weight").collect())
        if not weights and terms_df.isEmpty():
            raise MissingInputError("the saved model has no terms")
        return cls(
            weights.get(_INTERCEPT, 0.0),
            {name: weights[name] for name in MODEL_FEATURES if name in weights},
        )

    def prediction(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def predict(self, df: DataFrame, output_col: str = "predicted_price") -> DataFrame:
        return df.withColumn(output_col, self.prediction())

    def save(self, model_dir: Location, slot: str) -> dict[str, Any]:
        """Return the manifest parameters. This model needs no other files."""
        return {"intercept": self.intercept, "weights": self.weights}

    @classmethod
    def load(
        cls, model_dir: Location, features: Sequence[str], parameters: dict[str, Any]
    ) -> "LinearModel":
        return cls(
            parameters["intercept"],
            {name: parameters["weights"][name] for name in features},
        )
