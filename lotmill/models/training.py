"""Train/test splitting, evaluation and model selection for the two price models."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import add
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    count_if,
    grouping,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from lotmill.config import DEFAULTS, Settings
from lotmill.functions.listing import fold_number, is_held_out
from lotmill.models.forest import ForestModel
from lotmill.models.linear import LinearModel
from lotmill.models.moments import compute_grouped_moments, compute_moments
from lotmill.models.store import PriceModel
from lotmill.operators.quantiles import order_statistics
from lotmill.schemas import MODEL_FEATURES, TARGET, existing_columns
from lotmill.session import run_concurrently, create_small_dataframe

_REPORTED_DECIMALS = {"bias": 2, "mae": 2, "rmse": 2, "r2_score": 4}
_EVALUATION_METRICS = ("mae", "rmse", "r2_score")


def holdout_split(
    examples: DataFrame, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets by listing ID, so that assignments stay stable as the table grows."""
    is_test = is_held_out(settings)
    return examples.filter(~is_test), examples.filter(is_test)


def sample_test_rows(
    df: DataFrame, settings: Settings = DEFAULTS
) -> tuple[Column, int, int]:
    """Sample exactly the test fraction, rounded up, and return the test predicate and the train and test sizes.

    Selects the listings with the lowest seeded ID hashes. The hash is collision-free for 64-bit IDs.
    The cutoff is computed from histograms, which avoids sorting or shuffling the listings.
    """

    def get_test_size(total_rows: int) -> int:
        return math.ceil(total_rows * Fraction(str(settings.test_share)))

    id_hash = xxhash64(lit(settings.seed), "listing_id")
    hash_stats = order_statistics(
        df.select(id_hash.alias("lot")), ["lot"], lambda n: [get_test_size(n) - 1]
    )["lot"]
    test_size = get_test_size(hash_stats.size)
    return (
        id_hash <= hash_stats.values.get(test_size - 1, 0),
        hash_stats.size - test_size,
        test_size,
    )


def random_split(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Label each listing as train or test using `sample_test_rows`, and include the size of both sets."""
    is_test, train_size, test_size = sample_test_rows(df, settings)
    return df.select(
        "listing_id",
        when(is_test, "test").otherwise("train").alias("split"),
        lit(train_size).cast("bigint").alias("train_rows"),
        lit(test_size).cast("bigint").alias("test_rows"),
    )


def _error_metrics(*names: str, rounded: bool) -> list[Column]:
    """Build aggregates comparing `predicted_price` with the target. R-squared is null if the target is constant."""
    error = col("predicted_price") - col(TARGET)
    mse = avg(error * error)
    metrics = {
        "bias": avg(error),
        "mae": avg(F.abs(error)),
        "rmse": sqrt(mse),
        "r2_score": when(
            F.min(TARGET) < F.max(TARGET), 1 - try_divide(mse, var_pop(TARGET))
        ),
    }
    if rounded:
        metrics = {
            name: bround(metrics[name], _REPORTED_DECIMALS[name]) for name in names
        }
    return [metrics[name].alias(name) for name in names]


def evaluate_model(model: PriceModel, examples: DataFrame) -> dict[str, float | None]:
    """Return the model's `mae`, `rmse` and `r2_score` on the given examples, rounded for reporting."""
    return (
        model.predict(examples)
        .agg(*_error_metrics(*_EVALUATION_METRICS, rounded=True))
        .first()
        .asDict()
    )


@dataclass(frozen=True)
class ModelComparison:
    """Both fitted models and their metrics on the test set selected by `held_out`."""

    models: tuple[PriceModel, ...]
    metrics: dict[str, dict[str, float | None]]
    train_samples: int
    test_samples: int
    held_out: Column | None = None

    @property
    def best(self) -> PriceModel:
        """The model with the highest reported R-squared. Ties go to the first model."""

        def score(model: PriceModel) -> float:
            r2_score = self.metrics[model.name]["r2_score"]
            return -math.inf if r2_score is None else r2_score

        return max(self.models, key=score)

    def to_document(self) -> dict[str, Any]:
        entries = {
            name: {"model": name, **metrics} for name, metrics in self.metrics.items()
        }
        total_samples = self.train_samples + self.test_samples
        return {
            "training_info": {
                "total_samples": total_samples,
                "train_samples": self.train_samples,
                "test_samples": self.test_samples,
                "test_size": round(self.test_samples / total_samples, 4),
                "features_used": self.best.features,
                "target": TARGET,
            },
            "models": list(entries.values()),
            "best_model": entries[self.best.name],
        }


def compare_models(
    examples: DataFrame, settings: Settings = DEFAULTS
) -> ModelComparison:
    """Fit the linear and forest models on the same training set and evaluate both on the test set."""
    features = existing_columns(examples, MODEL_FEATURES)
    is_test = (
        sample_test_rows(examples, settings)[0]
        if settings.random_split
        else is_held_out(settings)
    )
    train_df = examples.filter(~is_test)
    test_df = examples.filter(is_test)
    *models, sizes = run_concurrently(
        examples.sparkSession,
        lambda: LinearModel.fit(train_df, features),
        lambda: ForestModel.fit(train_df, features, settings),
        examples.agg(count_if(~is_test), count_if(is_test)).first,
    )
    return ModelComparison(
        tuple(models),
        {model.name: evaluate_model(model, test_df) for model in models},
        *sizes,
        is_test,
    )


def cross_validate_linear(
    examples: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run k-fold cross-validation of the linear model and return the metrics for each fold.

    Moments are additive, so one pass fits the models for all folds and a second pass evaluates them.
    """
    folds_df = examples.withColumn("fold", fold_number(settings))
    fold_moments = compute_grouped_moments(
        folds_df, [*existing_columns(examples, MODEL_FEATURES), TARGET], col("fold")
    )
    prediction = lit(None).cast("double")
    for fold in fold_moments:
        if train_moments := [
            moments
            for other_fold, moments in sorted(fold_moments.items())
            if other_fold != fold
        ]:
            model = LinearModel.from_moments(reduce(add, train_moments))
            prediction = when(col("fold") == fold, model.prediction()).otherwise(
                prediction
            )
    total_samples = sum(moments.count for moments in fold_moments.values())
    sizes = [
        (total_samples - count("*")).alias("train_samples"),
        count("*").alias("test_samples"),
    ]
    predictions_df = folds_df.withColumn("predicted_price", prediction)
    return predictions_df.groupBy("fold").agg(
        *sizes, *_error_metrics(*_EVALUATION_METRICS, rounded=False)
    )


def errors_by_brand(examples: DataFrame, model: PriceModel) -> DataFrame:
    """Compute the model's error metrics per brand and overall in a single pass."""
    metrics = _error_metrics("bias", *_EVALUATION_METRICS, rounded=True)
    scope = when(grouping("brand") == 0, "brand").otherwise("all").alias("scope")
    # Spark's rollup emits no grand total for empty input, so add an all-null placeholder row.
    placeholder_df = create_small_dataframe(examples.sparkSession, [{}], "brand string")
    predictions_df = model.predict(examples).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    metrics_df = predictions_df.rollup("brand").agg(
        scope, count(TARGET).alias("listing_count"), *metrics
    )
    report_df = metrics_df.filter((col("scope") == "all") | (col("listing_count") > 0))
    return report_df.select(
        "scope", "brand", "listing_count", "bias", *_EVALUATION_METRICS
    )


def correlations(examples: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations across the features and the target."""
    variables = sorted([*existing_columns(examples, MODEL_FEATURES), TARGET])
    moments = compute_moments(examples, variables)
    records = []
    for (i, variable_a), (j, variable_b) in combinations(enumerate(variables), 2):
        coefficient = float(moments.correlations[i, j]) if moments else math.nan
        records.append(
            {
                "variable_a": variable_a,
                "variable_b": variable_b,
                "correlation": None if math.isnan(coefficient) else coefficient,
                "listing_count": moments.count if moments else 0,
            }
        )
    schema = (
        "variable_a string, variable_b string, correlation double, listing_count bigint"
    )
    return create_small_dataframe(examples.sparkSession, records, schema)
