"""Linear and logistic regression with support for missing feature values.

Models are fitted with MLlib. Their parameters are saved as JSON and applied as a column expression.
"""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide import storage
from playtide.session import materialize

# Just enough ridge penalty to keep collinear features and separable classes solvable.
_RIDGE = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A linear model over mean-centered features. Missing values are imputed with the training mean."""

    intercept: float
    logistic: bool
    weights: dict[str, float] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)

    def predict(self, features: Mapping[str, Column]) -> Column:
        terms = (
            _mean_center(features[name], self.means[name]) * weight
            for name, weight in self.weights.items()
        )
        raw_prediction = sum(terms, F.lit(self.intercept))
        return 1 / (1 + F.exp(-raw_prediction)) if self.logistic else raw_prediction

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_state(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        params = storage.read_state(spark, path)
        if not params:
            raise FileNotFoundError(path)
        return cls(**params)


def _mean_center(feature: Column, mean: float) -> Column:
    return F.coalesce(feature - mean, F.lit(0.0))


def fit_linear(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    logistic: bool = False,
    default: float = 0.0,
) -> LinearModel:
    """Fit a regression of `label` on the non-constant features. `label` must be boolean if `logistic` is set.

    If the label or all features are constant, the model predicts the mean label. For empty input, its intercept
    is `default`.
    """
    columns = {**features, "label": label}
    examples = materialize(
        df.select(*[expr.cast("double").alias(name) for name, expr in columns.items()])
    )
    aggs = [
        F.struct(F.avg(name).alias("mean"), (F.min(name) < F.max(name)).alias("varies"))
        for name in columns
    ]
    n_rows, *column_stats = examples.agg(F.count("*"), *aggs).first()
    stats = dict(zip(columns, column_stats, strict=True))
    means = {name: stats[name].mean for name in features if stats[name].varies}
    if not n_rows:
        return LinearModel(default, logistic)
    if not means or not stats["label"].varies:
        mean = stats["label"].mean
        # Laplace (add-one) smoothing keeps the log-odds finite.
        return LinearModel(
            (
                math.log((mean * n_rows + 1) / ((1 - mean) * n_rows + 1))
                if logistic
                else mean
            ),
            logistic,
        )
    vector = array_to_vector(
        F.array(*[_mean_center(F.col(name), mean) for name, mean in means.items()])
    )
    estimator = (LogisticRegression if logistic else LinearRegression)(
        regParam=_RIDGE, tol=1e-4
    )
    model = estimator.fit(examples.select(vector.alias("features"), "label"))
    return LinearModel(
        model.intercept,
        logistic,
        dict(zip(means, model.coefficients.tolist(), strict=True)),
        means,
    )
