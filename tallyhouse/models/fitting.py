"""Fit small linear models with MLlib and apply them as native column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import total


def assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble ``feature_cols`` into a vector column named ``features``."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def fit_probability(
    train_df: DataFrame, feature_cols: Sequence[str], label: str, weight: str = "1"
) -> Column:
    """Fit a logistic regression and return the probability that the boolean ``label`` is true.

    If either class has no examples, fall back to a constant from Laplace's rule of succession.
    """
    labelled_df = _prepare_training_data(train_df, feature_cols, label, weight)
    weight_totals = labelled_df.select(total(F.expr("label * weight")), total("weight"))
    positive_weight, total_weight = weight_totals.first()
    if not 0 < positive_weight < total_weight:
        return F.lit((positive_weight + 1) / (total_weight + 2))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-5).fit(
        labelled_df
    )
    return 1 / (
        1 + F.exp(-_linear_predictor(model.intercept, model.coefficients, feature_cols))
    )


def fit_linear_no_intercept(
    train_df: DataFrame, feature_cols: Sequence[str], label: str, weight: str
) -> Column:
    """Fit weighted least squares without an intercept and return the prediction for ``label``."""
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, solver="normal"
    )
    model = regression.fit(
        _prepare_training_data(train_df, feature_cols, label, weight)
    )
    return _linear_predictor(0, model.coefficients, feature_cols)


def _prepare_training_data(
    train_df: DataFrame, feature_cols: Sequence[str], label: str, weight: str
) -> DataFrame:
    label_weight_exprs = [f"double({label}) AS label", f"double({weight}) AS weight"]
    return assemble_features(
        train_df.selectExpr(*feature_cols, *label_weight_exprs), feature_cols
    )


def _linear_predictor(
    intercept: float, coefficients: Sequence[float], feature_cols: Sequence[str]
) -> Column:
    terms = [
        f"{float(coefficient)!r}D * {name}"
        for coefficient, name in zip(coefficients, feature_cols)
    ]
    return F.expr(" + ".join([f"{float(intercept)!r}D", *terms]))
