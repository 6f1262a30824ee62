"""Ridge regression that is robust to outliers and well-defined for any number of rows."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from epimart.operators.moments import weighted_sum

_REWEIGHT_ITERATIONS = 2


def fit_robust_ridge(
    df: DataFrame,
    features: Sequence[Column],
    target: Column,
    penalty: float,
    residual_scale: float,
) -> Column:
    """Fit ``target`` with an L2 ``penalty`` on every coefficient and return the prediction column.

    Uses iteratively reweighted least squares: after the initial fit, Cauchy weights downweight
    rows whose residuals are large relative to ``residual_scale``. Each iteration runs one
    fixed-size aggregation. Rows with a missing target or feature are excluded from the fit.
    """
    feature_cols = [f"term_{i}" for i in range(len(features))]
    training_df = df.select(*features, target).toDF(*feature_cols, "target").dropna()
    sum_exprs = [
        f"sum(weight * {a} * {b})"
        for a in feature_cols
        for b in (*feature_cols, "target")
    ]
    weight = lit(1.0)
    for _ in range(1 + _REWEIGHT_ITERATIONS):
        sums = training_df.withColumn("weight", weight).selectExpr(*sum_exprs).first()
        normal_equations = np.array([total or 0.0 for total in sums]).reshape(
            len(feature_cols), -1
        )
        regularized_gram = normal_equations[:, :-1] + penalty * np.eye(
            len(feature_cols)
        )
        coefficients = np.linalg.solve(regularized_gram, normal_equations[:, -1])
        residual = col("target") - weighted_sum(
            [col(name) for name in feature_cols], coefficients
        )
        weight = 1 / (1 + (residual / residual_scale) ** 2)
    return weighted_sum(features, coefficients)
